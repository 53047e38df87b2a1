"""Minimum-cost edits that make a conversation match ``(s?(ua)+)?``, using the Method of Four Russians.

The cost-to-go from each automaton state forms a four-element vector. After subtracting the minimum, only a few dozen
distinct vectors are reachable. For every block of four rows and every following cost vector, a lookup table can
therefore store the preceding vector, the block's added cost, and the exit state of each optimal path (Arlazarov et al.
1970). Conversations are scanned using table lookups only. Blocks are then expanded backward into per-row cost vectors,
which are used to select the lexicographically smallest minimum-cost edit script, row by row.
"""

from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np

from skyledger.llm.blocks import lengths_to_offsets, spans_to_indices

# A row is encoded as its role, plus ``TRUNCATED`` if it is truncated, or as ``DOOMED`` if it must be deleted.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
TRUNCATED, DOOMED = 4, 8
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = _STATES = range(4)
# Index of the cost vector at the end of a conversation.
END = 0
ROWS_PER_BLOCK = 4

_N_SYMBOLS, _MAX_VECTORS = DOOMED + 1, 1000
# Per state: the expected role, the next state, and the number of rows missing if the conversation ends there.
_DUE = (USER, USER, ASSISTANT, USER)
_NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_LACKING = np.array([0, 2, 1, 0])


@dataclass(frozen=True)
class RepairCosts:
    """Integer cost of each edit. Keeping a row is free, and a truncated row incurs a penalty unless it is deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edits(NamedTuple):
    """Concatenated edit scripts; the edits of segment ``i`` run from ``bounds[i]`` to ``bounds[i + 1]``.

    Each edit has an ASCII opcode (``letter``), the ``row`` it consumes (-1 if none), and the ``role`` it would assign.
    """

    letter: np.ndarray
    row: np.ndarray
    role: np.ndarray
    bounds: np.ndarray
    costs: np.ndarray


def _best_move(
    state: int, symbol: int, cost_to_go: tuple[int, ...], costs: RepairCosts
) -> tuple[int, str, int]:
    """Return the minimum cost-to-go, the opcodes that consume the row (ties broken lexically), and the next state."""
    moves = []
    role = symbol % TRUNCATED
    penalty = symbol // TRUNCATED * costs.truncated
    # A third consecutive insert would reach the same state as the first.
    for inserts in ("", "I", "II"):
        options = [(costs.delete, "D", state)]
        if symbol != DOOMED:
            options += [(penalty, "K", AFTER_SYSTEM)] * (
                (state, role) == (START, SYSTEM)
            )
            is_expected = role == _DUE[state]
            options += [
                (
                    (penalty, "K", _NEXT[state])
                    if is_expected
                    else (penalty + costs.rerole, "R", _NEXT[state])
                )
            ]
        insert_cost = len(inserts) * costs.insert
        moves += [
            (insert_cost + cost + cost_to_go[target], inserts + op, target)
            for cost, op, target in options
        ]
        state = _NEXT[state]
    return min(moves)


class RepairTables:
    """Lookup tables for one set of costs, indexed by symbol or block, then following cost vector, then entry state.

    A *segment* is a contiguous range of a conversation's rows. Methods take the concatenated ``symbols`` of segments
    and their ``offsets``. ``DOOMED`` rows change neither the vector nor the state, so they pad a segment's last block.
    """

    def __init__(self, costs: RepairCosts = RepairCosts()):
        if min(astuple(costs)) < 0 or costs.insert == 0:
            raise ValueError(
                "No edit may cost less than 0, and an insert must cost more."
            )
        vectors, rows = [tuple((_LACKING * costs.insert).tolist())], []
        for next_vector in vectors:
            for symbol in range(_N_SYMBOLS):
                best_moves = [
                    _best_move(state, symbol, next_vector, costs) for state in _STATES
                ]
                totals, scripts, states = zip(*best_moves, strict=True)
                prev_vector = tuple(total - min(totals) for total in totals)
                vectors += [prev_vector] * (prev_vector not in vectors)
                moves = [
                    (len(ops) - 1, ord(ops[-1]), state)
                    for ops, state in zip(scripts, states, strict=True)
                ]
                rows.append(
                    (vectors.index(prev_vector), min(totals), *zip(*moves, strict=True))
                )
            if len(vectors) > _MAX_VECTORS:
                raise ValueError(
                    f"These costs lead to over {_MAX_VECTORS} vectors; choose smaller whole numbers."
                )
        self.costs = costs
        self.vectors = np.array(vectors)
        tables = (
            np.reshape(part, (len(vectors), _N_SYMBOLS, -1)).swapaxes(0, 1)
            for part in zip(*rows, strict=True)
        )
        prev_vector, added, self.row_inserts, self.row_letter, self.row_exit = tables
        self.row_before = prev_vector[..., 0]

        # Build the block tables incrementally by prepending one row at a time.
        self.before, self.added, self.exit = (
            self.row_before.astype(np.int16),
            added[..., 0],
            self.row_exit.astype("i1"),
        )
        for _ in range(ROWS_PER_BLOCK - 1):
            self.exit = np.concatenate(
                np.take_along_axis(
                    self.exit[None], self.row_exit[:, self.before], axis=3
                )
            )
            self.added = np.concatenate(
                self.added + added[:, self.before, 0], dtype=np.int32
            )
            self.before = np.concatenate(
                self.row_before[:, self.before], dtype=np.int16
            )

    def summarize(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compose a segment's blocks, returning the preceding vector and exit states for each following vector."""
        prev_ids = np.arange(len(self.vectors))
        exits = np.tile(_STATES, (len(self.vectors), 1))
        for code in _split_into_blocks(symbols, np.array([0, len(symbols)]))[1][::-1]:
            prev_ids, exits = self.before[code, prev_ids], np.take_along_axis(
                exits, self.exit[code, prev_ids], axis=1
            )
        return prev_ids, exits

    def trace(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        entry: np.ndarray,
        next_vector: np.ndarray,
        is_last: np.ndarray,
    ) -> Edits:
        """Return each segment's edits given its entry state, following vector, and whether it ends the conversation."""
        rows, codes, block_offsets, positions = _split_into_blocks(symbols, offsets)
        n_blocks = np.diff(block_offsets)
        by_length = np.argsort(-n_blocks)
        # Step i of each pass processes block i of every segment that has one.
        steps = [
            by_length[:n]
            for n in (-n_blocks[by_length]).searchsorted(
                -np.arange(n_blocks.max(initial=0))
            )
        ]
        vectors, states = np.zeros((2, *rows.shape), np.intp)
        vector = next_vector.astype(np.intp)
        state = entry.astype(np.intp)
        for step, active in reversed(list(enumerate(steps))):
            vectors[block_offsets[active] + step, -1] = vector[active]
            vector[active] = self.before[
                codes[block_offsets[active] + step], vector[active]
            ]
        for step, active in enumerate(steps):
            block = block_offsets[active] + step
            states[block, 0] = state[active]
            state[active] = self.exit[codes[block], vectors[block, -1], state[active]]
        added_cost = np.diff(
            lengths_to_offsets(self.added[codes, vectors[:, -1]])[block_offsets]
        )
        n_padding = n_blocks * ROWS_PER_BLOCK - np.diff(offsets)
        remaining_cost = self.vectors[next_vector, state] * ~is_last
        costs = (
            added_cost
            + self.vectors[vector, entry]
            - remaining_cost
            - n_padding * self.costs.delete
        )

        for i in reversed(range(1, ROWS_PER_BLOCK)):
            vectors[:, i - 1] = self.row_before[rows[:, i], vectors[:, i]]
        for i in range(ROWS_PER_BLOCK - 1):
            states[:, i + 1] = self.row_exit[rows[:, i], vectors[:, i], states[:, i]]
        move_key = symbols, vectors.flat[positions], states.flat[positions]
        # Missing trailing rows are encoded as one extra move whose last opcode is also an insert.
        n_missing = _LACKING[state] * is_last
        ends = offsets[1:][n_missing > 0]
        incomplete = n_missing > 0
        n_edits = np.insert(self.row_inserts[move_key] + 1, ends, n_missing[incomplete])
        starts = lengths_to_offsets(n_edits)
        opcodes = np.full(starts[-1], ord("I"), np.uint8)
        row_indices = np.full(starts[-1], -1)
        opcodes[starts[1:] - 1] = np.insert(self.row_letter[move_key], ends, ord("I"))
        row_indices[starts[1:] - 1] = np.insert(np.arange(len(symbols)), ends, -1)
        turn_offset = np.repeat(
            (np.insert(move_key[2], ends, state[incomplete]) == AFTER_USER)
            - starts[:-1],
            n_edits,
        )
        roles = np.where(
            (turn_offset + np.arange(len(row_indices))) % 2, ASSISTANT, USER
        )
        return Edits(
            opcodes,
            row_indices,
            roles,
            starts[offsets + lengths_to_offsets(incomplete)],
            costs,
        )


def _split_into_blocks(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the padded blocks, their table indices, each segment's block offset, and each row's flat position."""
    block_offsets = lengths_to_offsets(-(-np.diff(offsets) // ROWS_PER_BLOCK))
    rows = np.full((block_offsets[-1], ROWS_PER_BLOCK), DOOMED)
    positions = spans_to_indices(block_offsets[:-1] * ROWS_PER_BLOCK, np.diff(offsets))
    rows.flat[positions] = symbols
    return (
        rows,
        rows @ _N_SYMBOLS ** np.arange(ROWS_PER_BLOCK)[::-1],
        block_offsets,
        positions,
    )
