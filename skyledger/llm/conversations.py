"""Repair chat logs so that each has an optional system turn followed by user/assistant turn pairs.

Rows are sorted once and split into blocks of bounded size. A *segment* is a conversation's rows within one block. Most
conversations fit in one segment and are repaired locally. Conversations at block boundaries, including all that are
longer than a block, exchange context through small per-segment summaries, so their segments are also repaired in
parallel.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.functions.sql import aggregate
from skyledger.llm.blocks import blocks, lengths_to_offsets
from skyledger.llm.repair_tables import (
    ASSISTANT,
    DOOMED,
    END,
    OTHER,
    START,
    SYSTEM,
    TRUNCATED,
    USER,
    RepairCosts,
    RepairTables,
)
from skyledger.runtime import stage

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = [".", "!", "?"]
_ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
_VALID_TRANSITIONS = [(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)]
_TURNS_SCHEMA = "turns array<struct<turn: bigint, role: string, text: string>>"
_REPAIRS_SCHEMA = f"{', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}, audit string, {_TURNS_SCHEMA}"
# Context a segment needs from the rest of its conversation, with the defaults for a single-segment conversation.
_SINGLE_SEGMENT_CONTEXT = {
    "entry": f"{START}L",
    "after": f"{END}L",
    "is_last": "true",
    "previous_role": "bigint(NULL)",
    "previous_turn": "bigint(NULL)",
    "seen": "CAST(NULL AS array<int>)",
}


def repair_conversations(
    rows: DataFrame, costs: RepairCosts = RepairCosts()
) -> DataFrame:
    """Repair conversations, returning ``COUNT_COLUMNS``, ``audit`` and ``turns`` for each segment.

    Each ``conv_id`` has one or more output rows, whose order is given by ``segment``. Input rows have ``conv_id``,
    ``turn``, ``role`` and ``text``, and are processed in turn order. Only a row's first defect is counted: *blank* (only
    whitespace), *duplicate* (same role and text as an earlier row) or *truncated* (doesn't end in ``.``, ``!`` or
    ``?``). ``gaps`` counts skipped turn numbers and ``illegal`` counts invalid role transitions. Roles are identified by
    their first letter. ``audit`` is the minimum-cost edit script, with ties broken in ASCII order and one letter per
    edit: Keep, Rerole, Delete (always applied to blank and duplicate rows) and Insert (an empty, unnumbered turn).
    ``turns`` holds the repaired turns. ``is_whole`` marks segments guaranteed to contain their entire conversation.

    Null roles and texts are treated as empty, null turns sort first, and rows with a null ``conv_id`` form one
    conversation. Ties on turn are broken by role, text prefix and text hash. Texts of any length are compared in full,
    using SHA-256 across segments. Other columns are ignored. Empty input produces empty output.
    """
    sanitized_columns = (
        f"make_valid_utf8(coalesce(string({name}), '')) AS {name}"
        for name in ("role", "text")
    )
    turns = rows.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        *sanitized_columns,
        "monotonically_increasing_id() AS copy",
    )
    # The last key lets the sort split identical rows across partitions. The hash keeps full texts off the driver.
    sort_keys = [
        "conv_id",
        "turn",
        "role",
        F.left("text", F.lit(64)),
        F.xxhash64("text"),
        "copy",
    ]
    sorted_turns = turns.orderBy(sort_keys).drop("copy")
    key_ddl = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    segmented = sorted_turns.mapInArrow(
        lambda batches: map(_build_segments, blocks(batches)),
        f"{key_ddl}, is_whole boolean, {_TURNS_SCHEMA}",
    )
    segments = stage(segmented.withColumn("segment", F.monotonically_increasing_id()))

    tables = rows.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(RepairTables(costs))
    )
    whole_segments = segments.where("is_whole").withColumns(
        {name: F.expr(value) for name, value in _SINGLE_SEGMENT_CONTEXT.items()}
    )
    output_schema = f"{key_ddl}, segment bigint, {_REPAIRS_SCHEMA}"
    whole_repairs = whole_segments.mapInArrow(
        partial(_repair_batches, tables), output_schema
    )
    boundary_repairs = _add_segment_context(
        segments.where("NOT is_whole"), tables
    ).mapInArrow(partial(_repair_batches, tables), output_schema)
    return whole_repairs.withColumn("is_whole", F.lit(True)).unionByName(
        boundary_repairs.withColumn("is_whole", F.lit(False))
    )


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output to one row per turn. ``segment`` and ``place`` give the turn order."""
    rows = segments.selectExpr(
        "conv_id", "segment", "posexplode(turns) AS (place, row)"
    )
    return rows.select("conv_id", "segment", "place", "row.*")


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output to ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256`` per ``conv_id``.

    The digest covers the turns formatted as ``role:text`` and joined by newlines. Unlike the repair itself, it can't be
    computed in parallel, so a long conversation streams through a single task, one segment at a time.
    """
    lines_expr = "transform(turns, row -> concat(row.role, ':', row.text)) AS lines"
    segment_lines = segments.selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", lines_expr, "segment", "is_whole"
    )
    digest_expr = r"sha2(array_join(lines, '\n'), 256) AS repaired_sha256"
    whole_reports = segment_lines.where("is_whole").selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", digest_expr
    )
    schema = whole_reports.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record.as_py() for batch in batches for record in batch.to_struct_array()
        )
        for conv_id, group in groupby(records, key=lambda record: record["conv_id"]):
            totals, audits, sha256, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for record in group:
                totals = {name: total + record[name] for name, total in totals.items()}
                audits.append(record["audit"])
                if record["lines"]:
                    sha256.update((separator + "\n".join(record["lines"])).encode())
                    separator = "\n"
            report = {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": sha256.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([report], arrow_schema)

    sorted_segments = (
        segment_lines.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return whole_reports.unionByName(sorted_segments.mapInArrow(merge_segments, schema))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode("encode").indices.to_numpy()


def _build_segments(block: pa.RecordBatch) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(_dictionary_encode(block["conv_id"]), prepend=-1))
    turns = pa.ListArray.from_arrays(
        [*starts, len(block)], block.select(["turn", "role", "text"]).to_struct_array()
    )
    is_whole = (starts > 0) & (starts < starts[-1])
    return pa.record_batch(
        [block["conv_id"].take(starts), is_whole, turns],
        ["conv_id", "is_whole", "turns"],
    )


class _SegmentRows:
    """The flattened rows of a batch of segments, with their defect flags and repair table symbols."""

    def __init__(self, segments: pa.RecordBatch):
        self.bounds = lengths_to_offsets(segments["turns"].value_lengths().to_numpy())
        self.turn, self.role, self.text = segments["turns"].flatten().flatten()
        initials = pa.array([role[0] for role in _ROLES.values()])
        self.kind = (
            pc.index_in(pc.utf8_slice_codeunits(self.role, 0, 1), initials)
            .fill_null(OTHER)
            .to_numpy()
        )

        segment_indices = np.repeat(np.arange(len(segments)), np.diff(self.bounds))
        is_duplicate = np.full(len(segment_indices), True)
        is_duplicate[
            np.unique(
                [
                    segment_indices,
                    _dictionary_encode(self.role),
                    _dictionary_encode(self.text),
                ],
                axis=1,
                return_index=True,
            )[1]
        ] = False
        n_seen = segments["seen"].value_lengths().fill_null(0).to_numpy()
        is_duplicate[
            self.bounds[:-1].repeat(n_seen) + segments["seen"].flatten().to_numpy()
        ] = True

        last_char = pc.utf8_slice_codeunits(pc.ascii_rtrim(self.text, _WHITE_SPACE), -1)
        self.blank = pc.equal(last_char, "").to_numpy(False)
        self.duplicate = is_duplicate & ~self.blank
        self.truncated = ~(
            is_duplicate
            | self.blank
            | pc.is_in(last_char, pa.array(_SENTENCE_ENDS)).to_numpy(False)
        )
        self.symbols = np.where(
            is_duplicate | self.blank, DOOMED, self.kind + TRUNCATED * self.truncated
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def preceding(self, values: pa.Array, fill_values: pa.Array) -> pa.Array:
        """Lag ``values`` by one row, using ``fill_values`` for the first row of each segment."""
        indices = np.arange(len(values)) - 1
        indices[self.bounds[:-1]] = len(values) + np.arange(len(fill_values))
        return pa.concat_arrays([values, fill_values]).take(indices)


def _add_segment_context(segments: DataFrame, tables: Broadcast) -> DataFrame:
    """Add the context columns that each segment needs from the other segments of its conversation."""
    # Deduplicate within each segment first, so even a heavily repeated line has only one row per segment.
    rows = segments.selectExpr(
        "conv_id", "segment", "posexplode(turns) AS (place, row)"
    )
    line_digest = (
        "unhex(sha2(concat(length(row.role), ':', row.role, row.text), 256)) AS line"
    )
    first_occurrences = aggregate(
        rows, ["conv_id", line_digest, "segment"], {"place": "min(place)"}
    )
    flagged = first_occurrences.selectExpr(
        "*", "segment > min(segment) OVER (PARTITION BY conv_id, line) AS is_later"
    )
    seen = aggregate(
        flagged.where("is_later"), ["segment"], {"seen": "collect_list(place)"}
    )
    segments = segments.join(seen, "segment", "left")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair_tables = cloudpickle.loads(tables.value)
        for batch in batches:
            rows = _SegmentRows(batch)
            before, exits = zip(
                *map(
                    repair_tables.summarize, np.split(rows.symbols, rows.bounds[1:-1])
                ),
                strict=True,
            )
            summaries = [
                summary.tobytes()
                for summary in np.dstack([before, exits]).astype("<i2")
            ]
            last_row_columns = [
                pa.array(rows.kind[rows.bounds[1:] - 1], pa.int64()),
                rows.turn.take(rows.bounds[1:] - 1),
            ]
            yield pa.record_batch(
                [batch["conv_id"], batch["segment"], summaries, *last_row_columns],
                summary_columns,
            )

    def propagate_context(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("segment")
        transitions = [
            np.frombuffer(summary.as_buffer(), "<i2").reshape(-1, 5)
            for summary in summaries["summary"]
        ]
        after, entry = [END], [START]
        for transition in transitions[:0:-1]:
            after.append(int(transition[after[-1], 0]))
        for transition, vector in zip(transitions[:-1], after[:0:-1], strict=True):
            entry.append(int(transition[vector, 1 + entry[-1]]))
        previous_indices = pa.array([None, *range(len(transitions) - 1)], pa.int64())
        columns = {
            "entry": entry,
            "after": after[::-1],
            "is_last": np.arange(len(transitions)) == len(transitions) - 1,
        }
        context = {
            f"previous_{name}": summaries[name].take(previous_indices)
            for name in ("role", "turn")
        }
        return pa.table({"segment": summaries["segment"], **columns, **context})

    summary_columns = ["conv_id", "segment", "summary", "role", "turn"]
    summary_schema = (
        segments.selectExpr(
            *summary_columns[:2], "binary(NULL)", "bigint(NULL)", "bigint(NULL)"
        )
        .toDF(*summary_columns)
        .schema
    )
    context_schema = "segment bigint, entry bigint, after bigint, is_last boolean, previous_role bigint, previous_turn bigint"
    return segments.join(
        segments.mapInArrow(summarize, summary_schema)
        .groupBy("conv_id")
        .applyInArrow(propagate_context, context_schema),
        "segment",
    )


def _repair_batches(
    tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    repair_tables = cloudpickle.loads(tables.value)
    is_legal = np.zeros((OTHER + 2, OTHER + 1), bool)
    # The last row of the transition matrix represents the start of a conversation, which any role may follow.
    is_legal[-1] = is_legal[*zip(*_VALID_TRANSITIONS, strict=True)] = True
    for batch in batches:
        rows = _SegmentRows(batch)
        context = (
            batch[name].to_numpy(False) for name in ("entry", "after", "is_last")
        )
        edits = repair_tables.trace(rows.symbols, rows.bounds, *context)
        turn_deltas = (
            pc.subtract(rows.turn, rows.preceding(rows.turn, batch["previous_turn"]))
            .fill_null(0)
            .to_numpy()
        )
        previous_roles = (
            rows.preceding(pa.array(rows.kind, pa.int64()), batch["previous_role"])
            .fill_null(-1)
            .to_numpy()
        )
        is_illegal = ~is_legal[previous_roles, rows.kind]
        defects = (
            np.maximum(turn_deltas - 1, 0),
            rows.blank,
            rows.duplicate,
            rows.truncated,
            is_illegal,
        )

        in_output = edits.letter != ord("D")
        source_indices = pa.array(edits.row[in_output], mask=edits.row[in_output] < 0)
        is_kept = edits.letter[in_output] == ord("K")
        roles = pc.if_else(
            is_kept,
            rows.role.take(source_indices),
            pa.array(_ROLES.values()).take(edits.role[in_output]),
        )
        fields = {
            "turn": rows.turn.take(source_indices),
            "role": roles,
            "text": rows.text.take(source_indices).fill_null(""),
        }
        turns = pa.ListArray.from_arrays(
            lengths_to_offsets(in_output)[edits.bounds],
            pa.record_batch(fields).to_struct_array(),
        )
        audits = pa.StringArray.from_buffers(
            len(batch), *map(pa.py_buffer, (edits.bounds.astype("i4"), edits.letter))
        )
        columns = [
            batch["conv_id"],
            batch["segment"],
            *map(rows.totals, defects),
            edits.costs,
            audits,
            turns,
        ]
        yield pa.record_batch(
            columns, ["conv_id", "segment", *COUNT_COLUMNS, "audit", "turns"]
        )
