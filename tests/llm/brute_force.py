"""Brute-force reference implementations of the corpus operators, for one text or a list of texts in id order."""

import hashlib
import re
from collections import Counter

import numpy as np
import xxhash

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def normalize_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def license_report(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = {
        start: label
        for phrase, label in LICENSE_PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + phrase.count(" ") + 1] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def find_base_secrets(text: str | None) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def simhash(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes: list[int], edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints: list[int], radius: int):
    """Yield the index pairs of all fingerprints whose Hamming distance is at most `radius`."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    for i, value in enumerate(values):
        for j in np.flatnonzero(
            np.bitwise_count(values[:i] ^ value) <= radius
        ).tolist():
            yield i, j


def remove_duplicate_spans(texts: list[str | None], window: int) -> list[list[str]]:
    """Return the words of each text after removing previously seen spans of `window` words."""
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for position, word in enumerate(words) if position not in removed]
        )
    return deduplicated


def best_fit_decreasing(lengths, capacity: int) -> int:
    """Return the number of bins used by standard best-fit decreasing."""
    bins_by_free_space = Counter()
    for length in sorted(lengths, reverse=True):
        free_space = next(
            (space for space in range(length, capacity) if bins_by_free_space[space]),
            capacity,
        )
        bins_by_free_space[free_space] -= 1
        bins_by_free_space[free_space - length] += 1
    return -bins_by_free_space[capacity]


def hard_negatives(
    points: dict[int, tuple[int, list[int]]],
    anchors,
    positives: int = 5,
    negatives: int = 10,
) -> list:
    """Mine hard negatives for each anchor. `points` maps each id to its label and integer vector."""
    triplets = []
    for anchor in anchors:
        label, vector = points[anchor]
        scores = {
            other: sum(map(int.__mul__, vector, points[other][1]))
            for other in points
            if other != anchor
        }
        ranked = sorted(
            scores, key=lambda other, scores=scores: (-scores[other], other)
        )
        for positive in [other for other in ranked if points[other][0] == label][
            :positives
        ]:
            pos_score = scores[positive]
            candidates = [
                n
                for n in ranked
                if points[n][0] != label
                and 30 * pos_score <= 100 * scores[n] <= 90 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, n, pos_score, scores[n])
                for rank, n in enumerate(candidates[:negatives], start=1)
            ]
    return sorted(triplets)


def find_conversation_errors(messages: list[tuple[str, str]]) -> list[str | None]:
    errors, seen = [], set()
    for role, text in messages:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in seen
        errors.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else "truncated" if last_char not in ".!?" else None
            )
        )
        seen.add((role, text))
    return errors


def repair_conversation(
    rows: list[tuple], rerole=1, delete=2, insert=5, truncated=5
) -> tuple:
    """Return the repair report for one conversation's (turn, role, text) rows, using backward dynamic programming."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    messages = [row[1:] for row in rows]
    turns = {row[0] for row in rows} - {None}
    errors = find_conversation_errors(messages)
    transitions = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    def prepend_edit(suffix: tuple, cost: int, op: str, *lines: str) -> tuple:
        return suffix[0] + cost, op + suffix[1], (*lines, *suffix[2])

    def with_inserts(best: dict) -> dict:
        for _ in range(3):
            best = {
                state: min(
                    best[state],
                    prepend_edit(best[next_role[0]], insert, "I", f"{next_role}:"),
                )
                for state, next_role in transitions.items()
            }
        return best

    best = with_inserts(
        {state: (0 if state in ("", "a") else 10**9, "", ()) for state in transitions}
    )
    for (role, text), error in zip(messages[::-1], errors[::-1], strict=True):
        candidates, penalty = {
            state: [prepend_edit(best[state], delete, "D")] for state in transitions
        }, truncated * (error == "truncated")
        for state, next_role in (
            transitions.items() if error in (None, "truncated") else ()
        ):
            candidates[state].append(
                prepend_edit(
                    best[next_role[0]], penalty + rerole, "R", f"{next_role}:{text}"
                )
            )
            if role[:1] == next_role[0] or (state, role[:1]) == ("", "s"):
                candidates[state].append(
                    prepend_edit(best[role[0]], penalty, "K", f"{role}:{text}")
                )
        best = with_inserts({state: min(candidates[state]) for state in transitions})
    cost, edit_script, repaired = best[""]
    n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au")
        for a, b in zip(messages, messages[1:])
    )
    error_counts = [
        errors.count(error) for error in ("blank", "duplicate", "truncated")
    ]
    return (
        n_missing_turns,
        *error_counts,
        n_invalid_transitions,
        cost,
        edit_script,
        sha256("\n".join(repaired)),
    )
