"""Heuristic quality rules, applied as a cascade that stops at a document's first failure."""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from operator import eq
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.columns import SEED
from skyledger.llm.blocks import as_bytes, transform_blocks, map_blocks
from skyledger.llm.corpus import select_id_and_text

SAMPLE_ROWS = 2000

_REPEAT_NGRAM_SIZE = 5
_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_LETTER_BYTES = (ascii_lowercase + ascii_uppercase).encode() + bytes(range(0xC0, 0x100))


def _count_bytes(text: bytes, byte_set: bytes) -> int:
    return len(text) - len(text.translate(None, byte_set))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[shift:] for shift in range(_REPEAT_NGRAM_SIZE)), strict=False)
    )
    counts, n_covered, end = Counter(ngrams), 0, 0
    if len(counts) < len(ngrams):
        for start in (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1):
            n_covered = n_covered + start + _REPEAT_NGRAM_SIZE - max(start, end)
            end = start + _REPEAT_NGRAM_SIZE
    return n_covered


class TextMetrics(dict):
    """Metrics for one UTF-8 ``text``, keyed by name, computed lazily and cached.

    ``n_words`` counts words separated by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_capitals`` counts A-Z, and ``n_letters`` counts ASCII letters
    and all non-ASCII characters. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_stutters``
    counts words equal to the previous word, and ``n_repeat_words`` counts words in 5-grams that occur more than once.
    """

    _RECIPES: Mapping[str, Callable] = {
        "words": lambda metrics: metrics["text"].split(),
        "n_words": lambda metrics: len(metrics["words"]),
        "word_chars": lambda metrics: len(
            metrics["text"].translate(None, _SPACES_AND_CONTINUATIONS)
        ),
        "n_symbols": lambda metrics: _count_bytes(metrics["text"], b"#*$%&|<>"),
        "n_capitals": lambda metrics: _count_bytes(
            metrics["text"], ascii_uppercase.encode()
        ),
        "n_letters": lambda metrics: _count_bytes(metrics["text"], _LETTER_BYTES),
        "n_lines": lambda metrics: metrics["text"].count(b"\n") + 1,
        "n_dup_lines": lambda metrics: _count_duplicate_lines(metrics["text"]),
        "n_stutters": lambda metrics: sum(
            map(eq, metrics["words"], metrics["words"][1:])
        ),
        "n_repeat_words": lambda metrics: _count_repeated_words(metrics["words"]),
    }

    def __missing__(self, name: str):
        return self.setdefault(name, self._RECIPES[name](self))


class QualityRule(NamedTuple):
    """A named predicate that returns true for documents to reject."""

    name: str
    rejects: Callable[[TextMetrics], bool]


RULES = (
    QualityRule("too_few_words", lambda metrics: metrics["n_words"] < 10),
    QualityRule(
        "repeated_phrases",
        lambda metrics: 100 * metrics["n_repeat_words"] > 20 * metrics["n_words"],
    ),
    QualityRule(
        "repeated_lines",
        lambda metrics: metrics["n_dup_lines"] > 0.5 * metrics["n_lines"],
    ),
    QualityRule(
        "stuttering", lambda metrics: metrics["n_stutters"] > 0.4 * metrics["n_words"]
    ),
    QualityRule(
        "many_symbols", lambda metrics: metrics["n_symbols"] > 0.2 * metrics["n_words"]
    ),
    QualityRule(
        "shouting", lambda metrics: metrics["n_capitals"] > 0.7 * metrics["n_letters"]
    ),
    QualityRule(
        "few_letters",
        lambda metrics: metrics["n_letters"] < 0.4 * metrics["word_chars"],
    ),
    QualityRule(
        "odd_word_length",
        lambda metrics: not 1.5 * metrics["n_words"]
        <= metrics["word_chars"]
        <= 25 * metrics["n_words"],
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the ``TextMetrics`` named in ``report``, ``kept`` and a nullable ``rejected_by`` per row.

    Rules run in the order chosen by ``plan_cascade``. The order affects the cost and which of several failing rules is
    reported, but never ``kept``. Null text is treated as empty, which the default rules reject. Each row is evaluated
    on its full text alone, so null and duplicate ids pass through. Empty input gives an empty result.
    """
    cascade = plan_cascade(docs, rules, sample_rows)

    def evaluate_batch(texts: pa.Array) -> Iterator[tuple]:
        rows = []
        for metrics in (TextMetrics(text=text) for text in as_bytes(texts)):
            failed_rule = first_failed_rule(cascade, metrics)
            rows.append(
                (*(metrics[name] for name in report), failed_rule is None, failed_rule)
            )
        return zip(*rows, strict=True)

    output_schema = ", ".join(
        [*(f"{name} bigint" for name in report), "kept boolean, rejected_by string"]
    )
    return map_blocks(select_id_and_text(docs), lambda: evaluate_batch, output_schema)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Filter to the rows that pass ``evaluate_quality``, preserving all columns and without a shuffle."""
    cascade = plan_cascade(docs, rules, sample_rows)

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = (
            text.decode(errors="replace").encode() for text in as_bytes(batch["text"])
        )
        return batch.filter(
            [not first_failed_rule(cascade, TextMetrics(text=text)) for text in texts]
        )

    return transform_blocks(docs, filter_batch)


def first_failed_rule(
    cascade: Sequence[QualityRule], metrics: TextMetrics
) -> str | None:
    """Return the name of the first rule that rejects the document, or None. Later rules are not evaluated."""
    return next((rule.name for rule in cascade if rule.rejects(metrics)), None)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[QualityRule]:
    """Order the rules by rejections per second, profiled on the executors over about ``sample_rows`` sampled rows."""

    def profile_rules(texts: pa.Array) -> tuple[list, list]:
        rejections = [[] for _ in texts]
        seconds = [[] for _ in texts]
        for row, text in enumerate(as_bytes(texts)):
            for rule in rules:
                start_time = time.perf_counter()
                rejections[row].append(bool(rule.rejects(TextMetrics(text=text))))
                seconds[row].append(time.perf_counter() - start_time)
        return rejections, seconds

    sample_df = select_id_and_text(
        docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), SEED)
    )
    profile_df = map_blocks(
        sample_df,
        lambda: profile_rules,
        "verdicts array<boolean>, seconds array<double>",
        keep=(),
    )
    total_seconds = F.array(
        *(F.sum(F.col("seconds")[index]) for index in range(len(rules)))
    )
    outcomes = (
        profile_df.groupBy("verdicts")
        .agg(F.count("*").alias("n"), total_seconds.alias("seconds"))
        .collect()
    )
    costs = [
        sum(outcome.seconds[index] for outcome in outcomes)
        for index in range(len(rules))
    ]
    return [
        rules[index]
        for index in order_rules_by_efficiency(
            {tuple(row.verdicts): row.n for row in outcomes}, costs
        )
    ]


def order_rules_by_efficiency(
    outcomes: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Return rule indices, ordered greedily by rejections per unit cost among documents that pass the earlier rules.

    ``outcomes`` maps each tuple of per-rule rejection flags to its document count. Ties go to the cheaper rule, then
    to the lower index.
    """
    order = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)
    while remaining:
        efficiencies = [
            sum(n for flags, n in outcomes.items() if flags[rule])
            / max(costs[rule], 1e-9)
            for rule in remaining
        ]
        order.append(remaining.pop(efficiencies.index(max(efficiencies))))
        outcomes = {flags: n for flags, n in outcomes.items() if not flags[order[-1]]}
    return order
