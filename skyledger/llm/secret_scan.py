"""Detect and redact credentials using rules for high-confidence matches and a character CNN for other candidates."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger.columns import SEED
from skyledger.functions.stats import ticket
from skyledger.llm import char_cnn
from skyledger.llm.blocks import (
    blocks,
    transform_blocks,
    map_blocks,
    lengths_to_offsets,
    reduce_segments,
)
from skyledger.llm.calibration import fit_platt, sigmoid, threshold_for_recall
from skyledger.llm.corpus import select_id_and_text, sanitized_text
from skyledger.llm.secret_examples import generate_synthetic_findings
from skyledger.llm.secret_rules import (
    CANDIDATE_KINDS,
    PREFILTER_PATTERN,
    Span,
    base_spans,
    base_values,
    find_candidate_spans,
    in_order,
    drop_contained_spans,
)
from skyledger.operators.grouped import sum_over_partitions
from skyledger.runtime import releasing_stages, stage

PLACEHOLDER = "[REDACTED]"
FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_HOLDOUT_FRACTION = 0.2
_CANDIDATE_BATCH_SIZE = 2**14
# Training task count and size both scale with the square root of the number of findings, up to a maximum task size.
_FINDINGS_FOR_ONE_TASK = 500
_MAX_FINDINGS_PER_TASK = 50_000
# Raw holdout scores are rounded to this many decimals, so the histogram size doesn't grow with the corpus.
_SCORE_DECIMALS = 2


class Finding(NamedTuple):
    """A candidate secret with its surrounding context."""

    kind: str
    before: str
    value: str
    after: str


@dataclass(frozen=True)
class SecretSettings:
    """Settings to pretrain for ``steps`` on ``starter_rows`` synthetic findings and fine-tune for ``passes`` epochs."""

    starter_rows: int = 8000
    recall: float = 0.98
    steps: int = 400
    passes: int = 3
    learning_rate: float = 0.01
    refining_rate: float = 0.002
    seed: int = SEED


@dataclass(frozen=True)
class SecretModel:
    """CNN weights, Platt scaling parameters that map scores to log odds, and a threshold per candidate kind."""

    weights: char_cnn.Weights
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret."""
        slope, intercept = self.calibration
        return sigmoid(slope * _raw_scores(self.weights, findings) + intercept)

    def scan(
        self, texts: pa.Array, rules: Callable[[str], list[Span]] = base_spans
    ) -> list[list[Span]]:
        """Return each text's ``rules`` matches, plus model-accepted candidates not contained in another span."""
        texts_by_row = _prefilter_texts(texts)
        candidates = [
            (row, span)
            for row, text in texts_by_row.items()
            for span in find_candidate_spans(text)
        ]
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            batch = candidates[start : start + _CANDIDATE_BATCH_SIZE]
            probabilities = self.probabilities(
                [_span_to_finding(texts_by_row[row], span) for row, span in batch]
            )
            for (row, span), probability in zip(batch, probabilities, strict=True):
                if probability >= self.thresholds[span.kind]:
                    spans_by_row[row].append(span)
        for row, text in texts_by_row.items():
            rule_spans = rules(text)
            spans_by_row[row] = in_order(
                rule_spans + drop_contained_spans(spans_by_row[row], rule_spans)
            )
        return spans_by_row


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row, with spans as (``kind``, ``start``, ``end``) sorted by start, then kind.

    Offsets are in code points, and ends are exclusive. The rule-based kinds ``assign``, ``access`` and ``hex`` don't
    depend on the model, which adds ``keyed`` and ``token``. An ``assign`` span covers both the key and the value.
    Null and empty texts have no spans; long texts and candidates are not truncated. There is no shuffle, so null and
    duplicate ids pass through. Empty input produces empty output.
    """
    output_schema = "spans array<struct<kind: string, start: int, end: int>>"
    return map_blocks(
        select_id_and_text(docs),
        lambda: lambda texts: [model.scan(texts)],
        output_schema,
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret detected by ``find_secrets`` with ``placeholder``, preserving all rows and columns.

    Assignment keys are not redacted, and null texts stay null. If an integer ``n_chars`` column exists, it is updated
    to the new length of each redacted text.
    """
    has_n_chars = "n_chars" in docs.columns and isinstance(
        docs.schema["n_chars"].dataType, IntegralType
    )

    def replace_values(
        block: pa.RecordBatch, name: str, mask: list[bool], values: list
    ) -> pa.RecordBatch:
        column = pc.replace_with_mask(
            block[name], pa.array(mask), pa.array(values, block[name].type)
        )
        return block.set_column(
            block.schema.get_field_index(name), block.schema.field(name), column
        )

    def redact_block(block: pa.RecordBatch) -> pa.RecordBatch:
        matches = model.scan(block["text"], base_values)
        has_secret = [bool(spans) for spans in matches]
        texts = [
            _redact(block["text"][row].as_py(), spans, placeholder)
            for row, spans in enumerate(matches)
            if spans
        ]
        block = replace_values(block, "text", has_secret, texts)
        return (
            replace_values(block, "n_chars", has_secret, [len(text) for text in texts])
            if has_n_chars
            else block
        )

    return transform_blocks(
        docs.withColumn("text", F.when(F.col("text").isNotNull(), sanitized_text())),
        redact_block,
    )


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Label the unambiguous candidates in a corpus, returning rows with ``FINDINGS_SCHEMA``.

    Candidates that also match a rule are positives. The local part and domain of an email address are negatives.
    """

    def label_text(text: str) -> Iterator[tuple]:
        rule_spans = {(span.start, span.end) for span in base_values(text)}
        for span in find_candidate_spans(text):
            finding = _span_to_finding(text, span)
            is_secret = (span.start, span.end) in rule_spans
            in_email = (
                finding.before.endswith("@") or finding.after.startswith("@")
            ) and ":" not in finding.before
            if is_secret or in_email:
                yield *finding, is_secret

    def label_block(texts: pa.Array) -> list[list]:
        texts_by_row = _prefilter_texts(texts)
        return [
            [
                list(label_text(texts_by_row[row])) if row in texts_by_row else None
                for row in range(len(texts))
            ]
        ]

    labelled = map_blocks(
        select_id_and_text(docs),
        lambda: label_block,
        f"findings array<struct<{FINDINGS_SCHEMA}>>",
        keep=(),
    )
    return labelled.select(F.inline("findings"))


def train_secret_model(
    findings: DataFrame | None = None, settings: SecretSettings = SecretSettings()
) -> SecretModel:
    """Train a model on synthetic examples and any labelled ``findings`` (``FINDINGS_SCHEMA``), ignoring rows with nulls.

    20% of the examples are held out for calibration and threshold selection. The threshold for each candidate kind is
    0.5, or lower if needed to reach the target ``recall`` for that kind.
    Findings stay on the executors; only weights and score counts are collected to the driver.
    """
    examples = list(_synthetic_examples(settings))
    order = np.random.default_rng(settings.seed).permutation(len(examples))
    splits = np.split(order, [round(_HOLDOUT_FRACTION * len(order))])
    holdout, training = ([examples[i] for i in indices] for indices in splits)
    synthetic = _encode_examples(training)
    score_counts = []
    weights = char_cnn.train(
        synthetic, settings.steps, settings.learning_rate, settings.seed
    )
    if findings is not None:
        columns = [*Finding._fields, "is_secret"]
        with releasing_stages(findings.sparkSession):
            deduplicated = findings.select(columns).dropna().distinct()
            labelled = stage(
                deduplicated.withColumn(
                    "ticket", F.expr(ticket(columns, settings.seed))
                )
            )
            weights = _fine_tune_distributed(
                labelled.filter(labelled.ticket >= _HOLDOUT_FRACTION),
                weights,
                synthetic,
                settings,
            )
            score_counts = _count_scores(
                labelled.filter(labelled.ticket < _HOLDOUT_FRACTION), weights
            )

    score_counts += [
        (*scored, 1) for scored in zip(*_score_examples(holdout, weights), strict=True)
    ]
    kinds, labels, scores, counts = map(np.array, zip(*score_counts, strict=True))
    slope, intercept = fit_platt(scores, labels, counts)
    probabilities = sigmoid(slope * scores + intercept)
    positive_masks = {kind: labels & (kinds == kind) for kind in CANDIDATE_KINDS}
    thresholds = {
        kind: min(
            0.5,
            threshold_for_recall(probabilities[mask], settings.recall, counts[mask]),
        )
        for kind, mask in positive_masks.items()
    }
    return SecretModel(weights, (slope, intercept), thresholds)


def _fine_tune_distributed(
    findings: DataFrame,
    weights: char_cnn.Weights,
    synthetic: char_cnn.LabelledExamples,
    settings: SecretSettings,
) -> char_cnn.Weights:
    """Fine-tune by parameter averaging: each epoch, every task trains from the same weights on its own shard."""
    if (n_findings := findings.count()) == 0:
        return weights
    n_tasks = math.ceil(
        max(
            math.sqrt(n_findings / _FINDINGS_FOR_ONE_TASK),
            n_findings / _MAX_FINDINGS_PER_TASK,
        )
    )
    shards = findings.repartitionById(
        n_tasks, F.pmod(F.hash("ticket"), F.lit(n_tasks))
    ).sortWithinPartitions("ticket")
    end_offsets = np.cumsum([value.size for value in weights.values()])
    for epoch in range(settings.passes):
        lr = settings.refining_rate * (1 - epoch / settings.passes)
        totals = sum_over_partitions(
            shards,
            partial(
                _fine_tune_on_shard, weights, synthetic, lr, [settings.seed, epoch]
            ),
        )
        means = np.split((totals / n_findings).astype(np.float32), end_offsets[:-1])
        weights = {
            name: mean.reshape(weights[name].shape)
            for name, mean in zip(weights, means, strict=True)
        }
    return weights


def _fine_tune_on_shard(
    weights: char_cnn.Weights,
    synthetic: char_cnn.LabelledExamples,
    lr: float,
    seed: list,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Fine-tune on a shard for one epoch and return the flattened weights multiplied by the shard's row count."""
    block_sizes = []

    def iter_examples() -> Iterator[char_cnn.LabelledExamples]:
        for block in blocks(batches, "value"):
            block_sizes.append(len(block))
            yield _encode_examples(_to_labelled_findings(block))

    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    tuned_weights = char_cnn.fine_tune(weights, iter_examples(), synthetic, lr, rng)
    return sum(block_sizes) * np.concatenate(
        [value.ravel() for value in tuned_weights.values()], dtype=np.float64
    )


def _count_scores(findings: DataFrame, weights: char_cnn.Weights) -> list[tuple]:
    """Count findings by kind, label and rounded raw score."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "value"):
            yield pa.record_batch(
                list(_score_examples(_to_labelled_findings(block), weights)),
                ["kind", "is_secret", "score"],
            )

    scored = findings.mapInArrow(
        score_batches, "kind string, is_secret boolean, score double"
    )
    return sorted(
        scored.groupBy("kind", "is_secret", F.round("score", _SCORE_DECIMALS))
        .count()
        .collect()
    )


def _to_labelled_findings(block: pa.RecordBatch) -> list[tuple[Finding, bool]]:
    findings = map(Finding, *(block[name].to_pylist() for name in Finding._fields))
    return list(zip(findings, block["is_secret"].to_pylist(), strict=True))


def _encode_examples(
    examples: Sequence[tuple[Finding, bool]],
) -> char_cnn.LabelledExamples:
    findings, labels = zip(*examples, strict=True)
    inputs = [char_cnn.windows(*finding[1:]) for finding in findings]
    symbols = char_cnn.encode_windows(
        [window for windows in inputs for window in windows]
    )
    return char_cnn.LabelledExamples(
        symbols, np.array([len(windows) for windows in inputs]), np.array(labels)
    )


def _score_examples(
    examples: Sequence[tuple[Finding, bool]], weights: char_cnn.Weights
) -> tuple[list, list, np.ndarray]:
    findings, labels = zip(*examples, strict=True)
    return (
        [finding.kind for finding in findings],
        list(labels),
        _raw_scores(weights, findings),
    )


def _synthetic_examples(settings: SecretSettings) -> Iterator[tuple[Finding, bool]]:
    """Yield the labelled candidates that start within each synthetic value, extracted the same way as at scan time."""
    for before, value, after, is_secret in generate_synthetic_findings(
        settings.starter_rows, settings.seed
    ):
        text = before + value + after
        for span in find_candidate_spans(text):
            if len(before) <= span.start < len(before) + len(value):
                yield _span_to_finding(text, span), is_secret


def _prefilter_texts(texts: pa.Array) -> dict[int, str]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    return dict(zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True))


def _span_to_finding(text: str, span: Span) -> Finding:
    kind, start, end = span
    before = text[max(start - char_cnn.BEFORE, 0) : start]
    after = text[end : end + char_cnn.AFTER]
    return Finding(kind, before, text[start:end], after)


def _raw_scores(weights: char_cnn.Weights, findings: Sequence[Finding]) -> np.ndarray:
    """Return the mean logit over each candidate's windows."""
    inputs = [char_cnn.windows(*finding[1:]) for finding in findings]
    logits = char_cnn.compute_logits(
        weights,
        char_cnn.encode_windows([window for windows in inputs for window in windows]),
    )
    window_counts = [len(windows) for windows in inputs]
    return reduce_segments(logits, lengths_to_offsets(window_counts)) / window_counts


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
