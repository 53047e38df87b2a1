"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.columns import SEED
from skyledger.functions.sql import with_columns
from skyledger.llm.blocks import WordBuffer, blocks, map_blocks
from skyledger.llm.boosted_classifier import BoostedClassifier, fit_classifier
from skyledger.llm.calibration import fit_isotonic
from skyledger.llm.corpus import select_id_and_text
from skyledger.llm.toxicity_features import (
    STRENGTH_TIERS,
    Lexicon,
    compute_dense_features,
    normalize_words,
    extract_terms,
)
from skyledger.operators.sampling import deterministic_sample
from skyledger.runtime import releasing_stages, stage

THRESHOLD = 0.7

# A document adds one vote to a term for each distinct word that matches it, up to this cap.
_MAX_VOTES = 3
# Smoothing prior: every term starts with this many non-toxic votes, so rare terms can't get a high strength.
_PRIOR_VOTES = 4
# Texts are near-duplicates if their bottom-k MinHash sketches of five-word shingles overlap by at least this fraction.
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 64
_MIN_RESEMBLANCE = 0.8
# Total weight of a near-duplicate cluster. Integer weights make sums independent of row order.
_FAMILY_WEIGHT = 2**20


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. Training uses a uniform sample of at most ``max_rows`` labelled documents, untruncated.

    The lexicon includes every term that meets the minimum strength. Training fails if there are more than
    ``max_terms`` terms, each of which takes about 150 bytes on the driver.
    """

    max_rows: int = 12_000
    max_terms: int = 1_000_000
    folds: int = 8
    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.25
    seed: int = SEED


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, a gradient-boosted classifier, and the points of its calibration curve."""

    lexicon: Lexicon
    classifier: BoostedClassifier | None = None
    calibration: tuple[np.ndarray, np.ndarray] | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text would be labelled toxic."""
        if self.classifier is None:
            return np.zeros(len(texts))
        return np.interp(
            self.classifier.log_odds(_build_feature_matrix(texts, self.lexicon)),
            *self.calibration,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    Null and empty texts score like any text with no toxicity signal; a model trained without labels always scores 0.
    Long texts are not truncated. There is no shuffle, so null and duplicate ids pass through, and empty input gives
    empty output.
    """
    scored = map_blocks(
        select_id_and_text(docs),
        lambda: lambda texts: [model.scores(texts)],
        "score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model from document ``labels`` (``doc_id``, ``toxic``). Rows with a null label or id are ignored.

    Spark builds a lexicon of words and stems that distinguish toxic documents. Training on that lexicon would leak the
    labels, so each fold's features use a lexicon built from the other folds. Calibration likewise uses only out-of-fold
    scores. All sampled rows are used, but near-duplicates share a fold and the weight of a single text: otherwise
    copies of a toxic text would mark all its words as toxic.
    """
    with releasing_stages(docs.sparkSession):
        sample = stage(_sample_training_data(docs, labels, settings))
        *fold_lexicons, lexicon = build_lexicons(sample, settings)
        examples = (
            _compute_out_of_fold_features(sample, fold_lexicons)
            .toArrow()
            .sort_by("example")
        )
    if not len(examples):
        return ToxicityModel(lexicon)
    features = np.stack(examples["features"].to_numpy())
    targets = examples["toxic"].to_numpy().astype(float)
    fold_ids = examples["fold"].to_numpy()
    weights = examples["weight"].to_numpy() / _FAMILY_WEIGHT

    def fit(train_mask: np.ndarray) -> BoostedClassifier:
        hyperparams = settings.trees, settings.depth, settings.learning_rate
        return fit_classifier(
            features[train_mask],
            targets[train_mask],
            *hyperparams,
            settings.seed,
            weights[train_mask],
        )

    log_odds = np.zeros(len(targets))
    for holdout_mask in (fold_ids == fold for fold in np.unique(fold_ids)):
        log_odds[holdout_mask] = fit(~holdout_mask).log_odds(features[holdout_mask])
    return ToxicityModel(
        lexicon,
        fit(np.full(len(targets), True)),
        fit_isotonic(log_odds, targets, weights),
    )


def build_lexicons(sample: DataFrame, settings: ToxicitySettings) -> list[Lexicon]:
    """Return each fold's out-of-fold lexicon, then the full one. Strength is a term's smoothed share of toxic votes."""
    folds = range(settings.folds)
    votes = sample.mapInArrow(
        _count_term_labels, "term string, fold int, toxic boolean, votes bigint"
    )
    votes_by_fold = {
        name: F.expr(
            "array("
            + ", ".join(f"sum(if({condition} AND fold = {n}, votes, 0))" for n in folds)
            + ", 0)"
        )
        for name, condition in [("toxic_votes", "toxic"), ("all_votes", "true")]
    }
    totals = votes.groupBy("term").agg(
        F.expr("sum(if(toxic, votes, 0)) AS toxic_total"),
        F.expr("sum(votes) AS total"),
        *(counts.alias(name) for name, counts in votes_by_fold.items()),
    )
    prior = _PRIOR_VOTES * _FAMILY_WEIGHT
    strengths_expr = f"zip_with(toxic_votes, all_votes, (t, a) -> (toxic_total - t) / (total - a + {prior})) AS strengths"
    selected_terms = totals.filter(f"toxic_total > {_FAMILY_WEIGHT}").selectExpr(
        "term", strengths_expr
    )
    selected_terms = stage(
        selected_terms.filter(F.array_max("strengths") >= STRENGTH_TIERS[0])
    )
    if (n_terms := selected_terms.count()) > settings.max_terms:
        raise ValueError(
            f"The lexicon has {n_terms} terms; raise max_terms or lower max_rows."
        )
    table = selected_terms.toArrow().sort_by("term")
    terms = table["term"].to_pylist()
    strengths = np.reshape(table["strengths"].to_pylist(), (-1, settings.folds + 1))
    return [Lexicon(terms, column) for column in strengths.T]


def _build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(list(compute_dense_features(texts, lexicon).values()))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled texts and assign each a ``fold`` and ``weight``.

    A text joins the cluster of the first text with the same minimum hash if the two are near-duplicates. Otherwise it
    forms its own cluster.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = deterministic_sample(
        valid_labels, settings.max_rows, ["doc_id"], settings.seed
    ).distinct()
    labelled = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("words", F.split("text", r"\s+"))
    )
    shingle_expr = f"xxhash64({', '.join(f'get(words, at + {offset})' for offset in range(_SHINGLE_WORDS))})"
    sketch_expr = f"slice(sort_array(array_distinct(transform(words, (_, at) -> {shingle_expr}))), 1, {_SKETCH_SIZE}) AS sketch"
    is_near_duplicate = f"size(array_intersect(sketch, head)) >= {_MIN_RESEMBLANCE} * greatest(size(sketch), size(head))"
    clustered = with_columns(
        labelled.selectExpr(
            "xxhash64(text, toxic) AS example", "toxic", "text", sketch_expr
        ),
        {"lowest": "sketch[0]"},
        {"head": "first(sketch) OVER (PARTITION BY lowest ORDER BY example)"},
        {"family": f"xxhash64(IF({is_near_duplicate}, head, sketch))"},
    )
    fold_expr = f"int(pmod(family, {settings.folds})) AS fold"
    weight_expr = f"ceil({_FAMILY_WEIGHT} / count(*) OVER (PARTITION BY lowest, family, toxic)) AS weight"
    return clustered.selectExpr(
        "example", fold_expr, weight_expr, "toxic", "text"
    ).sortWithinPartitions("fold")


def _count_term_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = WordBuffer(block["text"])
        vocabulary, word_ids = words.vocabulary()
        normalized = normalize_words(vocabulary).plain.dictionary_encode()
        text_idx = np.repeat(np.arange(len(block)), words.counts)
        text_idx, word_idx, _ = _count_distinct_pairs(
            text_idx, normalized.indices.to_numpy()[word_ids]
        )
        fold_label_keys = 2 * block["fold"].to_numpy() + block["toxic"].to_numpy(False)
        for terms in extract_terms(normalized.dictionary):
            terms = terms.dictionary_encode("encode")
            term_text_idx, term_idx, n_words = _count_distinct_pairs(
                text_idx, terms.indices.to_numpy()[word_idx]
            )
            weighted_votes = (
                np.minimum(n_words, _MAX_VOTES)
                * block["weight"].to_numpy()[term_text_idx]
            )
            group_keys, term_idx, votes = _count_distinct_pairs(
                fold_label_keys[term_text_idx], term_idx, weighted_votes
            )
            columns = [
                terms.dictionary.take(term_idx),
                (group_keys // 2).astype(np.int32),
                group_keys % 2 == 1,
                votes,
            ]
            yield pa.record_batch(
                columns, ["term", "fold", "toxic", "votes"]
            ).drop_null()


def _count_distinct_pairs(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    pairs, inverse = np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.bincount(inverse, weights).astype(np.int64),
    )


def _compute_out_of_fold_features(
    sample: DataFrame, lexicons: list[Lexicon]
) -> DataFrame:
    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            fold_ids = block["fold"].to_numpy()
            for fold in np.unique(fold_ids):
                rows = block.filter(fold_ids == fold)
                features = pa.array(
                    list(_build_feature_matrix(rows["text"], lexicons[fold]))
                )
                yield rows.select(["example", "fold", "weight", "toxic"]).append_column(
                    "features", features
                )

    return sample.mapInArrow(
        compute_features,
        "example bigint, fold int, weight bigint, toxic boolean, features array<double>",
    )
