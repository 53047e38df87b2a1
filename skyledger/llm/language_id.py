"""Language identification by a linear softmax over averaged, hashed subword embeddings (Joulin et al. 2017)."""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.columns import SEED
from skyledger.functions.stats import ticket
from skyledger.llm.blocks import (
    WordBuffer,
    map_blocks,
    lengths_to_offsets,
    reduce_segments,
    spans_to_indices,
)
from skyledger.llm.calibration import softmax, threshold_for_precision
from skyledger.llm.corpus import select_id_and_text, sanitized_text
from skyledger.runtime import releasing_stages, stage

UNDETERMINED = "und"

_MAX_SUBWORD_CHARS = 5
_MAX_SNIPPET_WORDS = 40
# Cap the word length so that scripts written without spaces are split into fixed-size chunks.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,31}"
_HELD_BACK_EVERY, _CALIBRATION_SNIPPETS = 8, 4000
_EVIDENCE_SATURATION = 2000


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language identification model.

    Training samples about ``max_rows`` distinct texts, balanced across labels. Each of the ``max_steps`` steps uses a
    random snippet from one of them. The model takes four bytes per language and bucket, and training fails if the
    total exceeds ``max_model_bytes``.
    """

    max_rows: int = 4000
    max_model_bytes: int = 2**29
    buckets: int = 2**17
    dimensions: int = 16
    max_steps: int = 30_000
    learning_rate: float = 0.3
    accepted_precision: float = 0.99
    seed: int = SEED


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``weights`` is the softmax layer times the embeddings: a logit per language and bucket."""

    languages: tuple[str, ...]
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    accept_from: float = 1.0

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities. The temperature depends on text length, which averaged logits discard."""
        length_scale = np.clip(n_subwords, 1, _EVIDENCE_SATURATION) ** self.length_power
        return softmax(logits * self.sharpness * length_scale[:, None])

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability, and whether it meets the acceptance threshold."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        words = WordBuffer(texts)
        vocabulary, word_ids = words.vocabulary()
        vocab_ids, bucket_ids = hash_subwords(vocabulary, self.weights.shape[1])

        def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
            return reduce_segments(
                np.bincount(vocab_ids, weights, len(vocabulary))[word_ids], words.bounds
            )

        n_subwords = sum_per_text(None)
        logits = (
            np.column_stack([sum_per_text(row[bucket_ids]) for row in self.weights])
            / np.maximum(n_subwords, 1)[:, None]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
        score = self.probabilities(logits, n_subwords).max(axis=1) * has_letter
        language = np.where(
            has_letter, np.array(self.languages)[logits.argmax(axis=1)], UNDETERMINED
        )
        return language, score, has_letter & (score >= self.accept_from)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, the calibrated probability ``score`` and an ``accepted`` flag for each row.

    Rejected rows still report their most likely language; ties go to the label that sorts first. Long texts are not
    truncated. Null texts and texts without letters get ``und`` with score 0, as do all texts if the model was trained
    without labels. There is no shuffle, so null and duplicate ids pass through. Empty input gives an empty result.
    """
    return map_blocks(
        select_id_and_text(docs),
        lambda: model.predict,
        "lang_pred string, score double, accepted boolean",
    )


def train_language_model(
    labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    Every eighth text is held out to fit the temperature and the score threshold that achieves ``accepted_precision``
    on snippets of 1 to 40 words. Snippets are sampled on the executors, so full texts are not collected to the driver.
    """
    with releasing_stages(labelled_df.sparkSession):
        sample = _sample_snippets(stage(_sample_texts(labelled_df, settings)), settings)
    features = _featurize_snippets(
        pc.list_flatten(sample["snippets"]).combine_chunks(), settings.buckets
    )
    valid_rows = np.flatnonzero(list(map(len, features)))
    text_ids = pc.list_parent_indices(sample["snippets"]).to_numpy()
    if not len(valid_rows):
        return LanguageModel((), np.zeros((0, settings.buckets), np.float32))
    languages, first_rows, labels = np.unique(
        sample["lang"].to_pylist(), return_index=True, return_inverse=True
    )
    is_held_out = (
        (np.arange(len(labels)) - first_rows[labels] + 1) % _HELD_BACK_EVERY == 0
    )[text_ids[valid_rows]]
    rng = np.random.default_rng(settings.seed)
    train_rows = valid_rows[~is_held_out]
    held_out_rows = valid_rows[is_held_out]
    labels = labels[text_ids]

    weights = _fit_sgd(
        [(features[row], labels[row]) for row in rng.permutation(train_rows)],
        len(languages),
        settings,
    )
    model = LanguageModel(tuple(languages.tolist()), weights)
    rows = rng.permutation(held_out_rows if len(held_out_rows) else train_rows)[
        :_CALIBRATION_SNIPPETS
    ]
    return _calibrate(
        model,
        [features[row] for row in rows],
        labels[rows],
        settings.accepted_precision,
    )


def hash_subwords(
    vocabulary: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and hash bucket of each lowercase character 1- to 5-gram. Spaces mark word boundaries."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pM]+", " "
    )
    chars = np.frombuffer(
        " ".join(["", *normalized.to_pylist()]).encode("utf-32-le"), np.uint32
    )
    char_word_ids = np.repeat(
        np.arange(len(normalized)), pc.utf8_length(normalized).to_numpy() + 1
    )
    is_letter = chars != ord(" ")
    multiplier = np.uint32(0x9E3779B1)
    hashes = chars * multiplier
    is_valid = is_letter
    vocab_ids = []
    bucket_ids = []
    for length in range(1, _MAX_SUBWORD_CHARS + 1):
        vocab_ids.append(char_word_ids[: len(is_valid)][is_valid])
        bucket_ids.append((hashes[is_valid] >> 8) % np.uint32(n_buckets))
        hashes = (hashes[:-1] + chars[length:]) * multiplier
        is_valid = (
            is_letter[:-1] | is_letter[1:]
            if length == 1
            else is_valid[:-1] & is_letter[length - 1 : -1]
        )
    return np.concatenate(vocab_ids), np.concatenate(bucket_ids, dtype=np.intp)


def _sample_texts(labelled_df: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Take a stratified sample of the texts with the lowest hashes, keeping at least one per language."""
    df = labelled_df.select(
        sanitized_text().alias("text"), F.col("lang").cast("string").alias("lang")
    ).dropna(subset="lang")
    df = df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "ticket", F.expr(ticket(["text"], settings.seed))
    )
    lang_stats_df = stage(
        df.groupBy("lang").agg(
            F.count("*").alias("n_rows"), F.min("ticket").alias("least")
        )
    )
    n_languages = lang_stats_df.count()
    if 4 * n_languages * settings.buckets > settings.max_model_bytes:
        raise ValueError(
            f"{n_languages} languages need more than max_model_bytes; raise it or use fewer buckets."
        )
    thresholds_df = lang_stats_df.selectExpr(
        "lang", f"least + {settings.max_rows} / ({n_languages} * n_rows) AS most"
    )
    return (
        df.join(F.broadcast(thresholds_df), "lang")
        .filter("ticket <= most")
        .select("lang", "ticket", "text")
        .distinct()
    )


def _sample_snippets(texts_df: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Sample word spans from each text, sorted by language. Short spans are favoured as the hardest to classify."""
    n_snippets = math.ceil(
        settings.max_steps
        * _HELD_BACK_EVERY
        / (_HELD_BACK_EVERY - 1)
        / max(texts_df.count(), 1)
    )
    length = f"least(size(words), int(round(pow({_MAX_SNIPPET_WORDS}, {ticket(['ticket', 'draw'])}))))"
    snippet = f"array_join(slice(words, 1 + pmod(hash(ticket, draw), size(words) - {length} + 1), {length}), ' ')"
    tokenized_df = texts_df.selectExpr(
        "lang", "ticket", f"regexp_extract_all(text, r'{_WORD_PATTERN}', 0) AS words"
    )
    snippets_df = tokenized_df.selectExpr(
        "lang",
        "ticket",
        f"transform(sequence(1, {n_snippets}), draw -> {snippet}) AS snippets",
    )
    return (
        snippets_df.toArrow()
        .sort_by([("lang", "ascending"), ("ticket", "ascending")])
        .combine_chunks()
    )


def _featurize_snippets(snippets: pa.Array, n_buckets: int) -> list[np.ndarray]:
    """Return the subword hash buckets of each snippet."""
    words = WordBuffer(snippets)
    vocabulary, word_ids = words.vocabulary()
    vocab_ids, bucket_ids = hash_subwords(vocabulary, n_buckets)
    n_subwords = np.bincount(vocab_ids, minlength=len(vocabulary))
    starts = lengths_to_offsets(n_subwords)[word_ids]
    lengths = n_subwords[word_ids]
    features = bucket_ids[vocab_ids.argsort(kind="stable")][
        spans_to_indices(starts, lengths)
    ]
    return np.split(features, lengths_to_offsets(lengths)[words.bounds])[1:-1]


def _fit_sgd(
    examples: list[tuple[np.ndarray, int]], n_languages: int, settings: LanguageSettings
) -> np.ndarray:
    """Minimize cross-entropy by SGD, with one snippet per step and a linearly decaying learning rate."""
    embeddings = np.zeros((settings.buckets, settings.dimensions), "f4")
    rng = np.random.default_rng(settings.seed)
    output_layer = rng.normal(
        0, settings.dimensions**-0.5, (n_languages, settings.dimensions)
    ).astype("f4")
    learning_rates = np.linspace(settings.learning_rate, 0, len(examples)).tolist()
    for (bucket_ids, label), learning_rate in zip(
        examples, learning_rates, strict=True
    ):
        vectors = embeddings.take(bucket_ids, axis=0)
        mean_embedding = (
            np.full(len(bucket_ids), 1 / len(bucket_ids), np.float32) @ vectors
        )
        error = softmax(output_layer @ mean_embedding)
        error[label] -= 1
        # A single subword has little effect on the mean, so embeddings use a larger step size than the output layer.
        embeddings[bucket_ids] = vectors - learning_rate / len(bucket_ids) ** 0.5 * (
            error @ output_layer
        )
        output_layer -= (
            learning_rate / settings.dimensions * error[:, None] * mean_embedding
        )
    return output_layer @ embeddings.T


def _calibrate(
    model: LanguageModel, features: list, labels: np.ndarray, precision: float
) -> LanguageModel:
    logits = np.array(
        [
            model.weights[:, bucket_ids].mean(axis=1, dtype=float)
            for bucket_ids in features
        ]
    )
    n_subwords = np.array([len(bucket_ids) for bucket_ids in features])

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, n_subwords)[np.arange(len(labels)), labels]
            + 1e-12
        ).mean()

    grid = product(np.geomspace(0.01, 4, 20).tolist(), [0.0, 0.25, 0.5, 0.75])
    model = min(
        (
            replace(model, sharpness=sharpness, length_power=power)
            for sharpness, power in grid
        ),
        key=log_loss,
    )
    scores = model.probabilities(logits, n_subwords).max(axis=1)
    return replace(
        model,
        accept_from=threshold_for_precision(
            scores, logits.argmax(axis=1) == labels, precision
        ),
    )
