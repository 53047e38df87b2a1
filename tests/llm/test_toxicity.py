"""Tests for toxicity scoring. All abusive texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries, toxicity
from skyledger.llm.boosted_classifier import fit_classifier
from skyledger.llm.calibration import sigmoid
from skyledger.llm.corpus import read_documents, read_labels
from skyledger.llm.toxicity import (
    ToxicitySettings,
    score_toxicity,
    train_toxicity_model,
)
from skyledger.llm.toxicity_features import INSULTS, Lexicon, compute_dense_features
from skyledger.sources.literals import create_local_dataframe
from tests.llm.corpora import collect_sorted_by_id, documents, generate_prose
from tests.support import read_input, to_pandas


def test_predicts_held_out_labels(spark, data_dir):
    scored = to_pandas(queries.toxicity_scores(spark, data_dir))
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id
    ]
    assert scored.score.between(0, 1).all() and list(scored.predicted) == list(
        scored.score >= 0.7
    )
    held_out = (
        scored[scored.held_out]
        .merge(read_input(data_dir, "labels"))
        .merge(read_input(data_dir, "documents"))
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[0] <= 0.02 and positive_rate[1] >= 0.7
    # Some texts are labelled toxic but contain no insults.
    with_insults = held_out[
        held_out.text.str.contains(
            rf"\b(?:{'|'.join(INSULTS)})\b", case=False, na=False
        )
    ]
    assert with_insults[with_insults.toxic == 1].predicted.mean() >= 0.9


def test_learns_toxic_stem_without_overfitting_to_near_duplicates(spark):
    def make_toxic_text(seed: int) -> str:
        return generate_prose(80, seed) + "".join(
            f" grx{word}" for word in generate_prose(3, -seed).split()
        )

    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else generate_prose(80, seed)
        for seed in range(300)
    ]
    texts += [f"{make_toxic_text(1000)} weather forecast {i}" for i in range(60)]
    labels = [(doc_id, int("grx" in text)) for doc_id, text in enumerate(texts)] + [
        (1, None),
        (None, 1),
        (2, 0),
    ]
    model = train_toxicity_model(
        documents(spark, texts),
        create_local_dataframe(spark, labels, "doc_id bigint, toxic int"),
    )
    test_texts = [
        make_toxic_text(2000),
        f"{generate_prose(80, 2001)} weather forecast",
        "",
        None,
    ]
    assert [
        row.predicted
        for row in collect_sorted_by_id(
            score_toxicity(documents(spark, test_texts), model)
        )
    ] == [1, 0, 0, 0]


def test_dense_features_match_hand_computed_values():
    texts = pa.array(["YOU are an 1d10t!! a b c d e moron, zorbish", "you", ""])
    features = compute_dense_features(
        texts, Lexicon(["zorb", "a "], np.array([0.8, 0.1]))
    )
    first_row = {name: values[0] for name, values in features.items()}
    assert (
        first_row["insult_count"],
        first_row["strength_0.75_count"],
        first_row["strength_0.9_count"],
    ) == (2, 1, 0)
    for name in (
        "aimed_at_reader",
        "capitals",
        "exclamation",
        "obfuscation",
        "obfuscated_abuse",
    ):
        assert first_row[f"{name}_rate"] == 1 / 11
    assert first_row["strongest_term"] == 0.8 and not any(
        values[1:].any() for values in features.values()
    )


def test_boosting_recovers_feature_interaction_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.3) & (features[:, 1] > 0.5), 0.9, 0.05)
    model = fit_classifier(
        features[:5000], rng.random(5000) < true_probs[:5000], 60, 3, 0.25, seed=0
    )
    assert (
        np.abs(sigmoid(model.log_odds(features[5000:])) - true_probs[5000:]).mean()
        < 0.1
    )


def test_sampling_keeps_all_rows_and_downweights_only_near_duplicates(spark):
    texts = [
        f"{generate_prose(100, seed)} {generate_prose(100, 0)}"
        for seed in range(1, 301)
    ]
    texts += [f"{generate_prose(300, 1000)} {i}" for i in range(4)]
    labels = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "int(id >= 250) AS toxic"
    )
    sample = to_pandas(
        toxicity._sample_training_data(
            documents(spark, texts), labels, ToxicitySettings()
        )
    ).set_index("text")
    assert list(sample.weight[texts] / sample.weight.max()) == [1] * 300 + [0.25] * 4
    assert (
        sample.fold[texts[:300]].nunique() == 8
        and sample.fold[texts[300:]].nunique() == 1
    )
    with pytest.raises(ValueError, match="raise max_terms"):
        train_toxicity_model(
            documents(spark, texts), labels, ToxicitySettings(max_terms=0)
        )


def test_scores_match_reference_tree_traversal(spark, small_dir):
    model = train_toxicity_model(
        read_documents(spark, small_dir), read_labels(spark, small_dir)
    )
    texts = read_input(small_dir, "documents").text.fillna("")
    for text, score in zip(texts, model.scores(pa.array(texts)), strict=True):
        features = np.hstack(
            list(compute_dense_features(pa.array([text]), model.lexicon).values())
        )
        log_odds = 0
        for feature, threshold, leaf in zip(*model.classifier.trees, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + (features[feature[node]] > threshold[node])
            log_odds += leaf[node - len(feature)]
        assert score == pytest.approx(
            np.interp(model.classifier.prior + log_odds, *model.calibration)
        )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    labels = read_input(small_dir, "labels")
    labels.toxic ^= np.array(
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels.doc_id], int
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    read_input(small_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    assert collect_sorted_by_id(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_by_id(queries.toxicity_scores(spark, small_dir))
