import zlib

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    hash_subwords,
    identify_languages,
    train_language_model,
)
from skyledger.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)
from tests.support import read_input, to_pandas

# Two synthetic languages that share only the word "ok".
CYRILLIC = str.maketrans("abcdefghiklmnopqrstuvwzéñ", "абцдефгхиклмнопщрстувжзэя")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(12, seed) + " ok ok ok ok ok", "latin") for seed in range(100)
    ]
    rows += [
        (generate_prose(12, seed).translate(CYRILLIC) + " ok ok ok ok ok", "cyrillic")
        for seed in range(100)
    ]
    rows += [(None, "ghost"), ("123", "digits"), (generate_prose(9, 1), None)]
    return train_language_model(
        create_local_dataframe(spark, rows, "text string, lang string")
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    predictions_pdf = to_pandas(queries.language_id(spark, data_dir)).merge(
        read_input(data_dir, "documents"), validate="1:1"
    )
    assert list(predictions_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions_pdf.doc_id
    ]
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    is_correct = held_out_pdf.lang_pred == held_out_pdf.lang
    assert is_correct.mean() >= 0.98 and held_out_pdf.score.mean() == pytest.approx(
        is_correct.mean(), abs=0.03
    )
    assert (
        held_out_pdf.accepted.mean() >= 0.95
        and is_correct[held_out_pdf.accepted].mean() >= 0.99
    )


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus):
    for row, text in zip(
        collect_sorted_by_id(queries.language_id(spark, odd_corpus)),
        EDGE_CASE_TEXTS,
        strict=True,
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            row.lang_pred in (["en", "de"] if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )


def test_rejects_ambiguous_texts_and_predicts_from_full_text(spark, model):
    mostly_cyrillic = (
        f"{generate_prose(3000, 1)} {generate_prose(30_000, 2).translate(CYRILLIC)}"
    )
    rows = collect_sorted_by_id(
        identify_languages(
            documents(spark, [generate_prose(9, 500).upper(), mostly_cyrillic, "ok"]),
            model,
        )
    )
    assert model.languages == ("cyrillic", "latin")
    assert [row.lang_pred for row in rows[:2]] == ["latin", "cyrillic"]
    assert [row.accepted for row in rows] == [True, True, False]


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = documents(spark, ["some text"])
    model = train_language_model(docs_df.selectExpr("text", "NULL AS lang"))
    assert identify_languages(docs_df, model).collect() == [(0, "und", 0.0, False)]


def test_subwords_ignore_case_and_punctuation_and_respect_word_boundaries():
    word_indices, buckets = hash_subwords(pa.array(["abc ", "«ABC!» ", "12 "]), 2**20)
    assert sorted(buckets[word_indices == 0]) == sorted(buckets[word_indices == 1])
    assert (word_indices == 0).sum() == 3 + 4 + 3 + 2 + 1 and 2 not in word_indices


def test_predictions_match_naive_average_over_subwords(model):
    texts = [
        generate_prose(30, 7),
        f"ok, {generate_prose(3, 8).translate(CYRILLIC)}-{generate_prose(2, 9)}!",
        "OK ok",
    ]
    for text, language, score in zip(
        texts, *model.predict(pa.array(texts))[:2], strict=True
    ):
        buckets = np.hstack(
            [hash_subwords(pa.array([f"{word} "]), 2**17)[1] for word in text.split()]
        )
        logits = model.weights[:, buckets].mean(axis=1, dtype=float)
        exp_logits = np.exp(
            (logits - logits.max())
            * model.sharpness
            * len(buckets) ** model.length_power
        )
        assert (language, score) == (
            model.languages[exp_logits.argmax()],
            pytest.approx(exp_logits.max() / exp_logits.sum(), 1e-4),
        )


def test_language_ties_are_broken_alphabetically():
    zero_weight_model = LanguageModel(("de", "en"), np.zeros((2, 16)))
    assert [
        list(output) for output in zero_weight_model.predict(pa.array(["word"]))
    ] == [["de"], [0.5], [False]]


def test_training_learns_every_label_or_raises(spark):
    rows = [(chr(0x4E00 + i) * 3, f"x{i:03}") for i in range(210)]
    majority_rows = [(f"{rows[0][0]} {i}", "x000") for i in range(900)]
    training_df = create_local_dataframe(
        spark, rows + majority_rows, "text string, lang string"
    )
    model = train_language_model(
        training_df, LanguageSettings(max_rows=100, buckets=2**14)
    )
    assert list(model.predict(pa.array([text for text, _ in rows]))[0]) == [
        lang for _, lang in rows
    ]
    with pytest.raises(ValueError, match="210 languages"):
        train_language_model(training_df, LanguageSettings(max_model_bytes=2**26))


def test_training_uses_letters_after_long_numeric_prefix(spark):
    rows = [
        ("12 " * 30_000 + generate_prose(20, 1).translate(CYRILLIC), "cyrillic"),
        (generate_prose(20, 2), "latin"),
    ]
    model = train_language_model(
        create_local_dataframe(spark, rows, "text string, lang string")
    )
    assert list(
        model.predict(
            pa.array([generate_prose(9, 3).translate(CYRILLIC), generate_prose(9, 3)])
        )[0]
    ) == ["cyrillic", "latin"]


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    docs_pdf = read_input(small_dir, "documents")
    docs_pdf.loc[
        [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs_pdf.doc_id], "lang"
    ] = "other"
    docs_pdf.to_parquet(tmp_path / "documents.parquet")
    assert collect_sorted_by_id(
        queries.language_id(spark, str(tmp_path))
    ) == collect_sorted_by_id(queries.language_id(spark, small_dir))
