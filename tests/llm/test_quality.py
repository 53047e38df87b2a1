import re
import time
from collections import Counter

from skyledger.llm import queries, queries_sql
from skyledger.llm.quality import (
    RULES,
    TextMetrics,
    QualityRule,
    order_rules_by_efficiency,
    drop_low_quality,
    first_failed_rule,
    evaluate_quality,
    plan_cascade,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    run_sql,
)
from tests.support import assert_same_rows, read_input, to_pandas


def test_counts_match_sql_reference(spark, any_corpus):
    result = queries.quality_rules(spark, any_corpus).toArrow()
    assert_same_rows(
        result.drop_columns("kept"), run_sql(queries_sql.QUALITY_COUNTS, any_corpus)
    )
    assert not any(row["kept"] and row["base_failed"] for row in result.to_pylist())


def test_rejects_low_quality_and_keeps_clean_documents(spark, data_dir):
    rows = to_pandas(queries.quality_rules(spark, data_dir)).merge(
        read_input(data_dir, "labels")
    )
    assert rows.query("quality == 1 and not base_failed").kept.all()
    assert rows.query("quality == 0").kept.mean() <= 0.02


def test_each_rule_rejects_only_its_target_defect():
    # Synthetic, deliberately corrupted text.
    words = generate_prose(40, 1).split()
    bad_text_by_rule = {
        "too_few_words": " ".join(words[:9]),
        "repeated_phrases": " ".join(words + words[:6]),
        "repeated_lines": "\n".join(f"{word}\nmenu\nhome\nshop" for word in words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "many_symbols": "# ".join(words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(map(str, range(100, 140))),
        "odd_word_length": " ".join(word * 9 for word in words),
    }
    for name, text in {**bad_text_by_rule, None: " ".join(words)}.items():
        failed = [
            rule.name for rule in RULES if rule.rejects(TextMetrics(text=text.encode()))
        ]
        assert failed == ([name] if name else [])


def test_first_failure_skips_later_rules_and_their_metrics():
    metrics = TextMetrics(text=b"too short")
    assert (
        first_failed_rule(RULES, metrics) == "too_few_words"
        and "n_repeat_words" not in metrics
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcomes = {
        (True, True, False, False): 50,
        (False, False, True, False): 10,
        (False,) * 4: 40,
    }
    assert order_rules_by_efficiency(outcomes, [2.0, 1.0, 1.0, 0.1]) == [1, 2, 3, 0]


def test_cascade_is_ordered_by_measured_cost_and_selectivity(spark):
    rules = [
        QualityRule("useless", lambda metrics: False),
        QualityRule(
            "slow", lambda metrics: time.sleep(0.02) or metrics["n_words"] == 1
        ),
        QualityRule("quick", lambda metrics: metrics["n_words"] == 2),
    ]
    cascade = plan_cascade(documents(spark, ["a", "a b", "a b c"] * 10), rules)
    assert [rule.name for rule in cascade] == ["quick", "slow", "useless"]


def test_cascade_matches_evaluating_all_rules(spark):
    for row, text in zip(
        collect_sorted_by_id(evaluate_quality(documents(spark, EDGE_CASE_TEXTS))),
        EDGE_CASE_TEXTS,
        strict=True,
    ):
        failed = [
            rule.name
            for rule in RULES
            if rule.rejects(TextMetrics(text=(text or "").encode()))
        ]
        assert row.kept == (not failed) and row.rejected_by in (failed or [None])


def test_counts_match_python_reference(spark, odd_corpus):
    for row, text in zip(
        collect_sorted_by_id(queries.quality_rules(spark, odd_corpus)),
        EDGE_CASE_TEXTS,
        strict=True,
    ):
        words = re.findall(r"(?a)\S+", text or "")
        lines = [
            line for line in (text or "").split("\n") if re.search(r"(?a)\S", line)
        ]
        ngram_counts = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {
            i + n
            for i in range(len(words))
            for n in range(5)
            if ngram_counts[tuple(words[i : i + 5])] > 1
        }
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        assert row[1:6] == (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated),
        )


def test_filter_and_report_agree_on_invalid_utf8(spark):
    # Synthetic, deliberately corrupted text: twelve words made up only of UTF-8 continuation bytes.
    docs = spark.sql(
        f"SELECT 1L AS doc_id, string(X'{'20'.join('80' * n for n in range(2, 14))}') AS text"
    )
    assert (
        drop_low_quality(docs).count()
        == evaluate_quality(docs).where("kept").count()
        == 1
    )
