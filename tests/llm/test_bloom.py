import pytest

from skyledger.llm.bloom import bloom_might_contain
from skyledger.llm.corpus import filter_kept_rows, with_row_keys
from tests.llm.corpora import documents
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(2**20, 0.01), (5000, 0.2), (8, 1)]
)
def test_no_false_negatives_and_few_false_positives_until_saturated(
    spark, max_bytes, most_others
):
    keys_df = spark.range(-50_000, 50_000)
    matched_df = keys_df.filter(
        bloom_might_contain(keys_df.filter("id % 10 = 0"), "id", max_bytes)
    )
    n_true_positives, n_false_positives = matched_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 != 0)"
    ).first()
    assert n_true_positives == 10_000 and n_false_positives <= most_others * 90_000


def test_empty_filter_matches_no_keys(spark):
    assert spark.range(100).filter(bloom_might_contain(spark.range(0), "id")).isEmpty()


def test_filter_keeps_same_rows_when_dropped_rows_exceed_broadcast_threshold(spark):
    docs_df = documents(
        spark, [None, "", *map(str, range(298))], ids=[None, 7, *range(298)]
    )
    keyed_df, key_col = with_row_keys(
        docs_df.selectExpr("*", "doc_id AS row_key", "text AS `a.b`")
    )
    keep_flags_df = keyed_df.selectExpr(
        f"{key_col} AS row_key", f"{key_col} % 3 > 0 AS kept"
    )
    filtered_df = filter_kept_rows(keyed_df, key_col, keep_flags_df, broadcast_rows=10)
    assert (
        filtered_df.columns == ["doc_id", "text", "row_key", "a.b"]
        and filtered_df.count() == keep_flags_df.filter("kept").count()
    )
    assert_same_rows(filtered_df, filter_kept_rows(keyed_df, key_col, keep_flags_df))
