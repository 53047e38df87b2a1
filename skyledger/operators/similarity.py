"""Fuzzy name matching without a cross join, and spelling suggestions for rare names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.columns import EPSILON
from skyledger.functions.sql import aggregate, double, quote, with_columns
from skyledger.runtime import stage

NGRAM_LENGTH = 3
MIN_SIMILARITY = 0.5
# A suggested name must have at least this many times the rows of the suspected misspelling.
MIN_ROW_RATIO = 20


def extract_char_ngrams(column: Column | str, n: int = NGRAM_LENGTH) -> Column:
    """Return the distinct code point n-grams of a name after stripping accents, lowercasing and space padding."""

    def to_ngrams(text: str) -> list[str]:
        base_chars = (
            char
            for char in unicodedata.normalize("NFD", text)
            if unicodedata.category(char)[0] != "M"
        )
        padded = " " * (n - 1) + "".join(base_chars).lower() + " " * (n - 1)
        return sorted(
            {padded[start : start + n] for start in range(len(padded) - n + 1)}
        )

    # Use a UDF because Spark has no built-in Unicode normalization.
    @F.arrow_udf("array<string>")
    def ngrams_udf(names: pa.Array) -> pa.Array:
        return pa.array(
            [[] if text is None else to_ngrams(text) for text in names.to_pylist()],
            pa.list_(pa.string()),
        )

    return ngrams_udf(column)


def generate_candidate_pairs(
    token_sets_df: DataFrame, threshold: float, condition: str = "a.id < b.id"
) -> DataFrame:
    """Return the candidate (``left_id``, ``right_id``) pairs for ``find_similar_pairs`` (Xiao et al. 2008).

    Prefix filtering: with tokens ordered rarest first, two similar sets must share a token in their prefixes. Only
    prefixes are joined, so common tokens produce few pairs. Positional filtering drops a pair if too few tokens follow
    the shared one to reach the threshold. Adaptive query execution splits partitions still skewed by hot tokens.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    passthrough_cols = [
        quote(name) for name in token_sets_df.columns if name != "tokens"
    ]
    postings_df = token_sets_df.selectExpr(
        *passthrough_cols, "size(tokens) AS n_tokens", "explode(tokens) AS token"
    )
    ranked_df = with_columns(
        postings_df.join(
            aggregate(postings_df, ["token"], {"n_sets": "count(*)"}), "token"
        ),
        {
            "n_left": "n_tokens + 1 - row_number() OVER (PARTITION BY id ORDER BY n_sets, token)"
        },
    )
    threshold_sql = double(threshold - EPSILON)
    prefixes_df = ranked_df.filter(f"n_left >= {threshold_sql} * n_tokens")
    positional_filter = f"least(a.n_left, b.n_left) * (1 + {threshold_sql}) >= {threshold_sql} * (a.n_tokens + b.n_tokens)"
    candidates_df = prefixes_df.alias("a").join(
        prefixes_df.alias("b"),
        F.expr(f"a.token = b.token AND {positional_filter} AND ({condition})"),
    )
    return candidates_df.selectExpr("a.id AS left_id", "b.id AS right_id").distinct()


def find_similar_pairs(
    token_sets_df: DataFrame, threshold: float, condition: str = "a.id < b.id"
) -> DataFrame:
    """Return all row pairs (``a``, ``b``) that satisfy ``condition`` and have Jaccard ``similarity >= threshold``.

    Rows must have a unique ``id`` and an array of distinct ``tokens``. The condition may use any other column. The
    result is exact. ``token_sets_df`` is scanned several times, so pass a stored or staged DataFrame.
    """
    pairs_df = generate_candidate_pairs(token_sets_df, threshold, condition)
    for side, join_key in (("a", "left_id"), ("b", "right_id")):
        pairs_df = pairs_df.join(
            token_sets_df.selectExpr(f"id AS {join_key}", f"struct(*) AS {side}"),
            join_key,
        )
    scored_df = with_columns(
        pairs_df,
        {"n_shared": "size(array_intersect(a.tokens, b.tokens))"},
        {"similarity": "n_shared / (size(a.tokens) + size(b.tokens) - n_shared)"},
    )
    return scored_df.filter(f"similarity >= {double(threshold)}").select(
        "a", "b", "similarity"
    )


def suggest_spellings(
    rows: DataFrame,
    column: str,
    valid_names_df: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_ratio: float = MIN_ROW_RATIO,
) -> DataFrame:
    """Return each non-null, non-empty name in ``column`` with its ``n_rows`` and a suggested spelling.

    ``n_candidates`` counts the other names with at least ``min_ratio`` times as many rows and an n-gram similarity of
    at least ``min_similarity``. ``suggested_<column>`` is the most similar candidate, with ties broken by highest
    frequency, then by name. It and ``similarity`` are null if there are no candidates. Names listed in ``column`` of
    ``valid_names_df`` get no candidates, and suggestions aren't applied transitively.
    """
    name_expr = f"{quote(column)} AS name"
    counts_df = aggregate(
        rows.filter(f"{quote(column)} != ''"), [name_expr], {"n_rows": "count(*)"}
    )
    flagged_df = counts_df.join(
        valid_names_df.selectExpr(name_expr, "true AS is_right").distinct(),
        "name",
        "left",
    )
    names_df = stage(
        flagged_df.withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "tokens": extract_char_ngrams("name"),
            }
        )
    )
    candidate_condition = (
        f"a.is_right IS NULL AND a.id != b.id AND b.n_rows >= {min_ratio} * a.n_rows"
    )
    agg_exprs = {
        "n_candidates": "count(*)",
        "best": "min(struct(-similarity, -b.n_rows, b.name, similarity))",
    }
    suggestions_df = aggregate(
        find_similar_pairs(names_df, min_similarity, candidate_condition),
        ["a.id AS id"],
        agg_exprs,
    )
    return names_df.join(suggestions_df, "id", "left").selectExpr(
        f"name AS {quote(column)}",
        "n_rows",
        "coalesce(n_candidates, 0) AS n_candidates",
        f"best.name AS {quote('suggested_' + column)}",
        "best.similarity",
    )
