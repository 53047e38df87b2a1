"""Mine hard negatives for contrastive training: rows with other labels that score just below an anchor's positives.

A margin below the positive's score excludes likely false negatives (Moreira et al. 2024).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.blocks import lengths_to_offsets
from skyledger.llm.vector_blocks import BlockLayout, Extent, VectorBlocks
from skyledger.runtime import stage

_POINTS_SCHEMA = "id bigint, label bigint, is_anchor boolean, vector array<int>"
_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Each vector component x is quantized to ``floor(scale * x)``. A negative must score between ``min_percent`` and
    ``max_percent`` of its positive's score.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    layout: BlockLayout = BlockLayout(),
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Input rows have a ``vec_id``, an ``embedding`` and an integer ``label``; other columns are only used by
    ``is_anchor``. Rows are scored by integer inner product with the anchor and ranked by descending score, then
    ascending id. Positives are the top rows with the anchor's label, excluding the anchor. Each positive is paired with
    the top rows of other labels within its score range, ranked from 1, so a positive that scores below zero has no
    negatives. The search is exact and covers all rows.

    A row is skipped if its id, label, vector or any component is null, or if a component is non-finite or could
    overflow a score: its square times the vector's dimension must be below 2^62. Duplicate ids are resolved by keeping
    the smallest row by label and vector. Short and empty vectors are zero-padded. The result is empty if there are no
    rows or no anchors.
    """
    points, extent = _quantize_embeddings(embeddings, is_anchor, settings.scale)
    anchor_points = points.filter("is_anchor")
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    index = VectorBlocks(
        points, extent, layout.grown_for(extent, anchor_points.count(), n_cores)
    )
    anchors = index.in_batches(anchor_points)
    unbounded_range = (
        f"array({-_MAX_SCORE}) AS floors",
        f"array({_MAX_SCORE}) AS ceilings",
    )
    positives = index.search(
        anchors.selectExpr("*", *unbounded_range), settings.positives, same_label=True
    )
    sorted_positives = F.expr(
        "sort_array(collect_list((rank, id, score))) AS positives"
    )
    positives_by_anchor = (
        positives.groupBy("query_id")
        .agg(sorted_positives)
        .withColumnRenamed("query_id", "id")
    )

    def build_bounds_sql(round_fn: str, percent: int) -> str:
        return f"transform(positives.score, score -> bigint({round_fn}(CAST(score AS decimal(20)) * {percent} / 100)))"

    score_bounds = {
        "floors": build_bounds_sql("ceil", settings.min_percent),
        "ceilings": build_bounds_sql("floor", settings.max_percent),
    }
    queries = stage(
        anchors.join(positives_by_anchor, "id").withColumns(
            {name: F.expr(sql) for name, sql in score_bounds.items()}
        )
    )
    negatives = index.search(
        queries.drop("positives"), settings.negatives, same_label=False
    )
    return negatives.join(
        queries.selectExpr("id AS query_id", "positives"), "query_id"
    ).selectExpr(
        "query_id AS anchor_id",
        "positives[window].id AS positive_id",
        "rank",
        "id AS negative_id",
        "positives[window].score AS positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> tuple[DataFrame, Extent]:
    """Return the valid rows, quantized to integer vectors and deduplicated by id, along with their ``Extent``."""

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            with np.errstate(over="ignore", invalid="ignore"):
                values = np.floor(scale * batch["vector"].flatten().to_numpy(False))
                n_invalid = np.diff(
                    lengths_to_offsets(
                        ~(values**2 * lengths.repeat(lengths) < 2**62)
                    )[lengths_to_offsets(lengths)]
                )
                vectors = pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths), values.astype(np.int32)
                )
            yield batch.drop_columns("vector").append_column("vector", vectors).filter(
                n_invalid == 0
            )

    column_types = {"vec_id": "bigint", "label": "bigint"}
    typed_rows = embeddings.select(
        *(F.col(name).cast(data_type) for name, data_type in column_types.items()),
        F.coalesce(is_anchor, F.lit(False)),
        F.col("embedding").cast("array<double>"),
    )
    points = stage(
        typed_rows.toDF("id", "label", "is_anchor", "vector")
        .dropna()
        .mapInArrow(quantize, _POINTS_SCHEMA)
    )
    range_exprs = (
        "greatest(max(size(vector)), 1)",
        "least(min(array_min(vector)), 0)",
        "greatest(max(array_max(vector)), 0)",
    )
    n_rows, *extent = points.selectExpr(
        "count(*)", "count(DISTINCT id)", *range_exprs
    ).first()
    if n_rows > extent[0]:
        deduplicated = points.groupBy("id").agg(
            F.expr("min((label, vector, is_anchor)) AS least")
        )
        points = stage(deduplicated.select("id", "least.*"))
    return points, Extent(*extent)
