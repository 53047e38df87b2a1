"""Connected components of a graph that is too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import checkpoint, releasing_stages, stage

MAX_EDGES_IN_MEMORY = 2**19


def connected_components(
    edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` of a two-column bigint edge list to ``root``, the smallest node in its component.

    Root nodes are omitted. Large-star and small-star steps (Kiveris et al. 2014) alternate until the graph is a star
    forest, which takes a logarithmic number of iterations in practice. Each task also contracts its edges locally,
    ``max_edges_in_memory`` at a time. The neighbours of a high-degree node are aggregated before the shuffle and are
    never collected into a single list.
    """
    # Larger partitions allow more local contraction. No step adds edges, so one count sizes every iteration.
    n_tasks = 1 + edges.count() // max_edges_in_memory
    edges = stage(
        _contract_locally(
            edges.toDF("node", "root").distinct().coalesce(n_tasks), max_edges_in_memory
        )
    )
    while not _is_star_forest(edges):
        with releasing_stages(edges.sparkSession):
            edges = checkpoint(
                _contract_locally(
                    _small_star(stage(_large_star(edges))).coalesce(n_tasks),
                    max_edges_in_memory,
                )
            )
    return edges


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge list with the same components, linking each ``node`` to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )


def _contract_locally(edges: DataFrame, max_edges_in_memory: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            while buffer.shape[1] >= max_edges_in_memory:
                yield build_star_edges(*buffer[:, :max_edges_in_memory])
                buffer = buffer[:, max_edges_in_memory:]
        yield build_star_edges(*buffer)

    return edges.mapInArrow(contract_partition, "node bigint, root bigint")


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    # Stage the aggregate: AQE only splits a skewed join partition if the other side is a plain table.
    return edges.join(
        stage(neighbours.groupBy("node").agg(F.min("root").alias("smallest"))),
        "node",
        "left",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour. Edges point from larger to smaller nodes."""
    reversed_edges = edges.select(
        F.col("root").alias("node"), F.col("node").alias("larger")
    )
    return (
        _with_min_neighbour(reversed_edges, edges)
        .select("larger", F.coalesce("smallest", "node"))
        .toDF("node", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(edges, edges)
        .select(new_source, "smallest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    violations = endpoints.groupBy("end").agg(
        ((F.max("points") == 1) & (F.count("*") > 1)).alias("tangled")
    )
    return not violations.agg(F.bool_or("tangled")).first()[0]
