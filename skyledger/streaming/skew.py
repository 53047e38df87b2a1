"""Skew handling for stateful streams, which lack map-side combining and adaptive query execution for hot keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import MAX_BROADCAST_ROWS

_NUM_SALTS = 16


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row no matter how late duplicates arrive.

    Every shuffled row reaches the state store, so each Arrow batch is deduplicated first. This cuts a hot key's rows
    by a factor of thousands before they reach the single task that owns the key. Only key columns are sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            ~pa.RecordBatch.from_struct_array(batch)
            .to_pandas(integer_object_nulls=True)
            .duplicated()
        )

    return stream_df.where(
        is_first_in_batch.asNondeterministic()(F.struct(*keys))
    ).dropDuplicates(list(keys))


def join_lookup(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join a stream to a static lookup table that has one narrow row per join key.

    Broadcast the lookup if it has at most ``broadcast_rows`` rows. Otherwise, salt the keys to spread each across tasks.
    """
    if lookup_df.count() <= broadcast_rows:
        return stream_df.join(F.broadcast(lookup_df), list(join_keys))
    salted_stream_df = stream_df.selectExpr("*", f"pmod(hash(*), {_NUM_SALTS}) AS salt")
    salted_lookup_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
    )
    return salted_stream_df.join(salted_lookup_df, [*join_keys, "salt"]).drop("salt")
