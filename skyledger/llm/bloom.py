"""A size-bounded Bloom filter for pruning rows before a join whose key set is too large to broadcast."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql import quote

MAX_FILTER_BYTES = 2**26

_BYTES_PER_KEY, _BITS_SET = 2, 4


def bloom_might_contain(
    keys_df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Return a predicate on column ``key`` that matches every key in ``keys_df``, with a false positive rate under 1%.

    The filter uses two bytes per key, capped at ``max_bytes``; hitting the cap only raises the false positive rate. All
    bits of a key share one 64-bit word (Putze et al. 2007), so a single grouped aggregation builds the filter.
    """
    n_words = max(1, min(max_bytes, _BYTES_PER_KEY * keys_df.count()) // 8)
    hash_sql = f"xxhash64({quote(key)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, {6 * _BITS_SET}), {n_words})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
            for n in range(_BITS_SET)
        )
    )
    nonzero_words = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_words = keys_df.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("bigint")
    def lookup_words(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_words.value[indices.to_numpy()])

    return lookup_words(word_index).bitwiseAND(mask) == mask
