"""A size-bounded broadcast bitmap that filters out most non-matching rows before a shuffle join."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spend_outcomes.llm.common.documents import document_key

# An undersized bitmap only increases the false positive rate.
MAX_BYTES = 1 << 25
_BITS_PER_KEY = 64


def build_membership_filter(
    df: DataFrame, key: Column
) -> Callable[[np.ndarray], np.ndarray]:
    """Return an executor-side membership test for the 64-bit hash ``key`` of a materialized table.

    The test may return false positives, but never false negatives.
    """
    n_words = min(df.count() * _BITS_PER_KEY // 64 + 1, MAX_BYTES // 8)
    bits = df.select(F.pmod(key, F.lit(64 * n_words)).alias("bit"))
    words = (
        bits.groupBy(F.expr("bit div 64"))
        .agg(F.expr("bit_or(1L << int(bit % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(keys: np.ndarray) -> np.ndarray:
        signed = keys.view(np.int64)
        return broadcast_bitmap.value[(signed >> 6) % n_words] >> (signed & 63) & 1 == 1

    return might_contain


def might_contain_document(results: DataFrame) -> Column:
    """Return a predicate that matches every document whose key is in ``results.doc``.

    ``results`` should be materialized. The predicate may also match a few false positives.
    """
    might_contain = build_membership_filter(results, F.xxhash64("doc"))

    @F.arrow_udf("boolean")
    def might_contain_udf(keys: pa.Array) -> pa.Array:
        return pa.array(might_contain(keys.to_numpy()))

    return might_contain_udf(F.xxhash64(document_key()))
