"""A small filter for keys, so that a join need not shuffle large rows that have no partner in it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 27  # 16 MB, whatever the number of keys
_BUCKET_BITS = 1 << 15  # of Spark's bitmap functions


def may_hold(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for 64-bit keys: true for all in the only column of ``keys``, and by chance for a few others.

    One bit stands for all keys with one remainder, so a join has to follow.  The more keys there are, the
    more rows pass needlessly."""
    place = F.pmod(F.col(keys.columns[0]), F.lit(_BITS)) + 1
    places = keys.select(place.alias("place")).distinct()
    rows = places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    table = np.zeros((_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for bucket, bits in rows.toLocalIterator():
        table[bucket - 1] = np.frombuffer(bits, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(table.reshape(-1))

    @F.arrow_udf("boolean")
    def held(key: pa.Array) -> pa.Array:
        at = key.to_numpy(zero_copy_only=False) % _BITS
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return held
