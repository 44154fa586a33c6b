"""Reproducible shuffle of a table into numbered shards.

Rows get a global number in the order of a key, and a Feistel network permutes those numbers.  The
network works on an even number of bits, so some results fall beyond the last row; they go through
it again until they fall inside (cycle walking), which keeps the mapping one to one.  The permuted
number alone gives shard and slot: any reader can compute where row ``i`` lies, or which row lies
in a slot, without a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vivarium.llm.words import mix
from vivarium.operators.core import with_position

ROUNDS = 6


def permute(numbers: np.ndarray, size: int, seed: int = 0, invert: bool = False) -> np.ndarray:
    """Map numbers 0 to ``size - 1`` one to one onto themselves; ``invert`` maps them back."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 63)) * np.uint64(ROUNDS + 1))
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for key in keys[::-1] if invert else keys:
            if invert:
                left, right = right ^ (mix(left ^ key) & low), left
            else:
                left, right = right, left ^ (mix(right ^ key) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def shard_rows(df: DataFrame, order_by: Sequence[str], n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (from 0, without gaps) to every row.

    Shard sizes differ by one row at most.  The same rows, order and seed give the same places.
    Nulls sort first; rows equal in ``order_by`` are numbered in any order, so include enough
    columns to tell different rows apart.  Columns of the same names are replaced; an empty table
    stays empty.  Only sort keys and the columns given travel, so pass the narrow columns and join
    wide ones later."""
    numbered = with_position(df.drop("shard", "slot", "_row"), "_row", order_by, start=0)
    size = numbered.count()

    @F.pandas_udf(LongType())
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy(), size, seed))

    placed = numbered.withColumn("_row", place("_row"))
    return placed.withColumns({
        "shard": (F.col("_row") % n_shards).cast("int"),
        "slot": F.floor(F.col("_row") / n_shards).cast("long"),
    }).drop("_row")
