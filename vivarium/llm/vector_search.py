"""Nearest neighbours by inner product from one-bit codes of randomly rotated vectors.

Each vector is reduced to the signs of its rotated direction, packed into 64-bit words, with two
scalars: its length, and the inner product of direction and code.  With a query's rotated direction
``q``, the sum of its signed entries divided by that scalar estimates the inner product without
bias, and the scalar also bounds the error.  Only vectors whose upper bound reaches the best lower
bounds found are compared exactly, in double precision."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODE_BITS = 256  # at least; shorter vectors are rotated into so many dimensions
ERROR_WIDTH = 2.5  # standard deviations of the estimate's error kept on each side
BLOCK_VALUES = 2_000_000  # of vectors compared at once
QUERY_BLOCK_VALUES = 4_000_000
CODE_ROWS = 4096  # rotated at once
QUERY_BITS = 4  # entries of a query's direction are rounded to this many bits


def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random rotation of ``size`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


class OneBitCodes:
    """Packed signs and correction scalars of the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.rows = len(vectors)
        self.size = max(CODE_BITS, vectors.shape[1])
        self.turn = rotation(self.size, seed)[: vectors.shape[1]]
        self.length = np.linalg.norm(vectors, axis=1)
        self.fit = np.empty(self.rows)  # inner products of directions and codes
        self.words = np.empty((self.rows, -(-self.size // 64)), np.uint64)
        for at in range(0, self.rows, CODE_ROWS):
            part = slice(at, at + CODE_ROWS)
            turned = (vectors[part] / self.length[part, None]) @ self.turn
            self.fit[part] = np.abs(turned).sum(axis=1) / math.sqrt(self.size)
            bits = np.zeros((len(turned), self.words.shape[1] * 64), bool)
            bits[:, : self.size] = turned > 0
            self.words[part] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of ``query`` with all rows, and the width of their error."""
        norm = np.linalg.norm(query)
        turned = (query / norm) @ self.turn
        low, top = turned.min(), (1 << QUERY_BITS) - 1
        step = max((turned.max() - low) / top, 1e-12)
        level = np.zeros(self.words.shape[1] * 64, np.int64)
        level[: self.size] = np.rint((turned - low) / step)
        total = np.zeros(self.rows, np.int64)  # of the levels where a code's bit is set
        ones = np.zeros(self.rows, np.int64)
        for w in range(self.words.shape[1]):
            ones += np.bitwise_count(self.words[:, w])
            for b in range(QUERY_BITS):
                plane = np.packbits((level[w * 64 : w * 64 + 64] >> b) & 1, bitorder="little").view(np.uint64)[0]
                total += np.bitwise_count(self.words[:, w] & plane).astype(np.int64) << b
        signed = 2 * (step * total + low * ones) - (step * level.sum() + low * self.size)
        guess = signed / math.sqrt(self.size) / self.fit
        spread = np.sqrt(np.maximum(1 - self.fit**2, 0)) / self.fit / math.sqrt(max(self.size - 1, 1))
        error = ERROR_WIDTH * (spread + step / math.sqrt(12) / self.fit)
        return guess * self.length * norm, error * self.length * norm


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest(codes: OneBitCodes, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple:
    """The ``k`` best rows for one query, best first, ties to the smaller id."""
    guess, error = codes.estimate(query)
    low = guess - error
    low[ids == own] = -np.inf
    sure = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
    at = np.flatnonzero((guess + error >= sure) & (ids != own))
    score = (vectors[at] * query).sum(axis=1)
    best = np.lexsort((ids[at], -score))[:k]
    return ids[at][best], score[best]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For every row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product,
    except those of its own id: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Ties go to the smaller id; with fewer candidates all are returned.  Vectors that are null, empty,
    zero or hold null or non-finite entries take no part.  Every other vector is coded and searched; a
    query only meets vectors of its own size.  Vectors and queries are both cut into blocks with about as many values as
    ``BLOCK_VALUES`` and ``QUERY_BLOCK_VALUES`` say.  Every pair of blocks is a group of its own, so what a task holds does
    not grow with either table.  Every query meets every vector: without clusters in the data no part could be left out.
    Ids are whole numbers; a repeated id counts as several candidates."""
    def sound(df: DataFrame) -> DataFrame:
        kind = df.schema[vector_col].dataType
        single = isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.FloatType)
        values = F.col(vector_col) if single else F.col(vector_col).cast("array<double>")  # single precision stays half as large
        finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col(id_col).isNotNull() & finite & F.exists(values, lambda x: x != 0)).select(
            F.col(id_col).cast("long").alias("id"), values.alias("v")
        )

    def count_blocks(df: DataFrame, values: int) -> int:
        return max(1, math.ceil((df.agg(F.sum(F.size("v"))).first()[0] or 0) / values))

    rows, asked = sound(vectors), sound(queries)
    blocks, asked_blocks = count_blocks(rows, BLOCK_VALUES), count_blocks(asked, QUERY_BLOCK_VALUES)

    def drawn(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")  # by id, so equal vectors are spread too

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    pair = ["size", "block", "asked_block"]
    rows = rows.select("id", "v", F.size("v").alias("size"), drawn(blocks).alias("block"), each(asked_blocks).alias("asked_block"))
    asked = asked.select("id", "v", F.size("v").alias("size"), each(blocks).alias("block"), drawn(asked_blocks).alias("asked_block"))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found, scores, owners = [], [], []
        if len(block) and len(asked):
            block = block.sort_by("id")
            ids, matrix = block["id"].to_numpy(), _matrix(block["v"])
            codes = OneBitCodes(matrix)
            for own, query in zip(asked["id"].to_numpy(), _matrix(asked["v"])):
                near, score = _nearest(codes, matrix, ids, query, own, k)
                owners.append(own)
                found.append(near)
                scores.append(score)
        return pa.table({
            "query_id": pa.array(owners, pa.int64()), "ids": pa.array(found, pa.list_(pa.int64())),
            "scores": pa.array(scores, pa.list_(pa.float64())),
        })

    partial = rows.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInArrow(
        search, "query_id long, ids array<long>, scores array<double>"
    )
    pairs = F.transform(F.arrays_zip("ids", "scores"), lambda x: F.struct((-x["scores"]).alias("far"), x["ids"].alias("id")))
    best = partial.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias("vec_id"), (-F.col("x.far")).alias("score")
    )
