"""Benchmark decontamination: find short test items inside long documents.

A document's own MinHash says nothing about a short item inside it, so the sketch is made of the
item: its smallest shingle hashes.  Items are partitioned by size, and a partition's sketches hold
one hash more than its items may miss.  A document that contains enough of an item therefore always
holds at least one sketched hash.  Such hits are verified by exact containment of the item's
shingles in the whole document, so none is lost and none is guessed."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vivarium.llm.words import Words, word_slices

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_BYTES = 32_000_000
_FILTER_BITS = 22


class ItemIndex:
    """Sketches and shingle sets of one block of test items."""

    def __init__(self, texts: list[str], n: int, threshold: float):
        self.n, self.threshold = n, threshold
        self.sets: list[np.ndarray] = []
        for _, words in word_slices(pa.array(texts, pa.string()), lower=True):
            hashes, bounds = words.shingles(n)
            for a, b, count in zip(bounds[:-1], bounds[1:], words.counts):
                self.sets.append(np.unique(hashes[a:b]) if count >= n else hashes[:0])
        keys, items = [], []
        for i, shingles in enumerate(self.sets):
            if len(shingles):
                largest = 1 << math.ceil(math.log2(len(shingles)))  # of the item's size partition
                sketch = shingles[: largest - math.ceil(threshold * largest - 1e-9) + 1]
                keys.append(sketch)
                items.append(np.full(len(sketch), i))
        self.keys = np.concatenate([*keys, np.zeros(0, np.uint64)])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.items = self.keys[order], np.concatenate([*items, np.zeros(0, int)])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, words: Words) -> list[tuple[int, int, float]]:
        """(row, item, containment) of every item that a row of ``words`` contains."""
        hashes, bounds = words.shingles(self.n)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        left = np.searchsorted(self.keys, hashes[at], side="left")
        count = np.searchsorted(self.keys, hashes[at], side="right") - left
        rows = np.repeat(np.searchsorted(bounds, at, side="right") - 1, count)
        entry = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
        found = []
        for row, item in np.unique(np.stack([rows, self.items[entry]]), axis=1).T.tolist():
            own = hashes[bounds[row] : bounds[row + 1]]
            share = float(np.isin(self.sets[item], own).mean())
            if share >= self.threshold - 1e-9:
                found.append((row, item, share))
        return found


def _item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list[str]]]:
    """The test items in blocks of bounded size."""
    picked = items.where(F.col(text_col).isNotNull()).select(item_col, text_col).distinct()
    total = picked.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    for b in range(blocks):
        rows = picked.where(F.pmod(F.xxhash64(item_col, text_col), F.lit(blocks)) == b).collect()
        yield [r[0] for r in rows], [r[1] for r in rows]


def find_items(
    docs: DataFrame, items: DataFrame, doc_col: str = "doc_id", item_col: str = "item_id",
    text_col: str = "text", n: int = SHINGLE_WORDS, threshold: float = CONTAINMENT,
) -> DataFrame:
    """One row for each document and test item whose distinct ``n``-word shingles (A-Z lower-cased)
    occur in the document's whole text to a share of ``threshold`` or more: the two ids and
    ``containment``.

    Null and empty texts, and items of fewer than ``n`` words, match nothing.  Repeated document
    rows give repeated results; an item id with several texts can match by each.  Test items reach
    the executors in blocks of bounded size; a larger benchmark takes more passes."""
    schema = T.StructType([
        T.StructField(doc_col, docs.schema[doc_col].dataType),
        T.StructField(item_col, items.schema[item_col].dataType),
        T.StructField("containment", T.DoubleType()),
    ])
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, texts in _item_blocks(items, item_col, text_col):
        shared = docs.sparkSession.sparkContext.broadcast((ids, ItemIndex(texts, n, threshold)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, index = shared.value
            for batch in batches:
                hits = [(at + r, i, c) for at, w in word_slices(batch[1], True) for r, i, c in index.search(w)]
                yield pa.record_batch([
                    batch[0].take(pa.array([r for r, _, _ in hits], pa.int64())),
                    pa.array([ids[i] for _, i, _ in hits]).cast(item_type),
                    pa.array([c for _, _, c in hits], pa.float64()),
                ], [doc_col, item_col, "containment"])

        item_type = pa.array(ids[:1]).type if ids else pa.int64()
        found = found.union(docs.select(doc_col, text_col).mapInArrow(search, schema))
    return found


def drop_contaminated(
    docs: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text",
    n: int = SHINGLE_WORDS, threshold: float = CONTAINMENT,
) -> DataFrame:
    """The documents that contain no test item, with all their columns; see ``find_items``."""
    for _, texts in _item_blocks(items, item_col, text_col):
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(texts, n, threshold))
        column = docs.columns.index(text_col)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for at, words in word_slices(batch[column], True):
                    clean[[at + r for r, _, _ in shared.value.search(words)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
