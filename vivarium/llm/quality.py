"""Document quality learned from preferences, as in a Bradley-Terry tournament.

A document labelled good is preferred to one labelled bad.  The chance of a preference is the
logistic function of the difference of two scores, and a score is linear in the document's
features, so the weights come from a logistic loss on feature differences.  The scores' quantile at
the share of bad labels becomes the threshold."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vivarium.llm.words import Words, word_slices

SAMPLE_ROWS = 8000  # labelled documents to learn from
PAIRS = 40_000
ACCEPT = 0.3  # score at the threshold
_SYMBOLS = [b"*&$%#@^~=+<>{}[]\\/_", b"!", b"|", b".,;:?", b"0123456789", b"\n", b"'\"()-"]


def features(words: Words) -> np.ndarray:
    """What each whole text looks like: sizes, shares of kinds of characters, and repetition."""
    rows, bounds, data = len(words.counts), words.bounds[:-1], words.data
    size = np.maximum(np.diff(words.bounds) - 1, 1)
    count = np.maximum(words.counts, 1)
    columns = [np.log1p(words.counts) / 10, np.add.reduceat(data > 127, bounds, dtype=np.int64) / size]
    upper = (data - np.uint8(65)) < 26
    shares = [np.add.reduceat(upper, bounds, dtype=np.int64) / size]
    kind = np.zeros(256, np.int64)
    for k, symbols in enumerate(_SYMBOLS, 1):
        kind[list(symbols)] = k
    at = np.flatnonzero((data < 65) & (data != 32) | (data > 90) & (data < 97) | (data > 122) & (data < 127))
    row = np.searchsorted(words.bounds, at, side="right") - 1
    table = np.bincount(row * 8 + kind[data[at]], minlength=rows * 8).reshape(rows, 8)
    shares += [table[:, k] / size for k in range(1, 8)]
    row = np.repeat(np.arange(rows), words.counts)
    same = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    shares.append(np.bincount(row[1:][same], minlength=rows) / count)
    order = np.lexsort((words.hashes, row))
    again = (words.hashes[order][1:] == words.hashes[order][:-1]) & (row[1:] == row[:-1])
    shares.append(np.bincount(row[1:][again], minlength=rows) / count)
    return np.column_stack([*columns, *shares, *[np.minimum(np.sqrt(s) * 4, 1) for s in shares]])


class PreferenceModel:
    """Scores between 0 and 1; ``ACCEPT`` and above is good."""

    def fit(self, x: np.ndarray, good: np.ndarray, seed: int = 0) -> PreferenceModel:
        rng = np.random.default_rng(seed)
        self.center, self.spread = x.mean(0), x.std(0) + 1e-3
        scaled = (x - self.center) / self.spread
        better, worse = np.flatnonzero(good), np.flatnonzero(~good)
        self.weights, self.threshold = np.zeros(x.shape[1]), 0.0
        if len(better) and len(worse):
            difference = scaled[rng.choice(better, PAIRS)] - scaled[rng.choice(worse, PAIRS)]
            for _ in range(15):  # Newton steps on the penalised logistic loss
                p = 1 / (1 + np.exp(np.clip(difference @ self.weights, -30, 30)))
                slope = self.weights * 10 - difference.T @ p
                bend = (difference * (p * (1 - p))[:, None]).T @ difference + np.eye(x.shape[1]) * 10
                self.weights -= np.linalg.solve(bend, slope)
            scores = np.sort(scaled @ self.weights)
            self.threshold = scores[len(worse) - 1 : len(worse) + 1].mean()
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        above = ((x - self.center) / self.spread) @ self.weights - self.threshold
        return 1 / (1 + np.exp(np.clip(math.log(1 / ACCEPT - 1) - above, -30, 30)))


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> PreferenceModel:
    """Learn from documents with a label (1 good, 0 bad).  Their features come to the driver, so
    pass a bounded sample.  With one kind of label only, every text gets the score ``ACCEPT``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [row.tobytes() for _, w in word_slices(batch[0]) for row in features(w)]
            yield pa.record_batch([pa.array(x, pa.binary()), batch[1]], ["x", "label"])

    picked = labelled.selectExpr(f"`{text_col}`", f"cast(`{label_col}` as int) as label")
    rows = sorted(picked.mapInArrow(describe, "x binary, label int").collect())
    x = np.array([np.frombuffer(r[0]) for r in rows]) if rows else np.zeros((1, 22))
    return PreferenceModel().fit(x, np.array([r[1] == 1 for r in rows] or [True]))


def score_quality(docs: DataFrame, model: PreferenceModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if good) to every row, from the whole text alone.

    Null counts as empty text, which gets a score like any other.  Columns of those names are replaced."""
    docs = docs.drop("score", "predicted")
    column, names = docs.columns.index(text_col), [*docs.columns, "score", "predicted"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.concatenate([*[shared.value.score(features(w)) for _, w in word_slices(batch[column])], np.zeros(0)])
            yield pa.record_batch([*batch.columns, pa.array(score), pa.array((score >= ACCEPT).astype(np.int32))], names)

    added = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return docs.mapInArrow(apply, T.StructType([*docs.schema, *added]))
