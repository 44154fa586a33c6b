"""Toxicity by a chain of linear classifiers.

The categories have an order.  The model of each category sees the text's features and the
probabilities of the categories before it.  In training those are predictions for folds that the
earlier model did not learn from, so that later models do not rely on them more than they may.

Features say which telling words, word beginnings and word endings a text uses, picked for each category by
how differently labelled documents use them."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vivarium.llm.labelled import apply_logistic, fit_logistic
from vivarium.llm.words import Words, word_pieces, word_slices

SAMPLE_ROWS = 8000  # labelled documents to learn from
TERMS = 160  # per category
FOLDS = 5
FLAG = 0.3  # probability from which a document counts as toxic
_FILTER_BITS = 22


def _hits(words: Words, terms: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Whether each row uses each term (sorted hashes); ``found`` marks their leading bits."""
    total = np.zeros((len(words.counts), len(terms)))
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    for pieces in word_pieces(words):
        at = np.flatnonzero(found[pieces >> np.uint64(64 - _FILTER_BITS)])
        column = np.minimum(np.searchsorted(terms, pieces[at]), len(terms) - 1)
        right = terms[column] == pieces[at]
        np.add.at(total, (row[at][right], column[right]), 1)
    return np.minimum(total, 1)


class ToxicityChain:
    """One linear model for each category, in order."""

    def __init__(self, categories: list[str]):
        self.categories = categories
        self.terms = np.zeros(1, np.uint64)
        self.models: list[np.ndarray] = []

    def select_terms(self, uses: list[np.ndarray], labels: np.ndarray) -> None:
        """Pick terms by the chi-square statistic of use against each category; ``uses`` has the
        distinct pieces of each document."""
        terms, index = np.unique(np.concatenate(uses), return_inverse=True)
        row = np.repeat(np.arange(len(uses)), [len(u) for u in uses])
        seen = np.bincount(index, minlength=len(terms)).astype(float)
        picked = []
        for y in labels.T:
            both, share = np.bincount(index, weights=y[row], minlength=len(terms)), y.mean()
            gain = (both - seen * share) ** 2 / (seen * max(share * (1 - share), 1e-9)) * (seen >= 4)
            picked.append(np.argsort(-gain, kind="stable")[:TERMS])
        self.terms = terms[np.unique(np.concatenate(picked))]

    def features(self, words: Words) -> np.ndarray:
        if not hasattr(self, "_found"):
            self._found = np.zeros(1 << _FILTER_BITS, bool)
            self._found[self.terms >> np.uint64(64 - _FILTER_BITS)] = True
        return _hits(words, self.terms, self._found)

    def fit(self, x: np.ndarray, labels: np.ndarray) -> ToxicityChain:
        # Equal documents share a fold, so that no prediction has seen its own row.
        fold = np.array([zlib.crc32(row.tobytes()) for row in x]) % FOLDS
        for y in labels.T:
            self.models.append(fit_logistic(x, y))
            outside = np.zeros(len(x))
            for k in np.unique(fold):
                if (fold == k).all():  # equal documents only
                    outside[:] = y.mean()
                    continue
                outside[fold == k] = apply_logistic(x[fold == k], fit_logistic(x[fold != k], y[fold != k]))
            x = np.column_stack([x, outside])
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities (rows, categories)."""
        width = x.shape[1]
        for model in self.models:
            x = np.column_stack([x, apply_logistic(x, model)])
        return x[:, width:]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_found"}


def fit_toxicity(labelled: DataFrame, categories: list[str], text_col: str = "text") -> ToxicityChain:
    """Learn the chain from documents with a 0/1 column for each category, none of them null.  Their
    distinct word pieces come to the driver, so pass a bounded sample."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = []
            for _, words in word_slices(batch[0], True):
                parts = word_pieces(words)
                for a, b in zip(words.first[:-1], words.first[1:]):
                    own.append(np.unique(np.concatenate([p[a:b] for p in parts])).tobytes())
            yield pa.record_batch([pa.array(own, pa.binary()), *batch.columns[1:]], ["pieces", *categories])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [row.tobytes() for _, w in word_slices(batch[0], True) for row in shared.value.features(w)]
            yield pa.record_batch([pa.array(x, pa.binary()), *batch.columns[1:]], ["x", *categories])

    picked = labelled.selectExpr(f"`{text_col}`", *[f"cast(`{c}` as int) as `{c}`" for c in categories])
    schema = ", ".join(f"`{c}` int" for c in categories)
    chain = ToxicityChain(categories)
    rows = picked.mapInArrow(pieces, f"pieces binary, {schema}").collect()
    if not rows:
        chain.models = [np.zeros(2 + k) for k in range(len(categories))]
        return chain
    chain.select_terms([np.frombuffer(r[0], np.uint64) for r in rows], np.array([r[1:] for r in rows], float))
    shared = labelled.sparkSession.sparkContext.broadcast(chain)
    rows = sorted(picked.mapInArrow(count, f"x binary, {schema}").collect())
    return chain.fit(np.array([np.frombuffer(r[0]) for r in rows]), np.array([r[1:] for r in rows], float))


def score_toxicity(docs: DataFrame, chain: ToxicityChain, text_col: str = "text") -> DataFrame:
    """Add ``<category>_score`` (probability) for every category, from the whole text alone.

    Null and empty texts use no term and get the base rate.  Columns of those names are replaced."""
    added = [f"{c}_score" for c in chain.categories]
    docs = docs.drop(*added)
    column, names = docs.columns.index(text_col), [*docs.columns, *added]
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [shared.value.predict(shared.value.features(w)) for _, w in word_slices(batch[column], True)]
            p = np.concatenate([*got, np.zeros((0, len(added)))])
            yield pa.record_batch([*batch.columns, *[pa.array(p[:, k]) for k in range(len(added))]], names)

    return docs.mapInArrow(apply, T.StructType([*docs.schema, *[T.StructField(c, T.DoubleType()) for c in added]]))
