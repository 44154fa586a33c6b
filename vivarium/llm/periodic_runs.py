"""Find stretches of text that repeat themselves, such as a sentence written over and over.

A run is a longest stretch of words in which each word equals the one a period before it.  It is
caught while the text is read.  For every power of two ``b``, the text read so far is cut into
completed blocks of ``b`` words, and each block keeps a catcher: the hash of its last ``b - 1`` words.
Every appended word compares the suffix of that length with the catchers ``2 b`` to ``4 b`` words
back.  A run whose period lies in this range holds two equal suffixes that meet one of them, so
an equal pair is the only place where the words themselves are compared; it grows to its full run.

The words of many documents are handled at once as arrays, and a document never leaves its task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vivarium.llm.words import Words, text_column, without, word_slices

LEAST_WORDS = 12  # in a run
_SMALLEST = 4  # words in a block; the catchers of these also serve the periods below two blocks

_RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def _same_length(a: np.ndarray, b: np.ndarray) -> int:
    """For how many places from the first on ``a`` and ``b`` agree."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        to = min(at + step, size)
        other = a[at:to] != b[at:to]
        if other.any():
            return at + int(other.argmax())
        at, step = to, 4 * step
    return size


def _catches(words: Words, block: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every suffix that meets a catcher of ``block`` words: the text's row, the suffix's end (the
    number of words read of this text) and the distance back to the catcher."""
    counts, width = words.counts, block - 1
    starts, hashes = words.windows(width)
    suffix = np.zeros(len(words.start), np.uint64)  # by the last word
    suffix[starts + width - 1] = hashes
    row = np.repeat(np.arange(len(counts)), np.where(counts >= max(least, 0 if block == _SMALLEST else 4 * block), counts, 0))
    size = np.bincount(row, minlength=len(counts))
    end = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + 1
    last = words.first[row] + end - 1
    caught = []
    for back in range(0 if block == _SMALLEST else 2, 4):
        period = end % block + back * block
        near = np.flatnonzero((period > 0) & (end - period >= width))
        near = near[suffix[last[near]] == suffix[last[near] - period[near]]]
        caught.append((row[near], end[near], period[near]))
    return tuple(map(np.concatenate, zip(*caught)))


def _merge(word: np.ndarray, end: np.ndarray, period: np.ndarray, width: int, known: list[tuple[int, int, int]]) -> None:
    """Grow the caught squares of one text and add them to its ``known`` runs (start, end, period).

    Squares inside a stretch whose period divides theirs belong to that stretch."""
    order = np.lexsort((end, period))
    end, period = end[order], period[order]

    def outside(start: int, stop: int, of: int) -> np.ndarray:
        return (end - period - width < start) | (end > stop) | (period % of != 0)

    for run in known:
        keep = outside(*run)
        end, period = end[keep], period[keep]
    while len(end):
        e, p = int(end[0]), int(period[0])
        start = e - p - _same_length(word[: e - p][::-1], word[:e][::-1])
        stop = e + _same_length(word[e - p :], word[e:])
        known.append((start, stop, p))
        keep = outside(start, stop, p)
        end, period = end[keep], period[keep]


def find_runs(words: Words, least: int = LEAST_WORDS) -> dict[int, list[tuple[int, int, int]]]:
    """The runs (start, length, smallest period) of each row that has any, by start, then period.

    A run has at least ``least`` words (12 or more) and two periods."""
    known: dict[int, list[tuple[int, int, int]]] = {}
    block, longest = _SMALLEST, int(words.counts.max(initial=0))
    while longest >= max(least, 0 if block == _SMALLEST else 4 * block):
        row, end, period = _catches(words, block, least)
        order = np.argsort(row, kind="stable")
        row, end, period = row[order], end[order], period[order]
        begin = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else row
        for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(row)]):
            own = words.hashes[words.first[row[a]] : words.first[row[a] + 1]]
            _merge(own, end[a:b], period[a:b], block - 1, known.setdefault(int(row[a]), []))
        block *= 2
    runs = {}
    for row, stretches in known.items():
        found = sorted((a, b - a, p) for a, b, p in stretches if b - a >= max(least, 2 * p))
        if found:
            runs[row] = sorted(found, key=lambda run: (run[0], run[2]))
    return runs


def collapse_runs(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Keep only the first period of every run of a text, and list the runs.

    All columns stay.  ``runs`` (which replaces a column of that name) holds start, length and smallest
    period in words, by start, then period.  White space between kept words stays as it was.  A null
    text stays null, and it, empty and short texts have no runs; repeated rows are treated alike."""
    docs = docs.drop("runs")
    column, names = docs.columns.index(text_col), [*docs.columns, "runs"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, lengths, sizes, values = [], [], np.zeros(len(batch), np.int64), []
            for at, words in word_slices(batch[column]):
                change = np.zeros(len(words.start) + 1, np.int64)
                for row, runs in sorted(find_runs(words, least).items()):
                    sizes[at + row] = len(runs)
                    values += runs
                    for start, length, period in runs:
                        change[words.first[row] + start + period] += 1
                        change[words.first[row] + start + length] -= 1
                data, length = without(words, np.cumsum(change[:-1]) > 0)
                pieces.append(data.tobytes())
                lengths.append(length)
            flat = np.array(values, np.int64).reshape(-1, 3)
            runs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), runs)
            columns = [*batch.columns, runs]
            columns[column] = text_column(batch[column], pieces, lengths)
            yield pa.record_batch(columns, names)

    return docs.mapInArrow(apply, T.StructType([*docs.schema, T.StructField("runs", _RUNS)]))
