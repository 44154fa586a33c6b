"""Words and word shingles of whole Arrow text columns, hashed in numpy.

A word is a maximal run of bytes other than space and the control characters tab to carriage
return.  In UTF-8 those six bytes never occur inside another character, so words are found on the
raw bytes and no Python string is made.  A polynomial hash over prefix sums gives the hash of every
word, and of every run of ``n`` words, in a fixed number of passes whatever ``n`` is."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 16

_EMPTY, _SPACE = (pa.scalar(x, pa.large_string()) for x in ("", " "))

def free_name(columns: Iterable[str], name: str) -> str:
    """``name`` with as many underscores in front as it takes to be none of ``columns``, in any case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits; one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1`` modulo 2**64; the longest table is kept."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 64), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def _run_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each pair of bounds."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(codes) + 1)[start] + (end - start).astype(np.uint64))


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``data[start:end]`` for each pair of bounds."""
    return _run_hashes(_BYTE_CODE[data], start, end)


class Words:
    """The words of consecutive rows.

    ``data`` holds the rows' bytes, each row followed by one space.  Row ``i`` has the words
    ``first[i]`` to ``first[i + 1] - 1``; word ``w`` is ``data[start[w]:end[w]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool):
        self.data, self.bounds = data, bounds
        inside = np.zeros(len(data) + 1, bool)
        inside[1:] = (data != 32) & (data - np.uint8(9) > 4)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.start, bounds)
        self.lower = lower
        self._hashes: np.ndarray | None = None

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            codes = (_LOWER_CODE if self.lower else _BYTE_CODE)[self.data]
            self._hashes = _run_hashes(codes, self.start, self.end)
        return self._hashes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of ``n`` words that lie in one row."""
        last = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(len(last)) + n <= last)
        return at, _run_hashes(self.hashes, at, at + n)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``n``-word shingles row by row, and each row's bounds in them.

        A row with fewer words has its whole sequence as one shingle, a row without words none."""
        count = self.counts
        sizes = np.where(count >= n, count - n + 1, np.minimum(count, 1))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - self.first[:-1], sizes)
        end = np.minimum(at + n, np.repeat(self.first[1:], sizes))
        return _run_hashes(self.hashes, at, end), bounds


def word_slices(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """The words of a text column in slices small enough for the processor's cache (at least one row each), with each
    slice's first row.  Null counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if not len(column):
        return
    texts = pc.cast(pc.fill_null(column, ""), pa.large_string())
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        part = pc.binary_join_element_wise(texts.slice(at, to - at), _EMPTY, _SPACE)
        bounds = np.concatenate([[0], ends[at:to] - done])
        offset = np.frombuffer(part.buffers()[1], np.int64)[part.offset]
        data = np.frombuffer(part.buffers()[2], np.uint8)[offset : offset + bounds[-1]]
        yield at, Words(data, bounds, lower)
        at = to


def without(words: Words, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' bytes without the words marked ``gone`` and the white space after them, and the
    length of each row."""
    until = np.append(words.start[1:], len(words.data))
    final = words.first[1:][words.counts > 0] - 1
    until[final] = (words.bounds[1:] - 1)[words.counts > 0]
    change = np.zeros(len(words.data) + 1, np.int32)
    change[words.start[gone]] += 1
    change[until[gone]] -= 1
    keep = np.cumsum(change[:-1]) == 0
    keep[words.bounds[1:] - 1] = False
    return words.data[keep], np.add.reduceat(keep, words.bounds[:-1], dtype=np.int64)


def text_column(original: pa.Array | pa.ChunkedArray, pieces: list[bytes], lengths: list[np.ndarray]) -> pa.Array:
    """Texts of the given lengths, end to end in ``pieces``; null where ``original`` is."""
    ends = np.append(0, np.cumsum(np.concatenate([*lengths, np.zeros(0, np.int64)]))).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(original), pa.py_buffer(ends), pa.py_buffer(b"".join(pieces)))
    missing = original.is_null()
    missing = missing.combine_chunks() if isinstance(missing, pa.ChunkedArray) else missing
    return pc.if_else(missing, pa.scalar(None, pa.string()), texts)


def word_pieces(words: Words, beginning: int = 7, ending: int = 3) -> list[np.ndarray]:
    """For every word three hashes: of the letters it begins with, of the first bytes of these, and
    of the word's last bytes.  Punctuation after a word does not change the first two."""
    codes = (_LOWER_CODE if words.lower else _BYTE_CODE)[words.data]
    start, end = words.start, words.end
    other = np.flatnonzero((words.data < 128) & ((words.data | np.uint8(32)) - np.uint8(97) > 25))
    letters = other[np.searchsorted(other, start)] if len(start) else end  # a row ends in a space
    starts = np.concatenate([start, start, np.maximum(end - ending, start)])
    ends = np.concatenate([letters, np.minimum(start + beginning, letters), end])
    kinds = np.repeat(np.arange(3, dtype=np.uint64), len(start))
    return np.split(mix(_run_hashes(codes, starts, ends) + kinds), 3)
