"""Byte-pair encoding and decoding with an automaton of the corpus's frequent words.

Splitting and merging follow the tokenizer file.  The most frequent words of the corpus are merged
once and compiled into a minimal acyclic transducer: words share prefixes and suffixes, and the
numbers on the path of a word add up to its place in the table of outputs, its token ids.  Executors
map the transducer into memory and walk it for all words of a slice at once.  Words that it does not
hold are merged exactly, also many at a time, so the lexicon changes speed but never a result."""

from __future__ import annotations

import json
import os
import re
import sys
import tempfile
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vivarium.llm.words import run_hashes
from vivarium.session import cut_lineage

LEXICON_WORDS = 50_000
SLICE_BYTES = 200_000  # of text encoded at once; a worker keeps the memory of its largest slice
_SPACE, _LETTER, _NUMBER, _OTHER, _SPECIAL = range(5)
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SUFFIXES = ["s", "t", "re", "ve", "m", "ll", "d"]  # split off after an apostrophe
_MARK = 0xD800  # surrogates never occur in valid text and stand for special tokens
_END = "</w>"
_kept_folders: list[tempfile.TemporaryDirectory] = []
_loaded: dict[str, object] = {}


def _kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, number, other or special."""
    if "kinds" not in _loaded:
        codes = {"L": _LETTER, "N": _NUMBER}
        table = np.array([codes.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
        table[_WHITE] = _SPACE
        table[_MARK : _MARK + 0x800] = _SPECIAL
        _loaded["kinds"] = table
    return _loaded["kinds"]


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Merge rules and special tokens of a tokenizer file of this kind: byte letters, an ending that
    marks the last piece of a word, lower case, white space dropped."""

    def __init__(self, content: str):
        data = json.loads(content)
        vocab, letters = data["model"]["vocab"], _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + _END] for c in letters], np.int64)
        self.size = 1 + max([*vocab.values(), *[t["id"] for t in data["added_tokens"]]])
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        # A rule whose product takes part in an earlier rule has to be applied one place at a time.
        first = np.full(self.size, len(made))
        np.minimum.at(first, keys // self.size, np.arange(len(made)))
        np.minimum.at(first, keys % self.size, np.arange(len(made)))
        self.single = first[made] < np.arange(len(made))
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.tokens = [names.get(i, "").encode() for i in range(self.size)]

    def merge(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words ``data[start:end]``, end to end, and how many each word has."""
        size = end - start
        word = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(word)) + np.repeat(start - np.cumsum(size) + size, size)
        ids = self.inner[data[at]]
        final = np.cumsum(size) - 1
        ids[final] = self.last[data[at][final]]
        done_ids, done_words = [], []
        while len(ids):
            key = ids[:-1] * self.size + ids[1:]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            valid = (self.keys[place] == key) & (word[1:] == word[:-1])
            rank = np.append(np.where(valid, self.ranks[place], len(self.keys)), len(self.keys))
            begin = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(rank, begin)
            length = np.diff(np.append(begin, len(word)))
            open_word = least < len(self.keys)
            least_at, open_at = np.repeat(least, length), np.repeat(open_word, length)
            done_ids.append(ids[~open_at])
            done_words.append(word[~open_at])
            take = (rank == least_at) & open_at
            # Of overlapping places every second one merges; of single rules only the first in a word.
            chosen = np.flatnonzero(take)
            if len(chosen):
                run = np.append(True, (chosen[1:] != chosen[:-1] + 1))
                number = np.arange(len(chosen)) - np.maximum.accumulate(np.where(run, np.arange(len(chosen)), 0))
                chosen = chosen[number % 2 == 0]
                new = np.append(True, word[chosen][1:] != word[chosen][:-1])
                chosen = chosen[new | ~self.single[rank[chosen]]]
                ids[chosen] = self.made[rank[chosen]]
                open_at[chosen + 1] = False
            ids, word = ids[open_at], word[open_at]
        ids, word = np.concatenate([*done_ids, ids]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(size))


def split_words(texts: list[str], special: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Normalise texts and cut them into words: all bytes, the words' bounds, and the bounds of each
    text in the list of words.  A special token is one word that begins with a surrogate."""
    pattern = re.compile("|".join(map(re.escape, special))) if special else None
    ready, marks = [], {name: chr(_MARK + k) for k, name in enumerate(special)}
    for text in texts:
        if pattern and "<" in text:
            text = pattern.sub(lambda m: marks[m[0]], text)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        ready.append(text.lower())
    joined = "\n".join([*ready, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _kinds()[codes]
    change = np.append(True, kind[1:] != kind[:-1]) | (kind == _NUMBER) | (kind == _SPECIAL)
    # An apostrophe alone takes a following suffix with it, and the letters after that stand alone.
    quote = np.flatnonzero((codes[:-1] == 39) & change[:-1] & (kind[1:] == _LETTER))
    for suffix in _SUFFIXES:
        hit = quote[quote + len(suffix) < len(codes)]
        for k, letter in enumerate(suffix, 1):
            hit = hit[codes[hit + k] == ord(letter)]
        change[hit + 1] = False
        after = hit + 1 + len(suffix)
        change[after] = True
        quote = np.setdiff1d(quote, hit, assume_unique=True)
    begin = np.flatnonzero(change)
    end = np.append(begin[1:], len(codes))
    word = kind[begin] != _SPACE
    width = 1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000)
    place = np.append(0, np.cumsum(width, dtype=np.int64))
    data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
    start, end = place[begin[word]], place[end[word]]
    lengths = np.cumsum([0, *[len(t) + 1 for t in ready]])
    return data, start, end, np.searchsorted(start, place[lengths])


def _distinct(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One place of each distinct word, each word's number among these, and their counts."""
    _, first, index, counts = np.unique(run_hashes(data, start, end), return_index=True, return_inverse=True, return_counts=True)
    return first, index, counts


def build_transducer(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal acyclic automaton of sorted distinct ``words``.

    ``next`` and ``add`` (state, byte class) hold the following state (0: none) and the number to add
    on the way; ``final`` marks states where a word ends.  The numbers on a word's path add up to its
    index in ``words``."""
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = [(False, ())]  # number 0 is no state
    path: list[list] = [[False, []]]  # unfinished states of the last word: final, [(byte, state)]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            if key not in register:
                register[key] = len(states)
                states.append(key)
            path[-1][1][-1] = (path[-1][1][-1][0], register[key])

    last = b""
    for word in words:
        common = len(os.path.commonprefix([last, word]))
        close(common)
        for byte in word[common:]:
            path[-1][1].append((byte, 0))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    used = sorted({byte for _, arcs in states for byte, _ in arcs})
    classes = np.zeros(256, np.int64)
    classes[used] = np.arange(1, len(used) + 1)
    follow, add = (np.zeros((len(states), len(used) + 1), np.int32) for _ in range(2))
    size = np.zeros(len(states), np.int64)
    for number, (final, arcs) in enumerate(states):  # a state comes after all that follow it
        total = int(final)
        for byte, to in arcs:
            follow[number, classes[byte]], add[number, classes[byte]] = to, total
            total += size[to]
        size[number] = total
    return {"next": follow, "add": add, "final": np.array([f for f, _ in states]), "classes": classes}


def look_up(transducer: dict[str, np.ndarray], data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Index of each word ``data[start:end]`` in the lexicon, or -1."""
    follow, add, classes = transducer["next"].reshape(-1), transducer["add"].reshape(-1), transducer["classes"]
    width = transducer["next"].shape[1]
    found = np.full(len(start), -1)
    left, at, stop = np.arange(len(start)), start, end
    state, index = np.full(len(start), len(transducer["final"]) - 1), np.zeros(len(start), np.int64)
    while len(left):
        cell = state * width + classes[data[at]]
        state, index, at = follow[cell].astype(np.int64), index + add[cell], at + 1
        over = (at == stop) & transducer["final"][state]
        found[left[over]] = index[over]
        on = (state > 0) & (at < stop)
        left, at, stop, state, index = left[on], at[on], stop[on], state[on], index[on]
    return found


class Encoder:
    """A vocabulary with its lexicon."""

    def __init__(self, vocabulary: Vocabulary, transducer: dict[str, np.ndarray], ids: np.ndarray, bounds: np.ndarray):
        self.vocabulary, self.transducer, self.ids, self.bounds = vocabulary, transducer, ids, bounds

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and each text's bounds in them."""
        data, start, end, bounds = split_words(texts, self.vocabulary.special)
        first, index, _ = _distinct(data, start, end)
        start, end = start[first], end[first]
        known = look_up(self.transducer, data, start, end)
        special = (data[start] == 0xED) & (end - start == 3) & (data[np.minimum(start + 1, len(data) - 1)] >= 0xA0)
        rest = np.flatnonzero((known < 0) & ~special)
        merged, count = self.vocabulary.merge(data, start[rest], end[rest])
        names = np.array([*self.vocabulary.special.values(), 0], np.int64)
        table = np.concatenate([self.ids, merged, names])
        begin, size = np.zeros(len(start), np.int64), np.ones(len(start), np.int64)
        held = known >= 0
        begin[held], size[held] = self.bounds[known[held]], np.diff(self.bounds)[known[held]]
        begin[rest], size[rest] = len(self.ids) + np.cumsum(count) - count, count
        begin[special] = len(self.ids) + len(merged) + (data[start[special] + 2].astype(np.int64) & 0x3F)
        size = size[index]
        place = np.append(0, np.cumsum(size))
        ids = table[np.arange(place[-1]) + np.repeat(begin[index] - place[:-1], size)]
        return ids.astype("<u4"), place[bounds]


def _slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in slices of about ``SLICE_BYTES`` (at least one text), with each slice's first row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, side="right")))
        yield at, [text or "" for text in column.slice(at, to - at).to_pylist()]
        at = to


def count_words(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """How often each word of the tokenizer's splitting occurs in all texts: ``word``, ``count``."""
    special = vocabulary.special

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch[0]):
                data, start, end, _ = split_words(texts, special)
                first, _, counts = _distinct(data, start, end)
                words = [data[a:b].tobytes() for a, b in zip(start[first].tolist(), end[first].tolist())]
                yield pa.record_batch([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["word", "count"])

    counted = docs.select(text_col).mapInArrow(count, "word binary, count long")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(docs: DataFrame, tokenizer: str, text_col: str = "text", words: int = LEXICON_WORDS) -> str:
    """Compile up to ``words`` of the most frequent words of ``docs`` and send the file to all executors.
    Returns the file's name, for ``encode`` and ``decode``."""
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    vocabulary = Vocabulary(content)
    counted = cut_lineage(count_words(docs, vocabulary, text_col))
    # Words are taken in classes of similar frequency while they fit, so that no task sends more.
    level = F.floor(F.log2("count") * 16)
    least, total = None, 0
    for row in counted.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect():
        total += row["n"]
        if total > words:
            break
        least = row["level"]
    rows = counted.where(level >= F.lit(least)).select("word").collect()
    lexicon = sorted(bytes(r["word"]) for r in rows if r["word"][0] != 0xED)
    end = np.cumsum([len(w) for w in lexicon], dtype=np.int64)
    ids, count = vocabulary.merge(
        np.frombuffer(b"".join(lexicon), np.uint8), end - np.array([len(w) for w in lexicon], np.int64), end
    )
    parts = build_transducer(lexicon) | {
        "ids": ids, "bounds": np.append(0, np.cumsum(count)), "tokenizer": np.frombuffer(content.encode(), np.uint8)
    }
    folder = tempfile.TemporaryDirectory(prefix="lexicon-")
    _kept_folders.append(folder)  # executors fetch the file as long as this process runs
    path = os.path.join(os.path.realpath(folder.name), os.path.basename(folder.name) + ".bin")
    header, offset = {}, 4096
    for name, part in parts.items():
        header[name] = [str(part.dtype), part.shape, offset]
        offset += -(-part.nbytes // 64) * 64
    with open(path, "wb") as file:
        file.write(json.dumps(header).encode().ljust(4096))
        for name, part in parts.items():
            file.seek(header[name][2])
            file.write(part.tobytes())
        file.truncate(offset)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def load_encoder(lexicon: str) -> Encoder:
    """The encoder of ``build_lexicon``, mapped into memory and kept for the process's next tasks until
    another lexicon is asked for."""
    if _loaded.get("lexicon") != lexicon:
        path = SparkFiles.get(lexicon)
        with open(path, "rb") as file:
            header = json.loads(file.read(4096))
        parts = {k: np.memmap(path, d, "r", o, tuple(s)) if np.prod(s) else np.zeros(s, d) for k, (d, s, o) in header.items()}
        vocabulary = Vocabulary(parts.pop("tokenizer").tobytes().decode())
        ids, bounds = parts.pop("ids"), parts.pop("bounds")
        _loaded["lexicon"], _loaded["encoder"] = lexicon, Encoder(vocabulary, parts, ids, bounds)
    return _loaded["encoder"]


def encode(docs: DataFrame, lexicon: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``: the whole text's token ids as packed little-endian unsigned 32-bit integers.

    Null and empty texts have none.  A column of that name is replaced; repeated rows stay."""
    docs = docs.drop("ids")
    column, names = docs.columns.index(text_col), [*docs.columns, "ids"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(lexicon)
        for batch in batches:
            for at, texts in _slices(batch[column]):
                ids, bounds = encoder.encode(texts)
                packed = pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.record_batch([*batch.slice(at, len(texts)).columns, packed], names)

    return docs.mapInArrow(apply, T.StructType([*docs.schema, T.StructField("ids", T.BinaryType())]))


def decode(encoded: DataFrame, lexicon: str) -> DataFrame:
    """Add ``decoded``: the tokens of ``ids`` with one space between, as the tokenizer's library does
    for files without a decoder.  Without ids it is empty.  A column of that name is replaced."""
    encoded = encoded.drop("decoded")
    column, names = encoded.columns.index("ids"), [*encoded.columns, "decoded"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_encoder(lexicon).vocabulary.tokens
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(x.as_buffer(), "<u4").tolist() if x.is_valid else [] for x in part[column]]
                text = pa.array([b" ".join(map(tokens.__getitem__, x)) for x in ids], pa.binary()).cast(pa.string())
                yield pa.record_batch([*part.columns, text], names)

    return encoded.mapInArrow(apply, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
