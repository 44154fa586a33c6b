"""Remove passages that occur more than once in a corpus, found level by level.

Two equal windows also have equal halves in the same places.  The first level therefore looks at
windows of half the length only, and of these only at the one with the smallest hash in each full
window: equal full windows pick the same half.  Full windows are built, at twice the length, only
where the picked half is repeated; those repeated themselves are removed.  Longer windows can only
repeat where these do and would remove nothing more, so no candidate is left after that level.

Documents are dealt into blocks.  At each level a block sends its distinct hashes and gets back the
rarer kind: first those that are repeated and then, as most full windows left are repeated, those
that are not.  A passage shared by a third of the corpus costs one row per block, however often it
occurs there, and the rows grow in proportion to the text."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vivarium.llm.words import Words, free_name, mix, text_column, without, word_slices
from vivarium.session import cut_lineage

WINDOW_WORDS = 35
BLOCK_BYTES = 16_000_000

_SENT = "hash bigint, _block int, again boolean"


def _sliding(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``span`` values."""
    width = 1
    while 2 * width <= span:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (span - width)], values[span - width :]) if width < span else values


def _halves(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all full windows, the hash of the half picked in each, and the picked hashes,
    once for every place where one was picked."""
    half = (window + 1) // 2
    span = window - half + 1
    starts, hashes = words.windows(half)
    full = words.counts >= window
    inside = np.repeat(full, np.maximum(words.counts - half + 1, 0))
    starts, hashes = starts[inside], hashes[inside]
    if not len(hashes):
        return starts, hashes, hashes
    least = _sliding(hashes, span, np.minimum)
    last = np.repeat(words.first[1:], np.where(full, words.counts - half + 1, 0))
    valid = starts[: len(least)] + window <= last[: len(least)]
    # A place is picked if its hash is the least of a valid full window around it.
    padded = np.zeros(len(hashes) + span - 1, np.uint64)
    padded[span - 1 : span - 1 + len(least)] = np.where(valid, least, 0)
    picked = hashes[_sliding(padded, span, np.maximum) == hashes]
    return starts[: len(least)][valid], mix(least[valid]), mix(picked)


def _sent(block: int, hashes: list[np.ndarray]) -> pa.Table:
    """The distinct hashes of a block, and whether each occurs again inside it."""
    distinct, counts = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_counts=True)
    return pa.table({
        "hash": pa.array(distinct.view(np.int64)),
        "_block": pa.array(np.full(len(distinct), block, np.int32)),
        "again": pa.array(counts > 1),
    })


def _returned(sent: DataFrame, level: int, repeated: bool) -> DataFrame:
    """Those hashes that are ``repeated``, or are not, for each block that sent them.

    A hash has at most one row per block, so no group of this window is large."""
    senders = F.count(F.lit(1)).over(Window.partitionBy("hash"))
    wanted = (F.col("again") | (F.col("_senders") > 1)) == F.lit(repeated)
    return sent.withColumn("_senders", senders).where(wanted).select("_block", F.lit(level).alias("level"), "hash")


def _received(replies: pa.Table, level: int) -> np.ndarray:
    """The sorted hashes returned to a block at ``level``."""
    hashes, levels = replies["hash"].to_numpy().view(np.uint64), replies["level"].to_numpy()
    return np.sort(hashes[levels == level])


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Whether each value is in sorted ``of``; runs of one value are looked up once."""
    if not len(of) or not len(values):
        return np.zeros(len(values), bool)
    new = np.append(True, values[1:] != values[:-1])
    at = np.minimum(np.searchsorted(of, values[new]), len(of) - 1)
    return (of[at] == values[new])[np.cumsum(new) - 1]


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Take out of every text each word covered by a ``window`` of words that also starts anywhere
    else in the corpus, the same text included.  All occurrences go; windows are judged on the
    input, not on what is left.

    All columns stay; ``n_words`` and ``n_removed`` (which replace columns of those names) count the
    words of the input and those removed.  White space between kept words stays as it was.  A null
    text stays null with no words; texts shorter than a window stay as they are; repeated rows
    repeat each other and are emptied if long enough."""
    docs = docs.drop("n_words", "n_removed")
    block = free_name(docs.columns, "_block")
    column = docs.columns.index(text_col)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(1, math.ceil(size / BLOCK_BYTES))
    dealt = F.pmod(F.xxhash64(id_col, F.octet_length(text_col)), F.lit(parts)).cast("int")

    def send_halves(key: tuple, table: pa.Table) -> pa.Table:
        return _sent(key[0].as_py(), [_halves(w, window)[2] for _, w in word_slices(table["text"])])

    def candidates(text: pa.ChunkedArray, replies: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each slice of the block the first words and hashes of the full windows to compare."""
        repeated, out = _received(replies, 1), []
        for at, words in word_slices(text):
            starts, least, _ = _halves(words, window)
            starts = starts[_member(least, repeated)]
            full, hashes = words.windows(window)
            out.append((starts, hashes[np.searchsorted(full, starts)]))
        return out

    def send_windows(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        return _sent(key[0].as_py(), [h for _, h in candidates(table[text_col], replies)])

    def cut(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        text = table[text_col]
        found = candidates(text, replies)
        single = _received(replies, 2)
        counts, removed, pieces, lengths = [], [], [], []
        for (_, words), (starts, hashes) in zip(word_slices(text), found):
            starts = starts[~_member(hashes, single)]
            cover = np.zeros(len(words.start) + 1, np.int64)
            cover[starts] += 1
            cover[starts + window] -= 1
            gone = np.cumsum(cover[:-1]) > 0
            data, length = without(words, gone)
            total = np.append(0, np.cumsum(gone))
            counts.append(words.counts)
            removed.append(total[words.first[1:]] - total[words.first[:-1]])
            pieces.append(data.tobytes())
            lengths.append(length)
        table = table.drop_columns([block]).set_column(column, text_col, text_column(text, pieces, lengths))
        table = table.append_column("n_words", pa.array(np.concatenate([*counts, np.zeros(0, int)]), pa.int64()))
        return table.append_column("n_removed", pa.array(np.concatenate([*removed, np.zeros(0, int)]), pa.int64()))

    texts = docs.select(dealt.alias("_block"), F.col(text_col).alias("text"))
    replies = cut_lineage(_returned(texts.groupBy("_block").applyInArrow(send_halves, _SENT), 1, repeated=True))
    whole = docs.select("*", dealt.alias(block))  # the same for both steps, so that its shuffle is written once
    windows = whole.groupBy(block).cogroup(replies.groupBy("_block")).applyInArrow(send_windows, _SENT)
    replies = replies.union(_returned(windows, 2, repeated=False))
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return whole.groupBy(block).cogroup(replies.groupBy("_block")).applyInArrow(cut, schema)
