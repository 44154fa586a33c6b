"""Join documents whose sets of word shingles are similar, with adaptive multi-match prefixes.

All shingles have one order, rare ones first.  If two sets overlap enough, their prefixes in this
order share a shingle; prefixes longer by ``m - 1`` share ``m``.  Each document picks its own ``m``:
a longer prefix is read in more lists, but a pair has to meet ``m`` times before it is verified.
The estimated list lengths decide which is cheaper.

Equal sets count as one node.  Pairs that meet often enough form groups, each set is sent to its
group once, and all pairs of a group are decided there by exact intersection.  A prefix shingle
shared by very many documents is not written out as pairs.  Documents that have enough of such
shingles, as in a large family of near copies, are put in one group by them directly, and large
groups are worked off in pairs of tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivarium.llm.components import connected_components
from vivarium.llm.key_filter import may_hold
from vivarium.llm.words import Words, free_name, mix, word_slices
from vivarium.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 80
MATCHES = 4  # most prefix shingles that a pair may have to share
VERIFY_COST = 8  # of one candidate, in list entries read
CROWD = 32  # documents on a prefix shingle's list above which no pairs are written for it
TILE_ROWS = 1000
TILE_BYTES = 24_000_000
_CELL_BITS = 20
_SLICES = 64


def _sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each row, sorted."""
    hashes, bounds = words.shingles(n)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = hashes[a:b]
        own.sort()
        yield own[np.append(True, own[1:] != own[:-1])] if b - a > 1 else own


def _node(shingles: np.ndarray) -> int:
    """A 64-bit digest of a set."""
    total = np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)
    return int(mix(total).view(np.int64)[0])


def shingle_frequencies(docs: DataFrame, text_col: str, n: int) -> np.ndarray:
    """How many documents hold a shingle, added up over cells of the hash range.

    A fixed number of cells, whatever the size of the corpus; every document is counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << _CELL_BITS, np.uint32)
        for batch in batches:
            for _, words in word_slices(batch[0], True):
                got = np.concatenate([*_sets(words, n), np.zeros(0, np.uint64)]) >> np.uint64(64 - _CELL_BITS)
                np.add.at(cells, got.astype(np.int64), np.uint32(1))
        parts = [x.tobytes() for x in np.split(cells, _SLICES)]
        yield pa.record_batch([pa.array(range(_SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.uint32).astype(np.uint64) for x in table["counts"])
        total = np.minimum(total, 0xFFFFFFFF).astype(np.uint32)
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "slice int, counts binary"
    rows = docs.select(text_col).mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    by_slice = {r[0]: np.frombuffer(r[1], np.uint32) for r in rows}
    return np.concatenate([by_slice.get(i, np.zeros((1 << _CELL_BITS) // _SLICES, np.uint32)) for i in range(_SLICES)])


def adaptive_prefix(shingles: np.ndarray, cells: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """A set's number of matches and its prefix, as tokens that sort rare shingles first."""
    size = len(shingles)
    if size * 100 // percent <= size:
        return 0, shingles[:0]  # only an equal set is similar enough
    least = -(-size * percent // 100)
    most = min(MATCHES, least)
    frequency = np.minimum(cells[(shingles >> np.uint64(64 - _CELL_BITS)).astype(np.int64)], (1 << 24) - 1)
    tokens = frequency.astype(np.uint64) << np.uint64(40) | shingles & np.uint64((1 << 40) - 1)
    longest = size - least + most
    if longest < size:
        tokens = np.partition(tokens, longest - 1)[:longest]
    tokens.sort()
    read = np.cumsum((tokens >> np.uint64(40)).astype(np.float64))
    cost = [read[size - least + m - 1] * (1 + VERIFY_COST / m) for m in range(1, most + 1)]
    matches = 1 + int(np.argmin(cost))
    return matches, tokens[: size - least + matches]


def _overlaps(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right (or on the left)."""
    sets = left + (right or [])
    values, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[index]
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right) if right else len(left)), np.float32)
    width = 2048
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        block = np.zeros((len(sets), width), np.float32)
        block[row[a:b], column[a:b] - at] = 1
        total += block[: len(left)] @ block[len(left) if right else 0 :].T
    return total


def _candidates(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that connect all sets which may be similar, from their prefixes.

    ``entries`` has a row (node, matches, token) for each prefix token.  Similar sets share as many tokens
    as the smaller ``matches`` of the two asks for.  Tokens on few lists are counted pair by pair.  Of the
    other, crowded ones a pair shares at most as many as either set has:

    - If one set has fewer than needed, the pair shares the rest among the counted tokens.
    - If both have enough, the pair either shares a crowded token, whose list connects all its sets with
      enough of them, or has all needed tokens among the counted ones."""
    frequent = cut_lineage(entries.groupBy("token").agg(F.count("*").alias("length")).where(F.col("length") > CROWD).select("token"))
    in_crowd = may_hold(frequent)(F.col("token"))
    suspects = entries.where(in_crowd)
    crowded = cut_lineage(suspects.join(frequent, "token", "left_semi").distinct())

    # No token is on many rows here.  Both uses of the rows need the same columns, so one shuffle serves both.
    few = entries.where(~in_crowd).union(suspects.join(frequent, "token", "left_anti").select(*entries.columns)).repartition("token")
    lists = few.groupBy("token").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.min("matches").alias("lowest"))
    short = few.join(lists.where("least != most and lowest > 0").select("token"), "token").groupBy("token").agg(
        F.array_sort(F.collect_set(F.struct("node", "matches"))).alias("list")
    )
    each_pair = F.flatten(F.transform("list", lambda x, at: F.transform(
        F.slice("list", at + 2, F.lit(CROWD)),
        lambda y: F.struct(x["node"].alias("a"), y["node"].alias("b"), F.least(x["matches"], y["matches"]).alias("needed")),
    )))
    met = short.select(F.inline(each_pair)).groupBy("a", "b").agg(F.count("*").alias("met"), F.min("needed").alias("needed"))

    held = cut_lineage(crowded.groupBy("node").agg(F.count("*").alias("held")))
    both = met.where("met < needed").join(held.select(F.col("node").alias("a"), F.col("held").alias("held_a")), "a").join(
        held.select(F.col("node").alias("b"), F.col("held").alias("held_b")), "b"
    )
    shared = F.least("held_a", "held_b")
    rest = both.where((shared < F.col("needed")) & (F.col("met") + shared >= F.col("needed")))

    lowest = crowded.groupBy("token").agg(F.min("matches").alias("lowest"))
    enough = crowded.join(held, "node").join(lowest, "token").where("held >= lowest").select("token", "node")
    centres = enough.groupBy("token").agg(F.min("node").alias("centre"))
    stars = enough.join(centres, "token").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    return met.where("met >= needed").select("a", "b").union(rest.select("a", "b")).union(stars.distinct())


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Group documents by similar sets of ``n``-word shingles (A-Z lower-cased).

    Two documents link when their intersection is at least ``percent`` hundredths of their union.
    One row per document: the id, ``text_hash`` (to tell rows of one id apart), ``n_shingles``,
    ``component_id`` (smallest id reachable by links, itself included), ``n_links`` (documents linked
    directly) and ``first`` (true for the one row to keep of each group; of rows repeated whole, all).
    A text of fewer than ``n`` words has one shingle; null and empty texts have none, link with
    nothing and are their own group."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(shingle_frequencies(docs, text_col, n))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, node, matches, prefix = [], [], [], []
            for _, words in word_slices(batch[2], True):
                for shingles in _sets(words, n):
                    size.append(len(shingles))
                    node.append(_node(shingles) if len(shingles) else None)
                    m, tokens = adaptive_prefix(shingles, shared.value, percent)
                    matches.append(m)
                    prefix.append(tokens.view(np.int64))
            bounds = np.append(0, np.cumsum([len(x) for x in prefix])).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*prefix, np.zeros(0, np.int64)])))
            yield pa.record_batch(
                [batch[0], batch[1], pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(matches, pa.int32()), tokens],
                ["id", "text_hash", "n_shingles", "node", "matches", "prefix"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    rows = cut_lineage(texts.mapInArrow(
        describe, f"id {id_type}, text_hash bigint, n_shingles bigint, node bigint, matches int, prefix array<bigint>"
    ))

    groups = connected_components(_candidates(rows.select("node", "matches", F.explode("prefix").alias("token"))))

    # Send one text of each set to its group; large groups are cut into tiles, compared pair by pair.
    one = rows.where("node is not null").groupBy("node").agg(
        F.min(F.struct("id", "text_hash")).alias("one"), F.count("*").alias("copies"), F.first("n_shingles").alias("size")
    )
    members = groups.join(one, "node")
    tiles = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("size") * 8 / TILE_BYTES)).cast("int").alias("tiles")
    )
    members = members.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    wanted = cut_lineage(members.select("component", "tiles", "tile", "node", "copies", "one.id", "one.text_hash"))
    held = may_hold(wanted.select("text_hash"))
    sent = texts.where(held(F.col("text_hash"))).join(
        wanted, texts["id"].eqNullSafe(wanted["id"]) & (texts["text_hash"] == wanted["text_hash"])
    ).select("component", "tiles", "tile", "node", "copies", "text")
    sent = sent.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    sent = sent.withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")})

    def compare(table: pa.Table) -> pa.Table:
        node, first = np.unique(table["node"].to_numpy(), return_index=True)  # a row repeated whole comes twice
        table = table.take(pa.array(first))
        sets = [s for _, words in word_slices(table["text"], True) for s in _sets(words, n)]
        tile, copies = table["tile"].to_numpy(), table["copies"].to_numpy()
        size = np.array([len(s) for s in sets], np.int64)
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        left = np.flatnonzero(tile == i)
        right = np.flatnonzero(tile == j)
        links = np.zeros(len(node), np.int64)
        label = node.copy()
        if len(left) and len(right):
            common = _overlaps([sets[k] for k in left], [sets[k] for k in right] if i != j else None)
            linked = 100 * common >= percent * (size[left][:, None] + size[right][None, :] - common)
            if i == j:
                np.fill_diagonal(linked, False)
            links[left] += linked @ copies[right]
            if i != j:
                links[right] += linked.T @ copies[left]
            a, b = np.nonzero(linked)
            a, b = left[a], right[b]
            while len(a):
                before = label.copy()
                np.minimum.at(label, a, label[b])
                np.minimum.at(label, b, label[a])
                if (before == label).all():
                    break
        return pa.table({
            "node": pa.array(node), "label": pa.array(label), "links": pa.array(links), "tiles": table["tiles"],
        })

    decided = cut_lineage(sent.groupBy("component", "i", "j").applyInArrow(
        compare, "node bigint, label bigint, links bigint, tiles int"
    ))
    whole = decided.where("tiles = 1").select("node", F.col("label").alias("component"))
    joined = connected_components(decided.where("tiles > 1").select(F.col("node").alias("a"), F.col("label").alias("b")))
    degree = decided.groupBy("node").agg(F.sum("links").alias("links"))
    labels = degree.join(whole.union(joined), "node", "left")

    rows = rows.drop("matches", "prefix").join(one.select("node", "copies"), "node", "left").join(labels, "node", "left")
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    smallest = rows.where("node is not null").groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "text_hash", "n_shingles",
        F.coalesce("smallest.id", "id").alias("component_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce(F.struct("id", "text_hash") == F.col("smallest"), F.lit(True)).alias("first"),
    )


def keep_one(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """One document of each group of ``near_duplicates``, the one with the smallest id, with all its
    columns.  Null and empty texts are kept; of rows with one id and text, one is."""
    names = [free_name(docs.columns, name) for name in ("_id_hash", "_text_hash")]
    found = near_duplicates(docs, id_col, text_col, n, percent)
    keys = cut_lineage(found.groupBy(F.xxhash64(id_col).alias(names[0]), F.col("text_hash").alias(names[1])).agg(
        F.bool_or("first").alias("first"), F.count("*").alias("rows")
    ))
    # Only rows that go, or come more than once, are shuffled with their text; all others stay where they are.
    doubtful = may_hold(keys.where("not first or rows > 1").select(F.xxhash64(*names)))
    hashed = docs.withColumns({names[0]: F.xxhash64(id_col), names[1]: F.xxhash64(text_col)})
    doubt = doubtful(F.xxhash64(*names))
    checked = hashed.where(doubt).join(keys.where("first").select(*names), names, "left_semi").dropDuplicates(names)
    return hashed.where(~doubt).select(*docs.columns).union(checked.select(*docs.columns))
