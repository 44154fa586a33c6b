"""Building blocks shared by the operators: ordered positions, first-seen lists
and size-checked broadcasts.

All three are written so that one hot group (a cage, status or lineage holding
a large share of the rows) never has to fit into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vivarium.session import cut_lineage


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def with_position(
    df: DataFrame,
    name: str,
    order_by: Sequence,
    partition_by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add ``name``: the row's position in ``order_by`` order (per ``partition_by``
    group when given), counting from ``start``.  ``order_by`` must make the order
    total (end it with a unique column).

    A window without (or with a skewed) partition key would sort a whole group
    in one task.  Instead the rows are range-partitioned on the sort key, so a
    large group spans many tasks; each task numbers its rows, the per-partition
    counts (one row per partition and group) give the offsets, and a join adds
    them back.  The sorted rows are checkpointed to the shared checkpoint folder
    so that both passes see the same partitions, also after an executor loss."""
    parts = list(partition_by)
    order = _cols(parts) + _cols(order_by)
    tagged = cut_lineage(
        df.orderBy(*order)
        .withColumn("_pos_pid", F.spark_partition_id())
        .withColumn("_pos_mono", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_pos_pid", *parts).agg(
        F.count(F.lit(1)).alias("_pos_n"), F.min("_pos_mono").alias("_pos_first")
    )
    earlier = Window.partitionBy(*parts).orderBy("_pos_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_pos_offset", F.coalesce(F.sum("_pos_n").over(earlier), F.lit(0)))
    offsets = offsets.drop("_pos_n")
    if parts:
        o = offsets.select(
            F.col("_pos_pid").alias("_pos_pid_r"),
            *[F.col(p).alias(f"_pos_k_{p}") for p in parts],
            "_pos_first",
            "_pos_offset",
        )
        cond = tagged["_pos_pid"] == o["_pos_pid_r"]
        for p in parts:
            cond = cond & tagged[p].eqNullSafe(o[f"_pos_k_{p}"])
        joined = tagged.join(o, cond).drop("_pos_pid_r", *[f"_pos_k_{p}" for p in parts])
    else:
        # One row per partition: bounded by the partition count, so broadcast.
        joined = tagged.join(F.broadcast(offsets), "_pos_pid")
    return joined.withColumn(
        name,
        (F.col("_pos_offset") + (F.col("_pos_mono") - F.col("_pos_first")) + F.lit(start)).cast("bigint"),
    ).drop("_pos_pid", "_pos_mono", "_pos_first", "_pos_offset")


def first_seen_lists(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    lists: dict,
    totals: dict | None = None,
    distinct: dict | None = None,
) -> DataFrame:
    """One row per ``keys`` group with, for every ``lists`` entry (name to Column),
    the distinct values in first-seen order by ``order`` (null kept once).

    ``totals`` adds per-group figures computed in the same pass: name to
    (kind, Column) with kind ``rows``, ``count``, ``sum``, ``min``, ``max`` or
    ``avg``.  ``distinct`` adds the number of distinct non-null values of further
    Columns, counted in the same way as the lists are made.

    The lists are built in two steps: first one row per group and combination of
    values with its earliest order key, which Spark pre-aggregates before the
    shuffle; then the combinations of a group are sorted by that key.  A hot group
    therefore gathers only its distinct combinations, never all of its rows, and a
    task that reads many rows holds one entry for each, not one for every list.
    Every input row gives exactly one combination, so the totals are partial
    aggregates over these, summed up in the second step."""
    keys = list(keys)
    totals = dict(totals or {})
    distinct = dict(distinct or {})
    order = F.col(order) if isinstance(order, str) else order
    combination = F.struct(*[c.alias(f"v{i}") for i, c in enumerate(lists.values())])
    entries = F.array(F.struct(F.lit(0).alias("i"), combination.alias("l"), F.lit(None).cast("string").alias("v")), *[
        F.struct(F.lit(i).alias("i"), F.lit(None).alias("l"), c.cast("string").alias("v")) for i, c in enumerate(distinct.values(), 1)
    ])
    total_inputs = [
        (F.lit(1) if kind == "rows" else col).alias(f"_t{j}")
        for j, (kind, col) in enumerate(totals.values())
    ]
    long = df.select(*keys, order.alias("_o"), *total_inputs, F.explode(entries).alias("_e"))
    combined = F.col("_e.i") == 0
    partial = []
    for j, (kind, _) in enumerate(totals.values()):
        t = F.when(combined, F.col(f"_t{j}"))
        if kind in ("rows", "count", "avg"):
            partial.append(F.count(t).alias(f"_c{j}"))
        if kind in ("sum", "avg"):
            partial.append(F.sum(t).alias(f"_s{j}"))
        if kind == "min":
            partial.append(F.min(t).alias(f"_m{j}"))
        if kind == "max":
            partial.append(F.max(t).alias(f"_m{j}"))
    firsts = long.groupBy(*keys, F.col("_e.i").alias("_i"), F.col("_e.l").alias("_l"), F.col("_e.v").alias("_v")).agg(
        F.min("_o").alias("_o"), *partial
    )
    final = []
    for j, (name, (kind, _)) in enumerate(totals.items()):
        if kind in ("rows", "count"):
            final.append(F.sum(f"_c{j}").cast("bigint").alias(name))
        elif kind == "sum":
            final.append(F.sum(f"_s{j}").alias(name))
        elif kind == "avg":
            final.append((F.sum(f"_s{j}") / F.sum(f"_c{j}")).alias(name))
        elif kind == "min":
            final.append(F.min(f"_m{j}").alias(name))
        elif kind == "max":
            final.append(F.max(f"_m{j}").alias(name))
    for i, name in enumerate(distinct, 1):
        final.append(F.count_if((F.col("_i") == i) & F.col("_v").isNotNull()).alias(name))
    listed = F.when(F.col("_i") == 0, F.struct("_o", "_l"))
    collected = firsts.groupBy(*keys).agg(F.collect_list(listed).alias("_l"), *final)

    def values(i: int, name: str) -> Column:
        seen = F.array_sort(F.transform("_l", lambda x: F.struct(x["_o"].alias("o"), x["_l"][f"v{i}"].alias("v"))))
        return F.array_distinct(F.transform(seen, lambda x: x["v"])).alias(name)

    return collected.select(*keys, *[values(i, n) for i, n in enumerate(lists)], *totals, *distinct)


def broadcast_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows;
    a larger table is joined by shuffle instead."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
