"""The shared building blocks against brute force."""

import glob
import random

from pyspark.sql import functions as F

from helpers import plan_text
from vivarium.operators.core import broadcast_bounded, first_seen_lists, with_position
from vivarium.session import leaves_only_results


def test_first_seen_lists_keeps_null_once(spark):
    df = spark.createDataFrame([(1, 0, "b"), (1, 1, None), (1, 2, "a"), (1, 3, "b"), (1, 4, None)], "k int, o int, v string")
    out = first_seen_lists(df, ["k"], "o", {"vs": F.col("v")}).first()
    assert out.vs == ["b", None, "a"]


def test_first_seen_lists_gathers_one_list_for_each_group(spark):
    df = spark.createDataFrame([("a", 1, "x", "y")], "k string, o int, v string, w string")
    out = first_seen_lists(df, ["k"], "o", {"vs": F.col("v"), "ws": F.col("w")})
    assert plan_text(out, "simple").count("partial_collect_list(") == 1


def test_first_seen_lists_brute_force(spark):
    rnd = random.Random(7)
    # One hot key holds most of the rows.
    rows = [(0 if rnd.random() < 0.6 else rnd.randrange(20), i, rnd.choice(["a", "b", "c", None, "d"]), rnd.randrange(5))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, o int, v string, w int").repartition(6)
    got = {r.k: (r.vs, r.ws, r.n) if r.d == len({*r.vs} - {None}) else None for r in first_seen_lists(
        df, ["k"], "o", {"vs": F.col("v"), "ws": F.col("w")}, totals={"n": ("rows", None)}, distinct={"d": F.col("v")}).collect()}
    want = {}
    for k, o, v, w in sorted(rows, key=lambda r: r[1]):
        vs, ws, n = want.setdefault(k, ([], [], 0))
        if v not in vs:
            vs.append(v)
        if w not in ws:
            ws.append(w)
        want[k] = (vs, ws, n + 1)
    assert got == want


def test_global_position_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randrange(10) / 10.0, rnd.choice(["x", "y", None])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, p double, c string").repartition(5)
    got = {r.id: r.pos for r in with_position(df, "pos", [F.col("p").desc(), F.col("c").asc_nulls_last(), F.col("id")]).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[2] is None, r[2] or "", r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def test_grouped_position_with_hot_group(spark):
    rnd = random.Random(5)
    rows = [(i, "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", None]), rnd.randrange(50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, g string, t int").repartition(4)
    got = {r.id: r.seq for r in with_position(df, "seq", ["t", "id"], partition_by=["g"], start=0).collect()}
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        want.update({r[0]: i for i, r in enumerate(members)})
    assert got == want


def test_broadcast_bounded(spark):
    from helpers import plan_text

    small = spark.range(10)
    big = spark.range(100)
    assert "strategy=broadcast" in plan_text(small.join(broadcast_bounded(small, 10), "id"), "extended")
    assert "strategy=broadcast" not in plan_text(big.join(broadcast_bounded(big, 10), "id"), "extended")


def test_a_job_leaves_no_checkpoint_behind(spark, scratch):
    before = set(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/*"))

    @leaves_only_results
    def job(spark):
        ranked = with_position(spark.range(100), "place", ["id"])
        assert len(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/*")) == len(before) + 1
        ranked.write.parquet(f"{scratch}/ranked")
        return {}

    job(spark)
    assert set(glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/*")) == before
    assert spark.read.parquet(f"{scratch}/ranked").where("place = id + 1").count() == 100
