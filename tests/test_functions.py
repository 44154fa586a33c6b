"""Hand-worked cases for the column expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vivarium import functions as V


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_tag_clean(spark):
    assert one(spark, V.tag_clean, ["0042", "t12-3", "none", None, " 12345 ", "?"]) == ["0042", "123", None, None, "12345", None]


def test_tag_label(spark):
    assert one(spark, V.tag_label, ["1042", "ctrl", None, " 77 "]) == ["t1042", "ctrl", None, "t77"]


def test_tag_stripped(spark):
    assert one(spark, V.tag_stripped, ["t12t", "T12", "tt5"]) == ["12", "T12", "5"]


def test_parse_date(spark):
    got = one(spark, V.parse_date, ["9/5/21", "2021-02-30", "5522", " 2024-03-07 ", "Feb 27, 2024", "FEB 3, 2024",
                                    "2021/3/07", "unknown", None, "12021-01-01", "13/1/2021"])
    assert got == [dt.date(2021, 9, 5), None, None, dt.date(2024, 3, 7), dt.date(2024, 2, 27), dt.date(2024, 2, 3),
                   dt.date(2021, 3, 7), None, None, None, None]


def test_period_ends(spark):
    d = [dt.date(2021, 8, 15), dt.date(2021, 12, 31), dt.date(2021, 1, 1)]
    assert one(spark, V.month_end, d, "date") == [dt.date(2021, 8, 31), dt.date(2021, 12, 31), dt.date(2021, 1, 31)]
    assert one(spark, V.quarter_end, d, "date") == [dt.date(2021, 9, 30), dt.date(2021, 12, 31), dt.date(2021, 3, 31)]


@pytest.mark.parametrize("status,dead", [
    ("sperm frozen", True), ("f.d. 3/2", True), ("pbf disp", True), ("mia?", True), ("2021-03-04", True),
    ("fd", False), ("found dead", False), ("mia", False), ("dissected", False), ("-", False),
])
def test_dead_marks(spark, status, dead):
    assert one(spark, V.is_dead, [status]) == [dead]


def test_normalize_status(spark):
    assert one(spark, V.normalize_status, [" Disp-old ", None, "ÉTÉ"]) == ["disp-old", "-", "été"]


def test_plate_position(spark):
    df = spark.createDataFrame([("T7-A01",), ("T7-H10",), ("T7",), ("T7-a1",), (None,), ("T7-01A",)], "p string")
    rows = df.select(V.plate_id(F.col("p")), V.well_row(F.col("p")), V.well_column(F.col("p")),
                     V.well_position(V.well_row(F.col("p")), V.well_column(F.col("p")))).collect()
    assert [tuple(r) for r in rows] == [
        ("T7", "A", "01", "A1"), ("T7", "H", "10", "H10"), ("T7", None, None, None),
        ("T7", "a", "1", "a1"), (None, None, None, None), ("T7", None, None, None),
    ]


def test_lineage_remap(spark):
    got = one(spark, V.remap_lineage, ["PB3", "pb3 het", "1702PB#3", "Cas9 x pb5", "Ins14", None, "PB#3"])
    assert got == ["1702PB#3", "1702PB#3", "1702PB#3", "PB#5", "ins14#1", None, "PB#3"]


def test_pad_two(spark):
    assert one(spark, V.pad_two, ["3", "03", "123", None]) == ["03", "03", "123", None]
