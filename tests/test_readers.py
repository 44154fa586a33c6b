"""Exports and manifests keep every row, in order, under the right names."""

import csv
import random

import pytest

from vivarium.functions.status import is_dead
from vivarium.sources.delimited import read_delimited
from pyspark.sql import functions as F


def test_a_tag_may_start_with_a_hash_mark(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("Tag\tCage\n#2\tNRB1\n3\tNRB2\n")
    rows = read_delimited(spark, str(tmp_path / "a.tsv")).orderBy("sheet_row").collect()
    assert [(r.tag, r.cage) for r in rows] == [("#2", "NRB1"), ("3", "NRB2")]


def test_every_file_is_bound_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("Title\nTag\tCage\n1\tNRB1\n")
    (tmp_path / "b.tsv").write_text('Title "b\nCage\tTag\tNotes\r\nNRB2\t2\tx\r\n')
    rows = read_delimited(spark, str(tmp_path), skip=1).select("tag", "cage", "notes").orderBy("tag").collect()
    assert [tuple(r) for r in rows] == [("1", "NRB1", None), ("2", "NRB2", "x")]
    with pytest.raises(ValueError, match="a.tsv lacks notes$"):
        read_delimited(spark, str(tmp_path), skip=1, required=["tag", "notes"])


def test_cells_with_line_breaks(spark, tmp_path):
    (tmp_path / "a.tsv").write_text('Tag\tNotes\n1\t"one\ntwo"\n2\tx\n')
    rows = read_delimited(spark, str(tmp_path / "a.tsv")).orderBy("sheet_row").collect()
    assert [(r.tag, r.notes) for r in rows] == [("1", "one\ntwo"), ("2", "x")]


def test_quoted_cells_survive_any_split_of_the_file(spark, tmp_path):
    rng = random.Random(0)
    bits = ["a", '"', "\n", "\t", " ", "\r\n", '""', "#", "NA", "é"]
    cell = lambda: "".join(rng.choice(bits) for _ in range(rng.choice([0, 1, 3, 8, 400])))
    rows = [[f"r{k}", cell(), cell()] for k in range(600)]
    for number, order in enumerate([(0, 1, 2), (2, 0, 1)]):
        with open(tmp_path / f"{number}.tsv", "w", newline="") as file:
            file.write('Made up "for the test\n')
            writer = csv.writer(file, delimiter="\t", lineterminator="\n")
            writer.writerow([["Tag", "Notes", "Na\nme"][k] for k in order])
            writer.writerows([[row[k] for k in order] for row in rows[number::2]])
    expected = sorted((a, b or None, c or None) for a, b, c in rows)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in (300, 1500, 10**8):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() >= (100 if split == 300 else 1)
            got = read_delimited(spark, str(tmp_path), skip=1).select("tag", "notes", "na_me").collect()
            assert sorted(map(tuple, got)) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_rows_below_a_title_block_keep_file_order(spark, tmp_path):
    lines = "".join(f"{k}\tNRB{k}\n" for k in range(500))
    (tmp_path / "a.tsv").write_text("Colony\nTag\tCage\n" + lines)
    rows = read_delimited(spark, str(tmp_path / "a.tsv"), skip=1).orderBy("sheet_row").collect()
    assert [r.tag for r in rows] == [str(k) for k in range(500)]


def test_dead_marks_span_line_breaks(spark):
    df = spark.createDataFrame([("f\nd\n",), ("breeder",)], "s string")
    assert [r[0] for r in df.select(is_dead(F.col("s"))).collect()] == [True, False]
