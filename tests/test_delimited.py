"""Delimited exports with a title block above the header."""

import csv
import os

import pytest

from compare import normalize
from vivarium.sources import delimited
from vivarium.sources.tables import SHEET_COLUMNS

HEADER = ["Tag", "Cage", "Sex", "DOB", "Lineage", "Notebook info"]


def _write(path, title, rows):
    # Made up for the test: a title block, the header, then data rows with
    # empty cells, a comment line and a blank line in between.
    with open(path, "w", newline="") as fh:
        for line in title:
            fh.write(line + "\n")
        fh.write("\t".join(HEADER) + "\n")
        for i, r in enumerate(rows):
            if i == 3:
                fh.write("# checked by hand\n\n")
            fh.write("\t".join(r) + "\n")


def _rows(prefix, n):
    return [
        [f"{prefix}{i}", f"NRB{i % 7}", "F" if i % 2 else "", f"2024-01-{i % 28 + 1:02d}", "ins" if i % 3 else "", "x"]
        for i in range(n)
    ]


def _expected(files, skip):
    out = []
    for path in files:
        with open(path, newline="") as fh:
            lines = fh.read().split("\n")[skip + 1:]
        for line in lines:
            if not line or line.startswith("#"):
                continue
            cells = next(csv.reader([line], delimiter="\t"))
            out.append({delimited.column_name(h): (c if c != "" else None) for h, c in zip(HEADER, cells)})
    return out


@pytest.fixture(params=[("2048", "4194304", "4"), ("1048576", "0", "1")], ids=["file-spans-tasks", "task-holds-files"])
def small_splits(spark, request):
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum"]
    old = [spark.conf.get(k, None) for k in keys]
    for k, v in zip(keys, request.param):
        spark.conf.set(k, v)
    yield
    for k, v in zip(keys, old):
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_skip_leading_lines_of_every_file(spark, scratch, small_splits):
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    files = []
    for k, n in enumerate([400, 5, 0, 37]):
        p = os.path.join(folder, f"part-{k}.tsv")
        _write(p, ["Colony export", f"batch {k}"], _rows(f"{k}-", n))
        files.append(p)
    df = delimited.read_delimited(spark, folder, skip=2, comment="#")
    cols = ["tag", "cage", "sex", "dob", "lineage", "notebook_info"]
    got = df.select(*cols).collect()
    want = [tuple(r[c] for c in cols) for r in _expected(files, 2)]
    assert len(got) == 442
    assert normalize(got) == normalize(want)
    assert df.columns[: 1 + len(SHEET_COLUMNS)] == ["sheet_row", *SHEET_COLUMNS]


def test_without_a_title_block(spark, scratch):
    p = os.path.join(scratch, "plain.tsv")
    _write(p, [], _rows("p", 6))
    got = delimited.read_delimited(spark, p, comment="#").select("tag", "sex").collect()
    assert normalize(got) == normalize([(r["tag"], r["sex"]) for r in _expected([p], 0)])


def test_layouts_are_exercised(spark, scratch, small_splits):
    folder = os.path.join(scratch, "layout")
    os.makedirs(folder)
    for k in range(3):
        _write(os.path.join(folder, f"p{k}.tsv"), ["title"], _rows(f"{k}-", 300))
    n = spark.read.text(folder).rdd.getNumPartitions()
    packed = spark.conf.get("spark.sql.files.openCostInBytes") == "0"
    assert (n < 3) if packed else (n > 3)


def test_import_job_with_title_block(spark, data_root, scratch):
    import datetime as dt

    from vivarium.plans import jobs
    from vivarium.sources import tables

    sheet = tables.colony_sheet(spark, f"{data_root}/odd")
    plain = os.path.join(scratch, "plain")
    sheet.write.option("header", True).option("sep", "\t").csv(plain)
    titled = os.path.join(scratch, "titled")
    os.makedirs(titled)
    for name in os.listdir(plain):
        if name.endswith(".csv"):
            with open(os.path.join(plain, name)) as src, open(os.path.join(titled, name), "w") as dst:
                # Made up for the test: a two-line title block above the header.
                dst.write("Master sheet\nexported for the test\n" + src.read())
    run = dt.date(2026, 12, 1)
    a = jobs.colony_import_job(spark, plain, os.path.join(scratch, "a"), run)
    b = jobs.colony_import_job(spark, titled, os.path.join(scratch, "b"), run, skip=2)
    assert a["read"] == b["read"] and a["after_transfers"] == b["after_transfers"]
    cols = [c for c in spark.read.parquet(a["colony"]).columns]
    got = spark.read.parquet(b["colony"]).select(*cols).collect()
    want = spark.read.parquet(a["colony"]).collect()
    assert normalize(got) == normalize(want)
