"""Physical plans: no Python in query plans, column pruning at the scan."""

import datetime as dt
import glob
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import plan_text
from vivarium.functions import remap_lineage
from vivarium.operators import colony, reports
from vivarium.plans import queries
from vivarium.sources import writers

STREAMING = {"manifest_stream_ingest", "current_status_stream", "hourly_update_counts"}
NAMES = sorted(
    n for n in dir(queries)
    if not n.startswith("_") and callable(getattr(queries, n)) and getattr(queries, n).__module__ == queries.__name__
    and n not in STREAMING
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", NAMES)
def test_no_python_in_plan(spark, data_root, name):
    text = plan_text(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES), text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(queries.birth_date_parse(spark, f"{data_root}/sf0.001"))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "dob" in schema and "sheet_row" in schema and "genotype" not in schema and "notes" not in schema


def test_cage_report_gathers_only_partition_counts(spark, data_root):
    """The only single-partition step is the running sum over per-partition row
    counts, fed by an aggregate; no animal or cage row is gathered into one task."""
    lines = plan_text(queries.cage_consolidation_report(spark, f"{data_root}/sf0.001"), "simple").splitlines()
    gathers = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathers
    assert all("HashAggregate" in lines[i + 1] for i in gathers)


def test_lists_take_one_entry_per_animal(spark, data_root):
    """A task holds its entries in memory, so an animal must not give one for each list."""
    plan = plan_text(queries.euthanasia_sheet(spark, f"{data_root}/sf0.001"), "simple")
    assert "struct(i, 0" in plan and "struct(i, 1" not in plan


def test_cage_stays_are_shuffled_by_year(spark, data_root):
    lines = plan_text(queries.cage_occupancy_history(spark, f"{data_root}/sf0.001"), "simple").splitlines()
    by_cage = [line for line in lines if "Exchange hashpartitioning(cage#" in line]
    assert by_cage and all("_year#" in line and "month_end#" not in line for line in by_cage)


@pytest.mark.parametrize("name", ["status_rollup", "transfer_report"])
def test_rollups_read_the_colony_once(spark, data_root, name):
    assert plan_text(getattr(queries, name)(spark, f"{data_root}/sf0.001"), "simple").count("FileScan") == 1


def test_histogram_bounds_come_from_the_summed_values(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/colony_sheet.parquet").select("sheet_row", "sex", F.length("tag").alias("n"))
    histogram = reports.weighted_histogram(rows, "sheet_row", "sex", "n")
    histogram.collect()  # adaptive execution finds the shuffle to reuse when it runs
    assert "ReusedExchange" in histogram._jdf.queryExecution().executedPlan().toString()


def test_many_lineage_rules_stay_small(spark):
    rules = [(f"k{i}", f"k{i + 1}") for i in range(50)]
    start = time.monotonic()
    assert spark.range(1).select(remap_lineage(F.lit("K0 x"), rules)).first()[0] == "k50"
    assert time.monotonic() - start < 5


def test_a_small_report_of_a_set_is_one_file(spark, scratch):
    rows = spark.range(0, 96 * 5, 1, 8).select((F.col("id") % 5).alias("book"), "id")
    path = writers.write_report(rows, scratch, "Set", dt.date(2026, 12, 1), partition_by=["book"])
    assert [len(glob.glob(f"{path}/book={k}/part-*")) for k in range(5)] == [1] * 5


def test_pedigree_reads_the_sheets_once(spark, data_root):
    """The hops and union branches read the checkpointed link table, not the sheets."""
    text = plan_text(queries.pedigree_three_generations(spark, f"{data_root}/sf0.001"))
    assert "Scan parquet" not in text
    assert "Scan ExistingRDD" in text


def test_a_crowded_cage_is_split(spark):
    """Most rows made up for the test are in one cage; the join with the cage totals spreads them."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    rows = spark.range(0, 40000, 1, 8).select(
        "id",
        F.when(F.col("id") % 5 > 0, "crowded").otherwise(F.concat(F.lit("c"), "id")).alias("cage"),
        (F.col("id") % 2 == 0).alias("dispensable"),
    )
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = colony.with_cage_metrics(rows).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    crowded = [r for r in got if r.cage == "crowded"]
    assert len(got) == 40000 and {r.cage_size for r in crowded} == {32000}
    assert max(Counter(r.task for r in crowded).values()) <= 8000
