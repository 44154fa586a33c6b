"""Writing reports and tables.

Reports are tab-separated folders named ``yyMMdd-<name>.tsv`` after the run
date; cell text is written as it is (Spark's CSV writer would otherwise trim
surrounding spaces).  Every write replaces its target, so a rerun after a stop never leaves
two copies of a row.  Lists are rendered as text because the delimited
format has no arrays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a null element of a list is written.
NULL_ELEMENT = "nan"


def dated_name(name: str, run_date: dt.date, suffix: str = ".tsv") -> str:
    return f"{run_date:%y%m%d}-{name}{suffix}"


def render_text(df: DataFrame, list_sep: str = ", ") -> DataFrame:
    """Every column as text; list elements joined, null elements as ``nan``."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            c = F.array_join(F.transform(c, lambda x: x.cast("string")), list_sep, NULL_ELEMENT)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_report(df: DataFrame, out_dir: str, name: str, run_date: dt.date, sep: str = "\t",
                 partition_by=None) -> str:
    """Write ``df`` as a dated delimited report (replacing an earlier run's).

    With ``partition_by`` it is a set of reports, each in its own folder.  The rows of a report are
    brought together first, so a small one is one file; a very large one is split by its size."""
    path = f"{out_dir.rstrip('/')}/{dated_name(name, run_date)}"
    text = render_text(df)
    if partition_by:
        text = text.hint("rebalance", *partition_by)
    writer = (
        text.write.mode("overwrite").option("header", True).option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_manifests(groups: DataFrame, out_dir: str, run_date: dt.date) -> str:
    """Write planned breeding groups as manifests, one folder per lineage and date.

    ``files.read_manifest_folder`` reads them back from ``out_dir``.  Slashes and hyphens of a
    lineage become ``_``, as they part the folder's name."""
    path = f"{out_dir.rstrip('/')}/{dated_name('Breedings', run_date, '')}"
    setup = F.concat(F.translate("lineage", "/-", "__"), F.lit(f"-{run_date:%y%m%d}")).alias("setup")
    rows = groups.select(setup, "group_no", F.col("male").alias("Male"), F.col("female1").alias("Female1"), F.col("female2").alias("Female2"))
    rows = rows.hint("rebalance", "setup").sortWithinPartitions("setup", "group_no").drop("group_no")
    rows.write.mode("overwrite").option("header", True).option("sep", "\t").option("extension", "tsv").partitionBy("setup").csv(path)
    return path


def write_table(df: DataFrame, out_dir: str, name: str, run_date: dt.date | None = None,
                partition_by=None) -> str:
    """Write ``df`` as a Parquet table (dated when ``run_date`` is given)."""
    leaf = dated_name(name, run_date, "") if run_date else name
    path = f"{out_dir.rstrip('/')}/{leaf}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def pivot_periods(long: DataFrame, keys, period: str = "period_end", value: str = "n_births",
                  empty: str = "-") -> DataFrame:
    """Wide form of a per-period count: one column per observed period (in
    order), ``empty`` in empty cells, and a ``Total`` column."""
    keys = list(keys)
    totals = long.groupBy(*keys).agg(F.sum(value).cast("bigint").alias("Total"))
    wide = long.groupBy(*keys).pivot(period).agg(F.first(value))
    periods = [c for c in wide.columns if c not in keys]
    wide = wide.select(*keys, *[F.coalesce(F.col(f"`{p}`").cast("string"), F.lit(empty)).alias(p) for p in sorted(periods)])
    return wide.join(totals, keys)
