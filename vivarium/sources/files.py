"""Folders of manifest files and plate workbooks read as tables.

Paths in ``_metadata`` are URL-encoded (a lineage ``PB#7`` arrives as
``PB%237``); they are decoded with any literal ``+`` protected first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def decoded_path(c: Column) -> Column:
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def relative_path(path: Column, root: str) -> Column:
    """The path below ``root`` (its scheme and leading folders removed)."""
    marker = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    return F.when(path.contains(marker), F.substring_index(path, marker, -1)).otherwise(path)


def _setup_folder(path: Column) -> Column:
    """The path with a folder ``setup=<coded name>``, as ``write_manifests`` makes it, under its plain name."""
    coded = F.regexp_extract(path, "(?:^|/)(setup=[^/]*)/", 1)
    return F.when(coded != "", F.replace(path, coded, decoded_path(F.substr(coded, F.lit(7))))).otherwise(path)


def read_manifest_folder(spark: SparkSession, root: str, pattern: str = "*.tsv") -> DataFrame:
    """Every manifest file under ``root`` as one row: file_id, path (relative to
    root), modified_at, body.  The file id is a 64-bit hash of the path, so the
    same file keeps its id between runs."""
    df = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(root, wholetext=True)
    )
    path = _setup_folder(relative_path(decoded_path(F.col("_metadata.file_path")), root))
    return df.select(
        F.xxhash64(path).alias("file_id"),
        path.alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )


def file_listing(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Path and modification time of every file under ``root`` (contents not read)."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", "modificationTime")
    )
    return df.select(decoded_path(F.col("path")).alias("path"), F.col("modificationTime").alias("modified_at"))
