"""Loading the colony tables with declared schemas.

Every sheet is read with an all-string schema (the sheets are typed by hand),
so nothing is inferred and column pruning reaches the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The sixteen hand-typed columns of a colony worksheet, in sheet order.
SHEET_COLUMNS = [
    "tag", "cage", "ear", "sex", "color", "name", "genotype", "dob", "dod",
    "father", "mother", "lineage", "plate", "genotyping_library", "notes", "notebook_info",
]

SHEET_SCHEMA = T.StructType(
    [T.StructField("sheet_row", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SHEET_COLUMNS]
)

STATUS_UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("cage", T.StringType()),
    T.StructField("dod", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

MANIFEST_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PLATE_SHEET_COLUMNS = [
    "plate", "row", "column", "tag", "parents", "strain", "lineage", "cage", "ear",
    "sex", "color", "name", "genotype", "dob", "dod", "notes",
]

PLATE_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("sample_row", T.LongType()),
        T.StructField("workbook", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in PLATE_SHEET_COLUMNS]
)

WELL_SCHEMA = T.StructType([
    T.StructField("well_index", T.LongType()),
    T.StructField("row", T.StringType()),
    T.StructField("column", T.StringType()),
])

TABLE_SCHEMAS = {
    "colony_sheet": SHEET_SCHEMA,
    "colony_archive": SHEET_SCHEMA,
    "status_updates": STATUS_UPDATE_SCHEMA,
    "manifest_files": MANIFEST_FILE_SCHEMA,
    "plate_sheets": PLATE_SHEET_SCHEMA,
    "well_positions": WELL_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def colony_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "colony_sheet")


def colony_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "colony_archive")


def status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_updates")


def manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_files")


def plate_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plate_sheets")


def well_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "well_positions")
