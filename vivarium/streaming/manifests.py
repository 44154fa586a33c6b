"""Continuous ingestion of breeding manifest files into the breeder table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vivarium.operators.breeding import breeder_slots
from vivarium.sources.tables import MANIFEST_FILE_SCHEMA


def start_manifest_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the breeder slots of every newly arrived manifest file to the
    Parquet table at ``table_path``.

    ``source`` is a folder or glob of Parquet files holding manifest rows
    (file_id, path, modified_at, body); files are taken oldest first.  A file
    id seen before is skipped (streaming de-duplication), and the file sink's
    commit log together with the checkpoint makes each file land exactly once,
    also across restarts."""
    reader = spark.readStream.schema(MANIFEST_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.parquet(source).dropDuplicates(["file_id"])
    writer = (
        breeder_slots(files)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_breeder_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The breeder table written by the ingest (only committed files are read)."""
    return spark.read.parquet(table_path)
