"""Result tables kept as one complete snapshot per micro-batch.

A batch writes its whole result into ``<table>/epoch=<n>``.  Re-running the
same epoch after a failure rewrites the same snapshot with the same rows, so
the table is idempotent under Spark's at-least-once ``foreachBatch``.  Readers
take the newest epoch, which Spark's file commit only exposes once complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_writer(table_path: str):
    """A ``foreachBatch`` function that stores each batch's complete result."""
    base = table_path.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/epoch={epoch_id:012d}")

    return write


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete snapshot of a snapshot table."""
    all_epochs = spark.read.parquet(table_path)
    newest = all_epochs.select(F.max("epoch")).scalar()
    return all_epochs.where(F.col("epoch") == newest).drop("epoch")
