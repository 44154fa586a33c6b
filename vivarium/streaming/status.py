"""Streaming views over the delivered status and cage edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vivarium.functions import tag_clean
from vivarium.sources.tables import STATUS_UPDATE_SCHEMA
from vivarium.streaming.snapshots import snapshot_writer


def _edits(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(STATUS_UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Re-deliveries repeat the update_id; the state store remembers every id
    # seen, so a copy arriving at any later time is dropped.
    return reader.parquet(source).dropDuplicates(["update_id"])


def _start(result: DataFrame, table_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(snapshot_writer(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_status(edits: DataFrame) -> DataFrame:
    """Per tag_clean: latest non-null dod and cage with their times, and the edit count."""
    keyed = edits.withColumn("tag_clean", tag_clean(F.col("tag"))).where(F.col("tag_clean").isNotNull())

    def latest(c):
        return F.max(F.when(F.col(c).isNotNull(), F.struct("recorded_at", "update_id", F.col(c).alias("v"))))

    agg = keyed.groupBy("tag_clean").agg(
        latest("dod").alias("_dod"), latest("cage").alias("_cage"), F.count(F.lit(1)).alias("n_updates")
    )
    return agg.select(
        "tag_clean",
        F.nullif(F.col("_dod.v"), F.lit("")).alias("dod"),
        F.col("_dod.recorded_at").alias("dod_recorded_at"),
        F.col("_cage.v").alias("cage"),
        F.col("_cage.recorded_at").alias("cage_recorded_at"),
        "n_updates",
    )


def hourly_counts(edits: DataFrame) -> DataFrame:
    """Edits per UTC hour of recording and source; a late edit counts in its own hour."""
    agg = edits.groupBy(F.window("recorded_at", "1 hour").alias("w"), "source").agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.count("dod").alias("n_status"),
        F.count("cage").alias("n_moves"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "source",
        "n_updates", "n_status", "n_moves",
    )


def start_current_status(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the table of each animal's current status and cage up to date."""
    return _start(current_status(_edits(spark, source, max_files_per_trigger)), table_path, checkpoint_path, available_now)


def start_hourly_counts(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the table of hourly edit counts per source up to date."""
    return _start(hourly_counts(_edits(spark, source, max_files_per_trigger)), table_path, checkpoint_path, available_now)
