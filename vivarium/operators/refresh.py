"""The regular run over the colony's sheets: plate positions, delivered edits, then the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivarium.functions import tag_clean
from vivarium.operators.colony import with_join_key
from vivarium.operators.history import archive_rollover
from vivarium.operators.plates import MASTER_COLUMNS, chosen_samples
from vivarium.operators.updates import merge_updates
from vivarium.sources.tables import SHEET_COLUMNS


def with_plate_samples(live: DataFrame, archive: DataFrame, grid: DataFrame) -> DataFrame:
    """The live sheet with the plate positions of the samples, and a row for each sampled animal that
    neither sheet knows (its ``sheet_row`` is null).  Empty cells of the samples are null."""
    cells = {("plate" if c == "plate_pos" else c): F.nullif(F.col(f"_s.{c}"), F.lit("")) for c in MASTER_COLUMNS}
    samples = chosen_samples(grid).select("_key", *[c.alias(name) for name, c in cells.items()])
    placed = with_join_key(live).join(samples.select("_key", F.struct("plate").alias("_sample")), "_key", "left")
    placed = placed.withColumn("plate", F.when(F.col("_sample").isNotNull(), F.col("_sample.plate")).otherwise(F.col("plate")))
    known = live.select("tag").union(archive.select("tag")).select(tag_clean(F.col("tag")).alias("_key"))
    added = samples.join(known, "_key", "left_anti")
    return placed.select("sheet_row", *SHEET_COLUMNS).unionByName(added.drop("_key"), allowMissingColumns=True)


def refresh_colony(live: DataFrame, archive: DataFrame, grid: DataFrame, updates: DataFrame) -> DataFrame:
    """Both sheets after the samples and edits were taken over and dead and transferred animals archived.

    ``sheet`` is where a row is now; ``from_sheet`` where it was, ``plate`` for an added animal.  Taking
    over the same samples and edits again changes nothing."""
    current = merge_updates(with_plate_samples(live, archive, grid), updates).select("sheet_row", *SHEET_COLUMNS)
    added = (F.col("from_sheet") == "live") & F.col("sheet_row").isNull()
    return archive_rollover(current, archive).withColumn("from_sheet", F.when(added, "plate").otherwise(F.col("from_sheet")))
