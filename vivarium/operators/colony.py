"""Cleaning the colony worksheet: status classification, typed columns and the
per-cage dispensability metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivarium.functions import (
    DEAD_PATTERN,
    genotype_columns,
    is_dispensable,
    is_transferred,
    normalize_status,
    parse_date,
    plate_id,
    status_date,
    tag_clean,
    tag_label,
    tag_stripped,
    well_column,
    well_position,
    well_row,
)
from vivarium.sources.tables import SHEET_COLUMNS

# Defaults the master-sheet import fills into empty cells.
IMPORT_FILLS = {"sex": "temp", "cage": "not included yet", "lineage": "NA"}
# Rooms whose names a real cage carries, in any letter case.
CAGE_ROOMS = "NRB|HAT|HOP"


# Lists of columns that users pick from for everyday looks at the sheet, plates, shipments and the master sheet.
COLUMN_SETS = {
    "brief": ["tag", "ear", "sex", "color", "dob", "lineage"],
    "everyday": ["tag", "cage", "ear", "sex", "color", "dob", "lineage", "plate"],
    "plate": [
        "tag", "cage", "ear", "sex", "color", "dob", "lineage", "plate", "genotype", "plate_id", "well_row", "well_column", "position",
    ],
    "shipment": ["tag", "cage", "ear", "sex", "color", "genotype", "dob", "lineage"],
    "master": [
        "tag", "cage", "ear", "sex", "color", "name", "genotype", "dob", "dod", "father", "mother", "lineage",
        "genotyping_library", "plate_pos", "notes",
    ],
}


def select_columns(df: DataFrame, name: str) -> DataFrame:
    """The named set of columns, in its order.  The master sheet calls the plate cell ``plate_pos``."""
    if "plate_pos" not in df.columns:
        df = df.withColumn("plate_pos", F.col("plate"))
    return df.select(*COLUMN_SETS[name])


def with_status(df: DataFrame, dod: str = "dod") -> DataFrame:
    """Add status, parsed_dod and the dead / transferred / dispensable flags."""
    status = normalize_status(F.col(dod))
    return (
        df.withColumn("status", status)
        .withColumn("parsed_dod", status_date(F.col("status")))
        .withColumns({
            "dead": F.col("parsed_dod").isNotNull() | F.col("status").rlike(f"(?s){DEAD_PATTERN}"),
            "transferred": is_transferred(F.col("status")),
            "dispensable": is_dispensable(F.col("status")),
        })
    )


def with_tags(df: DataFrame, tag: str = "tag") -> DataFrame:
    return df.withColumns({
        "tag_clean": tag_clean(F.col(tag)),
        "tag_label": tag_label(F.col(tag)),
        "tag_stripped": tag_stripped(F.col(tag)),
    })


def with_join_key(sheet: DataFrame) -> DataFrame:
    """Add ``_key``, the tag_clean on which other tables join.  Rows without one match
    nothing; a key of their own spreads them over the join's tasks."""
    own = F.concat(F.lit("row "), F.col("sheet_row").cast("string"))
    return sheet.withColumn("_key", F.coalesce(tag_clean(F.col("tag")), own))


def with_plate_position(df: DataFrame, plate: str = "plate") -> DataFrame:
    p = F.col(plate)
    return df.withColumns({
        "plate_id": plate_id(p),
        "well_row": well_row(p),
        "well_column": well_column(p),
    }).withColumn("position", well_position(F.col("well_row"), F.col("well_column")))


def with_genotype(df: DataFrame, genotype: str = "genotype") -> DataFrame:
    from vivarium.functions import mutation_score

    cols = genotype_columns(F.col(genotype))
    cols["mutation_score"] = mutation_score(F.col(genotype))
    return df.withColumns(cols)


def with_dob(df: DataFrame, dob: str = "dob") -> DataFrame:
    return df.withColumn("dob_clean", parse_date(F.col(dob)))


def quote_ear(df: DataFrame, ear: str = "ear") -> DataFrame:
    """An apostrophe before the ear mark keeps spreadsheets from reading it as a
    formula; the typed mark stays available as ``raw_ear``."""
    return df.withColumn("raw_ear", F.col(ear)).withColumn(ear, F.concat(F.lit("'"), F.col(ear)))


def with_cage_metrics(df: DataFrame, cage: str = "cage", dispensable: str = "dispensable") -> DataFrame:
    """Attach cage_size, disp_count and disp_percent of each row's cage (exact text).

    The per-cage totals are an aggregate (partial counts before the shuffle, so
    a crowded cage costs one row per task) joined back on the cage.  Adaptive
    execution broadcasts the totals when they turn out small, and otherwise
    splits a crowded cage over several tasks.  It splits only shuffles made for
    the join itself, not the aggregate's; the cage's length as a second key, which
    decides nothing, makes the join shuffle both sides.  The outer join changes no
    row, as every caged row has totals, but lets the optimizer drop the whole
    aggregate where no metric is used.  Rows without a cage go."""
    totals = df.groupBy(cage).agg(
        F.count(F.lit(1)).alias("cage_size"),
        F.count_if(F.col(dispensable)).alias("disp_count"),
    ).withColumn("disp_percent", F.col("disp_count") / F.col("cage_size")).withColumn("_length", F.length(cage))
    caged = df.where(F.col(cage).isNotNull()).withColumn("_length", F.length(cage))
    return caged.join(totals, [cage, "_length"], "left").drop("_length")


def parsed_sheet(sheet: DataFrame) -> DataFrame:
    """Every sheet row with the derived columns the reports use; nothing dropped."""
    df = with_status(sheet)
    df = with_tags(df)
    df = with_dob(df)
    df = with_plate_position(df)
    return df


def living_colony(sheet: DataFrame) -> DataFrame:
    """The live colony: rows that are not dead and have a cage, with typed dates,
    plate positions, the quoted ear mark and cage metrics.  Nothing is filled;
    transferred animals and section-header rows stay.  Pasted copies count."""
    df = parsed_sheet(sheet).where(~F.col("dead") & F.col("cage").isNotNull())
    df = quote_ear(df)
    return with_cage_metrics(df)


def drop_blank_rows(df: DataFrame, columns=SHEET_COLUMNS) -> DataFrame:
    """Drop rows whose data cells are all null."""
    return df.na.drop(how="all", subset=list(columns))


def import_colony(sheet: DataFrame, drop_dead: bool = False, cages_only: bool = False) -> DataFrame:
    """Cleaned master-sheet import: blank rows dropped, defaults filled, positions
    and status parsed, cage metrics over every remaining row (dead ones included),
    then transferred animals removed, so a cage's size may exceed its visible rows.

    ``drop_dead`` removes dead animals before the cages are counted; ``cages_only``
    keeps only rows in a cage of a known room, after they are."""
    df = drop_blank_rows(sheet)
    df = df.withColumn("tag_clean", tag_clean(F.col("tag")))
    df = df.na.fill(IMPORT_FILLS)
    df = with_plate_position(df)
    df = with_status(df)
    if drop_dead:
        df = df.where(~F.col("dead"))
    df = with_cage_metrics(df)
    df = df.where(~F.col("transferred"))
    if cages_only:
        df = df.where(F.col("cage").rlike(f"(?i){CAGE_ROOMS}"))
    df = with_dob(df)
    return quote_ear(df)


def colony_counts(df: DataFrame, cage: str = "cage", alert_at: int = 200) -> DataFrame:
    """One row: n_mice, n_cages (all null cages count as one) and the reorganisation alert."""
    return df.agg(
        F.count(F.lit(1)).alias("n_mice"),
        F.count_distinct(F.struct(F.col(cage))).alias("n_cages"),
    ).withColumn("alert", F.col("n_cages") >= alert_at)


def colony_stats(sheet: DataFrame, alert_at: int = 200) -> DataFrame:
    """Counts over sheet rows that are not dead, null cages included."""
    alive = with_status(sheet).where(~F.col("dead"))
    return colony_counts(alive, alert_at=alert_at)
