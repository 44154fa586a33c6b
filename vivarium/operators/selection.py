"""Selecting animals: age windows, shipment cohorts, text and tag searches,
cage mates and parents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivarium.operators.core import with_position
from vivarium.operators.reports import cohort_window

# Animals the searches below use when none are given.
DEFAULT_TAG_TEXT = "t1600 t1625, t2000 and t123456"


def age_window(
    living: DataFrame,
    on_date: str,
    oldest_weeks: float,
    youngest_weeks: float,
    lineage_pattern: str = "",
    sex_pattern: str = "",
) -> DataFrame:
    """Animals whose birth (as midnight) lies in [on - oldest, on - youngest] weeks,
    with lineage and sex matching the case-sensitive patterns (nulls fail)."""
    start, end = cohort_window(on_date, oldest_weeks, youngest_weeks)
    keep = _in_window(start, end) & F.col("lineage").rlike(lineage_pattern) & F.col("sex").rlike(sex_pattern)
    return living.where(F.coalesce(keep, F.lit(False))).withColumns(
        {"window_start": start, "window_end": end}
    )


def _in_window(start: Column, end: Column) -> Column:
    born = F.col("dob_clean").cast("timestamp_ntz")
    return (born >= start) & (born <= end)


# Per-sex shipment windows: (cohort, sex pattern, oldest weeks, youngest weeks).
SHIPMENT_WINDOWS = [("M", "M", 13, 8), ("F", "F", 9, 6.5)]


def shipment_cohort(
    living: DataFrame,
    on_date: str = "2026-09-16",
    lineage_pattern: str = "PB#",
    windows=SHIPMENT_WINDOWS,
) -> DataFrame:
    """Stack per-sex age windows; ship_order runs over the stack, each window
    ordered by lineage, then genotype (nulls last), then sheet_row.

    Every animal is tested against all windows at once and repeated for those that it fits."""
    fits = []
    for i, (cohort, sex_pattern, oldest, youngest) in enumerate(windows):
        start, end = cohort_window(on_date, oldest, youngest)
        window = F.struct(F.lit(i).alias("number"), F.lit(cohort).alias("cohort"), start.alias("start"), end.alias("end"))
        fits.append(F.when(_in_window(start, end) & F.col("sex").rlike(sex_pattern), window))
    bounds = [cohort_window(on_date, oldest, youngest) for _, _, oldest, youngest in windows]
    any_age = _in_window(F.array_min(F.array(*[start for start, _ in bounds])), F.array_max(F.array(*[end for _, end in bounds])))
    stack = living.where(F.col("lineage").rlike(lineage_pattern) & any_age).withColumn("_window", F.explode(F.array_compact(F.array(*fits))))
    stack = stack.withColumns({
        "window_start": F.col("_window.start"), "window_end": F.col("_window.end"),
        "cohort": F.col("_window.cohort"), "_cohort_no": F.col("_window.number"),
    }).drop("_window")
    ranked = with_position(
        stack,
        "ship_order",
        [F.col("_cohort_no"), F.col("lineage").asc_nulls_last(), F.col("genotype").asc_nulls_last(), F.col("sheet_row")],
    )
    return ranked.drop("_cohort_no")


def shipment_summary(cohort: DataFrame) -> DataFrame:
    df = cohort.na.fill("n/a", subset=["lineage", "status"])
    return df.groupBy("lineage", "sex", "status").agg(
        F.count(F.lit(1)).alias("n_animals"),
        F.min("dob_clean").alias("first_dob"),
        F.max("dob_clean").alias("last_dob"),
    )


def notes_search(living: DataFrame, pattern: str) -> DataFrame:
    """Rows whose notes contain a match of ``pattern``, ignoring (Unicode) case."""
    return living.where(F.col("notes").rlike("(?iu)" + pattern))


def wanted_tags(text: str) -> Column:
    """Every maximal run of ASCII digits in the text, as a constant array."""
    return F.regexp_extract_all(F.lit(text), F.lit("([0-9]+)"), 1)


def tag_search(living: DataFrame, text: str = DEFAULT_TAG_TEXT) -> DataFrame:
    """Rows whose tag, exactly as typed, is one of the digit runs in ``text``."""
    return living.where(F.coalesce(F.array_contains(wanted_tags(text), F.col("tag")), F.lit(False)))


def freezer_samples(living: DataFrame, plate_prefixes=("T", "Plate"), skip_lineage: str = "WT-ref") -> DataFrame:
    on_plate = F.lit(False)
    for p in plate_prefixes:
        on_plate = on_plate | F.coalesce(F.col("notebook_info").startswith(p), F.lit(False))
    df = living.where(
        F.col("tag").isNotNull() & ~on_plate & ~F.coalesce(F.col("lineage") == skip_lineage, F.lit(False))
    ).select("sheet_row", "tag", "cage", "lineage", "notebook_info")
    return with_position(df, "freezer_order", [F.col("tag").asc(), F.col("sheet_row")])


def shipment_candidates(
    living: DataFrame,
    destination: str = "site_c",
    lineage_marks=("fCas", "PBF"),
    tag_text: str = DEFAULT_TAG_TEXT,
    exclude_cage: str = "HOP",
) -> DataFrame:
    lineage_ok = F.lit(False)
    for m in lineage_marks:
        lineage_ok = lineage_ok | F.coalesce(F.col("lineage").contains(m), F.lit(False))
    marked = F.col("status").endswith(destination) & lineage_ok
    listed = F.coalesce(F.array_contains(wanted_tags(tag_text), F.col("tag")), F.lit(False))
    shipped = F.coalesce(F.col("cage").contains(exclude_cage), F.lit(True))
    df = living.where((marked | listed) & ~shipped).select("sheet_row", "tag", "cage", "sex", "lineage", "status")
    return with_position(
        df,
        "candidate_order",
        [F.col("sex").asc_nulls_last(), F.col("lineage").asc_nulls_last(), F.col("tag").asc_nulls_last(), F.col("sheet_row")],
    )


def candidate_counts(candidates: DataFrame) -> DataFrame:
    """Shipment candidates per cage and sex."""
    return candidates.groupBy("cage", "sex").agg(F.count(F.lit(1)).alias("n_animals"))


def cagemates(living: DataFrame, tags=("1600", "1650", "1700")) -> DataFrame:
    """Every living row sharing an exact cage text with one of the given animals.

    The cages of interest are a semi join; adaptive execution broadcasts them
    when they turn out small."""
    cages = living.where(F.col("tag_clean").isin(list(tags))).select("cage").distinct()
    return living.join(cages, "cage", "left_semi")


def solo_males(living: DataFrame, lineages=("PB#5", "1702PB#3")) -> DataFrame:
    return living.where(
        F.col("lineage").isin(list(lineages)) & (F.col("sex") == "M") & (F.col("cage_size") == 1)
    )


def parents_of_lineage(living: DataFrame, lineage_mark: str = "fCas9") -> DataFrame:
    """Living animals whose tag equals a father or mother piece (split at ``/``,
    taken as written) of an animal of the lineage."""
    living = living.na.fill("--", subset=["lineage"])
    kids = living.where(F.col("lineage").contains(lineage_mark))
    pieces = kids.select(
        F.explode(F.concat(
            F.coalesce(F.split(F.col("father"), "/"), F.array().cast("array<string>")),
            F.coalesce(F.split(F.col("mother"), "/"), F.array().cast("array<string>")),
        )).alias("tag")
    ).distinct()
    return living.join(pieces, "tag", "left_semi")
