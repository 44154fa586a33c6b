"""The colony's history across the live and archived sheets: stacking, pedigree,
litters, census over time, duplicate entries and row validation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vivarium.functions import is_all_digits, month_end, remap_lineage, strip_ws, tag_clean
from vivarium.operators.colony import parsed_sheet, with_status
from vivarium.session import cut_lineage
from vivarium.sources.tables import SHEET_COLUMNS


def live_archive_union(live: DataFrame, archive: DataFrame) -> DataFrame:
    """All rows of both sheets, matched by column name, duplicates kept."""
    cols = ["sheet_row", *SHEET_COLUMNS]
    return live.select(F.lit("live").alias("sheet"), *cols).unionByName(
        archive.select(F.lit("archive").alias("sheet"), *cols), allowMissingColumns=True
    )


def parsed_history(live: DataFrame, archive: DataFrame) -> DataFrame:
    return parsed_sheet(live_archive_union(live, archive))


def parent_links(history: DataFrame) -> DataFrame:
    """Distinct (child, parent) tag_clean pairs from every ``/`` piece of the
    father and mother cells."""
    pieces = F.concat(
        F.coalesce(F.split(F.col("father"), "/"), F.array().cast("array<string>")),
        F.coalesce(F.split(F.col("mother"), "/"), F.array().cast("array<string>")),
    )
    return (
        history.where(F.col("tag_clean").isNotNull())
        .select(F.col("tag_clean").alias("child"), F.explode(pieces).alias("_piece"))
        .select("child", tag_clean(F.col("_piece")).alias("parent"))
        .where(F.col("parent").isNotNull())
        .distinct()
    )


def pedigree(history: DataFrame, generations: int = 3, of: DataFrame | None = None) -> DataFrame:
    """Every (tag, ancestor) pair reachable by 1 to ``generations`` parent links,
    with the smallest number of links.  ``of`` (tag) names the animals whose
    ancestors are wanted; without it, all are.

    Each hop is an equi-join of the frontier's ancestor with the link table's
    child, deduplicated before the next hop; a prolific parent is a skewed join
    key that adaptive execution splits.  The two-column link table and every
    frontier read twice are checkpointed to the shared checkpoint folder, so
    the sheets are scanned once rather than once per hop and branch."""
    links = cut_lineage(parent_links(history))
    frontier = links.select(F.col("child").alias("tag"), F.col("parent").alias("ancestor"))
    if of is not None:
        frontier = cut_lineage(frontier.join(of, "tag", "left_semi"))
    found = frontier.withColumn("generation", F.lit(1))
    for g in range(2, generations + 1):
        step = links.select(F.col("child").alias("ancestor"), F.col("parent").alias("_next"))
        frontier = frontier.join(step, "ancestor").select("tag", F.col("_next").alias("ancestor")).distinct()
        if g < generations:
            frontier = cut_lineage(frontier)
        found = found.unionByName(frontier.withColumn("generation", F.lit(g)))
    return found.groupBy("tag", "ancestor").agg(F.min("generation").cast("int").alias("generation"))


def litter_sizes(history: DataFrame) -> DataFrame:
    """Litters per (mother cell, birth date) with pups by sex.

    Rows sharing a tag_clean count once: the live row before an archive row,
    then the smallest sheet_row.  That choice is a min-aggregate per tag (no
    window), and untagged rows each count."""
    rows = history.where(F.col("mother").isNotNull() & F.col("dob_clean").isNotNull()).select(
        "tag_clean",
        (F.col("sheet") != "live").alias("_archived"),
        "sheet_row",
        strip_ws(F.col("mother")).alias("mother"),
        "dob_clean",
        F.lower(strip_ws(F.col("sex"))).alias("_sex"),
        strip_ws(F.col("father")).alias("_father"),
    )
    payload = ["mother", "dob_clean", "_sex", "_father"]
    tagged = (
        rows.where(F.col("tag_clean").isNotNull())
        .groupBy("tag_clean")
        .agg(F.min(F.struct("_archived", "sheet_row", *payload)).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in payload])
    )
    untagged = rows.where(F.col("tag_clean").isNull()).select(*payload)
    pups = tagged.unionByName(untagged)
    return pups.groupBy("mother", "dob_clean").agg(
        F.count(F.lit(1)).alias("n_pups"),
        F.count_if(F.col("_sex") == "f").alias("n_female"),
        F.count_if(F.col("_sex") == "m").alias("n_male"),
        F.count_distinct("_father").alias("father_cells"),
    )


def _months(spark: SparkSession, first: str, last: str) -> DataFrame:
    """Calendar month ends from ``first`` to ``last`` (a fixed, small dimension)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("_m")
    ).select(F.last_day("_m").alias("month_end"))


def monthly_census(history: DataFrame, first_month: str = "2019-01-01", last_month: str = "2026-12-01") -> DataFrame:
    """Animals alive at each month end, with births and dated deaths in the month.

    Alive at a month end means born by then and not yet dead.  Instead of
    pairing every animal with every month, each animal adds one birth event
    and, when it has a death date, one leaving event at the later of its birth
    and death months; the events are counted per month and a running sum over
    the months (a fixed handful of rows) gives the census."""
    spark = history.sparkSession
    rows = history.where(
        F.col("dob_clean").isNotNull() & ~(F.col("dead") & F.col("parsed_dod").isNull())
    ).select(month_end(F.col("dob_clean")).alias("_born"), month_end(F.col("parsed_dod")).alias("_died"))
    months = _months(spark, first_month, last_month)
    floor = F.lit(_dt.date.fromisoformat(first_month) - _dt.timedelta(days=1))
    last = F.last_day(F.lit(last_month).cast("date"))
    events = rows.select(
        F.array(
            F.struct(F.col("_born").alias("m"), F.lit(1).alias("born"), F.lit(0).alias("died"), F.lit(1).alias("delta")),
            F.struct(F.col("_died").alias("m"), F.lit(0).alias("born"), F.lit(1).alias("died"), F.lit(0).alias("delta")),
            F.struct(
                F.when(F.col("_died").isNotNull(), F.greatest("_born", "_died")).alias("m"),
                F.lit(0).alias("born"), F.lit(0).alias("died"), F.lit(-1).alias("delta"),
            ),
        ).alias("_e")
    ).select(F.explode("_e").alias("e")).where(F.col("e.m").isNotNull() & (F.col("e.m") <= last))
    per_month = events.groupBy(F.greatest(F.col("e.m"), floor).alias("month_end")).agg(
        F.sum(F.when(F.col("e.m") > floor, F.col("e.born")).otherwise(0)).alias("n_born"),
        F.sum(F.when(F.col("e.m") > floor, F.col("e.died")).otherwise(0)).alias("n_died"),
        F.sum("e.delta").alias("_delta"),
    )
    start = months.select("month_end").unionByName(spark.range(1).select(floor.alias("month_end")))
    grid = start.join(per_month, "month_end", "left").na.fill(0, subset=["n_born", "n_died", "_delta"])
    running = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.withColumn("n_alive", F.sum("_delta").over(running))
        .where(F.col("month_end") > floor)
        .select(
            "month_end",
            F.col("n_born").cast("bigint").alias("n_born"),
            F.col("n_died").cast("bigint").alias("n_died"),
            F.col("n_alive").cast("bigint").alias("n_alive"),
        )
    )


def duplicate_animal_rows(sheet: DataFrame) -> DataFrame:
    """Tags entered on two or more rows: row count, distinct versions of the
    sixteen cells and the rows.  Versions are counted from one row per
    (tag, version), so a tag with many identical copies stays cheap."""
    df = sheet.withColumn("tag_clean", tag_clean(F.col("tag"))).where(F.col("tag_clean").isNotNull())
    versions = df.groupBy("tag_clean", F.struct(*SHEET_COLUMNS).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"), F.collect_list("sheet_row").alias("_rows")
    )
    out = versions.groupBy("tag_clean").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.array_sort(F.flatten(F.collect_list("_rows"))).alias("sheet_rows"),
    )
    return out.where(F.col("n_rows") >= 2)


def sheet_validation(parsed: DataFrame) -> DataFrame:
    """Problem flags of every sheet row (only rows with a flag are problems)."""
    all_null = F.lit(True)
    for c in SHEET_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    others_null = F.lit(True)
    for c in SHEET_COLUMNS:
        if c != "cage":
            others_null = others_null & F.col(c).isNull()
    blank = all_null
    header = F.col("cage").isNotNull() & others_null
    regular = ~blank & ~header
    sex = F.lower(strip_ws(F.col("sex")))
    flags = {
        "blank_row": blank,
        "header_row": header,
        "missing_tag": regular & F.col("tag_clean").isNull(),
        "odd_tag": regular & F.col("tag").isNotNull() & ~F.coalesce(is_all_digits(strip_ws(F.col("tag"))), F.lit(False)),
        "bad_dob": regular & F.col("dob").isNotNull() & F.col("dob_clean").isNull(),
        "bad_sex": regular & ~F.coalesce(sex.isin("f", "m"), F.lit(False)),
        "no_cage": regular & F.col("cage").isNull(),
        "bad_plate": regular & F.col("plate").isNotNull() & F.col("well_row").isNull(),
    }
    return parsed.withColumns(flags).withColumn(
        "_flagged", F.greatest(*[F.col(c) for c in flags])
    )


def approx_distinct_tags(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct tags per lineage spelling (HyperLogLog++)."""
    return (
        history.where(F.col("lineage").isNotNull() & F.col("tag_clean").isNotNull())
        .groupBy("lineage")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("tag_clean", rsd).cast("double").alias("n_tags_approx"),
        )
    )


def search_cells(
    rows: DataFrame, pattern: str, columns=SHEET_COLUMNS, ignore_case: bool = True, nulls_match: bool = False
) -> DataFrame:
    """Rows with a match of ``pattern`` in any of ``columns``; ``matched_columns`` names them in order."""
    expression = f"(?iu){pattern}" if ignore_case else pattern
    found = [F.when(F.coalesce(F.col(c).rlike(expression), F.lit(nulls_match)), F.lit(c)) for c in columns]
    return rows.withColumn("matched_columns", F.array_compact(F.array(*found))).where(F.size("matched_columns") > 0)


def archive_rollover(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Both sheets after dead and transferred animals moved from the live sheet to the archive.

    A moving row goes when an archive row, or a moving row above it, has the same cells.  ``sheet``
    is where a row is after the move, ``from_sheet`` where it was.  Equal rows are found by one
    grouping on all cells, which also treats nulls as equal; a second run moves and drops nothing."""
    cells = ["sheet_row", *SHEET_COLUMNS]
    flagged = with_status(live).withColumn("_moves", F.col("dead") | F.col("transferred"))
    stays = flagged.where(~F.col("_moves")).select(F.lit("live").alias("sheet"), F.lit("live").alias("from_sheet"), *cells)
    kept = archive.select(F.lit("archive").alias("sheet"), F.lit("archive").alias("from_sheet"), *cells)
    candidates = flagged.where("_moves").select(F.lit(1).alias("_moving"), *cells).unionByName(
        archive.select(F.lit(0).alias("_moving"), *cells)
    )
    first = candidates.groupBy(*SHEET_COLUMNS).agg(F.min(F.struct("_moving", "sheet_row")).alias("_first"))
    moved = first.where("_first._moving = 1").select(
        F.lit("archive").alias("sheet"), F.lit("live").alias("from_sheet"), F.col("_first.sheet_row").alias("sheet_row"), *SHEET_COLUMNS
    )
    return stays.unionByName(kept).unionByName(moved)


def parentage_audit(history: DataFrame) -> DataFrame:
    """Parent entries that cannot be right: (tag, role, parent) where the parent has no record, has
    the wrong sex for the role, or was not born before the child.

    The records are reduced to one row per tag before they are joined, so repeated rows and
    animals with many offspring cost little."""
    tagged = history.where(F.col("tag_clean").isNotNull())
    entries = F.array(*[F.struct(F.lit(role).alias("role"), F.split(F.col(role), "/").alias("pieces")) for role in ("father", "mother")])
    links = (
        tagged.select(F.col("tag_clean").alias("tag"), F.explode(entries).alias("_e"))
        .select("tag", "_e.role", F.explode("_e.pieces").alias("_piece"))
        .select("tag", "role", tag_clean(F.col("_piece")).alias("parent"))
        .where(F.col("parent").isNotNull())
        .distinct()
    )
    sex = F.lower(strip_ws(F.col("sex")))
    records = tagged.groupBy("tag_clean").agg(
        F.coalesce(F.max(sex == "f"), F.lit(False)).alias("_female"),
        F.coalesce(F.max(sex == "m"), F.lit(False)).alias("_male"),
        F.min("dob_clean").alias("_born"),
        F.max("dob_clean").alias("_last_born"),
    )
    child = records.select(F.col("tag_clean").alias("tag"), F.col("_last_born").alias("_child_born"))
    parent = records.select(F.col("tag_clean").alias("parent"), "_female", "_male", "_born")
    wrong_sex = F.when(F.col("role") == "father", F.col("_female")).otherwise(F.col("_male"))
    return (
        links.join(child, "tag").join(parent, "parent", "left")
        .select(
            "tag", "role", "parent",
            F.col("_female").isNull().alias("no_record"),
            F.coalesce(wrong_sex, F.lit(False)).alias("wrong_sex"),
            F.coalesce(F.col("_born") >= F.col("_child_born"), F.lit(False)).alias("born_late"),
        )
        .where("no_record or wrong_sex or born_late")
    )


def note_links(history: DataFrame) -> DataFrame:
    """Animals that the notes of another animal mention, as ``t`` and a number ("bred with t12").

    One row per (tag_clean, mentioned): the number of different notes with the mention, whether
    the mentioned animal is on a sheet, and whether its notes mention this one too.  The ``t`` must
    not follow a letter or digit, so that "cut9" is no mention; an animal's own tag is none either."""
    mentions = F.array_distinct(F.regexp_extract_all("notes", F.lit(r"(?<![\p{L}\p{N}])[tT]([0-9]+)"), F.lit(1)))
    tagged = history.select(tag_clean(F.col("tag")).alias("tag_clean"), "notes").where(F.col("tag_clean").isNotNull())
    notes = tagged.withColumn("_mentions", mentions).where(F.size("_mentions") > 0).dropDuplicates(["tag_clean", "notes"])
    links = (
        notes.select("tag_clean", F.explode("_mentions").alias("mentioned"))
        .where("tag_clean != mentioned")
        .groupBy("tag_clean", "mentioned")
        .agg(F.count(F.lit(1)).alias("n_notes"))
    )
    both_ways = Window.partitionBy(F.least("tag_clean", "mentioned"), F.greatest("tag_clean", "mentioned"))  # two rows at most
    on_sheet = tagged.select(F.col("tag_clean").alias("mentioned")).distinct().withColumn("on_sheet", F.lit(True))
    return links.withColumn("mutual", F.count(F.lit(1)).over(both_ways) == 2).join(on_sheet, "mentioned", "left").select(
        "tag_clean", "mentioned", "n_notes", F.coalesce("on_sheet", F.lit(False)).alias("on_sheet"), "mutual"
    )


def first_records(rows: DataFrame, *order: Column) -> DataFrame:
    """One row for each tag, the first in ``order`` and then live before archive and by sheet row; rows
    without a tag all stay.  A min-aggregate on a key of their own keeps the latter spread."""
    own = F.concat_ws(" ", F.lit("row"), "sheet", "sheet_row")
    place = F.struct(*order, F.col("sheet") != "live", F.col("sheet_row"))
    columns = F.struct(*rows.columns)
    return rows.groupBy(F.coalesce("tag_clean", own)).agg(F.min_by(columns, place).alias("_row")).select("_row.*")


def lineage_survival(history: DataFrame, until: str = "2026-12-31") -> DataFrame:
    """Kaplan-Meier estimate of each lineage's survival by age in weeks, one row for every age at which
    an animal died.  Animals alive at ``until`` count as at risk up to their age on that day.

    Deaths and transfers without a date, and dates before birth, are left out."""
    end, left = F.lit(until).cast("date"), F.col("parsed_dod")
    rows = history.withColumn("lineage_canonical", remap_lineage(F.col("lineage"))).where(
        F.col("lineage_canonical").isNotNull() & (F.col("dob_clean") <= end)
        & (left.isNotNull() | ~(F.col("dead") | F.col("transferred"))) & (left.isNull() | (left >= F.col("dob_clean")))
    ).select("sheet", "sheet_row", "tag_clean", "lineage_canonical", "dob_clean", "parsed_dod")
    died = F.coalesce(left <= end, F.lit(False))
    age = F.floor(F.datediff(F.when(died, left).otherwise(end), F.col("dob_clean")) / 7).cast("bigint")
    ages = first_records(rows, left.isNull(), left).groupBy("lineage_canonical", age.alias("age_weeks")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(died).alias("n_died")
    )
    # A lineage has one row per week of age here, so these windows are short.
    older = Window.partitionBy("lineage_canonical").orderBy(F.desc("age_weeks"))
    younger = Window.partitionBy("lineage_canonical").orderBy("age_weeks")
    risk = ages.withColumn("n_at_risk", F.sum("_n").over(older))
    survival = F.product(1 - F.col("n_died") / F.col("n_at_risk")).over(younger)
    return risk.withColumn("survival", survival).where("n_died > 0").select("lineage_canonical", "age_weeks", "n_at_risk", "n_died", "survival")


def breeder_transmission(genotyped: DataFrame) -> DataFrame:
    """Per parent: its own number of active hgRNAs and the mean and largest number among its offspring.

    ``genotyped`` is the parsed history with genotype columns.  Only rows with all three counts are
    used.  A parent cell that lists several animals names no certain parent."""
    used = first_records(genotyped.dropna(subset=["e_num", "i_num", "s_num"]).select(
        "sheet", "sheet_row", "tag_clean", "father", "mother", F.col("summed_hgrnas_active").alias("active")
    ))
    parents = [F.when(~F.contains(F.col(cell), F.lit("/")), tag_clean(F.col(cell))) for cell in ("father", "mother")]
    offspring = used.select(F.explode(F.array_distinct(F.array_compact(F.array(*parents)))).alias("parent"), "active")
    summary = offspring.groupBy("parent").agg(
        F.count(F.lit(1)).alias("n_offspring"), F.avg("active").alias("mean_offspring_active"), F.max("active").alias("max_offspring_active")
    )
    own = used.where(F.col("tag_clean").isNotNull()).select(F.col("tag_clean").alias("parent"), F.col("active").alias("parent_active"))
    return summary.join(own, "parent", "left").select("parent", "parent_active", "n_offspring", "mean_offspring_active", "max_offspring_active")
