"""Grouped reports over the living colony: consolidation, rosters, roll-ups,
censuses and birth series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vivarium.functions import month_end, quarter_end, split_transgene, strip_ws
from vivarium.operators.core import first_seen_lists, with_position


def cage_consolidation(living: DataFrame) -> DataFrame:
    """Per cage: size, dispensable count and fraction, first-seen lists of the
    cage's sexes, statuses, tags, colours, ears, lineages and birth dates, and
    report_order (most dispensable first, then cage)."""
    report = first_seen_lists(
        living,
        ["cage"],
        "sheet_row",
        {
            "sexes": F.col("sex"),
            "statuses": F.col("status"),
            "tags": F.col("tag"),
            "colors": F.col("color"),
            "ears": F.col("ear"),
            "lineages": F.col("lineage"),
            "dobs": F.col("dob_clean"),
        },
        totals={
            "cage_size": ("rows", None),
            "disp_count": ("sum", F.col("dispensable").cast("double")),
        },
    ).withColumn("disp_percent", F.col("disp_count") / F.col("cage_size"))
    report = with_position(report, "report_order", [F.col("disp_percent").desc(), F.col("cage").asc()])
    return report.select(
        "cage", "cage_size", "disp_count", "disp_percent", "sexes", "statuses", "tags",
        "colors", "ears", "lineages", "dobs", "report_order",
    )


def female_consolidation(living: DataFrame) -> DataFrame:
    """Female groups per cage and status in partly dispensable cages."""
    fem = living.where((F.col("sex") == "F") & (F.col("disp_percent") > 0) & (F.col("disp_percent") < 1))
    fem = fem.na.fill("-", subset=["tag", "color", "ear", "lineage"])
    return first_seen_lists(
        fem,
        ["cage", "status"],
        "sheet_row",
        {"tags": F.col("tag"), "colors": F.col("color"), "ears": F.col("ear"), "lineages": F.col("lineage")},
        totals={
            "grp_size": ("rows", None),
            "cage_size": ("avg", F.col("cage_size")),
            "disp_percent": ("avg", F.col("disp_percent")),
        },
    ).select("cage", "status", "grp_size", "cage_size", "disp_percent", "tags", "colors", "ears", "lineages")


def cage_status_counts(living: DataFrame) -> DataFrame:
    return living.groupBy("cage", "status").agg(F.count(F.lit(1)).alias("n_animals"))


def lineage_sex_census(living: DataFrame) -> DataFrame:
    return (
        living.where(F.col("lineage").isNotNull() & F.col("sex").isNotNull())
        .groupBy("lineage", "sex")
        .agg(F.count(F.lit(1)).alias("n_animals"))
    )


def column_fill_counts(sheet: DataFrame, columns) -> DataFrame:
    """Non-null cell counts of every sheet column per lineage."""
    return (
        sheet.where(F.col("lineage").isNotNull())
        .groupBy("lineage")
        .agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(f"n_{c}") for c in columns])
    )


def lineage_spellings(sheet: DataFrame) -> DataFrame:
    """Distinct lineage spellings (null as its own value) in order of first appearance."""
    spellings = sheet.groupBy("lineage").agg(
        F.min("sheet_row").alias("first_sheet_row"), F.count(F.lit(1)).alias("n_rows")
    )
    return with_position(spellings, "first_seen", [F.col("first_sheet_row").asc()])


def euthanasia_sheet(living: DataFrame) -> DataFrame:
    df = living.na.fill("-", subset=["tag", "lineage"])
    return first_seen_lists(
        df, ["cage", "status"], "sheet_row", {"tags": F.col("tag"), "lineages": F.col("lineage")}
    )


def breeder_cage_roster(living_geno: DataFrame, mark: str = "breeder") -> DataFrame:
    df = living_geno.where(F.col("status").contains(mark))
    return first_seen_lists(
        df,
        ["cage"],
        "sheet_row",
        {"sexes": F.col("sex"), "tags": F.col("tag"), "lineages": F.col("lineage")},
        totals={"n_animals": ("rows", None), "mean_active": ("avg", F.col("summed_hgrnas_active"))},
    ).select("cage", "n_animals", "mean_active", "sexes", "tags", "lineages")


def status_rollup(living: DataFrame) -> DataFrame:
    return first_seen_lists(
        living,
        ["status"],
        "sheet_row",
        {"lineages": F.col("lineage")},
        totals={"n_rows": ("rows", None)},
        distinct={"n_cages": F.col("cage"), "n_tags": F.col("tag")},
    ).select("status", "n_rows", "n_cages", "n_tags", "lineages")


def transfer_report(living: DataFrame, marks=("transfer", "site_")) -> DataFrame:
    cond = F.lit(False)
    for m in marks:
        cond = cond | F.col("status").contains(m)
    df = living.where(cond)
    lists = first_seen_lists(
        df,
        ["status"],
        "sheet_row",
        {"cages": F.col("cage"), "tags": F.col("tag"), "lineages": F.col("lineage")},
    ).withColumns({"cages": F.array_compact("cages"), "tags": F.array_compact("tags")})
    return lists.select(
        "status",
        F.size("cages").cast("bigint").alias("n_cages"),
        "cages",
        F.size("tags").cast("bigint").alias("n_tags"),
        "tags",
        "lineages",
    )


def female_availability(living: DataFrame, born_after: str = "2021-06-01", exclude: str = "breeder") -> DataFrame:
    df = living.where(
        (F.col("sex") == "F")
        & (F.col("dob_clean") > F.lit(born_after).cast("date"))
        & ~F.col("status").contains(exclude)
        & F.col("lineage").isNotNull()
    )
    newest_first = F.struct(F.datediff(F.lit("2100-01-01").cast("date"), F.col("dob_clean")), F.col("sheet_row"))
    return first_seen_lists(
        df,
        ["lineage"],
        newest_first,
        {"tags": F.col("tag"), "statuses": F.col("status")},
        totals={
            "n_tags": ("count", F.col("tag")),
            "first_dob": ("min", F.col("dob_clean")),
            "last_dob": ("max", F.col("dob_clean")),
        },
    ).select("lineage", "n_tags", "first_dob", "last_dob", "tags", "statuses")


def transgene_summary(living: DataFrame, lineage_mark: str = "fCas9") -> DataFrame:
    df = living.where(F.col("lineage").contains(lineage_mark))
    geno = F.coalesce(F.col("genotype"), F.lit("-"))
    fcas, rest = split_transgene(geno)
    df = df.withColumns({
        "fcas": fcas,
        "transgene": F.coalesce(rest, F.lit("-")),
        "sex": F.coalesce(F.col("sex"), F.lit("-")),
        "tag": F.coalesce(F.col("tag"), F.lit("-")),
        "cage": F.coalesce(F.col("cage"), F.lit("-")),
    })
    return first_seen_lists(
        df,
        ["sex", "status", "fcas", "transgene"],
        "sheet_row",
        {"tags": F.col("tag"), "cages": F.col("cage")},
        totals={
            "n_animals": ("rows", None),
            "first_dob": ("min", F.col("dob_clean")),
            "last_dob": ("max", F.col("dob_clean")),
        },
    ).select("sex", "status", "fcas", "transgene", "n_animals", "tags", "cages", "first_dob", "last_dob")


def genotyping_backlog(living: DataFrame, skip_status: str = "dispensible") -> DataFrame:
    df = living.where(F.col("genotype").isNull() & (F.col("status") != skip_status))
    df = df.na.fill("x", subset=["lineage", "tag", "name"])
    return first_seen_lists(
        df,
        ["lineage", "cage"],
        "sheet_row",
        {"tags": F.col("tag"), "names": F.col("name")},
        totals={"n_animals": ("rows", None)},
    ).select("lineage", "cage", "n_animals", "tags", "names")


def cohort_window(on_date: str, oldest_weeks: float, youngest_weeks: float):
    """(start, end) timestamps of an age window in weeks before ``on_date``."""
    on = F.lit(on_date).cast("timestamp_ntz")

    def weeks(n):
        seconds = F.lit(f"{float(n) * 7 * 86400:.6f}").cast("decimal(18,6)")
        return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)

    return on - weeks(oldest_weeks), on - weeks(youngest_weeks)


def in_age_window(dob: str, on_date: str, oldest_weeks: float, youngest_weeks: float):
    start, end = cohort_window(on_date, oldest_weeks, youngest_weeks)
    d = F.col(dob).cast("timestamp_ntz")
    return (d >= start) & (d <= end)


def cohort_summary(living: DataFrame, on_date: str = "2026-12-01", female_weeks=(28, 0), male_weeks=(40, 0)) -> DataFrame:
    cohort = (
        ((F.col("sex") == "F") & in_age_window("dob_clean", on_date, *female_weeks))
        | ((F.col("sex") == "M") & in_age_window("dob_clean", on_date, *male_weeks))
    )
    return (
        living.where(F.coalesce(cohort, F.lit(False)) & F.col("lineage").isNotNull())
        .groupBy("lineage", "status", "sex")
        .agg(
            F.count(F.lit(1)).alias("n_animals"),
            F.min("dob_clean").alias("first_dob"),
            F.max("dob_clean").alias("last_dob"),
        )
    )


def genotype_count_maxima(living_geno: DataFrame) -> DataFrame:
    out = (
        living_geno.where(F.col("lineage").isNotNull())
        .groupBy("lineage")
        .agg(
            F.max("e_num").alias("max_e"),
            F.max("i_num").alias("max_i"),
            F.max("s_num").alias("max_s"),
            F.max("ina_num").alias("max_ina"),
            F.max("summed_hgrnas").alias("max_summed"),
            F.max("summed_hgrnas_active").alias("max_active"),
        )
    )
    return out.where(
        F.col("max_e").isNotNull() | F.col("max_i").isNotNull() | F.col("max_s").isNotNull() | F.col("max_ina").isNotNull()
    )


def births_by_period(df: DataFrame, period: str = "month", keys=("lineage", "sex")) -> DataFrame:
    """Long form of the births pivot: n_births per (keys, period_end) and the
    keys' total over all periods.  The total is a window over the already
    aggregated rows (one row per period), never over animals."""
    keys = list(keys)
    end = month_end(F.col("dob_clean")) if period == "month" else quarter_end(F.col("dob_clean"))
    counts = df.groupBy(*keys, end.alias("period_end")).agg(F.count(F.lit(1)).alias("n_births"))
    return counts.withColumn("total", F.sum("n_births").over(Window.partitionBy(*keys)).cast("bigint"))


def monthly_births(living: DataFrame, born_after: str = "2021-08-01") -> DataFrame:
    df = living.where(
        (F.col("dob_clean") > F.lit(born_after).cast("date"))
        & F.col("lineage").isNotNull()
        & F.col("sex").isNotNull()
    )
    return births_by_period(df, "month")


def quarterly_births(imported: DataFrame, rules=None) -> DataFrame:
    from vivarium.functions import remap_lineage

    df = imported.where(F.col("dob_clean").isNotNull()).withColumn("lineage", remap_lineage(F.col("lineage"), rules))
    return births_by_period(df, "quarter")


def monthly_lineage_cages(living: DataFrame) -> DataFrame:
    return (
        living.where(F.col("dob_clean").isNotNull() & F.col("lineage").isNotNull())
        .groupBy("lineage", month_end(F.col("dob_clean")).alias("period_end"))
        .agg(F.count("cage").alias("n_caged"))
    )


def top_e_count(living_geno: DataFrame, lineage: str = "PB#12", k: int = 10) -> DataFrame:
    """The k animals of one lineage with the most early hgRNAs; rank is 0-based.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps k rows)."""
    top = (
        living_geno.where(F.col("lineage") == lineage)
        .orderBy(F.col("e_num").desc_nulls_last(), F.col("sheet_row").asc())
        .limit(k)
        .select("sheet_row", "tag", "e_num", "i_num", "s_num", "summed_hgrnas_active")
    )
    rank = F.row_number().over(Window.orderBy(F.col("e_num").desc_nulls_last(), F.col("sheet_row"))) - 1
    return top.withColumn("rank", rank.cast("bigint")).select(
        "rank", "sheet_row", "tag", "e_num", "i_num", "s_num", "summed_hgrnas_active"
    )


def genotype_shares(top: DataFrame) -> DataFrame:
    """Melt E, I, S of the ranked animals; var_percent = value / active total."""
    long = top.select(
        "rank",
        F.col("summed_hgrnas_active").alias("active"),
        F.explode(F.array(
            F.struct(F.lit("E_num").alias("variable"), F.col("e_num").alias("value")),
            F.struct(F.lit("I_num").alias("variable"), F.col("i_num").alias("value")),
            F.struct(F.lit("S_num").alias("variable"), F.col("s_num").alias("value")),
        )).alias("m"),
    )
    return long.select(
        "rank",
        F.col("m.variable").alias("variable"),
        F.col("m.value").alias("value"),
        "active",
        F.when(F.col("active") != 0, F.col("m.value") / F.col("active")).alias("var_percent"),
    )


def weighted_histogram(df: DataFrame, x: str, hue: str, weight: str, bins: int = 10) -> DataFrame:
    """Summed weight per equal-width bin of ``x`` and category ``hue``; rows without either number are left out.

    The weights are first summed by value and category.  The bounds are a scalar subquery
    over that table; it asks for whole rows, so that both read one and the same shuffle."""
    rows = df.where(F.col(weight).isNotNull() & F.col(x).isNotNull()).groupBy(x, hue).agg(F.sum(weight).alias(weight))
    row = F.struct(x, hue, weight)
    bounds = rows.select(F.struct(F.min(row)[x].cast("double").alias("lo"), F.max(row)[x].cast("double").alias("hi"))).scalar()
    rows = rows.withColumn("_bounds", bounds).withColumns({"_lo": F.col("_bounds.lo"), "_hi": F.col("_bounds.hi")})
    width = F.col("_hi") - F.col("_lo")
    b = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col(x) - F.col("_lo")) / width * bins) + 1, F.lit(bins))
    ).cast("bigint")
    binned = rows.withColumn("bin", b)
    return binned.groupBy("bin", F.col(hue).alias("variable")).agg(
        F.sum(weight).cast("double").alias("weight"),
        F.first("_lo").alias("_lo"),
        F.first("_hi").alias("_hi"),
    ).select(
        "bin",
        "variable",
        "weight",
        (F.col("_lo") + (F.col("bin") - 1) * (F.col("_hi") - F.col("_lo")) / bins).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / bins).alias("bin_end"),
    )


def cage_tag_contiguity(living: DataFrame) -> DataFrame:
    """Whether each cage's tag numbers run consecutively in sheet order.

    Consecutive means tag - position is the same for every row, where position
    is the row's place in the cage by sheet_row; so the check is a min/max
    aggregate and a crowded cage is split across tasks.  Tags have any number of
    digits: the last 18 are a number, from which the position is taken, and the
    digits before them are text, lowered by one where that number is too small."""
    tag = F.col("tag_clean")
    df = living.where(tag.isNotNull()).select(
        "cage", "sheet_row", F.right(tag, F.lit(18)).cast("bigint").alias("_low"),
        F.ltrim(F.substr(tag, F.lit(1), F.greatest(F.length(tag) - 18, F.lit(0))), F.lit("0")).alias("_high"),
    )
    df = with_position(df, "_pos", [F.col("sheet_row").asc()], partition_by=["cage"], start=0)
    borrow = (F.col("_low") < F.col("_pos")) & (F.col("_high") != "")
    before, digit, zeros = (F.regexp_extract("_high", "^(.*)([1-9])(0*)$", k) for k in (1, 2, 3))
    lowered = F.ltrim(F.concat(before, F.translate(digit, "123456789", "012345678"), F.translate(zeros, "0", "9")), F.lit("0"))
    diff = F.struct(
        F.when(borrow, lowered).otherwise(F.col("_high")).alias("high"),
        (F.col("_low") - F.col("_pos") + F.when(borrow, F.lit(10**18)).otherwise(F.lit(0))).alias("low"),
    )
    return df.groupBy("cage").agg(
        F.count(F.lit(1)).alias("n_tags"),
        (F.min(diff) == F.max(diff)).alias("contiguous"),
    )


def top_active_per_lineage(living_geno: DataFrame, patterns, k: int = 5, min_disp: float = 1.0) -> DataFrame:
    """Per lineage pattern, the top k animals by active hgRNA total among cages at
    least ``min_disp`` dispensable.  Patterns may overlap, so each row is paired
    with every pattern its lineage contains (the short pattern list is an array
    literal, not a table).  The per-pattern limit is planned as a group limit
    before the shuffle, so each task forwards at most k rows per pattern."""
    arr = F.array(*[F.lit(p) for p in patterns])
    df = living_geno.where(F.col("disp_percent") >= min_disp).select(
        "sheet_row", "tag", "lineage", "cage", "summed_hgrnas_active",
        F.explode(F.filter(arr, lambda p: F.col("lineage").contains(p))).alias("pattern"),
    )
    w = Window.partitionBy("pattern").orderBy(F.col("summed_hgrnas_active").desc_nulls_last(), F.col("sheet_row"))
    return (
        df.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("pattern", "rank", "sheet_row", "tag", "lineage", "cage", "summed_hgrnas_active")
    )


def dispensable_ranking(living: DataFrame, threshold: float = 0.2) -> DataFrame:
    df = living.where(F.col("disp_percent") >= threshold).select(
        "sheet_row", "tag", "cage", "sex", "color", "status", "disp_percent"
    )
    return with_position(
        df, "disp_order", [F.col("disp_percent").desc(), F.col("cage").desc(), F.col("sheet_row").asc()]
    )


def dispensable_cage_rollup(living: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per cage at least ``threshold`` dispensable: size and distinct sexes, colours, statuses."""
    df = living.where(F.col("disp_percent") >= threshold)
    return first_seen_lists(
        df,
        ["cage"],
        "sheet_row",
        {"sexes": F.col("sex"), "colors": F.col("color"), "statuses": F.col("status")},
        totals={"cage_size": ("rows", None), "disp_percent": ("max", F.col("disp_percent"))},
    )


def lineage_overview(living_geno: DataFrame, rules=None) -> DataFrame:
    from vivarium.functions import remap_lineage

    df = living_geno.withColumn("lineage_canonical", remap_lineage(F.col("lineage"), rules)).where(
        F.col("lineage_canonical").isNotNull()
    )
    sex = F.lower(strip_ws(F.col("sex")))
    return df.groupBy("lineage_canonical").agg(
        F.count(F.lit(1)).alias("n_animals"),
        F.count_distinct("cage").alias("n_cages"),
        F.count_if(sex == "f").alias("n_female"),
        F.count_if(sex == "m").alias("n_male"),
        F.count_if(F.col("status").startswith("disp")).alias("n_dispensable"),
        F.count_if(F.col("status").contains("breed")).alias("n_breeders"),
        F.count_if(F.col("genotype").isNull()).alias("n_ungenotyped"),
        F.avg("summed_hgrnas_active").alias("mean_active"),
        F.max("dob_clean").alias("latest_birth"),
    )


def approx_age_quantiles(living: DataFrame, on_date: str = "2026-12-01", accuracy: int = 10000) -> DataFrame:
    df = living.where(F.col("lineage").isNotNull() & F.col("dob_clean").isNotNull()).withColumn(
        "age_days", F.datediff(F.lit(on_date).cast("date"), F.col("dob_clean")).cast("double")
    )
    q = F.percentile_approx("age_days", [0.5, 0.9], accuracy)
    return df.groupBy("lineage").agg(F.count(F.lit(1)).alias("n_animals"), q.alias("_q")).select(
        "lineage",
        "n_animals",
        F.col("_q")[0].cast("double").alias("median_age_days"),
        F.col("_q")[1].cast("double").alias("p90_age_days"),
    )


def availability_by_status(living: DataFrame, born_after: str = "2021-06-01") -> DataFrame:
    """Young animals that do not breed, per sex, lineage and status: how many, their birth range, and
    their cages and tags, newest first.  ``dispensable`` marks those that may be reused."""
    young = living.where(
        F.col("sex").isin("F", "M") & (F.col("dob_clean") > F.lit(born_after).cast("date"))
        & ~F.col("status").contains("breeder") & F.col("lineage").isNotNull()
    )
    groups = first_seen_lists(
        young,
        ["sex", "lineage", "status"],
        F.struct((-F.unix_date("dob_clean")).alias("newest"), "sheet_row"),
        {"cages": F.col("cage"), "tags": F.col("tag")},
        totals={
            "n_tags": ("count", F.col("tag")),
            "first_dob": ("min", F.col("dob_clean")),
            "last_dob": ("max", F.col("dob_clean")),
        },
    )
    return groups.select(
        "sex", "lineage", "status", F.col("status").contains("disp").alias("dispensable"),
        "n_tags", "first_dob", "last_dob", "cages", "tags",
    )


def female_merge_plan(living: DataFrame, cage_size: int = 5) -> DataFrame:
    """New cages for the females that stay in partly dispensable all-female cages.

    Dispensable animals leave.  The others are put together by lineage, ``cage_size`` to a new cage,
    in the order of their present cages; only the last new cage of a lineage may have room left.  An
    animal entered more than once in a cage is planned once, untagged rows each count."""
    cages = living.groupBy("cage").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.col("sex") == "F").alias("_female"),
        F.count_if("dispensable").alias("_leaving"),
    ).where("_female = _all and _leaving > 0 and _leaving < _all")
    staying = living.where(~F.col("dispensable")).join(cages.select("cage"), "cage", "left_semi").na.fill("-", subset=["lineage"])
    cells = ["sheet_row", "tag", "lineage", "status"]
    tagged = staying.where(F.col("tag_clean").isNotNull()).groupBy("cage", "tag_clean").agg(F.min(F.struct(*cells)).alias("_first"))
    planned = tagged.select("cage", "_first.*").unionByName(staying.where(F.col("tag_clean").isNull()).select("cage", *cells))
    numbered = with_position(planned, "_k", ["cage", "sheet_row"], partition_by=["lineage"], start=0)
    return numbered.select(
        "sheet_row", "tag", "cage", "lineage", "status", (F.floor(F.col("_k") / cage_size) + 1).cast("bigint").alias("new_cage_no")
    )


def merge_plan_counts(plan: DataFrame) -> DataFrame:
    """Present and new cages per lineage of a merge plan."""
    return plan.groupBy("lineage").agg(
        F.count_distinct("cage").alias("present_cages"), F.max("new_cage_no").alias("new_cages")
    )


def cage_conflicts(current: DataFrame, most_animals: int = 5) -> DataFrame:
    """Cages with too many animals, or with both sexes although no status there speaks of breeding.

    ``current`` is the validated sheet with all edits applied.  Rows of one tag in a cage are one
    animal, rows without a tag one each; they are counted per tag first, so a crowded cage is spread."""
    housed = current.where(F.col("cage").isNotNull() & ~F.col("header_row") & ~F.col("dead") & ~F.col("transferred"))
    sex = F.lower(strip_ws(F.col("sex")))
    per_tag = housed.groupBy("cage", "tag_clean").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(sex == "f").alias("_f"), F.count_if(sex == "m").alias("_m"),
        F.bool_or(F.col("status").rlike("breed|tier1")).alias("_breeds"),
    )

    def animals(rows: str):
        one_each = F.col("tag_clean").isNull()
        return F.sum(F.when(one_each, F.col(rows)).otherwise(F.least(F.col(rows), F.lit(1)))).cast("bigint")

    cages = per_tag.groupBy("cage").agg(
        animals("_rows").alias("n_animals"), animals("_f").alias("n_female"), animals("_m").alias("n_male"),
        F.bool_or("_breeds").alias("_breeds"), F.array_sort(F.collect_list("tag_clean")).alias("tags"),
    )
    return cages.select(
        "cage", "n_animals", "n_female", "n_male", (F.col("n_animals") > most_animals).alias("overcrowded"),
        ((F.col("n_female") > 0) & (F.col("n_male") > 0) & ~F.col("_breeds")).alias("mixed_sex"), "tags",
    ).where("overcrowded or mixed_sex")
