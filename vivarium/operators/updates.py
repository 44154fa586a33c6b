"""Status and cage edits delivered after the sheet export.

Edits can arrive late and can be delivered more than once (a re-delivery
repeats the whole row).  Every operator here first keeps one row per
update_id and keys each edit by the tag_clean of its tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivarium.functions import tag_clean
from vivarium.operators.colony import with_dob, with_join_key, with_status
from vivarium.operators.core import with_position


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id, keyed by the tag_clean of its tag (``key``)."""
    return updates.dropDuplicates(["update_id"]).withColumn("key", tag_clean(F.col("tag")))


def latest_values(keyed: DataFrame, key: str = "key") -> DataFrame:
    """Per key: the latest non-null dod and cage (latest by recorded_at, then
    update_id) with their times, and the number of updates.

    ``max`` over a (recorded_at, update_id, value) struct is an ordinary
    partial aggregate, so a tag with very many edits is combined before the
    shuffle."""
    def latest(c):
        return F.max(F.when(F.col(c).isNotNull(), F.struct("recorded_at", "update_id", F.col(c).alias("v"))))

    agg = keyed.where(F.col(key).isNotNull()).groupBy(key).agg(
        latest("dod").alias("_dod"),
        latest("cage").alias("_cage"),
        F.count(F.lit(1)).alias("n_updates"),
        F.max("recorded_at").alias("last_recorded_at"),
    )
    return agg.select(
        key,
        F.nullif(F.col("_dod.v"), F.lit("")).alias("dod"),
        F.col("_dod.recorded_at").alias("dod_recorded_at"),
        F.col("_dod").isNotNull().alias("has_dod"),
        F.col("_cage.v").alias("cage"),
        F.col("_cage.recorded_at").alias("cage_recorded_at"),
        "n_updates",
        "last_recorded_at",
    )


def merge_updates(sheet: DataFrame, updates: DataFrame) -> DataFrame:
    """Every sheet row with its current dod and cage after the edits: the
    latest edit's value where one exists (``''`` clears the status), else the
    sheet's value.  Rows without edits are unchanged; applying the same edits
    twice changes nothing.  ``dod_recorded_at`` tells when a dod that came from
    an edit was recorded."""
    latest = latest_values(distinct_updates(updates)).select(
        F.col("key").alias("_key"),
        F.col("dod").alias("_new_dod"),
        "has_dod",
        "dod_recorded_at",
        F.col("cage").alias("_new_cage"),
        "n_updates",
        "last_recorded_at",
    )
    merged = with_join_key(sheet).join(latest, "_key", "left")
    return merged.withColumns({
        "dod": F.when(F.coalesce(F.col("has_dod"), F.lit(False)), F.col("_new_dod")).otherwise(F.col("dod")),
        "cage": F.coalesce(F.col("_new_cage"), F.col("cage")),
        "n_updates": F.coalesce(F.col("n_updates"), F.lit(0)).cast("bigint"),
    }).drop("_key", "_new_dod", "has_dod", "_new_cage")


def unmatched_updates(sheet: DataFrame, updates: DataFrame) -> DataFrame:
    """Edits to quarantine: a null key or a key that no sheet row carries."""
    keyed = distinct_updates(updates)
    sheet_keys = sheet.select(tag_clean(F.col("tag")).alias("key")).where(F.col("key").isNotNull()).distinct()
    no_key = keyed.where(F.col("key").isNull())
    unknown = keyed.where(F.col("key").isNotNull()).join(sheet_keys, "key", "left_anti")
    return no_key.unionByName(unknown)


def status_history(updates: DataFrame) -> DataFrame:
    """Each key's edits numbered in the order they were made."""
    keyed = distinct_updates(updates).where(F.col("key").isNotNull())
    ranked = with_position(
        keyed, "seq", [F.col("recorded_at"), F.col("update_id")], partition_by=["key"]
    )
    return ranked.select(
        F.col("key").alias("tag_clean"), "update_id", "seq", "recorded_at", "received_at", "dod", "cage", "source"
    )


def update_lateness(updates: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per source: updates, late updates, the largest delay and re-deliveries.

    Copies of one update are counted per (source, update_id) first, which is
    a partial aggregate, then summed per source."""
    per_update = updates.groupBy("source", "update_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.unix_micros("received_at") - F.unix_micros("recorded_at")).alias("_delay_us"),
    )
    delay = F.col("_delay_us") / F.lit(1_000_000.0)
    return per_update.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.count_if(delay > late_after_seconds).alias("n_late"),
        F.max(delay).alias("max_delay_seconds"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("n_redelivered"),
    )


def cage_moves(sheet: DataFrame, updates: DataFrame) -> DataFrame:
    """Per animal, every cage edit that moved it, in the order the edits were
    made: the cage it left (the previous cage edit of the same tag, or the
    sheet's cage for the first edit) and the cage it entered.  An edit that
    repeats the current cage is no move.  ``seq`` is the edit's number among
    the animal's cage edits.

    The previous edit is found by an equi-join on (tag, seq - 1) rather than a
    window over the tag, so an animal with very many edits is spread over many
    tasks.  The sheet's cage of a tag is its first row's cage (a min-aggregate)."""
    edits = distinct_updates(updates).where(F.col("key").isNotNull() & F.col("cage").isNotNull())
    numbered = with_position(edits, "seq", [F.col("recorded_at"), F.col("update_id")], partition_by=["key"])
    previous = numbered.select("key", (F.col("seq") + 1).alias("seq"), F.col("cage").alias("_prev_cage"))
    on_sheet = (
        sheet.select(tag_clean(F.col("tag")).alias("key"), "sheet_row", "cage")
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min(F.struct("sheet_row", "cage")).alias("_first"))
        .select("key", F.col("_first.cage").alias("_sheet_cage"))
    )
    joined = numbered.join(previous, ["key", "seq"], "left").join(on_sheet, "key", "left")
    left = F.when(F.col("seq") == 1, F.col("_sheet_cage")).otherwise(F.col("_prev_cage"))
    return (
        joined.withColumn("from_cage", left)
        .where(~F.col("from_cage").eqNullSafe(F.col("cage")))
        .select(
            F.col("key").alias("tag_clean"), "seq", "from_cage", F.col("cage").alias("to_cage"),
            "recorded_at", "update_id", "source",
        )
    )


def cage_occupancy_history(
    sheet: DataFrame, updates: DataFrame, first_month: str = "2019-01-31", last_month: str = "2026-12-31"
) -> DataFrame:
    """The animals housed in each cage at every month end from ``first_month`` to ``last_month``.

    An animal is housed from its birth until the day it leaves: its death date or, for a death
    without one, the day the edit was recorded.  Deaths without any date, and animals without a
    birth date, are left out.  At a month end it is in the cage of its last cage edit up to that day
    (UTC), else in the sheet's; an edit to an empty text takes it out of its cage.

    Only the last cage edit of a month matters, so an animal brings at most one edit per month to
    the join, however often it was moved.  They cut its time into stays, one for each cage.  These are
    brought together by cage and year, and only then spread over the months."""
    first, last = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")

    def utc_day(time: str):
        return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))

    edits = distinct_updates(updates).where(F.col("key").isNotNull() & F.col("cage").isNotNull())
    monthly = edits.groupBy("key", F.greatest(F.last_day(utc_day("recorded_at")), first).alias("month")).agg(
        F.max(F.struct("recorded_at", "update_id", "cage")).alias("_last")
    )
    moves = monthly.where(F.col("month") <= last).groupBy(F.col("key").alias("_key")).agg(
        F.array_sort(F.collect_list(F.struct("month", F.col("_last.cage").alias("cage")))).alias("_moves")
    )
    rows = with_dob(with_status(merge_updates(sheet.withColumn("_sheet_cage", F.col("cage")), updates)))
    rows = rows.withColumn("_leaves", F.when(F.col("dead"), F.coalesce("parsed_dod", utc_day("dod_recorded_at"))))
    housed = rows.where(F.col("dob_clean").isNotNull() & (~F.col("dead") | F.col("_leaves").isNotNull())).withColumns({
        "_from": F.greatest(F.last_day("dob_clean"), first),
        "_until": F.least(F.date_sub(F.trunc("_leaves", "month"), 1), last),
    }).where("_from <= _until")
    # The sheet's cage, then one stay from each moving month on until the month before the next move.
    before = F.array(F.struct(F.lit(None).cast("date").alias("month"), F.col("_sheet_cage").alias("cage")))
    places = F.concat(before, F.coalesce("_moves", F.slice(before, 1, 0)))
    stays = F.transform("_places", lambda place, k: F.struct(
        F.nullif(place["cage"], F.when(k > 0, F.lit(""))).alias("cage"),
        F.greatest("_from", place["month"]).alias("begin"),
        F.least("_until", F.last_day(F.add_months(F.get("_places", k + 1)["month"], -1))).alias("end"),
    ))
    housed_stays = F.filter("_stays", lambda stay: stay["cage"].isNotNull() & (stay["begin"] <= stay["end"]))
    placed = (
        with_join_key(housed).join(moves, "_key", "left").withColumn("_places", places).withColumn("_stays", stays)
        .select(tag_clean(F.col("tag")).alias("tag"), F.inline(housed_stays))
        .select("cage", "tag", "begin", "end", F.explode(F.sequence(F.year("begin"), F.year("end"))).alias("_year"))
    )
    # A stay is sent once for each year, not for each month.
    stay = F.struct("tag", F.last_day("begin").alias("begin"), F.last_day("end").alias("end"))
    yearly = placed.groupBy("cage", "_year").agg(F.collect_list(stay).alias("_stays"))
    month_ends = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda month: F.last_day(F.make_date("_year", month, F.lit(1))))
    housed = yearly.select("cage", "_stays", F.explode(month_ends).alias("month_end")).withColumn(
        "_tags", F.transform(F.filter("_stays", lambda x: F.col("month_end").between(x["begin"], x["end"])), lambda x: x["tag"])
    ).where(F.size("_tags") > 0)
    tags = F.array_sort(F.array_distinct(F.array_compact("_tags")))
    untagged = F.size("_tags") - F.size(F.array_compact("_tags"))
    return housed.select("cage", "month_end", (F.size(tags) + untagged).cast("bigint").alias("n_animals"), tags.alias("tags"))


def occupied_cages(occupancy: DataFrame) -> DataFrame:
    """How many cages held an animal at each month end."""
    return occupancy.groupBy("month_end").agg(F.count(F.lit(1)).alias("n_cages"))
