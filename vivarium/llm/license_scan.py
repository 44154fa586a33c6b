"""Find license notices in texts: fixed phrases, and lines that contain most words of a template.

The lines are joined with the templates on sets of words.  All words of the templates have one order,
rare ones first, by the number of lines in the corpus that hold them.  A line that holds enough of a
template shares one of its first words in this order, so only these are joined.  Length and position
of the shared word rule out most of the pairs left, and the rest are counted exactly.

Everything here is a Spark expression; the templates are the only data sent to all tasks."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERCENT = 80  # of a template's distinct words that a line has to hold

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label and usual wording of a notice in one line.
TEMPLATES = [
    ("agpl", "licensed under the GNU Affero General Public License version 3"),
    ("apache", "licensed under the Apache License Version 2.0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-nc", "licensed under CC BY NC 4.0"),
    ("cc-by-sa", "licensed under CC BY SA 4.0"),
    ("gpl", "licensed under the GNU General Public License version 3"),
    ("mit", "released under the MIT License"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the Mozilla Public License version 2.0"),
    ("reserved", "all rights reserved"),
]

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _words(lowered: Column) -> Column:
    """Runs of digits, letters a to z and characters beyond ASCII."""
    return F.array_remove(F.split(lowered, _GAP), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _places(words: Column, phrase: str) -> Column:
    """Numbers of the words at which ``phrase`` begins, its words standing one after the other."""
    at = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.filter(at, lambda i: reduce(
        Column.__and__, [F.coalesce(F.get(words, i + k) == word, F.lit(False)) for k, word in enumerate(phrase.split())]
    ))


def template_table(lines: DataFrame, templates: Sequence[tuple[str, str]], percent: int) -> tuple[list[str], DataFrame]:
    """The templates' words in global order, and one row for each word of a template's prefix:
    ``token``, ``label``, ``place`` (in the template's own order), ``tokens`` and ``needed``."""
    spark = lines.sparkSession
    sets = spark.createDataFrame([*enumerate(templates)], "number int, template struct<label string, text string>").select(
        "number", "template.label", F.array_distinct(_words(_lower(F.col("template.text")))).alias("tokens")
    )
    known = sorted({token for row in sets.collect() for token in row["tokens"]})
    counts = (
        lines.select(F.explode(F.array_intersect(_strings(known), "tokens")).alias("token")).groupBy("token").count().collect()
    )
    frequency = {row["token"]: row["count"] for row in counts}
    order = sorted(known, key=lambda token: (frequency.get(token, 0), token))
    needed = F.ceil(F.size("tokens") * F.lit(percent) / 100).cast("int")
    ordered = sets.withColumn("tokens", F.array_intersect(_strings(order), "tokens")).withColumn("needed", needed)
    prefix = ordered.select("label", "tokens", "needed", F.posexplode("tokens").alias("place", "token"))
    return order, prefix.where(F.col("place") <= F.size("tokens") - F.col("needed"))


def matching_lines(
    docs: DataFrame, keys: Sequence[str], text_col: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES, percent: int = PERCENT,
) -> DataFrame:
    """Every line that holds at least ``percent`` hundredths of a template's distinct words: the
    document's ``keys``, ``line`` (from 0), ``label`` and ``share`` (of the template's words)."""
    lines = docs.select(*keys, F.posexplode(F.split(_lower(F.col(text_col)), "\n")).alias("line", "content"))
    lines = lines.select(*keys, "line", F.array_distinct(_words(F.col("content"))).alias("tokens"))
    order, prefixes = template_table(lines, templates, percent)
    held = lines.withColumn("held", F.array_intersect(_strings(order), "tokens")).where(F.size("held") > 0)
    entries = held.select(*keys, "line", "held", F.posexplode("held").alias("at", "token"))
    # The templates come from the caller's memory, so they are small enough to be sent to every task.
    pairs = entries.join(F.broadcast(prefixes), "token")
    possible = F.least(F.size("tokens") - F.col("place"), F.size("held") - F.col("at"))
    before = F.least("place", "at")
    pairs = pairs.where((F.size("held") >= F.col("needed")) & (possible + before >= F.col("needed")))
    pairs = pairs.withColumn("shared", F.array_intersect("held", "tokens"))
    # A pair may meet at several words; the first one counts.
    pairs = pairs.where((F.size("shared") >= F.col("needed")) & (F.get("shared", F.lit(0)) == F.col("token")))
    return pairs.select(*keys, "line", "label", (F.size("shared") / F.size("tokens")).alias("share"))


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES, percent: int = PERCENT,
) -> DataFrame:
    """One row per document: the id, ``n_words``, ``places`` (sorted numbers of the words at which a
    phrase begins), ``phrase_labels``, ``template_labels`` (both sorted and distinct) and ``score``
    (largest share of a template's words found in one line; 1 where a phrase was found).

    Upper and lower case of A to Z are the same.  Null and empty texts have no words, no labels and
    score 0.  Repeated rows give repeated results; other columns are not read."""
    rows = docs.select(
        F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"), F.coalesce(text_col, F.lit("")).alias("_text")
    )
    # Rows with one id and text have the same matches, so these keys tell enough rows apart.
    matches = matching_lines(rows, ["_id", "_hash"], "_text", templates, percent).groupBy("_id", "_hash").agg(
        F.array_sort(F.collect_set("label")).alias("template_labels"), F.max("share").alias("share")
    ).select(F.col("_id").alias("_match_id"), F.col("_hash").alias("_match_hash"), "template_labels", "share")

    worded = rows.select("_id", "_hash", _words(_lower(F.col("_text"))).alias("words"), "_text")
    found = []
    for phrase in phrases:
        close = "(?i)" + "[^0-9a-z]+".join(phrase.split())  # a quick test before the words are compared
        found.append(F.when(F.col("_text").rlike(close), _places(F.col("words"), phrase)).otherwise(F.array().cast("array<int>")))
    described = worded.select("_id", "_hash", F.size("words").cast("long").alias("n_words"), F.array(*found).alias("found"))
    labels = F.array(*[F.when(F.size(F.get("found", F.lit(k))) > 0, F.lit(label)) for k, label in enumerate(phrases.values())])
    described = described.select(
        "_id", "_hash", "n_words", F.array_sort(F.flatten("found")).alias("places"),
        F.array_sort(F.array_distinct(F.array_compact(labels))).alias("phrase_labels"),
    )
    same = described["_id"].eqNullSafe(matches["_match_id"]) & (described["_hash"] == matches["_match_hash"])
    return described.join(matches, same, "left").select(
        F.col("_id").alias(id_col), "n_words", "places", "phrase_labels",
        F.coalesce("template_labels", F.array().cast("array<string>")).alias("template_labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
