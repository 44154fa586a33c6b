"""Ear-tag normalisation.

Tags are typed by hand: ``12345``, ``t12345``, `` 12345 ``, ``t123-4``, ``none``.
Three comparable forms are derived from the raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vivarium.functions.text import is_all_digits, strip_ws


def tag_clean(tag: Column) -> Column:
    """Digits of the trimmed tag joined in order; a tag that is all digits keeps
    its leading zeros; no digit at all (or null) gives null.  (Removing every
    non-digit also removes the surrounding white space.)"""
    return F.nullif(F.regexp_replace(tag, r"[^0-9]", ""), F.lit(""))


def tag_label(tag: Column) -> Column:
    """Plate label: ``t`` before an all-digit (trimmed) tag, any other tag unchanged."""
    x = strip_ws(tag)
    return F.when(is_all_digits(x), F.concat(F.lit("t"), x)).otherwise(tag)


def tag_stripped(tag: Column) -> Column:
    """Remove every lower-case ``t`` from both ends of the tag, nothing else."""
    return F.btrim(tag, F.lit("t"))
