"""Small text helpers shared by the parsers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of typed text: space, tab, LF, CR,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def strip_ws(c: Column) -> Column:
    """Remove white space from both ends (Spark's one-argument ``trim`` only
    removes spaces); a character-set trim, no regular expression."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_all_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits; null stays null."""
    return c.rlike(r"^[0-9]+$")


def pad_two(c: Column) -> Column:
    """Pad a one-character value with a leading zero; longer values stay as they are.

    ``lpad`` would truncate longer values, so the padding is guarded by length."""
    return F.when(F.length(c) == 1, F.concat(F.lit("0"), c)).otherwise(c)
