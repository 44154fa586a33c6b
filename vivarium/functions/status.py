"""The free-text status column (nominally the date of death).

Besides death dates it carries marks such as ``dispensible``, ``breeder``,
``transferred-site_a`` or ``f.d. in cage``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vivarium.functions.dates import parse_date
from vivarium.functions.text import strip_ws

# Marks of a dead animal, searched in the normalised (lower-case) status.  The
# dots match any character, line breaks too; "Diss" can never match lower-cased text.
DEAD_PATTERN = "sperm|Diss|f.d.|mia."


def normalize_status(dod: Column) -> Column:
    """Trimmed, lower-cased status; null becomes ``-``."""
    return F.coalesce(F.lower(strip_ws(dod)), F.lit("-"))


def status_date(status: Column) -> Column:
    """The date the whole (normalised, so already trimmed) status denotes, else null."""
    return parse_date(status, trimmed=True)


def is_dead(status: Column, pattern: str = DEAD_PATTERN) -> Column:
    """Dead when the status is a date or contains a dead mark."""
    return status_date(status).isNotNull() | status.rlike(f"(?s){pattern}")


def is_transferred(status: Column) -> Column:
    return status.contains("transfer")


def is_dispensable(status: Column) -> Column:
    return status.startswith("disp")
