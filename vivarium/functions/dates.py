"""Calendar dates typed as free text.

Each accepted format is guarded by a regular expression of its exact shape, so
that a bare number such as ``5522`` or a five-digit year never parses, and is
then read strictly: an impossible day such as ``2021-02-30`` gives null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vivarium.functions.text import strip_ws

# Accepted birth and death date formats, in the order they are tried:
# (shape of the whole text, Spark datetime pattern).  Two-digit years mean 20yy.
DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$", "M/d/yy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy"),
]


# Text that can be a date at all: starts like one of the shapes above.  Most
# statuses are words, so this one cheap test skips the five format checks.
_DATE_LIKE = r"^([0-9]{1,4}[-/]|[A-Za-z]{3} [0-9])"


def parse_date(text: Column, formats=None, trimmed: bool = False) -> Column:
    """Date read by the first format whose shape matches the trimmed text, else null.

    Pass ``trimmed=True`` when the text has no surrounding white space already."""
    x = text if trimmed else strip_ws(text)
    branches = None
    for shape, pattern in formats or DATE_FORMATS:
        cond, value = x.rlike(shape), F.try_to_date(x, pattern)
        branches = F.when(cond, value) if branches is None else branches.when(cond, value)
    return F.when(x.rlike(_DATE_LIKE), branches)


def month_end(d: Column) -> Column:
    """Last day of the date's calendar month."""
    return F.last_day(d)


def quarter_end(d: Column) -> Column:
    """Last day of the date's calendar quarter (Mar 31, Jun 30, Sep 30, Dec 31)."""
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))
