"""Genotyping plate positions such as ``T1234-A01``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters directly followed by a run of non-letters: well row, well column.
WELL_PATTERN = r"([a-zA-Z]+)([^a-zA-Z]+)"


def plate_id(plate: Column) -> Column:
    """Text before the first ``-``, the whole text without one."""
    return F.split(plate, "-", 2).getItem(0)


def _well_text(plate: Column) -> Column:
    return F.get(F.split(plate, "-", 2), 1)


def well_row(plate: Column) -> Column:
    rest = _well_text(plate)
    return F.when(rest.rlike(WELL_PATTERN), F.regexp_extract(rest, WELL_PATTERN, 1))


def well_column(plate: Column) -> Column:
    rest = _well_text(plate)
    return F.when(rest.rlike(WELL_PATTERN), F.regexp_extract(rest, WELL_PATTERN, 2))


def well_position(row: Column, column: Column) -> Column:
    """Compact position: row then column without leading zeros (``A01`` gives ``A1``)."""
    return F.concat(row, F.regexp_replace(column, "^0+", ""))
