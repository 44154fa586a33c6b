"""Column expressions: each function maps Columns to a Column and runs inside
whole-stage code generation (no Python on executors)."""

from vivarium.functions.text import strip_ws, is_all_digits, pad_two
from vivarium.functions.tags import tag_clean, tag_label, tag_stripped
from vivarium.functions.dates import parse_date, month_end, quarter_end, DATE_FORMATS
from vivarium.functions.status import (
    DEAD_PATTERN,
    normalize_status,
    status_date,
    is_dead,
    is_transferred,
    is_dispensable,
)
from vivarium.functions.plates import plate_id, well_row, well_column, well_position
from vivarium.functions.lineage import LINEAGE_RULES, remap_lineage

__all__ = [
    "strip_ws", "is_all_digits", "pad_two",
    "tag_clean", "tag_label", "tag_stripped",
    "parse_date", "month_end", "quarter_end", "DATE_FORMATS",
    "DEAD_PATTERN", "normalize_status", "status_date", "is_dead", "is_transferred", "is_dispensable",
    "plate_id", "well_row", "well_column", "well_position",
    
    "LINEAGE_RULES", "remap_lineage",
]
