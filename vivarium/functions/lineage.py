"""Folding inconsistent lineage spellings together."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical lineage rules, applied in order: when the lower-cased current value
# contains the key, the whole value becomes the replacement.
LINEAGE_RULES = [
    ("ins", "ins14#1"),
    ("pb3", "1702PB#3"),
    ("pb5", "PB#5"),
    ("pbf", "PBF#2"),
]


def remap_lineage(lineage: Column, rules=None) -> Column:
    """Apply ordered containment rules; later rules see earlier results; null stays null.

    The rules are folded over the value, so the expression grows by one entry for each."""
    steps = F.array(*[F.struct(F.lit(key).alias("key"), F.lit(name).alias("name")) for key, name in rules or LINEAGE_RULES])
    return F.aggregate(
        steps, lineage, lambda value, rule: F.when(F.lower(value).contains(rule["key"]), rule["name"]).otherwise(value)
    )
