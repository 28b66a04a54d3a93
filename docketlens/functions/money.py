"""Money expressions that sum exactly.

Amounts are stored as doubles holding whole cents.  Summing doubles gives
results that depend on the order rows reach the aggregate, which changes with
partitioning.  Casting to a fixed-scale decimal first makes every partial sum
exact, so totals are the same on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(24,2)"

# Assessment categories that count as money owed (costs and fees do not).
OWED_CATEGORIES = ("Restitution", "Fines")


def cents(col: str | Column) -> Column:
    """An amount as an exact two-place decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(CENTS)


def exact_sum(col: Column) -> Column:
    """Sum of a cents expression; null when every value is null."""
    return F.sum(col)


def to_double(col: Column) -> Column:
    return col.cast("double")
