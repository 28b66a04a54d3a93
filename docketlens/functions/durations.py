"""Sentence length expressions.

A sentence bound is stored as four doubles: years, months, days and hours
(``min_*`` and ``max_*``).  Two conventions are in use and both are kept:

* supervision hours: years x 8760 + months x 720 + days x 24 + hours,
  and years = hours / 8760 (so twelve months is 0.9863 years);
* whole months: round(years x 12) + months + round(days / 30), rounding half
  to even, hours ignored.

Any null part used by a formula makes its result null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_YEAR = 8760.0
HOURS_PER_MONTH = 720.0
HOURS_PER_DAY = 24.0
DAYS_PER_MONTH = 30.0


def duration_hours(bound: str) -> Column:
    """Length of the ``min`` or ``max`` bound in hours."""
    return (F.col(f"{bound}_years") * F.lit(HOURS_PER_YEAR)
            + F.col(f"{bound}_months") * F.lit(HOURS_PER_MONTH)
            + F.col(f"{bound}_days") * F.lit(HOURS_PER_DAY)
            + F.col(f"{bound}_hours"))


def duration_years(bound: str) -> Column:
    """Length of the bound in years of 8760 hours."""
    return duration_hours(bound) / F.lit(HOURS_PER_YEAR)


def duration_whole_months(bound: str) -> Column:
    """Length of the bound in whole months, halves rounded to even."""
    months = (F.bround(F.col(f"{bound}_years") * F.lit(12.0), 0)
              + F.col(f"{bound}_months")
              + F.bround(F.col(f"{bound}_days") / F.lit(DAYS_PER_MONTH), 0))
    return months.cast("int")


def age_in_years(later: Column, earlier: Column) -> Column:
    """Elapsed days between two dates over 365.25, as a double."""
    return F.datediff(later, earlier).cast("double") / F.lit(365.25)
