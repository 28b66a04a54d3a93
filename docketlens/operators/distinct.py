"""Distinct counts that stay bounded in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_counts(df: DataFrame, group_cols: Sequence[str], column: str,
                           out_col: str, rows_col: str = "n", log_entries: int = 14) -> DataFrame:
    """Row count and estimated distinct non-null values per group.

    One theta sketch per group keeps about ``2 ** log_entries`` hashes, merges
    across partitions and is exact while a group has fewer distinct values than
    that; beyond it the standard error is below 1%.
    """
    # Values are hashed first because the sketch itself skips empty strings.
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias(rows_col),
        F.theta_sketch_estimate(F.theta_sketch_agg(value, log_entries)).cast("long").alias(out_col))
