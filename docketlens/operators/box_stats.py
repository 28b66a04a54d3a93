"""Box-plot statistics per group, exact and approximate.

Exact statistics follow the usual plot defaults: nulls dropped, quartiles by
linear interpolation at position p x (n - 1) of the sorted values (0-based),
whiskers at the most extreme values within 1.5 interquartile ranges of the
quartiles, and outliers counted outside the whiskers.

No step sorts or gathers a whole group in one task:

* values are first counted per (group, distinct value), with map-side combining,
  so duplicates cost nothing, and the counts are stored once;
* the counts are dealt out by ranges of (group, value), so a large group spans
  several ranges; the number of values in lower ranges of the group, plus a
  running count inside each range, gives every value's exact rank;
* whiskers and outliers are plain conditional aggregates against the per-group
  quartiles.

Groups of any size take the same steps.  Per-group frames hold one row per group;
adaptive execution broadcasts them when their measured size is small and
otherwise uses a shuffle join, whose skewed partitions it splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def _join_groups(left: DataFrame, right: DataFrame, groups: list[str], how: str = "inner") -> DataFrame:
    """Join on the group columns, a null group matching a null group."""
    r = right.select(*[F.col(g).alias(f"_r_{g}") for g in groups],
                     *[c for c in right.columns if c not in groups])
    cond = F.lit(True)
    for g in groups:
        cond = cond & left[g].eqNullSafe(r[f"_r_{g}"])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{g}" for g in groups])


def _order_stat(k: Column) -> Column:
    """Value whose rank range [lo, cum) holds the 0-based rank k."""
    return F.max(F.when((F.col("_lo") <= k) & (k < F.col("_cum")), F.col("_v")))


def _positions(p: float) -> tuple[Column, Column, Column]:
    pos = (F.col("_n") - 1).cast("double") * F.lit(p)
    k = F.floor(pos)
    return pos, k, F.least(k + 1, F.col("_n") - 1)


def _interpolate(pos: Column, k: Column, v_k: Column, v_k1: Column) -> Column:
    return v_k + (pos - k) * (v_k1 - v_k)


def _ranked(counted: DataFrame, groups: list[str]) -> DataFrame:
    """Each group's distinct values with its size _n and the ranks [_lo, _cum) of the value."""
    ranged = stored(counted.repartitionByRange(*groups, "_v").withColumn("_range", F.spark_partition_id()),
                    "value-ranges")
    in_order = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*groups, "_range").agg(F.sum("_cnt").alias("_size"))
    ranges = ranges.select(*groups, "_range", F.coalesce(F.sum("_size").over(in_order), F.lit(0)).alias("_below"),
                           F.sum("_size").over(Window.partitionBy(*groups)).alias("_n"))
    running = Window.partitionBy(*groups, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return (_join_groups(ranged, ranges, [*groups, "_range"])
            .withColumn("_cum", F.col("_below") + F.sum("_cnt").over(running))
            .withColumn("_lo", F.col("_cum") - F.col("_cnt")))


def _quartiles(ranked: DataFrame, groups: list[str]) -> DataFrame:
    found = []
    for name, p in QUARTILES:
        _, k, k1 = _positions(p)
        found += [_order_stat(k).alias(f"_{name}_a"), _order_stat(k1).alias(f"_{name}_b")]
    stats = ranked.groupBy(*groups).agg(F.max("_n").alias("_n"), *found)
    return stats.select(*groups, "_n", *[
        _interpolate(*_positions(p)[:2], F.col(f"_{name}_a"), F.col(f"_{name}_b")).alias(name)
        for name, p in QUARTILES])


def box_stats(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """n, q1, median, q3, whisker_low, whisker_high, n_outliers per group."""
    groups = list(group_cols)
    values = (df.where(F.col(value_col).isNotNull())
              .select(*groups, F.col(value_col).cast("double").alias("_v")))
    counted = stored(values.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_cnt")), "value-counts")
    quartiles = _quartiles(_ranked(counted, groups), groups)
    iqr = F.col("q3") - F.col("q1")
    fenced = quartiles.withColumn("_low", F.col("q1") - F.lit(1.5) * iqr) \
        .withColumn("_high", F.col("q3") + F.lit(1.5) * iqr)
    joined = _join_groups(counted, fenced, groups)
    outside = (F.col("_v") < F.col("_low")) | (F.col("_v") > F.col("_high"))
    return (joined.groupBy(*groups)
            .agg(F.first("_n").cast("long").alias("n"), F.first("q1").alias("q1"),
                 F.first("median").alias("median"), F.first("q3").alias("q3"),
                 F.min(F.when(F.col("_v") >= F.col("_low"), F.col("_v"))).alias("whisker_low"),
                 F.max(F.when(F.col("_v") <= F.col("_high"), F.col("_v"))).alias("whisker_high"),
                 F.coalesce(F.sum(F.when(outside, F.col("_cnt"))), F.lit(0)).cast("long").alias("n_outliers")))


def approx_quartiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate q1, median and q3 per group.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across partitions, so memory does not grow with the group.  Each
    returned quantile is an actual value whose rank is within n / accuracy of
    the exact rank.
    """
    qs = F.percentile_approx(F.col(value_col), [0.25, 0.5, 0.75], accuracy)
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select(*group_cols, "n",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))
