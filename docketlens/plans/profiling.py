"""Catalog profiling: columns, keys, counts, fill rates and suggested actions.

The driver only reads schemas.  Statistics are Spark aggregates: every table
is scanned once for its column statistics, by unpivoting each row into
(column, value) pairs and counting distinct pairs with map-side combining,
instead of one scan (or one ``count(distinct)``) per column.  The per-table
aggregates are unioned into a single job.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.render import sql_type_name
from ..operators.literal import literal_frame, quote_name
from ..operators.reshape import to_field_values
from ..session import fresh_dir
from ..sources.tables import read_catalog, read_table
from .cleaning import read_csv, write_csv

DOCKET_PATTERN = r"docket(?!_entry)"
DOCKET_ALIASES = r"(linked_|originating_|primary_|related_)docket.*"

COLUMN_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("ordinal_position", T.IntegerType()), T.StructField("data_type", T.StringType())])
TABLE_STATS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_docket", T.LongType()), T.StructField("n_otn", T.LongType())])
COLUMN_STATS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("column_order", T.IntegerType()), T.StructField("data_type", T.StringType()),
    T.StructField("n_with_data", T.LongType()), T.StructField("n_distinct", T.LongType()),
    T.StructField("pct_with_data", T.DoubleType())])
ACTION_SCHEMA = T.StructType(COLUMN_STATS_SCHEMA.fields + [
    T.StructField("n_rows", T.LongType()), T.StructField("est_rows_same_value", T.DoubleType()),
    T.StructField("likely_pii", T.BooleanType()), T.StructField("action", T.StringType())])

Catalog = Mapping[str, DataFrame]


def _spark(catalog: Catalog) -> SparkSession:
    return next(iter(catalog.values())).sparkSession


def catalog_columns(catalog: Catalog, keep: Callable[[str], bool] | None = None) -> DataFrame:
    """Every column of every table with its 1-based position and type name.

    ``keep``, given a column name, says whether to list it; positions stay
    those of the full table.
    """
    rows = [(name, f.name, i + 1, sql_type_name(f.dataType))
            for name, df in catalog.items() for i, f in enumerate(df.schema.fields)
            if keep is None or keep(f.name)]
    return literal_frame(_spark(catalog), rows, COLUMN_SCHEMA)


def column_overlap(columns: DataFrame) -> DataFrame:
    """Tables and type names per column name."""
    return (columns.groupBy(F.col("column_name").alias("col_name"))
            .agg(F.countDistinct("table_name").alias("n_table"),
                 F.countDistinct("data_type").alias("n_class"),
                 F.array_join(F.array_sort(F.collect_set("data_type")), ", ").alias("classes"))
            .orderBy(F.col("n_table").desc(), F.col("col_name")))


def key_coverage(columns: DataFrame) -> DataFrame:
    """Whether each table has a docket column and an ``otn`` column."""
    flags = (columns.groupBy("table_name")
             .agg(F.max(F.col("column_name").rlike(DOCKET_PATTERN).cast("int")).alias("docket_number"),
                  F.max((F.col("column_name") == "otn").cast("int")).alias("otn")))
    return (flags.withColumn("total", F.col("docket_number") + F.col("otn"))
            .orderBy(F.col("total").desc(), "table_name"))


def _keyed_tables(catalog: Catalog) -> list[str]:
    keyed = []
    for name, df in catalog.items():
        cols = df.columns
        has_docket = any(re.search(DOCKET_PATTERN, c) for c in cols)
        if has_docket and "otn" in cols and "docket_number" in cols:
            keyed.append(name)
    return keyed


def table_stats(catalog: Catalog) -> DataFrame:
    """Rows, distinct dockets and distinct OTNs of each table with both keys."""
    parts = [catalog[name].agg(F.lit(name).alias("table_name"),
                               F.count(F.lit(1)).alias("n_rows"),
                               F.countDistinct("docket_number").alias("n_docket"),
                               F.countDistinct("otn").alias("n_otn"))
             for name in _keyed_tables(catalog)]
    if not parts:
        return literal_frame(_spark(catalog), [], TABLE_STATS_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_stats(catalog: Catalog, keep: Callable[[str], bool] | None = None) -> DataFrame:
    """Fill count, exact distinct count and fill rate of every column.

    Values are compared as their string cast, which keeps every distinct
    value distinct; 0.0 and -0.0 are one value.  A column with no values still appears, with
    zero counts, and an empty table has a null fill rate.  ``keep`` limits
    the work to the columns whose names it accepts; tables with none of them
    are left out.
    """
    pairs, counts, names = None, None, []
    for name, df in catalog.items():
        # Cells are keyed by table index and 1-based column position, which
        # hash and shuffle cheaper than name strings; names are joined back
        # onto the small per-column result.
        kept = [(i + 1, f.name) for i, f in enumerate(df.schema.fields) if keep is None or keep(f.name)]
        if not kept:
            continue
        t = len(names)
        names.append((t, name))
        # Adding zero turns -0.0 into 0.0.
        zero = {"double": " + 0D", "float": " + 0F"}
        types = dict(df.dtypes)
        items = ", ".join(f"{pos}, CAST({quote_name(col)}{zero.get(types[col], '')} AS STRING)"
                          for pos, col in kept)
        fv = (df.selectExpr(f"{t} AS _t", f"stack({len(kept)}, {items}) AS (_pos, value)")
              .where(F.col("value").isNotNull()))
        n = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("_table_rows"))
        pairs = fv if pairs is None else pairs.unionByName(fv)
        counts = n if counts is None else counts.unionByName(n)
    if pairs is None:
        return literal_frame(_spark(catalog), [], COLUMN_STATS_SCHEMA)
    per_value = pairs.groupBy("_t", "_pos", "value").agg(F.count(F.lit(1)).alias("_c"))
    per_column = (per_value.groupBy("_t", "_pos")
                  .agg(F.sum("_c").alias("n_with_data"), F.count(F.lit(1)).alias("n_distinct")))
    tables = literal_frame(_spark(catalog), names, "_t int, table_name string")
    cols = catalog_columns({n: d for n, d in catalog.items() if keep is None or any(map(keep, d.columns))},
                           keep)
    joined = (cols.join(tables, "table_name")
              .join(per_column.withColumnRenamed("_pos", "ordinal_position"),
                    ["_t", "ordinal_position"], "left")
              .join(counts, "table_name", "left"))
    n_with = F.coalesce(F.col("n_with_data"), F.lit(0)).cast("long")
    return joined.select(
        "table_name", "column_name", F.col("ordinal_position").alias("column_order"), "data_type",
        n_with.alias("n_with_data"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.try_divide(n_with.cast("double"), F.col("_table_rows").cast("double")).alias("pct_with_data"))


def column_actions(stats: DataFrame, tables: DataFrame) -> DataFrame:
    """Suggested handling and personal-data flag per column; first rule wins."""
    name = F.col("column_name")
    est = F.round(F.try_divide(F.col("n_with_data").cast("double"),
                               F.col("n_distinct").cast("double")), 2)
    with_rows = stats.join(tables.select("table_name", "n_rows"), "table_name", "left") \
        .withColumn("est_rows_same_value", est)
    action = (F.when(F.col("n_distinct") == 1, "drop: only one value")
              .when(F.col("pct_with_data") < 0.5, "drop: many nulls")
              .when(name.contains("date") | name.contains("dt") | (F.col("data_type") == "DATE"), "date")
              .when(name.contains("percentage") | (F.col("data_type") == "DOUBLE"), "numeric")
              .when(name.contains("otn") | name.rlike(DOCKET_PATTERN), "key")
              .when(F.col("est_rows_same_value") <= 2, "likely key")
              .when(name.contains("identifier"), "likely key")
              .when(F.col("n_distinct") == 2, "group: dichotomous")
              .when(F.col("n_distinct") <= 10, "group: <= 10")
              .when(F.col("n_distinct") <= 30, "group: <= 30")
              .otherwise("other"))
    return with_rows.select(
        "table_name", "column_name", "column_order", "data_type", "n_with_data", "n_distinct",
        "pct_with_data", "n_rows", "est_rows_same_value",
        (name.contains("dob") | name.contains("defendant_name")).alias("likely_pii"),
        action.alias("action"))


def unprofiled_tables(actions: DataFrame) -> DataFrame:
    """Tables without table statistics, with their sorted column names."""
    return (actions.where(F.col("n_rows").isNull()).groupBy("table_name")
            .agg(F.array_join(F.array_sort(F.collect_set("column_name")), ", ").alias("cols")))


def action_counts(actions: DataFrame) -> DataFrame:
    """Columns per table, action and personal-data flag."""
    return (actions.where(F.col("n_rows").isNotNull())
            .groupBy("table_name", "action", "likely_pii").agg(F.count(F.lit(1)).alias("n")))


def shared_keys(actions: DataFrame) -> DataFrame:
    """Key columns that recur once docket aliases are read as docket_number."""
    keys = actions.where(F.col("action").contains("key")) \
        .withColumn("column_name", F.regexp_replace("column_name", DOCKET_ALIASES, "docket_number"))
    recurring = keys.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return keys.join(recurring.select("column_name"), "column_name", "left_semi").select(*actions.columns)


def docket_grain(keys: DataFrame) -> DataFrame:
    """Per table: the docket column with most distinct values, ranked by that count."""
    dockets = keys.where(F.col("column_name") == "docket_number")
    best = dockets.groupBy("table_name").agg(F.max("n_distinct").alias("_best"))
    kept = dockets.join(best, "table_name").where(F.col("n_distinct") == F.col("_best"))
    facet = F.regexp_extract("table_name", r"^[a-z]+", 0)
    label = F.regexp_replace(F.regexp_replace("table_name", r"^[a-z]+_", ""), "_data", "")
    ranks = best.select("table_name", F.dense_rank().over(Window.orderBy("_best")).cast("int").alias("rank"))
    return kept.join(ranks, "table_name").select(
        "table_name", "column_order", facet.alias("facet"), label.alias("label"),
        "n_with_data", "n_distinct", "rank")


def docket_trace(catalog: Catalog, docket: str = "CP-51-CR-0000000-2015",
                 table_pattern: str = ".*") -> DataFrame:
    """Every row of one docket in every matching table, as (table, field, value).

    The docket filter is pushed into each table's scan.  Without a matching
    table the result is empty.
    """
    parts = []
    for name, df in catalog.items():
        if not re.search(table_pattern, name) or "docket_number" not in df.columns:
            continue
        rows = df.where(F.col("docket_number") == docket)
        parts.append(to_field_values(rows).select(F.lit(name).alias("table_name"), "field", "value"))
    if not parts:
        return next(iter(catalog.values())).select(
            *(F.lit(None).cast("string").alias(c) for c in ("table_name", "field", "value"))).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_linked_dockets(sentences: DataFrame, financial: DataFrame, plans: DataFrame,
                          n: int = 10) -> DataFrame:
    """The first n sentenced dockets whose OTN also has financial and plan rows."""
    fin = financial.select("otn").where(F.col("otn").isNotNull()).distinct()
    pay = plans.select("otn").where(F.col("otn").isNotNull()).distinct()
    candidates = (sentences.where(F.col("otn").isNotNull())
                  .join(fin, "otn", "left_semi").join(pay, "otn", "left_semi")
                  .select("docket_number").distinct())
    first = candidates.orderBy("docket_number").limit(n)
    return first.select(F.row_number().over(Window.orderBy("docket_number")).cast("int").alias("rank"),
                        "docket_number")


def profile_catalog(catalog: Catalog, out_dir: str) -> DataFrame:
    """Table stats, column stats and column actions, each written as CSV.

    Each statistic is computed once: the actions are derived from the stored
    statistics, and the stored actions are returned.
    """
    spark = _spark(catalog)
    base = out_dir.rstrip("/")
    write_csv(table_stats(catalog), f"{base}/table_stats")
    write_csv(column_stats(catalog), f"{base}/column_stats")
    tables = read_csv(spark, f"{base}/table_stats", TABLE_STATS_SCHEMA)
    stats = read_csv(spark, f"{base}/column_stats", COLUMN_STATS_SCHEMA)
    write_csv(column_actions(stats, tables), f"{base}/column_actions")
    return read_csv(spark, f"{base}/column_actions", ACTION_SCHEMA)


def release_catalog(catalog: Catalog, actions: DataFrame, out_dir: str) -> DataFrame:
    """Write each table without its personal and unhelpful columns; list what stayed and went.

    ``actions`` are the rows of ``column_actions``, one per column, which the
    driver reads to choose the columns.  A table without a column to keep isn't
    written.
    """
    spark = _spark(catalog)
    drop = F.coalesce(F.col("likely_pii") | F.col("action").startswith("drop"), F.lit(False))
    removed = {tuple(row) for row in actions.where(drop).select("table_name", "column_name").collect()}
    lists, counts = [], None
    for name, table in catalog.items():
        kept = [c for c in table.columns if (name, c) not in removed]
        gone = [c for c in table.columns if (name, c) in removed]
        if kept:
            table.select(*map(quote_name, kept)).write.parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
        lists.append((name, ", ".join(kept), ", ".join(gone)))
        n = table.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        counts = n if counts is None else counts.unionByName(n)
    listed = literal_frame(spark, lists, "table_name string, kept_columns string, removed_columns string")
    return counts.join(listed, "table_name").select("table_name", "n_rows", "kept_columns", "removed_columns")


# ------------------------------------------------------------------ jobs


def _actions(spark: SparkSession, folder: str, keep: Callable[[str], bool] | None = None) -> DataFrame:
    """Column actions of the stored catalog, computed once and stored.

    The result has one row per catalog column, so its size is set by the
    schemas, not by the data.  Jobs that read it more than once (self-joins,
    ranks) would otherwise repeat every table scan per reference; writing it
    once below the shared folder and reading it back cuts that lineage.
    """
    catalog = read_catalog(spark, folder)
    path = fresh_dir(spark, "column-actions")
    column_actions(column_stats(catalog, keep), table_stats(catalog)).write.parquet(path)
    return spark.read.schema(ACTION_SCHEMA).parquet(path)


def _is_docket_column(name: str) -> bool:
    """Whether a column reads as docket_number once docket aliases are unified."""
    return re.sub(DOCKET_ALIASES, "docket_number", name) == "docket_number"


def catalog_columns_at(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_columns(read_catalog(spark, folder))


def column_overlap_at(spark: SparkSession, folder: str) -> DataFrame:
    return column_overlap(catalog_columns_at(spark, folder))


def key_coverage_at(spark: SparkSession, folder: str) -> DataFrame:
    return key_coverage(catalog_columns_at(spark, folder))


def table_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    return table_stats(read_catalog(spark, folder))


def column_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    return column_stats(read_catalog(spark, folder))


def column_actions_at(spark: SparkSession, folder: str) -> DataFrame:
    return _actions(spark, folder)


def unprofiled_tables_at(spark: SparkSession, folder: str) -> DataFrame:
    return unprofiled_tables(_actions(spark, folder))


def action_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return action_counts(_actions(spark, folder))


def shared_keys_at(spark: SparkSession, folder: str) -> DataFrame:
    return shared_keys(_actions(spark, folder))


def docket_grain_at(spark: SparkSession, folder: str) -> DataFrame:
    # Only docket columns reach the result, and each column's statistics and
    # action depend on that column alone, so the others are not profiled.
    return docket_grain(shared_keys(_actions(spark, folder, _is_docket_column)))


def docket_trace_at(spark: SparkSession, folder: str, docket: str = "CP-51-CR-0000000-2015",
                    table_pattern: str = ".*") -> DataFrame:
    return docket_trace(read_catalog(spark, folder), docket, table_pattern)


def sample_linked_dockets_at(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return sample_linked_dockets(read_table(spark, folder, "sentence_records"),
                                 read_table(spark, folder, "financial_records"),
                                 read_table(spark, folder, "payment_plans"), n)


def release_catalog_at(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return release_catalog(read_catalog(spark, folder), _actions(spark, folder),
                           out_dir or fresh_dir(spark, "catalog-release"))


def profile_catalog_at(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return profile_catalog(read_catalog(spark, folder), out_dir or fresh_dir(spark, "profile"))
