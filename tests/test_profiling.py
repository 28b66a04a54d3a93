"""Catalog profiling against DuckDB statements over the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, normalized
from docketlens.plans import profiling as pr
from docketlens.plans.reference_sql import query_sql

JOBS = {
    "catalog_columns": pr.catalog_columns_at,
    "column_overlap": pr.column_overlap_at,
    "key_coverage": pr.key_coverage_at,
    "table_stats": pr.table_stats_at,
    "column_stats": pr.column_stats_at,
    "column_actions": pr.column_actions_at,
    "unprofiled_tables": pr.unprofiled_tables_at,
    "action_counts": pr.action_counts_at,
    "shared_keys": pr.shared_keys_at,
    "docket_grain": pr.docket_grain_at,
    "sample_linked_dockets": pr.sample_linked_dockets_at,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(JOBS[name](spark, folder), folder, query_sql(name))


def test_profile_writes_csv_and_returns_actions(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "profile")
    got = pr.profile_catalog_at(spark, sf001, out)
    assert normalized(got.collect()) == normalized(pr.column_actions_at(spark, sf001).collect())
    for name in ("table_stats", "column_stats", "column_actions"):
        assert any(f.endswith(".csv") for f in os.listdir(os.path.join(out, name)))


def test_empty_table_and_all_null_column(spark):
    schema = "docket_number string, otn string, amount double"
    empty = spark.createDataFrame([], schema)
    nulls = spark.createDataFrame([("CP-1", None, 1.0), ("CP-1", None, 1.0), ("CP-2", None, None)], schema)
    stats = {(r.table_name, r.column_name): r
             for r in pr.column_stats({"empty": empty, "nulls": nulls}).collect()}
    e = stats[("empty", "otn")]
    assert (e.n_with_data, e.n_distinct, e.pct_with_data) == (0, 0, None)
    n = stats[("nulls", "otn")]
    assert (n.n_with_data, n.n_distinct, n.pct_with_data) == (0, 0, 0.0)
    a = stats[("nulls", "amount")]
    assert (a.n_with_data, a.n_distinct) == (2, 1)
    actions = {r.column_name: r for r in pr.column_actions(
        pr.column_stats({"nulls": nulls}), pr.table_stats({"nulls": nulls})).collect()
        if r.table_name == "nulls"}
    assert actions["otn"].action == "drop: many nulls"
    assert actions["otn"].est_rows_same_value is None
    assert actions["amount"].action == "drop: only one value"


def test_docket_trace_renders_values(spark, sf001):
    rows = pr.docket_trace_at(spark, sf001).collect()
    assert rows, "the default docket has rows"
    tables = {r.table_name for r in rows}
    assert "lower_court_confinements" in tables or len(tables) >= 2
    for r in rows:
        if r.field.endswith("_date") and r.value is not None and r.field != "sentence_date":
            assert len(r.value) == 10


def test_docket_trace_of_many_amounts_is_compiled(spark):
    names = [f"amount_{i}" for i in range(12)]
    fees = spark.range(1).select(F.lit("D1").alias("docket_number"), *[
        (F.col("id") + F.lit(10.0 ** (i - 4))).alias(n) for i, n in enumerate(names)], F.lit("1E7").alias("code"))
    option = "spark.sql.codegen.fallback"
    before = spark.conf.get(option)
    spark.conf.set(option, "false")
    try:
        got = {r.field: r.value for r in pr.docket_trace({"fees": fees}, "D1").collect()}
    finally:
        spark.conf.set(option, before)
    texts = ["0.0001", "0.001", "0.01", "0.1", "1.0", "10.0", "100.0", "1000.0", "10000.0", "100000.0",
             "1000000.0", "10000000.0"]
    assert got == {"docket_number": "D1", **dict(zip(names, texts)), "code": "1E7"}


def test_docket_trace_without_a_matching_table_is_empty(spark):
    got = pr.docket_trace({"cases": spark.createDataFrame([("D1",)], "docket_number string")}, "D1", "^none$")
    assert got.columns == ["table_name", "field", "value"]
    assert got.collect() == []


def test_column_stats_count_both_zeros_as_one_value(spark):
    rows = spark.createDataFrame([(0.0, 0.0), (-0.0, -0.0), (1.5, None)], "a double, b float")
    got = {r.column_name: (r.n_with_data, r.n_distinct) for r in pr.column_stats({"t": rows}).collect()}
    assert got == {"a": (3, 2), "b": (2, 1)}


def test_column_stats_keep_filter_keeps_full_table_positions(spark):
    full = spark.createDataFrame(
        [(1, "D1", "x", None), (1, "D1", "y", None), (2, None, "x", None), (None, "D2", None, None)],
        "a int, docket_number string, b string, nothing string")
    empty = spark.createDataFrame([], "docket_number string, c int")
    no_kept = spark.createDataFrame([(1,)], "a int")
    catalog = {"full": full, "empty": empty, "no_kept": no_kept}
    got = {(r.table_name, r.column_name): (r.column_order, r.n_with_data, r.n_distinct, r.pct_with_data)
           for r in pr.column_stats(catalog, keep=lambda name: name != "a").collect()}
    assert got == {
        ("full", "docket_number"): (2, 3, 2, 0.75),
        ("full", "b"): (3, 3, 2, 0.75),
        ("full", "nothing"): (4, 0, 0, 0.0),
        ("empty", "docket_number"): (1, 0, 0, None),
        ("empty", "c"): (2, 0, 0, None),
    }


def test_release_leaves_out_personal_and_unhelpful_columns(spark, scratch_dir):
    # Made-up names and dates.
    people = spark.createDataFrame(
        [(f"D{i}", "Doe", "1980-01-01", "x", i % 3) for i in range(6)] * 2,
        "docket_number string, defendant_name string, defendant_dob string, constant string, `a b` int")
    catalog = {"people": people, "flags": spark.createDataFrame([("y",)] * 3, "flag string")}
    actions = pr.column_actions(pr.column_stats(catalog), pr.table_stats(
        {"t": spark.createDataFrame([], "docket_number string, otn string")}))
    found = sorted(map(tuple, pr.release_catalog(catalog, actions, scratch_dir).collect()))
    assert found == [("flags", 3, "", "flag"),
                     ("people", 12, "docket_number, a b", "defendant_name, defendant_dob, constant")]
    released = spark.read.parquet(f"{scratch_dir}/people.parquet")
    assert released.columns == ["docket_number", "a b"]
    assert sorted(map(tuple, released.collect())) == sorted((f"D{i}", i % 3) for i in range(6) for _ in "ab")
