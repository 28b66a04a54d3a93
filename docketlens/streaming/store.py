"""Versioned snapshot tables updated from streaming micro-batches.

Plain Parquet has no in-place update, so an upserted table is kept as a
series of complete snapshots, one folder per micro-batch: ``v=<batch_id>``.
Batch n reads the newest committed snapshot older than n, replaces the rows
whose keys the batch updated, and writes snapshot n.  Spark commits the
folder atomically (``_SUCCESS``), and a replayed batch (after a failure
between the write and the streaming checkpoint's commit) rewrites the same
snapshot from the same inputs, so results are exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.literal import literal_frame
from ..sources.fs import child_dirs, has_success_marker

PREFIX = "v="


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    versions = []
    for name in child_dirs(spark, root):
        if name.startswith(PREFIX) and has_success_marker(spark, f"{root.rstrip('/')}/{name}"):
            versions.append(int(name[len(PREFIX):]))
    return sorted(versions)


def read_version(spark: SparkSession, root: str, version: int, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{PREFIX}{version}")


def latest(spark: SparkSession, root: str, schema: T.StructType,
           before: int | None = None) -> DataFrame | None:
    """Newest committed snapshot (older than ``before`` when given)."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    return read_version(spark, root, versions[-1], schema) if versions else None


def upsert_snapshot(updates: DataFrame, root: str, batch_id: int, keys: Sequence[str]) -> None:
    """Write snapshot ``batch_id``: the previous one with these rows replaced.

    Keys compare null-safely, so a null key is a key of its own.
    """
    spark = updates.sparkSession
    prev = latest(spark, root, updates.schema, before=batch_id)
    if prev is None:
        merged = updates
    else:
        cond = reduce(lambda a, b: a & b, [prev[k].eqNullSafe(updates[k]) for k in keys])
        merged = prev.join(updates, cond, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{PREFIX}{batch_id}")


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current table: newest committed snapshot, or empty."""
    df = latest(spark, root, schema)
    return df if df is not None else literal_frame(spark, [], schema)
