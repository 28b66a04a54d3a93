"""Choosing bounded training samples for text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, group: Column, limit: int, id_column: str = "doc_id") -> DataFrame:
    """About ``limit`` rows of each group, chosen by a hash of the id.

    Groups with fewer rows are taken whole.  The choice depends only on the
    ids and the group sizes, so it is the same in every run.
    """
    grouped = rows.withColumn("_group", group)
    sizes = grouped.groupBy("_group").agg(F.count("*").alias("_size"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(1_000_000)) / 1_000_000
    return (grouped.join(sizes, "_group").where(drawn * F.col("_size") < limit)
            .drop("_group", "_size"))


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def texts_of(docs: DataFrame, chosen: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents of a bounded sample of ids, with the sample's columns."""
    return docs.join(F.broadcast(chosen), id_column)
