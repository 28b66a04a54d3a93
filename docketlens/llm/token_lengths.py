"""Exact token totals for every context limit from one length histogram.

Documents are counted by encoded length.  Sums from each length upwards then
answer, for any limit, how many documents are longer, how many tokens there are
in all and how many remain when every document is cut at the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

BAND = 1024


def length_histogram(lengths: DataFrame, column: str = "n_tokens") -> DataFrame:
    """One row per distinct length: n_tokens, documents, tokens, longer_documents,
    longer_tokens, truncated_tokens, share_within.

    ``longer_*`` count documents above this length, ``truncated_tokens`` is the
    corpus total with every document cut to this length, and ``share_within``
    is the share of documents up to it, which gives quantiles.  Rows with a null
    length are ignored.  Sums run inside bands of 1,024 lengths and are shifted
    by the totals of higher bands, so no task holds all lengths.  The counts per
    length are stored first, so texts are encoded once.
    """
    counted = stored(lengths.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("n_tokens"))
               .agg(F.count("*").alias("documents"))
               .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
               .withColumn("band", F.floor(F.col("n_tokens") / BAND)), "length-counts")
    bands = counted.groupBy("band").agg(F.sum("documents").alias("band_documents"),
                                        F.sum("tokens").alias("band_tokens"))
    higher = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()

    def above(name: str) -> Column:
        return F.coalesce(F.sum(name).over(higher), F.lit(0))

    bands = bands.select("band", above("band_documents").alias("higher_documents"),
                         above("band_tokens").alias("higher_tokens"),
                         F.sum("band_documents").over(everything).alias("all_documents"),
                         F.sum("band_tokens").over(everything).alias("all_tokens"))
    longer = (Window.partitionBy("band").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = counted.join(bands, "band").select(
        "n_tokens", "documents", "tokens",
        (F.col("higher_documents") + F.coalesce(F.sum("documents").over(longer), F.lit(0))
         ).alias("longer_documents"),
        (F.col("higher_tokens") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))).alias("longer_tokens"),
        "all_documents", "all_tokens")
    return summed.select(
        "n_tokens", "documents", "tokens", "longer_documents", "longer_tokens",
        (F.col("all_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")
         ).alias("truncated_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("share_within"))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: documents, tokens and tokens left when documents are cut at any limit."""
    return histogram.select(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("documents")), F.lit(0)
                   ).alias("truncated_tokens"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """One row: the smallest length that at least this share of documents fits in."""
    return histogram.where(F.col("share_within") >= share).agg(F.min("n_tokens").alias("n_tokens"))
