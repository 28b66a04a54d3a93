"""Clean and encode a document corpus in stages, each stored before the next reads it."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from docketlens.llm.bpe import encode_texts
from docketlens.llm.decontaminate import drop_contaminated
from docketlens.llm.exact_dedup import drop_exact_duplicates
from docketlens.llm.near_dedup import drop_near_duplicates
from docketlens.llm.queries import learned_toxicity
from docketlens.llm.toxicity import drop_toxic
from docketlens.session import stored
from docketlens.sources.tables import read_table


# Whole texts are long rows, so fewer than Spark's default of 10,000 go to a Python worker at a time.
BATCH_ROWS = 1000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Bound what a stage's tasks hold in memory between Spark and Python.

    Spark reads this setting when the stage's result is written, so the session keeps it.
    """
    @wraps(stage)
    def prepared(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, folder)

    return prepared


@in_small_batches
def toxicity_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored as toxic go."""
    return drop_toxic(docs, learned_toxicity(spark, docs, folder))


def exact_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return drop_exact_duplicates(docs)


@in_small_batches
def near_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return drop_near_duplicates(docs)


@in_small_batches
def benchmark_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


@in_small_batches
def encoding_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of every document that is left, and the text that they decode to."""
    return encode_texts(docs, decode=True)


STAGES = [
    ("toxicity", toxicity_stage),
    ("exact_dedup", exact_stage),
    ("near_dedup", near_stage),
    ("decontamination", benchmark_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
