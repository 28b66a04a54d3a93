"""Readers for the stored docket tables.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine docket tables that make up the profiled catalog, in catalog order.
CATALOG_TABLES = (
    "case_records",
    "sentence_records",
    "offense_records",
    "financial_records",
    "bail_actions",
    "attorney_records",
    "lower_court_confinements",
    "diversion_records",
    "payment_plans",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(folder, name))


def read_catalog(spark: SparkSession, folder: str,
                 names: tuple[str, ...] = CATALOG_TABLES) -> dict[str, DataFrame]:
    """Read the catalog tables as a name-to-DataFrame mapping (schemas only)."""
    return {name: read_table(spark, folder, name) for name in names}


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table, or a folder of arriving files, as a stream.

    The stream source lists files under ``<table>.parquet``; new files dropped
    there later are picked up as new micro-batches.  The schema is taken from
    the files present now, so the stream needs no inference at run time.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob keeps the path valid whether the table is one file or a folder.
    base = table_path(folder, name)
    glob = base[: -len(".parquet")] + ".[p]arquet"
    return reader.parquet(glob)
