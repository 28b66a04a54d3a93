"""Readers for folders of text files that each carry their own header.

Spark reads the files in pieces of bounded size.  A first, light pass takes only
each file's first line; the second one parses the lines with that header.  The
driver sees headers, never data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from ..operators.literal import quote_name
from .extracts import extract_kind, split_fields, unique_names, unquote

BAD_RECORD = "_bad_record"


def _text(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, block, place, line): ``place`` orders the lines of one block of a file."""
    return spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.regexp_replace("value", r"\r$", "").alias("line"))


def _first_lines(lines: DataFrame) -> DataFrame:
    first = lines.where("block = 0").groupBy("file_name").agg(F.min_by("line", "place").alias("first_line"))
    return first.withColumn("first_line", F.regexp_replace("first_line", "^\ufeff", ""))


def read_extract_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a folder's pipe-delimited files, split by its own file's header.

    Columns: file_name, kind, block, place, line, header, fields, good.  Header lines
    are among them, as the first of block 0; ``number_lines`` tells them apart.
    """
    lines = _text(spark, folder)
    heads = _first_lines(lines).select(
        "file_name", unique_names(F.split("first_line", r"\|", -1)).alias("header"))
    raw = split_fields(F.col("line"))
    return lines.join(heads, "file_name").select(
        "file_name", extract_kind(F.col("file_name")).alias("kind"), "block", "place", "line", "header",
        F.transform(raw, unquote).alias("fields"), (F.size(raw) == F.size("header")).alias("good"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 in each file, to stored lines with block and place.

    Only the number of lines per block is gathered, so no file is sorted.
    """
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("start"), F.count("*").alias("n"))
    earlier = blocks.select("file_name", F.col("block").alias("before"), F.col("n").alias("n_before"))
    offsets = blocks.join(earlier, "file_name").groupBy("file_name", "block", "start").agg(
        F.sum(F.when(F.col("before") < F.col("block"), F.col("n_before")).otherwise(0)).alias("offset"))
    return lines.join(offsets, ["file_name", "block"]).withColumn(
        "line_no", F.col("place") - F.col("start") + F.col("offset") + 1).drop("start", "offset")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder's CSV files as text, matched by column name.

    Besides all columns of all headers, in order of appearance, there are
    ``_file_name`` and ``_bad_record``: the text of a record that has more or fewer
    fields than its header, else null.  A column that a file lacks is null.  Values
    may hold line breaks, so each file is read by one task; files with the same
    header are read together.
    """
    quoted = r',("[^"]*+(?:""[^"]*+)*+"?|[^,]*+)'
    names = F.transform(F.regexp_extract_all(F.concat(F.lit(","), "first_line"), F.lit(quoted), F.lit(1)), unquote)
    groups = (_first_lines(_text(spark, folder)).groupBy(unique_names(names).alias("header"))
              .agg(F.array_sort(F.collect_list("file_name")).alias("names")).orderBy("names").collect())
    found: DataFrame | None = None
    for header, files in groups:
        schema = ", ".join(f"{quote_name(name or '_')} string" for name in [*header, BAD_RECORD])
        part = (spark.read.schema(schema).options(
            header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE", columnPruning=False,
            columnNameOfCorruptRecord=BAD_RECORD, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv([f"{folder.rstrip('/')}/{name}" for name in files]).withColumn("_file_name", F.col("_metadata.file_name")))
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    if found is None:
        raise ValueError(f"no CSV file with a header in {folder}")
    return found


def cleaned(rows: DataFrame, names: list[str]) -> list[Column]:
    """Text columns trimmed, with blank and NA values as null; a column that no file has is null."""
    return [(blank_to_null(F.col(quote_name(name))) if name in rows.columns else F.lit(None).cast("string"))
            .alias(name) for name in names]
