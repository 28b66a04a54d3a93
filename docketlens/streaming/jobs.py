"""Structured Streaming jobs that keep stored tables current as rows arrive.

Every job reads its input with ``readStream`` (any order, any split into
micro-batches), keeps its progress in a checkpoint folder, and writes only
through exactly-once paths: the file sink, or ``foreachBatch`` writes keyed
by the batch id.  A job stopped at any point and restarted with the same
checkpoint folder ends with the same stored result as one uninterrupted run.

* running counts and totals are streaming aggregations in ``update`` mode;
  Spark's state store holds the running values and each batch upserts the
  changed keys into a versioned snapshot table (``streaming.store``);
* de-duplication is a streaming ``dropDuplicates`` appending to a file sink;
* the county lookup is a stream-static join against the case table;
* extract conversion keeps the headers seen so far and splits each data line in
  the batch where both it and its file's header are known; only lines that come
  before their header are kept as text.

No job drops late rows: none uses a watermark.  Large state belongs in the
RocksDB state store provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.identity import defendant_id
from ..functions.money import OWED_CATEGORIES, cents
from ..operators.literal import literal_frame
from ..session import fresh_dir
from ..sources.extracts import split_fields, unique_names, unquote
from ..sources.fs import child_dirs
from ..sources.tables import read_table, stream_table
from .store import read_latest, upsert_snapshot

JUDGE_COUNT_SCHEMA = T.StructType([T.StructField("sentencing_judge", T.StringType()),
                                   T.StructField("sentence_type", T.StringType()),
                                   T.StructField("n", T.LongType())])
MONEY_SCHEMA = T.StructType([T.StructField("docket_number", T.StringType()),
                             T.StructField("total_money_owed", T.DoubleType()),
                             T.StructField("current_balance", T.DoubleType())])
COUNTY_DAY_SCHEMA = T.StructType([T.StructField("county", T.StringType()),
                                  T.StructField("sentence_day", T.DateType()),
                                  T.StructField("n", T.LongType())])


def _run(writer, checkpoint: str, available_now: bool = True):
    """Start a stream; with ``available_now`` process what is there and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _upserting(root: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: stage the batch's updated rows, then upsert them."""
    def apply(updates: DataFrame, batch_id: int) -> None:
        staged = f"{root.rstrip('/')}/_updates/b={batch_id}"
        updates.write.mode("overwrite").parquet(staged)
        upsert_snapshot(updates.sparkSession.read.schema(updates.schema).parquet(staged),
                        f"{root.rstrip('/')}/table", batch_id, keys)
    return apply


def _update_stream(aggregated: DataFrame, root: str, keys: list[str], checkpoint: str,
                   available_now: bool):
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_upserting(root, keys))
    return _run(writer, checkpoint, available_now)


def stored_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return read_latest(spark, f"{root.rstrip('/')}/table", schema)


# ------------------------------------------------------------ running counts


def stream_judge_counts(sentences: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True) -> DataFrame:
    """Running sentence counts per judge and sentence type, upserted per batch."""
    counts = (sentences.groupBy("sentencing_judge", "sentence_type")
              .agg(F.count(F.lit(1)).alias("n")))
    _update_stream(counts, root, ["sentencing_judge", "sentence_type"], checkpoint, available_now)
    return stored_table(sentences.sparkSession, root, JUDGE_COUNT_SCHEMA)


def stream_money_owed(financial: DataFrame, root: str, checkpoint: str,
                      available_now: bool = True) -> DataFrame:
    """Per-docket restitution and fine totals, upserted per batch, exact sums."""
    owed = financial.where(F.col("assessment_category").isin(*OWED_CATEGORIES))
    totals = (owed.groupBy("docket_number")
              .agg(F.sum(cents("assessed_amount") + cents("adjusted_amount")).alias("_owed"),
                   F.sum(cents("balance")).alias("_bal"))
              .select("docket_number", F.col("_owed").cast("double").alias("total_money_owed"),
                      F.col("_bal").cast("double").alias("current_balance")))
    _update_stream(totals, root, ["docket_number"], checkpoint, available_now)
    return stored_table(financial.sparkSession, root, MONEY_SCHEMA)


def stream_county_sentence_days(sentences: DataFrame, cases: DataFrame, root: str,
                                checkpoint: str, available_now: bool = True) -> DataFrame:
    """Sentence rows per county (from the case table) and sentence day."""
    counties = cases.select("docket_number", "county").distinct()
    enriched = sentences.select("docket_number", "sentence_date").join(counties, "docket_number", "left")
    counts = (enriched.groupBy("county", F.to_date("sentence_date").alias("sentence_day"))
              .agg(F.count(F.lit(1)).alias("n")))
    _update_stream(counts, root, ["county", "sentence_day"], checkpoint, available_now)
    return stored_table(sentences.sparkSession, root, COUNTY_DAY_SCHEMA)


# ------------------------------------------------------------- de-duplication


def stream_sentence_dedupe(sentences: DataFrame, root: str, checkpoint: str,
                           available_now: bool = True) -> DataFrame:
    """Append each sentence row not stored before; conditions text dropped."""
    rows = sentences.drop("sentence_conditions").dropDuplicates()
    path = f"{root.rstrip('/')}/table"
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path)
    _run(writer, checkpoint, available_now)
    return sentences.sparkSession.read.schema(rows.schema).parquet(path)


# ---------------------------------------------------------------- extracts


LINE_SCHEMA = "file_name string, line_no bigint, line string, batch_id int"
HEADER_SCHEMA = "file_name string, header array<string>, batch_id int"


def _column_order(heads: DataFrame) -> list[str]:
    """The distinct column names of all headers, in order of appearance."""
    places = heads.select("file_name", F.posexplode("header").alias("place", "name"))
    seen = places.groupBy("name").agg(F.min(F.struct("file_name", "place")).alias("seen"))
    return [r["name"] for r in seen.orderBy("seen").collect()]


def _resolve_extract_batch(root: str) -> Callable[[DataFrame, int], None]:
    """Store a batch's lines by what is known of their file.

    Headers are kept apart, so that lines with a known header are split at once and
    leave no raw text behind.  Only lines that came before their header wait as text,
    until the batch that brings it.  Each folder belongs to one batch, which
    overwrites it when it is run again after a stop.
    """
    base = root.rstrip("/")

    def write(rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{base}/{table}/batch_id={batch_id}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select("file_name", F.col("line_no").cast("long").alias("line_no"), "line").persist()
        first = lines.where("line_no = 1").groupBy("file_name").agg(F.min("line").alias("line"))
        write(first.select("file_name", unique_names(F.split("line", r"\|", -1)).alias("header")), "headers", batch_id)
        heads = (spark.read.schema(HEADER_SCHEMA).parquet(f"{base}/headers").where(F.col("batch_id") <= batch_id)
                 .groupBy("file_name").agg(F.min(F.struct("batch_id", "header")).alias("first"))
                 .select("file_name", "first.header", F.col("first.batch_id").alias("since")))
        data = lines.where("line_no > 1")
        write(data.join(heads, "file_name", "left_anti"), "waiting", batch_id)
        waiting = (spark.read.schema(LINE_SCHEMA).parquet(f"{base}/waiting")
                   .where(F.col("batch_id") < batch_id).drop("batch_id"))
        ready = data.join(heads, "file_name").unionByName(
            waiting.join(heads.where(F.col("since") == batch_id), "file_name"))
        raw = split_fields(F.col("line"))
        ready = ready.select("file_name", "line_no", "line", "header", F.transform(raw, unquote).alias("fields"),
                             (F.size(raw) == F.size("header")).alias("good"))
        write(ready.where(~F.col("good")).select("file_name", "line_no", "line"), "quarantine", batch_id)
        row = F.map_from_arrays("header", "fields")
        good = ready.where(F.col("good")).select("file_name", "line_no", row.alias("row"))
        cols = [F.col("row")[n].alias(n) if n != "DefendantDOB"
                else F.trunc(F.try_to_date(F.col("row")[n], "yyyy-MM-dd"), "month").alias(n)
                for n in _column_order(heads) if n != "DefendantName"]
        ident = defendant_id(F.col("row")["DefendantName"], F.col("row")["DefendantDOB"])
        write(good.select("file_name", "line_no", *cols, ident.alias("DefendantID")), "cases", batch_id)
        lines.unpersist()
    return apply


def stream_extract_cases(lines: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True) -> DataFrame:
    """Store de-identified case rows from arriving extract lines; quarantine bad lines.

    Returns, per case extract file: good lines, rejected lines and distinct
    defendants among the stored rows.
    """
    case_lines = lines.where(F.col("file_name").contains("CaseData"))
    writer = case_lines.writeStream.foreachBatch(_resolve_extract_batch(root))
    _run(writer, checkpoint, available_now)
    return extract_case_summary(lines.sparkSession, root)


def extract_case_summary(spark: SparkSession, root: str) -> DataFrame:
    base = root.rstrip("/")
    schema = "file_name string, n_good bigint, n_rejected bigint, n_defendants bigint"
    if not child_dirs(spark, f"{base}/headers"):
        return literal_frame(spark, [], schema)
    files = spark.read.schema(HEADER_SCHEMA).parquet(f"{base}/headers").select("file_name").distinct()
    good = (spark.read.parquet(f"{base}/cases")
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_good"),
                                      F.countDistinct("DefendantID").alias("n_defendants"))) \
        if child_dirs(spark, f"{base}/cases") else literal_frame(spark,
            [], "file_name string, n_good bigint, n_defendants bigint")
    bad = (spark.read.parquet(f"{base}/quarantine")
           .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rejected"))) \
        if child_dirs(spark, f"{base}/quarantine") else literal_frame(spark,
            [], "file_name string, n_rejected bigint")
    return (files.join(good, "file_name", "left").join(bad, "file_name", "left")
            .select("file_name", F.coalesce("n_good", F.lit(0)).cast("long").alias("n_good"),
                    F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
                    F.coalesce("n_defendants", F.lit(0)).cast("long").alias("n_defendants")))


# ------------------------------------------------------------------ jobs
# Each job streams a stored table folder to completion and returns the result.


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = fresh_dir(spark, label)
    return root, f"{root}/_checkpoint"


def stream_judge_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    root, ck = _dirs(spark, "stream_judge_counts")
    return stream_judge_counts(stream_table(spark, folder, "sentence_records"), root, ck)


def stream_money_owed_at(spark: SparkSession, folder: str) -> DataFrame:
    root, ck = _dirs(spark, "stream_money_owed")
    return stream_money_owed(stream_table(spark, folder, "financial_records"), root, ck)


def stream_county_sentence_days_at(spark: SparkSession, folder: str) -> DataFrame:
    root, ck = _dirs(spark, "stream_county_sentence_days")
    return stream_county_sentence_days(stream_table(spark, folder, "sentence_records"),
                                       read_table(spark, folder, "case_records"), root, ck)


def stream_sentence_dedupe_at(spark: SparkSession, folder: str) -> DataFrame:
    root, ck = _dirs(spark, "stream_sentence_dedupe")
    return stream_sentence_dedupe(stream_table(spark, folder, "sentence_records"), root, ck)


def stream_extract_cases_at(spark: SparkSession, folder: str) -> DataFrame:
    root, ck = _dirs(spark, "stream_extract_cases")
    return stream_extract_cases(stream_table(spark, folder, "extract_lines"), root, ck)
