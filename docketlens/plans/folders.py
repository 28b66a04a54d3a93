"""Analysis tables built straight from folders of delimited text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identity import defendant_id
from ..functions.text import snake_case_py
from ..session import fresh_dir, stored
from ..sources.folders import BAD_RECORD, cleaned, number_lines, read_csv_folder, read_extract_folder
from .statutes import MANUAL_COLUMNS

SENTENCE_FIELDS = ("DocketNumber", "OTN", "OriginatingOffenseSequenceNumber", "OffenseSequenceNumber", "SentenceType",
                   "SentenceDate", "SentencePeriod", "MinYears", "MinMonths", "MinDays", "MaxYears", "MaxMonths",
                   "MaxDays", "SentencingJudge", "CreditForTimeServed", "CaseDisposition", "DisposingJudge")
CASE_FIELDS = ("County", "DefendantGender", "DefendantRace", "DefendantZipCode")
CONDITIONS = "SentenceConditions"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _value(name: str) -> Column:
    """A line's value under a header name; null where its file lacks the column."""
    return F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int"))


def _case_values() -> Column:
    born = _value("DefendantDOB")
    month = F.when(born.rlike(ISO_DATE), F.trunc(F.try_to_date(born, "yyyy-MM-dd"), "month"))
    return F.struct(*[_value(name).alias(snake_case_py(name)) for name in CASE_FIELDS], month.alias("defendant_dob"),
                    defendant_id(_value("DefendantName"), born).alias("defendant_id"))


def extract_folder_sentences(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """De-duplicated sentences with their de-identified cases, from a folder of raw extracts.

    Each line is parsed once and written once, split by kind: sentences without their
    conditions, cases with a pseudonym and birth month in place of name and birth date.
    Only rejected lines are kept as they were, with their file and line number, in
    ``<out_dir>/rejected``.  The joined table is ``<out_dir>/sentences``.
    """
    lines = read_extract_folder(spark, folder).where(~F.col("kind").contains("Alias"))
    is_case, is_sentence = F.col("kind").contains("CaseData"), F.col("kind").contains("SentenceData")
    # Sentences stay apart if any other field differs, also one that isn't selected.
    others = F.filter(F.arrays_zip("header", "fields"), lambda pair: pair["header"] != CONDITIONS)
    known = F.array_sort(F.filter(others, lambda pair: pair["fields"].isNotNull()))
    parsed = lines.select(
        "file_name", "block", "place", "good",
        F.when(is_case, "cases").when(is_sentence, "sentences").otherwise("others").alias("kind"),
        F.when(~F.col("good"), F.col("line")).alias("line"),
        F.when(F.col("good") & is_case, _case_values()).alias("case"),
        F.when(F.col("good") & is_sentence, F.struct(
            *[_value(name).alias(snake_case_py(name)) for name in SENTENCE_FIELDS])).alias("sentence"),
        F.when(F.col("good") & is_sentence, F.sha2(F.to_json(known), 256)).alias("content"),
        F.when(F.col("good") & is_case, _value("DocketNumber")).alias("case_docket"))
    base = out_dir.rstrip("/")
    parsed.write.partitionBy("kind").parquet(f"{base}/lines")
    numbered = number_lines(spark.read.schema(parsed.schema).parquet(f"{base}/lines")).where("line_no > 1")
    numbered.where("not good").select("file_name", "line_no", "line").write.parquet(f"{base}/rejected")
    sentences = (numbered.where("kind = 'sentences' and good").groupBy("content")
                 .agg(F.first("sentence").alias("sentence")).select("sentence.*"))
    cases = numbered.where("kind = 'cases' and good").select("case_docket", "case.*")
    joined = sentences.join(cases, F.col("docket_number") == F.col("case_docket")).drop("case_docket")
    names = [snake_case_py(name) for name in SENTENCE_FIELDS + CASE_FIELDS] + ["defendant_dob", "defendant_id"]
    joined.select(names).write.parquet(f"{base}/sentences")
    return spark.read.parquet(f"{base}/sentences")


def csv_folder_as_text(spark: SparkSession, folder: str, columns: tuple[str, ...] = MANUAL_COLUMNS,
                       rejected_dir: str | None = None) -> DataFrame:
    """A folder of CSV files as one table of clean text, one row per good record.

    Malformed records go to ``rejected_dir`` with the name of their file.
    """
    records = stored(read_csv_folder(spark, folder), "csv-records")
    bad = F.col(BAD_RECORD)
    records.where(bad.isNotNull()).select(F.col("_file_name").alias("file_name"), bad.alias("record")).write.parquet(
        rejected_dir or fresh_dir(spark, "rejected-records"))
    return records.where(bad.isNull()).select(*cleaned(records, list(columns)))
