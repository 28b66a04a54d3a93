"""Rows of the docket tables that contradict each other or themselves.

Failing rows are set aside for review, each with the name of the check it fails.
A comparison with a missing value is no contradiction.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.durations import duration_whole_months
from ..functions.money import cents
from ..operators.literal import literal_frame
from ..session import fresh_dir
from ..sources.tables import read_table

DOCKET = "docket_number"
ORIGIN = "originating_docket_number"
OFFENSE = (DOCKET, "offense_sequence_number")
NO_BIRTH_DATE = date(1900, 1, 1)  # typed where the birth date is unknown

CHECKS = {
    "sentence_records": ("no_case", "no_offense", "before_filing", "min_above_max"),
    "case_records": ("arrest_after_filing", "placeholder_birth"),
    "lower_court_confinements": ("no_upper_case", "end_before_start"),
    "financial_records": ("wrong_balance",),
}


def _failing(rows: DataFrame, columns: list[str], **failed: Column) -> DataFrame:
    """One row per row and check that it fails: the given columns and ``check_name``."""
    names = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in failed.items()]))
    return rows.select(*columns, F.explode(names).alias("check_name"))


def failing_sentences(sentences: DataFrame, cases: DataFrame, offenses: DataFrame) -> DataFrame:
    """Sentences without a case or offense, before their docket's filing, or with a minimum above the maximum."""
    filed = cases.groupBy(F.col(DOCKET).alias("_docket")).agg(F.min("filed_date").alias("_filed"))
    known = offenses.select(*[F.col(c).alias(f"_{c}") for c in OFFENSE]).distinct()
    rows = (sentences.join(filed, F.col(DOCKET) == F.col("_docket"), "left")
            .join(known, [sentences[c] == known[f"_{c}"] for c in OFFENSE], "left"))
    return _failing(
        rows, sentences.columns,
        no_case=F.col(DOCKET).isNotNull() & F.col("_docket").isNull(),
        no_offense=sentences[OFFENSE[0]].isNotNull() & sentences[OFFENSE[1]].isNotNull() & known[f"_{DOCKET}"].isNull(),
        before_filing=F.to_date("sentence_date") < F.col("_filed"),
        min_above_max=duration_whole_months("min") > duration_whole_months("max"))


def failing_cases(cases: DataFrame) -> DataFrame:
    """Cases with an arrest after the filing, or a birth date that stands for an unknown one."""
    return _failing(cases, cases.columns, arrest_after_filing=F.col("arrest_date") > F.col("filed_date"),
                    placeholder_birth=F.col("defendant_dob") == F.lit(NO_BIRTH_DATE))


def failing_confinements(confinements: DataFrame, cases: DataFrame) -> DataFrame:
    """Lower-court confinements that no case came from, or that end before they start."""
    origins = cases.select(F.col(ORIGIN).alias("_origin")).distinct()
    return _failing(confinements.join(origins, F.col(DOCKET) == F.col("_origin"), "left"), confinements.columns,
                    no_upper_case=F.col(DOCKET).isNotNull() & F.col("_origin").isNull(),
                    end_before_start=F.col("confinement_end_date") < F.col("confinement_date"))


def failing_payments(financial: DataFrame) -> DataFrame:
    """Assessments whose balance differs from what was assessed, adjusted and paid."""
    due = (cents("assessed_amount") + cents("adjusted_amount") - cents("payment_amount")
           - cents("non_monetary_payment_amount"))
    return _failing(financial, financial.columns, wrong_balance=due != cents("balance"))


def catalog_checks(sentences: DataFrame, cases: DataFrame, offenses: DataFrame, confinements: DataFrame,
                   financial: DataFrame, out_dir: str) -> DataFrame:
    """Write each table's failing rows and count them per check, with 0 for a check that none fails.

    ``<out_dir>/<table>`` gets the rows as they are, in one folder per ``check_name``; a
    row that fails two checks stands in both.  The counts come from the written files,
    so the joins run once.
    """
    spark = sentences.sparkSession
    parts = {
        "sentence_records": (sentences, failing_sentences(sentences, cases, offenses)),
        "case_records": (cases, failing_cases(cases)),
        "lower_court_confinements": (confinements, failing_confinements(confinements, cases)),
        "financial_records": (financial, failing_payments(financial))}
    counts = []
    for table, (rows, failing) in parts.items():
        path = f"{out_dir.rstrip('/')}/{table}"
        failing.write.partitionBy("check_name").parquet(path)
        failed = (spark.read.schema(failing.schema).parquet(path).groupBy("check_name")
                  .agg(F.count("*").alias("n_failed")))
        total = rows.agg(F.count("*").alias("n_rows"))
        checks = literal_frame(spark, [(name, table) for name in CHECKS[table]], "check_name string, table_name string")
        counts.append(checks.crossJoin(total).join(failed, "check_name", "left").select(  # one row of totals
            "check_name", "table_name", "n_rows", F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed")))
    return reduce(DataFrame.unionByName, counts)


def catalog_checks_at(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    tables = ("sentence_records", "case_records", "offense_records", "lower_court_confinements", "financial_records")
    return catalog_checks(*[read_table(spark, folder, name) for name in tables],
                          out_dir or fresh_dir(spark, "catalog_checks"))
