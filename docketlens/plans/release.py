"""Case summaries for the public, in which nobody stands out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.durations import age_in_years
from ..functions.names import match_key
from ..session import fresh_dir, stored
from ..sources.tables import read_table
from .cases import DOCKET, INDICATORS, docket_indicators

DETAILS = ("county", "defendant_gender", "defendant_race", "age", "zip_code")


def _coarser_details() -> list[tuple[Column, Column]]:
    """Age and ZIP code at each level, from fine to left out."""
    age, zip_code = F.col("age_at_arrest"), F.col("defendant_zip_code")
    return [(F.floor(age), F.substring(zip_code, 1, 5)), (F.floor(age / 10) * 10, F.substring(zip_code, 1, 3)),
            (F.lit(None), F.lit(None))]


def public_case_release(cases: DataFrame, sentences: DataFrame, attorneys: DataFrame, confinements: DataFrame,
                        diversions: DataFrame, out_dir: str, k: int = 5) -> DataFrame:
    """Write case summaries whose personal details are each shared by at least ``k`` people.

    Rows whose details fewer people share are tried again with coarser ones, and withheld
    if that doesn't help.  People are counted, not rows, so that somebody with many cases
    doesn't hide alone among them.  Cases without a birth date are left out.
    """
    known = cases.where("arrest_date is not null and defendant_dob is not null")
    tried = known.join(docket_indicators(cases, sentences, attorneys, confinements, diversions), DOCKET).select(
        F.struct("defendant_dob", match_key("defendant_name")).alias("person"),
        age_in_years(F.col("arrest_date"), F.col("defendant_dob")).alias("age_at_arrest"),
        "defendant_zip_code", "county", "defendant_gender", "defendant_race", *INDICATORS)
    released = []
    for level, (age, zip_code) in enumerate(_coarser_details(), 1):
        rows = stored(tried.withColumn("age", age.cast("int")).withColumn("zip_code", zip_code.cast("string")),
                      "release-rows")
        shared = stored(rows.groupBy(*[F.col(c).alias(f"_{c}") for c in DETAILS])
                        .agg(F.countDistinct("person").alias("n_people")).where(F.col("n_people") >= k), "shared-details")
        same = [rows[c].eqNullSafe(shared[f"_{c}"]) for c in DETAILS]
        released.append(rows.join(shared, same, "left_semi").select(F.lit(level).alias("level"), *DETAILS, *INDICATORS))
        tried = rows.join(shared, same, "left_anti").drop("age", "zip_code")
    reduce(DataFrame.unionByName, released).write.parquet(out_dir)
    return cases.sparkSession.read.parquet(out_dir)


def public_case_release_at(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    tables = ("case_records", "sentence_records", "attorney_records", "lower_court_confinements", "diversion_records")
    return public_case_release(*[read_table(spark, folder, name) for name in tables],
                               out_dir or fresh_dir(spark, "public_cases"), k)
