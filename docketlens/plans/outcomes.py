"""What follows a sentence: time under supervision, and returns to court."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.durations import duration_whole_months
from ..functions.names import match_key
from ..sources.tables import read_table
from .people import next_case_after_sentence

DOCKET = "docket_number"
PROBATION, PAROLE = "Probation", "Parole"


def return_to_court_curves(cases: DataFrame, sentences: DataFrame) -> DataFrame:
    """Share of sentenced people back in court within a number of days, per sentence type.

    People without a return count as at risk for as long as they were observed
    (Kaplan-Meier estimate).  Rows are counted per type and day first, so what is put in
    order has at most one row per day.
    """
    types = sentences.groupBy(DOCKET).agg(F.collect_set("sentence_type").alias("types"))
    days = (next_case_after_sentence(cases, sentences).join(types, DOCKET)
            .withColumn("sentence_type", F.explode("types"))
            .groupBy("sentence_type", F.coalesce("days_to_next", "days_observed").alias("days"))
            .agg(F.count("*").alias("n"), F.count("days_to_next").alias("n_returned")))
    by_day = Window.partitionBy("sentence_type").orderBy("days")
    at_risk = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    counted = days.where("days is not null").withColumn("n_at_risk", at_risk).where("n_returned > 0")
    away = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.select("sentence_type", "days", "n_at_risk", "n_returned", (1 - away).alias("share_returned"))


def _next_month(day: Column) -> Column:
    """Number of the first month that starts on the day or later, counted from year 0."""
    return F.year(day) * 12 + F.month(day) - F.when(F.dayofmonth(day) == 1, 1).otherwise(0)


def supervision_population(cases: DataFrame, sentences: DataFrame) -> DataFrame:
    """People on probation or parole at the start of each month, per county and (null) over all counties.

    Each person's sentences become stretches of months that don't overlap.  Only their
    first and last months are counted and summed up over time, so long sentences cost no
    more than short ones.
    """
    start = F.to_date("sentence_date")
    last = sentences.agg(_next_month(F.date_add(F.to_date(F.max("sentence_date")), 1)).alias("last"))
    terms = (sentences.where(F.col("sentence_type").isin(PROBATION, PAROLE))
             .select(DOCKET, "sentence_type", _next_month(start).alias("since"),
                     _next_month(F.add_months(start, duration_whole_months("max"))).alias("until"))
             .where("until is not null").distinct().crossJoin(last)  # one row
             .withColumn("until", F.least("until", "last")).where("since < until"))
    people = (cases.where("defendant_dob is not null and defendant_name is not null")
              .select(DOCKET, "county", F.col("defendant_dob").alias("born"), match_key("defendant_name").alias("name"))
              .distinct())
    places = F.when(F.col("county").isNotNull(), F.array("county", F.lit(None))).otherwise(F.array(F.lit(None)))
    who = ["county", "kind", "born", "name"]
    spells = (terms.join(people, DOCKET)
              .select("born", "name", "sentence_type", "since", "until", F.explode(places.cast("array<string>")).alias("county"))
              .select("*", F.explode(F.array(F.lit("any"), "sentence_type")).alias("kind"))
              .select(*who, "since", "until").distinct())
    earlier = Window.partitionBy(*who).orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    apart = spells.withColumn("since", F.greatest("since", F.max("until").over(earlier))).where("since < until")
    changes = (apart.select("county", "kind", F.explode(F.create_map("since", F.lit(1), "until", F.lit(-1)))
                            .alias("month", "change"))
               .groupBy("county", "month").agg(*[
                   F.sum(F.when(F.col("kind") == kind, F.col("change")).otherwise(0)).alias(name)
                   for name, kind in (("n_people", "any"), ("n_probation", PROBATION), ("n_parole", PAROLE))]))
    by_month = Window.partitionBy("county").orderBy("month")
    counts = ("n_people", "n_probation", "n_parole")
    levels = changes.select("county", "month", F.lead("month").over(by_month).alias("next"), *[
        F.sum(c).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(c) for c in counts])
    return (levels.where("n_people > 0")
            .withColumn("month", F.explode(F.sequence("month", F.col("next") - 1)))
            .select(F.expr("make_date(month div 12, month % 12 + 1, 1)").alias("month"), "county", *counts))


# ------------------------------------------------------------------ jobs


def return_to_court_curves_at(spark: SparkSession, folder: str) -> DataFrame:
    return return_to_court_curves(read_table(spark, folder, "case_records"),
                                  read_table(spark, folder, "sentence_records"))


def supervision_population_at(spark: SparkSession, folder: str) -> DataFrame:
    return supervision_population(read_table(spark, folder, "case_records"),
                                  read_table(spark, folder, "sentence_records"))
