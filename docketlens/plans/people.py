"""People and dockets over time: who a defendant is, and what happened when.

A person is a birth date and a name typed in any case, with or without accents
and with any spacing.  Each job reduces its inputs to distinct events before it
orders them by person or docket, so repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.identity import defendant_id_from_date
from ..functions.names import match_key
from ..session import stored
from ..sources.tables import read_table

DOCKET = "docket_number"
UNABLE_TO_POST = "Unable to Post Bail"


def _identities(cases: DataFrame) -> DataFrame:
    """Distinct (birth date, matching name, defendant_id, docket) of cases with a birth date."""
    return cases.where(F.col("defendant_dob").isNotNull() & F.col("defendant_name").isNotNull()).select(
        F.col("defendant_dob").alias("born"), match_key("defendant_name").alias("name"),
        defendant_id_from_date("defendant_name", "defendant_dob").alias("defendant_id"),
        DOCKET).distinct()


def link_defendants(cases: DataFrame) -> DataFrame:
    """Each pseudonym with its person: the person's smallest pseudonym, spellings and dockets.

    Rows without a name or birth date are left out.
    """
    known = stored(_identities(cases), "identities")
    people = known.groupBy("born", "name").agg(
        F.min("defendant_id").alias("person_id"), F.countDistinct("defendant_id").alias("n_spellings"),
        F.countDistinct(DOCKET).alias("n_dockets"))
    return (known.select("born", "name", "defendant_id").distinct().join(people, ["born", "name"])
            .select("defendant_id", "person_id", "n_spellings", "n_dockets"))


def next_case_after_sentence(cases: DataFrame, sentences: DataFrame) -> DataFrame:
    """Each person's sentenced dockets with the next case filed against the person after it.

    A person's filing dates and first sentence days are put in one line, latest first, so
    the filings after a sentence are those already passed; no pairs are formed.  A
    later row of the same docket is no new case.  For that, every filing date also
    knows the next date on which something else than its only docket was filed.
    """
    filings = stored(cases.where("defendant_dob is not null and defendant_name is not null").select(
        F.col("defendant_dob").alias("born"), match_key("defendant_name").alias("name"), "defendant_name",
        DOCKET, "filed_date"), "filings")
    people = filings.groupBy("born", "name").agg(
        F.min(defendant_id_from_date("defendant_name", "born")).alias("person_id"))
    first = sentences.groupBy(DOCKET).agg(
        F.to_date(F.min("sentence_date")).alias("day"),
        F.array_join(F.array_sort(F.collect_set("sentence_type")), "; ").alias("sentence_types"))
    dated = filings.where("filed_date is not null").groupBy("born", "name", F.col("filed_date").alias("day")).agg(
        F.min(DOCKET).alias("one"), F.max(DOCKET).alias("other"))
    sentenced = filings.select("born", "name", DOCKET).distinct().join(first, DOCKET)
    line = sentenced.withColumn("kind", F.lit(0)).unionByName(
        dated.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    latest_first = Window.partitionBy("born", "name").orderBy(F.desc("day"), "kind")
    filing = F.when(F.col("kind") == 1, F.struct("day", "one", "other"))
    line = line.withColumn("next", F.last(filing, ignorenulls=True).over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)))

    def only(docket: str) -> Column:
        return F.coalesce((F.col("next.one") == F.col(docket)) & (F.col("next.other") == F.col(docket)), F.lit(False))

    news = F.when((F.col("kind") == 1) & ~only("one"), F.col("next.day"))
    line = line.withColumn("news", news).withColumn("next_news", F.last("news", ignorenulls=True).over(
        latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last_day = cases.agg(F.max("filed_date").alias("last_day"))
    # Each person has one row in people, so a plan that drops person_id needs no join for it.
    return (line.where("kind = 0")
            .withColumn("next_filed_date", F.when(only(DOCKET), F.col("next_news")).otherwise(F.col("next.day")))
            .crossJoin(last_day)  # one row
            .join(people, ["born", "name"], "left")
            .select("person_id", DOCKET, "sentence_types", F.col("day").alias("first_sentence_day"), "next_filed_date",
                    F.datediff("next_filed_date", "day").alias("days_to_next"),
                    F.datediff("last_day", "day").alias("days_observed")))


def _origins(cases: DataFrame) -> DataFrame:
    """Distinct dockets with the lower-court dockets that they came from."""
    return (cases.where(F.col("originating_docket_number").isNotNull())
            .select(DOCKET, F.col("originating_docket_number").alias("origin")).distinct())


def days_held_before_sentence(cases: DataFrame, sentences: DataFrame, confinements: DataFrame) -> DataFrame:
    """Distinct days that each sentenced docket's defendant was confined before the first sentence.

    Confinements are ordered by their start within a docket; each adds only the days
    after the latest end so far, so overlapping ones count once.
    """
    first = sentences.groupBy(DOCKET).agg(F.to_date(F.min("sentence_date")).alias("first_sentence_day"))
    dockets = cases.select(DOCKET).distinct().join(first, DOCKET)
    held = confinements.select(
        F.col(DOCKET).alias("origin"), F.col("confinement_date").alias("start"),
        F.col("confinement_end_date").alias("end"),
        F.coalesce(F.col("confinement_reason") == UNABLE_TO_POST, F.lit(False)).alias("unable")).distinct()
    spans = (_origins(cases).join(held, "origin").join(first, DOCKET)
             .withColumn("end", F.least("end", "first_sentence_day")).where(F.col("start") < F.col("end")))
    both = spans.select(DOCKET, "start", "end", F.explode(
        F.when(F.col("unable"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("unable"))
    before = Window.partitionBy(DOCKET, "unable").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    since = F.greatest("start", F.max("end").over(before))
    days = both.withColumn("days", F.greatest(F.datediff("end", since), F.lit(0))).groupBy(DOCKET).agg(
        F.sum(F.when(F.col("unable") == 0, F.col("days"))).alias("days_held"),
        F.sum(F.when(F.col("unable") == 1, F.col("days"))).alias("days_unable_to_post"))
    return dockets.join(days, DOCKET, "left").select(
        DOCKET, "first_sentence_day", F.coalesce("days_held", F.lit(0)).cast("long").alias("days_held"),
        F.coalesce("days_unable_to_post", F.lit(0)).cast("long").alias("days_unable_to_post"))


def docket_timeline(cases: DataFrame, bail: DataFrame, confinements: DataFrame, diversions: DataFrame,
                    offenses: DataFrame, sentences: DataFrame) -> DataFrame:
    """All dated events of each docket in numbered steps; events of one day share a step."""
    def events(rows: DataFrame, event: str, day: str | Column, detail: str | None = None) -> DataFrame:
        return rows.select(DOCKET, F.to_date(day).alias("event_date"), F.lit(event).alias("event"),
                           (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"))

    held = _origins(cases).join(confinements.select(
        F.col(DOCKET).alias("origin"), "confinement_date", "confinement_end_date", "confinement_reason").distinct(),
        "origin")
    parts = [
        events(cases, "arrest", "arrest_date"), events(cases, "initiation", "initiation_date"),
        events(cases, "filing", "filed_date"), events(bail, "bail", "bail_action_date", "bail_action"),
        events(held, "confinement", "confinement_date", "confinement_reason"),
        events(held, "release", "confinement_end_date", "confinement_reason"),
        events(diversions, "diversion", "program_admission_date", "diversionary_program_type"),
        events(offenses, "disposition", "offense_disposition_date", "offense_disposition"),
        events(sentences, "sentence", "sentence_date", "sentence_type")]
    line = parts[0]
    for part in parts[1:]:
        line = line.unionByName(part)
    return line.where("event_date is not null").distinct().withColumn(
        "step", F.dense_rank().over(Window.partitionBy(DOCKET).orderBy("event_date")))


# ------------------------------------------------------------------ jobs


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def link_defendants_at(spark: SparkSession, folder: str) -> DataFrame:
    return link_defendants(read_table(spark, folder, "case_records"))


def next_case_after_sentence_at(spark: SparkSession, folder: str) -> DataFrame:
    return next_case_after_sentence(*_read(spark, folder, "case_records", "sentence_records"))


def days_held_before_sentence_at(spark: SparkSession, folder: str) -> DataFrame:
    return days_held_before_sentence(
        *_read(spark, folder, "case_records", "sentence_records", "lower_court_confinements"))


def docket_timeline_at(spark: SparkSession, folder: str) -> DataFrame:
    return docket_timeline(*_read(
        spark, folder, "case_records", "bail_actions", "lower_court_confinements", "diversion_records",
        "offense_records", "sentence_records"))
