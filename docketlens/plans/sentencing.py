"""Sentencing analyses: sentences joined to their cases and offenses.

Counts over joined rows are computed without materialising the join.  Each
side is first counted per join key (and per reported attribute), the counted
sides are joined, and the products of the counts are summed.  The result is
the number of joined pairs, exactly as if the join had been built, but the
shuffle carries one row per key and attribute instead of one per pair, and a
docket with thousands of rows on both sides costs nothing extra.

Row-level outputs (widened sentences, supervision lengths) do build the join;
sentences are joined to offenses first, the most selective link, and then to
cases, and adaptive execution splits skewed dockets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.durations import (age_in_years, duration_hours, duration_whole_months,
                                   duration_years)
from ..operators.box_stats import box_stats
from ..operators.reshape import top_k
from ..session import stored
from ..sources.tables import read_table
from .cleaning import dedupe_sentences

DOCKET = "docket_number"
OFFENSE_KEYS = ("docket_number", "otn", "offense_sequence_number")

# Retail theft, the statute the default analyses look at.
RETAIL_THEFT_TITLE = "18"
RETAIL_THEFT_SECTION = "3929"
SUPERVISION_TYPES = ("Probation", "Parole")
NEGOTIATED_PLEA = "Guilty Plea - Negotiated"
# Offense titles that are not statute titles and are left out of statute joins.
NON_STATUTE_TITLES = ("129-64", "CO", "CP", "FC", "LO", "Migrated", "Migration")

SENTENCE_COLUMNS = (
    "docket_number", "otn", "offense_sequence_number", "sentence_type", "sentence_date",
    "min_years", "min_months", "min_days", "min_hours",
    "max_years", "max_months", "max_days", "max_hours",
    "sentencing_judge", "case_disposition", "offense_disposition", "disposing_judge",
)
CASE_COLUMNS = ("county", "defendant_gender", "defendant_race", "defendant_zip_code")
SUPERVISION_COLUMNS = (
    "docket_number", "otn", "offense_sequence_number", "sentence_type", "sentence_date",
    "sentencing_judge", "disposing_judge", "county", "defendant_gender", "defendant_race",
    "offense_title", "offense_section", "offense_sub_section",
)


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# ---------------------------------------------------------------- counting


def _pair_count(left: DataFrame, right: DataFrame, keys: Sequence[str],
                left_attrs: Sequence[str], right_attrs: Sequence[str],
                left_weight: str | None = None) -> DataFrame:
    """Count joined pairs per attribute without building the pairs.

    Each side is reduced to (keys, attrs, count); the reduced sides are joined
    on ``keys`` and ``sum(left_count x right_count)`` is the pair count.  An
    existing weight column on the left (a count from an earlier reduction) is
    summed instead of counted.
    """
    lw = F.sum(left_weight) if left_weight else F.count(F.lit(1))
    lc = left.groupBy(*keys, *left_attrs).agg(lw.alias("_ln"))
    rc = right.groupBy(*keys, *right_attrs).agg(F.count(F.lit(1)).alias("_rn"))
    return (lc.join(rc, list(keys))
            .groupBy(*left_attrs, *right_attrs)
            .agg(F.sum(F.col("_ln") * F.col("_rn")).alias("n")))


def count_sentence_case_pairs(sentences: DataFrame, cases: DataFrame,
                              sentence_attrs: Sequence[str],
                              case_attrs: Sequence[str]) -> DataFrame:
    """Pairs of sentence and case rows sharing a docket, counted per attribute."""
    return _pair_count(sentences, cases, [DOCKET], sentence_attrs, case_attrs)


def count_widened_sentences(sentences: DataFrame, cases: DataFrame, offenses: DataFrame,
                            sentence_attrs: Sequence[str] = (),
                            case_attrs: Sequence[str] = (),
                            offense_filter: Column | None = None,
                            offense_keys: Sequence[str] = OFFENSE_KEYS) -> DataFrame:
    """Rows of the sentence-offense-case join counted per attribute.

    Sentences meet offenses on ``offense_keys`` (nulls never match) and cases
    on the docket; the join itself is never built.
    """
    if offense_filter is not None:
        offenses = offenses.where(offense_filter)
    s = sentences.groupBy(*offense_keys, *sentence_attrs).agg(F.count(F.lit(1)).alias("_sn"))
    o = offenses.groupBy(*offense_keys).agg(F.count(F.lit(1)).alias("_on"))
    per_docket = (s.join(o, list(offense_keys))
                  .groupBy(DOCKET, *sentence_attrs)
                  .agg(F.sum(F.col("_sn") * F.col("_on")).alias("_w")))
    return _pair_count(per_docket, cases, [DOCKET], sentence_attrs, case_attrs, left_weight="_w")


# ------------------------------------------------------ sentence and case


def penalty_by_gender(sentences: DataFrame, cases: DataFrame) -> DataFrame:
    """Sentence-case pairs per sentence type and defendant gender."""
    return count_sentence_case_pairs(sentences, cases, ["sentence_type"], ["defendant_gender"])


def judge_demographic_counts(sentences: DataFrame, cases: DataFrame, dimension: str,
                             judges: Sequence[str] | None = None) -> DataFrame:
    """Sentence-case pairs per judge, sentence type and a case attribute.

    ``dimension`` is a case column such as ``defendant_race``,
    ``defendant_gender`` or ``defendant_zip_code``; ``judges`` limits the
    sentencing judges (exact names), all judges when omitted.
    """
    if judges is not None:
        sentences = sentences.where(F.col("sentencing_judge").isin(list(judges)))
    return count_sentence_case_pairs(sentences, cases, ["sentencing_judge", "sentence_type"],
                                     [dimension])


def judge_counts(sentences: DataFrame) -> DataFrame:
    """Raw sentence rows per sentencing judge."""
    return sentences.groupBy("sentencing_judge").agg(F.count(F.lit(1)).alias("n"))


def judge_list_per_docket(sentences: DataFrame) -> DataFrame:
    """Each docket's distinct sentencing judges, sorted and joined with '; '."""
    judges = F.array_sort(F.collect_set("sentencing_judge"))
    return (sentences.groupBy(DOCKET).agg(judges.alias("_j"))
            .select(DOCKET, F.array_join("_j", "; ").alias("judges"),
                    F.size("_j").cast("int").alias("n_judges")))


def judge_plea_rates(sentences: DataFrame, plea: str = NEGOTIATED_PLEA) -> DataFrame:
    """Per disposing judge: sentenced dockets, negotiated-plea dockets, share."""
    per_docket = (sentences.groupBy("disposing_judge", DOCKET)
                  .agg(F.max(F.when(F.col("case_disposition") == plea, 1).otherwise(0)).alias("_p")))
    return (per_docket.groupBy("disposing_judge")
            .agg(F.count(F.lit(1)).alias("n_dockets"), F.sum("_p").cast("long").alias("n_negotiated"))
            .withColumn("share", F.col("n_negotiated") / F.col("n_dockets")))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, null included."""
    return df.select(column).distinct()


# ------------------------------------------------ widened sentence rows


def case_sentences(sentences: DataFrame, cases: DataFrame, offenses: DataFrame) -> DataFrame:
    """Each sentence with its case's county and demographics and its statute code.

    Sentences join offenses on docket, the sentence's OTN and sequence number
    (null keys never match), then every case row of the docket.
    """
    s = sentences.select(*SENTENCE_COLUMNS)
    o = offenses.select(*OFFENSE_KEYS, F.col("title").alias("offense_title"),
                        F.col("section").alias("offense_section"),
                        F.col("sub_section").alias("offense_sub_section"))
    c = cases.select(DOCKET, *CASE_COLUMNS)
    joined = s.join(o, list(OFFENSE_KEYS)).join(c, DOCKET)
    return joined.select(*SENTENCE_COLUMNS, *CASE_COLUMNS,
                         "offense_title", "offense_section", "offense_sub_section")


def county_counts(sentences: DataFrame, cases: DataFrame, offenses: DataFrame) -> DataFrame:
    """Widened sentence rows per county (joined rows, not cases)."""
    return count_widened_sentences(sentences, cases, offenses, case_attrs=["county"])


def statute_dispositions(sentences: DataFrame, cases: DataFrame, offenses: DataFrame,
                         title: str = RETAIL_THEFT_TITLE,
                         section: str = RETAIL_THEFT_SECTION) -> DataFrame:
    """Widened sentence rows of one statute per sentence disposition."""
    counted = count_widened_sentences(
        sentences, cases, offenses, sentence_attrs=["offense_disposition"],
        offense_filter=(F.col("title") == title) & (F.col("section") == section))
    return counted.orderBy(F.col("n").desc(), F.col("offense_disposition").asc_nulls_first())


def supervision_lengths(sentences: DataFrame, cases: DataFrame, offenses: DataFrame,
                        title: str = RETAIL_THEFT_TITLE, section: str = RETAIL_THEFT_SECTION,
                        types: Sequence[str] = SUPERVISION_TYPES) -> DataFrame:
    """Supervision sentences of one statute with lengths in hours and years.

    The statute and type filters are applied before the joins, and Parquet
    receives them as pushed filters.
    """
    s = sentences.where(F.col("sentence_type").isin(list(types)))
    o = offenses.where((F.col("title") == title) & (F.col("section") == section))
    wide = case_sentences(s, cases, o)
    return wide.select(*SUPERVISION_COLUMNS,
                       duration_hours("min").alias("min_dur_hours"),
                       duration_hours("max").alias("max_dur_hours"),
                       duration_years("min").alias("min_dur_years"),
                       duration_years("max").alias("max_dur_years"))


def judge_supervision_report(supervision: DataFrame) -> DataFrame:
    """Per judge and county: sentence count and mean lengths in years."""
    return (supervision.groupBy("sentencing_judge", "county")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("min_dur_years").alias("min_dur_years"),
                 F.avg("max_dur_years").alias("max_dur_years"))
            .orderBy(F.col("n").desc(), F.col("sentencing_judge").asc_nulls_first(),
                     F.col("county").asc_nulls_first()))


def judge_length_spread(supervision: DataFrame, judges: Sequence[str] | None = None) -> DataFrame:
    """Box statistics of maximum supervision length per judge."""
    if judges is not None:
        supervision = supervision.where(F.col("sentencing_judge").isin(list(judges)))
    return box_stats(supervision, ["sentencing_judge"], "max_dur_years")


def judge_length_by_year(supervision: DataFrame, judge: str) -> DataFrame:
    """Box statistics of one judge's maximum supervision length per year."""
    rows = (supervision.where(F.col("sentencing_judge") == judge)
            .withColumn("year", F.year("sentence_date").cast("int")))
    return box_stats(rows, ["year"], "max_dur_years")


def judge_yearly_counts(supervision: DataFrame, prefix: str) -> DataFrame:
    """Supervision sentences per year for judges whose names start with a prefix."""
    return (supervision.where(F.col("sentencing_judge").startswith(prefix))
            .groupBy("sentencing_judge", F.year("sentence_date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n")))


def supervision_length_trend(supervision: DataFrame) -> DataFrame:
    """Per county and sentence year: supervision sentences and mean lengths in years."""
    return (supervision.groupBy("county", F.year("sentence_date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("min_dur_years").alias("mean_min_years"),
                 F.avg("max_dur_years").alias("mean_max_years")))


def representation_plea_rates(attorneys: DataFrame, sentences: DataFrame,
                              plea: str = NEGOTIATED_PLEA) -> DataFrame:
    """Per representation type: sentenced dockets and the share with a negotiated plea.

    A docket counts once for each representation type among its attorney rows.
    Both sides are reduced to one row per docket (and type) before the join.
    """
    pleas = (sentences.groupBy(DOCKET)
             .agg(F.max(F.when(F.col("case_disposition") == plea, 1).otherwise(0)).alias("_p")))
    types = attorneys.select(DOCKET, "representation_type").distinct()
    return (types.join(pleas, DOCKET)
            .groupBy("representation_type")
            .agg(F.count(F.lit(1)).alias("n_dockets"), F.sum("_p").cast("long").alias("n_negotiated"))
            .withColumn("share", F.col("n_negotiated") / F.col("n_dockets")))


# ------------------------------------------------------------- offenses


def offense_descriptions(offenses: DataFrame, prefix: str = "Retail") -> DataFrame:
    """Description variants starting with a prefix, per statute code, with counts."""
    return (offenses.where(F.col("description").startswith(prefix))
            .groupBy("title", "section", "sub_section", "description")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("title").asc_nulls_first(),
                     F.col("section").asc_nulls_first(), F.col("sub_section").asc_nulls_first(),
                     F.col("description").asc_nulls_first()))


def offense_judge_demographics(sentences: DataFrame, cases: DataFrame, offenses: DataFrame,
                               title: str = RETAIL_THEFT_TITLE,
                               section: str = RETAIL_THEFT_SECTION,
                               dimension: str = "defendant_race") -> DataFrame:
    """Joined sentence rows of one offense per disposing judge and demographic.

    Offenses match on docket and sequence number only, so a null OTN does
    not drop a sentence.
    """
    return count_widened_sentences(
        sentences, cases, offenses, sentence_attrs=["disposing_judge"], case_attrs=[dimension],
        offense_filter=(F.col("title") == title) & (F.col("section") == section),
        offense_keys=(DOCKET, "offense_sequence_number"))


def sentence_length_months(sentences: DataFrame, cases: DataFrame,
                           offenses: DataFrame) -> DataFrame:
    """Each sentence's length in whole months, age at sentencing and statute code."""
    s = sentences.select(DOCKET, "offense_sequence_number", "disposing_judge", "sentence_type",
                         "sentence_date", "min_years", "min_months", "min_days",
                         "max_years", "max_months", "max_days")
    o = (offenses.where(~F.col("title").isin(*NON_STATUTE_TITLES))
         .select(DOCKET, "offense_sequence_number", "title", "section", "sub_section"))
    c = cases.select(DOCKET, "defendant_dob")
    code = F.concat(F.col("title"), F.lit("_"), F.col("section"),
                    F.when(F.col("sub_section").isNotNull(),
                           F.concat(F.lit("_"), F.col("sub_section"))).otherwise(F.lit("")))
    joined = s.join(o, [DOCKET, "offense_sequence_number"]).join(c, DOCKET)
    return joined.select(DOCKET, "offense_sequence_number", "disposing_judge", "sentence_type",
                         code.alias("title_section"),
                         age_in_years(F.to_date("sentence_date"), F.col("defendant_dob"))
                         .alias("age_at_sentence"),
                         duration_whole_months("min").alias("min_months"),
                         duration_whole_months("max").alias("max_months"))


def adjusted_sentence_lengths(sentences: DataFrame, cases: DataFrame, offenses: DataFrame) -> DataFrame:
    """Judges' mean maximum lengths by sentence type and race, beside those expected for their caseload.

    A sentence's expected length is the mean over all judges and races for its
    statute section and sentence type.  ``ratio`` above 1 means longer sentences
    than others give for the same offenses.  Rows are summed per judge, race and
    section first; the expected lengths then come from those sums.
    """
    sentence = dedupe_sentences(sentences)
    offense = (offenses.where(~F.col("title").isin(*NON_STATUTE_TITLES))
               .select(DOCKET, "offense_sequence_number", "title", "section", "sub_section").distinct())
    race = cases.select(DOCKET, "defendant_race").distinct()
    stratum = ["title", "section", "sentence_type"]
    cells = stored(
        sentence.join(offense, [DOCKET, "offense_sequence_number"]).join(race, DOCKET)
        .withColumn("months", duration_whole_months("max")).where("months is not null")
        .groupBy(*stratum, "disposing_judge", "defendant_race")
        .agg(F.count("*").alias("n"), F.sum("months").alias("months")), "caseload-cells")
    usual = cells.groupBy(*[F.col(c).alias(f"_{c}") for c in stratum]).agg(
        (F.sum("months") / F.sum("n")).alias("usual"))
    joined = cells.join(usual, [cells[c].eqNullSafe(usual[f"_{c}"]) for c in stratum])
    sums = joined.groupBy("disposing_judge", "sentence_type", "defendant_race").agg(
        F.sum("n").alias("n"), (F.sum("months") / F.sum("n")).alias("mean_months"),
        (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("expected_months"))
    return sums.withColumn("ratio", F.try_divide("mean_months", "expected_months"))


def top_k_values(offenses: DataFrame, column: str = "description", k: int = 6) -> DataFrame:
    """The k most frequent values of one offense column."""
    return top_k(offenses, column, k)


# ----------------------------------------------------------------- jobs
# Each job reads the stored tables from a folder and returns a lazy result.


def penalty_by_gender_at(spark: SparkSession, folder: str) -> DataFrame:
    s, c = _tables(spark, folder, "sentence_records", "case_records")
    return penalty_by_gender(s, c)


def judge_race_counts_at(spark: SparkSession, folder: str,
                         judges: Sequence[str] | None = None) -> DataFrame:
    s, c = _tables(spark, folder, "sentence_records", "case_records")
    return judge_demographic_counts(s, c, "defendant_race", judges)


def judge_gender_counts_at(spark: SparkSession, folder: str,
                           judges: Sequence[str] | None = None) -> DataFrame:
    s, c = _tables(spark, folder, "sentence_records", "case_records")
    return judge_demographic_counts(s, c, "defendant_gender", judges)


def judge_zip_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    s, c = _tables(spark, folder, "sentence_records", "case_records")
    return judge_demographic_counts(s, c, "defendant_zip_code")


def case_sentences_at(spark: SparkSession, folder: str) -> DataFrame:
    s, c, o = _tables(spark, folder, "sentence_records", "case_records", "offense_records")
    return case_sentences(s, c, o)


def county_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    s, c, o = _tables(spark, folder, "sentence_records", "case_records", "offense_records")
    return county_counts(s, c, o)


def judge_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return judge_counts(read_table(spark, folder, "sentence_records"))


def judge_list_per_docket_at(spark: SparkSession, folder: str) -> DataFrame:
    return judge_list_per_docket(read_table(spark, folder, "sentence_records"))


def judge_plea_rates_at(spark: SparkSession, folder: str) -> DataFrame:
    return judge_plea_rates(read_table(spark, folder, "sentence_records"))


def distinct_races_at(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(read_table(spark, folder, "case_records"), "defendant_race")


def offense_descriptions_at(spark: SparkSession, folder: str, prefix: str = "Retail") -> DataFrame:
    return offense_descriptions(read_table(spark, folder, "offense_records"), prefix)


def statute_dispositions_at(spark: SparkSession, folder: str, title: str = RETAIL_THEFT_TITLE,
                            section: str = RETAIL_THEFT_SECTION) -> DataFrame:
    s, c, o = _tables(spark, folder, "sentence_records", "case_records", "offense_records")
    return statute_dispositions(s, c, o, title, section)


def supervision_lengths_at(spark: SparkSession, folder: str, title: str = RETAIL_THEFT_TITLE,
                           section: str = RETAIL_THEFT_SECTION,
                           types: Sequence[str] = SUPERVISION_TYPES) -> DataFrame:
    s, c, o = _tables(spark, folder, "sentence_records", "case_records", "offense_records")
    return supervision_lengths(s, c, o, title, section, types)


def judge_supervision_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return judge_supervision_report(supervision_lengths_at(spark, folder))


def judge_length_spread_at(spark: SparkSession, folder: str,
                           judges: Sequence[str] | None = None) -> DataFrame:
    return judge_length_spread(supervision_lengths_at(spark, folder), judges)


def judge_length_by_year_at(spark: SparkSession, folder: str, judge: str | None = None) -> DataFrame:
    """Per-year spread for one judge; without a name, the judge with most rows."""
    supervision = supervision_lengths_at(spark, folder)
    if judge is None:
        judge = busiest_judge(supervision)
    return judge_length_by_year(supervision, judge)


def busiest_judge(supervision: DataFrame) -> str:
    """The sentencing judge with the most rows (ties to the smaller name)."""
    best = (supervision.where(F.col("sentencing_judge").isNotNull())
            .groupBy("sentencing_judge").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), "sentencing_judge").limit(1).collect())
    return best[0]["sentencing_judge"] if best else ""


def judge_yearly_counts_at(spark: SparkSession, folder: str, prefix: str = "S") -> DataFrame:
    return judge_yearly_counts(supervision_lengths_at(spark, folder), prefix)


def supervision_length_trend_at(spark: SparkSession, folder: str) -> DataFrame:
    return supervision_length_trend(supervision_lengths_at(spark, folder))


def representation_plea_rates_at(spark: SparkSession, folder: str) -> DataFrame:
    a, s = _tables(spark, folder, "attorney_records", "sentence_records")
    return representation_plea_rates(a, s)


def offense_judge_demographics_at(spark: SparkSession, folder: str,
                                  title: str = RETAIL_THEFT_TITLE,
                                  section: str = RETAIL_THEFT_SECTION) -> DataFrame:
    s, c, o = _tables(spark, folder, "sentence_records", "case_records", "offense_records")
    return offense_judge_demographics(s, c, o, title, section)


def sentence_length_months_at(spark: SparkSession, folder: str) -> DataFrame:
    s, c, o = _tables(spark, folder, "sentence_records", "case_records", "offense_records")
    return sentence_length_months(s, c, o)


def adjusted_sentence_lengths_at(spark: SparkSession, folder: str) -> DataFrame:
    return adjusted_sentence_lengths(*_tables(spark, folder, "sentence_records", "case_records", "offense_records"))


def top_k_values_at(spark: SparkSession, folder: str, column: str = "description",
                    k: int = 6) -> DataFrame:
    return top_k_values(read_table(spark, folder, "offense_records"), column, k)
