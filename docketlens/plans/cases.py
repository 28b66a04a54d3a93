"""Case-level summaries: money owed, bail, per-docket indicators, case stats.

Every child table is reduced to one row per docket before it meets another
table, so joins are between per-docket aggregates that Spark hash-partitions
once on ``docket_number`` and reuses.  The financial table's hot docket (a
tenth of all rows) becomes one partial sum per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.durations import age_in_years
from ..functions.identity import birth_month, defendant_id_from_date
from ..functions.money import OWED_CATEGORIES, cents
from ..operators.box_stats import approx_quartiles, box_stats
from ..operators.components import connected_components
from ..operators.distinct import approx_distinct_counts
from ..session import fresh_dir
from ..sources.tables import read_table

DOCKET = "docket_number"
PUBLIC_DEFENDER = "Public Defender"
NEGOTIATED_PLEA = "Guilty Plea - Negotiated"
PROBATION = "Probation"
UNABLE_TO_POST = "Unable to Post Bail"
BAIL_SET = "Set"

INDICATORS = ("public_defender_ind", "guilty_plea_ind", "probation_eligible_ind",
              "unable_to_post_ind", "diversionary_ind")


def _flag(cond) -> F.Column:
    return F.max(F.when(cond, 1).otherwise(0)).cast("int")


# ------------------------------------------------------------------ money


def money_owed_exact(financial: DataFrame) -> DataFrame:
    """Per docket: restitution and fines owed and balance, as exact decimals."""
    owed = financial.where(F.col("assessment_category").isin(*OWED_CATEGORIES))
    return (owed.groupBy(DOCKET)
            .agg(F.sum(cents("assessed_amount") + cents("adjusted_amount")).alias("total_money_owed"),
                 F.sum(cents("balance")).alias("current_balance")))


def money_owed(financial: DataFrame) -> DataFrame:
    """Per docket: restitution and fines owed (assessed + adjusted) and balance."""
    m = money_owed_exact(financial)
    return m.select(DOCKET, F.col("total_money_owed").cast("double").alias("total_money_owed"),
                    F.col("current_balance").cast("double").alias("current_balance"))


def county_money_owed(financial: DataFrame, cases: DataFrame) -> DataFrame:
    """Money owed and balance summed per county and filing year of the docket."""
    per_docket = money_owed_exact(financial)
    places = cases.select(DOCKET, "county", F.year("filed_date").cast("int").alias("filed_year")).distinct()
    return (per_docket.join(places, DOCKET)
            .groupBy("county", "filed_year")
            .agg(F.count(F.lit(1)).alias("n_dockets"),
                 F.sum("total_money_owed").cast("double").alias("total_money_owed"),
                 F.sum("current_balance").cast("double").alias("current_balance")))


def money_box_stats(financial: DataFrame) -> DataFrame:
    """Box statistics of assessed amounts per assessment category."""
    return box_stats(financial, ["assessment_category"], "assessed_amount")


def approx_money_quantiles(financial: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate balance quartiles per assessment type, from bounded sketches."""
    return approx_quartiles(financial, ["assessment_type"], "balance", accuracy)


# ------------------------------------------------------------------- bail


def bail_set(bail: DataFrame) -> DataFrame:
    """Largest bail amount among each docket's 'Set' actions."""
    return (bail.where(F.col("bail_action") == BAIL_SET)
            .groupBy(DOCKET).agg(F.max("bail_set_amount").alias("bail_amount")))


def current_bail(bail: DataFrame) -> DataFrame:
    """Each docket's bail actions on its latest action date, ties kept.

    The latest date is a grouped max (one row per docket) joined back on
    (docket, date), rather than a window, so a docket with many actions is
    never sorted inside a single task.
    """
    latest = (bail.where(F.col("bail_action_date").isNotNull())
              .groupBy(DOCKET).agg(F.max("bail_action_date").alias("_latest")))
    kept = bail.join(latest, (bail[DOCKET] == latest[DOCKET])
                     & (bail["bail_action_date"] == latest["_latest"]), "left_semi")
    return kept.select(*bail.columns)


# ------------------------------------------------------------- indicators


def docket_indicators(cases: DataFrame, sentences: DataFrame, attorneys: DataFrame,
                      confinements: DataFrame, diversions: DataFrame) -> DataFrame:
    """First sentence date and five 0/1 indicators per sentenced, represented docket."""
    sent = (sentences.groupBy(DOCKET)
            .agg(F.min("sentence_date").alias("first_sentence_date"),
                 _flag(F.col("case_disposition") == NEGOTIATED_PLEA).alias("guilty_plea_ind"),
                 _flag(F.col("sentence_type") == PROBATION).alias("probation_eligible_ind")))
    att = (attorneys.groupBy(DOCKET)
           .agg(_flag(F.col("representation_type") == PUBLIC_DEFENDER).alias("public_defender_ind")))
    case_dockets = cases.select(DOCKET).distinct()
    unable_orig = (confinements.where(F.col("confinement_reason") == UNABLE_TO_POST)
                   .select(F.col(DOCKET).alias("originating_docket_number")).distinct())
    unable = (cases.select(DOCKET, "originating_docket_number")
              .join(unable_orig, "originating_docket_number", "left_semi")
              .select(DOCKET).distinct().withColumn("_unable", F.lit(1)))
    diverted = diversions.select(DOCKET).distinct().withColumn("_div", F.lit(1))
    return (case_dockets.join(sent, DOCKET).join(att, DOCKET)
            .join(unable, DOCKET, "left").join(diverted, DOCKET, "left")
            .select(DOCKET, "first_sentence_date", "public_defender_ind", "guilty_plea_ind",
                    "probation_eligible_ind",
                    F.coalesce("_unable", F.lit(0)).cast("int").alias("unable_to_post_ind"),
                    F.coalesce("_div", F.lit(0)).cast("int").alias("diversionary_ind")))


def case_stats(cases: DataFrame, sentences: DataFrame, attorneys: DataFrame,
               confinements: DataFrame, diversions: DataFrame, financial: DataFrame,
               bail: DataFrame) -> DataFrame:
    """One summary row per case row with an arrest date, a sentence and an attorney."""
    ind = docket_indicators(cases, sentences, attorneys, confinements, diversions)
    money = money_owed(financial)
    bail_amt = bail_set(bail)
    c = cases.where(F.col("arrest_date").isNotNull())
    joined = c.join(ind, DOCKET).join(money, DOCKET, "left").join(bail_amt, DOCKET, "left")
    return joined.select(
        DOCKET, "otn", "originating_docket_number", "arrest_date", "filed_date",
        "first_sentence_date",
        age_in_years(F.col("arrest_date"), F.col("defendant_dob")).alias("age_at_arrest"),
        "defendant_gender", "defendant_race", "defendant_zip_code", "county",
        "total_money_owed", "current_balance", "public_defender_ind", "guilty_plea_ind",
        "probation_eligible_ind",
        F.coalesce(F.col("bail_amount"), F.lit(0.0)).alias("bail_amount"),
        "unable_to_post_ind", "diversionary_ind")


def unable_to_post_by_county(stats: DataFrame) -> DataFrame:
    """Share of summarised cases that could not post bail, per county and race."""
    return (stats.groupBy("county", "defendant_race")
            .agg(F.count(F.lit(1)).alias("n_cases"),
                 F.sum("unable_to_post_ind").cast("long").alias("n_unable"))
            .withColumn("share", F.col("n_unable") / F.col("n_cases")))


# Lower bounds of the bail amount bands, in dollars; the last band is open-ended.
BAIL_BAND_EDGES = (0, 1000, 5000, 10000, 25000, 50000, 100000)


def _bail_band(amount: F.Column, edges: tuple) -> tuple[F.Column, F.Column, F.Column]:
    """Label, lower and upper bound of the band holding ``amount``."""
    label = F.when(amount.isNull(), F.lit("unknown")).when(amount < edges[0], F.lit(f"below {edges[0]}"))
    low = F.when(amount.isNull() | (amount < edges[0]), F.lit(None).cast("double"))
    high = F.when(amount.isNull(), F.lit(None).cast("double")).when(amount < edges[0],
                                                                      F.lit(float(edges[0])))
    for lo, hi in zip(edges, edges[1:]):
        inside = amount < hi
        label, low, high = (label.when(inside, F.lit(f"{lo}-{hi}")), low.when(inside, F.lit(float(lo))),
                            high.when(inside, F.lit(float(hi))))
    return (label.otherwise(F.lit(f"{edges[-1]}+")), low.otherwise(F.lit(float(edges[-1]))),
            high.otherwise(F.lit(None).cast("double")))


def bail_to_outcome(cases: DataFrame, sentences: DataFrame, bail: DataFrame,
                    confinements: DataFrame, edges: tuple = BAIL_BAND_EDGES) -> DataFrame:
    """Per bail amount band: dockets held for want of bail and the sentence types that followed.

    A docket's bail is its largest 'Set' amount.  Its defendant could not post
    bail when a confinement of the originating lower-court docket gives that
    reason (compared trimmed and case-blind).  One row per band and sentence
    type: the band's dockets, how many were held and how many were sentenced,
    then the dockets with at least one sentence of that type, how many of them
    were held, and their share of the band's sentenced dockets.  A band with no
    sentenced docket keeps one row with null type columns.

    Each input is first reduced to one row per docket (the sentence types of a
    docket become a set bounded by the number of types), so every join is
    between per-docket aggregates on the same key.  The sets are then
    outer-exploded and aggregated once per band and type, the first element of
    each docket carrying its band counts; band totals are a window over that
    small result (at most bands x types rows), so each input is scanned once.
    """
    if not edges or list(edges) != sorted(set(edges)):
        raise ValueError("band edges must be distinct and ascending")
    label, low, high = _bail_band(F.col("bail_amount"), tuple(edges))
    banded = bail_set(bail).select(DOCKET, label.alias("bail_band"), low.alias("band_low"),
                                   high.alias("band_high"))
    held = _held_dockets(cases, confinements).withColumn("_held", F.lit(1))
    types = (sentences.groupBy(DOCKET)
             .agg(F.collect_set(F.struct("sentence_type")).alias("_types")))
    band_keys = ["bail_band", "band_low", "band_high"]
    per_type = (banded.join(held, DOCKET, "left").join(types, DOCKET, "left")
                .select(*band_keys, F.coalesce("_held", F.lit(0)).alias("_held"),
                        F.posexplode_outer("_types").alias("_pos", "_t")))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    agg = (per_type.groupBy(*band_keys, F.col("_t.sentence_type").alias("sentence_type"),
                            F.col("_t").isNull().alias("_unsentenced"))
           .agg(F.sum(F.when(first, 1).otherwise(0)).alias("_d"),
                F.sum(F.when(first, F.col("_held")).otherwise(0)).alias("_h"),
                F.sum(F.when(F.col("_pos") == 0, 1).otherwise(0)).alias("_s"),
                F.count(F.lit(1)).alias("_n"), F.sum("_held").alias("_nh")))
    band = Window.partitionBy("bail_band")
    totals = agg.select(*band_keys, "sentence_type", "_unsentenced", "_n", "_nh",
                        F.sum("_d").over(band).cast("long").alias("n_dockets"),
                        F.sum("_h").over(band).cast("long").alias("n_unable_to_post"),
                        F.sum("_s").over(band).cast("long").alias("n_sentenced"))
    kept = totals.where(~F.col("_unsentenced") | (F.col("n_sentenced") == 0))
    typed = ~F.col("_unsentenced")
    n_type = F.when(typed, F.col("_n")).cast("long")
    return kept.select(*band_keys, "n_dockets", "n_unable_to_post",
                       (F.col("n_unable_to_post") / F.col("n_dockets")).alias("share_unable_to_post"),
                       "n_sentenced", "sentence_type", n_type.alias("n_type_dockets"),
                       F.when(typed, F.col("_nh")).cast("long").alias("n_type_unable_to_post"),
                       (n_type / F.col("n_sentenced")).alias("share_of_sentenced"))


def _held_dockets(cases: DataFrame, confinements: DataFrame) -> DataFrame:
    """Dockets whose originating docket has an 'Unable to Post Bail' confinement.

    The reason is compared trimmed and case-blind; one row per docket.
    """
    reason = F.lower(F.btrim(F.col("confinement_reason")))
    held_orig = (confinements.where(reason == UNABLE_TO_POST.lower())
                 .select(F.col(DOCKET).alias("originating_docket_number")).distinct())
    return (cases.select(DOCKET, "originating_docket_number")
            .join(held_orig, "originating_docket_number", "left_semi")
            .select(DOCKET).distinct())


def bail_authority_report(bail: DataFrame, cases: DataFrame, confinements: DataFrame) -> DataFrame:
    """Bail set by each issuing authority and how often its defendants were held.

    Per ``bail_action_authority``: the dockets it set bail on, exact box
    statistics of the largest amount it set per docket, and how many of those
    dockets' defendants could not post bail (see ``bail_to_outcome``).  Set
    actions without an amount count as dockets but not as amounts.

    Actions are reduced to one row per (authority, docket) first, so an
    authority with a third of all actions is split by docket across tasks;
    the box statistics bound each group's work by its distinct amounts.
    """
    per_docket = (bail.where(F.col("bail_action") == BAIL_SET)
                  .groupBy("bail_action_authority", DOCKET)
                  .agg(F.max("bail_set_amount").alias("amount")))
    flagged = (per_docket.join(_held_dockets(cases, confinements).withColumn("_held", F.lit(1)),
                               DOCKET, "left")
               .withColumn("_held", F.coalesce("_held", F.lit(0))))
    counts = (flagged.groupBy(F.col("bail_action_authority").alias("_authority"))
              .agg(F.count(F.lit(1)).alias("n_dockets"),
                   F.sum("_held").cast("long").alias("n_unable_to_post")))
    stats = box_stats(flagged, ["bail_action_authority"], "amount")
    joined = counts.join(stats, counts["_authority"].eqNullSafe(stats["bail_action_authority"]), "left")
    return joined.select(F.col("_authority").alias("bail_action_authority"), "n_dockets",
                         F.coalesce("n", F.lit(0)).cast("long").alias("n_amounts"),
                         "q1", "median", "q3", "whisker_low", "whisker_high",
                         F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
                         "n_unable_to_post",
                         (F.col("n_unable_to_post") / F.col("n_dockets")).alias("share_unable_to_post"))


def time_to_sentence(cases: DataFrame, sentences: DataFrame) -> DataFrame:
    """Days from a docket's filing to its first sentence, per county and filing year.

    A docket's filing date is the earliest over its case rows (its county the
    smallest, should rows disagree) and its first sentence the earliest
    sentence date.  Per county and filing year: exact box statistics of the
    days between them, their mean, and how many dockets were sentenced before
    they were filed (negative days, kept in every statistic).  Dockets without
    a filing date or a sentence are left out.

    Both sides are reduced to one row per docket before the join; the box
    statistics count rows per distinct day value, so no group is sorted whole.
    """
    filed = (cases.groupBy(DOCKET)
             .agg(F.min("filed_date").alias("_filed"), F.min("county").alias("county")))
    first = sentences.groupBy(DOCKET).agg(F.min("sentence_date").alias("_first"))
    days = (filed.join(first, DOCKET)
            .where(F.col("_filed").isNotNull() & F.col("_first").isNotNull())
            .select("county", F.year("_filed").alias("filed_year"),
                    F.datediff(F.to_date("_first"), F.col("_filed")).cast("double").alias("days")))
    groups = ["county", "filed_year"]
    extra = (days.groupBy(*groups)
             .agg(F.avg("days").alias("mean_days"),
                  F.sum(F.when(F.col("days") < 0, 1).otherwise(0)).cast("long").alias("n_before_filing"))
             .withColumnsRenamed({g: f"_{g}" for g in groups}))
    stats = box_stats(days, groups, "days")
    joined = stats.join(extra, [stats[g].eqNullSafe(extra[f"_{g}"]) for g in groups])
    return joined.select(*stats.columns, "mean_days", "n_before_filing")


def cross_court_confinements(cases: DataFrame, confinements: DataFrame) -> DataFrame:
    """Each case row with the confinements of its originating lower-court docket."""
    conf = confinements.select(F.col(DOCKET).alias("_conf_docket"), "confinement_type",
                               "confinement_reason", "confinement_date", "confinement_end_date")
    c = cases.select(DOCKET, "originating_docket_number")
    joined = c.join(conf, c["originating_docket_number"] == conf["_conf_docket"], "left")
    return joined.select(DOCKET, "originating_docket_number", "confinement_type",
                         "confinement_reason", "confinement_date", "confinement_end_date")


# ---------------------------------------------------------- counts, people


def payment_plan_summary(plans: DataFrame) -> DataFrame:
    """Plans and estimated distinct OTNs per payment frequency."""
    counted = approx_distinct_counts(plans, ["payment_plan_frequency"], "otn", "n_otn")
    return counted.orderBy(F.col("n").desc(), F.col("payment_plan_frequency").asc_nulls_first())


def approx_distinct_otn(cases: DataFrame) -> DataFrame:
    """Case rows and estimated distinct OTNs per county."""
    return approx_distinct_counts(cases, ["county"], "otn", "n_otn_approx", rows_col="n_rows")


def diversion_program_counts(diversions: DataFrame) -> DataFrame:
    """Admissions, distinct dockets and mean period per program type and year."""
    period = (F.col("program_period_years") * 12 + F.col("program_period_months")
              + F.col("program_period_days") / 30.0)
    return (diversions
            .groupBy("diversionary_program_type",
                     F.year("program_admission_date").cast("int").alias("admission_year"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.countDistinct(DOCKET).alias("n_dockets"),
                 F.avg(period).alias("avg_period_months")))


def pseudonymize_cases(cases: DataFrame, name_col: str = "defendant_name",
                       dob_col: str = "defendant_dob") -> DataFrame:
    """Replace name and birth date by an identifier; keep the birth month only."""
    keep = [F.col(c) if c != dob_col else birth_month(dob_col).alias(dob_col)
            for c in cases.columns if c != name_col]
    return cases.select(*keep, defendant_id_from_date(name_col, dob_col).alias("defendant_id"))


def defendant_repeat_dockets(cases: DataFrame) -> DataFrame:
    """Distinct dockets and counties, first and last filing, per defendant."""
    ids = cases.select(defendant_id_from_date("defendant_name", "defendant_dob").alias("defendant_id"),
                       DOCKET, "county", "filed_date").where(F.col("defendant_id").isNotNull())
    return (ids.groupBy("defendant_id")
            .agg(F.countDistinct(DOCKET).alias("n_dockets"),
                 F.countDistinct("county").alias("n_counties"),
                 F.min("filed_date").alias("first_filed"),
                 F.max("filed_date").alias("last_filed")))


def docket_groups(cases: DataFrame) -> DataFrame:
    """Consolidated matters: dockets linked by a shared OTN or originating docket."""
    links = (cases.select(DOCKET, F.concat(F.lit("otn:"), F.col("otn")).alias("key"))
             .unionByName(cases.select(DOCKET, F.concat(F.lit("orig:"),
                                                         F.col("originating_docket_number")).alias("key"))))
    comps = connected_components(links, entity=DOCKET, key="key",
                                 entities=cases.select(DOCKET))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component")
            .select(DOCKET, F.col("component").alias("group_id"), "group_size"))


# ------------------------------------------------------------------ jobs


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def money_owed_at(spark: SparkSession, folder: str) -> DataFrame:
    return money_owed(read_table(spark, folder, "financial_records"))


def county_money_owed_at(spark: SparkSession, folder: str) -> DataFrame:
    f, c = _t(spark, folder, "financial_records", "case_records")
    return county_money_owed(f, c)


def money_box_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    return money_box_stats(read_table(spark, folder, "financial_records"))


def approx_money_quantiles_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_money_quantiles(read_table(spark, folder, "financial_records"))


def bail_set_at(spark: SparkSession, folder: str) -> DataFrame:
    return bail_set(read_table(spark, folder, "bail_actions"))


def current_bail_at(spark: SparkSession, folder: str) -> DataFrame:
    return current_bail(read_table(spark, folder, "bail_actions"))


def docket_indicators_at(spark: SparkSession, folder: str) -> DataFrame:
    c, s, a, lc, d = _t(spark, folder, "case_records", "sentence_records", "attorney_records",
                        "lower_court_confinements", "diversion_records")
    return docket_indicators(c, s, a, lc, d)


def case_stats_frame(spark: SparkSession, folder: str) -> DataFrame:
    c, s, a, lc, d, f, b = _t(spark, folder, "case_records", "sentence_records", "attorney_records",
                              "lower_court_confinements", "diversion_records",
                              "financial_records", "bail_actions")
    return case_stats(c, s, a, lc, d, f, b)


def case_stats_at(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the case summary, write it as Parquet and return the stored table."""
    out = out_dir or fresh_dir(spark, "case_stats")
    case_stats_frame(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def unable_to_post_by_county_at(spark: SparkSession, folder: str) -> DataFrame:
    return unable_to_post_by_county(case_stats_frame(spark, folder))


def cross_court_confinements_at(spark: SparkSession, folder: str) -> DataFrame:
    c, lc = _t(spark, folder, "case_records", "lower_court_confinements")
    return cross_court_confinements(c, lc)


def payment_plan_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    return payment_plan_summary(read_table(spark, folder, "payment_plans"))


def approx_distinct_otn_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_otn(read_table(spark, folder, "case_records"))


def diversion_program_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return diversion_program_counts(read_table(spark, folder, "diversion_records"))


def pseudonymize_cases_at(spark: SparkSession, folder: str) -> DataFrame:
    return pseudonymize_cases(read_table(spark, folder, "case_records"))


def defendant_repeat_dockets_at(spark: SparkSession, folder: str) -> DataFrame:
    return defendant_repeat_dockets(read_table(spark, folder, "case_records"))


def docket_groups_at(spark: SparkSession, folder: str) -> DataFrame:
    return docket_groups(read_table(spark, folder, "case_records"))


def bail_to_outcome_at(spark: SparkSession, folder: str) -> DataFrame:
    c, s, b, lc = _t(spark, folder, "case_records", "sentence_records", "bail_actions",
                     "lower_court_confinements")
    return bail_to_outcome(c, s, b, lc)


def time_to_sentence_at(spark: SparkSession, folder: str) -> DataFrame:
    c, s = _t(spark, folder, "case_records", "sentence_records")
    return time_to_sentence(c, s)


def bail_authority_report_at(spark: SparkSession, folder: str) -> DataFrame:
    b, c, lc = _t(spark, folder, "bail_actions", "case_records", "lower_court_confinements")
    return bail_authority_report(b, c, lc)
