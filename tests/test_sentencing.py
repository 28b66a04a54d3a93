"""Sentencing analyses against DuckDB statements of their results."""

from __future__ import annotations

import pytest
from docketlens.plans import sentencing as s

JOBS = {
    "penalty_by_gender": s.penalty_by_gender_at,
    "judge_race_counts": s.judge_race_counts_at,
    "judge_gender_counts": s.judge_gender_counts_at,
    "judge_zip_counts": s.judge_zip_counts_at,
    "case_sentences": s.case_sentences_at,
    "county_counts": s.county_counts_at,
    "judge_counts": s.judge_counts_at,
    "offense_descriptions": s.offense_descriptions_at,
    "statute_dispositions": s.statute_dispositions_at,
    "supervision_lengths": s.supervision_lengths_at,
    "judge_supervision_report": s.judge_supervision_report_at,
    "judge_length_spread": s.judge_length_spread_at,
    "judge_length_by_year": s.judge_length_by_year_at,
    "judge_yearly_counts": s.judge_yearly_counts_at,
    "offense_judge_demographics": s.offense_judge_demographics_at,
    "sentence_length_months": s.sentence_length_months_at,
    "top_k_values": s.top_k_values_at,
    "judge_list_per_docket": s.judge_list_per_docket_at,
    "judge_plea_rates": s.judge_plea_rates_at,
    "distinct_values": s.distinct_races_at,
    "supervision_length_trend": s.supervision_length_trend_at,
    "representation_plea_rates": s.representation_plea_rates_at,
}


def test_adjusted_lengths_compare_equal_offenses(spark):
    # Judge A only hears thefts, which get 10 months on average; judge B also hears a longer offense.
    lengths = [("D1", 1.0, "A", "Jail", 8.0), ("D2", 1.0, "B", "Jail", 12.0), ("D3", 1.0, "B", "Jail", 60.0),
               ("D3", 2.0, "B", "Jail", None), ("D4", 1.0, "B", "Fine", 0.0), ("D5", 1.0, "A", "Jail", 99.0)]
    sentences = spark.createDataFrame(
        [(d, n, judge, kind, 0.0, months, 0.0, text) for d, n, judge, kind, months in lengths for text in "xy"],
        "docket_number string, offense_sequence_number double, disposing_judge string, sentence_type string, "
        "max_years double, max_months double, max_days double, sentence_conditions string")
    cases = spark.createDataFrame([("D1", "X"), ("D2", "X"), ("D2", "X"), ("D2", None), ("D3", "X"), ("D4", "X")],
                                  "docket_number string, defendant_race string")
    offenses = spark.createDataFrame(
        [("D1", 1.0, "18", "10"), ("D2", 1.0, "18", "10"), ("D3", 1.0, "18", "20"), ("D3", 2.0, "18", "20"),
         ("D4", 1.0, "18", "10"), ("D5", 1.0, "CO", "10")] * 2,
        "docket_number string, offense_sequence_number double, title string, section string").selectExpr(
        "*", "cast(null as string) as sub_section")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in s.adjusted_sentence_lengths(sentences, cases, offenses).collect()}
    theft = (8 + 12 + 12) / 3
    assert found[("A", "Jail", "X")] == pytest.approx((1, 8.0, theft, 8 / theft))
    assert found[("B", "Jail", "X")] == pytest.approx((2, 36.0, (theft + 60) / 2, 72 / (theft + 60)))
    assert found[("B", "Jail", None)] == pytest.approx((1, 12.0, theft, 12 / theft))
    assert found[("B", "Fine", "X")] == (1, 0.0, 0.0, None) and len(found) == 4
