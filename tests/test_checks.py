"""Catalog checks against a statement of their counts, and the rows set aside."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime

import pytest

from compare import assert_same_rows
from docketlens.plans import checks
from docketlens.plans.reference_sql import query_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_counts_equal_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(checks.catalog_checks_at(spark, folder), folder, query_sql("catalog_checks"))


def test_failing_rows_are_set_aside_as_they_are(spark, scratch_dir):
    length = "min_years double, min_months double, min_days double, max_years double, max_months double, max_days double"
    # Made-up rows: B has no case, A was sentenced before its filing and for longer than the maximum.
    sentences = spark.createDataFrame(
        [("A", 1.0, datetime(2020, 1, 1, 23), 1.0, 0.0, 0.0, 0.0, 11.0, 14.0), ("A", 1.0, datetime(2020, 1, 2), *[None] * 6),
         ("B", 1.0, datetime(2019, 1, 1), *[0.0] * 6), ("B", 1.0, datetime(2019, 1, 1), *[0.0] * 6)],
        f"docket_number string, offense_sequence_number double, sentence_date timestamp_ntz, {length}")
    cases = spark.createDataFrame(
        [("A", "M", date(2020, 1, 2), date(2020, 1, 3), date(1900, 1, 1)), ("A", None, date(2020, 2, 2), None, None)],
        "docket_number string, originating_docket_number string, filed_date date, arrest_date date, defendant_dob date")
    held = spark.createDataFrame([("M", date(2020, 1, 2), None), ("N", date(2020, 1, 2), date(2020, 1, 1))],
                                 "docket_number string, confinement_date date, confinement_end_date date")
    money = spark.createDataFrame([(0.3, -0.1, 0.1, 0.0, 0.1), (5.0, None, 0.0, 0.0, 4.0), (5.0, 0.0, 0.0, 1.0, 5.0)],
                                  "assessed_amount double, adjusted_amount double, payment_amount double, "
                                  "non_monetary_payment_amount double, balance double")
    offenses = sentences.where("docket_number = 'A'").select("docket_number", "offense_sequence_number")
    out = os.path.join(scratch_dir, "checks")
    found = {r.check_name: (r.n_rows, r.n_failed)
             for r in checks.catalog_checks(sentences, cases, offenses, held, money, out).collect()}
    assert found == {"no_case": (4, 2), "no_offense": (4, 2), "before_filing": (4, 1), "min_above_max": (4, 1),
                     "arrest_after_filing": (2, 1), "placeholder_birth": (2, 1), "no_upper_case": (2, 1),
                     "end_before_start": (2, 1), "wrong_balance": (3, 1)}
    aside = spark.read.parquet(os.path.join(out, "sentence_records")).where("check_name = 'no_case'").drop("check_name")
    assert aside.columns == sentences.columns
    assert Counter(map(tuple, aside.collect())) == Counter(map(tuple, sentences.where("docket_number = 'B'").collect()))
