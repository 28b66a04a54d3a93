"""Column expressions: text rendering, names, durations, pseudonyms."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from docketlens.functions.durations import duration_hours, duration_whole_months, duration_years
from docketlens.functions.render import double_text
from docketlens.functions.text import blank_to_null, sentence_case, snake_case
from docketlens.operators.distinct import approx_distinct_counts


def test_double_text_shortest_without_exponent(spark):
    values = [15.78, 0.0, 25000.0, 1e7, 1.5e-5, -3.0, 123456789.25, 1e30, None, 2.5e-12,
              1.5e-20, -2.5e21, 1.7976931348623157e308, 5e-324, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(double_text(F.col("v"))).collect()]
    assert got[:8] == ["15.78", "0.0", "25000.0", "10000000.0", "0.000015", "-3.0",
                       "123456789.25", "1" + "0" * 30 + ".0"]
    assert got[8] is None
    assert got[9:12] == ["0.0000000000025", "0.000000000000000000015", "-2500000000000000000000.0"]
    assert [float(text) for text in got[12:14]] == values[12:14] and "E" not in "".join(got[12:14])
    assert got[14] == "Infinity"


def test_snake_case_expression(spark):
    names = ["CPCMS_SentenceData", "DefendantDOB", "OTN", "SubSection", "HTMLParser", "Max2Days"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(snake_case("n")).collect()]
    assert got == ["cpcms_sentence_data", "defendant_dob", "otn", "sub_section", "html_parser",
                   "max2_days"]


def test_durations(spark):
    rows = [(1.0, 6.0, 0.0, 0.0), (1.0, 6.0, 0.0, None)]
    df = spark.createDataFrame(rows, "max_years double, max_months double, max_days double, max_hours double")
    got = df.select(duration_hours("max").alias("h"), duration_years("max").alias("y")).collect()
    assert got[0].h == 13080.0 and abs(got[0].y - 1.4931507) < 1e-6
    assert got[1].h is None and got[1].y is None
    days = spark.createDataFrame([(0.0, 0.0, d) for d in (15.0, 21.0, 45.0, 75.0)],
                                 "min_years double, min_months double, min_days double")
    assert [r[0] for r in days.select(duration_whole_months("min")).collect()] == [0, 1, 2, 2]


def test_text_cleaning(spark):
    rows = [("  NA ",), ("\t x y \n",), ("",), ("SOME RULES",)]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r) for r in df.select(blank_to_null("t"), sentence_case("t")).collect()]
    assert [g[0] for g in got] == [None, "x y", None, "SOME RULES"]
    assert got[3][1] == "Some rules"


def test_distinct_counts_of_small_groups_are_exact(spark):
    rows = [("a", "x"), ("a", "x"), ("a", ""), ("a", None), (None, "y"), ("b", None)]
    rows += [("c", str(i % 5000)) for i in range(10000)]
    got = approx_distinct_counts(spark.createDataFrame(rows, "g string, v string"), ["g"], "v", "d").collect()
    assert {tuple(r) for r in got} == {("a", 4, 2), (None, 1, 1), ("b", 1, 0), ("c", 10000, 5000)}
