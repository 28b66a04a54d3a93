"""Released case summaries: a worked case, and the promise that nobody stands out."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from docketlens.plans import cases as case_plans
from docketlens.plans.release import DETAILS, public_case_release, public_case_release_at
from test_people import plain_name


def test_details_get_coarser_until_enough_people_share_them(spark, scratch_dir):
    # Made-up people: (docket, name, ZIP code, age at arrest, county).
    people = [("A", "Ann", "15001-22", 31, "X"), ("B", "Bob", "15001", 31, "X"),
              ("C", "Cy", "15001", 35, "X"), ("C2", "CY", "15001", 35, "X"), ("D", "Di", "15099", 38, "X"),
              ("E", "Ed", "16001", 50, "X"), ("F", "Flo", None, 9, "X"), ("G", "Gus", "15001", 31, "Y")]
    cases = spark.createDataFrame(
        [(d, None, name, date(1970, 1, 1), date(1970 + age, 6, 1), county, "Male", None, z)
         for d, name, z, age, county in people],
        "docket_number string, originating_docket_number string, defendant_name string, defendant_dob date, "
        "arrest_date date, county string, defendant_gender string, defendant_race string, defendant_zip_code string")
    dockets = [p[0] for p in people]
    found = public_case_release(
        cases, spark.createDataFrame([(d, datetime(2021, 1, 1), "x", "Probation") for d in dockets],
                                     "docket_number string, sentence_date timestamp_ntz, case_disposition string, sentence_type string"),
        spark.createDataFrame([(d, "Private") for d in dockets], "docket_number string, representation_type string"),
        spark.createDataFrame([], "docket_number string, confinement_reason string"),
        spark.createDataFrame([], "docket_number string"), os.path.join(scratch_dir, "released"), k=2).collect()
    assert Counter(tuple(r[c] for c in ("level", "county", "age", "zip_code")) for r in found) == {
        (1, "X", 31, "15001"): 2, (2, "X", 30, "150"): 3, (3, "X", None, None): 2}
    assert {r.probation_eligible_ind for r in found} == {1}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_released_rows_equal_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = case_plans.case_stats_frame(spark, folder).where("age_at_arrest is not null").collect()
    # The summary has no names, so they are looked up by the columns that it copies.
    known = spark.read.parquet(f"{folder}/case_records.parquet").where("defendant_dob is not null").collect()
    names = defaultdict(set)
    for c in known:
        key = (c.docket_number, c.otn, c.arrest_date, c.county, c.defendant_gender, c.defendant_race, c.defendant_zip_code)
        names[key].add((c.defendant_dob, plain_name(c.defendant_name)))
    tried, expected = rows, Counter()
    for level in (1, 2, 3):
        def details(r, level=level):
            age, code = int(r.age_at_arrest // 1), r.defendant_zip_code
            age, code = [(age, code and code[:5]), (age // 10 * 10, code and code[:3]), (None, None)][level - 1]
            return r.county, r.defendant_gender, r.defendant_race, age, code

        sharing = defaultdict(set)
        for r in tried:
            sharing[details(r)] |= names[r.docket_number, r.otn, r.arrest_date, r.county, r.defendant_gender,
                                         r.defendant_race, r.defendant_zip_code]
        expected.update((level, *details(r), *[r[c] for c in case_plans.INDICATORS])
                        for r in tried if len(sharing[details(r)]) >= 5)
        tried = [r for r in tried if len(sharing[details(r)]) < 5]
    found = public_case_release_at(spark, folder)
    assert found.columns == ["level", *DETAILS, *case_plans.INDICATORS]
    assert Counter(map(tuple, found.collect())) == expected
