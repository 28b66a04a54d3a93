"""Returns to court and people under supervision: worked cases, and plain Python over the stored tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from docketlens.plans import outcomes, people
from docketlens.sources.tables import read_table
from test_people import plain_name

CASES = "docket_number string, county string, defendant_name string, defendant_dob date, filed_date date"
SENTENCES = ("docket_number string, sentence_type string, sentence_date timestamp_ntz, max_years double, "
             "max_months double, max_days double")


def sentence(docket, kind, day, months=0.0, years=0.0, days=0.0):
    """A made-up sentence row."""
    return docket, kind, datetime(*day, 15), years, float(months), float(days)


def test_share_returned_allows_for_short_observation(spark):
    born, day = date(1980, 1, 1), date(2020, 1, 1)
    # Made-up people: A is back after 10 days, B is seen for 20 days only, C is back after 30.
    cases = [("A1", "X", "A", born, day), ("A2", "X", "A", born, day + timedelta(40)),
             ("B1", "X", "B", born, day), ("C1", "X", "C", born, day), ("C2", "X", "C", born, day + timedelta(40))]
    first = {"A1": day + timedelta(30), "B1": day + timedelta(20), "C1": day + timedelta(10)}
    sentences = [sentence(d, "Fine", (t.year, t.month, t.day)) for d, t in first.items()] + [
        sentence("B1", "Jail", (2020, 1, 21))]
    found = outcomes.return_to_court_curves(spark.createDataFrame(cases * 2, CASES),
                                            spark.createDataFrame(sentences * 2, SENTENCES)).collect()
    assert sorted((r.sentence_type, r.days, r.n_at_risk, r.n_returned, round(r.share_returned, 12)) for r in found) == [
        ("Fine", 10, 3, 1, round(1 / 3, 12)), ("Fine", 30, 1, 1, 1.0)]


def test_returns_move_each_filing_few_times(spark, capsys):
    day = date(2020, 1, 1)
    cases = spark.createDataFrame([("A", "X", "Doe, Jan", day, day)], CASES)  # made up
    sentences = spark.createDataFrame([sentence("A", "Fine", (2020, 1, 2))], SENTENCES)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for tables too large to broadcast
    try:
        outcomes.return_to_court_curves(cases, sentences).explain()
    finally:
        spark.conf.set(limit, before)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 10


def test_people_are_counted_once_per_month(spark):
    born = date(1980, 1, 1)
    # Made-up people.
    cases = [("A", "X", "Doe, Jan", born, None), ("B", "Y", "DOE,  JAN", born, None), ("C", "X", "Roe", born, None),
             ("D", "X", "Poe", None, None)]
    sentences = [sentence("A", "Probation", (2021, 1, 1), 2), sentence("A", "Parole", (2021, 1, 15), 2),
                 sentence("B", "Probation", (2021, 2, 1), 1), sentence("C", "Probation", (2021, 1, 31), 1, days=14),
                 sentence("D", "Parole", (2021, 1, 1), 9), sentence("C", "Jail", (2021, 4, 30), 9),
                 sentence("C", "Parole", (2021, 3, 31), 900)]
    found = outcomes.supervision_population(spark.createDataFrame(cases * 2, CASES),
                                            spark.createDataFrame(sentences * 2, SENTENCES)).collect()
    assert sorted((r.month.month, r.county or "", r.n_people, r.n_probation, r.n_parole) for r in found) == [
        (1, "", 1, 1, 0), (1, "X", 1, 1, 0), (2, "", 2, 2, 1), (2, "X", 2, 2, 1), (2, "Y", 1, 1, 0),
        (3, "", 1, 0, 1), (3, "X", 1, 0, 1), (4, "", 1, 0, 1), (4, "X", 1, 0, 1)]


def later(day: date, months: int) -> date:
    """The date some calendar months later, or the last of that month."""
    years, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    for last in (day.day, 30, 29, 28):
        try:
            return date(years, month + 1, min(day.day, last))
        except ValueError:
            continue
    raise AssertionError


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_outcomes_equal_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    cases = [r for r in read_table(spark, folder, "case_records").collect() if r.defendant_dob is not None]
    rows = read_table(spark, folder, "sentence_records").collect()
    places, latest = defaultdict(set), max(r.sentence_date for r in rows).date()
    for c in cases:
        places[c.docket_number] |= {(c.county, c.defendant_dob, plain_name(c.defendant_name)),
                                    (None, c.defendant_dob, plain_name(c.defendant_name))}
    held = defaultdict(lambda: (set(), set()))
    for s in rows:
        if s.sentence_type not in ("Probation", "Parole") or None in (s.max_years, s.max_months, s.max_days):
            continue
        start = s.sentence_date.date()
        end = later(start, int(round(s.max_years * 12) + s.max_months + round(s.max_days / 30)))
        month = start if start.day == 1 else later(start.replace(day=1), 1)
        while month < end and month <= latest:
            for county, *person in places[s.docket_number]:
                held[month, county][s.sentence_type == "Parole"].add(tuple(person))
            month = later(month, 1)
    expected = {(m, c, len(a | b), len(a), len(b)) for (m, c), (a, b) in held.items()}
    found = outcomes.supervision_population_at(spark, folder).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected

    types = {(r.docket_number, r.sentence_type) for r in rows}
    times = defaultdict(list)
    for r in people.next_case_after_sentence_at(spark, folder).collect():
        for docket, kind in types:
            if docket == r.docket_number:
                times[kind].append((r.days_observed if r.days_to_next is None else r.days_to_next, r.days_to_next))
    expected = {}
    for kind, seen in times.items():
        away = 1.0
        for day in sorted({back for _, back in seen if back is not None}):
            at_risk, back = sum(t >= day for t, _ in seen), sum(b == day for _, b in seen)
            away *= 1 - back / at_risk
            expected[kind, day] = (at_risk, back, pytest.approx(1 - away))
    found = outcomes.return_to_court_curves_at(spark, folder).collect()
    assert {(r.sentence_type, r.days): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)
