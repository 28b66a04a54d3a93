"""People over time: hand-worked cases, and plain Python over the stored tables."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from docketlens.plans import people
from docketlens.sources.tables import read_table

CASES = ("docket_number string, originating_docket_number string, defendant_name string, defendant_dob date, "
         "filed_date date, arrest_date date, initiation_date date")
SENTENCES = "docket_number string, sentence_type string, sentence_date timestamp_ntz"
HELD = ("docket_number string, confinement_reason string, confinement_date date, confinement_end_date date")


def case(docket, name="Doe, Jan", born=date(1980, 1, 2), filed=date(2020, 1, 1), origin=None):
    """A made-up case row."""
    return docket, origin, name, born, filed, None, None


def plain_name(name: str) -> str:
    split = unicodedata.normalize("NFD", name.upper().lower())
    return " ".join("".join(c for c in split if not unicodedata.category(c).startswith("M")).split())


def test_names_match_without_case_accents_and_spacing(spark):
    # Made-up names.
    same = ["Müller, José", "MÜLLER, JOSÉ", " muller,  jose ", "Müller, José"]
    other = ["Müller, José A", "Muller Jose", "Møller, José"]
    rows = [case(f"D{i}", name) for i, name in enumerate(same + other)] + [
        case("D0", same[0]), case("D9", same[0], date(1980, 1, 3)), case("D10", same[0], None),
        case("D11", "Strauß"), case("D12", "STRAUSS")]
    found = [r.asDict() for r in people.link_defendants(spark.createDataFrame(rows, CASES)).collect()]
    assert len({r["defendant_id"] for r in found}) == len(found) == 10
    groups = defaultdict(set)
    for r in found:
        groups[r["person_id"], r["n_spellings"], r["n_dockets"]].add(r["defendant_id"])
    assert sorted((n, m, len(ids)) for (_, n, m), ids in groups.items()) == [
        (1, 1, 1), (1, 1, 1), (1, 1, 1), (1, 1, 1), (2, 2, 2), (4, 4, 4)]
    assert all(person == min(ids) for (person, _, _), ids in groups.items())


def test_next_case_skips_the_same_docket(spark):
    day = [date(2020, 1, 1) + timedelta(n) for n in range(100)]
    cases = [case("A", filed=day[0]), case("A", filed=day[20]), case("A", filed=day[30]), case("B", filed=day[40]),
             case("B", "DOE, JAN", filed=day[40]), case("C", "Roe, Jo", filed=day[90]), case("A", "Roe, Jo", filed=day[5])]
    sentences = [("A", "Probation", datetime(2020, 1, 11, 9)), ("A", "Jail", datetime(2020, 3, 1)),
                 ("B", "Jail", datetime(2020, 2, 10)), ("C", "Fine", datetime(2021, 1, 1)), ("X", "Fine", datetime(2020, 1, 1))]
    found = people.next_case_after_sentence(
        spark.createDataFrame(cases * 2, CASES), spark.createDataFrame(sentences * 2, SENTENCES)).collect()
    assert sorted((r.docket_number, r.sentence_types, r.next_filed_date, r.days_to_next, r.days_observed)
                  for r in found) == sorted([
        ("A", "Jail; Probation", day[40], 30, 80), ("A", "Jail; Probation", day[90], 80, 80),
        ("B", "Jail", None, None, 50), ("C", "Fine", None, None, -276)], key=lambda r: (r[0], r[1], str(r[2])))


def test_next_case_with_missing_values(spark):
    day = [date(2020, 1, 1) + timedelta(n) for n in range(100)]
    # Made-up rows: dockets, names, birth dates, filing dates, sentence types and days are missing.
    cases = [case("A", filed=day[0]), case("A", filed=None), case(None, filed=day[20]), case("A", filed=day[30]),
             case("B", None), case("B", born=None), case("B", " ", filed=day[50]), case("C", "Roe", filed=day[40]),
             case("D", "Roe", filed=day[60])]
    sentences = [("A", None, datetime(2020, 1, 11)), ("B", "Jail", datetime(2020, 1, 11)), ("C", "Fine", None),
                 ("D", "Fine", datetime(2020, 1, 11)), (None, "Fine", datetime(2020, 1, 11))]
    found = people.next_case_after_sentence(
        spark.createDataFrame(cases * 2, CASES), spark.createDataFrame(sentences * 2, SENTENCES)).collect()
    assert all(r.person_id for r in found)
    assert sorted((r.docket_number, r.sentence_types, r.next_filed_date, r.days_to_next, r.days_observed)
                  for r in found) == [
        ("A", "", day[20], 10, 50), ("B", "Jail", None, None, 50), ("C", "Fine", day[60], None, None),
        ("D", "Fine", day[40], 30, 50)]


def test_overlapping_confinements_count_once(spark):
    def march(n):
        return date(2021, 3, n)

    cases = spark.createDataFrame(
        [case("A", origin="M1"), case("A", origin="M2"), case("B", origin="M3"), case("C", origin="M4")] * 2, CASES)
    sentences = spark.createDataFrame(
        [(d, "Fine", datetime(2021, 4, 1, 8)) for d in "AAB"] + [("A", "Fine", datetime(2022, 1, 1))], SENTENCES)
    held = spark.createDataFrame(
        [("M1", None, march(1), march(10)), ("M2", people.UNABLE_TO_POST, march(5), march(20)),
         ("M2", "unable to post bail ", march(25), march(25)), ("M1", people.UNABLE_TO_POST, march(30), None),
         ("M1", "x", march(31), march(2)), ("M3", "x", date(2021, 4, 1), None), ("M9", "x", march(1), None)] * 2, HELD)
    found = people.days_held_before_sentence(cases, sentences, held).collect()
    assert sorted(tuple(r) for r in found) == [("A", date(2021, 4, 1), 21, 17), ("B", date(2021, 4, 1), 0, 0)]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_people_equal_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    cases = [r.asDict() for r in read_table(spark, folder, "case_records").collect()]
    sentences = [r.asDict() for r in read_table(spark, folder, "sentence_records").select(
        "docket_number", "sentence_type", "sentence_date").distinct().collect()]
    held = [r.asDict() for r in read_table(spark, folder, "lower_court_confinements").distinct().collect()]
    first, types, filings, origins = {}, defaultdict(set), defaultdict(set), defaultdict(set)
    for s in sentences:
        if s["sentence_date"] is not None:
            day = s["sentence_date"].date()
            first[s["docket_number"]] = min(first.get(s["docket_number"], day), day)
        types[s["docket_number"]].add(s["sentence_type"])
    for c in cases:
        origins[c["docket_number"]].add(c["originating_docket_number"])
        if c["defendant_dob"] is not None:
            filings[c["defendant_dob"], plain_name(c["defendant_name"])].add((c["docket_number"], c["filed_date"]))
    last = max(c["filed_date"] for c in cases)
    expected = []
    for own in filings.values():
        for docket in {d for d, _ in own} & set(first):
            after = [day for d, day in own if d != docket and day > first[docket]]
            expected.append((docket, "; ".join(sorted(types[docket])), first[docket], min(after, default=None),
                             (min(after) - first[docket]).days if after else None, (last - first[docket]).days))
    found = people.next_case_after_sentence_at(spark, folder).drop("person_id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))

    by_origin, expected = defaultdict(list), []
    for h in held:
        by_origin[h["docket_number"]].append(h)
    for docket in set(origins) & set(first):
        days = [set(), set()]
        for h in (h for origin in origins[docket] if origin for h in by_origin[origin]):
            end = min(h["confinement_end_date"] or first[docket], first[docket])
            covered = {h["confinement_date"] + timedelta(n) for n in range((end - h["confinement_date"]).days)}
            days[0] |= covered
            days[1] |= covered if h["confinement_reason"] == people.UNABLE_TO_POST else set()
        expected.append((docket, first[docket], len(days[0]), len(days[1])))
    assert sorted(map(tuple, people.days_held_before_sentence_at(spark, folder).collect())) == sorted(expected)


def test_timeline_numbers_distinct_days(spark):
    day = [date(2020, 5, n) for n in range(1, 9)]
    cases = spark.createDataFrame([("A", "M1", "Doe", None, day[2], day[0], day[0]),
                                   ("A", "M1", "Doe", None, day[2], None, day[0])], CASES)
    held = spark.createDataFrame([("M1", None, day[0], day[3]), ("A", "x", day[1], None)], HELD)
    found = people.docket_timeline(
        cases, spark.createDataFrame([("A", day[3], "Set")] * 2, "docket_number string, bail_action_date date, bail_action string"),
        held, spark.createDataFrame([("B", day[1], "ARD")], "docket_number string, program_admission_date date, "
                                    "diversionary_program_type string"),
        spark.createDataFrame([("A", None, "Guilty"), ("A", day[5], "Guilty")], "docket_number string, "
                              "offense_disposition_date date, offense_disposition string"),
        spark.createDataFrame([("A", "Fine", datetime(2020, 5, 6, 23, 59))], SENTENCES)).collect()
    assert sorted((r.docket_number, r.step, r.event, r.detail or "", r.event_date.day) for r in found) == [
        ("A", 1, "arrest", "", 1), ("A", 1, "confinement", "", 1), ("A", 1, "initiation", "", 1),
        ("A", 2, "filing", "", 3), ("A", 3, "bail", "Set", 4), ("A", 3, "release", "", 4),
        ("A", 4, "disposition", "Guilty", 6), ("A", 4, "sentence", "Fine", 6), ("B", 1, "diversion", "ARD", 2)]
