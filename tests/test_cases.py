"""Case summaries against DuckDB statements, brute force and tolerances."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows, normalized
from docketlens.plans import cases as c
from docketlens.plans.reference_sql import query_sql

JOBS = {
    "money_owed": c.money_owed_at,
    "county_money_owed": c.county_money_owed_at,
    "bail_set": c.bail_set_at,
    "bail_to_outcome": c.bail_to_outcome_at,
    "time_to_sentence": c.time_to_sentence_at,
    "bail_authority_report": c.bail_authority_report_at,
    "current_bail": c.current_bail_at,
    "cross_court_confinements": c.cross_court_confinements_at,
    "diversion_program_counts": c.diversion_program_counts_at,
    "money_box_stats": c.money_box_stats_at,
    "pseudonymize_cases": c.pseudonymize_cases_at,
    "defendant_repeat_dockets": c.defendant_repeat_dockets_at,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(JOBS[name](spark, folder), folder, query_sql(name))


def test_money_owed_example(spark):
    rows = [("D1", "Fines", 100.0, -20.0, 1.0), ("D1", "Restitution", 50.0, None, 2.0),
            ("D1", "Costs/Fees", 30.0, 0.0, 3.0), ("D2", "Fines", 5.0, None, None)]
    df = spark.createDataFrame(rows, "docket_number string, assessment_category string, "
                                     "assessed_amount double, adjusted_amount double, balance double")
    got = {r.docket_number: (r.total_money_owed, r.current_balance) for r in c.money_owed(df).collect()}
    assert got == {"D1": (80.0, 3.0), "D2": (None, None)}


def test_docket_indicators_example(spark):
    # D1 meets every condition on one row or another; D2 meets none, because texts
    # compare exactly and D2's lower-court docket belongs to nobody; D3 has no attorney.
    def frame(rows, columns):
        return spark.createDataFrame(rows, ", ".join(f"{x} string" for x in columns.split()))

    cases = frame([("D1", "M1"), ("D1", "M2"), ("D1", "M2"), ("D2", None), ("D3", "M2")],
                  "docket_number originating_docket_number")
    sentences = frame([("D1", "2020-05-01", "Guilty Plea - Negotiated", "Confinement"),
                       ("D1", "2019-05-01", None, "Probation"), ("D1", "2019-05-01", None, "Probation"),
                       ("D2", "2021-01-02", "guilty plea - negotiated", None),
                       ("D3", "2021-01-02", None, "Probation")],
                      "docket_number sentence_date case_disposition sentence_type")
    attorneys = frame([("D1", "Private"), ("D1", "Public Defender"), ("D2", "Private")],
                      "docket_number representation_type")
    confinements = frame([("M2", "Unable to Post Bail"), ("M9", "Unable to Post Bail"),
                          ("M1", "unable to post bail ")], "docket_number confinement_reason")
    diversions = frame([("D1",), ("D1",)], "docket_number")
    got = c.docket_indicators(cases, sentences, attorneys, confinements, diversions).collect()
    assert sorted(map(tuple, got)) == [("D1", "2019-05-01", 1, 1, 1, 1, 1),
                                       ("D2", "2021-01-02", 0, 0, 0, 0, 0)]


def test_box_stats_example(spark):
    from docketlens.operators.box_stats import box_stats
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0, None)], "g string, v double")
    r = box_stats(df, ["g"], "v").collect()[0]
    assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers) == (
        5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)


def _exact(folder, sql):
    return {r[0]: r[1:] for r in duckdb_rows(folder, sql)[1]}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_payment_plan_summary_within_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = _exact(folder, "SELECT payment_plan_frequency, count(*), count(DISTINCT otn) "
                           "FROM payment_plans GROUP BY 1")
    got = c.payment_plan_summary_at(spark, folder).collect()
    assert len(got) == len(exact)
    ns = [r.n for r in got]
    assert ns == sorted(ns, reverse=True)
    for r in got:
        n, d = exact[r.payment_plan_frequency]
        assert r.n == n
        assert r.n_otn == d if d < 100 else abs(r.n_otn - d) <= 0.1 * d


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_otn_within_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = _exact(folder, "SELECT county, count(*), count(DISTINCT otn) FROM case_records GROUP BY 1")
    got = c.approx_distinct_otn_at(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r.county]
        assert r.n_rows == n
        assert r.n_otn_approx == d if d < 100 else abs(r.n_otn_approx - d) <= 0.1 * d


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_money_quantiles_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    _, rows = duckdb_rows(folder, "SELECT assessment_type, list(balance ORDER BY balance) "
                                  "FROM financial_records WHERE balance IS NOT NULL GROUP BY 1")
    values = dict(rows)
    got = c.approx_money_quantiles_at(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        vs = values[r.assessment_type]
        assert r.n == len(vs)
        tol = max(1, 0.01 * len(vs))
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks, (r.assessment_type, q)
            assert min(abs(k - p * len(vs)) for k in ranks) <= tol + 1


def _union_find_groups(folder):
    _, rows = duckdb_rows(folder, "SELECT docket_number, otn, originating_docket_number FROM case_records")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for docket, otn, orig in rows:
        find(("d", docket))
        for key in (("o", otn), ("m", orig)):
            if key[1] is not None:
                union(("d", docket), first.setdefault(key, ("d", docket)))
    members = {}
    for node in list(parent):
        if node[0] == "d":
            members.setdefault(find(node), []).append(node[1])
    out = {}
    for group in members.values():
        gid = min(group)
        for d in group:
            out[d] = (gid, len(group))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_docket_groups_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = _union_find_groups(folder)
    got = {r.docket_number: (r.group_id, r.group_size) for r in c.docket_groups_at(spark, folder).collect()}
    assert got == expected


def test_box_stats_of_large_groups(spark):
    import numpy as np

    from docketlens.operators.box_stats import box_stats
    rng = np.random.default_rng(2)
    groups = {None: rng.normal(0, 50, 30_000).round(1), "b": rng.normal(5, 1, 7),
              "mostly one": np.append(np.full(9_000, 7.0), np.arange(1000.0))}
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double")
    found = {r.g: r for r in box_stats(rows, ["g"], "v").collect()}
    for g, values in groups.items():
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inside = values[(values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))]
        assert tuple(found[g])[2:] == pytest.approx(
            (q1, median, q3, inside.min(), inside.max(), len(values) - len(inside)))
    # 9,001 of 10,000 values are 7, so both quartiles are 7 and all else lies outside.
    one = found["mostly one"]
    assert (one.n, one.q1, one.median, one.q3, one.n_outliers) == (10_000, 7.0, 7.0, 7.0, 999)


def test_bail_to_outcome_example(spark):
    bail = spark.createDataFrame(
        [("D1", "Set", 500.0), ("D1", "Set", 2000.0), ("D2", "Set", None), ("D3", "Set", -5.0),
         ("D4", "Set", 150000.0), ("D5", "Revoke", 10.0), ("D6", "Set", 999.0)],
        "docket_number string, bail_action string, bail_set_amount double")
    cases = spark.createDataFrame([("D1", "M1"), ("D1", "M1"), ("D2", "M2"), ("D4", "M4"), ("D6", None)],
                                  "docket_number string, originating_docket_number string")
    conf = spark.createDataFrame([("M1", "unable to post bail "), ("M2", "Other"), ("M4", None)],
                                 "docket_number string, confinement_reason string")
    sent = spark.createDataFrame([("D1", "Probation"), ("D1", "Probation"), ("D1", None), ("D2", "Parole"),
                                  ("D5", "Probation"), ("D6", "Parole")],
                                 "docket_number string, sentence_type string")
    rows = {(r.bail_band, r.sentence_type): (r.n_dockets, r.n_unable_to_post, r.n_sentenced,
                                             r.n_type_dockets, r.n_type_unable_to_post)
            for r in c.bail_to_outcome(cases, sent, bail, conf).collect()}
    assert rows == {
        ("0-1000", "Parole"): (1, 0, 1, 1, 0),
        ("1000-5000", "Probation"): (1, 1, 1, 1, 1),
        ("1000-5000", None): (1, 1, 1, 1, 1),
        ("unknown", "Parole"): (1, 0, 1, 1, 0),
        ("below 0", None): (1, 0, 0, None, None),
        ("100000+", None): (1, 0, 0, None, None),
    }


def test_time_to_sentence_example(spark):
    import datetime as dt
    d = dt.date
    cases = spark.createDataFrame(
        [("D1", "X", d(2020, 1, 10)), ("D1", "X", d(2020, 1, 1)), ("D2", "X", d(2020, 3, 1)),
         ("D3", "X", None), ("D4", "X", d(2020, 5, 1)), ("D5", None, d(2021, 1, 1))],
        "docket_number string, county string, filed_date date")
    ts = dt.datetime
    sent = spark.createDataFrame(
        [("D1", ts(2020, 1, 11, 9)), ("D1", ts(2020, 2, 1)), ("D2", ts(2020, 2, 20)),
         ("D3", ts(2020, 1, 1)), ("D5", ts(2021, 1, 3, 23, 59))],
        "docket_number string, sentence_date timestamp")
    got = {(r.county, r.filed_year): (r.n, r.median, r.mean_days, r.n_before_filing)
           for r in c.time_to_sentence(cases, sent).collect()}
    assert got == {("X", 2020): (2, 0.0, 0.0, 1), (None, 2021): (1, 2.0, 2.0, 0)}


def test_bail_authority_report_example(spark):
    bail = spark.createDataFrame(
        [("A", "D1", "Set", 100.0), ("A", "D1", "Set", 300.0), ("A", "D2", "Set", None),
         ("A", "D3", "Change", 50.0), (None, "D3", "Set", 10.0), ("B", "D4", "Set", None)],
        "bail_action_authority string, docket_number string, bail_action string, bail_set_amount double")
    cases = spark.createDataFrame([("D1", "M1"), ("D3", "M3")],
                                  "docket_number string, originating_docket_number string")
    conf = spark.createDataFrame([("M1", "Unable to Post Bail"), ("M3", "UNABLE TO POST BAIL")],
                                 "docket_number string, confinement_reason string")
    got = {r.bail_action_authority: (r.n_dockets, r.n_amounts, r.median, r.n_unable_to_post)
           for r in c.bail_authority_report(bail, cases, conf).collect()}
    assert got == {"A": (2, 1, 300.0, 1), None: (1, 1, 10.0, 1), "B": (1, 0, None, 0)}


def _union_find(pairs, extra=()):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_key = {}
    for e, k in pairs:
        if k is None:
            continue
        find(e)
        if k in first_of_key:
            a, b = find(e), find(first_of_key[k])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_of_key[k] = e
    for e in extra:
        find(e)
    groups = {}
    for e in parent:
        groups.setdefault(find(e), []).append(e)
    return {e: min(g) for g in groups.values() for e in g}


def test_connected_components_long_chains_in_few_rounds(spark):
    from docketlens.operators.components import connected_components

    # Two chains of 300 entities linked one key at a time, listed in reverse
    # so the smallest id sits at the far end, plus a star, a repeated pair,
    # a null key (its entity is left out unless listed) and entities without
    # keys.
    pairs = []
    for base in (0, 1000):
        for i in range(300):
            e = base + i
            if i > 0:
                pairs.append((e, f"c{base}-{i}"))
            if i < 299:
                pairs.append((e, f"c{base}-{i + 1}"))
    pairs += [(5000 + i, "hub") for i in range(50)] + [(5001, "hub"), (6000, None)]
    pairs.reverse()
    extra = [7000, 7001]
    members = spark.createDataFrame(pairs, "entity long, key string")
    entities = spark.createDataFrame([(e,) for e in extra], "entity long")
    # A chain of 300 needs about 300 rounds when labels move one link per
    # round; shortcutting needs about log2(300) of them.
    got = {r.entity: r.component for r in
           connected_components(members, entities=entities).collect()}
    assert got == _union_find(pairs, extra)
