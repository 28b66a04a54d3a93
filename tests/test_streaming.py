"""Streaming jobs: any split into batches, and a stop and restart, give the batch result."""

from __future__ import annotations

import os

import pytest

from compare import normalized
from docketlens.plans import cases as c
from docketlens.streaming import jobs as sj


def split_into_files(spark, folder, table, out, parts, seed=7):
    """Write a table as several shuffled Parquet files, the arriving batches."""
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    df.repartition(parts).sortWithinPartitions((df.columns[0])).write.mode("overwrite").parquet(out)
    return df.schema


def stream_of(spark, path, schema, files_per_batch=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def staged_run(spark, odd, scratch_dir, table, run):
    """Run on the first files, stop, add the rest, restart with the same checkpoint."""
    src = os.path.join(scratch_dir, "all")
    schema = split_into_files(spark, odd, table, src, 4)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    root, ck = os.path.join(scratch_dir, "root"), os.path.join(scratch_dir, "ck")
    for f in files[:2]:
        os.link(os.path.join(src, f), os.path.join(live, f))
    run(stream_of(spark, live, schema), root, ck)
    for f in files[2:]:
        os.link(os.path.join(src, f), os.path.join(live, f))
    return run(stream_of(spark, live, schema), root, ck)


def test_judge_counts_restart(spark, odd, scratch_dir):
    got = staged_run(spark, odd, scratch_dir, "sentence_records", sj.stream_judge_counts)
    raw = spark.read.parquet(os.path.join(odd, "sentence_records.parquet"))
    expected = raw.groupBy("sentencing_judge", "sentence_type").count().collect()
    assert normalized(got.collect()) == normalized(expected)
    assert sum(r.n for r in got.collect()) == raw.count()


def test_money_owed_restart(spark, odd, scratch_dir):
    got = staged_run(spark, odd, scratch_dir, "financial_records", sj.stream_money_owed)
    assert normalized(got.collect()) == normalized(c.money_owed_at(spark, odd).collect())
    assert got.count() == got.select("docket_number").distinct().count()


def test_county_sentence_days_restart(spark, odd, scratch_dir):
    cases = spark.read.parquet(os.path.join(odd, "case_records.parquet"))
    got = staged_run(spark, odd, scratch_dir, "sentence_records",
                     lambda st, root, ck: sj.stream_county_sentence_days(st, cases, root, ck))
    raw = spark.read.parquet(os.path.join(odd, "sentence_records.parquet"))
    counties = cases.select("docket_number", "county").distinct()
    expected = (raw.join(counties, "docket_number", "left")
                .groupBy("county", raw.sentence_date.cast("date").alias("sentence_day")).count())
    assert normalized(got.collect()) == normalized(expected.collect())


def brute_extract_summary(spark, folder):
    import csv
    from collections import defaultdict

    rows = spark.read.parquet(os.path.join(folder, "extract_lines.parquet")).collect()
    by_file = defaultdict(dict)
    for r in rows:
        by_file[r.file_name][r.line_no] = r.line
    out = {}
    import hashlib
    for f, lines in by_file.items():
        if "CaseData" not in f:
            continue
        header = lines[1].split("|")
        good = bad = 0
        ids = set()
        for n, line in lines.items():
            if n == 1:
                continue
            fields = next(csv.reader([line], delimiter="|", quotechar='"'))
            if len(fields) != len(header):
                bad += 1
                continue
            good += 1
            rec = dict(zip(header, fields))
            if rec.get("DefendantName") and rec.get("DefendantDOB"):
                ids.add(hashlib.sha256(f"{rec['DefendantName']}---{rec['DefendantDOB']}".encode()).hexdigest())
        out[f] = (good, bad, len(ids))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_cases_restart_any_order(spark, request, which, scratch_dir):
    folder = request.getfixturevalue(which)
    src = os.path.join(scratch_dir, "all")
    lines = spark.read.parquet(os.path.join(folder, "extract_lines.parquet"))
    # Data lines arrive before their headers: header lines go into the last file.
    lines.where("line_no > 1").repartition(3).write.parquet(src + "/a")
    lines.where("line_no = 1").write.parquet(src + "/b")
    files = sorted(os.path.join(d, f) for d in (src + "/a", src + "/b")
                   for f in os.listdir(d) if f.endswith(".parquet"))
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    root, ck = os.path.join(scratch_dir, "root"), os.path.join(scratch_dir, "ck")
    for i, f in enumerate(files[:2]):
        os.link(f, os.path.join(live, f"{i:03d}.parquet"))
    sj.stream_extract_cases(stream_of(spark, live, lines.schema), root, ck)
    for i, f in enumerate(files[2:], start=2):
        os.link(f, os.path.join(live, f"{i:03d}.parquet"))
    got = sj.stream_extract_cases(stream_of(spark, live, lines.schema), root, ck)
    assert {r.file_name: (r.n_good, r.n_rejected, r.n_defendants) for r in got.collect()} == \
        brute_extract_summary(spark, folder)


def test_extract_lines_with_a_header_leave_no_names(spark, scratch_dir):
    def stored_text(table):
        rows = spark.read.parquet(os.path.join(root, table)).collect()
        return " ".join(map(str, rows))

    live, root, ck = (os.path.join(scratch_dir, name) for name in ("live", "root", "ck"))
    schema = "file_name string, line_no int, line string"
    # Made-up defendants; the second header repeats a name and comes after its line.
    batches = [[("CaseData_1.txt", 1, "DefendantName|DefendantDOB|County"), ("CaseData_1.txt", 2, "Doe, Jan|1980-02-03|X"),
                ("CaseData_1.txt", 3, "Roe|1980-02-03"), ("CaseData_2.txt", 2, "Y|Poe, Jo|1990-05-06|Z")],
               [("CaseData_2.txt", 1, "County|DefendantName|DefendantDOB|County")]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(live)
        found = sj.stream_extract_cases(stream_of(spark, live, spark.read.parquet(live).schema), root, ck)
    assert sorted(map(tuple, found.collect())) == [("CaseData_1.txt", 1, 1, 1), ("CaseData_2.txt", 1, 0, 1)]
    assert sorted(os.listdir(root)) == ["cases", "headers", "quarantine", "waiting"]
    for table in ("cases", "headers", "quarantine", "waiting"):
        assert "Doe" not in stored_text(table) and "Poe" not in stored_text(table) or table == "waiting"
    assert "Doe" not in stored_text("waiting")

    # The last batch is run again, as after a stop before its progress was saved.
    batch = spark.createDataFrame(batches[1], schema)
    sj._resolve_extract_batch(root)(batch, 1)
    assert sorted(map(tuple, sj.extract_case_summary(spark, root).collect())) == sorted(map(tuple, found.collect()))
