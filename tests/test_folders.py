"""Folders of delimited text files that each have their own header; all content is made up."""

from __future__ import annotations

import glob
import hashlib
import os
from datetime import date

import pytest

from docketlens.plans.folders import csv_folder_as_text, extract_folder_sentences
from docketlens.sources.folders import number_lines, read_extract_folder


def write(folder: str, files: dict[str, str]) -> str:
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return folder


EXTRACTS = {
    "X_CaseData_000.txt": '﻿DocketNumber|County|DefendantName|DefendantDOB\n'
                          'D1|Erie|"Roe, ""Ann"" | x"|1980-02-03\nD1|Erie|"Roe, ""Ann"" | x"|1980-02-03\n'
                          'D2|York|Doe|Jo|1990-01-01\nD3||Poe, Al|1980-13-45\n',
    "X_CaseData_001.txt": "DefendantDOB|DocketNumber|DefendantRace|DefendantName\r\n|D4|White|Moe\r\n",
    "X_SentenceData_000.txt": "DocketNumber|MinDays|SentenceType|SentenceConditions|Judge\n"
                              'D1|2.0|Jail|pay|A\nD1|2.0|Jail|"stay | away"|A\nD1|2|Jail||A\nD1|2|Jail||B\nD4|1|Fine||\n',
    "X_SentenceData_001.txt": "Judge|SentenceType|MinDays|DocketNumber\nA|Jail|2|D1\nA|Fine||D3\n|x|1|\nshort\n",
    "X_CaseAliasData_000.txt": "DocketNumber|Name\nD1|secret alias\n"}


def test_extract_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    found = extract_folder_sentences(spark, write(os.path.join(scratch_dir, "in"), EXTRACTS), out).collect()
    ann = hashlib.sha256('Roe, "Ann" | x---1980-02-03'.encode()).hexdigest()
    odd = hashlib.sha256(b"Poe, Al---1980-13-45").hexdigest()
    assert sorted((r.docket_number, r.min_days or "", r.sentence_type, r.county, r.defendant_race, r.defendant_dob,
                   r.defendant_id) for r in found) == [
        *[("D1", days, "Jail", "Erie", None, date(1980, 2, 1), ann) for days in ["2"] * 4 + ["2.0"] * 2],
        ("D3", "", "Fine", None, None, None, odd), ("D4", "1", "Fine", None, "White", None, None)]
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in rejected) == [
        ("X_CaseData_000.txt", 4, "D2|York|Doe|Jo|1990-01-01"), ("X_SentenceData_001.txt", 5, "short")]
    stored = b"".join(open(f, "rb").read() for f in glob.glob(f"{out}/**/*.parquet", recursive=True))
    assert b"D2|York|Doe" in stored and not any(x in stored for x in (b"Ann", b"Poe", b"1980-02-03", b"alias"))


def test_lines_are_numbered_across_pieces_of_a_file(spark, scratch_dir):
    lines = ["A|B"] + [f"{n}|{'x' * (n % 50)}" for n in range(3000)]
    folder = write(os.path.join(scratch_dir, "in"), {"a_1.txt": "\n".join(lines), "b_1.txt": "A\n1\n2"})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read_extract_folder(spark, folder).write.parquet(os.path.join(scratch_dir, "lines"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    stored = spark.read.parquet(os.path.join(scratch_dir, "lines"))
    assert stored.select("block").distinct().count() > 5
    found = {(r.file_name, r.line_no): r.line for r in number_lines(stored).collect()}
    assert found == {("a_1.txt", i + 1): line for i, line in enumerate(lines)} | {
        ("b_1.txt", 1): "A", ("b_1.txt", 2): "1", ("b_1.txt", 3): "2"}


def test_csv_folder(spark, scratch_dir):
    folder = write(os.path.join(scratch_dir, "in"), {
        "a.csv": 'title_number,title_text,section_text\n01,"A, ""b""\nc", NA \n01,"A, ""b""\nc", NA \n2,short\n3,x,y,z\n,,\n',
        "b.csv": "section_text,title_number\r\n s ,7\r\n", "c.csv": "title_number,title_text,section_text\n9,n/a,NA.\n"})
    rejected = os.path.join(scratch_dir, "bad")
    found = csv_folder_as_text(spark, folder, ("title_number", "title_text", "section_text", "article_text"), rejected)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("01", 'A, "b"\nc', None, None)] * 2 + [(None,) * 4, ("7", None, "s", None), ("9", "n/a", "NA.", None)], key=str)
    assert sorted((r.file_name, r.record.strip()) for r in spark.read.parquet(rejected).collect()) == [
        ("a.csv", "2,short"), ("a.csv", "3,x,y,z")]


def test_csv_folder_without_files(spark, scratch_dir):
    with pytest.raises(ValueError):
        csv_folder_as_text(spark, write(os.path.join(scratch_dir, "in"), {"empty.csv": ""}))
