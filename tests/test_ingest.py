"""Extract ingest against a plain Python reader of the same lines."""

from __future__ import annotations

import csv
import os
import re

import pytest

from compare import duckdb_rows
from docketlens.functions.text import snake_case_py


def split(line):
    return next(csv.reader([line], delimiter="|", quotechar='"', doublequote=True, strict=False))


def files(folder):
    _, rows = duckdb_rows(folder, "SELECT file_name, line_no, line FROM extract_lines ORDER BY 1, 2")
    out = {}
    for f, n, line in rows:
        out.setdefault(f, []).append((n, line))
    return out


def kind(f):
    return re.sub(r"(_\d+)?\.txt$", "", f)


def brute(folder):
    good, bad = [], []
    for f, lines in files(folder).items():
        header = dict(lines).get(1)
        for n, line in lines:
            if n == 1:
                continue
            fields = split(line)
            (good if header is not None and len(fields) == len(header.split("|")) else bad).append(
                (f, n, [v if v != "" else None for v in fields]))
    return good, bad


def test_snake_case_examples():
    assert [snake_case_py(n) for n in ("CPCMS_SentenceData", "DefendantDOB", "OTN", "SubSection")] == [
        "cpcms_sentence_data", "defendant_dob", "otn", "sub_section"]
