"""Cleaning, loading and store round trips."""

from __future__ import annotations

import json
import os

import pytest
from docketlens.plans.typing import type_for_name


def test_type_rules():
    assert [type_for_name(n) for n in ("docket_number", "supreme_court_number",
                                       "offense_sequence_number", "sentence_dt", "sentence_date",
                                       "lead_offense_indicator", "max_days", "defendant_dob")] == [
        "VARCHAR", "VARCHAR", "DOUBLE", "DATE", "TIMESTAMP", "DOUBLE", "DOUBLE", "DATE"]
