"""Column types chosen from snake_case column names.

The typed catalog does not trust stored or inferred types; it picks each
column's type from its name, first matching rule wins:

1. exactly ``sentence_date``: timestamp (without zone);
2. ends in ``date``, ``dt`` or ``dob``: date;
3. contains amt, amount, balance, credit, days, hours, months, years or
   indicator, or starts with max or min, or contains ``number`` not directly
   after ``court_``, ``docket_`` or ``link_``: double;
4. anything else: text.

The text loader promotes numeric-sounding text columns by a looser rule:
rule 3 without ``indicator`` and ``min``, and with ``max`` anywhere.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that make a name numeric under the typed catalog's rules.
NUMERIC_WORDS = ("amt", "amount", "balance", "credit", "days", "hours", "months", "years",
                 "indicator")
# Words that make a text column numeric under the text loader's rules.
PROMOTE_WORDS = ("amt", "amount", "balance", "credit", "days", "hours", "months", "years", "max")
# "number" counts only when it is not part of these key names.
KEY_NUMBER_PREFIXES = ("court_", "docket_", "link_")

_NUMBER = re.compile(r"(?<!court_)(?<!docket_)(?<!link_)number")
SQL_TYPES = {"TIMESTAMP": "timestamp_ntz", "DATE": "date", "DOUBLE": "double", "VARCHAR": "string"}


def has_numeric_number(name: str) -> bool:
    return _NUMBER.search(name) is not None


def type_for_name(name: str) -> str:
    """Catalog type name (TIMESTAMP, DATE, DOUBLE or VARCHAR) for a column name."""
    if name == "sentence_date":
        return "TIMESTAMP"
    if name.endswith(("date", "dt", "dob")):
        return "DATE"
    if (any(w in name for w in NUMERIC_WORDS) or name.startswith(("max", "min"))
            or has_numeric_number(name)):
        return "DOUBLE"
    return "VARCHAR"


def promotes_to_double(name: str) -> bool:
    """Whether the text loader turns a text column of this name into doubles."""
    return any(w in name for w in PROMOTE_WORDS) or has_numeric_number(name)


def type_for_name_expr(name: Column) -> Column:
    """The same rules as a column expression over a column of names."""
    numeric = (F.lit(False))
    for w in NUMERIC_WORDS:
        numeric = numeric | name.contains(w)
    numeric = (numeric | name.startswith("max") | name.startswith("min")
               | name.rlike(r"(?<!court_)(?<!docket_)(?<!link_)number"))
    return (F.when(name == "sentence_date", "TIMESTAMP")
            .when(name.endswith("date") | name.endswith("dt") | name.endswith("dob"), "DATE")
            .when(numeric, "DOUBLE")
            .otherwise("VARCHAR"))


def cast_to(col: Column, type_name: str, strict: bool = False) -> Column:
    """Cast to a catalog type; lenient casts give null where a value does not fit."""
    target = SQL_TYPES[type_name]
    return col.cast(target) if strict else col.try_cast(target)
