"""Text expressions: name cleaning, case and blank handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of hand-kept values.
_BLANKS = " \t\r\n\f\u000b"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def snake_case(col: str | Column) -> Column:
    """PascalCase or mixed text to snake_case.

    A word break goes before an upper-case letter that follows a lower-case
    letter or digit, and before the last capital of an upper-case run that is
    followed by a lower-case letter.  The text is then lower-cased, anything
    other than a-z and 0-9 becomes ``_``, runs collapse and ends are trimmed:
    ``DefendantDOB`` gives ``defendant_dob``, ``OTN`` gives ``otn``.
    """
    s = F.regexp_replace(_c(col), r"([a-z0-9])([A-Z])", "$1_$2")
    s = F.regexp_replace(s, r"([A-Z])([A-Z][a-z])", "$1_$2")
    s = F.regexp_replace(F.lower(s), r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def snake_case_py(name: str) -> str:
    """The same rule for a single name, for schema-level work on the driver."""
    import re

    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z])([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^a-z0-9]+", "_", s.lower())
    return s.strip("_")


def blank_to_null(col: str | Column, null_words: tuple[str, ...] = ("NA",)) -> Column:
    """Trim white space; empty text and the given words become null."""
    t = F.btrim(_c(col), F.lit(_BLANKS))
    return F.when((t == "") | t.isin(*null_words), F.lit(None).cast("string")).otherwise(t)


def sentence_case(col: str | Column) -> Column:
    """First character upper case, the rest lower case."""
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def title_case(col: str | Column) -> Column:
    """Each word capitalised, the rest lower case (words split at spaces)."""
    return F.initcap(_c(col))


def trim_final_dot(col: str | Column) -> Column:
    """Trim surrounding white space, then drop one final dot."""
    t = F.btrim(_c(col), F.lit(_BLANKS))
    return F.regexp_replace(t, r"\.$", "")
