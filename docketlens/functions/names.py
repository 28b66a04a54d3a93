"""Matching keys for names that different people typed."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def accented_letters() -> tuple[str, str]:
    """All characters that Unicode splits into a letter and marks, and those letters."""
    whole, letters = [], []
    for code in range(sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code)) if unicodedata.decomposition(chr(code)) else ""
        rest = "".join(c for c in parts if not unicodedata.category(c).startswith("M"))
        if len(rest) == 1 and len(parts) > 1:
            whole.append(chr(code))
            letters.append(rest)
    return "".join(whole), "".join(letters)


def match_key(name: str | Column) -> Column:
    """The name without differences in case, accents and white space; nothing else is forgiven.

    Upper case is compared, in which ``ß`` is ``SS`` as when a name is typed in capitals.
    A collation that ignores case and accents would also equate other characters.
    """
    capitals = F.upper(F.col(name) if isinstance(name, str) else name)
    plain = F.regexp_replace(F.translate(capitals, *accented_letters()), r"\p{M}+", "")
    return F.btrim(F.regexp_replace(plain, r"(?U)\s+", " "))
