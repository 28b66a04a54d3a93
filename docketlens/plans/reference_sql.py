"""DuckDB SQL that states what a query returns, for testing the Spark plans.

Each ``sql/<query>.sql`` file is a DuckDB query over the stored tables
registered as views under their table names.  A file may use another query's
result as ``($other_query)``; the loader substitutes the other file's text.
A literal dollar sign is written ``$$``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).with_name("sql")


def query_sql(name: str) -> str:
    """SQL for one query, with referenced queries substituted in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    template = Template(text)
    deps = {m.group("named") for m in template.pattern.finditer(text) if m.group("named")}
    return template.substitute({dep: query_sql(dep) for dep in deps})


def available_queries() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
