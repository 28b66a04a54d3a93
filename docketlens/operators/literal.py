"""Small frames of literal rows built inside the JVM.

``createDataFrame`` on a Python list ships the rows through a Python worker
when the plan runs, and building one literal column per value costs a JVM
round trip each.  Metadata frames (schema listings, status rows) are written
as one SQL ``VALUES`` statement instead, which Spark parses once and folds
into a local relation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


def sql_literal(value) -> str:
    """A Python value as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """A DataFrame holding ``rows`` with the given schema."""
    st = _schema(schema)
    casts = ", ".join(f"CAST(c{i} AS {f.dataType.simpleString()}) AS {quote_name(f.name)}"
                      for i, f in enumerate(st.fields))
    if not rows:
        nulls = ", ".join(f"NULL AS c{i}" for i in range(len(st.fields)))
        return spark.sql(f"SELECT {casts} FROM (SELECT {nulls}) WHERE FALSE")
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    names = ", ".join(f"c{i}" for i in range(len(st.fields)))
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({names})")
