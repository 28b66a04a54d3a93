"""Reshaping operators: long-form field/value pairs and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.render import is_floating, plain_text, without_exponent
from .literal import quote_name, sql_literal


def to_field_values(df: DataFrame, id_cols: Sequence[str] = (),
                    field_col: str = "field", value_col: str = "value",
                    rendered: bool = True) -> DataFrame:
    """One row per input row and non-id column: ids, field name, value as text.

    Columns of different types cannot share one value column, so values
    become text: rendered for readers (ISO dates, second timestamps, shortest
    doubles without exponent), or, with ``rendered=False``, Spark's plain
    string cast, which is cheaper and still keeps distinct values distinct.
    Null values are kept as null.
    """
    ids = list(id_cols)
    fields = [f for f in df.schema.fields if f.name not in ids]
    if not rendered:
        # One generator expression, parsed once in the JVM.
        pairs = ", ".join(f"{sql_literal(f.name)}, CAST({quote_name(f.name)} AS STRING)" for f in fields)
        stack = f"stack({len(fields)}, {pairs}) AS ({quote_name(field_col)}, {quote_name(value_col)})"
        return df.selectExpr(*[quote_name(i) for i in ids], stack)
    # Exponents are written out after unpivoting: once for all columns, which keeps the compiled code small.
    cells = [part for f in fields for part in (
        F.lit(f.name), plain_text(F.col(f.name), f.dataType), F.lit(is_floating(f.dataType)))]
    value = F.when(F.col("_floating"), without_exponent(F.col("_text"))).otherwise(F.col("_text"))
    return (df.select(*ids, F.stack(F.lit(len(fields)), *cells).alias("_field", "_text", "_floating"))
            .select(*ids, F.col("_field").alias(field_col), value.alias(value_col)))


def top_k(df: DataFrame, column: str, k: int = 6) -> DataFrame:
    """The k most frequent values of a column with their counts and ranks.

    Ties break on the value ascending with null last.  Counting is a partial
    aggregation; only the k winners reach the final single-partition rank.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("value").asc_nulls_last()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       F.col("value").cast("string").alias("value"), "n")
