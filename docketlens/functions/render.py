"""Render typed values as text for long-form (field, value) output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def double_text(col: Column) -> Column:
    """Shortest decimal text that reads back to the same double.

    At least one fraction digit and never an exponent: 15.78, 0.0, 25000.0,
    10000000.0.
    """
    return without_exponent(col.cast("string"))


def without_exponent(plain: Column) -> Column:
    """The text of Spark's cast of a double, with its digits written out around the point.

    The cast uses an exponent for very large or very small magnitudes.
    """
    sign = F.when(plain.startswith("-"), "-").otherwise("")
    power = F.regexp_extract(plain, r"E(-?\d+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(plain, r"E.*|^-", ""), r"\.0$|\.", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    filled = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    rest = F.substring(filled, power + 2, F.length(filled))
    large = F.concat(F.substring(filled, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    written = F.concat(sign, F.when(power < 0, small).otherwise(large))
    return F.when(plain.contains("E"), written).otherwise(plain)


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def plain_text(col: Column, data_type: T.DataType) -> Column:
    """Text of a value by its type: ISO dates, second-precision timestamps.

    Doubles may have an exponent, which ``without_exponent`` writes out.
    """
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return (col.cast("double") if is_floating(data_type) else col).cast("string")


def sql_type_name(data_type: T.DataType) -> str:
    """Catalog type name used by the profiles."""
    if isinstance(data_type, T.StringType):
        return "VARCHAR"
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return "DOUBLE"
    if isinstance(data_type, T.DateType):
        return "DATE"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(data_type, (T.IntegerType, T.ShortType, T.ByteType)):
        return "INTEGER"
    if isinstance(data_type, T.LongType):
        return "BIGINT"
    if isinstance(data_type, T.BooleanType):
        return "BOOLEAN"
    if isinstance(data_type, T.DecimalType):
        return "DECIMAL"
    return data_type.simpleString().upper()
