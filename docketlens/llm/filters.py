"""A fixed-size membership filter over 64-bit keys, in built-in functions.

The filter marks the hashes of a set of keys in a bitmap of a fixed number of
bits (4 MB by default), so it can be broadcast whatever the number of keys.
A key in the set always passes; another key passes by chance, more often the
fuller the bitmap.  It lets a scan set aside the few rows that a later join
needs, instead of shuffling every text for that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))


def key_filter(keys: Column, rows: DataFrame) -> DataFrame:
    """The bitmap of a column's values: at most FILTER_BITS / 32768 rows of 4 KB."""
    bits = rows.select(_bit(keys).alias("bit"))
    return (bits.groupBy(F.bitmap_bucket_number("bit").alias("_slot"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bitmap")))


def free_name(rows: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the rows has it."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def flag_possible(rows: DataFrame, key: Column, bitmap: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column: false only where the key is surely not in the set."""
    position = F.bitmap_bit_position(_bit(key))
    byte = F.substring(bitmap["_bitmap"], F.floor(position / 8).cast("int") + 1, F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (position % 8).cast("int")) == 1
    joined = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(_bit(key)) == bitmap["_slot"],
                       "left")
    return joined.select(*[rows[f"`{c}`"] for c in rows.columns],
                         F.coalesce(marked, F.lit(False)).alias(flag))


def without_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose id is not among ``ids``; rows with a null id stay.

    Only rows that the filter can't clear are shuffled for the exact anti join.
    """
    id_name, flag = free_name(rows, "_gone"), free_name(rows, "_maybe")
    gone = ids.select(F.col(column).alias(id_name))
    flagged = flag_possible(rows, rows[column], key_filter(F.col(id_name), gone), flag)
    clear = flagged.where(~F.col(flag)).drop(flag)
    doubtful = flagged.where(F.col(flag)).drop(flag)
    return clear.unionByName(
        doubtful.join(gone.distinct(), F.col(column) == F.col(id_name), "left_anti"))
