"""Exact duplicate texts by progressive refinement, in built-in functions only.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty.  Each level reads more of a text, and only for rows that the
level before could not settle:

1. length in bytes,
2. a hash of the first characters, within one length,
3. SHA-256 of the whole text, within one length and first-characters hash.

Level 1 and 2 are one pass that counts (length, hash) pairs; a pair that
occurs once settles its row.  Repeated pairs are marked in a bitmap of fixed
size, which is broadcast to the second pass, so no text is ever shuffled.  A
row that passes the bitmap by chance is hashed in vain and found unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .filters import flag_possible, free_name, key_filter

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # Both branches give the same result; lower() is much faster where it applies.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def _levels(text: Column) -> Column:
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.struct(F.octet_length(text).alias("length"),
                    F.xxhash64(normalised(F.substring(text, 1, PREFIX_CHARS))).alias("start"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     hash_all: bool = False) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays (a null id is smallest);
    of rows that also share that id, one stays.  ``text_sha256`` is the digest
    of the normalised text; it is null for rows settled without reading their
    whole text, unless ``hash_all`` asks for it.  An empty table gives an empty
    result, and other columns of the input are ignored.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    pairs = rows.groupBy(_levels(F.col("text")).alias("levels")).count().where("count > 1")
    repeated = key_filter(F.col("levels"), pairs)
    keyed = rows.select("id", "text", _levels(F.col("text")).alias("levels"))
    flagged = flag_possible(keyed, keyed["levels"], repeated, "open")
    digest = F.sha2(normalised(F.col("text")), 256)
    hashed = stored(flagged.select(
        "id", "open", F.monotonically_increasing_id().alias("row"),
        (digest if hash_all else F.when(F.col("open"), digest)).alias("text_sha256")), "text-hashes")
    groups = stored(hashed.where("open").groupBy("text_sha256")
                    .agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("keep")),
                    "text-groups")
    grouped = (hashed.where("open").join(groups, "text_sha256")
               .select("id", F.col("keep.id").alias("keep_id"), "group_size",
                       (F.col("keep.row") == F.col("row")).alias("kept"), "text_sha256"))
    settled = hashed.where(~F.col("open")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    return settled.unionByName(grouped).withColumnRenamed("id", id_column)


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """The input rows without all but one row of each group of equal texts.

    Rows outside every group pass straight through; only members of groups
    are shuffled, to keep one of them with its other columns.
    """
    found = exact_duplicates(docs, id_column, text_column).where("group_size > 1")
    own_id, own_digest, keep, maybe, digest = (
        free_name(docs, name) for name in ("_id", "_digest", "_kept", "_maybe", "_text_digest"))
    gone = (found.groupBy(F.col(id_column).alias(own_id), F.col("text_sha256").alias(own_digest))
            .agg(F.max("kept").alias(keep)))
    repeated = found.where("not kept")
    flagged = flag_possible(docs, docs[id_column], key_filter(F.col(id_column), repeated), maybe)
    doubtful = (flagged.where(F.col(maybe))
                .withColumn(digest, F.sha2(normalised(F.col(text_column)), 256))
                .dropDuplicates([id_column, digest]))
    dropped = gone.where(~F.col(keep))
    stay = doubtful.join(dropped, F.col(id_column).eqNullSafe(F.col(own_id))
                         & (F.col(digest) == F.col(own_digest)), "left_anti")
    return flagged.where(~F.col(maybe)).drop(maybe).unionByName(stay.drop(maybe, digest))
