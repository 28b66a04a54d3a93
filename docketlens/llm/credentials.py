"""Credentials in whole texts, with their parts linked, in built-in functions only.

Three patterns report on their own: an assignment to a secret-sounding name, an
access identifier and a long hexadecimal run.  Two more parts are weak by
themselves: a 40-character key and a service address.  They are reported only
where a complementary part lies in the same scope, that is, starts within 200
characters: a key needs an access identifier or an address, an address needs a
key, an access identifier or an assigned secret.

The parts of all texts are joined on overlapping intervals: positions are cut
into intervals as long as a scope, and a part is compared with those in its own
and the neighbouring intervals, so a very long text is never compared with
itself as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

SCOPE = 200
# kind: (pattern, fewest characters, group whose length counts; 0 is the whole match)
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 6, 1),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
}
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 40, 0),
    "address": (r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", 10, 0),
}
# The parts that confirm a weak one.
COMPLEMENTS = {"key": ("access", "address"), "address": ("access", "key", "assign")}
KINDS = [*STRONG, *WEAK]


def spans_of(text: Column, kind: str, pattern: str, fewest: int, group: int) -> Column:
    """Spans (start, rank, kind, end) of a pattern's matches, in code points, from left to right.

    Each match is extracted together with the text since the match before it,
    whose lengths add up to the positions.
    """
    # The end of the text also matches, else every start after the last match is tried in vain.
    whole = F.lit(f"(?s)(.*?)({pattern}|\\z)")
    parts = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, whole, F.lit(2)).alias("match"),
                         F.regexp_extract_all(text, whole, F.lit(2 + group)).alias("value"))
    rank = F.lit(KINDS.index(kind))
    kind_name = F.lit(kind)

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), rank.alias("rank"), kind_name.alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= fewest,
                                                F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int>>)")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), place,
                        lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_credentials(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     scope: int = SCOPE) -> DataFrame:
    """One row per input row: id, strong and linked spans.

    Both are arrays of (start, rank, kind, end) in order of start and then of
    kind; positions count code points and the end is exclusive.  ``strong``
    holds the spans that report on their own, ``linked`` the weak ones that a
    complementary part confirms.  A null text counts as empty; rows may repeat.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))

    def all_spans(patterns: dict) -> Column:
        return F.array_sort(F.concat(*[spans_of(F.col("text"), kind, *spec)
                                       for kind, spec in patterns.items()]))

    parts = stored(docs.select(docs[id_column].alias("id"), text.alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "id", all_spans(STRONG).alias("strong"),
        all_spans(WEAK).alias("weak")), "credential-parts")
    weak = parts.select("row", F.explode("weak").alias("span")).withColumn(
        "interval", F.floor(F.col("span.start") / scope))
    nearby = F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)),
                         lambda step: F.floor(F.col("part.start") / scope) + step)
    others = (parts.where(F.size("weak") > 0)
              .select(F.col("row").alias("part_row"), F.explode(F.concat("strong", "weak")).alias("part"))
              .select("part_row", "part", F.explode(nearby).alias("part_interval")))
    fits = F.lit(False)
    for kind, complements in COMPLEMENTS.items():
        fits |= (F.col("span.kind") == kind) & F.col("part.kind").isin(*complements)
    confirmed = weak.join(
        others, (F.col("row") == F.col("part_row")) & (F.col("interval") == F.col("part_interval"))
        & fits & (F.abs(F.col("span.start") - F.col("part.start")) <= scope), "left_semi")
    linked = confirmed.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("linked"))
    return parts.join(linked, "row", "left").select(
        F.col("id").alias(id_column), "strong", F.coalesce("linked", F.slice("strong", 1, 0)).alias("linked"))
