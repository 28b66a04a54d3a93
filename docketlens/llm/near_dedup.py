"""Near-duplicate texts by circulant MinHash, banding and exact verification.

A text is the set of its distinct word shingles (``shingles.py``).  Two fixed
permutations of a universe of 2^20 slots replace a family of hash functions:
the first scatters the shingles, the second is read at every circular shift,
so signature coordinate j is the smallest value of the second permutation,
shifted by j, over the scattered shingles.  One gather of consecutive values
per shingle yields all coordinates.

Texts with the same set form one class.  Classes that agree on any of 25 bands
of 5 coordinates share a bucket; at a similarity of 0.85 a pair misses every
bucket with a chance of 4e-7.  Links are then confirmed on whole sets in two
steps that avoid forming all pairs of a bucket:

1. every member is compared with the most typical member of its bucket, the one
   whose own buckets are fullest, which joins most of a large group into one
   component.  A text too far from it can be similar only to texts that share
   much of what sets it apart, and those are few;
2. where the other members of a bucket still span components, they are compared
   with members of other components that share a rare shingle with them.
   Similar sets always do, while texts that merely hold the same long passage
   share only its common shingles.

Parity sketches rule out most pairs that can't be similar before whole sets are
fetched for them: two sketches never differ in more bits than the sets differ in
shingles.  A pair inside one component can't change the result, so it is never
formed; no bucket is capped and no candidate across components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import stored
from .filters import flag_possible, key_filter, without_ids
from .shingles import mix, release_memory, shingle_sets

BANDS = 25
ROWS = 5
UNIVERSE = 1 << 20
OUT_BYTES = 1 << 22
SKETCH_WORDS = 16


class CirculantSigner:
    """All MinHash coordinates of a shingle set from two permutations."""

    def __init__(self, coordinates: int = BANDS * ROWS, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(UNIVERSE)
        ring = rng.permutation(UNIVERSE).astype(np.uint32)
        self.shifts = np.lib.stride_tricks.sliding_window_view(
            np.concatenate((ring, ring[:coordinates - 1])), coordinates)

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        slots = self.scatter[(shingles & np.uint64(UNIVERSE - 1)).astype(np.int64)]
        return np.minimum.reduce([self.shifts[slots[i:i + 4096]].min(axis=0)
                                  for i in range(0, len(slots), 4096)])

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key per band, different between bands."""
        bands = self.sign(shingles).astype(np.uint64).reshape(BANDS, ROWS)
        keys = np.arange(1, BANDS + 1, dtype=np.uint64)
        for row in range(ROWS):
            keys = mix(keys + bands[:, row])
        return keys.view(np.int64)


def set_digest(shingles: np.ndarray) -> bytes:
    """A 128-bit fingerprint of a set of shingle hashes."""
    again = mix(shingles + np.uint64(0x632BE59BD9B4E019))
    return shingles.sum(dtype=np.uint64).tobytes() + again.sum(dtype=np.uint64).tobytes()


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per slot: whether an odd number of the shingles fall into it."""
    slots = (shingles >> np.uint64(32)) % np.uint64(64 * SKETCH_WORDS)
    odd = np.bincount(slots.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sign_texts(shingle_words: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = CirculantSigner()
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                nodes.append(set_digest(shingles) if len(shingles) else None)
                bands.append(signer.band_keys(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], schema=schema)
        release_memory()

    return run


def _sets_of(shingle_words: int):
    schema = pa.schema([("digest", pa.binary()), ("shingles", pa.binary()),
                        ("sketch", pa.list_(pa.int64()))])

    def arrays(digests: list, sets: list, sketches: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip((digests, sets, sketches), schema)],
            schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sets, sketches, size = [], [], [], 0
            for shingles in shingle_sets(batch.column(0), shingle_words):
                if len(shingles):
                    digests.append(set_digest(shingles))
                    sets.append(shingles.tobytes())
                    sketches.append(parity_sketch(shingles))
                    size += len(sets[-1])
                if size > OUT_BYTES:
                    yield arrays(digests, sets, sketches)
                    digests, sets, sketches, size = [], [], [], 0
            yield arrays(digests, sets, sketches)
        release_memory()

    return run


def _confirm(percent: int):
    schema = pa.schema([("node", pa.int64()), ("key", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (left, right) in enumerate(zip(batch.column(2), batch.column(3))):
                a = np.frombuffer(left.as_buffer(), np.uint64)
                b = np.frombuffer(right.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((a, b)), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = 100 * common >= percent * (len(both) - common)
            chosen = batch.filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays([chosen.column(0), chosen.column(1)], schema=schema)

    return run


def _spread_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, shingle) rows of shingle sets, one set at a time."""
    for batch in batches:
        for node, shingles in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(shingles.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), node)), pa.array(values)], names=["node", "shingle"])


def _differing(left: str, right: str) -> Column:
    """The number of bits in which two sketches differ."""
    return sum((F.bit_count(F.col(left)[i].bitwiseXOR(F.col(right)[i])) for i in range(SKETCH_WORDS)), F.lit(0))


def _possible(common: Column, left: str, right: str, percent: int) -> Column:
    """Whether two sets of these sizes can be similar with so many shingles in common."""
    return common * 100 >= (F.col(left) + F.col(right) - common) * percent


def _maybe_among(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows that a join with these keys needs, and few others, chosen before a shuffle."""
    return flag_possible(rows, rows[column], key_filter(F.col(key), keys), "maybe").where("maybe").drop("maybe")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: id, n_shingles, component_id, kept.

    Texts are linked when their shingle sets share at least ``percent`` of
    their union; ``component_id`` is the smallest id reachable over links.  A
    null, empty or blank text has no shingles and is linked with nothing: its
    component is its own id.  Rows may repeat; a row with a null id gets the
    smallest other id of its component, or null when there is none.
    """
    rows = docs.select(docs[id_column].cast("long").alias("id"),
                       docs[text_column].cast("string").alias("text"))
    signed = stored(rows.mapInArrow(
        _sign_texts(shingle_words),
        "id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    classes = stored(signed.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "shingle-classes")
    entries = classes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = stored(entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = stored(_maybe_among(entries, "bucket", shared, "bucket").join(shared, "bucket"), "bucket-members")
    pivots = stored(_typical_members(members), "pivots")
    others = stored(members.join(pivots, "bucket").where("node != pivot"), "other-members")
    sets = _shingle_sets(rows, classes, members, shingle_words)

    def confirmed(pairs: DataFrame, label: str) -> DataFrame:
        left = _maybe_among(sets.select("node", F.col("shingles").alias("a")), "node", pairs, "node")
        right = _maybe_among(sets.select(F.col("node").alias("key"), F.col("shingles").alias("b")), "key", pairs, "key")
        both = pairs.join(left, "node").join(right, "key")
        return stored(both.select("node", "key", "a", "b").mapInArrow(
            _confirm(percent), "node long, key long"), label)

    links = confirmed(_near_pivots(others, sets, percent), "links-to-pivots")
    still_open = _open_members(others, _components(links))
    links = links.unionByName(confirmed(_across(still_open, sets, percent), "links-across"))

    labels = _components(links).join(classes.select("node", "first_id"), "node")
    first = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = labels.join(first, "component").select("node", "component_id")
    return _label_rows(signed, classes, found).withColumnRenamed("id", id_column)


def _typical_members(members: DataFrame) -> DataFrame:
    """(bucket, pivot, pivot_n): the member of each bucket that shares buckets with most others."""
    company = stored(members.groupBy("node").agg(F.sum("size").alias("company")), "company")
    return members.join(company, "node").groupBy("bucket").agg(
        F.max(F.struct("company", "node", "n")).alias("pivot")).select(
        "bucket", F.col("pivot.node").alias("pivot"), F.col("pivot.n").alias("pivot_n"))


def _shingle_sets(rows: DataFrame, classes: DataFrame, members: DataFrame,
                  shingle_words: int) -> DataFrame:
    """(node, shingles, sketch) of classes that share a bucket, from the text of their first row."""
    wanted = stored(classes.join(members.select("node").distinct(), "node", "left_semi")
                    .select("digest", "node", F.col("first_id").alias("wanted")), "wanted-texts")
    texts = _maybe_among(rows, "id", wanted, "wanted")
    # Other texts may come along, also under an id that repeats; the digest tells them apart.
    hashed = texts.select("text").mapInArrow(_sets_of(shingle_words),
                                             "digest binary, shingles binary, sketch array<long>")
    return stored(hashed.join(wanted, "digest").dropDuplicates(["digest"])
                  .select("node", "shingles", "sketch"), "shingle-sets")


def _near_pivots(others: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Unconfirmed pairs of members and the most typical members of their buckets."""
    pairs = stored(others.where(_possible(F.least("n", "pivot_n"), "n", "pivot_n", percent)).select(
        "node", "n", F.col("pivot").alias("key"), F.col("pivot_n").alias("key_n")).distinct(),
        "links-to-pivots-pairs")
    sketches = sets.select("node", "sketch")
    of_key = sets.select(F.col("node").alias("key"), F.col("sketch").alias("key_sketch"))
    common = (F.col("n") + F.col("key_n") - _differing("sketch", "key_sketch")) / 2
    return stored(pairs.join(sketches, "node").join(of_key, "key")
                  .where(_possible(common, "n", "key_n", percent)).select("node", "key"), "pairs-near-pivots")


def _components(links: DataFrame) -> DataFrame:
    """(node, component) of nodes that have a link."""
    pairs = links.unionByName(links.select(F.col("key").alias("node"), "key"))
    return connected_components(pairs, "node", "key")


def _open_members(others: DataFrame, joined: DataFrame) -> DataFrame:
    """(node, n, component) of members that may be similar to one of another component.

    Every pair with a bucket's most typical member is settled, so only buckets whose
    other members span components are open.
    """
    labelled = stored(others.join(joined, "node", "left").select(
        "bucket", "node", "n", F.coalesce("component", "node").alias("component")), "labelled-members")
    spans = stored(labelled.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("greatest"))
        .where("least < greatest").select("bucket"), "open-buckets")
    return stored(labelled.join(spans, "bucket").select("node", "n", "component").distinct(),
                  "open-members")


def _rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, place, shingle): the rarest shingles of each member that others have too.

    With every set ordered from rare to common shingles, two similar sets share
    a shingle among the first ``n - ceil(n * percent / 100) + 1`` of each.
    ``place`` counts from 0 in that order; shingles of one member come first
    there, but can't be shared and are left out.
    """
    sizes = members.select("node", "n")
    spread = stored(sets.join(sizes, "node").select("node", "shingles")
                    .mapInArrow(_spread_shingles, "node long, shingle long"), "spread-shingles")
    holders = stored(spread.groupBy("shingle").agg(F.count("*").alias("holders"))
                     .where("holders > 1"), "shingle-holders")
    of_node = Window.partitionBy("node")
    ordered = (spread.join(holders, "shingle").join(sizes, "node")
               .withColumn("rank", F.row_number().over(of_node.orderBy("holders", "shingle")))
               .withColumn("place", F.col("n") - F.count("*").over(of_node) + F.col("rank") - 1))
    rare = stored(ordered.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100))
                  .select("node", "place", "holders", "shingle"), "rare-shingles")
    # Of shingles that the same members hold, the first one finds the same pairs as all.
    same = rare.groupBy("shingle", "holders").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("again")).where("members > 1")
    first = same.groupBy("members", "who", "again").agg(
        F.min(F.struct("holders", "shingle")).alias("first")).select("first.shingle")
    return stored(rare.join(stored(first, "first-shingles"), "shingle")
                  .select("node", "place", "shingle"), "telling-shingles")


def _across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Unconfirmed pairs that share a rare shingle but not yet a component.

    One side lies outside the largest component among the shingle's holders.
    At the first shingle that a pair shares, what follows in both sets bounds
    all that they share, and so do the bits in which their sketches differ.
    """
    rare = stored(_rare_shingles(members, sets, percent).join(members, "node")
                  .withColumn("rest", F.col("n") - F.col("place")), "entries-across")
    counts = rare.groupBy("shingle", "component").count()
    spans = stored(counts.groupBy("shingle").agg(
        F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("components"))
        .where("components > 1").select("shingle", F.col("top.component").alias("main")), "open-shingles")
    entries = stored(rare.join(spans, "shingle").join(sets.select("node", "sketch"), "node"),
                     "sketched-entries")
    outside = entries.where("component != main").alias("o")
    return stored(outside.join(
        entries.alias("x"), (F.col("o.shingle") == F.col("x.shingle"))
        & (F.col("o.component") != F.col("x.component"))
        & ((F.col("x.component") == F.col("x.main")) | (F.col("o.node") < F.col("x.node")))
        & _possible(F.least("o.rest", "x.rest"), "o.n", "x.n", percent)
        & _possible((F.col("o.n") + F.col("x.n") - _differing("o.sketch", "x.sketch")) / 2, "o.n", "x.n", percent)
    ).select(F.col("o.node").alias("node"), F.col("x.node").alias("key")).distinct(), "links-across-pairs")


def _label_rows(signed: DataFrame, classes: DataFrame, component: DataFrame) -> DataFrame:
    by_class = stored(classes.join(component, "node", "left").select(
        "digest", F.coalesce("component_id", "first_id").alias("component_id")), "class-components")
    found = signed.where("digest is not null").join(by_class, "digest").select(
        "id", "n_shingles", "component_id")
    blank = signed.where("digest is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(blank).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The input rows with one document of each group of near duplicates: the smallest id.

    Rows that share an id stay or go together.
    """
    found = near_duplicates(docs, id_column, text_column, shingle_words, percent)
    return without_ids(docs, found.where("not kept and n_shingles > 0"), id_column)
