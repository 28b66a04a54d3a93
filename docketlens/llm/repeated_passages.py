"""Remove byte strings that already stand in an earlier document, by prefix doubling.

The rank of a string names its content: the rank of 2n bytes at a position comes
from the pair of ranks of n bytes at that position and n bytes further on.  A rank
is a 64-bit fingerprint, so equal strings have equal ranks in every document
without a common sort order; two different strings share one with a chance of
about 5e-20.  Spark sorts pairs of rank and document in three rounds of growing
length, and what one round settles takes no part in the next:

1. 16 bytes.  Every 50-byte string holds an anchor: the place whose 16-byte rank
   is smallest in it.  Only anchors are ranked, about one position in 17, since
   equal strings have equal anchors.  If no other document holds the 16 bytes at an
   anchor, the strings around it are unique.  The whole stretch of an anchor's
   strings is ranked too: if an earlier document holds that, all of them repeat, and
   if the 16 bytes stand in no other stretch, the first document's are all new.
2. 33 bytes.  Every string of an anchor holds the next 17 bytes on its left or on
   its right.  These two sides are ranked for the anchors that are still open; if no
   other document holds a side, the strings around it are unique.  Short strings
   come back by chance more often the larger the corpus is, and this keeps the last
   round to strings that share more than that.
3. 50 bytes.  Each string that is still open is ranked at its full length.

Documents are dealt into blocks of bounded size.  A block sends each rank once,
with its smallest document, so a passage that a third of all documents share
reaches the task that compares it once per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import released_shuffles, stored
from .shingles import mix

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
CHUNK = 1 << 16
ODD = 0x9E3779B97F4A7C15
LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))
QUESTION = "bucket long, block long, ranks binary, documents binary, counts binary"
ANSWER = "block long, bucket long, earlier binary, shared binary, totals binary"


def doubled(ranks: np.ndarray, size: int, length: int) -> np.ndarray:
    """Ranks of ``length`` bytes at every position, from ranks of ``size`` bytes."""
    while size < length:
        step = min(size, length - size)
        ranks = mix(ranks[:-step] * np.uint64(ODD) + ranks[step:])
        size += step
    return ranks


def rank_at(ranks: np.ndarray, starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """The same ranks of ``length`` bytes as ``doubled``, at some positions only."""
    if size == length:
        return ranks[starts]
    half = size
    while 2 * half < length:
        half *= 2
    return mix(rank_at(ranks, starts, size, half) * np.uint64(ODD)
               + rank_at(ranks, starts + length - half, size, half))


class Block:
    """Texts of one block, one after another in the order of their documents.

    ``at`` is the place of each anchor, ``first`` and ``last`` are the starts of its
    first and last string, ``prefix`` and ``stretch`` the ranks of its short prefix and of all
    its strings together, and ``doc`` the place of its document.
    """

    def __init__(self, table: pa.Table, length: int):
        ids = table.column("doc_id").to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        texts = table.column("text").to_pylist()
        self.texts = [texts[i] or b"" for i in self.order.tolist()]
        self.length = length
        self.short = max(length // 3, 1)
        self.side = (length - self.short) // 2
        self.ends = np.cumsum([len(text) for text in self.texts])
        self.data = np.frombuffer(b"".join(self.texts) + bytes(2 * length), np.uint8)
        parts = [self._anchors(start) for start in range(0, int(self.ends[-1]), CHUNK)]
        self.at, self.first, self.last, self.prefix, self.stretch = (
            np.concatenate(column) for column in zip(*parts)) if parts else (
            np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
        self.doc = np.searchsorted(self.ends, self.first, side="right")

    def _ranks(self, start: int, stop: int) -> np.ndarray:
        return doubled(LETTERS[self.data[start:stop + self.short - 1]], 1, self.short)

    def _anchors(self, start: int) -> tuple[np.ndarray, ...]:
        """Anchors of the strings that start in one chunk.

        The strings of an anchor at the edge of two chunks are split, which leaves
        more to the second round and doesn't change the result.
        """
        stop = min(start + CHUNK, int(self.ends[-1]))
        ranks = self._ranks(start, stop + self.length)
        place = np.uint64(2 * CHUNK - 1)
        least = mix(ranks) & ~place | np.arange(len(ranks), dtype=np.uint64)
        size, width = 1, self.length - self.short + 1
        while size < width:
            step = min(size, width - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        starts = np.arange(start, stop)
        low, high = np.searchsorted(self.ends, [start, stop - 1], side="right")
        room = np.repeat(self.ends[low:high + 1],
                         np.diff(np.clip(self.ends[low:high + 1], start, stop), prepend=start))
        whole = np.flatnonzero(starts + self.length <= room)
        anchors = (least[whole] & place).astype(np.int64)
        new = np.ones(len(whole), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (room[whole[1:]] != room[whole[:-1]])
        heads = np.flatnonzero(new)
        first, last = whole[heads], whole[np.append(heads[1:], len(whole)) - 1] if len(heads) else whole
        ends = [rank_at(ranks, at, self.short, self.length) for at in (first, last)]
        stretch = mix(ends[0] * np.uint64(ODD) + ends[1]) + (last - first + 1).astype(np.uint64)
        at = anchors[heads]
        return at + start, first + start, last + start, ranks[at], mix(stretch)

    def sides(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sides of the given anchors that some string holds: which ones, and their starts, ascending.

        Side i lies to the left of anchor i, and side n + i to its right, for n anchors.
        """
        left = self.at[anchors] - self.side
        starts = np.concatenate((left, self.at[anchors]))
        held = np.flatnonzero(np.concatenate((self.first[anchors] <= left, self.last[anchors] > left)))
        held = held[np.argsort(starts[held], kind="stable")]
        return held, starts[held]

    def open_strings(self, anchors: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and place of the document of every string that holds a shared side of the given anchors."""
        sizes = self.last[anchors] - self.first[anchors] + 1
        ends = np.cumsum(sizes)
        starts = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[anchors] - ends + sizes, sizes)
        owner = np.repeat(np.arange(len(anchors)), sizes)
        right = starts > self.at[anchors][owner] - self.side
        still_open = shared[owner + right * len(anchors)]
        return starts[still_open], self.doc[anchors[owner[still_open]]]

    def string_ranks(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Ranks of strings of up to the full length at ascending starts."""
        out, at = [], 0
        while at < len(starts):
            low = int(starts[at])
            end = int(np.searchsorted(starts, low + CHUNK))
            ranks = self._ranks(low, int(starts[end - 1]) + length)
            out.append(rank_at(ranks, starts[at:end] - low, self.short, length))
            at = end
        return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _planes(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second ones, which compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(kind).reshape(-1)


def ask(ranks: np.ndarray, documents: np.ndarray, block: int, n_buckets: int) -> pa.Table:
    """A block's distinct ranks, by range, with the smallest document and the number of places of each.

    ``documents`` ascend.
    """
    own, first, counts = np.unique(ranks, return_index=True, return_counts=True)
    bucket = ((own >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
    heads = np.flatnonzero(np.diff(bucket, prepend=-1))
    cuts = list(zip(heads.tolist(), [*heads[1:].tolist(), len(own)]))
    return pa.table({
        "bucket": pa.array(bucket[heads], pa.int64()),
        "block": pa.array([block] * len(cuts), pa.int64()),
        "ranks": pa.array([_planes(own[a:b]) for a, b in cuts], pa.binary()),
        "documents": pa.array([_planes(documents[first[a:b]]) for a, b in cuts], pa.binary()),
        "counts": pa.array([_planes(counts[a:b]) for a, b in cuts], pa.binary())})


def answer(questions: pa.Table) -> pa.Table:
    """For each rank of each block, whether an earlier document of another block holds it,
    whether another block holds it at all, and its number of places in all blocks."""
    ranks = [_values(x.as_py(), np.uint64) for x in questions.column("ranks")]
    documents, counts = (np.concatenate([_values(x.as_py(), np.int64) for x in questions.column(name)])
                         for name in ("documents", "counts"))
    cuts = np.cumsum([len(x) for x in ranks])[:-1]
    every = np.concatenate(ranks)
    order = np.argsort(every, kind="stable")
    every = every[order]
    heads = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    holders = np.diff(np.append(heads, len(every)))
    smallest = np.repeat(np.minimum.reduceat(documents[order], heads), holders)
    earlier, shared = np.empty((2, len(every)), bool)
    earlier[order] = smallest < documents[order]
    shared[order] = np.repeat(holders > 1, holders)
    bits = [pa.array([np.packbits(x).tobytes() for x in np.split(flags, cuts)], pa.binary())
            for flags in (earlier, shared)]
    totals = np.empty_like(counts)
    totals[order] = np.repeat(np.add.reduceat(counts[order], heads), holders)
    return pa.table([questions.column("block"), questions.column("bucket"), *bits,
                     pa.array([_planes(x) for x in np.split(totals, cuts)], pa.binary())],
                    names=["block", "bucket", "earlier", "shared", "totals"])


def holders(ranks: np.ndarray, documents: np.ndarray, answers: pa.Table,
            n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each rank of a block: whether an earlier document holds it, whether any other
    does, and at how many places it stands in all documents."""
    own, first, place = np.unique(ranks, return_index=True, return_inverse=True)
    bucket = (own >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    _, sizes = np.unique(bucket, return_counts=True)
    answers = answers.sort_by("bucket")
    earlier, shared = (np.concatenate([np.zeros(0, np.uint8)] + [
        np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n)
        for x, n in zip(answers.column(name), sizes.tolist())]).astype(bool) for name in ("earlier", "shared"))
    later = documents > documents[first][place]
    shared[place[later]] = True
    totals = np.concatenate([np.zeros(0, np.int64)] + [_values(x.as_py(), np.int64) for x in answers.column("totals")])
    return earlier[place] | later, shared[place], totals[place]


def _first_round(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all prefixes and stretches, in the order of their documents."""
    ranks = np.stack((block.prefix, block.stretch), axis=1).reshape(-1)
    return ranks, np.repeat(block.ids[block.doc], 2)


def _settled(block: Block, answers: pa.Table, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors whose whole stretch repeats, and anchors whose strings are still open.

    If a prefix stands nowhere else than in equal stretches, those settle all its strings.
    """
    earlier, shared, totals = holders(*_first_round(block), answers, n_buckets)
    differs = totals[::2] != totals[1::2]
    return np.flatnonzero(earlier[1::2]), np.flatnonzero(shared[::2] & differs & ~earlier[1::2])


def _second_round(block: Block, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the sides of open anchors, in the order of their documents."""
    held, starts = block.sides(anchors)
    return (block.string_ranks(starts, block.short + block.side),
            block.ids[block.doc[anchors[held % max(len(anchors), 1)]]])


def _open_strings(block: Block, anchors: np.ndarray, answers: pa.Table,
                  n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and place of the document of every string that the first two rounds leave open."""
    _, known, _ = holders(*_second_round(block, anchors), answers, n_buckets)
    shared = np.zeros(2 * len(anchors), bool)
    shared[block.sides(anchors)[0]] = known
    return block.open_strings(anchors, shared)


def _of_round(answers: pa.Table, number: int) -> pa.Table:
    return answers.filter(pc.equal(answers.column("round"), number))


def spans(starts: np.ndarray, ends: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping and touching stretches of one document joined: starts, ends, documents."""
    order = np.argsort(starts, kind="stable")
    starts, ends, documents = starts[order], np.maximum.accumulate(ends[order]), documents[order]
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] > ends[:-1]) | (documents[1:] != documents[:-1])
    heads = np.flatnonzero(new)
    return starts[heads], ends[np.append(heads[1:], len(ends)) - 1] if len(heads) else ends, documents[heads]


def _kept(block: Block, starts: np.ndarray, ends: np.ndarray, documents: np.ndarray) -> pa.Table:
    """Each text's removed spans and remaining bytes."""
    cuts = np.searchsorted(documents, np.arange(len(block.ids) + 1))
    offset, found, rest = 0, [], []
    for i, text in enumerate(block.texts):
        own = slice(cuts[i], cuts[i + 1])
        pairs = list(zip((starts[own] - offset).tolist(), (ends[own] - offset).tolist()))
        found.append([{"start": a, "end": b} for a, b in pairs])
        edges = [0, *(x for pair in pairs for x in pair), len(text)]
        rest.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if pairs else text)
        offset += len(text)
    return pa.table({
        "doc_id": pa.array(block.ids, pa.int64()),
        "n_bytes": pa.array([len(text) for text in block.texts], pa.int64()),
        "spans": pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        "kept": pa.array(rest, pa.binary())})


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 50) -> DataFrame:
    """One row per input row: id, n_bytes, removed spans and the kept bytes.

    A byte goes if any string of ``length`` bytes that covers it also starts in a
    document with a smaller id; strings are judged on the input, as UTF-8 bytes.
    Spans are maximal, with start and exclusive end in bytes.  Null texts count as
    empty, and texts shorter than ``length`` stay whole.  Rows with equal ids are
    one document, so they don't remove each other's text.  A row without an id
    stays whole and removes nothing.  Other columns are not read.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_column].cast("string"), F.lit("")).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks, n_buckets = total // BLOCK_BYTES + 1, total // BUCKET_BYTES + 1
    block_of = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block")
    texts = rows.where("doc_id is not null").select(block_of, "doc_id", "text")

    def compared(questions: DataFrame, label: str) -> DataFrame:
        with released_shuffles(docs.sparkSession):
            return stored(questions.groupBy("bucket").applyInArrow(answer, ANSWER), label)

    def with_answers(answers: DataFrame, run: Callable, schema: str) -> DataFrame:
        return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)

    def short_ranks(table: pa.Table) -> pa.Table:
        return ask(*_first_round(Block(table, length)), table.column("block")[0].as_py(), n_buckets)

    def side_ranks(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, length)
        anchors = _settled(block, _of_round(answers, 1), n_buckets)[1]
        return ask(*_second_round(block, anchors), table.column("block")[0].as_py(), n_buckets)

    def full_ranks(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, length)
        anchors = _settled(block, _of_round(answers, 1), n_buckets)[1]
        starts, doc = _open_strings(block, anchors, _of_round(answers, 2), n_buckets)
        return ask(block.string_ranks(starts, length), block.ids[doc], table.column("block")[0].as_py(), n_buckets)

    def removed(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, length)
        repeated, anchors = _settled(block, _of_round(answers, 1), n_buckets)
        starts, doc = _open_strings(block, anchors, _of_round(answers, 2), n_buckets)
        known, _, _ = holders(block.string_ranks(starts, length), block.ids[doc], _of_round(answers, 3), n_buckets)
        return _kept(block, *spans(np.append(block.first[repeated], starts[known]),
                                   np.append(block.last[repeated], starts[known]) + length,
                                   np.append(block.doc[repeated], doc[known])))

    answers = compared(texts.groupBy("block").applyInArrow(short_ranks, QUESTION), "short-ranks").withColumn(
        "round", F.lit(1))
    for number, run, label in ((2, side_ranks, "side-ranks"), (3, full_ranks, "full-ranks")):
        answers = answers.unionByName(
            compared(with_answers(answers, run, QUESTION), label).withColumn("round", F.lit(number)))
    result = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    no_id = rows.where("doc_id is null").select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"),
        F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"), F.col("text").alias("kept"))
    return with_answers(answers, removed, result).unionByName(no_id).withColumnRenamed("doc_id", id_column)
