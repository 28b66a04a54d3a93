"""Find benchmark passages in documents by SimHash windows and exact similarity.

Every benchmark item is compared with windows of its own size, counted in word
shingles, at every position of every document:

1. Only windows in which enough shingles belong to some item of that size are
   fingerprinted; fewer could not reach the similarity.
2. A window's fingerprint is a 128-bit SimHash, indexed in 8 blocks of 16 bits.
   Two fingerprints that differ in at most 39 bits differ in at most 4 bits of
   some block, so the items near a window in any block include all items within
   39 bits.  At 80 % similarity about 19 bits differ; unrelated texts differ in 64.
3. Candidates are confirmed by weighted Jaccard similarity: shared shingle
   occurrences over all shingle occurrences of window and item.

Words are compared without ASCII punctuation and with A-Z in lower case.  Items too
short for a shingle are found as exact sequences of words.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import fresh_dir
from .filters import without_ids
from .shingles import mix, release_memory, shingle_hashes, text_buffer, word_hashes

PUNCTUATION = string.punctuation.encode()
BLOCKS = 8
BLOCK_RADIUS = 4
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
GATE_BITS = 1 << 22
ITEMS_PER_PASS = 20_000
CHARS_PER_PASS = 32_000_000


def simhash(shingles: np.ndarray) -> np.ndarray:
    """128-bit fingerprints, as 16 bytes, of rows of shingle hashes."""
    hashes = np.stack((shingles, mix(shingles + np.uint64(0x1F83D9ABFB41BD6B))), axis=-1)
    bits = np.unpackbits(hashes.view(np.uint8), axis=-1)
    return np.packbits(2 * bits.sum(axis=-2, dtype=np.int32) > shingles.shape[-1], axis=-1)


class BenchmarkIndex:
    """Items by window size, with their fingerprints."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, percent: int):
        self.k, self.percent = shingle_words, percent
        data, offsets = text_buffer(pa.array([text for _, text in items], pa.string()))
        sizes: dict[int, list[tuple[int, np.ndarray]]] = {}
        self.short: dict[int, dict[int, list[int]]] = {}
        for first, words, counts in word_hashes(data, offsets, PUNCTUATION):
            hashes, lengths = shingle_hashes(words, counts, shingle_words)
            ends = np.cumsum(lengths)
            for i, n_words in enumerate(counts.tolist()):
                if n_words >= shingle_words:
                    sizes.setdefault(int(lengths[i]), []).append(
                        (items[first + i][0], hashes[ends[i] - lengths[i]:ends[i]]))
                elif n_words:
                    sequence = int(shingle_hashes(words[counts[:i].sum():][:n_words], counts[i:i + 1], n_words)[0][0])
                    self.short.setdefault(n_words, {}).setdefault(sequence, []).append(items[first + i][0])
        self.gate = np.zeros(GATE_BITS, bool)
        self.sizes = {size: _Window(group) for size, group in sorted(sizes.items())}
        for window in self.sizes.values():
            self.gate[window.vocabulary & np.uint64(GATE_BITS - 1)] = True

    def matches(self, shingles: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """(item, similarity, first shingle, shingles) of the best window of each item found."""
        hits = np.flatnonzero(self.gate[shingles & np.uint64(GATE_BITS - 1)])
        if not len(hits):
            return
        for size, window in self.sizes.items():
            width = min(size, len(shingles))
            # shared / (width + size - shared) reaches the similarity from here on
            needed = self.percent * (width + size) / (100 + self.percent)
            if width < needed or len(hits) < needed:
                continue
            known = np.zeros(len(shingles) + 1, np.int64)
            known[hits + 1] = np.isin(shingles[hits], window.vocabulary)
            np.cumsum(known, out=known)
            starts = np.flatnonzero(known[width:] - known[:len(known) - width] >= needed)
            best: dict[int, tuple[float, int]] = {}
            for start in starts.tolist():
                part = shingles[start:start + width]
                for item in window.near(simhash(part)):
                    similarity = window.similarity(part, item)
                    if similarity * 100 >= self.percent and similarity > best.get(item, (0.0, 0))[0]:
                        best[item] = similarity, start
            for item, (similarity, start) in best.items():
                yield window.ids[item], similarity, start, width


    def short_matches(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, words) of the first place of each short item in each text."""
        for n_words, items in self.short.items():
            sequences, sizes = shingle_hashes(words, counts, n_words)
            ends, seen = np.cumsum(sizes), set()
            for at in np.flatnonzero(np.isin(sequences, np.array(list(items), np.uint64))).tolist():
                text = int(np.searchsorted(ends, at, side="right"))
                if counts[text] >= n_words:
                    for item in items[int(sequences[at])]:
                        if (text, item) not in seen:
                            seen.add((text, item))
                            yield text, item, at - int(ends[text] - sizes[text]), n_words


class _Window:
    """The items of one size."""

    def __init__(self, group: list[tuple[int, np.ndarray]]):
        self.ids = [item for item, _ in group]
        self.counts = [Counter(shingles.tolist()) for _, shingles in group]
        self.vocabulary = np.unique(np.concatenate([shingles for _, shingles in group]))
        self.prints = np.stack([simhash(shingles) for _, shingles in group]).view(np.uint16)
        self.index: dict[tuple[int, int], np.ndarray] = {}

    def _near_in_block(self, block: int, value: int) -> np.ndarray:
        """Items whose block differs from a value in few bits; worked out once per value."""
        found = self.index.get((block, value))
        if found is None:
            distance = np.bitwise_count(self.prints[:, block] ^ np.uint16(value))
            found = self.index[block, value] = np.flatnonzero(distance <= BLOCK_RADIUS).astype(np.int32)
        return found

    def near(self, fingerprint: np.ndarray) -> list[int]:
        """All items whose fingerprint lies within the radius."""
        own = fingerprint.view(np.uint16)
        some = np.unique(np.concatenate([self._near_in_block(*place) for place in enumerate(own.tolist())]))
        distance = np.bitwise_count(self.prints[some] ^ own).sum(axis=1)
        return some[distance <= RADIUS].tolist()

    def similarity(self, part: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity, each shingle weighing its number of occurrences."""
        mine, other = Counter(part.tolist()), self.counts[item]
        shared = sum(min(n, other[shingle]) for shingle, n in mine.items())
        return shared / (len(part) + other.total() - shared)


def _passes(items: Iterable) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in groups of bounded number and size."""
    group, chars = [], 0
    for item, text in items:
        group.append((item, text or ""))
        chars += len(group[-1][1])
        if len(group) >= ITEMS_PER_PASS or chars >= CHARS_PER_PASS:
            yield group
            group, chars = [], 0
    if group:
        yield group


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id",
                    item_text_column: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """(id, item id, similarity, first_word, n_words) for each benchmark item found in a document.

    The position is that of the most similar window, in words that hold more
    than punctuation; of equal ones the first.  Items are read in groups of
    bounded size, with one pass over the documents per group, whose matches are
    stored before the next group is read.  Items with fewer than ``shingle_words``
    words are found where a document holds exactly their words in a row.  Null
    texts and items without words match nothing; a repeated document or item
    gives repeated rows.
    """
    schema = (f"{id_column} long, {item_column} long, similarity double, first_word long, n_words long")
    rows = docs.select(docs[id_column].cast("long"), docs[text_column].cast("string"))
    items = benchmark.select(benchmark[item_column].cast("long"), benchmark[item_text_column].cast("string"))
    spark = docs.sparkSession
    folder = fresh_dir(spark, "benchmark-leaks")
    spark.createDataFrame([], schema).write.parquet(folder)  # a benchmark may have no items
    for group in _passes(items.toLocalIterator()):
        rows.mapInArrow(_search(group, shingle_words, percent, schema), schema).write.mode("append").parquet(folder)
        del group  # else it would stay in memory while the next one is read
    return spark.read.schema(schema).parquet(folder)


def _search(group: list[tuple[int, str]], shingle_words: int, percent: int, schema: str):
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(group, shingle_words, percent)
        for batch in batches:
            ids, out = batch.column(0), []
            data, offsets = text_buffer(batch.column(1))
            for first, words, counts in word_hashes(data, offsets, PUNCTUATION):
                hashes, sizes = shingle_hashes(words, counts, shingle_words)
                ends = np.cumsum(sizes)
                out += [(ids[first + i].as_py(), item, 1.0, start, n_words)
                        for i, item, start, n_words in index.short_matches(words, counts)]
                held = np.append(0, np.cumsum(index.gate[hashes & np.uint64(GATE_BITS - 1)]))
                for i in np.flatnonzero(held[ends] > held[ends - sizes]).tolist():
                    for item, similarity, start, width in index.matches(hashes[ends[i] - sizes[i]:ends[i]]):
                        out.append((ids[first + i].as_py(), item, similarity, start,
                                    width + shingle_words - 1))
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
        release_memory()

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The input rows without documents that hold a benchmark item.

    Rows with a null id or text stay; repeated rows stay or go together.
    """
    leaks = benchmark_leaks(docs, benchmark, id_column, text_column)
    return without_ids(docs, leaks, id_column)
