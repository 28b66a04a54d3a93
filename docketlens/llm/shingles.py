"""Word shingles of whole texts, hashed in numpy straight from Arrow buffers.

Words are maximal runs of non-whitespace bytes (space, tab, line feed,
vertical tab, form feed, carriage return) after lower-casing A-Z.  A shingle
is k consecutive words; a text with fewer words has its whole word sequence as
its only shingle, and a text without words has none.

Texts are hashed in blocks of bounded size, so memory does not grow with
the size of an Arrow batch; a longer text is cut between words and its word
hashes are joined again before shingles are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 16, dtype=np.uint64) * _U64(2) + _U64(1)


def release_memory() -> None:
    """Give freed memory back to the system, which a waiting worker would hold on to."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


class _Tables:
    """Byte classes, random byte values, and powers of an odd base and its inverse."""

    def __init__(self, drop: bytes = b""):
        values = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)
        for upper in range(ord("A"), ord("Z") + 1):
            values[upper] = values[upper + 32]
        self.values = values
        self.space = np.zeros(256, bool)
        self.space[list(b" \t\n\v\f\r")] = True
        self.dropped = np.zeros(256, bool)
        self.dropped[list(drop)] = True
        self.powers = np.ones(1, np.uint64)
        self.inverse = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.powers) >= n:
            return
        size = max(n, BLOCK_BYTES + 1)
        self.powers = np.full(size, _BASE, np.uint64)
        self.inverse = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        self.powers[0] = self.inverse[0] = 1
        self.powers = np.cumprod(self.powers, dtype=np.uint64)
        self.inverse = np.cumprod(self.inverse, dtype=np.uint64)


_TABLES: dict[bytes, _Tables] = {}


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_block(data: np.ndarray, offsets: np.ndarray, drop: bytes,
                longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, words per text) of one block of texts."""
    tables = _TABLES.setdefault(drop, _Tables(drop))
    if drop:
        keep = ~tables.dropped[data]
        kept = np.concatenate(([0], np.cumsum(keep)))
        data, offsets = data[keep], kept[offsets]
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    tables.grow(n + 1)
    space = tables.space[data]
    first = np.ones(n + 1, bool)
    first[1:] = space
    first[offsets] = True
    starts = np.flatnonzero(first[:-1] & ~space)
    stops = np.flatnonzero((first[1:] | np.append(space[1:], True)) & ~space) + 1
    if longest:
        stops = np.minimum(stops, starts + longest)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(tables.values[data] * tables.powers[:n], out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * tables.inverse[starts]
    hashes = mix(hashes + (stops - starts).astype(np.uint64))
    return hashes, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray, drop: bytes = b"",
                longest: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, word hashes, words per text) for blocks of whole texts.

    Bytes in ``drop`` are removed before words are formed; with ``longest``, only
    that many first bytes of each word count.
    """
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1
        if j > i:
            j = min(j, n)
            block = _hash_block(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], drop, longest)
            yield i, *block
            i = j
            continue
        pieces, at, stop = [], int(offsets[i]), int(offsets[i + 1])
        while at < stop:
            end = min(at + BLOCK_BYTES, stop)
            while end < stop and int(data[end]) not in b" \t\n\v\f\r":
                end += 1
            pieces.append(_hash_block(data[at:end], np.array([0, end - at]), drop, longest)[0])
            at = end
        words = np.concatenate(pieces)
        yield i, words, np.array([len(words)])
        i += 1


def shingle_hashes(words: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingle hashes in text order, shingles per text), repeats included."""
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(words))
    sums = np.zeros(len(words), np.uint64)
    for j in range(min(k, len(words))):
        sums[:len(words) - j] += np.where(left[:len(words) - j] > j, words[j:] * _WORD_FACTORS[j], _U64(0))
    keep = (left >= k) | (left == np.repeat(counts, counts))
    return mix(sums + np.minimum(left, k).astype(np.uint64))[keep], np.where(
        counts > 0, np.maximum(counts - k + 1, 1), 0)


def shingle_sets(column: pa.Array, k: int, drop: bytes = b"") -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a column, in order."""
    data, offsets = text_buffer(column)
    for _, words, counts in word_hashes(data, offsets, drop):
        hashes, sizes = shingle_hashes(words, counts, k)
        at = 0
        for size in sizes.tolist():
            yield np.unique(hashes[at:at + size])
            at += size
