"""Language identification by the nearest of several centroids per language.

A text is a vector of byte n-gram counts (one to three bytes, hashed into
slots), damped, weighted by inverse document frequency and normalised.  The
training vectors of each language are clustered by cosine, and a text takes the
language of the closest centroid.  Texts farther from it than nearly all of its
training texts are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import text_buffer

SLOTS = 2048
BLOCK = 1 << 20
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Centroids with their languages and the smallest similarity each accepts."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def gram_counts(text: np.ndarray) -> np.ndarray:
    """Slot counts of the 1- to 3-byte grams of one text, with A-Z in lower case."""
    counts = np.zeros(SLOTS, np.int64)
    for start in range(0, len(text), BLOCK):
        part = text[start:start + BLOCK + 2].astype(np.uint32)
        part += 32 * ((part >= 65) & (part <= 90)).astype(np.uint32)
        code = part
        for width in (1, 2, 3):
            if width > 1:
                code = code[:-1] * np.uint32(257) + part[width - 1:]
            own = code[:BLOCK]
            slots = (own * np.uint32(2654435761) + np.uint32(width * 40503)) >> np.uint32(21)
            counts += np.bincount(slots, minlength=SLOTS)
    return counts


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_buffer(column)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[start:stop]


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts).astype(np.float32) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def inverse_frequencies(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Inverse document frequency of each slot over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for text in _texts(batch.column(0)):
                held += gram_counts(text) > 0
                rows += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(SLOTS + 1)), pa.array(np.append(held, rows))], names=["slot", "held"])

    totals = np.zeros(SLOTS + 1)
    for row in (docs.select(F.col(text_column).cast("string")).mapInArrow(count, "slot long, held long")
                .groupBy("slot").agg(F.sum("held").alias("held")).collect()):
        totals[row.slot] = row.held
    return (np.log((1 + totals[-1]) / (1 + totals[:-1])) + 0.1).astype(np.float32)


def fit_languages(examples: DataFrame, weights: np.ndarray, text_column: str = "text",
                  lang_column: str = "lang", clusters: int = 4, keep: float = 0.999) -> LanguageModel:
    """Cluster a bounded sample of labelled rows into centroids per language.

    ``keep`` is the share of a centroid's training texts that it accepts.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gram_counts(text) for text in _texts(batch.column(0))]
            vectors = _vectors(np.array(found).reshape(-1, SLOTS), weights).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.tobytes() for v in vectors], pa.binary()), batch.column(1)],
                names=["vector", "lang"])

    rows = (examples.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
            .select(F.col(text_column).cast("string"), F.col(lang_column).cast("string"))
            .mapInArrow(extract, "vector binary, lang string").collect())
    groups: dict[str, list[np.ndarray]] = {}
    for row in sorted(rows, key=lambda row: (row.lang, bytes(row.vector))):
        groups.setdefault(row.lang, []).append(np.frombuffer(row.vector, np.float16))
    centroids, languages, least = [], [], []
    for lang, vectors in groups.items():
        for centre, lowest in _cluster(np.stack(vectors).astype(np.float32), clusters, keep):
            centroids.append(centre)
            languages.append(lang)
            least.append(lowest)
    return LanguageModel(weights, np.array(centroids, np.float32).reshape(-1, SLOTS), languages, np.array(least))


def _cluster(vectors: np.ndarray, clusters: int, keep: float) -> Iterator[tuple[np.ndarray, float]]:
    """Spherical k-means from spread-out starting points."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        farthest = np.argmin((vectors @ centres.T).max(axis=1))
        centres = np.concatenate((centres, vectors[farthest:farthest + 1]))
    for _ in range(12):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    similarity = vectors @ centres.T
    nearest = np.argmax(similarity, axis=1)
    for c in range(len(centres)):
        if (nearest == c).any():
            yield centres[c], float(np.quantile(similarity[nearest == c, c], 1 - keep))


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """(id, lang, similarity, accepted) per input row, from the whole text.

    ``lang`` is the nearest language, whether accepted or not; it is ``und``
    with similarity 0 for a text that is null or has no letter, and for every
    text if no language was learned.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                counts = np.array([gram_counts(text) for text in _texts(part.column(1))])
                lettered = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                if not model.languages:
                    lettered[:] = False
                    similarity = np.zeros((part.num_rows, 1))
                else:
                    similarity = _vectors(counts, model.weights) @ model.centroids.T
                nearest = similarity.argmax(axis=1)
                best = np.where(lettered, np.clip(similarity.max(axis=1), 0, 1), 0.0)
                names = [model.languages[c] if ok else UNKNOWN for c, ok in zip(nearest, lettered)]
                accepted = [bool(ok and s >= model.least[c]) for c, ok, s in zip(nearest, lettered, best)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names), pa.array(best.astype(np.float64)), pa.array(accepted)],
                    names=["id", "lang", "similarity", "accepted"])

    text = docs[text_column].cast("string")
    rows = docs.select(docs[id_column].alias("id"), text,
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))
    return rows.mapInArrow(run, f"id {kind}, lang string, similarity double, accepted boolean"
                           ).withColumnRenamed("id", id_column)
