"""Text quality from a byte-level convolutional network in numpy.

The network reads overlapping chunks that cover the whole text:

* each of 16 learned filters looks at six consecutive bytes and keeps its
  largest response (max pooling);
* learned weights also read how far each stretch of 64 bytes repeats the bytes
  2 to 40 places before it, again at its largest, which shows repeated words;
* one logistic unit combines all maxima into a probability.

A filter's weights are a table of values per byte and place, so its response
is a sum of look-ups.  For scoring, tables of neighbouring places are merged
into tables of byte pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import text_buffer

WIDTH = 6
FILTERS = 16
LAGS = np.arange(2, 41)
STRETCH = 64
CHUNK = 1 << 15


@dataclass
class QualityModel:
    """Filter tables (place, byte, filter), filter offsets, and the output unit."""

    tables: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: float

    def pair_tables(self) -> np.ndarray:
        """Tables over byte pairs: the sums of two neighbouring places."""
        return np.stack([(self.tables[p][:, None] + self.tables[p + 1][None]).reshape(-1, FILTERS)
                         for p in range(0, WIDTH, 2)])


def repeats(text: np.ndarray) -> np.ndarray:
    """For each lag, the largest share of equal bytes in a stretch of the text.

    The last stretch is counted back from the end; in a shorter text, what lies
    before its start counts as unequal.
    """
    most = np.zeros(len(LAGS), np.uint8)
    overlap = int(LAGS[-1]) + STRETCH
    for start in range(0, len(text), CHUNK):
        part = text[start:start + CHUNK + overlap]
        whole = len(part) // STRETCH * STRETCH
        if whole:
            # One column per stretch, so that all stretches are compared and counted at once.
            windows = sliding_window_view(np.append(part, np.zeros(overlap, np.uint8)), overlap)
            places = np.ascontiguousarray(windows[:whole:STRETCH].T)
            later = sliding_window_view(places[LAGS[0]:], len(LAGS), axis=0).transpose(0, 2, 1)
            same = later == places[:STRETCH, None]
            same[:, :, -1] &= np.arange(whole - STRETCH, whole)[:, None] + LAGS < len(part)
            most = np.maximum(most, same.sum(axis=0, dtype=np.uint8).max(axis=1))
        last = np.full(overlap, -1, np.int16)  # -1 equals no byte
        last[-len(part):] = part[-overlap:]
        before = sliding_window_view(last, STRETCH)[LAGS[-1] - LAGS]
        equal = (before == last[-STRETCH:]) & (before >= 0)
        most = np.maximum(most, equal.sum(axis=1, dtype=np.uint8))
    return (most / STRETCH).astype(np.float32)


def _padded(text: np.ndarray) -> np.ndarray:
    return np.pad(text, (0, max(WIDTH - len(text), 0)))


def _largest(rows: np.ndarray) -> np.ndarray:
    """The maximum of each column; halving is faster than numpy's maximum over few columns."""
    while len(rows) > 1:
        half = (len(rows) + 1) // 2
        rows = np.maximum(rows[:half], rows[-half:])
    return rows[0]


def largest_responses(text: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Max-pooled filter responses over all chunks of a text."""
    text = _padded(text)
    best = np.full(FILTERS, -np.inf, np.float32)
    for start in range(0, len(text) - WIDTH + 1, CHUNK):
        part = text[start:start + CHUNK + WIDTH - 1].astype(np.intp)
        codes = part[:-1] * 256 + part[1:]
        n = len(part) - WIDTH + 1
        response = pairs[0].take(codes[:n], axis=0)
        for p in range(1, WIDTH // 2):
            response += pairs[p].take(codes[2 * p:2 * p + n], axis=0)
        best = np.maximum(best, _largest(response))
    return best


def fit_quality(examples: DataFrame, text_column: str = "text", label_column: str = "quality",
                epochs: int = 6, rate: float = 0.02, seed: int = 3) -> QualityModel:
    """Train on the whole texts of a bounded sample of labelled rows (1 is good).

    Both labels weigh the same in training; the output is then shifted to the
    sample's share of good texts.  Without examples of both labels, every text
    gets that share.
    """
    rows = (examples.where(F.col(label_column).isNotNull())
            .select(F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                    F.col(label_column).cast("int").alias("label")).collect())
    rows = sorted(rows, key=lambda row: row.text)
    rng = np.random.default_rng(seed)
    texts = [np.frombuffer(row.text.encode(), np.uint8) for row in rows]
    labels = np.array([row.label for row in rows], np.float32)
    good = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    prior = float(np.log(good / (1 - good)))
    tables = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
    offsets = np.zeros(FILTERS, np.float32)
    output = np.concatenate((rng.normal(0, 0.1, FILTERS), np.zeros(len(LAGS)))).astype(np.float32)
    if not 0 < labels.sum() < len(labels):
        return QualityModel(tables, offsets, np.zeros_like(output), prior)
    weight = np.where(labels == 1, 0.5 / good, 0.5 / (1 - good))
    lagged = [repeats(text) for text in texts]
    texts = [_padded(text) for text in texts]
    bias, columns = 0.0, np.arange(FILTERS)
    scale_tables, scale_output = np.full_like(tables, 1e-3), np.full_like(output, 1e-3)
    for epoch in range(epochs):
        for i in rng.permutation(len(texts)):
            text = texts[i]
            n = len(text) - WIDTH + 1
            response = tables[0].take(text[:n], axis=0)
            for p in range(1, WIDTH):
                response += tables[p].take(text[p:p + n], axis=0)
            where = response.argmax(axis=0)
            pooled = np.tanh(response[where, columns] + offsets)
            inputs = np.concatenate((pooled, lagged[i]))
            score = 1 / (1 + np.exp(-np.clip(inputs @ output + bias, -30, 30)))
            error = np.float32((score - labels[i]) * weight[i])
            back = error * output[:FILTERS] * (1 - pooled ** 2)
            change = error * inputs
            scale_output += change ** 2
            output -= rate * change / np.sqrt(scale_output) * 2
            bias -= rate * error
            offsets -= rate * back
            for p in range(WIDTH):
                seen = text[where + p]
                scale_tables[p, seen, columns] += back ** 2
                tables[p, seen, columns] -= rate * back / np.sqrt(scale_tables[p, seen, columns]) * 2
    return QualityModel(tables, offsets, output, bias + prior)


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(id, score) per input row: the probability that the whole text is good.

    A null text counts as empty, and an empty text is read as zero bytes.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = model.pair_tables()
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            scores = []
            for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                text = data[start:stop]
                pooled = np.tanh(largest_responses(text, pairs) + model.offsets)
                total = np.concatenate((pooled, repeats(text))) @ model.output + model.bias
                scores.append(float(1 / (1 + np.exp(-np.clip(total, -50, 50)))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["id", "score"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string"))
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)
