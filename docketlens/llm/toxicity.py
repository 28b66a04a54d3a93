"""Toxicity from confirmed examples and unlabelled text (non-negative PU learning).

A linear classifier over the words that occur in a text, and over their first
four bytes, is trained without negative examples.  Unlabelled text holds toxic
text too, in a share ``prior``; the risk on negatives is therefore the risk of
calling unlabelled text toxic, less the part that toxic text contributes to it.
That estimate can't truly be negative, so when it falls below zero the step
undoes the overfitting instead of following it.

Every word that is at least twice as common in confirmed examples gets a weight,
so texts that hold only rare toxic words are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .decontaminate import PUNCTUATION
from .shingles import release_memory, text_buffer, word_hashes

SLOTS = 1 << 20
STEM_BYTES = 4
LEAST_LIFT = 2


@dataclass
class ToxicityModel:
    """Weights of the chosen slots, and of every text."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, present: np.ndarray) -> float:
        """Probability for the sorted distinct slots of one text."""
        at = np.searchsorted(self.slots, present)
        at[at == len(self.slots)] = 0
        total = self.bias
        if len(self.slots):
            total += self.weights[at[self.slots[at] == present]].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def word_slots(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct slots of the words and stems of each text."""
    data, offsets = text_buffer(column)
    whole = word_hashes(data, offsets, PUNCTUATION)
    stems = word_hashes(data, offsets, PUNCTUATION, STEM_BYTES)
    for (_, words, counts), (_, starts, _) in zip(whole, stems):
        both = np.stack((words, starts ^ np.uint64(1 << 19)), axis=1) & np.uint64(SLOTS - 1)
        at = 0
        for n in counts.tolist():
            yield np.unique(both[at:at + n])
            at += n


def fit_toxicity(examples: DataFrame, prior: float, text_column: str = "text",
                 toxic_column: str = "toxic", steps: int = 400) -> ToxicityModel:
    """Train on a bounded sample of rows: toxic is true if confirmed, else the text is unlabelled.

    ``prior`` is the share of toxic text among unlabelled text.  Without toxic
    or without unlabelled examples the model gives every text the prior.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [x.astype(np.uint32).tobytes() for x in word_slots(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.binary()), batch.column(1)],
                                             names=["slots", "toxic"])

    rows = examples.select(F.col(text_column).cast("string"), F.coalesce(
        F.col(toxic_column).cast("boolean"), F.lit(False))).mapInArrow(extract, "slots binary, toxic boolean").collect()
    texts = [np.frombuffer(row.slots, np.uint32) for row in rows]
    toxic = np.array([row.toxic for row in rows], bool)
    prior = min(max(prior, 1e-4), 0.9)
    unsure = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / (1 - prior))))
    if not toxic.any() or toxic.all():
        return unsure
    counts = [np.bincount(np.concatenate([t for t, y in zip(texts, toxic) if y == side]), minlength=SLOTS)
              for side in (True, False)]
    share, rest = ((c + 0.5) / (n + 1) for c, n in zip(counts, (toxic.sum(), (~toxic).sum())))
    chosen = np.flatnonzero((counts[0] > 2) & (share > LEAST_LIFT * rest))
    at = np.full(SLOTS, -1)
    at[chosen] = np.arange(len(chosen))
    known = [columns[columns >= 0] for columns in (at[text] for text in texts)]
    positive, unlabelled = (_SparseRows([row for row, y in zip(known, toxic) if y == side], len(chosen))
                            for side in (True, False))
    weights, bias = _descend(positive, unlabelled, prior, steps)
    return ToxicityModel(chosen.astype(np.uint64), weights, bias)


class _SparseRows:
    """A matrix of zeros and ones, given by the columns of the ones in each row."""

    def __init__(self, rows: list[np.ndarray], width: int):
        self.height, self.width = len(rows), width
        self.row = np.repeat(np.arange(len(rows)), [len(columns) for columns in rows])
        self.column = np.concatenate(rows)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Per row, the sum of its columns' weights."""
        return np.bincount(self.row, weights[self.column], self.height)

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Per column, the sum of its rows' values."""
        return np.bincount(self.column, values[self.row], self.width)


def _descend(positive: _SparseRows, unlabelled: _SparseRows, prior: float, steps: int,
             rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk of the sigmoid loss with Adam."""
    theta = np.zeros(positive.width + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)

    def slope(rows: _SparseRows) -> tuple[np.ndarray, float]:
        """Gradient and value of the mean score, the loss of calling rows negative."""
        score = 1 / (1 + np.exp(-np.clip(rows.times(theta[:-1]) + theta[-1], -30, 30)))
        pull = score * (1 - score) / rows.height
        return np.append(rows.summed(pull), pull.sum()), float(score.mean())

    for step in range(1, steps + 1):
        toxic_slope, toxic_score = slope(positive)
        other_slope, other_score = slope(unlabelled)
        negative = other_slope - prior * toxic_slope
        if other_score - prior * toxic_score < 0:
            gradient = -negative
        else:
            gradient = negative - prior * toxic_slope
        gradient += decay * np.append(theta[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, score) per input row: the probability that the whole text is toxic.

    A null or empty text is scored by the bias alone.  Rows may repeat.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(present) for present in word_slots(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["id", "score"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string"))
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """The input rows whose text scores below the threshold, with all their columns.

    Null texts count as empty; repeated rows stay or go together.
    """
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([model.score(present) for present in word_slots(column)], pa.float64())
        release_memory()

    return docs.where(score(docs[text_column].cast("string")) < threshold)
