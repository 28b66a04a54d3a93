"""Rank documents for query items by their terms, scoring equal documents once.

A document's score for an item depends only on how often it holds the item's
terms and on its length.  So each document is reduced to a vector of the counts
of terms that occur in some item, its bag.  Documents with the same bag and the
same length norm form one class:

1. one pass over the texts stores every document's bag and number of terms;
2. classes are scored, each task keeping the best per item;
3. only the members of classes that are among the best of an item are looked up,
   in ascending order of their ids.

The first k members of a class fill any list of k documents, so a class of
millions of copies costs no more than one of k.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_dir, stored
from .items import bounded_groups

# ASCII bytes that are neither letters nor digits separate terms; A-Z become a-z.
TERM_BYTES = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
SLICES = 64
RANKED = "item_id long, rank int, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in order."""
    return (text or "").encode().translate(TERM_BYTES).split()


class Items:
    """The items of one group as lists of term numbers."""

    def __init__(self, group: list[tuple[int, str]]):
        self.ids = [item for item, _ in group]
        terms = [sorted(set(terms_of(text))) for _, text in group]
        self.number = {term: i for i, term in enumerate(sorted(set().union(*terms)))}
        self.terms = [[self.number[term] for term in own] for own in terms]

    def bags(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's number of terms and its bag: term numbers and counts, ascending."""
        number = self.number
        for batch in batches:
            sizes, bags = [], []
            for value in batch.column(1):
                terms = terms_of(value.as_py())
                counts = Counter(filter(number.__contains__, terms))
                sizes.append(len(terms))
                bags.append(np.array(sorted((number[t], n) for t, n in counts.items()), "<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())],
                names=["doc_id", "n_terms", "bag"])


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents that hold each term, per batch."""
    for batch in batches:
        terms, counts = np.unique(_entries(batch.column(0))[:, 0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(counts, pa.int64())],
                                         names=["term", "documents"])


def _entries(bags: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(bags.to_pylist()), "<u4").reshape(-1, 2).astype(np.int64)


def _scores(items: Items, weights: np.ndarray, k: int):
    """A task's k best classes for each item, as (item, class, first document, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, object)) for _ in items.ids]
        for batch in batches:
            names, documents, norms = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            entries = _entries(batch.column(3))
            sizes = pc.binary_length(batch.column(3)).to_numpy(zero_copy_only=False) // 8
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(entries[:, 0], kind="stable")
            term, tf, owner = entries[order, 0], entries[order, 1], owner[order]
            part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * norms[owner]))
            cuts = np.searchsorted(term, np.arange(len(weights) + 1))
            for i, own in enumerate(items.terms):
                score = np.zeros(len(sizes), np.int64)
                for t in own:
                    held = slice(cuts[t], cuts[t + 1])
                    score[owner[held]] += part[held]  # a class holds a term once
                old = best[i]
                enough = old[0][-1] if len(old[0]) == k else 1
                found = np.flatnonzero(score >= max(enough, 1))
                if len(found):
                    merged = [np.concatenate(pair) for pair in zip(old, (score[found], documents[found], names[found]))]
                    first = np.lexsort((merged[1], -merged[0]))[:k]
                    best[i] = tuple(column[first] for column in merged)
        for item, (score, documents, names) in zip(items.ids, best):
            if len(score):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(score), pa.int64()), pa.array(names.tolist(), pa.binary()),
                     pa.array(documents, pa.int64()), pa.array(score, pa.int64())],
                    names=["item_id", "class", "first_doc", "score"])

    return run


def _first(rows: DataFrame, k: int, group: list[str], order: list[Column]) -> DataFrame:
    """The first k rows of each group with their rank, chosen in slices so that no task sorts all."""
    place = F.row_number()
    slices = Window.partitionBy(*group, F.pmod(F.xxhash64(*rows.columns), F.lit(SLICES))).orderBy(*order)
    few = rows.withColumn("rank", place.over(slices)).where(F.col("rank") <= k).drop("rank")
    return few.withColumn("rank", place.over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)


def _ranked(docs: DataFrame, items: Items, k: int) -> DataFrame:
    bags = stored(docs.mapInArrow(items.bags, "doc_id long, n_terms long, bag binary"), "term-bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = bags.where("length(bag) > 0")
    weights = np.zeros(len(items.number), np.int64)
    counts = held.select("bag").mapInArrow(_holders, "term long, documents long")
    for row in (counts.groupBy("term").agg(F.sum("documents").alias("df"))
                .select("term", F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))).collect()):
        weights[row[0]] = row[1]  # one row for each term of the group's items
    # Decimal, since lengths times documents can pass 64 bits.
    norm = F.expr(f"50 + (cast(50 * n_terms as decimal(19, 0)) * {n_docs}BD) div {max(n_terms, 1)}BD")
    classed = held.where("doc_id is not null").select("doc_id", "bag", norm.alias("norm")).withColumn(
        "class", F.unhex(F.sha2(F.concat("bag", F.lit(":").cast("binary"), F.col("norm").cast("string").cast("binary")), 256)))
    # Grouping by the vector beside its hash also verifies that members are equal.
    classes = classed.groupBy("class", "norm", "bag").agg(F.min("doc_id").alias("first_doc"))
    scored = classes.select("class", "first_doc", "norm", "bag").mapInArrow(
        _scores(items, weights, k), "item_id long, class binary, first_doc long, score long")
    best = stored(_first(scored, k, ["item_id"], [F.desc("score"), F.asc("first_doc")])
                  .select("item_id", "class", "score"), "best-classes")
    members = _first(classed.select("class", "doc_id").join(best.select("class").distinct(), "class"),
                     k, ["class"], [F.asc("doc_id")]).drop("rank")
    listed = best.join(members, "class").select("item_id", "doc_id", "score")
    return _first(listed, k, ["item_id"], [F.desc("score"), F.asc("doc_id")]).select(
        "item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score) of the k highest-scoring documents of each item.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case.  A term's weight falls with the share of documents that hold it,
    and its part in the score rises with its count and falls with the document's
    length.  Only scores above 0 are listed; equal scores rank by ascending id.

    Null texts hold no terms.  A document without an id counts in the statistics
    and isn't listed.  A repeated document row counts and is listed again; items
    that repeat an id are ranked as one item with the terms of all of them.
    """
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    items = queries.select(queries[item_column].cast("long").alias("item_id"),
                           queries[item_text_column].cast("string").alias("text"))
    items = items.where("item_id is not null").groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")).orderBy("item_id")
    spark = docs.sparkSession
    folder = fresh_dir(spark, "ranked-documents")
    spark.createDataFrame([], RANKED).write.parquet(folder)  # there may be no items
    for group in bounded_groups(items.toLocalIterator()):
        _ranked(texts, Items(group), k).write.mode("append").parquet(folder)
    return spark.read.schema(RANKED).parquet(folder)
