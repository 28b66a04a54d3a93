"""Corpus queries over the stored tables: each runs one operator on whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .alignment import align_tokens
from .bpe import encode_texts
from .credentials import STRONG, find_credentials
from .decontaminate import benchmark_leaks
from .exact_dedup import exact_duplicates
from .language import fit_languages, identify_languages, inverse_frequencies
from .learning import fold, sample_rows, texts_of
from .near_dedup import near_duplicates
from .quality import fit_quality, score_quality
from .ranked_search import rank_documents
from .repeated_passages import remove_repeats
from .token_lengths import length_histogram
from .toxicity import ToxicityModel, fit_toxicity, score_toxicity
from .warc import archive_pages

# Bounds of the labelled samples that classifiers are fitted on: texts of each label,
# texts of all languages together, and characters of one text.
EXAMPLES_PER_GROUP = 2000
LANGUAGE_EXAMPLES = 4000
LONGEST_EXAMPLE = 200_000


def exact_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, with the digest of every normalised text."""
    return exact_duplicates(read_table(spark, folder, "documents"), hash_all=True)


def near_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def benchmark_leaks_at(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with position and similarity."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def languages_at(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest language of every document, learned from three folds of four.

    Clusters are fitted on about ``LANGUAGE_EXAMPLES`` labelled texts, at least one
    per language; term frequencies come from all texts of those folds.
    """
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    learn = docs.where(~held_out)
    labelled = learn.where("lang is not null").select("doc_id", "lang")
    n_languages = max(labelled.agg(F.approx_count_distinct("lang")).first()[0], 1)
    chosen = sample_rows(labelled, F.col("lang"), max(LANGUAGE_EXAMPLES // n_languages, 1))
    model = fit_languages(texts_of(learn.select("doc_id", "text"), chosen), inverse_frequencies(learn))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"),
                        F.col("similarity").alias("score"), "accepted")


def quality_scores_at(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four folds of five.

    Labelled texts of more than ``LONGEST_EXAMPLE`` characters are scored but not
    learned from, which bounds the memory that training needs.
    """
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    labels = (read_table(spark, folder, "labels").where(~held_out & F.col("quality").isNotNull())
              .select("doc_id", "quality"))
    # One limit for both labels keeps their shares.
    chosen = sample_rows(labels, F.lit(0), 2 * EXAMPLES_PER_GROUP)
    texts = docs.select("doc_id", "text").where(
        F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_EXAMPLE)
    scored = score_quality(docs, fit_quality(texts_of(texts, chosen)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def learned_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """Learn toxicity from confirmed labels and unlabelled text of four folds of five.

    At most ``EXAMPLES_PER_GROUP`` confirmed texts and twice as many unlabelled ones
    are sampled.
    """
    learn = fold("doc_id", 5) != 0
    labels = read_table(spark, folder, "labels").where(learn & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    confirmed = sample_rows(labels.where("toxic = 1").select("doc_id"), F.lit(0), EXAMPLES_PER_GROUP)
    texts = docs.select("doc_id", "text")
    unlabelled = sample_rows(texts.where(learn).select("doc_id"), F.lit(0), 2 * EXAMPLES_PER_GROUP)
    examples = texts_of(texts, confirmed.withColumn("toxic", F.lit(True))).unionByName(
        texts_of(texts, unlabelled.withColumn("toxic", F.lit(False))))
    return fit_toxicity(examples, prior)


def toxicity_scores_at(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, learned_toxicity(spark, docs, folder))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_lengths_at(spark: SparkSession, folder: str) -> DataFrame:
    """Exact histogram of encoded document lengths with totals for every limit."""
    return length_histogram(encode_texts(read_table(spark, folder, "documents")))


def encoded_texts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    encoded = encode_texts(read_table(spark, folder, "documents"), decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded_text", 256).alias("decoded_sha256"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credentials_at(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind and all spans."""
    found = find_credentials(read_table(spark, folder, "documents"))
    kinds = F.transform("strong", lambda span: span["kind"])
    counts = [F.size(F.array_remove(F.array_remove(kinds, first), second)).cast("long").alias(f"n_{kind}")
              for kind in STRONG for first, second in [set(STRONG) - {kind}]]
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("strong")), 256).alias("base_sha256"),
                        _span_list(F.array_sort(F.concat("strong", "linked"))).alias("spans"))


def archived_pages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record after a round trip through web archives."""
    return archive_pages(read_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")


def repeated_passages_at(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 50-byte strings of earlier documents."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def aligned_tokens_at(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return align_tokens(read_table(spark, folder, "documents"))
