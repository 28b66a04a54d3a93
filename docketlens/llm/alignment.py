"""Align the tokens of two tokenizers over the bytes of every distinct text.

Each distinct text is encoded by a byte-level and by a word-piece tokenizer.
Places where tokens of both end cut a text into groups, and the two tokens that
end at such a place are linked.  How often a pair is linked in the whole corpus
then tells how typical each link of a document is.

* Documents are grouped by their full text first, so copies are encoded once;
  their number weighs the links, and the measures are joined back to all of them.
* Linked tokens end with the same byte, so the bytes of one are an ending of the
  other's.  The pairs for which that holds follow from the vocabularies alone,
  at most one for each byte of all tokens.  Counts of links therefore have a fixed
  size, however large the corpus is, and are sent to all tasks.
* Both tokenizers start a new token at a space that follows other text.  Texts are
  cut there, and the alignment of a word seen lately is looked up.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .bpe import WORDS, byte_letters, default_tokenizer

SPACE = "▁"
WORD_START = re.compile(r"(?<=\S) (?!\Z)")
# Texts without this have one space between words.
IRREGULAR = re.compile(r"\s | \Z")
KEPT_WORDS = 150_000
LONGEST_KEPT = 40
OUT_BYTES = 1 << 24
ALIGNED = ("key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def default_pieces() -> str:
    """The word-piece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Aligner:
    """Encodes texts with both tokenizers and links tokens that end together."""

    def __init__(self, definition: str, model: bytes):
        letters = byte_letters()
        special = {token["id"] for token in json.loads(definition)["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i
                 for token, i in json.loads(definition)["model"]["vocab"].items() if i not in special}
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.encode_a = tiktoken.Encoding("bytes", pat_str=WORDS.pattern, mergeable_ranks=ranks,
                                          special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode_b = pieces.encode
        names = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(SPACE, " ").encode()
                        for i, name in enumerate(names)]
        self.cuts = not any(SPACE in name.lstrip(SPACE) for name in names)
        self.pairs = self._pairs(ranks)
        self.place = {pair: i for i, pair in enumerate(self.pairs)}
        self.words: dict[str, tuple] = {}

    def _pairs(self, ranks: dict[bytes, int]) -> list[tuple[int, int]]:
        """All pairs of tokens of which one ends with the other's bytes."""
        ids_b = defaultdict(list)
        for i, token in enumerate(self.bytes_b):
            ids_b[token].append(i)
        pairs = {(a, b) for token, a in ranks.items() for at in range(len(token)) for b in ids_b.get(token[at:], ())}
        pairs |= {(ranks[token[at:]], b) for token, own in ids_b.items() for at in range(len(token))
                  if token[at:] in ranks for b in own}
        return sorted(pairs)

    def align(self, word: str) -> tuple[str, bytes, int, int, bool]:
        """Groups as text, links as pair numbers, tokens of both kinds, and whether the bytes agree.

        ``word`` follows a space that isn't part of it.
        """
        tokens_a, tokens_b = self.encode_a(" " + word), self.encode_b(word)
        spelled = (" " + word).encode()
        if (b"".join(map(self.bytes_a.__getitem__, tokens_a)) != spelled
                or b"".join(map(self.bytes_b.__getitem__, tokens_b)) != spelled):
            return "", b"", 0, 0, False
        groups, links = [], []
        i = j = end_a = end_b = from_a = from_b = 0
        while i < len(tokens_a) or j < len(tokens_b):
            if end_a <= end_b:
                end_a += len(self.bytes_a[tokens_a[i]])
                i += 1
            else:
                end_b += len(self.bytes_b[tokens_b[j]])
                j += 1
            if end_a == end_b:
                groups.append(",".join(map(str, tokens_a[from_a:i])) + "|" + ",".join(map(str, tokens_b[from_b:j])))
                links.append(self.place[tokens_a[i - 1], tokens_b[j - 1]])
                from_a, from_b = i, j
        return ";".join(groups), np.array(links, "<u4").tobytes(), len(tokens_a), len(tokens_b), True

    def _word(self, word: str) -> tuple:
        found = self.words.get(word)
        if found is None:
            found = self.align(word)
            if len(word) <= LONGEST_KEPT:
                if len(self.words) >= KEPT_WORDS:
                    self.words.clear()
                self.words[word] = found
        return found

    def text(self, text: str) -> tuple[str, bytes, int, int]:
        """Groups, links and tokens of a whole text; none if the bytes of any word differ."""
        if not self.cuts:
            words = [text]
        elif text[:1] != " " and not IRREGULAR.search(text):
            words = text.split(" ")
        else:
            words = WORD_START.split(" " + text)
            words[0] = words[0][1:]
        groups, links, n_a, n_b, same = zip(*map(self._word, words))
        if not all(same):
            return "", b"", 0, 0
        return ";".join(groups), b"".join(links), sum(n_a), sum(n_b)


_LOADED: dict[tuple[str, bytes], Aligner] = {}


def load_aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two tokenizer files, built once per process."""
    if (definition, model) not in _LOADED:
        _LOADED.clear()
        _LOADED[definition, model] = Aligner(definition, model)
    return _LOADED[definition, model]


def _aligned(definition: str, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(definition, model)
        for batch in batches:
            rows, size, first = [], 0, 0
            for i, value in enumerate(batch.column(2)):
                groups, links, n_a, n_b = aligner.text(value.as_py())
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                rows.append((n_a, n_b, len(links) // 4, digest, links))
                size += len(links)
                if size > OUT_BYTES or i == batch.num_rows - 1:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, len(rows)), batch.column(1).slice(first, len(rows)),
                         *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))],
                        names=[column.split()[0] for column in ALIGNED.split(", ")])
                    rows, size, first = [], 0, i + 1

    return run


def _pair_counts(n_pairs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_pairs, np.int64)
        for batch in batches:
            for copies, links in zip(batch.column(0).to_pylist(), batch.column(1)):
                np.add.at(counts, np.frombuffer(links.as_py(), "<u4"), copies)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts[found], pa.int64())],
                                         names=["pair", "links"])

    return run


def _measures(counts: np.ndarray, best: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.frombuffer(x.as_py(), "<u4") for x in batch.column(5)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array([int(best[x].sum()) for x in links], pa.int64()),
                 pa.array([int(counts[x].sum()) for x in links], pa.int64())],
                names=["key", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum"])

    return run


def align_tokens(docs: DataFrame, tokenizer_file: str | None = None, piece_model: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``n_a`` and ``n_b`` are the numbers of byte-level and word-piece tokens of the
    text with a space before it, and ``n_groups`` that of the stretches between
    places where both kinds end.  ``n_best`` counts links to the byte-level token
    that is linked most often with that word piece in the corpus, ties included, and
    ``count_sum`` adds up how often each link's pair occurs.  ``groups_sha256`` is
    the digest of all groups as text, such as ``1,2|7;3|8,9``.

    A null or empty text, and one that a tokenizer doesn't give back unchanged, has
    no tokens: zeros and an empty digest.  Repeated rows count as often as they
    occur.  The driver reads both tokenizer files and sends them to the tasks.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    with open(piece_model or default_pieces(), "rb") as file:
        model = file.read()
    aligner = load_aligner(definition, model)
    key = F.unhex(F.sha2("text", 256)).alias("key")
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    distinct = rows.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(distinct.select(key, "copies", "text").mapInArrow(_aligned(definition, model), ALIGNED),
                     "aligned-texts")

    pairs = np.array(aligner.pairs)
    counts = np.zeros(len(pairs), np.int64)
    found = (aligned.select("copies", "links").mapInArrow(_pair_counts(len(pairs)), "pair long, links long")
             .groupBy("pair").agg(F.sum("links").alias("links")).toArrow())  # a row per pair at most
    counts[found.column("pair").to_numpy()] = found.column("links").to_numpy()
    most = np.zeros(pairs[:, 1].max() + 1, np.int64)
    np.maximum.at(most, pairs[:, 1], counts)
    best = counts == most[pairs[:, 1]]

    measured = stored(aligned.select("key", "n_a", "n_b", "n_groups", "groups_sha256", "links").mapInArrow(
        _measures(counts, best),
        "key binary, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long"),
        "alignment-measures")
    joined = rows.select("id", key).join(measured, "key", "left")
    number = {name: F.coalesce(name, F.lit(0)).alias(name)
              for name in ("n_a", "n_b", "n_groups", "n_best", "count_sum")}
    return joined.select(
        F.col("id").alias(id_column), number["n_a"], number["n_b"], number["n_groups"],
        number["n_groups"].alias("n_links"), number["n_best"], number["count_sum"],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
