"""Operators that compare documents with each other or with queries, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketlens.llm import repeated_passages
from docketlens.llm.alignment import align_tokens, default_pieces
from docketlens.llm.bpe import byte_letters, default_tokenizer
from docketlens.llm.queries import credentials_at
from docketlens.llm.ranked_search import rank_documents
from docketlens.llm.repeated_passages import Block, answer, ask, remove_repeats

WORDS = ["alpha", "be", "gamma", "delta", "café", "the", "of", "THE", " ", "-----", "\n", "x_1", "naïve", "東京"]


def invented_texts(seed: int, n: int) -> list[str | None]:
    """Made-up texts of few words, half of them with a passage of another text."""
    pick = random.Random(seed)

    def text(most: int) -> str:
        return " ".join(pick.choice(WORDS) for _ in range(pick.randint(0, most)))

    texts = [text(150) for _ in range(n)]
    for _ in range(n):
        source = pick.choice(texts)
        start = pick.randint(0, len(source))
        texts.append(text(10) + source[start:start + pick.choice([30, 49, 50, 51, 90, 300])] + text(5))
    return texts + [None, "", "short", "a" * 500, "a" * 200, "-" * 60 + "x" + "-" * 60, texts[0], texts[0]]


def as_table(spark, texts, seed: int = 1):
    ids = random.Random(seed).sample(range(10 * len(texts)), len(texts))
    rows = list(zip(ids, texts))
    # Extra columns must not matter, whatever their names are.
    return rows, spark.createDataFrame(
        [(i, text, i % 3, None) for i, text in rows], "doc_id long, text string, block int, `a.b` string")


def plain_removal(rows, length=50):
    """(id, bytes, removed bytes, spans, kept bytes) by looking up every string."""
    first: dict[bytes, int] = {}
    data = [(i, (text or "").encode()) for i, text in rows]
    for i, text in data:
        for at in range(len(text) - length + 1):
            string = text[at:at + length]
            first[string] = min(first.get(string, i), i)
    out = []
    for i, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    return sorted(out)


def removal(frame):
    return sorted((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept))
                  for r in frame.collect())


def test_repeated_passages_equal_a_lookup_of_every_string(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 9000)
    rows, docs = as_table(spark, invented_texts(3, 60))
    assert removal(remove_repeats(docs)) == plain_removal(rows)


def test_repeated_passages_in_long_texts_and_rows_without_id(spark):
    long = "".join(chr(97 + n * n % 26) + str(n) for n in range(60_000))
    rows = [(1, long), (2, "new text " + long[100_000:250_000] + " and more"), (2, "new text "), (3, None)]
    found = remove_repeats(spark.createDataFrame([*rows, (None, long)], "doc_id long, text string"))
    assert removal(found.where("doc_id is not null")) == plain_removal(rows)
    assert [(r.n_bytes, r.spans, len(r.kept)) for r in found.where("doc_id is null").collect()] == [
        (len(long), [], len(long))]


def test_strings_that_share_only_short_parts_stay_out_of_the_last_round():
    rng = np.random.default_rng(5)

    def letters(n: int) -> bytes:
        return rng.integers(97, 123, n, np.uint8).tobytes()

    common = letters(24)
    texts = [letters(60) + common + letters(60) for _ in range(40)]
    block = Block(pa.table({"doc_id": list(range(40)), "text": texts}), 50)
    n_buckets, number = 1, 0

    def answers(ranks: np.ndarray, documents: np.ndarray) -> pa.Table:
        return answer(ask(ranks, documents, number, n_buckets))

    first = answers(*repeated_passages._first_round(block))
    anchors = repeated_passages._settled(block, first, n_buckets)[1]
    assert len(anchors) >= 40
    second = answers(*repeated_passages._second_round(block, anchors))
    starts, _ = repeated_passages._open_strings(block, anchors, second, n_buckets)
    assert len(starts) == 0


@pytest.mark.parametrize("operator", [remove_repeats, align_tokens])
def test_no_documents(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_ranking(rows, items, k):
    """(item, rank, document, score) by scoring every document for every item."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                          re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(terms(text))) for i, text in rows]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            scores += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [3, 50])
def test_ranking_equals_scoring_every_document(spark, k):
    rows, docs = as_table(spark, invented_texts(5, 80) + ["Alpha of 東京"] * 70)
    items = [(1, "the café of Alpha"), (2, "東京 naïve, delta/delta"), (3, None), (4, "absent"), (5, "x_1 BE")]
    found = rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k=k)
    assert sorted(map(tuple, found.collect())) == plain_ranking(rows, items, k)


def test_ranking_without_documents_or_items(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def plain_alignment(rows):
    """Every text encoded whole, with all pairs of tokens that end together."""
    bytewise = Tokenizer.from_file(default_tokenizer())
    bytewise.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=default_pieces())
    letters = byte_letters()
    encoded, links = {}, Counter()
    for i, text in rows:
        a = bytewise.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        bytes_a = [bytes(letters[c] for c in bytewise.id_to_token(t)) for t in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(t) else p.replace("▁", " ").encode()
                   for t in b for p in [pieces.id_to_piece(t)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            encoded[i] = [], [], [], []
            continue
        ends_a, ends_b = ([sum(map(len, own[:n + 1])) for n in range(len(own))] for own in (bytes_a, bytes_b))
        groups, from_a, from_b = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[from_a:to_a], b[from_b:to_b]))
            from_a, from_b = to_a, to_b
        encoded[i] = a, b, groups, [(own_a[-1], own_b[-1]) for own_a, own_b in groups]
        links.update(encoded[i][3])
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    out = []
    for i, (a, b, groups, own) in encoded.items():
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((i, len(a), len(b), len(groups), len(own), sum(links[x] == most[x[1]] for x in own),
                    sum(links[x] for x in own), hashlib.sha256(text.encode()).hexdigest() if own else ""))
    return sorted(out)


def test_alignment_equals_whole_texts(spark):
    odd = [" starts", "ends ", "two  spaces", " ", "   ", "a\n b\n\n  c", "tab\t x", "<|endoftext|> <s> it's", "a▁b c",
           "\u3000wide \u00a0space", "e\u0301 \r\n x", "\x00 \x1c y", "🙂 ok", "don't", "x" * 5000, " " * 3000 + "end"]
    rows, docs = as_table(spark, invented_texts(7, 40) + odd + odd[:4])
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, align_tokens(docs).select(columns).collect())) == plain_alignment(rows)


# What each kind looks like, and the fewest characters of its last group.
CREDENTIALS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 0, 20),
    "hex": (r"([0-9a-f]+)", 0, 24),
    "key": (r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{40})(?![A-Za-z0-9+/=])", 0, 40),
    "address": (r"(https?://[A-Za-z0-9.-]+(?::[0-9]+)?)", 0, 10),
}


def plain_credentials(text: str) -> tuple[list[tuple], list[tuple]]:
    """(strong, all reported) spans as (start, rank, kind, end), each weak one compared with all others."""
    spans = [(m.start(), rank, kind, m.end()) for rank, (kind, (pattern, flags, fewest)) in enumerate(CREDENTIALS.items())
             for m in re.finditer(pattern, text, flags) if len(m.group(m.lastindex)) >= fewest]
    partners = {"key": {"access", "address"}, "address": {"access", "key", "assign"}}
    reported = [s for s in spans if s[2] not in partners or any(
        other[2] in partners[s[2]] and abs(other[0] - s[0]) <= 200 for other in spans)]
    return sorted(s for s in spans if s[2] not in partners), sorted(reported)


def test_credentials_equal_a_plain_search(spark, scratch_dir):
    # Made-up credentials, and near misses of them.
    parts = ["password = hunter22", "API_KEY:'abc'", "apikey=\"a.b-c/d+e\"", "to\u212aen=abcdef", "Secret\t= abcdef",
             "AKIA" + "A1" * 8, "AKIAAKIA" + "Z" * 11, "0a" * 12, "0a" * 11 + "g", "k/" * 20, "k" * 41, "k" * 40 + "=",
             "https://db.example.com:5432", "http://x", "token=token=abcdef", "\U0001f511", "plain words", "\n", "x" * 90]
    pick = random.Random(5)
    texts = [pick.choice(["", " "]).join(pick.choice(parts) + pick.choice(["", " "]) for _ in range(pick.randint(0, 12)))
             for _ in range(400)] + [None, "", "w " * 200_000 + parts[0] + " " * 150 + parts[12]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in credentials_at(spark, scratch_dir).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        strong, reported = plain_credentials(text or "")
        row, kinds = found[doc_id], Counter(kind for _, _, kind, _ in strong)
        listed = [",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans) for spans in (strong, reported)]
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row.base_sha256 == hashlib.sha256(listed[0].encode()).hexdigest()
        assert row.spans == listed[1]
