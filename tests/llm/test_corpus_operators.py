"""Corpus operators against plain Python on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zipfile

import numpy as np
import pytest

pytest.importorskip("tokenizers")

from docketlens.llm import decontaminate, near_dedup, warc
from corpus_pipeline import encoding_stage
from docketlens.llm.bpe import TokenAutomaton, _Recent, default_tokenizer, encode_texts, load_automaton
from docketlens.llm.credentials import find_credentials
from docketlens.llm.decontaminate import benchmark_leaks, drop_contaminated
from docketlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from docketlens.llm.language import fit_languages, identify_languages, inverse_frequencies
from docketlens.llm.near_dedup import drop_near_duplicates, near_duplicates
from docketlens.llm.quality import FILTERS, LAGS, WIDTH, QualityModel, fit_quality, repeats, score_quality
from docketlens.llm.token_lengths import length_histogram, length_quantile, truncated_total
from docketlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from docketlens.session import stored

WORDS = [a + b for a in "ba ke li mo nu ra si to".split() for b in "den fil gor hat jip kul mer".split()]
SCHEMA = "doc_id long, text string, id string, bands string"  # with names the operators use inside


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def test_exact_duplicates(spark):
    texts = ["Same Text", "same text", None, "", "SAME TEXT", "Éa", "éa", "same texT ", prose(1, 400),
             prose(1, 400).upper(), prose(1, 399) + " end"]
    got = {r.doc_id: r for r in exact_duplicates(table(spark, texts), hash_all=True).collect()}
    groups = [{0, 1, 4}, {2, 3}, {5}, {6}, {7}, {8, 9}, {10}]
    for group in groups:
        for i in group:
            lowered = (texts[i] or "").translate({c: c + 32 for c in range(65, 91)})
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))
            assert got[i].text_sha256 == hashlib.sha256(lowered.encode()).hexdigest()
    kept = drop_exact_duplicates(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "id", "bands"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups))
    twice = table(spark, ["a"]).union(table(spark, ["a"]))
    assert drop_exact_duplicates(twice).count() == 1
    assert exact_duplicates(table(spark, ["a"]).where("false")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(5), [None, "", " \n", "one", "one", "one two"]
    for base in range(12):
        words = prose(base, 120).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(changed))
    passage = prose(50, 100)  # shared by texts of which only pairs are similar
    for pair in range(15):
        tail = prose(60 + pair, 30)
        texts += [f"{passage} {tail}", f"{passage} {tail} end"]

    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in
           near_duplicates(table(spark, texts), shingle_words=3, percent=85).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}


def test_a_large_group_of_near_copies_forms_few_pairs(spark, monkeypatch):
    rng, base = random.Random(8), prose(9, 150).split()
    texts = [" ".join(base)]
    for copy in range(300):  # many are a little too far from each other to be linked
        changed = list(base)
        for place in rng.sample(range(len(base)), 2 + copy % 5):
            changed[place] = rng.choice(WORDS)
        texts.append(" ".join(changed))
    counts = {}

    def counted(rows, label):
        result = stored(rows, label)
        counts[label] = result.count()
        return result

    monkeypatch.setattr(near_dedup, "stored", counted)
    got = {r.doc_id: r.component_id for r in
           near_duplicates(table(spark, texts), shingle_words=3, percent=85).collect()}
    words = [text.lower().split() for text in texts]
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in words]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if label[i] != label[j] and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert got == dict(enumerate(label))
    assert 20 < len(set(label)) < 280
    assert counts["links-to-pivots-pairs"] + counts["links-across-pairs"] < 10 * len(texts)


def test_texts_compared_in_their_bucket_are_not_searched_again(spark, monkeypatch):
    texts = []
    for pair in range(60):  # they share a bucket, but not enough words to be linked
        words = prose(200 + pair, 120).split()
        texts += [" ".join(words), " ".join(words[:105] + prose(400 + pair, 15).split())]
    counts = {}

    def counted(rows, label):
        result = stored(rows, label)
        counts[label] = result.count()
        return result

    monkeypatch.setattr(near_dedup, "stored", counted)
    found = near_duplicates(table(spark, texts), shingle_words=3, percent=85).collect()
    assert all(r.kept for r in found) and len(found) == len(texts)
    assert counts["links-to-pivots-pairs"] > 30
    assert counts["open-members"] == 0


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    first, second, third = prose(31, 80), prose(32, 80), prose(33, 80)
    rows = [(7, first), (7, first), (7, second), (9, f"{first} end"), (5, f"{second} end"), (None, third),
            (None, f"{third} end"), (None, f"{second} end"), (8, None), (8, " "), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found.collect())
    assert got == [(0, 0, 0, True), (0, 76, 0, True), (0, 77, 0, True), (0, 77, 5, False), (5, 77, 5, True),
                   (7, 76, 5, False), (7, 76, 7, True), (7, 76, 7, True), (8, 0, 8, True), (8, 0, 8, True),
                   (9, 77, 7, False)]


def test_benchmark_leaks(spark):
    items = [prose(100 + i, 20 + i) for i in range(8)] + ["too short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [None, "", prose(1, 300), f"{prose(2, 50)} {items[3].upper()}, {prose(3, 5000)}",
             f"{items[0]} {prose(4, 10)} {items[7]}", " ".join(items[5].split()[:12]), "too short"]
    docs = table(spark, texts)
    got = {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in benchmark_leaks(docs, benchmark).collect()}
    assert got == {(3, 3): (1.0, 50), (4, 0): (1.0, 0), (4, 7): (1.0, 30), (6, 8): (1.0, 0)}
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [0, 1, 2, 5]


def test_benchmark_leaks_at_the_similarity_limit(spark):
    # 89 of 100 shingles are shared, but the fingerprints happen to lie far apart.
    seeds = [4951, 6460, 6602]
    items = [prose(seed, 104) for seed in seeds]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [" ".join([prose(10**6 + seed, 11), *item.split()[11:]]) for seed, item in zip(seeds, items)]
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks(table(spark, texts), benchmark).collect()}
    assert got == {(i, i): 89 / 111 for i in range(3)}


def test_benchmark_is_read_in_groups(spark, monkeypatch, capsys):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 2)
    items = [prose(100 + i, 20) for i in range(5)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    leaks = benchmark_leaks(table(spark, items), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(i, i) for i in range(5)]
    leaks.explain()
    assert "InArrow" not in capsys.readouterr().out  # the plan holds no group's items
    assert benchmark_leaks(table(spark, items), benchmark.where("false")).count() == 0


def test_credentials(spark):
    # All credentials here are made up.
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    texts = [f"é password = 'hunter22' {access} {'0a' * 12}", f"{key} alone", f"{access} then {key}",
             f"{access} {'x ' * 300}{key}", None, "token=abc", "https://a.example alone",
             "https://db.example.com password=hunter22", f"https://db.example.com {'x ' * 300}password=hunter22"]
    got = {r.doc_id: r for r in find_credentials(table(spark, texts)).collect()}
    strong = {i: [(s.kind, texts[i][s.start:s.end]) for s in got[i].strong] for i in got}
    assert strong[0] == [("assign", "password = 'hunter22"), ("access", access), ("hex", "0a" * 12)]
    assert [len(strong[i]) for i in range(1, 9)] == [0, 1, 1, 0, 0, 0, 1, 1]
    assert [[s.kind for s in got[i].linked] for i in range(9)] == [
        [], [], ["key"], [], [], [], [], ["address"], []]


def test_encoding_matches_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(9)
    texts = [None, "", "  two  spaces\n\nand lines \t", "it's 'quoted'", "a<|endoftext|> b", "ааа 日本語 12½ \U0001F600",
             "aaaaaaaaaaaaaaaaaaaaa", "the " * 400_000, *(
                 "".join(rng.choices("aehnst .,'\néT1", k=rng.randrange(60))) for _ in range(300))]
    got = {r.doc_id: r for r in encode_texts(table(spark, texts), decode=True).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(got[i].token_ids) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert got[i].n_tokens == len(ids) and got[i].decoded_text == (text or "")


def test_new_words_are_encoded_together(monkeypatch):
    from tokenizers import Tokenizer

    with open(default_tokenizer(), encoding="utf-8") as file:
        automaton = load_automaton(file.read())
    automaton.forget()
    single, touch = [], TokenAutomaton._touch
    monkeypatch.setattr(TokenAutomaton, "_touch", lambda *args: single.append(args) or touch(*args))
    monkeypatch.setattr(_Recent, "LIMIT", 100)
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("aehinorst", k=rng.randrange(1, 20))) for _ in range(500)) for _ in range(6)]
    texts += ["two  spaces " + texts[0], "=" * 300 + " " + "ab" * 300]
    library = Tokenizer.from_file(default_tokenizer())
    expected = [b"".join(x.to_bytes(4, "little") for x in library.encode(text).ids) for text in texts]
    assert automaton.encode(texts[:7]) == expected[:7]
    assert not single  # no arc was worked out for one word alone
    assert automaton.encode(texts) == expected


def test_words_seen_again_outlast_many_new_ones(monkeypatch):
    monkeypatch.setattr(_Recent, "LIMIT", 10)
    asked = []
    recent = _Recent(lambda word: asked.append(word) or word.encode())
    for i in range(200):
        assert recent["often"] == b"often" and recent[f"new{i}"] == f"new{i}".encode()
    assert asked.count("often") == 1
    assert len(recent) + len(recent.older) <= 20


def test_pipeline_decodes_what_it_encodes(spark):
    texts = ["Some plain text.", "  two  spaces\n", None, "日本語 12½"]
    got = {r.doc_id: r for r in encoding_stage(spark, table(spark, texts), "").collect()}
    assert [got[i].decoded_text for i in range(4)] == [text or "" for text in texts]
    assert got[0].n_tokens > 0 and got[2].n_tokens == 0


def test_length_histogram(spark):
    lengths = [0, 3, 3, 5, 1023, 1024, 2500, 2500, 9000]
    frame = spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")
    rows = length_histogram(frame)
    for r in rows.collect():
        assert r.documents == lengths.count(r.n_tokens)
        assert r.longer_tokens == sum(n for n in lengths if n > r.n_tokens)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
    assert tuple(truncated_total(rows, 1000).first()) == (9, sum(lengths), sum(min(n, 1000) for n in lengths))
    assert length_quantile(rows, 0.5).first().n_tokens == 1023
    assert length_histogram(frame.where("false")).count() == 0


def test_web_archives(spark, scratch_dir, monkeypatch):
    html = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "é" * 5000]
    pages = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_packages(warc.write_packages(pages, scratch_dir)).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {0: 2, 1: None, 2: None, 3: 4, 4: None, 5: None}
    assert all(r.payload_bytes == len((html[i] or "").encode()) for i, r in got.items())
    assert bytes(got[5].payload).decode() == html[5] and got[0].payload_digest == got[2].payload_digest
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # forces 64-bit directories
    writer = warc.PackageWriter(scratch_dir)
    writer.add(warc.warc_record(1, None, b"x", "D", 1, None))
    with warc.open_file(writer.close()) as file:
        assert len(list(warc.record_ranges(file))) == 1


def test_classifiers_on_unseen_texts(spark):
    good = [prose(i, 80) for i in range(120)]
    bad = [" ".join(w + "###" for w in text.split()) for text in good]
    rude = [text + " zugbrut " + prose(900 + i, 5) for i, text in enumerate(good)]

    def labelled(pairs, column):
        return spark.createDataFrame(pairs, f"text string, {column} int")

    quality = fit_quality(labelled([(t, 1) for t in good[:80]] + [(t, 0) for t in bad[:80]], "quality"))
    scores = {r.doc_id: r.score for r in
              score_quality(table(spark, good[80:] + bad[80:] + [None, ""]), quality).collect()}
    assert min(scores[i] for i in range(40)) > max(scores[i] for i in range(40, 80))
    assert len(scores) == 82 and 0 <= scores[80] == scores[81] <= 1

    toxic = fit_toxicity(labelled([(t, 1) for t in rude[:40]] + [(t, 0) for t in good[:80] + rude[40:50]],
                                  "toxic"), prior=0.11)
    docs = table(spark, good[80:] + rude[80:] + [None])
    scores = {r.doc_id: r.score for r in score_toxicity(docs, toxic).collect()}
    assert all((score >= 0.5) == (40 <= i < 80) for i, score in scores.items())
    assert sorted(r.doc_id for r in drop_toxic(docs, toxic).collect()) == [*range(40), 80]


def test_repeats_reach_the_end_of_the_text():
    def at_lag_four(text):
        return repeats(np.frombuffer(text.encode(), np.uint8))[2]

    assert at_lag_four("abc " * 10) == 36 / 64
    varied = "".join(map(chr, range(33, 93)))
    assert at_lag_four(varied + "abc " * 17) == 1
    assert at_lag_four("") == at_lag_four("abc") == 0


def plain_repeats(text: bytes) -> list[float]:
    found = []
    for lag in LAGS.tolist():
        same = [a == b for a, b in zip(text, text[lag:])]
        stretches = [same[i:i + 64] for i in range(0, len(same) - 63, 64)] + [same[-64:]]
        found.append(max(map(sum, stretches)) / 64)
    return found


def test_repeats_of_any_bytes():
    rng = np.random.default_rng(5)
    for n in [*range(1, 240), 1000]:
        text = rng.choice(np.array([0, 97, 255], np.uint8), n)  # made up, and no valid text
        assert repeats(text).tolist() == plain_repeats(text.tobytes())


def test_quality_scores_each_row(spark):
    rng = np.random.default_rng(6)
    model = QualityModel(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                         rng.normal(0, 0.3, FILTERS + len(LAGS)).astype(np.float32), 0.1)

    def plain_score(text):
        data = (text or "").encode()
        padded = data.ljust(WIDTH, b"\0")
        largest = np.max([sum(model.tables[p, padded[i + p]] for p in range(WIDTH))
                          for i in range(len(padded) - WIDTH + 1)], axis=0)
        inputs = np.concatenate((np.tanh(largest), plain_repeats(data)))
        return 1 / (1 + np.exp(-(inputs @ model.output + model.bias)))

    rows = [(1, prose(1, 40)), (1, prose(1, 40)), (1, prose(2, 90)), (None, "abc"), (None, None), (2, ""),
            (3, "é" * 99)]
    found = score_quality(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id or 0, round(r.score, 4)) for r in found) == sorted(
        (i or 0, round(float(plain_score(text)), 4)) for i, text in rows)


def test_toxicity_by_rare_words(spark):
    # The rude words are made up; each is in few texts, but there are many of them.
    rude = [first + word for first in "xq" for word in WORDS]
    toxic = [f"{prose(2000 + i, 20)} {rude[i % len(rude)]}" for i in range(4 * len(rude))]
    unlabelled = [prose(3000 + i, 20) for i in range(9 * len(rude))] + toxic[:len(rude)]
    examples = spark.createDataFrame([(t, True) for t in toxic] + [(t, False) for t in unlabelled],
                                     "text string, toxic boolean")
    docs = table(spark, [f"{prose(5000 + i, 20)} {word}" for i, word in enumerate(rude)]
                 + [prose(6000 + i, 20) for i in range(100)])
    kept = drop_toxic(docs, fit_toxicity(examples, prior=0.1))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(rude), len(rude) + 100))


def test_languages(spark):
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    rng = random.Random(3)
    rows = [(" ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang)
            for lang in letters for _ in range(40)]
    examples = spark.createDataFrame(rows[::2], "text string, lang string")
    model = fit_languages(examples, inverse_frequencies(examples))
    texts = [text for text, _ in rows[1::2]] + [None, "", "12 !?", "zzzz"]
    got = {r.doc_id: r for r in identify_languages(table(spark, texts), model).collect()}
    assert [got[i].lang for i in range(60)] == [lang for _, lang in rows[1::2]]
    assert [got[i].lang for i in range(60, 63)] == ["und"] * 3 and not got[63].accepted
    empty = fit_languages(examples.where("false"), model.weights)
    assert identify_languages(table(spark, ["abc"]), empty).first().lang == "und"


def test_window_index_finds_what_a_full_comparison_finds():
    rng = np.random.default_rng(4)
    items = [(i, rng.integers(0, 1 << 60, 40).astype(np.uint64)) for i in range(300)]
    window = decontaminate._Window(items)
    for item, shingles in items:
        part = np.where(rng.random(40) < rng.random(), shingles, rng.integers(0, 1 << 60, 40).astype(np.uint64))
        mark = decontaminate.simhash(part)
        distance = np.bitwise_count(window.prints ^ mark.view(np.uint16)).sum(axis=1)
        assert window.near(mark) == np.flatnonzero(distance <= decontaminate.RADIUS).tolist()


def test_short_benchmark_items_are_found_as_word_sequences(spark):
    docs = table(spark, ["two plus two", "so TWO plus, two!", "two plus", "plus two two", "twotwo plus two", None])
    items = spark.createDataFrame([(7, "Two plus two"), (8, "zwei"), (9, "..."), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.similarity, r.first_word, r.n_words) for r in benchmark_leaks(docs, items).collect()}
    assert found == {(0, 7, 1.0, 0, 3), (1, 7, 1.0, 1, 3)}


def test_stages_keep_columns_with_any_name(spark):
    names = ["_slot", "_bitmap", "_maybe", "_gone", "_id", "_digest", "_kept", "_text_digest", "a.b"]
    rows = [(i, text, *range(len(names))) for i, text in enumerate([prose(1, 60), prose(1, 60), prose(2, 60), None])]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"`{n}` int" for n in names)]))
    items = spark.createDataFrame([(1, prose(2, 30))], "item_id long, text string")
    model = fit_toxicity(spark.createDataFrame([], "text string, toxic boolean"), 0.1)
    for kept, ids in ((drop_exact_duplicates(docs), [1, 2, 3]), (drop_near_duplicates(docs), [0, 2, 3]),
                      (drop_contaminated(docs, items), [0, 1, 3]), (drop_toxic(docs, model), [0, 1, 2, 3])):
        assert kept.columns == docs.columns
        assert sorted((r.doc_id, r[-1]) for r in kept.collect()) == [(i, 8) for i in ids]
