"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens: a word's correct encoding is its one path.  It
starts with an arc for every byte.  Each merge rule (u, v) in turn adds a
gadget: an arc for the token uv wherever u could be followed by v, and the arc
for v no longer follows that u.  A state is therefore named by the last token
read, and whether an arc for token y leaves the state of token x depends only
on the rules that meet where x and y touch.  Writing out all arcs of 50,000
states would take billions of entries, so an arc between two states is worked
out from its gadgets when first needed and kept in a table, which starts anew when it is large.

A word is encoded by moving over its bytes through a table of token spellings
and taking the arcs that exist; every prefix of a word has exactly one path.
All words of some texts that were not seen lately take their next arc together.
Decoding emits the byte labels of the arcs.

Texts are pre-split into words by the pattern of byte-level tokenizers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .shingles import release_memory

WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A word always starts at a space that follows a non-space, so long texts are cut there.
CUT = regex.compile(r"(?<=\S) ")
CUT_CHARS = 1 << 19  # texts of about so many characters are encoded together
# Elsewhere every space stands between two non-spaces, and starts a word.
IRREGULAR = re.compile(r" (?:\s|$|(?<=\s ))")
NEVER = 1 << 60
KEPT_ARCS = 1 << 18
# Words of more bytes are encoded one by one.
LONG_WORD = 256
# No UTF-8 text has this byte.
END = 255


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files.

    Printable bytes stand for themselves; the others, in order, take the code
    points from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenAutomaton:
    """Encodes and decodes with the vocabulary of a tokenizer file's text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels: dict[int, bytes] = {i: s.encode() for s, i in self.special.items()}
        for token, i in vocab.items():
            if i not in self.labels:
                self.labels[i] = bytes(letters[c] for c in token)
        self.special_ids = {s: i.to_bytes(4, "little") for s, i in self.special.items()}
        self.rules: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.arcs = np.full(KEPT_ARCS, -1, np.int64)
        spelled = [i for token, i in vocab.items() if len(token) == 1]
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            u, v, made = vocab[left], vocab[right], vocab[left + right]
            self.rules.setdefault((u, v), rank)
            if made not in self.parts and self._touch(u, v, rank):
                self.parts[made] = (u, v, rank)
                spelled.append(made)
        del spec, vocab
        self._spell(spelled)
        self._list_edges()
        release_memory()
        self.new_words: dict[str, bytes] = {}
        self.new_pieces: dict[str, bytes] = {}
        self.word_ids = _Recent(lambda word: self.new_words.get(word) or self._encode_words([word])[0])
        self.piece_ids = _Recent(lambda piece: self.new_pieces.get(piece) or self._encode_pieces([piece])[0])
        self.splitter = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def forget(self) -> None:
        """Drop what was worked out for the texts so far, which a waiting worker would hold on to."""
        self.word_ids.clear()
        self.piece_ids.clear()
        self.arcs.fill(-1)
        release_memory()

    def _spell(self, tokens: list[int]) -> None:
        """Build the table of spellings.

        Spellings start at place 0.  A byte leads from a place to ``steps[place] + byte``
        if ``came_from`` names the place there.
        """
        labels = {self.labels[i]: i for i in tokens if END not in self.labels[i]}
        following: dict[bytes, bytes] = {}
        for label in sorted(labels):
            for n in range(len(label)):
                start, byte = label[:n], label[n:n + 1]
                if following.get(start, b"")[-1:] != byte:
                    following[start] = following.get(start, b"") + byte
        steps, places, taken, free = {b"": 1}, {b"": 0}, bytearray(512 * len(following) + 512), 257
        size = 0
        for start in sorted(following, key=lambda x: (x != b"", -len(following[x]))):
            if start:
                if len(following[start]) == 1 < size:
                    free = 257  # these fit into the gaps that the others left
                while any(taken[free - following[start][0] + byte] for byte in following[start]):
                    free += 1
                size = len(following[start])
                steps[start] = free - following[start][0]
            for byte in following[start]:
                places[start + bytes([byte])] = steps[start] + byte
                taken[steps[start] + byte] = 1
        self.steps, self.came_from, self.token_at = np.full((3, max(places.values()) + 257), -1, np.int32)
        self.lengths, self.shorter = np.full((2, max(self.labels) + 1), -1, np.int32)
        for label, place in places.items():
            self.steps[place] = steps.get(label, 0)
            if label:
                self.came_from[place] = places[label[:-1]]
            if label in labels:
                token = self.token_at[place] = labels[label]
                self.lengths[token] = len(label)
                self.shorter[token] = next((labels[label[:n]] for n in range(len(label) - 1, 0, -1)
                                            if label[:n] in labels), -1)

    def _list_edges(self) -> None:
        """Lay out rules and parts as arrays, to work out many arcs together."""
        size = self.size = len(self.lengths)
        rules = sorted((u * size + v, rank) for (u, v), rank in self.rules.items())
        self.rule_keys, self.rule_ranks = np.array([*rules, (NEVER, NEVER)], np.int64).T.copy()
        self.edges = np.full((3, size), -1, np.int64)
        for token, part in self.parts.items():
            self.edges[:, token] = part

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The tokens at one end of a token as it was built, with the rule that used each."""
        until = NEVER
        while True:
            yield token, until
            if token not in self.parts:
                return
            part = self.parts[token]
            token, until = part[side], part[2]

    def _touch(self, x: int, y: int, before: int = NEVER) -> bool:
        """Whether y can follow x: no earlier rule merges across the place where they meet.

        Rules apply from left to right, so a rule that built the end of x took
        its right part before the parts could merge across.
        """
        starts = list(self._edge(y, 0))
        for a, a_until in self._edge(x, 1):
            for b, b_until in starts:
                rank = self.rules.get((a, b), NEVER)
                if rank < before and rank < a_until and rank <= b_until and rank < NEVER:
                    return False
        return True

    def _touching(self, pairs: np.ndarray) -> np.ndarray:
        """``_touch`` for many pairs of tokens, each given as x * size + y."""
        exists = np.ones(len(pairs), bool)
        at, (a, y) = np.arange(len(pairs)), np.divmod(pairs, self.size)
        a_until = np.full(len(pairs), NEVER)
        while at.size:
            row, b, b_until = np.arange(len(at)), y, np.full(len(at), NEVER)
            while row.size:
                key = a[row] * self.size + b
                found = np.searchsorted(self.rule_keys, key)
                rank = np.where(self.rule_keys[found] == key, self.rule_ranks[found], NEVER)
                exists[at[row[(rank < a_until[row]) & (rank <= b_until) & (rank < NEVER)]]] = False
                more = (self.edges[0, b] >= 0) & exists[at[row]]
                row, b = row[more], b[more]
                b, b_until = self.edges[0, b], self.edges[2, b]
            more = (self.edges[1, a] >= 0) & exists[at]
            at, a, y = at[more], a[more], y[more]
            a, a_until = self.edges[1, a], self.edges[2, a]
        return exists

    def _follows(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether there is an arc for each y after its x; what was worked out lately is kept in a table."""
        pairs = x.astype(np.int64) * self.size + y
        slots = (pairs * 0x9E3779B1 >> 12) % KEPT_ARCS
        kept = self.arcs[slots]
        exists = (kept & 1).astype(bool)
        new = np.flatnonzero(kept >> 1 != pairs)
        if new.size:
            distinct, which = np.unique(pairs[new], return_inverse=True)
            exists[new] = self._touching(distinct)[which]
            self.arcs[slots[new]] = pairs[new] * 2 + exists[new]
        return exists

    def _longest(self, text: np.ndarray) -> np.ndarray:
        """The longest token that is spelled from each byte on."""
        best = np.full(len(text), -1, np.int32)
        at, place, ahead = np.arange(len(text)), np.zeros(len(text), np.int32), 0
        while at.size:
            step = self.steps[place] + text[at + ahead]
            on = np.flatnonzero(self.came_from[step] == place)
            at, place, ahead = at[on], step[on], ahead + 1
            token = self.token_at[place]
            ends = np.flatnonzero(token >= 0)
            best[at[ends]] = token[ends]
        return best

    def _paths(self, words: list[str]) -> tuple[bytes, np.ndarray]:
        """The tokens on the paths that spell pre-split words, one after another, and the byte where each word's end."""
        text = np.frombuffer(b"\xff".join([*map(str.encode, words), b""]), np.uint8)
        ends = np.flatnonzero(text == END)
        starts = np.concatenate([[0], ends[:-1] + 1])
        best, path = self._longest(text), np.full(len(text), -1, np.int32)
        long = ends - starts > LONG_WORD
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            self._walk_one(best[start:end], path[start:end])
        self._walk(text, best, path, starts[~long])
        taken = path >= 0
        return path[taken].astype("<u4").tobytes(), np.cumsum(taken)[ends] * 4

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids, ends = self._paths(words)
        return [ids[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of what stands between two spaces, with the first of them."""
        words = WORDS.findall(" " + " ".join(pieces))
        ids, ends = self._paths(words)
        last = [i - 1 for i, word in enumerate(words) if word[0] == " "][1:] + [-1]
        return [ids[start:end] for start, end in pairwise([0, *ends[last].tolist()])]

    def _walk(self, text: np.ndarray, best: np.ndarray, path: np.ndarray, at: np.ndarray) -> None:
        """Write each token of the paths of the words that start at the given places where it begins.

        The longest arc is tried first; a place from which the end can't be
        reached is left for good, since every prefix has only one path.
        """
        before, left = np.full(len(text), -1, np.int32), np.zeros(len(text), bool)
        token, state = best[at], before[at]
        while at.size:
            after = at + self.lengths[token]
            exists = ~left[after]
            check = np.flatnonzero(exists & (state >= 0))
            exists[check] = self._follows(state[check], token[check])
            path[at[exists]] = token[exists]
            before[after[exists]] = token[exists]
            tried = np.flatnonzero(~exists)
            state = np.where(exists, token, state)
            at = np.where(exists, after, at)
            other = self.shorter[token[tried]]
            token = best[at]
            while tried.size:
                token[tried] = other
                tried = tried[other < 0]
                left[at[tried]] = True
                other = self.shorter[state[tried]]
                at[tried] -= self.lengths[state[tried]]
                path[at[tried]] = -1
                state[tried] = before[at[tried]]
            on = text[at] != END
            at, token, state = at[on], token[on], state[on]

    def _walk_one(self, best: np.ndarray, path: np.ndarray) -> None:
        """``_walk`` for one long word, which would keep the others' arrays waiting."""
        lengths, shorter, arcs = self.lengths, self.shorter, {}
        longest, left, taken = best.tolist(), set(), []
        at, state, token = 0, -1, longest[0]
        while at < len(longest):
            while token < 0:
                left.add(at)
                token = int(shorter[state])
                at -= int(lengths[state])
                taken.pop()
                state = taken[-1][1] if taken else -1
            after = at + int(lengths[token])
            exists = after not in left
            if exists and state >= 0:
                exists = arcs.get((state, token))
                if exists is None:
                    if len(arcs) > KEPT_ARCS:
                        arcs.clear()
                    exists = arcs[state, token] = self._touch(state, token)
            if exists:
                taken.append((at, token))
                at, state = after, token
                token = longest[at] if at < len(longest) else 0
            else:
                token = int(shorter[token])
        places, tokens = np.array(taken).T
        path[places] = tokens

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        ids: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for out, text in zip(ids, texts):
            for part, known, keys in self._split(text):
                waiting.append((out, known, keys))
                size += part
                if size > CUT_CHARS:
                    self._look_up(waiting)
                    waiting, size = [], 0
        self._look_up(waiting)
        return [b"".join(out) for out in ids]

    def _split(self, text: str) -> Iterator[tuple[int, dict[str, bytes], list[str]]]:
        """What to look up for a text, and where, with the number of characters."""
        at = 0
        for match in self.splitter.finditer(text) if self.splitter else ():
            yield from self._split_plain(text[at:match.start()])
            yield 0, self.special_ids, [match.group()]
            at = match.end()
        yield from self._split_plain(text[at:])

    def _split_plain(self, text: str) -> Iterator[tuple[int, dict[str, bytes], list[str]]]:
        at = 0
        while at < len(text):
            cut = CUT.search(text, at + CUT_CHARS) if len(text) - at > CUT_CHARS else None
            end = cut.start() if cut else len(text)
            part = text[at:end]
            if IRREGULAR.search(part):
                yield len(part), self.word_ids, WORDS.findall(part)
            else:
                first, *rest = part.split(" ")
                yield len(first), self.word_ids, WORDS.findall(first)
                yield len(part) - len(first), self.piece_ids, rest
            at = end

    @staticmethod
    def _new(recent: _Recent, waiting: list[tuple], encode: Callable[[list[str]], list[bytes]]) -> dict[str, bytes]:
        """Ids of all that waits for ``recent`` and is not in its newer half, which may push out the older one."""
        keys = set().union(*(keys for _, known, keys in waiting if known is recent))
        ids = {key: recent.older.get(key) for key in keys if key not in recent}
        if new := [key for key, known in ids.items() if known is None]:
            ids.update(zip(new, encode(new)))
        return ids

    def _look_up(self, waiting: list[tuple[list[bytes], dict[str, bytes], list[str]]]) -> None:
        """Add the ids of all that waits to its texts; what was not seen lately is encoded together before."""
        self.new_words = self._new(self.word_ids, waiting, self._encode_words)
        self.new_pieces = self._new(self.piece_ids, waiting, self._encode_pieces)
        for out, known, keys in waiting:
            out.append(b"".join(map(known.__getitem__, keys)))
        self.new_words, self.new_pieces = {}, {}

    def decode(self, ids: bytes) -> str:
        """The text that a sequence of token ids spells."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class _Recent(dict):
    """Results for short strings seen lately.

    When it is full, its entries become the older half, and those seen again move back.
    """

    LIMIT = 75_000
    LONGEST = 64

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        ids = self.older.get(key)
        if ids is None:
            ids = self.encode(key)
        if len(key) <= self.LONGEST:
            if len(self) >= self.LIMIT:
                self.older = dict(self)
                super().clear()
            self[key] = ids
        return ids

    def clear(self) -> None:
        super().clear()
        self.older = {}


_LOADED: dict[str, TokenAutomaton] = {}


def load_automaton(definition: str) -> TokenAutomaton:
    """The automaton of a tokenizer file's text, built once per process."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = TokenAutomaton(definition)
    return _LOADED[definition]


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text", decode: bool = False) -> DataFrame:
    """One row per input row: id, n_tokens, token_ids, and decoded_text if asked for.

    ``token_ids`` holds little-endian unsigned 32-bit integers.  A null text is
    encoded as an empty one, with no tokens.  The spelling of a special token
    inside a text becomes that token.  The driver reads the tokenizer file and
    sends it to the tasks.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema[id_column].dataType.simpleString()
    columns = f"id {kind}, n_tokens long, token_ids binary" + ", decoded_text string" * decode

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = load_automaton(definition)
        for batch in batches:
            texts, size, first = [], 0, 0
            for i, value in enumerate(batch.column(1)):
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size > CUT_CHARS or i == batch.num_rows - 1:
                    ids = automaton.encode(texts)
                    arrays = [batch.column(0).slice(first, len(ids)),
                              pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                    if decode:
                        arrays.append(pa.array(map(automaton.decode, ids), pa.string()))
                    yield pa.RecordBatch.from_arrays(
                        arrays, names=["id", "n_tokens", "token_ids", "decoded_text"][:3 + decode])
                    texts, size, first = [], 0, i + 1
        automaton.forget()

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(run, columns).withColumnRenamed("id", id_column)
