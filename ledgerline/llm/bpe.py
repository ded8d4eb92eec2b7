"""Byte-level BPE encoding and decoding by speculation and verification.

A word is first cut greedily into the longest tokens.  The cut is the right one
exactly when no merge across any token boundary would have come before the
merges inside the tokens, which depends on two neighbouring tokens only.  All
neighbours of a batch of words are checked at once with numpy; words that fail
are merged exactly, all of them side by side.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.words import WordCache


def word_pattern(letters: str, numbers: str, spaces: str) -> str:
    """The pattern of byte-level BPE vocabularies, which parts a text into words with their leading space."""
    return (rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
            rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


WORD = regex.compile(word_pattern(r"\p{L}", r"\p{N}", r"\p{White_Space}"))
_CUT = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
_BEYOND_BASIC = re.compile("[\U00010000-\U0010ffff]")
_GAP = "\u0100"
PIECE_CHARS = 1 << 20
NEVER = np.iinfo(np.int64).max
SHORT_WORD = 64
AT_ONCE = 8192
MEMO_BITS = 20


def _members(kind: str) -> str:
    """The characters up to U+FFFF of a Unicode property, as ranges for a set of the ``re`` module."""
    runs = regex.finditer(rf"\p{{{kind}}}+", "".join(map(chr, range(1 << 16))))
    return "".join(f"{re.escape(run[0][0])}-{re.escape(run[0][-1])}" for run in runs)


@lru_cache(maxsize=1)
def _basic_word() -> re.Pattern:
    """``WORD`` for texts without characters beyond U+FFFF, which ``re`` searches in half the time."""
    return re.compile(word_pattern(_members("L"), _members("N"), _members("White_Space")))


def split_words(text: str) -> list[str]:
    """The words of a text in order; joined, they are the text."""
    return (WORD if _BEYOND_BASIC.search(text) else _basic_word()).findall(text)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes texts by a vocabulary file of the ``tokenizers`` library, given as its JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, pre = spec["model"], spec["pre_tokenizer"]
        if (model["type"] != "BPE" or model.get("end_of_word_suffix") or spec["normalizer"]
                or spec["post_processor"] and spec["post_processor"]["type"] != "ByteLevel"
                or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or not pre["use_regex"]):
            raise ValueError("a byte-level BPE vocabulary without normaliser or prefix space is needed")
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items()
                         if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.byte_id = [0] * 256
        for letter, b in letters.items():
            self.byte_id[b] = model["vocab"][letter]
        size = max(self.bytes_of) + 1
        self.made = np.full(size, -1)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            a_id, b_id, both = (model["vocab"][x] for x in (a, b, a + b))
            if self.made[both] >= 0 or max(self.made[a_id], self.made[b_id]) >= rank:
                raise ValueError(f"merge {rank} does not fit a trained vocabulary")
            self.made[both], self.left[both], self.right[both] = rank, a_id, b_id
            self.merges[a_id, b_id] = (rank, both)
        self.size = size
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], NEVER)
        self.ranks = np.append(order, NEVER)
        self.merged = np.array([both for _, both in self.merges.values()], np.int64)
        merged = np.flatnonzero(self.made >= 0)
        merged = merged[np.argsort(self.made[merged])]
        stable = np.ones(size, bool)
        stable[merged] = self.compatible(self.left[merged], self.right[merged], self.made[merged])
        for i in merged.tolist():
            stable[i] = stable[i] and stable[self.left[i]] and stable[self.right[i]]
        self.tokens = {self.bytes_of[i]: i for i in [*self.byte_id, *merged[stable[merged]].tolist()]}
        # Each byte is one letter of the automaton.
        self.matcher = ahocorasick.Automaton()
        for token, i in self.tokens.items():
            self.matcher.add_word(token.decode("latin-1"), i)
        self.matcher.make_automaton()
        self.pieces = np.full(size + 1, b"", object)
        self.pieces[list(self.bytes_of)] = list(self.bytes_of.values())
        special = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.split = regex.compile(f"({special})") if special else None
        self.memo_keys, self.memo_good = np.full(1 << MEMO_BITS, -1), np.zeros(1 << MEMO_BITS, bool)
        self.cache = WordCache(self.encode_words)

    def compatible(self, x: np.ndarray, y: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether each pair of neighbouring tokens stays apart until merge ``until``.

        The merges that built the two tokens are undone from the latest on.  At
        each step the pieces that touch are looked up: a merge of the two that
        comes before either piece was used up would have joined them.  Of equal
        merges, the one further left comes first.
        """
        u, v = x.astype(np.int64), y.astype(np.int64)
        u_used, v_used = np.full(len(u), until), np.full(len(u), until)
        good, open_ = np.ones(len(u), bool), np.arange(len(u))
        while len(open_):
            key = u * self.size + v
            at = np.searchsorted(self.keys, key)
            rank = np.where(self.keys[at] == key, self.ranks[at], NEVER)
            joined = (rank < u_used) & (rank <= v_used) & (rank != NEVER)
            good[open_[joined]] = False
            on = ~joined & ((self.made[u] >= 0) | (self.made[v] >= 0))
            open_, u, v, u_used, v_used = open_[on], u[on], v[on], u_used[on], v_used[on]
            undo_u = self.made[u] > self.made[v]
            u_used = np.where(undo_u, self.made[u], u_used)
            v_used = np.where(undo_u, v_used, self.made[v])
            u, v = np.where(undo_u, self.right[u], u), np.where(undo_u, v, self.left[v])
        return good

    def longest_matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The greedy cuts of all words into the longest tokens: the ids in order, and the word that each is of."""
        text = _GAP.join([w.decode("latin-1") for w in words])
        found = np.fromiter(chain.from_iterable(self.matcher.iter_long(text)), np.int64).reshape(-1, 2)
        gaps = np.cumsum([len(w) + 1 for w in words])
        return found[:, 1], np.searchsorted(gaps, found[:, 0], side="right")

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """The exact encodings of short words, as 32-bit little-endian numbers.

        All words are merged side by side: each round joins the earliest pair of
        every word that has one left, of equal ones the leftmost, and looks up
        the pairs that this made.
        """
        ends = np.cumsum([len(w) for w in words])
        ids = np.array(self.byte_id)[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        done_ids, done_owner = [], []
        rank, changed = np.full(len(ids), NEVER), np.arange(len(ids))
        while len(ids):
            after = np.minimum(changed + 1, len(ids) - 1)
            key = np.where((after > changed) & (owner[after] == owner[changed]), ids[changed] * self.size + ids[after], -1)
            at = np.searchsorted(self.keys, key)
            rank[changed] = np.where(self.keys[at] == key, self.ranks[at], NEVER)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            length = np.diff(first, append=len(ids))
            best = np.minimum.reduceat(rank, first)
            hit = np.flatnonzero((rank == np.repeat(best, length)) & (rank != NEVER))
            hit = hit[np.diff(owner[hit], prepend=-1) != 0]
            ids[hit] = self.merged[rank[hit]]
            stay = np.ones(len(ids), bool)
            stay[hit + 1] = False
            over = np.repeat(best == NEVER, length)
            done_ids.append(ids[over])
            done_owner.append(owner[over])
            stay &= ~over
            changed = (np.cumsum(stay) - 1)[hit]
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            ids, owner, rank = ids[stay], owner[stay], rank[stay]
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        data = ids[order].astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, word: bytes) -> list[int]:
        """The exact encoding of a long word, in time that grows little more than its length."""
        ids: list[int | None] = [self.byte_id[b] for b in word]
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        queue = [(m[0], i, ids[i], ids[i + 1], m[1]) for i in range(len(ids) - 1)
                 if (m := self.merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, a, b, both = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = both, None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (m := self.merges.get((ids[k], ids[after[k]]))):
                    heapq.heappush(queue, (m[0], k, ids[k], ids[after[k]], m[1]))
        return [i for i in ids if i is not None]

    def fits(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """``compatible`` for pairs in use; answers are kept in a table of fixed size."""
        key = x * self.size + y
        slot = ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - MEMO_BITS)).astype(np.int64)
        new = np.flatnonzero(self.memo_keys[slot] != key)
        good = self.memo_good[slot]
        good[new] = self.compatible(x[new], y[new])
        self.memo_keys[slot[new]], self.memo_good[slot[new]] = key[new], good[new]
        return good

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word, as 32-bit little-endian numbers."""
        data = [w.encode() for w in words]
        flat, owner = self.longest_matches(data)
        ends = np.cumsum([0, *np.bincount(owner, minlength=len(words))])
        pair = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = np.unique(owner[pair[~self.fits(flat[pair], flat[pair + 1])]]).tolist()
        packed, ends = flat.astype("<i4").tobytes(), (4 * ends).tolist()
        out = {w: packed[a:b] for w, a, b in zip(words, ends, ends[1:])}
        long = [i for i in wrong if len(data[i]) > SHORT_WORD]
        out.update((words[i], np.array(self.merge_long(data[i]), "<i4").tobytes()) for i in long)
        short = [i for i in wrong if len(data[i]) <= SHORT_WORD]
        for start in range(0, len(short), AT_ONCE):
            some = short[start:start + AT_ONCE]
            out.update(zip([words[i] for i in some], self.merge_all([data[i] for i in some])))
        out.update((w, np.array([i], "<i4").tobytes()) for w, i in self.special.items() if w in out)
        return out

    def word_lists(self, text: str) -> Iterator[list[str]]:
        """The words of a text in order, special tokens among them, in lists from pieces of bounded size."""
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                yield [part]
                continue
            start = 0
            while start < len(part):
                cut = _CUT.search(part, start + PIECE_CHARS) if len(part) - start > PIECE_CHARS else None
                end = cut.start() if cut else len(part)
                yield split_words(part[start:end])
                start = end

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, as 32-bit little-endian numbers."""
        return self.cache.joined(map(self.word_lists, texts))

    def decode(self, ids: np.ndarray) -> str:
        """The text of an array of ids; unknown ids are skipped, and bytes that are no valid UTF-8 become U+FFFD."""
        known = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        return b"".join(self.pieces[known].tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(spec: str) -> BytePairEncoder:
    """The encoder of a vocabulary, built once in each process."""
    return BytePairEncoder(spec)


def encode(text: Column | str, spec: str) -> Column:
    """An array column with the token ids of a text column; NULL and empty texts have none.

    ``spec`` is the content of the vocabulary file.  Strings of special tokens
    in a text become those tokens.  Whole texts are encoded, in pieces that end
    between words.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _id_lists(texts, spec)

    return ids(text)


def _id_lists(texts: pa.Array, spec: str) -> pa.ListArray:
    data = encoder(spec).encode_all(t.as_py() or "" for t in texts)
    offsets = np.cumsum([0, *(len(d) // 4 for d in data)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(data), "<i4")))


def _decoded(lists: pa.Array, spec: str) -> pa.Array:
    return pa.array([encoder(spec).decode(x.values.fill_null(-1).to_numpy()) if x.is_valid else None for x in lists],
                    pa.string())


def round_trip(text: Column | str, spec: str) -> Column:
    """A struct column (ids, text): the token ids of a text column and the text decoded from them.

    Use it where both are needed: ``decode`` of an ``encode`` column makes Spark
    encode again for each.
    """
    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def coded(texts: pa.Array) -> pa.Array:
        lists = _id_lists(texts, spec)
        return pa.StructArray.from_arrays([lists, _decoded(lists, spec)], ["ids", "text"])

    return coded(text)


def decode(ids: Column | str, spec: str) -> Column:
    """A text column from an array column of token ids, special tokens included; NULL stays NULL."""
    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return _decoded(lists, spec)

    return text(ids)
