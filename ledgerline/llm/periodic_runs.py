"""Stretches of a text that repeat themselves word by word, and texts without the repeats.

A run is a stretch of words with a smallest period that neither neighbour
extends.  Every run has a root that is the longest Lyndon word at its place in
one of two orders of the words.  Each text gives one such candidate per word and
order, and each candidate is extended to both sides as far as its period holds.
How far two places agree comes from a suffix tree of the words, and to the left
from one of the words reversed: it is the depth at which their leaves part.

Most words lie in no run.  Trees are built only for pieces of a text whose
three-word sequences return often and closely enough for a run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_WORDS = 200_000
LEAST_WORDS = 6
LEAST_PERIODS = 4


class SuffixTree:
    """A suffix tree of numbers, built from left to right, that tells how far two suffixes agree.

    ``symbols`` are not negative.  The tree takes about 1 KB for each of them.
    """

    def __init__(self, symbols: list[int]):
        word = [*symbols, -1]
        self.size = len(word)
        self.start, self.end, self.children = [0], [0], [{}]
        self._build(word)
        self.leaves, self.parted = self._tour(word, 1)
        self.rank = self._ranks(self.leaves)
        # The least of each 2**k neighbouring values, for constant-time lookups over any range.
        self.least = [self.parted]
        while (step := 1 << (len(self.least) - 1)) * 2 <= len(self.parted):
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def _build(self, word: list[int]) -> None:
        """Ukkonen's construction: ``node``, ``edge`` and ``length`` say where the longest open suffix ends."""
        start, end, children, link = self.start, self.end, self.children, [0]
        size, node, edge, length, waiting = len(word), 0, 0, 0, 0
        for i, symbol in enumerate(word):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                below = children[node].get(word[edge])
                if below is None:
                    children[node][word[edge]] = len(start)
                    start.append(i), end.append(size), children.append(None), link.append(0)
                    last = node
                else:
                    first = start[below]
                    span = min(end[below], i + 1) - first
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if word[first + length] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    last = len(start)
                    children[node][word[edge]] = last
                    start[below] = first + length
                    start.append(first), end.append(first + length)
                    children.append({word[first + length]: below, symbol: last + 1}), link.append(0)
                    start.append(i), end.append(size), children.append(None), link.append(0)
                if unlinked:
                    link[unlinked] = last
                unlinked = last
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1

    def _tour(self, word: list[int], sign: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in order, and the depth of the shallowest node on the way from each to the next.

        With ``sign`` -1 the order of symbols is reversed; the end stays before all of them.
        """
        leaves, parted, shallowest = [], [], 0
        start, end, children, size = self.start, self.end, self.children, self.size
        open_ = [(0, 0, 0)]
        while open_:
            node, above, depth = open_.pop()
            shallowest = min(shallowest, above)
            below = children[node]
            if below is None:
                leaves.append(start[node] - above)
                parted.append(shallowest)
                shallowest = size
                continue
            order = sorted(below, key=lambda s: sign * s if s >= 0 else -math.inf, reverse=True)
            open_ += [(b := below[s], depth, depth + end[b] - start[b]) for s in order]
        return np.array(leaves), np.array(parted[1:], np.int32)

    def _ranks(self, leaves: np.ndarray) -> np.ndarray:
        rank = np.empty(self.size, np.int64)
        rank[leaves] = np.arange(self.size)
        return rank

    def reversed_ranks(self, symbols: list[int]) -> np.ndarray:
        """The rank of each suffix when the order of symbols is reversed."""
        return self._ranks(self._tour([*symbols, -1], -1)[0])

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a[i]`` and ``b[i]`` have in common; the two must differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix but the empty one, the next place whose suffix is smaller: the end of its longest Lyndon word."""
    out, open_ = np.empty(len(rank) - 1, np.int64), []
    for i, r in enumerate(rank.tolist()):
        while open_ and open_[-1][0] > r:
            out[open_.pop()[1]] = i
        open_.append((r, i))
    return out


def runs_of(symbols: list[int], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs that are long enough, in this order."""
    n = len(symbols)
    tree, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for rank in (tree.rank, tree.reversed_ranks(symbols)):
        end = next_smaller(rank)
        start = np.flatnonzero((end - np.arange(n)) * least_periods <= n)
        end = end[start]
        right, left = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        inner = end < n
        right[inner] = tree.agree(start[inner], end[inner])
        inner = start > 0
        left[inner] = back.agree(n - start[inner], n - end[inner])
        found.append(np.stack([start - left, end + right - (start - left), end - start], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[runs[:, 1] >= np.maximum(least_words, least_periods * runs[:, 2])]


def pieces_with_returns(hashes: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Places (start, end) that hold every run of at least six words and four periods, with its neighbours.

    ``hashes`` are those of the words of several texts, ``text`` the number of
    each word's text.  In a run with period q, all three-word sequences but the
    last q return after q words at most, and there are at least 3q - 2 of these,
    three if q is 1.  Places where the next return is further than that are
    taken out until none is left.
    """
    n = len(hashes) - 2
    if n < 1:
        return []
    mix = np.uint64(0x9E3779B97F4A7C15)
    triple = (hashes[:-2] * mix + hashes[1:-1]) * mix + hashes[2:] + text[:-2].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    triple ^= triple >> np.uint64(29)
    order = np.argsort(triple, kind="stable")
    same = triple[order[1:]] == triple[order[:-1]]
    places, wait = order[:-1][same], np.diff(order)[same]
    by_place = np.argsort(places)
    places, wait = places[by_place], wait[by_place]
    inside = text[places] == text[places + 2]
    places, wait = places[inside], wait[inside]
    while len(places):
        first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        length = np.diff(first, append=len(places))
        most = np.repeat(np.where(length >= 3, (length + 2) // 3, 0), length)
        good = wait <= most
        if good.all():
            ends = places[first] + length
            return list(zip((places[first] - 1).tolist(), (ends + most[first] + 3).tolist()))
        places, wait = places[good], wait[good]
    return []


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of at least six words and four periods in each list of words, as rows (start, length, period)."""
    starts = np.cumsum([0, *map(len, texts)])
    hashes = np.fromiter((hash(w) for words in texts for w in words), np.int64, int(starts[-1])).view(np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for start, end in pieces_with_returns(hashes, owner):
        i = int(owner[max(start, 0) if start < 0 or owner[start] == owner[start + 1] else start + 1])
        first, last = max(0, start - int(starts[i])), min(len(texts[i]), end - int(starts[i]))
        number: dict[bytes, int] = {}
        runs = runs_of([number.setdefault(w, len(number)) for w in texts[i][first:last]])
        # What ends where the piece was cut may go on beyond it, and is then found whole in another piece.
        whole = ((runs[:, 0] > 0) | (first == 0)) & ((runs[:, 0] + runs[:, 1] < last - first) | (last == len(texts[i])))
        found[i].append(runs[whole] + [first, 0, 0])
    return [np.unique(np.concatenate(f), axis=0) if f else np.zeros((0, 3), np.int64) for f in found]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()])


def repeated_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, words, runs, collapsed), one for each row of ``df``.

    Words are parted by ASCII white space.  ``runs`` lists every run of at least
    six words and four periods as (start, length, period), in this order, with
    ``start`` counted in words from 0.  ``collapsed`` has the words joined by
    one space, without those that a run repeats after its first period.  Whole
    texts are searched.  NULL and empty texts have no words and no runs.
    Repeated rows are treated one by one, other columns are not read.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts, size, first = [], 0, start
                while start < batch.num_rows and size < BATCH_WORDS:
                    texts.append((batch.column(1)[start].as_py() or b"").split())
                    size += len(texts[-1])
                    start += 1
                found = find_runs(texts)
                flat = np.concatenate(found)
                runs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], ["start", "length", "period"])
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(map(len, texts), pa.int64()),
                     pa.ListArray.from_arrays(offsets, runs),
                     pa.array(map(without_repeats, texts, found), pa.binary())], ["id", "words", "runs", "collapsed"])

    slim = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    out = slim.mapInArrow(search, f"id {kind}, words bigint, "
                          "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary")
    return out.withColumn("collapsed", F.col("collapsed").cast("string"))
