"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits; bit i is set when more than half of the document's
word shingles have bit i set in their XXH64 hash (seed 42).  Documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form groups.

The search runs over distinct fingerprints in small BK-trees.  A pair that
differs in at most r bits agrees in full on one of r + 1 bands of the bits, so
fingerprints that share a band are dealt to the same tree.  A band shared by
more fingerprints than a tree may hold is divided again by bands of the
remaining bits, which keeps every such pair together and bounds each tree,
however many near copies there are.  Fingerprints grow with the corpus, so the
trees are built where the shuffle brings their members and are never sent to
the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, local_components
from ledgerline.llm.storage import saved

TREE_SIZE = 1024
QUERIES_AT_ONCE = 512
PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_lists(data: bytes, piece: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists from pieces of about ``piece`` bytes."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + piece)
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of one text; 0 when it is NULL or has no words."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for words in word_lists((text or "").encode().lower()):
        words = tail + words
        if len(words) < shingle_words:
            tail = words
            continue
        columns = [words[i:] for i in range(shingle_words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*columns))),
                             np.uint64, len(words) - shingle_words + 1)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
        total += len(hashes)
        tail = words[len(words) - shingle_words + 1:]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(tail), 42) if tail else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """Rows (id, fp): the fingerprint of every text as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    slim = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(run, f"id {slim.schema['id'].dataType.simpleString()}, fp bigint")


class BKTree:
    """A BK-tree over distinct fingerprints; children are keyed by their distance to the parent."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.child = np.full(len(values) * 65, -1, np.int32)
        waiting = np.arange(1, len(values))
        at = np.zeros(len(waiting), np.int64)
        while len(waiting):
            slot = at * 65 + np.bitwise_count(values[waiting] ^ values[at])
            _, first = np.unique(slot, return_index=True)
            self.child[slot[first]] = waiting[first]
            at = self.child[slot].astype(np.int64)
            left = at != waiting
            waiting, at = waiting[left], at[left]

    def links(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (i, j), i > j, at most ``radius`` bits apart.

        From each node only the edges are followed whose distance lies within
        the radius of the query's distance to that node.
        """
        left, right = [], []
        for start in range(0, len(self.values), QUERIES_AT_ONCE):
            query = np.arange(start, min(start + QUERIES_AT_ONCE, len(self.values)))
            node = np.zeros(len(query), np.int64)
            while len(query):
                apart = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
                hit = (apart <= radius) & (query > node)
                left.append(query[hit])
                right.append(node[hit])
                edge = apart[:, None] + np.arange(-radius, radius + 1)
                there = np.where((edge >= 0) & (edge <= 64),
                                 self.child[(node[:, None] * 65 + edge).clip(0, len(self.child) - 1)], -1)
                row, column = np.nonzero(there >= 0)
                query, node = query[row], there[row, column].astype(np.int64)
        return np.concatenate(left), np.concatenate(right)


def _band_masks(max_bits: int, smallest: int) -> list[list[tuple[list[int], int | None]]]:
    """Levels of bands: (matched bits, index of the wider band on the level above)."""
    levels = [[([], None)]]
    while 64 - min(len(m) for m, _ in levels[-1]) > smallest:
        new = []
        for index, (matched, _) in enumerate(levels[-1]):
            rest = [b for b in range(64) if b not in matched]
            for i in range(max_bits + 1):
                new.append((matched + rest[i * len(rest) // (max_bits + 1):(i + 1) * len(rest) // (max_bits + 1)],
                            index))
        levels.append(new)
    return levels


def _signed_mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def _tree_members(fps: DataFrame, max_bits: int, tree_size: int) -> DataFrame:
    """Rows (level, band, key, fp): the fingerprints dealt to groups that each fit one tree."""
    levels = _band_masks(max_bits, int(np.log2(tree_size)))
    dealt, rows = None, fps.select(F.lit(0).alias("band"), "fp")
    for depth in range(1, len(levels)):
        narrower = F.array(*[
            F.array(*[F.struct(F.lit(i).alias("band"), F.lit(_signed_mask(bits)).alias("mask"))
                      for i, (bits, parent) in enumerate(levels[depth]) if parent == wider])
            for wider in range(len(levels[depth - 1]))])
        rows = (rows.select("fp", F.explode(F.element_at(narrower, F.col("band") + 1)).alias("b"))
                .select(F.lit(depth).alias("level"), "b.band",
                        F.col("fp").bitwiseAND(F.col("b.mask")).alias("key"), "fp"))
        if depth < len(levels) - 1:
            crowded = saved(rows.groupBy("band", "key").count().where(F.col("count") > tree_size)
                            .select("band", "key"), "simhash-crowded")
            if not crowded.isEmpty():
                fits = rows.join(crowded, ["band", "key"], "left_anti").select("level", "band", "key", "fp")
                dealt = fits if dealt is None else dealt.unionByName(fits)
                rows = rows.join(crowded, ["band", "key"], "left_semi")
                continue
        break
    return rows if dealt is None else dealt.unionByName(rows)


def _tree_links(members: DataFrame, max_bits: int, tree_size: int) -> DataFrame:
    """Edges (a, b) that join all linked fingerprints of each tree into one star."""
    def search(values: np.ndarray) -> pa.RecordBatch:
        values = np.unique(values)
        root = local_components(len(values), *BKTree(values).links(max_bits))
        moved = root != np.arange(len(values))
        return pa.RecordBatch.from_arrays(
            [pa.array(values[moved].view(np.int64)), pa.array(values[root[moved]].view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Groups arrive in order; whole groups are packed into trees of about tree_size nodes.
        held_group, held = np.empty((0, 3), np.int64), np.empty(0, np.uint64)
        forest: list[np.ndarray] = []

        def plant(group: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            new = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1
            for part in np.split(values, new):
                if len(part) > 1:
                    forest.append(part)
                    if sum(map(len, forest)) >= tree_size:
                        yield search(np.concatenate(forest))
                        forest.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            group = np.concatenate([held_group, np.column_stack(
                [batch.column(i).to_numpy().astype(np.int64) for i in range(3)])])
            values = np.concatenate([held, batch.column(3).to_numpy().view(np.uint64)])
            open_from = len(group) - int(np.argmax((group[::-1] != group[-1]).any(axis=1))) \
                if (group != group[-1]).any() else 0
            yield from plant(group[:open_from], values[:open_from])
            held_group, held = group[open_from:], values[open_from:]
        if len(held):
            yield from plant(held_group, held)
        if forest:
            yield search(np.concatenate(forest))

    dealt = members.repartition("level", "band", "key").sortWithinPartitions("level", "band", "key")
    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2,
                          tree_size: int = TREE_SIZE) -> DataFrame:
    """One row (id, fp, component_id) for every row of ``df``.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own included.  NULL texts and texts without words have fingerprint
    zero and are linked like any other.  Rows with a NULL id take part; they
    are never the smallest, and a group of only such rows has a NULL
    component.  Repeated rows share their group.  An empty table gives no
    rows.  Columns of ``df`` other than the two named ones are not read.
    """
    documents = saved(fingerprints(df, id_col, text_col, shingle_words), "simhash-fingerprints")
    fps = documents.groupBy("fp").agg(F.min("id").alias("least_id"))
    links = _tree_links(_tree_members(fps, max_bits, tree_size), max_bits, tree_size)
    linked = connected_components(links).withColumnRenamed("node", "fp")
    least = (linked.join(fps, "fp").groupBy("component").agg(F.min("least_id").alias("component_id"))
             .join(linked, "component").select("fp", "component_id", F.lit(True).alias("linked")))
    group = (fps.join(least, "fp", "left")
             .select("fp", F.when(F.col("linked"), F.col("component_id"))
                     .otherwise(F.col("least_id")).alias("component_id")))
    return documents.join(group, "fp").select("id", "fp", "component_id")


def one_per_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``df`` without near copies: of each group, the row with the smallest id.

    Rows are told apart by id and text, so rows that share an id stay unless
    their texts are near copies; then the one with the smaller text hash stays.
    Of rows with the same id and text, the smallest by its columns in order
    stays.  Rows with a NULL id count as later than all others.
    """
    key = F.struct(F.col(id_col).isNull().alias("late"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = df.select(key.alias("__id"), *df.columns)
    groups = near_duplicate_groups(keyed, "__id", text_col, shingle_words, max_bits)
    first = groups.select(F.col("component_id").alias("__id")).distinct()
    return (keyed.join(first, "__id", "left_semi").groupBy("__id")
            .agg(F.min(F.struct(*df.columns)).alias("__row")).select("__row.*"))
