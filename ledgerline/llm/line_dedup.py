"""Near-duplicate lines by MinHash over a whole corpus; one line of each group stays.

Lines are compared by their character shingles, eight bytes of UTF-8 each, so a
shingle is one 64-bit number.  Signatures are cut into bands; lines that share a
band are candidates, and their exact Jaccard similarity decides.  Linked lines
form groups over the whole corpus, and the first line of a group stays where it
is.

A band may be shared by very many lines.  Its lines are dealt to blocks, and each
pair of blocks is a unit of work of bounded size.  A unit counts the shingles that
its lines share by matrix products, and writes only the few edges that join its
linked lines, so no link is lost and no list of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, local_components
from ledgerline.llm.storage import saved

BANDS, ROWS = 10, 4
UNIT_LINES = 256
PACKED_LINES = 32
COLUMNS = 4096
CHUNK = 1 << 16
KNOWN_LINES = 1 << 19
_MULTIPLIERS = np.random.default_rng(1).integers(1 << 30, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(line: bytes) -> np.ndarray:
    """All runs of eight bytes of a line as numbers; a shorter line is one run, filled up with zeros."""
    line = line.ljust(8, b"\0")
    return np.ndarray((len(line) - 7,), "<u8", line, strides=(1,)).copy()


def band_keys(lines: list[bytes]) -> np.ndarray:
    """One row of ``BANDS`` keys per line; lines of similarity 0.8 share one with a chance above 0.99."""
    out, start = np.empty((len(lines), BANDS), np.uint64), 0
    while start < len(lines):
        stop, size = start, 0
        while stop < len(lines) and (stop == start or size + len(lines[stop]) <= CHUNK):
            size += len(lines[stop])
            stop += 1
        parts = [shingles(line) for line in lines[start:stop]]
        firsts = np.cumsum([0, *map(len, parts[:-1])])
        value = np.concatenate(parts) * np.uint64(0x9E3779B97F4A7C15)
        # The upper half depends on all eight bytes.
        value = (value >> np.uint64(32)).astype(np.uint32)
        least = np.stack([np.minimum.reduceat(value * m, firsts) for m in _MULTIPLIERS], axis=1).astype(np.uint64)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (stop - start, BANDS)).copy()
        for i in range(ROWS):
            keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + least[:, i::ROWS]
        out[start:stop] = keys
        start = stop
    return out


def _line_table(df: DataFrame) -> DataFrame:
    """Rows (id, doc, line_no, line, keys) of all lines that are not blank, without their text.

    ``line`` and ``doc`` are the XXH64 hashes of the line and of the whole text.  A
    line that its task has had before has no keys; after ``KNOWN_LINES`` different
    lines a task starts to give keys anew.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                owner, number, names, new, texts, docs = [], [], [], [], [], []
                if len(known) > KNOWN_LINES:
                    known.clear()
                for i, text in enumerate(rows.column(1)):
                    data = (text.as_py() or "").encode()
                    docs.append(xxhash.xxh64_intdigest(data, 42))
                    for n, line in enumerate(data.split(b"\n")):
                        if line.strip():
                            owner.append(i)
                            number.append(n)
                            name = xxhash.xxh64_intdigest(line, 42)
                            if name not in known:
                                known.add(name)
                                new.append(len(names))
                                texts.append(line)
                            names.append(name)
                if not names:
                    continue
                has_keys = np.zeros(len(names), bool)
                has_keys[new] = True
                keys = band_keys(texts).view(np.int64)
                offsets = np.append(0, np.cumsum(has_keys * BANDS)).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(owner)), pa.array(np.array(docs, np.uint64).view(np.int64)[owner]),
                    pa.array(number, pa.int32()), pa.array(np.array(names, np.uint64).view(np.int64)), lists],
                    ["id", "doc", "line_no", "line", "keys"])

    kind = df.schema["id"].dataType.simpleString()
    return df.mapInArrow(run, f"id {kind}, doc bigint, line_no int, line bigint, keys array<bigint>")


def similar_pairs(lines: list[bytes], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j), i < j, of lines whose exact Jaccard similarity is at least ``threshold``.

    Shared shingles are counted by products of blocks of a table of lines by shingles.
    """
    sets = [np.unique(shingles(line)) for line in lines]
    size = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, often = np.repeat(np.arange(len(sets)), size), times[column] > 1
    column = (np.cumsum(times > 1) - 1)[column[often]]
    order = np.argsort(column, kind="stable")
    row, column = row[often][order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[row[part], column[part] - first] = 1
        both += table @ table.T
    alike = both >= threshold * (size[:, None] + size - both) - 1e-6
    return np.nonzero(np.triu(alike, 1))


def _compare_units(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) that join the linked lines of each unit; units arrive in order and are compared whole."""
    held = None
    for batch in chain(batches, [None]):
        table = pa.Table.from_batches([b for b in (held, batch) if b is not None]) if held or batch else None
        if table is None or not table.num_rows:
            continue
        rows = table.combine_chunks().to_batches()[0]
        unit = rows.column(0).to_numpy()
        end = len(unit) if batch is None else int(np.searchsorted(unit, unit[-1]))
        held = rows.slice(end) if end < len(unit) else None
        breaks = np.append(np.flatnonzero(np.diff(unit[:end])) + 1, end)
        start = 0
        while start < end:
            stop = int(breaks[min(np.searchsorted(breaks, start + PACKED_LINES), len(breaks) - 1)])
            some = rows.slice(start, stop - start)
            names, first = np.unique(some.column(1).to_numpy(), return_index=True)
            texts = [t.as_py().encode() for t in some.column(2).take(pa.array(first))]
            root = local_components(len(names), *similar_pairs(texts, threshold))
            moved = root != np.arange(len(names))
            yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[root[moved]])], ["a", "b"])
            start = stop


def _links(lines: DataFrame, df: DataFrame, threshold: float) -> DataFrame:
    """Edges (a, b) that join all lines that share a band and are at least ``threshold`` alike."""
    # Grouping and join read the same shuffle.
    banded = lines.where(F.size("keys") > 0).select("line", F.explode("keys").alias("key")).repartition("key")
    shared = (banded.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high"))
              .where("low < high").select("key"))
    members = saved(banded.join(shared, "key").distinct(), "line-bands")
    # Near copies share most of their bands; of bands with the same lines, one is enough.
    bands = (members.groupBy("key").agg(F.count("*").alias("n"), F.min("line").alias("least"),
                                        F.sum(F.xxhash64("line").cast("decimal(38,0)")).alias("all"))
             .groupBy("n", "least", "all").agg(F.min("key").alias("key"))
             .select("key", F.ceil(F.col("n") / UNIT_LINES).cast("int").alias("blocks")))
    units = (members.join(bands, "key").withColumn("own", F.pmod(F.xxhash64("line"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("line", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("unit")))
    # Most lines have no partner: their texts go before the grouping.
    wanted = saved(members.select("line").distinct(), "line-candidates")
    texts = (df.select(F.explode(F.split("text", "\n")).alias("text")).withColumn("line", F.xxhash64("text"))
             .join(wanted, "line", "left_semi").groupBy("line").agg(F.first("text").alias("text")))
    return (units.join(saved(texts, "line-texts"), "line").select("unit", "line", "text")
            .repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(lambda batches: _compare_units(batches, threshold), "a bigint, b bigint"))


def without_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = 0.8) -> DataFrame:
    """``df`` with repeated and near-repeated lines removed, and the columns lines and lines_removed.

    Lines end at a line feed.  Of each group of equal or linked lines, the one
    in the document with the smallest id stays, the first there if it has several;
    NULL ids come first.  Blank lines stay and are not counted.  NULL texts stay
    NULL.  A text that loses all its lines keeps its blank ones only.  Rows that
    repeat id and text are treated as one document and stay alike.  An empty
    table gives an empty table.  Columns of ``df`` that are already named lines
    or lines_removed are replaced.
    """
    slim = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = saved(_line_table(slim), "lines")
    groups = connected_components(_links(lines, slim, threshold))
    place = F.struct("id", "doc", "line_no")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    joined = firsts.join(groups.withColumnRenamed("node", "line"), "line", "left")
    joined = saved(joined.where("component is not null or first <> last")
                   .select("line", F.coalesce("component", "line").alias("component"), "first"), "line-groups")
    kept = joined.groupBy("component").agg(F.min("first").alias("kept"))
    removed = (lines.select("line", "id", "doc", "line_no").join(joined.join(kept, "component").select("line", "kept"), "line")
               .where(~place.eqNullSafe(F.col("kept")))
               .groupBy(F.col("id").alias("__of_id"), F.col("doc").alias("__of_doc"))
               .agg(F.collect_set("line_no").alias("__removed")))
    texts = df.withColumn("__doc", F.xxhash64(text_col))
    # A column of its own: inside a lambda the text would be split again for every line.
    joined = (texts.join(removed, (F.col("__doc") == F.col("__of_doc")) & F.col(id_col).eqNullSafe(F.col("__of_id")), "left")
              .withColumn("__parts", F.split(text_col, "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("__parts") - 1), F.col("__removed"))
    text = F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("__parts", i)), "\n"))
    counted = F.size(F.filter("__parts", lambda x: F.length(F.btrim(x, F.lit(" \t\r\v\f"))) > 0))
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in df.columns
                           if c not in ("lines", "lines_removed")],
                         F.when(F.col(text_col).isNull(), 0).otherwise(counted).alias("lines"),
                         F.coalesce(F.size("__removed"), F.lit(0)).alias("lines_removed"))
