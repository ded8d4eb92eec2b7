"""How the sources of each language differ in their words.

Words are counted on Arrow columns: batches of texts are lower-cased, split and
encoded against a dictionary, and one row per source and word leaves each batch.
The summed counts are dealt by word to shards of bounded size.  A shard holds one
row per word and one column per source, and compares all sources at once.  All
arithmetic is on whole numbers, so results do not depend on the order of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved

# What parts words: every ASCII character but the letters.
BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
ONE = 10 ** 9
BATCH_CHARS = 1 << 24
SHARD_CELLS = 1 << 21


def count_terms(texts: pa.Array, groups: pa.Array) -> pa.Table:
    """Rows (group, term, n, docs) of a batch: occurrences and documents of each term in each group."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=BETWEEN_WORDS)
    terms = pc.list_flatten(words).dictionary_encode()
    flat = pa.table({"row": pc.list_parent_indices(words), "code": terms.indices})
    per_text = flat.group_by(["row", "code"]).aggregate([([], "count_all")])
    per_text = per_text.append_column("group", groups.take(per_text["row"]))
    found = per_text.group_by(["group", "code"]).aggregate([("count_all", "sum"), ([], "count_all")])
    table = pa.table({"group": found["group"], "term": terms.dictionary.take(found["code"].combine_chunks()),
                      "n": found["count_all_sum"], "docs": found["count_all"]})
    return table.filter(pc.not_equal(table["term"], ""))


def term_counts(df: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Rows (lang, source, term, n, docs) over whole texts; NULLs count as empty.

    Every pair of language and source also has a row with a NULL term and zeros.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            sizes = np.cumsum(pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False))
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + BATCH_CHARS)))
                rows = batch.slice(start, end - start)
                start = end
                names = pa.table({"lang": rows.column(1), "source": rows.column(2)})
                groups = names.group_by(["lang", "source"]).aggregate([])
                keyed = groups.append_column("group", pa.array(np.arange(groups.num_rows)))
                row_group = names.append_column("at", pa.array(np.arange(len(rows)))).join(
                    keyed, ["lang", "source"]).sort_by("at")["group"].combine_chunks()
                found = count_terms(rows.column(0), row_group)
                nothing = pa.nulls(groups.num_rows, pa.string())
                zeros = pa.array(np.zeros(groups.num_rows, np.int64))
                at = pa.chunked_array([*found["group"].chunks, keyed["group"].combine_chunks()], pa.int64())
                yield from pa.table({
                    "lang": groups["lang"].take(at), "source": groups["source"].take(at),
                    "term": pa.chunked_array([*found["term"].chunks, nothing]),
                    "n": pa.chunked_array([*found["n"].chunks, zeros]),
                    "docs": pa.chunked_array([*found["docs"].chunks, zeros])}).combine_chunks().to_batches()

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
               for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))]
    partial = df.select(*columns).mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def billionths(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    """``floor(10**9 * part / whole)`` without overflow, for parts of a whole below 9 * 10**15."""
    out = np.zeros_like(part)
    for _ in range(3):
        digits, part = np.divmod(part * 1000, whole)
        out = out * 1000 + digits
    return out


def compare_sources(counts: np.ndarray, totals: np.ndarray, kept: int, smoothing: int,
                    ranks: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
    """Divergences within a shard of ``counts`` (a row per term in order, a column per source).

    Returns the summed differences of all pairs of sources, and for each source
    its most typical terms: their rows and by how much they exceed the language.
    """
    share = 1 + billionths(counts + smoothing, np.maximum(totals + smoothing * kept, 1))
    pairs = np.stack([np.abs(share - share[:, i:i + 1]).sum(axis=0) for i in range(len(totals))])
    overall = 1 + billionths(counts.sum(axis=1) + smoothing, max(int(totals.sum()) + smoothing * kept, 1))
    typical = []
    for i in range(len(totals)):
        rows = np.flatnonzero((counts[:, i] > 0) & (share[:, i] > overall))
        excess = share[rows, i] - overall[rows]
        best = np.argsort(-excess, kind="stable")[:ranks]
        typical.append((i, rows[best], excess[best]))
    return pairs, typical


def source_divergence(df: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 30, smoothing: int = 5, ranks: int = 50,
                      shard_cells: int = SHARD_CELLS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every pair of language and source in ``df``.

    Words are runs of letters, with every character beyond ASCII counted as one;
    only A-Z are lower-cased.  A language keeps the terms that at least
    ``least_docs`` of its documents hold.  A term's share is its count plus
    ``smoothing`` in billionths of all kept terms, plus one.

    Part ``pair``: ``item`` is each other source of the language and ``value``
    the sum over all kept terms of the difference between the two shares, 0
    without kept terms.  Part ``term``: ``item`` is a term of the source whose
    share exceeds that of the language by ``value``, the ``ranks`` highest.
    Ties are ranked by ``item`` in the order of its bytes.  NULL texts,
    languages and sources count as empty strings.  Repeated rows count one by
    one, other columns of ``df`` are not read, and an empty table gives no rows.
    """
    counts = saved(term_counts(df, text_col, lang_col, source_col), "source-divergence")
    known = saved(counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= least_docs).select("lang", "term"), "source-divergence")
    kept = saved(counts.join(known, ["lang", "term"], "left_semi").select("lang", "source", "term", "n"),
                 "source-divergence")
    sizes = (counts.where("term is null").select("lang", "source")
             .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
             .fillna(0, "total"))
    langs = (sizes.groupBy("lang").agg(F.count("*").alias("sources"))
             .join(known.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").fillna(0, "kept"))
    # No shard of any language has more than about shard_cells cells.
    shards = (langs.agg(F.max(F.col("kept") * F.col("sources"))).first()[0] or 0) // shard_cells + 1
    sides = sizes.join(langs, "lang").select(
        "lang", "source", "total", "kept", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    cells = kept.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int"))

    def compare(cell: pa.Table, side: pa.Table) -> pa.Table:
        side = side.sort_by("source")
        sources = side["source"].combine_chunks()
        terms = cell["term"].combine_chunks().dictionary_encode()
        order = pc.array_sort_indices(terms.dictionary)
        place = np.empty(len(order), np.int64)
        place[order.to_numpy()] = np.arange(len(order))
        counts = np.zeros((len(order), len(sources)), np.int64)
        counts[place[terms.indices.to_numpy()], pc.index_in(cell["source"], sources).to_numpy()] = cell["n"].to_numpy()
        pairs, typical = compare_sources(counts, side["total"].to_numpy(), side["kept"][0].as_py(), smoothing, ranks)
        one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
        names = terms.dictionary.take(order)
        parts = [("pair", one, sources.take(pa.array(other)), pairs[one, other])]
        parts += [("term", np.full(len(rows), i), names.take(pa.array(rows)), excess) for i, rows, excess in typical]
        lang = side["lang"][0].as_py()
        return pa.concat_tables([pa.table({
            "lang": pa.repeat(lang, len(value)), "source": sources.take(pa.array(of)), "part": pa.repeat(part, len(value)),
            "item": item, "value": pa.array(value, pa.int64())}) for part, of, item, value in parts])

    found = (cells.groupBy("lang", "shard").cogroup(sides.groupBy("lang", "shard"))
             .applyInArrow(compare, "lang string, source string, part string, item string, value bigint"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= ranks)))
