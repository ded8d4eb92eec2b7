"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one vector per group.

Cells come from k-means on a bounded sample; every vector is then assigned.  A
vector near the border of its cell also visits the neighbouring cells, so
links across borders are found.  Cells are divided into blocks, and each pair
of blocks of a cell is one unit of work of bounded size, however many copies a
cell holds.  Products are reduced in place to counts of links and to the few
edges that join a block's groups; pairs are not written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, local_components
from ledgerline.llm.storage import saved
from ledgerline.llm.vectors import is_usable, matrix, sampled_rows

SAMPLE_ROWS = 16_384
BLOCK_ROWS = 2048
PRODUCT_ROWS = 256


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """``k`` unit centres of unit vectors; empty cells restart at the worst-placed vectors."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        near = vectors @ centres.T
        cell = near.argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        length = np.linalg.norm(sums, axis=1)
        empty = np.flatnonzero(length < 1e-9)
        sums[empty] = vectors[np.argsort(near.max(axis=1), kind="stable")[:len(empty)]]
        length[empty] = 1
        centres = sums / length[:, None]
    return centres


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _block_links(left: pd.DataFrame, right: pd.DataFrame, cell: int, same: bool, width: int,
                 threshold: float) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Link counts and joining edges of two blocks of one cell.

    Of a pair that meets in two cells, the home cell with the smaller number
    counts it, so each link counts once for either vector.
    """
    a, b = _unit(matrix(left["vector"], width)), _unit(matrix(right["vector"], width))
    home_a, home_b = left["home"].to_numpy(), right["home"].to_numpy()
    visits_a, visits_b = ([set(c) for c in side["cells"]] for side in (left, right))
    n_a, n_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    weight_a, weight_b = left["copies"].to_numpy(), right["copies"].to_numpy()
    label = np.arange(len(a) + len(b))
    for start in range(0, len(a), PRODUCT_ROWS):
        part = slice(start, start + PRODUCT_ROWS)
        linked = a[part] @ b.T >= threshold
        linked &= (home_a[part, None] == cell) | (home_b == cell)
        if same:
            linked &= np.arange(start, start + len(linked))[:, None] < np.arange(len(b))
        i, j = np.nonzero(linked & (home_a[part, None] != home_b))
        for x, y in zip((i + start).tolist(), j.tolist()):
            other = home_b[y] if home_a[x] == cell else home_a[x]
            visitor = visits_a[x] if home_a[x] == cell else visits_b[y]
            if other < cell and other in visitor:
                linked[x - start, y] = False
        n_a[part] += linked @ weight_b
        n_b += weight_a[part] @ linked
        # Of a row's links, only those between groups not yet joined are kept as edges.
        names_a, names_b = label[start:start + len(linked)], label[len(a):]
        least = np.where(linked, names_b, len(label)).min(axis=1, initial=len(label))
        rows, columns = np.nonzero(linked & (names_b != least[:, None]))
        some = least < len(label)
        pairs = np.concatenate([np.column_stack([names_a[some], least[some]]),
                                np.unique(np.column_stack([names_b[columns], least[rows]]), axis=0)])
        root = local_components(len(label), pairs[:, 0], pairs[:, 1])
        label = root[label]
    ids = np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()])
    counts = pd.DataFrame({"id": ids, "n": np.concatenate([n_a, n_b])})
    edges = pd.DataFrame({"a": ids, "b": ids[label]})
    return counts[counts["n"] > 0], edges[edges["a"] != edges["b"]]


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9, border: float = 0.12, cells: int | None = None,
                           sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row (id, n_links, component_id, kept) per row of ``df``.

    Two vectors are linked when the cosine of the whole vectors, in double
    precision, is at least ``threshold`` and they share a cell.  A vector
    visits every cell whose centre is less than ``border`` further away, in
    cosine, than its own; a larger border finds more of the links at the
    threshold and costs more products.  By default there are about as many
    cells as the square root of the number of vectors, fitted on at most
    ``2 * sample_rows`` of them.

    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    it.  NULL, empty and zero vectors and those with NULL or non-finite numbers
    link with nothing and are kept.  Equal vectors are compared once; rows that
    repeat an id count as separate vectors of one name.  Rows with a NULL id
    link with nothing.  All usable vectors must have one length.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = rows.where(F.col("id").isNotNull() & is_usable("vector") & F.exists("vector", lambda x: x != 0))
    hashed = usable.select("id", F.transform("vector", lambda x: x.cast("double") + 0.0).alias("vector"))
    distinct = saved(hashed.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    total, shortest, width = distinct.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not total:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    if shortest != width:
        raise ValueError(f"vectors of {shortest} and {width} numbers cannot be compared")
    sample = _unit(matrix(sampled_rows(distinct.select("id", "vector"), "id", sample_rows, total)
                          .toPandas().sort_values("id")["vector"], width))
    k = min(cells or math.ceil(math.sqrt(total)), max(1, len(sample) // 4))
    centres = spherical_kmeans(sample, k)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.iloc[start:start + 1024].reset_index(drop=True)
                near = _unit(matrix(part["vector"], width)) @ centres.T
                visited = near > near.max(axis=1, keepdims=True) - border
                yield part.assign(home=near.argmax(axis=1).astype(np.int32),
                                  cells=[np.flatnonzero(v).astype(np.int32) for v in visited])

    placed = saved(distinct.mapInPandas(
        assign, "vector array<double>, id bigint, copies bigint, home int, cells array<int>"), "vector-cells")
    members = placed.withColumn("cell", F.explode("cells"))
    blocks = (members.groupBy("cell").count()
              .select("cell", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    units = (members.join(blocks, "cell").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(key: tuple, unit: pd.DataFrame) -> pd.DataFrame:
        cell, low, high = key
        left, right = unit[unit["own"] == low], unit[unit["own"] == high]
        counts, edges = _block_links(left, right, cell, low == high, width, threshold)
        return pd.concat([counts.assign(other=None), edges.rename(columns={"a": "id", "b": "other"}).assign(n=0)])

    found = saved(units.groupBy("cell", "low", "high").applyInPandas(
        compare, "id bigint, n bigint, other bigint"), "vector-links")
    links = found.groupBy("id").agg(F.sum("n").alias("others"))
    group = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = (distinct.join(links, "id", "left").join(group.withColumnRenamed("node", "id"), "id", "left")
               .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    named = (hashed.join(classes, "vector").select("id", "n_links", "component_id"))
    rest = (rows.where(~(F.col("id").isNotNull() & is_usable("vector") & F.exists("vector", lambda x: x != 0)))
            .select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id")))
    return named.unionByName(rest).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
