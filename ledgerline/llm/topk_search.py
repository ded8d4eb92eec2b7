"""Exact nearest neighbours by inner product with a pivot-distance index.

The vectors are dealt to shards of bounded size.  A shard keys its vectors by
their nearest pivot and their distance to it, so each pivot has a sorted list
of annuli.  A query visits the pieces of these lists in the order of the best
score that the triangle inequality allows in them, and stops when no piece
left can beat the scores it holds.  The best of all shards are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.vectors import is_usable, matrix, sampled_rows

SHARD_ROWS = 16_384
PIVOTS = 32
ANNULUS_ROWS = 256


class PivotIndex:
    """Integer vectors of one shard, in annuli around their nearest pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, rows: int = ANNULUS_ROWS):
        norms = (vectors ** 2).sum(axis=1)
        squares = norms[:, None] - 2 * vectors @ pivots.T + (pivots ** 2).sum(axis=1)
        pivot = squares.argmin(axis=1)
        distance = np.sqrt(squares[np.arange(len(ids)), pivot].clip(0))
        order = np.lexsort((ids, distance, pivot))
        self.ids, self.vectors, self.pivots = ids[order], vectors[order], pivots
        pivot, distance, norms = pivot[order], distance[order], norms[order]
        edges = np.flatnonzero(np.diff(pivot)) + 1
        self.starts = np.concatenate([np.arange(a, b, rows) for a, b in zip([0, *edges], [*edges, len(ids)])])
        self.ends = np.append(self.starts[1:], len(ids))
        self.pivot, self.inner, self.outer = pivot[self.starts], distance[self.starts], distance[self.ends - 1]
        self.norm = np.maximum.reduceat(norms, self.starts)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score each query can have in each annulus.

        Half the sum of both squared lengths, less half the squared distance;
        that is at least the gap between the query's distance to the pivot and
        the annulus.
        """
        norms = (queries ** 2).sum(axis=1)
        away = np.sqrt((norms[:, None] - 2 * queries @ self.pivots.T + (self.pivots ** 2).sum(axis=1)).clip(0))
        away = away[:, self.pivot]
        gap = np.maximum(np.maximum(self.inner - away, away - self.outer), 0)
        return (norms[:, None] + self.norm - gap ** 2) / 2 + 1e-6 * (1 + norms[:, None] + self.norm)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
        """Each query's ``k`` best rows of the shard, ties to the smaller id, its own id left out."""
        bounds = self.bounds(queries)
        order = np.argsort(-bounds, axis=1, kind="stable")
        best = np.full((len(queries), k), -np.inf)
        names = np.full((len(queries), k), np.iinfo(np.int64).max)
        for step in range(len(self.starts)):
            annulus = order[:, step]
            open_ = bounds[np.arange(len(queries)), annulus] >= best[:, -1]
            if not open_.any():
                break
            for piece in np.unique(annulus[open_]).tolist():
                who = np.flatnonzero(open_ & (annulus == piece))
                there = slice(self.starts[piece], self.ends[piece])
                score = queries[who] @ self.vectors[there].T
                ids = np.broadcast_to(self.ids[there], score.shape)
                own = ids == query_ids[who, None]
                score = np.concatenate([best[who], np.where(own, -np.inf, score)], axis=1)
                ids = np.concatenate([names[who], np.where(own, np.iinfo(np.int64).max, ids)], axis=1)
                top = np.lexsort((ids, -score), axis=1)[:, :k]
                best[who], names[who] = np.take_along_axis(score, top, 1), np.take_along_axis(ids, top, 1)
        row, column = np.nonzero(best > -np.inf)
        yield pd.DataFrame({"query_id": query_ids[row], "id": names[row, column],
                            "score": best[row, column].astype(np.int64)})


def _one_of(n: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")


def _each_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_k_neighbours(df: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                     scale: int = 64, pivots: int = PIVOTS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Rows (query_id, rank, id, score): each query's ``k`` best other rows by integer inner product.

    Numbers are turned into ``floor(scale * x)``, with x as double, and scores
    are exact.  ``is_query`` is a condition on ``df`` that picks the queries;
    all rows are candidates, except those with the query's own id.  A query has
    fewer rows if there are fewer candidates.  Ties go to the smaller id; rows
    that repeat an id are candidates one by one, and the smallest of their vectors
    asks.  NULL or empty vectors, those with NULL
    or non-finite numbers, and rows with a NULL id take no part.  Queries and
    candidates meet in units of at most about ``shard_rows`` of each.  The
    pivots are vectors from a bounded sample; they change the speed and never
    the result.
    """
    rows = (df.where(F.col(id_col).isNotNull() & is_usable(vector_col))
            .select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))
    total, asking, shortest, width = rows.agg(F.count("*"), F.count_if("asks"), F.min(F.size("vector")),
                                              F.max(F.size("vector"))).first()
    if total and shortest != width:
        raise ValueError(f"vectors of {shortest} and {width} numbers cannot be compared")
    sample = sampled_rows(rows.select("id", "vector"), "id", 4 * pivots, total).toPandas().sort_values("id")
    centres = np.unique(matrix(sample["vector"], width or 0), axis=0)[:pivots]
    shards, groups = (max(1, math.ceil(n / shard_rows)) for n in (total, asking))
    candidates = rows.select("id", "vector", _one_of(shards).alias("shard"), _each_of(groups).alias("part"))
    queries = (rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
               .select("id", "vector", _one_of(groups).alias("part"), _each_of(shards).alias("shard")))

    def search(there: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "id": [], "score": []}).astype(np.int64)
        if there.empty or asked.empty:
            return empty
        index = PivotIndex(there["id"].to_numpy(), matrix(there["vector"], width), centres)
        ids, vectors = asked["id"].to_numpy(), matrix(asked["vector"], width)
        return pd.concat([empty, *(found for at in range(0, len(ids), 512)
                                   for found in index.search(ids[at:at + 512], vectors[at:at + 512], k))])

    found = (candidates.groupBy("shard", "part").cogroup(queries.groupBy("shard", "part"))
             .applyInPandas(search, "query_id bigint, id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
