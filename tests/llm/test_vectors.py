"""Nearest neighbours and near-duplicate vectors against direct comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import embedding_dedup, topk_search

SCHEMA = "vec_id bigint, embedding array<float>, label string, id int, vector string"


def made_up_vectors(n=700, width=12):
    """Random directions for the test with tight groups, equal vectors and unusable ones."""
    rng = np.random.default_rng(2)
    data = rng.normal(size=(n, width))
    data[100:220] = data[0] + rng.normal(size=(120, width)) * 0.12
    data[220:240] = data[1] * 3
    data[240:300:2] = data[241:301:2] + rng.normal(size=(30, width)) * 0.05
    rows = [(int(i), [float(np.float32(x)) for x in v]) for i, v in zip(rng.permutation(n * 2)[:n], data)]
    odd = [None, [], [0.0] * width, [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] + [0.0] * (width - 1)]
    return rows, [(5000 + 20 * i, v) for i, v in enumerate(odd)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1, "clash") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("shard", [100, 16384])
def test_neighbours_equal_a_full_search(spark, shard):
    rows, odd = made_up_vectors()
    rows = rows + [rows[3], (None, rows[4][1])]
    got = topk_search.top_k_neighbours(frame(spark, rows + odd), F.col("vec_id") % 20 == 0, k=15, shard_rows=shard)
    zero = odd[2]
    named = [(i, np.floor(64 * np.array(v))) for i, v in [*rows, zero] if i is not None]
    expected = []
    for q, x in named:
        if q % 20 == 0:
            scores = sorted((-int(x @ v), i) for i, v in named if i != q)[:15]
            expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(set(expected))


def test_few_candidates_and_empty_table(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.3])]
    got = topk_search.top_k_neighbours(frame(spark, rows), F.lit(True), k=5)
    assert got.groupBy("query_id").count().select("count").distinct().first()[0] == 2
    assert topk_search.top_k_neighbours(frame(spark, []), F.lit(True), k=5).count() == 0


def plain_links(rows, threshold=0.9):
    unit = np.array([v for _, v in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    label = [i for i, _ in rows]
    for _ in rows:
        new = [min([label[i], *(label[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(rows))]
        if new == label:
            break
        label = new
    return {i: (int(n), c) for (i, _), n, c in zip(rows, linked.sum(axis=1), label)}


@pytest.mark.parametrize("block", [16, 2048])
def test_groups_equal_a_full_comparison(spark, block):
    rows, odd = made_up_vectors()
    got = embedding_dedup.near_duplicate_vectors(frame(spark, rows + odd + [(None, rows[0][1])]), border=2.0, cells=6,
                                                 block_rows=block).collect()
    assert len(got) == len(rows) + len(odd) + 1
    expected = plain_links(rows) | {i: (0, i) for i, _ in odd} | {None: (0, None)}
    assert {r.id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.id == r.component_id) for r in got)


def test_default_cells_find_nine_of_ten_links(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    base = [(r.vec_id, r.embedding) for r in df.orderBy("vec_id").collect()]
    rng = np.random.default_rng(4)
    near = [(10_000 + 100 * n + i, (np.array(v) + rng.normal(size=len(v)) * s).tolist())
            for n, s in enumerate((0.02, 0.04, 0.055)) for i, (_, v) in enumerate(base[:100])]
    expected = plain_links(base + near)
    got = embedding_dedup.near_duplicate_vectors(frame(spark, base + near)).collect()
    found, there = sum(r.n_links for r in got), sum(n for n, _ in expected.values())
    assert there > 300 and found >= 0.9 * there
    assert all(r.n_links <= expected[r.id][0] for r in got)


def test_no_usable_vector(spark):
    assert embedding_dedup.near_duplicate_vectors(frame(spark, [])).count() == 0
    assert embedding_dedup.near_duplicate_vectors(frame(spark, [(3, None)])).collect() == [(3, 0, 3, True)]
