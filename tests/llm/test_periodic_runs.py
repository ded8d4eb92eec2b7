"""Runs of repeated words against a search of every period at every place."""

import random

import numpy as np
import pytest

from ledgerline.llm import periodic_runs, queries

SCHEMA = "doc_id bigint, text string, runs string, words int"


def plainly(words, least_words=6, least_periods=4):
    """All runs, by comparing each word with the one a period later."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    x = np.array([numbers[w] for w in words], int)
    found, n = [], len(x)
    for period in range(1, n // least_periods + 1):
        same = np.concatenate([[False], x[:-period] == x[period:], [False]]).astype(np.int8)
        edge = np.diff(same)
        for i, j in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
            run = x[i:j + period]
            if len(run) >= max(least_words, least_periods * period) and not any(
                    np.array_equal(run[d:], run[:-d]) for d in range(1, period)):
                found.append((i, len(run), period))
    return sorted(found)


def made_up_words(pick):
    """Invented words for the test: random stretches between repeated ones, ended anywhere."""
    kinds, words = pick.choice([1, 2, 3, 5, 50]), []
    while len(words) < pick.randrange(1, 120):
        part = [f"w{pick.randrange(kinds)}" for _ in range(pick.randrange(1, 9))]
        words += (part * pick.choice([1, 1, 2, 4, 5, 8]))[:pick.randrange(1, 70)]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_runs_against_every_period(seed):
    pick = random.Random(seed)
    texts = [made_up_words(pick) for _ in range(300)] + [[]]
    for words, runs in zip(texts, periodic_runs.find_runs([[w.encode() for w in t] for t in texts])):
        assert list(map(tuple, runs.tolist())) == plainly(words), words


def test_short_runs_through_the_trees():
    pick = random.Random(9)
    for _ in range(300):
        words = made_up_words(pick)
        symbols = [sorted(set(words)).index(w) for w in words]
        assert list(map(tuple, periodic_runs.runs_of(symbols, 2, 2).tolist())) == plainly(words, 2, 2), words


def test_rows_and_collapsed_texts(spark):
    pick = random.Random(5)
    # Invented texts for the test, with odd rows: NULL, empty, white space alone, very long, repeated.
    rows = [(i, " ".join(made_up_words(pick)), "x", 1) for i in range(200)]
    rows += [(900, None, None, None), (901, "", None, None), (902, " \t\n\v\f\r ", None, None), (None, "a b " * 7, None, None),
             (903, "é " * 50_000 + " ".join(map(str, range(50_000))), None, None), rows[3]]
    got = periodic_runs.repeated_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: (r[1] or "").encode().split() for r in rows}
    for r in got:
        words = texts[r.id]
        runs = [(0, 50_000, 1)] if r.id == 903 else plainly(words)
        assert r.words == len(words) and list(map(tuple, r.runs)) == runs
        again = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in again)
    assert periodic_runs.repeated_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests(spark):
    rows = queries.digests_of_runs(spark.createDataFrame(
        [(1, "a b a b a b a b c c c c c c"), (2, None)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    first, second = rows
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 8, 2, 4000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert second.runs_sha256 == second.collapsed_sha256 and second.runs_sha256.startswith("e3b0c442")
