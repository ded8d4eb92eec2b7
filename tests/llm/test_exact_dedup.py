"""Exact deduplication against a comparison of every text."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, queries

SCHEMA = "doc_id bigint, text string, kept string, row int, id int"


def made_up_documents():
    """Invented documents for the test: copies with other white space, one large group, and odd rows."""
    rows = [(i, ("alpha beta", "alpha\n beta ", "alphabeta", "gamma\x1f", "gamma", "Gamma", "é è")[i * i % 7], "x", i, 1)
            for i in range(90)]
    rows += [(1000 + i, "the same words " + " " * (i % 3), None, 0, None) for i in range(400)]
    return rows + [(2000, None, None, None, None), (2001, "", None, None, None), (2002, " \t\n\v\f\r", "y", 2, 2),
                   (None, "alpha beta", None, None, None), (None, None, None, None, None),
                   (2003, "z" * 300_000, None, 1, 1), (2004, "z" * 300_000, None, 1, 1), (2003, "z" * 300_000, None, 1, 1),
                   (2005, " ", None, 1, 1)]


def plain_groups(rows):
    groups = {}
    for r in rows:
        text = "".join(c for c in r[1] or "" if c not in " \t\n\v\f\r")
        groups.setdefault(text, []).append((-len(r[1] or ""), r[0] is None, r[0] or 0))
    return {t: (None if min(g)[1] else min(g)[2], len(g)) for t, g in groups.items()}


@pytest.mark.parametrize("content_hash", [exact_dedup.hash_128, lambda text: F.substring(F.md5(text), 1, 1)],
                         ids=["128 bits", "4 bits, so that texts collide"])
def test_against_all_texts(spark, content_hash):
    rows = made_up_documents()
    df = spark.createDataFrame(rows, SCHEMA)
    got = exact_dedup.duplicate_groups(df, carry=["text", "kept"], content_hash=content_hash).collect()
    want = plain_groups(rows)
    assert len(got) == len(rows)
    for r in got:
        text = "".join(c for c in r.row.text or "" if c not in " \t\n\v\f\r")
        assert (r.keep_id, r.group_size) == want[text]
        assert not r.kept or r.id == r.keep_id
    assert sum(r.kept for r in got) == len(want)


def test_kept_rows_have_all_columns(spark):
    df = spark.createDataFrame(made_up_documents(), SCHEMA)
    kept = exact_dedup.distinct_documents(df)
    assert kept.dtypes == df.dtypes and kept.count() == len(plain_groups(made_up_documents()))
    assert exact_dedup.distinct_documents(df.limit(0)).count() == 0
    assert exact_dedup.duplicate_groups(df.limit(0)).count() == 0


def test_digests_of_the_documents_table(spark, sf_dir):
    got = {r.doc_id: r for r in queries.exact_copies(spark, sf_dir).collect()}
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    want = plain_groups(rows)
    assert len(got) == len(rows)
    for doc_id, text in rows:
        bare = "".join(c for c in text or "" if c not in " \t\n\v\f\r")
        row = got[doc_id]
        assert (row.keep_id, row.group_size) == want[bare] and row.kept == (doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(bare.encode()).hexdigest()
