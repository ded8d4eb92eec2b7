"""Language identification: held-out accuracy, and texts without letters."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import language_id, queries


def test_held_out_accuracy(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    got = queries.document_languages(spark, sf_dir).join(labels, "doc_id").toPandas()
    held = got[got["held_out"]]
    assert len(held) > 100
    assert (held["lang_pred"] == held["lang"]).mean() > 0.95
    assert got["accepted"].mean() > 0.98 and got["score"].between(0, 1).all()


def test_texts_without_letters_are_unknown(spark):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 40 + [(None, "en"), ("12 !", "de"), ("xx", None)]
    df = spark.createDataFrame(rows, "text string, language string")
    model = language_id.train(df, lang_col="language")
    assert model.languages == ["de", "en"]
    asked = df.select("text", F.lit(1).alias("score")).union(spark.createDataFrame([("", 1), ("the " * 100_000, 1)]))
    got = language_id.identify(asked, model).collect()
    for r in got:
        unknown = r.text is None or not any(c.isalpha() for c in r.text)
        assert (r.language == "und") == unknown and (not unknown or not r.language_accepted)
    assert got[-1].language == "en"


def test_without_labels_nothing_is_known(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = language_id.train(empty)
    assert language_id.identify(empty, model).count() == 0
    assert model.predict(language_id.subword_counts("some words")) == ("und", 0.0)


def test_runs_stay_within_words_and_long_texts_are_read_whole():
    a, b = language_id.subword_counts("ab cd"), language_id.subword_counts("cd, ab")
    assert np.array_equal(a, b) and a.sum() == 12
    half = "word " * (language_id.PIECE_CHARS // 5 + 10)
    assert language_id.subword_counts(half + "é" * 5).sum() > language_id.subword_counts(half).sum()


def test_columns_of_the_same_names_are_replaced(spark):
    rows = [(i, ("the cat and the dog", "der hund und die katze")[i % 2], ("en", "de")[i % 2], "x", True) for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string, language string, language_accepted boolean")
    found = language_id.identify(df, language_id.train(df))
    assert found.columns == ["doc_id", "text", "lang", "language", "language_score", "language_accepted"]
    assert found.where("language = lang").count() == 80


def test_training_needs_no_table_of_all_texts_by_all_buckets(spark):
    texts, buckets = 400, 1 << 16
    rows = [(f"{('the cat and the dog', 'der hund und die katze')[i % 2]} {'abcdefghij'[i // 10 % 10] * (i % 10 + 1)} {'x' * (i // 100)}",
             ("en", "de")[i % 2]) for i in range(texts)]
    df = spark.createDataFrame(rows, "text string, lang string")
    tracemalloc.start()
    try:
        model = language_id.train(df, buckets=buckets)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.languages == ["de", "en"]
    assert model.predict(language_id.subword_counts("the dog", buckets))[0] == "en"
    assert peak < 4 * texts * buckets
