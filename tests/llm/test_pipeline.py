"""The stages on odd rows: each keeps the documents' columns, and clean documents stay."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf_dir, tmp_path):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = docs.schema
    # Odd rows made up for the test: no text, no letters, no id, repeated rows.
    odd = spark.createDataFrame([(90_001, None, None, None, None), (90_002, "12 34", "en", "a", 5), (None, "the and of thing", None, None, 1)], base)
    docs = docs.unionByName(odd).unionByName(docs.limit(3))
    counts = [docs.count()]
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf_dir)
        if n < 4:
            assert out.columns == base.names and out.dtypes == docs.dtypes
        out.write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        counts.append(docs.count())
    assert 0.97 * counts[0] < counts[1] < counts[0]
    assert counts[3] <= counts[2] <= counts[1] and counts[3] > 0.7 * counts[0]
    assert docs.where("n_tokens > 0").count() == counts[5] == counts[4] > counts[3]


def test_empty_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf_dir)
        assert out.count() == 0
