"""Maintained tables equal their plain definitions, and table writes behave."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import tables as tbl
from ledgerline.plans import revenue_tables, table_sql as TS
from tests.compare import assert_same, spark_rows

CASES = [
    (revenue_tables.materialize, TS.MATERIALIZE_SQL),
    (revenue_tables.write_partitioned, TS.WRITE_PARTITIONED_SQL),
    (revenue_tables.merge_by_key, TS.MERGE_BY_KEY_SQL),
    (revenue_tables.sync_schema, TS.SYNC_SCHEMA_SQL),
    (revenue_tables.incremental_slice, TS.INCREMENTAL_SLICE_SQL),
    (revenue_tables.build_revenue_mart, TS.BUILD_REVENUE_MART_SQL),
    (revenue_tables.refresh_revenue_mart, TS.REFRESH_REVENUE_MART_SQL),
    (revenue_tables.late_data_restatement, TS.LATE_DATA_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_table_job_matches_definition(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_merge_rejects_repeated_batch_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("a", 3), ("a", 4)], "k string, v int")
    with pytest.raises(tbl.DuplicateKeyError):
        tbl.merge_by_key(target, batch, "k")


def test_merge_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    once = tbl.merge_by_key(target, batch, "k")
    twice = tbl.merge_by_key(once, batch, "k")
    assert spark_rows(once) == spark_rows(twice)
    assert sorted(tuple(r) for r in once.collect()) == [("a", 1), ("b", 20), ("c", 30)]


def test_align_to_casts_drops_and_adds(spark):
    old = spark.createDataFrame([(1.5, "x", True)], "amount double, a string, legacy boolean")
    new_schema = spark.createDataFrame([], "amount decimal(18,2), a string, b string").schema
    out = tbl.align_to(old, new_schema)
    assert out.schema == new_schema
    assert out.collect()[0].asDict() == {"amount": __import__("decimal").Decimal("1.50"), "a": "x", "b": None}


def test_a_busy_partition_is_written_by_several_tasks(spark, tmp_path):
    import os

    path = str(tmp_path / "busy")
    df = spark.range(200_000).select(F.lit("2024-09-01").cast("date").alias("d"),
                                     (F.col("id") % 7).alias("v"), F.col("id").cast("string").alias("s"))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "256k")
    try:
        tbl.write_partitioned(df.repartition(8), path, "d", ["v"])
    finally:
        spark.conf.set(key, before)
    files = [f for f in os.listdir(f"{path}/d=2024-09-01") if f.endswith(".parquet")]
    assert len(files) > 1
    assert spark.read.parquet(path).count() == 200_000
