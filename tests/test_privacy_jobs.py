"""Erasure of deleted customers from all stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import privacy_jobs
from ledgerline.plans.change_sql import ERASE_DELETED_CUSTOMERS_SQL
from tests.compare import assert_same, spark_rows


@pytest.mark.parametrize("folder,views", [("small_dir", None), ("odd_dir", "duck_odd")])
def test_only_deleted_customers_lose_their_personal_data(spark, request, tmp_path, folder, views):
    from tests.conftest import duck_views

    data = request.getfixturevalue(folder)
    duck = request.getfixturevalue(views) if views else duck_views(data)
    report = privacy_jobs.erase_deleted_customers(spark, data, root=str(tmp_path), buckets=4)
    assert_same(report, duck, ERASE_DELETED_CUSTOMERS_SQL)

    tables = privacy_jobs.stored_tables(spark, str(tmp_path))
    before = {name: spark_rows(table.read()) for name, table in tables.items()}
    deleted, changed = privacy_jobs.erase_from_all(tables)
    assert set(map(len, changed.values())) == {0}
    assert {name: spark_rows(table.read()) for name, table in tables.items()} == before
    gone = [r[0] for r in deleted.collect()]
    for name, columns in (privacy_jobs.RAW_PERSONAL | privacy_jobs.DERIVED_PERSONAL).items():
        left = tables[name].read().where(F.col("customer_id").isin(gone))
        assert not gone or left.where(F.coalesce(*columns).isNotNull()).isEmpty(), name

    raw, kept = spark.read.parquet(f"{data}/charge_loads.parquet"), tables["charge_loads"].read()
    others = [c for c in raw.columns if c not in privacy_jobs.RAW_PERSONAL["charge_loads"]]
    assert spark_rows(kept.select(others)) == spark_rows(raw.select(others))
