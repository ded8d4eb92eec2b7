"""Stored tables after nightly runs against the same figures computed afresh."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import history, marts, staging
from ledgerline.operators.live_tables import LiveTable
from ledgerline.plans import contracts, dashboard, ingest_jobs, nightly_tables, quality_jobs
from ledgerline.plans.publishing import publish_checked
from tests.compare import spark_rows

PAYMENT = "payment_id string, amount {}, amount_refunded decimal(18,2), currency string, status string, " \
          "is_paid boolean, is_refunded boolean, created_at timestamp"


def test_each_night_equals_cards_computed_afresh(spark, small_dir, tmp_path):
    nights = nightly_tables.NIGHTS[:4]
    got = {str(r.run_date): r for r in nightly_tables.nightly_dashboard_refresh(
        spark, small_dir, nights, f"{tmp_path}/run", buckets=4).collect()}
    assert list(sorted(got)) == list(nights) and got[nights[0]].rows_loaded > 0
    for table in ("charge_loads", "contact_loads"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    for night in nights:
        if got[night].rows_loaded:
            for table in ("charge_loads", "contact_loads"):
                landed = spark.read.parquet(f"{tmp_path}/run/raw/{table}").where(F.col("_partition_date") == night)
                stored = spark.read.parquet(f"{tmp_path}/{table}.parquet")
                landed.select(*[F.col(f.name).cast(f.dataType) for f in stored.schema]).write.mode("append").parquet(
                    f"{tmp_path}/{table}.parquet")
        afresh = dashboard.dashboard_kpis(spark, str(tmp_path), as_of=night).first()
        assert tuple(afresh) == pytest.approx(tuple(got[night])[2:]), night


def test_dimension_merged_day_by_day_equals_all_days_at_once(spark, small_dir, tmp_path):
    pages = spark.read.parquet(f"{small_dir}/landed_pages.parquet")
    got = nightly_tables.refresh_customer_dimension(spark, small_dir, root=f"{tmp_path}/run", buckets=4)
    raw = ingest_jobs.RawTables(spark, f"{tmp_path}/run/raw", contacts_base=spark.read.parquet(f"{small_dir}/contact_loads.parquet"))
    at_once = history.dimension_over_runs(staging.clean_contacts(raw.contacts()), "2024-07-01", "2024-10-01")
    want = spark_rows(at_once)
    assert spark_rows(got) == want
    table = LiveTable(spark, f"{tmp_path}/run/dimension", nightly_tables.BUCKET)
    nightly_tables.merge_day_of_contacts(raw, table, pages, "2024-10-01", 4)
    assert spark_rows(table.read().select(*marts.DIMENSION_COLUMNS)) == want


def test_a_build_that_breaks_the_contract_is_refused(spark, tmp_path):
    table = LiveTable(spark, f"{tmp_path}/payments")
    good = spark.createDataFrame([("a", None, None, "EUR", "failed", None, None, None)], PAYMENT.format("decimal(9,2)"))
    wrong = spark.createDataFrame([], PAYMENT.format("string")).drop("status")
    assert publish_checked(table, wrong, contracts.PAYMENT_SCHEMA).failed_columns == ["amount", "status"]
    assert table.read() is None
    assert publish_checked(table, good.withColumn("note", F.lit("x")), contracts.PAYMENT_SCHEMA).published
    assert not publish_checked(table, wrong, contracts.PAYMENT_SCHEMA).published
    assert [r.note for r in table.read().collect()] == ["x"]
    assert spark.read.parquet(f"{table.path}/alerts").count() == 2


def test_schema_contract_follows_raw_columns(spark, small_dir, tmp_path):
    charges = spark.read.parquet(f"{small_dir}/charge_loads.parquet")
    charges.drop("paid").withColumn("created_at", F.lit("yesterday")).write.parquet(f"{tmp_path}/charge_loads.parquet")
    shutil.copy(f"{small_dir}/contact_loads.parquet", f"{tmp_path}/contact_loads.parquet")
    failed = {r.column_name: r.actual_type for r in quality_jobs.contract_schema(spark, str(tmp_path)).where("not passed").collect()}
    assert failed == {"is_paid": None, "created_at": "string"}
