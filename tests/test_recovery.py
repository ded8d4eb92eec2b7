"""Tables that change under a job: late pages, moved payments, drifted files, failing stages."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import audits, scores
from ledgerline.plans import dashboard, nightly, quality_jobs, revenue_tables
from ledgerline.sources import specs
from ledgerline.streaming.landing import land_pages_stream
from tests.compare import spark_rows


def test_a_run_date_lands_once_and_only_when_complete(spark, small_dir, tmp_path):
    wanted = "run_date in ('2024-10-01', '2024-10-02', '2024-10-03')"
    pages = spark.read.parquet(f"{small_dir}/landed_pages.parquet").where(wanted)
    spark.read.parquet(f"{small_dir}/landing_manifest.parquet").where(wanted).write.parquet(f"{tmp_path}/manifest")

    def land(name, part):
        pages.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/landing")
        return spark_rows(land_pages_stream(spark, f"{tmp_path}/{name}/landing", f"{tmp_path}/manifest",
                                            f"{tmp_path}/{name}/state", f"{tmp_path}/{name}/check"))

    whole = land("at once", "true")
    last = pages.where("run_date = '2024-10-01'").agg(F.max("page_id")).first()[0]
    assert {r[1] for r in whole} > {dt.date(2024, 10, 1)}
    assert land("in parts", "run_date = '2024-10-03'") == []
    assert land("in parts", f"run_date < '2024-10-03' and page_id <> {last}") == []
    assert land("in parts", f"page_id = {last}") == whole
    ledger = spark.read.parquet(f"{tmp_path}/in parts/state/ledger")
    assert ledger.count() == ledger.select("run_date").distinct().count() == 3


def test_schema_contract_sees_the_stored_files(spark, small_dir, tmp_path):
    charges = spark.read.parquet(f"{small_dir}/charge_loads.parquet")
    charges.drop("currency").withColumn("amount", F.col("amount").cast("string")).write.parquet(f"{tmp_path}/charge_loads.parquet")
    shutil.copy(f"{small_dir}/contact_loads.parquet", f"{tmp_path}/contact_loads.parquet")
    failed = {r.column_name: r.actual_type for r in quality_jobs.contract_schema(spark, str(tmp_path)).where("not passed").collect()}
    assert failed["currency"] is None and failed["amount"] == "string"


def test_null_and_scalar_records_are_invalid(spark):
    records = spark.createDataFrame([("null",), ("7",), ("{}",)], "record string")
    assert [r.is_valid for r in specs.normalize_charges(records.withColumn("source_name", F.lit("stripe"))).collect()] == [False] * 3


def test_spark_error_fails_the_stage_and_skips_the_rest(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(nightly, "build_revenue_table", lambda *a, **k: spark.sql("select no_such_column"))
    rows = nightly.nightly_run(spark, small_dir, work_dir=str(tmp_path)).orderBy("position").collect()
    assert [r.status for r in rows][3:] == ["failed", "skipped"]
    assert spark.read.parquet(f"{tmp_path}/notice").first().status == "failed"


def test_days_without_currency_keep_their_revenue(spark):
    days = [(None, dt.date(2024, 1, 1) + dt.timedelta(i), "succeeded", 10 + i) for i in range(3)]
    mart = spark.createDataFrame(days, "currency string, payment_date date, status string, net_revenue int")
    got = scores.revenue_anomalies(mart).orderBy("payment_date").collect()
    assert [int(r.net_revenue) for r in got] == [10, 11, 12]


@pytest.mark.parametrize("stages,converted", [(("customer", "lead", "customer"), 1), (("customer", "lead"), 0)])
def test_a_contact_can_convert_again(spark, stages, converted):
    history = spark.createDataFrame([("a", s, "email", dt.datetime(2024, 1, i + 1)) for i, s in enumerate(stages)],
                                    "customer_id string, lifecycle_stage string, acquisition_channel string, valid_from timestamp")
    now = spark.createDataFrame([("b", "lead", "email", "open")],
                                "customer_id string, lifecycle_stage string, acquisition_channel string, lead_status string")
    payments = spark.createDataFrame([], "customer_id string, status string, created_at timestamp")
    assert scores.conversion_propensity(history, now, payments).first().propensity == converted


def test_a_failing_check_fails_the_build(spark, tmp_path):
    schema = "dataset string, check string, passed boolean"
    for passed, status in ((True, ("succeeded", 0)), (False, ("failed", 1))):
        report = spark.createDataFrame([("a", "unique", True), ("b", "unique", passed)], schema)
        got = quality_jobs.recorded_tests(report, f"{tmp_path}/{passed}")
        assert sorted(map(tuple, got.collect())) == [("a", "unique", True), ("b", "unique", passed)]
        assert tuple(spark.read.parquet(f"{tmp_path}/{passed}/status").first()) == status


def test_revenue_cards_read_the_maintained_table(spark, small_dir, tmp_path):
    revenue_tables.build_revenue_mart(spark, small_dir, f"{tmp_path}/table")
    for card in (dashboard.daily_revenue, dashboard.dashboard_kpis, dashboard.revenue_delta, dashboard.revenue_by_currency_30d):
        stored = card(spark, small_dir, table=f"{tmp_path}/table")
        assert sorted(map(str, stored.collect())) == sorted(map(str, card(spark, small_dir).collect()))


def test_cohorts_count_customers_by_months_since_their_first_payment(spark):
    rows = [("a", "succeeded", dt.date(2024, 1, 31), 10), ("a", "succeeded", dt.date(2024, 3, 1), 5),
            ("a", "succeeded", dt.date(2024, 3, 9), 5), ("b", "succeeded", dt.date(2024, 1, 2), 1),
            ("b", "failed", dt.date(2024, 2, 2), 99), ("c", "failed", dt.date(2024, 1, 1), 7),
            ("c", "succeeded", dt.date(2024, 2, 1), 3), (None, "succeeded", dt.date(2024, 1, 1), 50),
            ("d", "succeeded", None, 50)]
    payments = spark.createDataFrame(rows, "customer_id string, status string, payment_date date, net_revenue int")
    got = sorted((r.cohort_month.month, r.months_since, r.cohort_customers, r.active_customers, r.retention, int(r.net_revenue))
                 for r in audits.revenue_cohorts(payments).collect())
    assert got == [(1, 0, 2, 2, 1.0, 11), (1, 2, 2, 1, 0.5, 10), (2, 0, 1, 1, 1.0, 3)]
