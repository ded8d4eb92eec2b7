"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from ledgerline.plans import (customer_jobs, dashboard, ingest_jobs, quality_jobs, revenue_reports,
                              revenue_tables, staging_jobs)
from ledgerline.plans.inputs import Inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_one_per_key_is_limited_before_and_after_the_shuffle(spark, sf_dir):
    plan = plan_text(staging_jobs.stage_payments(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    plan = plan_text(staging_jobs.stage_contacts(spark, sf_dir))
    assert "Partial" in plan and "Final" in plan


def model_tests(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    return quality_jobs.model_test_report(spark, inputs, inputs.revenue_mart())


@pytest.mark.parametrize("job", [staging_jobs.revenue_mart, dashboard.dashboard_kpis,
                                 customer_jobs.scd2_history, model_tests,
                                 ingest_jobs.validate_all, revenue_reports.duplicate_load_audit])
def test_batch_jobs_run_no_python_on_executors(spark, sf_dir, job):
    plan = plan_text(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_text(revenue_reports.late_arrival_profile(spark, sf_dir))
    read_schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "description" not in read_schema and "created_at" in read_schema


def test_dashboard_reads_only_the_window_partitions(spark, sf_dir, tmp_path):
    path = str(tmp_path / "revenue")
    revenue_tables.write_revenue_table(staging_jobs.revenue_mart(spark, sf_dir), path)
    df = dashboard.daily_revenue(spark, sf_dir, as_of="2024-09-30", table=path)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(payment_date" in plan and "2024-08-31" in plan
    assert df.count() == dashboard.daily_revenue(spark, sf_dir).count()


def test_guest_payments_share_the_deduplication_shuffle(spark, sf_dir):
    df = staging_jobs.revenue_mart(spark, sf_dir)
    df.collect()
    assert "ReusedExchange" in plan_text(df)


@pytest.mark.parametrize("job, scans", [(ingest_jobs.page_chain_audit, 1), (ingest_jobs.ingest_isolated, 1),
                                        (ingest_jobs.validate_all, 2)])
def test_landed_pages_are_summarised_in_few_scans(spark, sf_dir, job, scans):
    plan = plan_text(job(spark, sf_dir))
    assert plan.count("FileScan") <= scans and "Join" not in plan
