"""Each job equals its reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import dashboard, reference_sql as R, staging_jobs
from tests.compare import assert_same

CASES = [
    (staging_jobs.clean_payments, R.CLEAN_PAYMENTS_SQL),
    (staging_jobs.stage_payments, R.STAGE_PAYMENTS_SQL),
    (staging_jobs.latest_payment, R.LATEST_PAYMENT_SQL),
    (staging_jobs.clean_contacts, R.CLEAN_CONTACTS_SQL),
    (staging_jobs.stage_contacts, R.STAGE_CONTACTS_SQL),
    (staging_jobs.map_channel, R.MAP_CHANNEL_SQL),
    (staging_jobs.surrogate_key, R.SURROGATE_KEY_SQL),
    (staging_jobs.revenue_measures, R.REVENUE_MEASURES_SQL),
    (staging_jobs.revenue_mart, R.REVENUE_MART_SQL),
    (dashboard.daily_revenue, R.DAILY_REVENUE_SQL),
    (dashboard.net_revenue_30d, R.NET_REVENUE_30D_SQL),
    (dashboard.revenue_delta, R.REVENUE_DELTA_SQL),
    (dashboard.avg_daily_mrr, R.AVG_DAILY_MRR_SQL),
    (dashboard.daily_net_revenue, R.DAILY_NET_REVENUE_SQL),
    (dashboard.revenue_by_channel, R.REVENUE_BY_CHANNEL_SQL),
    (dashboard.revenue_by_channel_with_unattributed, R.REVENUE_BY_CHANNEL_WITH_UNATTRIBUTED_SQL),
    (dashboard.revenue_by_currency_30d, R.REVENUE_BY_CURRENCY_30D_SQL),
    (dashboard.customer_summary, R.CUSTOMER_SUMMARY_SQL),
    (dashboard.customer_conversion, R.CUSTOMER_CONVERSION_SQL),
    (dashboard.lifecycle_funnel, R.LIFECYCLE_FUNNEL_SQL),
    (dashboard.lifecycle_funnel_by_channel, R.LIFECYCLE_FUNNEL_BY_CHANNEL_SQL),
    (dashboard.dashboard_kpis, R.DASHBOARD_KPIS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


from ledgerline.plans import audit_sql as A, customer_jobs, quality_jobs, revenue_reports

MORE = [
    (revenue_reports.orphan_payments, A.ORPHAN_PAYMENTS_SQL),
    (revenue_reports.refund_breakdown, A.REFUND_BREAKDOWN_SQL),
    (revenue_reports.top_customers_by_net_revenue, A.TOP_CUSTOMERS_BY_NET_REVENUE_SQL),
    (revenue_reports.customer_revenue_totals, A.CUSTOMER_REVENUE_TOTALS_SQL),
    (revenue_reports.late_arrival_profile, A.LATE_ARRIVAL_PROFILE_SQL),
    (revenue_reports.duplicate_load_audit, A.DUPLICATE_LOAD_AUDIT_SQL),
    (revenue_reports.null_rate_trend, A.NULL_RATE_TREND_SQL),
    (revenue_reports.revenue_cohorts, A.REVENUE_COHORTS_SQL),
    (quality_jobs.assert_mrr_rows, A.ASSERT_MRR_ROWS_SQL),
    (quality_jobs.assert_customer_mrr, A.ASSERT_CUSTOMER_MRR_SQL),
    (quality_jobs.contract_schema, A.CONTRACT_SCHEMA_SQL),
    (quality_jobs.contract_not_null, A.CONTRACT_NOT_NULL_SQL),
    (quality_jobs.contract_unique, A.CONTRACT_UNIQUE_SQL),
    (quality_jobs.contract_accepted_values, A.CONTRACT_ACCEPTED_VALUES_SQL),
    (quality_jobs.contract_expressions, A.CONTRACT_EXPRESSIONS_SQL),
    (quality_jobs.contract_tests, A.CONTRACT_TESTS_SQL),
    (customer_jobs.customer_versions, A.CUSTOMER_VERSIONS_SQL),
    (customer_jobs.scd2_history, A.SCD2_HISTORY_SQL),
    (customer_jobs.scd2_hard_deletes, A.SCD2_HARD_DELETES_SQL),
    (customer_jobs.stage_transitions, A.STAGE_TRANSITIONS_SQL),
    (customer_jobs.days_to_customer, A.DAYS_TO_CUSTOMER_SQL),
    (customer_jobs.snapshot_diff, A.SNAPSHOT_DIFF_SQL),
    (customer_jobs.contact_email_duplicates, A.CONTACT_EMAIL_DUPLICATES_SQL),
    (customer_jobs.build_customer_dimension, A.BUILD_CUSTOMER_DIMENSION_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_report_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_report_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
