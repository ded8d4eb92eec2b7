"""Scores and approximate reports against brute-force computations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import audits, scores
from ledgerline.plans import revenue_reports, score_jobs, staging_jobs


def test_anomaly_scores_match_pandas_rolling(spark, sf_dir):
    got = score_jobs.revenue_anomaly_flags(spark, sf_dir).toPandas()
    mart = staging_jobs.revenue_mart(spark, sf_dir).where("status = 'succeeded'").toPandas()
    mart["net"] = mart["net_revenue"].map(lambda v: float(v) if v is not None else 0.0)
    for cur, grp in got.groupby("currency", dropna=False):
        rows = mart[mart["currency"] == cur] if cur is not None else mart[mart["currency"].isna()]
        daily = rows.groupby("payment_date")["net"].sum()
        idx = pd.date_range(daily.index.min(), daily.index.max()).date
        daily = daily.reindex(idx, fill_value=0.0)
        past = daily.shift(1).rolling(28, min_periods=1)
        exp = past.median()
        sd = (past.quantile(0.75) - past.quantile(0.25)) / 1.349
        g = grp.set_index("payment_date").sort_index()
        assert list(g.index) == list(idx)
        for d in idx[20:]:
            assert g.loc[d, "expected_net_revenue"] == pytest.approx(round(exp[d], 2), abs=0.011)
            if not pd.isna(sd[d]):
                assert g.loc[d, "robust_spread"] == pytest.approx(round(sd[d], 2), abs=0.011)


def test_anomaly_flags_a_spike_and_a_drop(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    vals = [100 + (i % 3) for i in range(40)]
    vals[30], vals[35] = 1000, 0
    rows = [("succeeded", d, "USD", Decimal(v)) for d, v in zip(days, vals)]
    mart = spark.createDataFrame(rows, "status string, payment_date date, currency string, net_revenue decimal(19,2)")
    flags = {r.payment_date: r.direction for r in scores.revenue_anomalies(mart).where("is_anomaly").collect()}
    assert flags == {days[30]: "spike", days[35]: "drop"}


def test_churn_features_by_hand(spark):
    rows = [  # made-up payments for the test
        ("c1", "succeeded", dt.date(2024, 9, 1), Decimal("10"), Decimal("0")),
        ("c1", "succeeded", dt.date(2024, 9, 11), Decimal("10"), Decimal("5")),
        ("c1", "succeeded", dt.date(2024, 9, 21), Decimal("10"), Decimal("0")),
        ("c1", "failed", dt.date(2024, 9, 25), Decimal("10"), Decimal("0")),
        ("c2", "succeeded", dt.date(2024, 7, 1), Decimal("50"), Decimal("0")),
        ("c3", "failed", dt.date(2024, 9, 1), Decimal("50"), Decimal("0")),
    ]
    pay = spark.createDataFrame(rows, "customer_id string, status string, payment_date date, "
                                      "amount decimal(18,2), amount_refunded decimal(18,2)")
    contacts = spark.createDataFrame([("c1", "email", "customer")],
                                     "customer_id string, acquisition_channel string, lifecycle_stage string")
    out = {r.customer_id: r for r in scores.churn_risk(pay, contacts, "2024-09-30").collect()}
    assert set(out) == {"c1", "c2"}
    c1, c2 = out["c1"], out["c2"]
    assert (c1.payments, c1.days_since_last_payment, c1.avg_gap_days) == (3, 9, 10.0)
    assert (c1.recent_payments, c1.prior_payments, c1.recent_failures) == (3, 0, 1)
    assert c1.refund_share == pytest.approx(5 / 30, abs=1e-4)
    expected_c1 = 0.5 * min(9 / 20, 1) + 0.25 * 0 + 0.15 * (1 / 3) + 0.10 * (5 / 30)
    assert c1.churn_score == pytest.approx(expected_c1, abs=1e-4)
    assert c2.churn_score == pytest.approx(0.5 + 0.25, abs=1e-4) and c2.risk_band == "high"


def test_propensity_equals_smoothed_cohort_rates(spark):
    ts = dt.datetime.fromisoformat
    hist = spark.createDataFrame([  # made-up customer versions for the test
        ("a", "lead", "email", ts("2024-01-01 00:00:00")),
        ("a", "customer", "email", ts("2024-02-01 00:00:00")),
        ("b", "lead", "email", ts("2024-01-05 00:00:00")),
        ("c", "lead", "email", ts("2024-01-07 00:00:00")),
        ("c", "opportunity", "email", ts("2024-01-09 00:00:00")),
    ], "customer_id string, lifecycle_stage string, acquisition_channel string, valid_from timestamp")
    current = spark.createDataFrame([("b", "lead", "email", "open"), ("c", "opportunity", "email", "new")],
                                    "customer_id string, lifecycle_stage string, acquisition_channel string, "
                                    "lead_status string")
    pay = spark.createDataFrame([], "customer_id string, status string, created_at timestamp")
    out = {r.customer_id: r for r in scores.conversion_propensity(hist, current, pay, smoothing=2.0).collect()}
    base = 1 / 4
    assert out["b"].cohort_size == 3
    assert out["b"].propensity == pytest.approx(round((1 + 2 * base) / (3 + 2), 4))
    assert out["c"].propensity == pytest.approx(round((0 + 2 * base) / (1 + 2), 4))


def test_propensity_counts_payments_before_the_current_stage_only(spark):
    ts = dt.datetime.fromisoformat
    hist = spark.createDataFrame([  # made-up customer versions for the test
        ("early", "lead", "email", ts("2024-01-10 00:00:00")),
        ("late", "lead", "email", ts("2024-01-10 00:00:00")),
    ], "customer_id string, lifecycle_stage string, acquisition_channel string, valid_from timestamp")
    current = hist.select("customer_id", "lifecycle_stage", "acquisition_channel", F.lit("new").alias("lead_status"))
    pay = spark.createDataFrame([("early", "succeeded", ts("2024-01-02 00:00:00")),
                                 ("late", "succeeded", ts("2024-01-20 00:00:00"))],
                                "customer_id string, status string, created_at timestamp")
    out = {r.customer_id: r for r in scores.conversion_propensity(hist, current, pay).collect()}
    assert (out["early"].has_paid, out["late"].has_paid) == (True, False)
    assert (out["early"].cohort_size, out["late"].cohort_size) == (1, 1)


def test_approx_paying_customers_within_tolerance(spark, sf_dir):
    got = {r.payment_date: r.paying_customers
           for r in revenue_reports.approx_paying_customers_daily(spark, sf_dir).collect()}
    exact = {r.payment_date: r.n for r in staging_jobs.revenue_mart(spark, sf_dir)
             .where("status = 'succeeded' AND customer_id IS NOT NULL")
             .groupBy("payment_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= (1 if n < 20 else 0.05 * n)


def test_quantiles_within_rank_tolerance(spark, sf_dir):
    got = revenue_reports.payment_amount_quantiles(spark, sf_dir).collect()
    staged = staging_jobs.stage_payments(spark, sf_dir).where(
        "status = 'succeeded' AND amount IS NOT NULL").toPandas()
    for r in got:
        grp = staged[staged["currency"] == r.currency] if r.currency is not None else \
            staged[staged["currency"].isna()]
        amounts = sorted(grp["amount"])
        n = len(amounts)
        assert r.payments == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for a in amounts if a < v)
            hi = sum(1 for a in amounts if a <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_top_customers_ranks_by_net_then_id(spark):
    rows = [("x", "succeeded", Decimal("5")), ("y", "succeeded", Decimal("5")),
            ("z", "succeeded", Decimal("9")), ("w", "failed", Decimal("100"))]
    pay = spark.createDataFrame(rows, "customer_id string, status string, net_revenue decimal(19,2)")
    out = [(r["rank"], r.customer_id) for r in audits.top_customers(pay, 2).collect()]
    assert out == [(1, "z"), (2, "x")]
