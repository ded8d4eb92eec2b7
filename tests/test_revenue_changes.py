"""Revenue over time and shop orders against their reference SQL, and the laws they keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import revenue_changes
from ledgerline.plans import change_sql as S, revenue_reports as R, shop_orders
from tests.compare import assert_same, spark_rows

CASES = [(R.revenue_at_payment_time, S.REVENUE_AT_PAYMENT_TIME_SQL), (R.revenue_revisions, S.REVENUE_REVISIONS_SQL),
         (R.mrr_movements, S.MRR_MOVEMENTS_SQL), (R.attribute_unlinked_payments, S.ATTRIBUTE_UNLINKED_PAYMENTS_SQL),
         (shop_orders.shop_orders_daily, S.SHOP_ORDERS_DAILY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_recurring_revenue_adds_up(spark, sf_dir):
    up, down = "opening_mrr + new_mrr + reactivated_mrr + expansion_mrr", "contraction_mrr - churned_mrr"
    months = R.mrr_movements(spark, sf_dir)
    assert months.count() > 0 and months.where(f"{up} - {down} <> closing_mrr").isEmpty()


def test_an_account_that_pauses_and_returns(spark):
    def paid(customer, month, amount):
        return customer, "EUR", dt.date(2024, month, 3), amount

    rows = [paid("a", 1, 10), paid("a", 2, 15), paid("a", 4, 5), paid("b", 2, 7), paid("b", 3, 3), paid("c", 5, -4), (None, "EUR", dt.date(2024, 9, 1), 9)]
    got = revenue_changes.mrr_movements(spark.createDataFrame(
        rows, "customer_id string, currency string, payment_date date, mrr_contribution int")).orderBy("month").collect()
    assert [[int(v) for v in r[2:9]] + [r.churn_rate] for r in got] == [
        [0, 10, 0, 0, 0, 0, 10, None], [10, 7, 0, 5, 0, 0, 22, 0.0], [22, 0, 0, 0, 4, 15, 3, 0.5],
        [3, 0, 5, 0, 0, 3, 5, 1.0], [5, 0, 0, 0, 0, 5, 0, 1.0]]


def test_a_payment_takes_the_version_of_its_instant(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    versions = spark.createDataFrame(
        [("v1", "a", "lead", "email", "de", t[1], t[3]), ("v2", "a", "customer", "email", "fr", t[3], None)],
        "customer_surrogate_key string, customer_id string, lifecycle_stage string, acquisition_channel string, "
        "country string, valid_from timestamp, valid_to timestamp")
    payments = spark.createDataFrame(
        [(str(i), str(i), i, "a", at) for i, at in enumerate(t)] + [("n", "n", 9, None, t[2]), ("u", "u", 9, "a", None), ("x", "x", 9, "x", t[2])],
        "revenue_key string, payment_id string, net_revenue int, customer_id string, created_at timestamp")
    got = {r.revenue_key: r.customer_surrogate_key for r in revenue_changes.attributes_when_paying(payments, versions).collect()}
    assert got == {"0": None, "1": "v1", "2": "v1", "3": "v2", "4": "v2", "n": None, "u": None, "x": None}


def test_orders_loaded_twice_count_once(spark, sf_dir, tmp_path):
    once = spark_rows(shop_orders.shop_orders_daily(spark, sf_dir, str(tmp_path)))
    assert once and once == spark_rows(shop_orders.shop_orders_daily(spark, sf_dir, str(tmp_path)))
    assert spark.read.parquet(f"{tmp_path}/refused").select(F.count_distinct("run_date")).first()[0] > 0


def test_a_receipt_email_finds_a_contact_only_if_it_is_the_sole_holder(spark):
    contacts = spark.createDataFrame(
        [("1", "ann@x.example", "email"), ("2", "two@x.example", "social"), ("3", "two@x.example", "direct"), ("4", "", "email"), ("5", None, None)],
        "customer_id string, email string, acquisition_channel string")
    rows = [("own", "5", "ann@x.example"), ("guest", None, " ANN@x.example\t"), ("lost", "99", "Ann@X.example"),
            ("shared", None, "two@x.example"), ("empty", None, " "), ("none", "99", None)]
    payments = spark.createDataFrame([(k, k, 1, c, e) for k, c, e in rows],
                                     "revenue_key string, payment_id string, net_revenue int, customer_id string, receipt_email string")
    got = {r.revenue_key: tuple(r)[3:] for r in revenue_changes.contacts_of_payments(payments, contacts).collect()}
    by_email, nobody = ("1", "email", "receipt_email"), (None, None, None)
    assert got == {"own": ("5", None, "customer_id"), "guest": by_email, "lost": by_email,
                   "shared": nobody, "empty": nobody, "none": nobody}
