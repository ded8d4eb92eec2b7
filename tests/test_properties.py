"""Laws the models must keep, checked on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import history, marts, staging
from ledgerline.plans import customer_jobs
from ledgerline.sources import tables
from tests.compare import spark_rows


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_loading_twice_equals_loading_once(spark, folder):
    charges = tables.charge_loads(spark, folder)
    contacts = tables.contact_loads(spark, folder)
    assert spark_rows(staging.stage_payments(charges.unionByName(charges))) == \
        spark_rows(staging.stage_payments(charges))
    assert spark_rows(staging.stage_contacts(contacts.unionByName(contacts))) == \
        spark_rows(staging.stage_contacts(contacts))


def test_mart_keeps_one_row_per_staged_payment(spark, folder):
    payments = staging.stage_payments(tables.charge_loads(spark, folder))
    contacts = staging.stage_contacts(tables.contact_loads(spark, folder))
    mart = marts.revenue_mart(payments, contacts)
    assert mart.count() == payments.count()
    assert mart.select("revenue_key").distinct().count() == mart.count()


def test_history_intervals_do_not_overlap_and_one_is_open(spark, folder):
    hist = customer_jobs.scd2_history(spark, folder)
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    checked = hist.select("customer_id", "valid_from", "valid_to", "is_current",
                          F.lead("valid_from").over(w).alias("next_from"))
    assert checked.where(F.col("valid_to").isNotNull() & (F.col("valid_to") != F.col("next_from"))).count() == 0
    assert checked.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0
    open_rows = hist.groupBy("customer_id").agg(F.count_if("is_current").alias("n"))
    assert open_rows.where(F.col("n") != 1).count() == 0


def test_closed_customers_have_no_open_row(spark, folder):
    closed = customer_jobs.scd2_hard_deletes(spark, folder)
    snapshot = (tables.contact_loads(spark, folder).where("_partition_date = DATE'2024-09-30'")
                .select("customer_id").distinct())
    missing = closed.join(snapshot, "customer_id", "left_anti")
    assert missing.where("is_current").count() == 0
    kept = closed.join(snapshot, "customer_id", "left_semi")
    assert kept.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).where("n != 1").count() == 0


def test_current_history_agrees_with_staged_contacts_on_stage(spark, sf_dir):
    contacts = tables.contact_loads(spark, sf_dir)
    current = history.contact_history(contacts, "2024-10-01 06:00:00").where("is_current")
    staged = staging.stage_contacts(contacts).where(F.col("updated_at").isNotNull())
    both = current.alias("h").join(staged.alias("s"), "customer_id")
    disagree = both.where(~F.col("h.lifecycle_stage").eqNullSafe(F.col("s.lifecycle_stage")))
    assert disagree.count() == 0
