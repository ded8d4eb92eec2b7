"""Streaming steps are safe to replay: running a micro-batch twice changes nothing.

The raw rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import history, marts, staging
from ledgerline.sources.tables import CHARGE_LOADS_SCHEMA, CONTACT_LOADS_SCHEMA
from ledgerline.streaming.contacts import HistoryRefresh
from ledgerline.streaming.revenue import RevenueRefresh, TotalsRefresh
from tests.compare import spark_rows


def charges(spark, rows):
    out = []
    for pid, cust, status, refunded, loaded in rows:
        out.append((pid, cust, Decimal("10.00"), Decimal(refunded), "usd", status, True, refunded != "0",
                    None, None, None, None, 1727913600, "stripe", loaded.date(), loaded))
    return spark.createDataFrame(out, CHARGE_LOADS_SCHEMA)


def contacts(spark, rows):
    out = []
    for cid, stage, updated, loaded in rows:
        out.append((cid, "a@x.com", "A", "B", None, None, stage, "new", "us", None, "SOCIAL", "1",
                    "2024-01-01T00:00:00Z", updated, "hubspot", loaded.date(), loaded))
    return spark.createDataFrame(out, CONTACT_LOADS_SCHEMA)


def test_revenue_refresh_replay_and_late_old_version(spark, tmp_path):
    state = str(tmp_path / "state")
    people = contacts(spark, [("c1", "lead", "2024-07-01T00:00:00Z", dt.datetime(2024, 7, 1, 6))])
    step = RevenueRefresh(spark, state, people, buckets=4)
    first = charges(spark, [("p1", "c1", "pending", "0", dt.datetime(2024, 10, 3, 6)),
                            ("p2", None, "succeeded", "0", dt.datetime(2024, 10, 3, 6))])
    newer = charges(spark, [("p1", "c1", "succeeded", "5", dt.datetime(2024, 10, 5, 6))])
    older = charges(spark, [("p1", "c1", "failed", "0", dt.datetime(2024, 10, 4, 6))])
    step(first, 0)
    step(newer, 1)
    step(newer, 1)
    step(older, 2)
    got = {r.payment_id: (r.status, r.amount_refunded, r.lifecycle_stage) for r in step.table().collect()}
    assert got == {"p1": ("succeeded", Decimal("5.00"), "lead"), "p2": ("succeeded", Decimal("0.00"), None)}
    everything = first.unionByName(newer).unionByName(older)
    batch = marts.revenue_mart(staging.stage_payments(everything), staging.stage_contacts(people))
    assert spark_rows(step.table()) == spark_rows(batch)


def test_history_refresh_replay_equals_batch_history(spark, tmp_path):
    state = str(tmp_path / "state")
    step = HistoryRefresh(spark, state, "2024-10-01 06:00:00", buckets=4)
    b0 = contacts(spark, [("c1", "lead", "2024-07-01T00:00:00Z", dt.datetime(2024, 7, 1, 6)),
                          ("c2", "lead", "2024-07-01T00:00:00Z", dt.datetime(2024, 7, 1, 6))])
    b1 = contacts(spark, [("c1", "customer", "2024-07-02T00:00:00Z", dt.datetime(2024, 7, 2, 6))])
    b2 = contacts(spark, [("c1", "lead", "2024-07-03T00:00:00Z", dt.datetime(2024, 7, 3, 6))])
    for i, b in enumerate((b0, b1, b1, b2, b2)):
        step(b, min(i, 1) if i < 3 else 2)
    expected = history.contact_history(b0.unionByName(b1).unionByName(b2), "2024-10-01 06:00:00")
    assert spark_rows(step.table()) == spark_rows(expected)
    assert step.table().where(F.col("customer_id") == "c1").count() == 3


def test_totals_follow_a_payment_to_another_day(spark, tmp_path):
    def paid(pid, status, refunded, loaded, created=1727913600):
        return charges(spark, [(pid, "c1", status, refunded, dt.datetime(2024, 10, loaded, 6))]).withColumn(
            "created_at", F.lit(created).cast("long"))

    step = TotalsRefresh(spark, str(tmp_path / "state"), buckets=4)
    batches = [paid("p1", "succeeded", "0", 3).union(paid("p2", "failed", "0", 3)), paid("p2", "succeeded", "5", 4),
               paid("p1", "succeeded", "0", 5, created=1727913600 + 86400), paid("p1", "failed", "0", 4)]
    for number, batch in enumerate(batches):
        step(batch, number)
        step(batch, number)
    assert [(r.payment_date.day, r.payment_count, r.gross_revenue, r.net_revenue, r.mrr)
            for r in step.totals.read().orderBy("payment_date").collect()] == [
        (3, 1, Decimal("10.00"), Decimal("5.00"), Decimal("0.00")), (4, 1, Decimal("10.00"), Decimal("10.00"), Decimal("10.00"))]
    step(paid("p1", "failed", "0", 9), len(batches))
    assert [r.payment_date.day for r in step.totals.read().collect()] == [3]


def test_totals_batches_store_only_versions_that_take_over(spark, tmp_path):
    step = TotalsRefresh(spark, str(tmp_path / "state"), buckets=4)
    rows = [(f"p{i}", "c1", "succeeded", "0", dt.datetime(2024, 10, 3, 6)) for i in range(20)]
    step(charges(spark, [*rows, (None, None, "succeeded", "0", dt.datetime(2024, 10, 3, 6))]), 0)
    newer = [("p1", "c1", "succeeded", "4", dt.datetime(2024, 10, 4, 6)), ("p2", "c1", "failed", "0", dt.datetime(2024, 10, 2, 6))]
    step(charges(spark, newer), 1)
    stored = spark.read.parquet(step.versions_path).groupBy("_batch_id").count().orderBy("_batch_id").collect()
    assert [tuple(r) for r in stored] == [(0, 21), (1, 1)]
    # Without amounts a day's sums are NULL, not 0.
    unknown = charges(spark, [("q", "c1", "succeeded", "0", dt.datetime(2024, 10, 5, 6))]).withColumns(
        {"amount": F.lit(None).cast("decimal(18,2)"), "created_at": F.lit(0).cast("long")})
    step(unknown, 2)
    assert [tuple(r)[1:] for r in step.totals.read().orderBy("payment_date").collect()] == [
        ("USD", 1, None, None, None), ("USD", 21, Decimal("210.00"), Decimal("206.00"), Decimal("200.00"))]
