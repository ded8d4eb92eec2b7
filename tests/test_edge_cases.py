"""Hand-built cases: validator and connector cases and the edge cases of each operator.

All records, pages and contacts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import map_channel, parse_iso_utc, surrogate_key
from ledgerline.operators import history, marts, metrics, preload, staging
from ledgerline.plans.contracts import NULL_RATE_LIMIT, REQUIRED_COLUMNS
from ledgerline.plans.revenue_tables import incremental_rows
from ledgerline.sources import pages as pg
from ledgerline.sources import specs
from ledgerline.sources.tables import CHARGE_LOADS_SCHEMA, CONTACT_LOADS_SCHEMA, LANDED_PAGES_SCHEMA
from tests.compare import spark_rows

RUN = dt.date(2024, 10, 3)
FETCHED = dt.datetime(2024, 10, 4, 6, 0)


def page_rows(source, bodies, run_date=RUN, extract="x1", status=200, first_id=1):
    """Landed pages chained by cursor: page i requests the cursor page i-1 handed out."""
    rows, cursor = [], None
    for i, body in enumerate(bodies):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((first_id + i, source, run_date, extract, cursor, FETCHED + dt.timedelta(seconds=i),
                     status, text))
        if isinstance(body, dict):
            recs = body.get("data") or body.get("results") or []
            cursor = recs[-1]["id"] if recs and body.get("has_more") else None
    return rows


def pages_df(spark, rows):
    return spark.createDataFrame(rows, LANDED_PAGES_SCHEMA)


def charge(i, **over):
    rec = {"id": f"made-up-{i}", "customer": "5150042", "amount": 1830, "amount_refunded": 0,
           "currency": "usd", "status": "succeeded", "paid": True, "refunded": False,
           "description": None, "receipt_email": None, "failure_code": None,
           "failure_message": None, "created": 1727913600 + i}
    rec.update(over)
    return {k: v for k, v in rec.items() if v != "ABSENT"}


def validate(spark, rows):
    profiles = preload.batch_profiles(pages_df(spark, rows), {"stripe": REQUIRED_COLUMNS["stripe"]})
    return {r.source_name: r.message for r in preload.failure_messages(profiles, NULL_RATE_LIMIT).collect()}


# --- pre-load validation ------------------------------------------------------


def test_clean_batch_with_repeated_records_passes(spark):
    rows = page_rows("stripe", [{"data": [charge(1)] * 10, "has_more": False}])
    assert validate(spark, rows) == {}


def test_empty_batch_fails_with_no_records(spark):
    rows = page_rows("stripe", [{"data": [], "has_more": False}])
    assert "No records" in validate(spark, rows)["stripe"]


def test_missing_key_in_every_record_names_the_column(spark):
    rows = page_rows("stripe", [{"data": [charge(i, id="ABSENT") for i in range(5)], "has_more": False}])
    msg = validate(spark, rows)["stripe"]
    assert msg.startswith("Column 'payment_id' missing from all 5 records.")


def test_all_null_amount_names_the_column(spark):
    rows = page_rows("stripe", [{"data": [charge(i, amount=None) for i in range(20)], "has_more": False}])
    assert "Column 'amount' has 100.0% null rate (20/20 records). Threshold: 5%." in validate(spark, rows)["stripe"]


@pytest.mark.parametrize("nulls,fails", [(1, False), (2, True)])
def test_null_rate_limit_is_strict(spark, nulls, fails):
    recs = [charge(i, currency=None if i < nulls else "usd") for i in range(20)]
    rows = page_rows("stripe", [{"data": recs, "has_more": False}])
    assert ("stripe" in validate(spark, rows)) is fails


def test_key_present_once_passes_presence_but_fails_null_rate(spark):
    recs = [charge(i, id="ABSENT") if i else charge(i) for i in range(20)]
    profiles = preload.batch_profiles(pages_df(spark, page_rows("stripe", [{"data": recs, "has_more": False}])),
                                      {"stripe": REQUIRED_COLUMNS["stripe"]})
    present = {r.column_name: r.passed for r in preload.required_columns(profiles).collect()}
    rates = {r.column_name: (r.null_rate, r.passed) for r in preload.null_rate(profiles, 0.05).collect()}
    assert present["payment_id"] is True
    assert rates["payment_id"] == (0.95, False)


# --- charge normalisation -------------------------------------------------------


def _normalized(spark, recs):
    rows = page_rows("stripe", [{"data": recs, "has_more": False}])
    scanned = pg.scan_records(pages_df(spark, rows), "stripe")
    return {r.payment_id: r for r in specs.normalize_charges(scanned).collect()}


def test_charge_is_normalised(spark):
    made_up = charge(1, id="ch_blue", customer="77120", amount=4205, created=1722470461)
    r = _normalized(spark, [made_up])["ch_blue"]
    assert (r.amount, r.currency, r.customer_id, r.created_at) == (Decimal("42.05"), "USD", "77120", 1722470461)
    assert r.source_name == "stripe" and r.is_valid


def test_absent_refund_is_zero_but_null_refund_is_flagged(spark):
    out = _normalized(spark, [charge(1, amount_refunded="ABSENT", refunded="ABSENT"),
                              charge(2, amount_refunded=None)])
    assert (out["made-up-1"].amount_refunded, out["made-up-1"].refunded, out["made-up-1"].is_valid) == \
        (Decimal("0.00"), False, True)
    assert (out["made-up-2"].amount_refunded, out["made-up-2"].is_valid) == (None, False)


def test_quarantine_reasons_in_rule_order(spark):
    recs = [charge(1, currency="ABSENT", amount=None), charge(2)]
    rows = page_rows("stripe", [{"data": recs, "has_more": False}])
    scanned = pg.scan_records(pages_df(spark, rows), "stripe")
    reasons = scanned.select(specs.charge_reasons(F.json_object_keys("record"),
                                                  F.from_json("record", specs.CHARGE_RECORD)).alias("r"))
    assert [r.r for r in reasons.collect()] == ["missing_currency,null_amount", None]


# --- pages, chains and health ---------------------------------------------------


def test_has_more_on_an_empty_page_ends_the_chain(spark):
    rows = page_rows("stripe", [{"data": [charge(1)], "has_more": True}, {"data": [], "has_more": True}])
    audit = pg.chain_audit(pages_df(spark, rows)).collect()[0]
    assert (audit.pages, audit.records, audit.missing_pages, audit.complete) == (2, 1, 0, True)


def test_lost_page_makes_the_chain_incomplete(spark):
    rows = page_rows("stripe", [{"data": [charge(1)], "has_more": True}, {"data": [charge(2)], "has_more": False}])
    audit = pg.chain_audit(pages_df(spark, rows[:1])).collect()[0]
    assert (audit.missing_pages, audit.complete) == (1, False)


def test_failing_source_is_isolated(spark):
    good = page_rows("stripe", [{"data": [charge(1)], "has_more": False}])
    bad = page_rows("hubspot", ["<html>500</html>"], extract="h1", status=500, first_id=10)
    health = {r.source_name: (r.healthy, r.records, r.reason)
              for r in pg.source_health(pages_df(spark, good + bad)).collect()}
    assert health == {"stripe": (True, 1, None), "hubspot": (False, 0, "no_response")}


def test_truncated_body_is_not_counted(spark):
    rows = page_rows("stripe", ['{"data": [{"id": "ch_1"'])
    assert pg.scan_records(pages_df(spark, rows), "stripe").count() == 0


def test_day_window_keeps_midnight_and_drops_next_midnight(spark):
    midnight = 1727913600  # 2024-10-03T00:00:00Z
    df = spark.createDataFrame([(RUN, midnight), (RUN, midnight + 86399), (RUN, midnight + 86400), (RUN, None)],
                               "run_date date, created_at long")
    assert sorted(r.created_at for r in pg.day_window(df).collect()) == [midnight, midnight + 86399]


# --- cleaning -------------------------------------------------------------------


@pytest.mark.parametrize("text,ok", [
    ("2024-01-02T03:04:05Z", True), ("2024-01-02T03:04:05.123Z", True), ("2024-01-02T03:04:05.1Z", True),
    ("2024-01-02", False), ("2024-01-02T03:04:05+02:00", False), ("junk", False), ("2024-02-30T00:00:00Z", False)])
def test_strict_iso_parsing(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(parse_iso_utc("s").alias("t")).first().t
    assert (got is not None) is ok


@pytest.mark.parametrize("raw,channel", [("SOCIAL", "social_media"), ("email", "other"), (None, "other"),
                                         (" social", "other"), ("Paid_Search", "paid_search"),
                                         ("REFERRALS", "referral"), ("SOCIAL_MEDIA", "other")])
def test_channel_recode(spark, raw, channel):
    got = spark.createDataFrame([(raw,)], "c string").select(map_channel("c").alias("m")).first().m
    assert got == channel


def test_surrogate_key_separates_null_positions(spark):
    row = spark.createDataFrame([("a",)], "a string").select(
        surrogate_key(F.col("a"), F.lit(None)).alias("k1"), surrogate_key(F.lit(None), F.col("a")).alias("k2")).first()
    assert row.k1 != row.k2


def _charges(spark, rows):
    base = dict(customer_id="c1", amount=Decimal("100.00"), amount_refunded=Decimal("0.00"), currency="usd",
                status="pending", paid=True, refunded=False, description=None, receipt_email=None,
                failure_code=None, failure_message=None, created_at=1727913600, source_name="stripe")
    out = []
    for pid, loaded, over in rows:
        r = dict(base, payment_id=pid, **over)
        r["_partition_date"] = loaded.date()
        r["_loaded_at"] = loaded
        out.append(tuple(r[f.name] for f in CHARGE_LOADS_SCHEMA.fields))
    return spark.createDataFrame(out, CHARGE_LOADS_SCHEMA)


def test_latest_load_wins(spark):
    raw = _charges(spark, [("p1", dt.datetime(2024, 10, 1, 6), {"status": "pending"}),
                           ("p1", dt.datetime(2024, 10, 3, 6), {"status": "Succeeded"})])
    staged = staging.stage_payments(raw.unionByName(raw)).collect()
    assert [(r.payment_id, r.status) for r in staged] == [("p1", "succeeded")]


def _contacts(spark, rows):
    out = []
    for cid, stage, updated, loaded in rows:
        r = dict(customer_id=cid, email=" A@X.COM\t", first_name="\n Ann ", last_name="Lee ", phone=None,
                 company=None, lifecycle_stage=stage, lead_status="NEW", country="US", city=None,
                 acquisition_channel="SOCIAL", owner_id="1", created_at="2024-01-01T00:00:00Z",
                 updated_at=updated, source_name="hubspot", _partition_date=loaded.date(), _loaded_at=loaded)
        out.append(tuple(r[f.name] for f in CONTACT_LOADS_SCHEMA.fields))
    return spark.createDataFrame(out, CONTACT_LOADS_SCHEMA)


def test_newest_update_wins_over_later_load(spark):
    raw = _contacts(spark, [("c1", "lead", "2024-03-01T00:00:00Z", dt.datetime(2024, 7, 1)),
                            ("c1", "subscriber", "2024-02-01T00:00:00Z", dt.datetime(2024, 7, 5)),
                            ("c1", "customer", None, dt.datetime(2024, 7, 9))])
    r = staging.stage_contacts(raw).collect()
    assert len(r) == 1 and r[0].lifecycle_stage == "lead"
    assert (r[0].email, r[0].first_name, r[0].last_name) == ("a@x.com", "Ann", "Lee")


# --- measures, mart and dashboard figures -------------------------------------------


def test_revenue_measures(spark):
    rows = [("a", "succeeded", Decimal("100"), Decimal("30"), False),
            ("b", "succeeded", Decimal("100"), Decimal("100"), True),
            ("c", "failed", Decimal("100"), Decimal("0"), False),
            ("d", "succeeded", Decimal("100"), Decimal("0"), None)]
    df = spark.createDataFrame(rows, "payment_id string, status string, amount decimal(18,2), "
                                     "amount_refunded decimal(18,2), is_refunded boolean") \
        .withColumn("created_at", F.lit(dt.datetime(2024, 9, 1, 23, 59)))
    got = {r.payment_id: (r.net_revenue, r.mrr_contribution, r.payment_date)
           for r in marts.with_revenue_measures(df).collect()}
    day = dt.date(2024, 9, 1)
    assert got == {"a": (Decimal("70.00"), Decimal("100.00"), day), "b": (Decimal("0.00"), Decimal("0.00"), day),
                   "c": (Decimal("100.00"), Decimal("0.00"), day), "d": (Decimal("100.00"), Decimal("0.00"), day)}


def _mart_rows(spark, rows):
    return spark.createDataFrame(rows, "payment_id string, status string, payment_date date, currency string, "
                                       "acquisition_channel string, amount decimal(18,2), "
                                       "net_revenue decimal(19,2), mrr_contribution decimal(18,2)")


def test_unattributed_payment_counts_in_total_but_not_by_channel(spark):
    d = dt.date(2024, 9, 30)
    mart = _mart_rows(spark, [("a", "succeeded", d, "USD", "email", Decimal(10), Decimal(10), Decimal(10)),
                              ("b", "succeeded", d, "USD", None, Decimal(5), Decimal(5), Decimal(5))])
    daily = metrics.daily_revenue(mart, "2024-09-30")
    assert metrics.net_revenue_total(daily).first().net_revenue == Decimal("15.00")
    assert [(r.acquisition_channel, r.net_revenue) for r in metrics.revenue_by_channel(daily).collect()] == \
        [("email", Decimal("10.00"))]


def test_period_split(spark):
    as_of = dt.date(2024, 9, 30)
    rows = [(f"p{n}", "succeeded", as_of - dt.timedelta(days=n), "USD", None, Decimal(1), Decimal(v), Decimal(0))
            for n, v in ((30, 1), (31, 10), (60, 100), (61, 1000))]
    got = metrics.period_delta(_mart_rows(spark, rows), as_of).first()
    assert (got.current_net_revenue, got.prior_net_revenue) == (Decimal("1.00"), Decimal("110.00"))
    assert got.delta_pct == pytest.approx((1 - 110) / 110 * 100)


def test_zero_denominators_give_zero(spark):
    empty = _mart_rows(spark, [])
    assert metrics.period_delta(empty, "2024-09-30").first().delta_pct == 0.0
    summary = spark.createDataFrame([], "lifecycle_stage string, acquisition_channel string, customer_count long")
    conv = metrics.customer_conversion(summary).first()
    assert (conv.total_contacts, conv.paying_contacts, conv.conversion_pct) == (0, 0, 0.0)
    assert metrics.average_daily_mrr(metrics.daily_revenue(empty, "2024-09-30")).first().avg_daily_mrr is None


def test_average_daily_mrr_over_days_present(spark):
    rows = [("a", "succeeded", dt.date(2024, 9, 10), "USD", None, Decimal(10), Decimal(10), Decimal(10)),
            ("b", "succeeded", dt.date(2024, 9, 20), "EUR", None, Decimal(30), Decimal(30), Decimal(30))]
    daily = metrics.daily_revenue(_mart_rows(spark, rows), "2024-09-30")
    assert metrics.average_daily_mrr(daily).first().avg_daily_mrr == 20.0


def test_conversion_and_funnel_add_up_over_channels(spark):
    counts = [("lead", "email", 7), ("lead", "direct", 5), ("customer", "email", 4), ("opportunity", None, 3),
              ("customer", None, 1), ("evangelist", "email", 12)]
    summary = spark.createDataFrame(counts, "lifecycle_stage string, acquisition_channel string, customer_count long")
    conv = metrics.customer_conversion(summary).first()
    assert (conv.total_contacts, conv.paying_contacts, conv.conversion_pct) == (32, 5, 15.625)
    funnel = [(r.position, r.label, r["count"]) for r in metrics.lifecycle_funnel(summary).collect()]
    assert funnel == [(1, "subscriber", 0), (2, "lead", 12), (3, "MQL", 0), (4, "SQL", 0), (5, "opportunity", 3),
                      (6, "customer", 5)]


# --- history and incremental slices -----------------------------------------------


def _aba(spark):
    return _contacts(spark, [("c1", "lead", "2024-07-01T00:00:00Z", dt.datetime(2024, 7, 1, 6)),
                             ("c1", "customer", "2024-07-02T00:00:00Z", dt.datetime(2024, 7, 2, 6)),
                             ("c1", "lead", "2024-07-03T00:00:00Z", dt.datetime(2024, 7, 3, 6))])


def test_a_b_a_gives_three_versions_one_current(spark):
    hist = history.contact_history(_aba(spark), "2024-10-01 06:00:00").orderBy("valid_from").collect()
    assert [(r.lifecycle_stage, r.is_current) for r in hist] == [("lead", False), ("customer", False), ("lead", True)]
    assert hist[0].valid_to == hist[1].valid_from and hist[1].valid_to == hist[2].valid_from


def test_a_b_a_over_daily_runs_gives_two_current_rows(spark):
    dim = history.dimension_over_runs(staging.clean_contacts(_aba(spark)), "2024-07-01", "2024-07-03").collect()
    assert sorted((r.lifecycle_stage, r.is_current, r.valid_to) for r in dim) == \
        [("customer", True, None), ("lead", True, None)]
    lead = [r for r in dim if r.lifecycle_stage == "lead"][0]
    assert lead.built_at == dt.datetime(2024, 7, 4, 6) and lead.valid_from == dt.datetime(2024, 7, 3)


def test_hard_delete_closes_missing_customers(spark):
    hist = history.contact_history(_aba(spark), "2024-10-01 06:00:00")
    snapshot = spark.createDataFrame([("c2",)], "customer_id string")
    closed = history.close_missing(hist, snapshot, "2024-10-01 06:00:00").collect()
    assert not any(r.is_current for r in closed)
    assert max(closed, key=lambda r: r.valid_from).valid_to == dt.datetime(2024, 10, 1, 6)


def test_incremental_slice_is_strict_and_empty_target_admits_all(spark):
    df = spark.createDataFrame([(dt.date(2024, 8, 31),), (dt.date(2024, 9, 1),)], "_partition_date date")
    assert [r[0] for r in incremental_rows(df, dt.date(2024, 8, 31)).collect()] == [dt.date(2024, 9, 1)]
    assert incremental_rows(df, None).count() == 2


def test_scale_settings_grow_with_input():
    from ledgerline.session import scale_settings

    small = scale_settings(1 << 30, 8)
    big = scale_settings(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 819200
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_history_over_many_days_matches_sequential_scan(spark):
    import random

    rng = random.Random(7)
    start = dt.datetime(2024, 7, 1)
    rows = []
    for cid in ("hot", "c2", "c3"):
        n = 400 if cid == "hot" else 25
        for _ in range(n):
            at = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 30))
            rows.append((cid, rng.choice(["lead", "customer", "opportunity"]),
                         at.strftime("%Y-%m-%dT%H:%M:%SZ"), at + dt.timedelta(hours=30)))
    raw = _contacts(spark, rows)
    got = sorted((r.customer_id, r.valid_from, r.valid_to, r.lifecycle_stage)
                 for r in history.contact_history(raw, "2024-10-01 06:00:00").collect())
    expected = []
    for cid in ("hot", "c2", "c3"):
        # Same instant: the later load wins, as staging's tie rule says.
        best = {}
        for c, stage, text, loaded in rows:
            t = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
            if c == cid and (t not in best or (loaded, stage) > best[t]):
                best[t] = (loaded, stage)
        versions, prev = [], object()
        for t in sorted(best):
            if best[t][1] != prev:
                versions.append([t, best[t][1]])
                prev = best[t][1]
        for i, (t, stage) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            expected.append((cid, t, nxt, stage))
    assert got == sorted(expected)


def test_current_contacts_are_the_open_versions(spark, sf_dir):
    from ledgerline.sources.tables import contact_loads

    raw = contact_loads(spark, sf_dir)
    columns = ["customer_id", "lifecycle_stage", "acquisition_channel", "email", "created_at"]
    versions = history.contact_history(raw, "2024-10-01 06:00:00").where("is_current")
    assert spark_rows(history.current_contacts(raw).select(columns)) == spark_rows(versions.select(columns))
