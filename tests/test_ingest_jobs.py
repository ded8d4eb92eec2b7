"""Landing jobs without a SQL statement: round trips and brute-force checks."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerline.operators import staging
from ledgerline.plans import ingest_jobs, ingest_sql, nightly
from ledgerline.sources import tables
from ledgerline.sources.specs import CONTACT_PROPERTIES
from tests.compare import duck_rows, spark_rows


def test_daily_ingest_appends_exactly_the_loadable_batches(spark, sf_dir, duck, tmp_path):
    root = str(tmp_path / "raw")
    summary = {r.source_name: r.rows_loaded for r in ingest_jobs.daily_ingest(spark, sf_dir, raw_root=root).collect()}
    charges = spark.read.schema(tables.CHARGE_LOADS_SCHEMA).parquet(f"{root}/charge_loads").select(
        *tables.CHARGE_LOADS_SCHEMA.fieldNames())
    contacts = spark.read.schema(tables.CONTACT_LOADS_SCHEMA).parquet(f"{root}/contact_loads")
    assert summary == {"stripe": charges.count(), "hubspot": contacts.count(),
                       None: charges.count() + contacts.count()}
    assert spark_rows(charges) == duck_rows(duck, ingest_sql.APPEND_RAW_SQL)
    assert contacts.select("_partition_date").distinct().collect()[0][0].isoformat() == "2024-10-03"


def test_daily_ingest_twice_appends_twice(spark, sf_dir, tmp_path):
    root = str(tmp_path / "raw")
    first = ingest_jobs.daily_ingest(spark, sf_dir, raw_root=root).collect()
    ingest_jobs.daily_ingest(spark, sf_dir, raw_root=root).collect()
    total = [r.rows_loaded for r in first if r.source_name is None][0]
    n = (spark.read.parquet(f"{root}/charge_loads").count() + spark.read.parquet(f"{root}/contact_loads").count())
    assert n == 2 * total


def test_nightly_run_stages(spark, sf_dir, tmp_path):
    out = {r.stage: (r.position, r.status, r.rows) for r in
           nightly.nightly_run(spark, sf_dir, work_dir=str(tmp_path / "run")).collect()}
    health = ingest_jobs.ingest_isolated(spark, sf_dir).where(
        "run_date = DATE'2024-10-03' AND healthy AND source_name IN ('stripe', 'hubspot')")
    extracted = health.agg(F.sum("records")).first()[0]
    loaded = [r.rows_loaded for r in ingest_jobs.load_summary(spark, sf_dir).collect() if r.source_name is None][0]
    assert out["extract"] == (1, "succeeded", extracted)
    assert out["validate"] == (2, "succeeded", 0)
    assert out["load"] == (3, "succeeded", loaded)
    assert out["transform"][:2] == (4, "succeeded") and out["transform"][2] > 0
    assert out["test"][0] == 5 and out["test"][1] == ("failed" if out["test"][2] else "succeeded")
    note = spark.read.parquet(str(tmp_path / "run" / "notice")).first()
    assert note.status == ("failed" if out["test"][2] else "succeeded")
    assert f"total {loaded:,}" in note.message and "stripe" in note.message


def test_nightly_run_stages_each_raw_table_once(spark, small_dir, tmp_path, monkeypatch):
    staged = []
    for name in ("stage_payments", "stage_contacts"):
        def stage(rows, model=getattr(staging, name), name=name):
            staged.extend([name] if rows.inputFiles() else [])
            return model(rows)
        monkeypatch.setattr(staging, name, stage)
    rows = nightly.nightly_run(spark, small_dir, work_dir=str(tmp_path / "run")).collect()
    assert [r.rows is not None for r in rows] == [True] * 5
    assert sorted(staged) == ["stage_contacts", "stage_payments"]


def test_scan_contact_pages_keeps_exactly_the_requested_properties(spark, sf_dir):
    got = {(r.page_id, r.record_index): (r.customer_id, r.properties)
           for r in ingest_jobs.scan_contact_pages(spark, sf_dir).collect()}
    expected = {}
    for page in spark.read.parquet(f"{sf_dir}/landed_pages.parquet").where(
            "source_name = 'hubspot' AND http_status = 200").collect():
        try:
            body = json.loads(page.body)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict):
            continue
        for i, rec in enumerate(body.get("results") or []):
            props = rec.get("properties") or {}
            kept = {k: (None if v is None else v if isinstance(v, str) else json.dumps(v))
                    for k, v in props.items() if k in CONTACT_PROPERTIES}
            expected[(page.page_id, i)] = (None if rec.get("id") is None else str(rec.get("id")), kept)
    assert got == expected


def test_inferred_raw_types(spark, sf_dir):
    types = {r.column_name: r.data_type for r in ingest_jobs.infer_raw_schema(spark, sf_dir).collect()}
    assert types.pop("amount") == types.pop("amount_refunded") == "double"
    assert types.pop("created_at") == "bigint"
    assert types.pop("paid") == types.pop("refunded") == "boolean"
    assert set(types.values()) == {"string"}
    assert set(types) == {"payment_id", "customer_id", "currency", "status", "description", "receipt_email",
                          "failure_code", "failure_message", "source_name"}
