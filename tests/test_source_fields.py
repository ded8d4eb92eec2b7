"""Fields of landed records and their changes, against a plain version."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.plans import ingest_jobs
from ledgerline.sources import fields, pages as pg
from ledgerline.sources.specs import SPECS


def kind(value):
    names = {bool: "boolean", str: "string", dict: "object", list: "array", type(None): None}
    return names.get(type(value), "number")


def paths(record, outer=""):
    for key, value in record.items():
        yield outer + key, kind(value)
        if isinstance(value, dict):
            yield from paths(value, f"{outer}{key}.")


def plain_changes(records):
    """Rows by source, date and field from (source, date, JSON text)."""
    days = defaultdict(lambda: defaultdict(list))
    for source, date, text in records:
        day = days[source, date]
        for field, found in paths(json.loads(text)):
            day[field].append(found)
    out, last = {}, {}
    for source, date in sorted(days):
        now, before = days[source, date], last.get(source)
        for field in set(now) | set(before or ()):
            types = [",".join(sorted({k for k in (day or {}).get(field, []) if k})) or None for day in (now, before)]
            change = (None if before is None else "added" if field not in before else "removed" if field not in now
                      else "retyped" if None not in types and types[0] != types[1] else None)
            found = now.get(field, [])
            out[source, date, field] = (len(found), found.count(None), types[0], change)
        last[source] = now
    return out


def by_field(changes):
    return {tuple(r)[:3]: tuple(r)[3:] for r in changes.collect()}


def test_fields_of_the_landed_pages(spark, small_dir, tmp_path):
    pages = spark.read.parquet(f"{small_dir}/landed_pages.parquet")
    records = [(source, r.run_date, r.record) for source in SPECS
               for r in pg.scan_records(pages, source, counted_only=True).collect()]
    got = by_field(ingest_jobs.source_schema_changes(spark, small_dir, str(tmp_path)))
    assert got == plain_changes(records) and any("." in field for _, _, field in got)


def test_fields_that_come_go_and_change_type(spark):
    days = [[{"a": 1, "b": {"c": {"d": None}}, "e": [{"x": 1}]}, {"a": 2.5}], [],
            [{"a": "1", "b": {"c": {"d": True}}, "A": 1e300}, {}], [{"a": None, "b": "text", "ü.y": {}}], [{}]]
    rows = [(i, "shopify", f"2024-01-0{i + 1}", f"x{i}", None, 200, json.dumps({"orders": day}))
            for i, day in enumerate(days)]
    pages = spark.createDataFrame(rows, "page_id bigint, source_name string, run_date string, extract_id string, "
                                        "request_cursor string, http_status int, body string").withColumns(
        {"run_date": F.to_date("run_date"), "fetched_at": F.lit("2024-01-09").cast("timestamp")})
    changes = fields.schema_changes(pages)
    got = {(str(d), f): v for (_, d, f), v in by_field(changes).items()}
    assert got["2024-01-01", "b.c.d"] == (1, 1, None, None)
    assert got["2024-01-03", "a"] == (1, 0, "string", "retyped")
    assert got["2024-01-03", "b.c.d"] == (1, 0, "boolean", None)
    assert got["2024-01-03", "e"] == (0, 0, None, "removed")
    assert got["2024-01-03", "A"] == (1, 0, "number", "added")
    assert got["2024-01-04", "b"] == (1, 0, "string", "retyped")
    assert got["2024-01-05", "a"] == (0, 0, None, "removed")
    alerts = {str(r.run_date): (r.removed, r.retyped) for r in fields.change_alerts(changes).collect()}
    assert alerts["2024-01-03"] == (["e"], ["a"]) and "2024-01-01" not in alerts


def test_no_pages_have_no_fields(spark, small_dir):
    assert fields.schema_changes(spark.read.parquet(f"{small_dir}/landed_pages.parquet").limit(0)).isEmpty()
