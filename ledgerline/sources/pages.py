"""Landed API responses: record scans, cursor-chain audit and source health.

A landed page is one HTTP response (``landed_pages``).  Pages are parsed with
an explicit envelope schema per source in a single pass; records keep their
JSON text until a normaliser reads the fields it needs.  Audits and health
come from one small row per page, taken in a single scan; records are counted
where they are read and do not shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.specs import SPECS, SourceSpec

PAGE_KEYS = ("page_id", "source_name", "run_date", "extract_id", "request_cursor", "fetched_at")


def parse_pages(pages: DataFrame, specs: Mapping[str, SourceSpec] = SPECS) -> DataFrame:
    """Add ``ok`` (HTTP 200 with a JSON-object body), ``records`` and ``next_cursor``.

    Each source's envelope is parsed only on its own ok pages, with that
    source's schema.  ``records`` is NULL for pages that are not ok; a missing
    or null array is an empty one.
    """
    ok = (F.col("http_status") == 200) & F.json_object_keys("body").isNotNull()
    out = pages.withColumn("ok", F.coalesce(ok, F.lit(False)))
    env_cols = {}
    for name, spec in specs.items():
        env_cols[name] = f"__env_{name}"
        out = out.withColumn(env_cols[name],
                             F.when(F.col("ok") & (F.col("source_name") == name),
                                    F.from_json("body", spec.envelope_schema())))
    records = F.coalesce(*[
        F.when(F.col(c).isNotNull(),
               F.coalesce(F.col(c)[specs[n].records_field], F.array().cast("array<string>")))
        for n, c in env_cols.items()])
    out = out.withColumn("records", records)
    nxt = F.coalesce(*[specs[n].next_cursor(F.col(c), F.col("records")) for n, c in env_cols.items()])
    return out.withColumn("next_cursor", nxt).drop(*env_cols.values())


def mark_counted(rows: DataFrame) -> DataFrame:
    """Add ``answered`` and ``counted`` to rows that hold the page keys and ``ok``.

    Of the ok pages of one (extract_id, request_cursor), the last fetched counts
    (ties: greatest page_id); the request is answered if there is one.
    """
    w = Window.partitionBy("extract_id", "request_cursor").orderBy(
        F.desc("ok"), F.desc("fetched_at"), F.desc("page_id"))
    return rows.withColumns({"answered": F.first("ok").over(w),
                             "counted": F.col("ok") & (F.row_number().over(w) == 1)})


def counted_pages(parsed: DataFrame) -> DataFrame:
    """The ok pages without those that a later page of the same request supersedes."""
    superseded = (mark_counted(parsed.select(*PAGE_KEYS, "ok"))
                  .where(F.col("ok") & ~F.col("counted")).select("page_id"))
    return parsed.where(F.col("ok")).join(superseded, "page_id", "left_anti")


def scan_records(pages: DataFrame, source: str, counted_only: bool = False) -> DataFrame:
    """One row per record of a source's ok pages: page_id, run_date, extract_id,
    record_index (0-based) and record (its JSON text).  Every ok page counts
    unless ``counted_only``."""
    parsed = parse_pages(pages.where(F.col("source_name") == source), {source: SPECS[source]})
    chosen = counted_pages(parsed) if counted_only else parsed.where(F.col("ok"))
    return chosen.select("page_id", "run_date", "extract_id",
                         F.posexplode("records").alias("record_index", "record"))


def page_rows(pages: DataFrame, specs: Mapping[str, SourceSpec] = SPECS) -> DataFrame:
    """One small row per page: its keys, ok, next_cursor, records and bad_records."""
    parsed = parse_pages(pages, specs)
    bad = [F.when(F.col("ok") & (F.col("source_name") == name), F.size(F.filter("records", spec.rejects)))
           for name, spec in specs.items() if spec.rejects]
    return parsed.select(*PAGE_KEYS, "ok", "next_cursor",
                         F.when(F.col("records").isNull(), 0).otherwise(F.size("records")).alias("records"),
                         F.coalesce(*bad, F.lit(0)).alias("bad_records"))


def extraction_status(pages: DataFrame, specs: Mapping[str, SourceSpec] = SPECS) -> DataFrame:
    """Per extraction: answered, counted pages, records, bad records, missing next pages, completeness.

    An extraction belongs to one source and run date.  It is complete when its
    first page (NULL request cursor) was counted and every next cursor of its
    counted pages was requested by one of them.  Each page gives a row for the
    cursor it was requested by and one for the cursor it names, so requests
    and names meet in one grouping without a join.
    """
    marked = mark_counted(page_rows(pages, specs))
    asked = F.struct(F.col("request_cursor").alias("cursor"), F.lit(True).alias("asked"))
    named = F.struct(F.col("next_cursor").alias("cursor"), F.lit(False).alias("asked"))
    cursors = marked.select(
        "source_name", "run_date", "extract_id", "answered", "counted", "records", "bad_records",
        F.inline(F.when(F.col("counted") & F.col("next_cursor").isNotNull(), F.array(asked, named))
                 .otherwise(F.array(asked))))
    same = Window.partitionBy("extract_id", "cursor")
    page = F.col("asked") & F.col("counted")
    status = (cursors.withColumn("found", F.max(page).over(same))
              .groupBy("source_name", "run_date", "extract_id").agg(
        F.min("answered").alias("answered"),
        F.count_if(page).alias("pages"),
        F.coalesce(F.sum(F.when(page, F.col("records"))), F.lit(0)).alias("records"),
        F.coalesce(F.sum(F.when(page, F.col("bad_records"))), F.lit(0)).alias("bad_records"),
        F.count_if(~F.col("asked") & ~F.col("found")).alias("missing_pages"),
        F.max(page & F.col("cursor").isNull()).alias("has_first")))
    return status.withColumn("complete", F.col("has_first") & (F.col("missing_pages") == 0)).drop("has_first")


def chain_audit(pages: DataFrame, specs: Mapping[str, SourceSpec] = SPECS) -> DataFrame:
    """Pages, records and cursor-chain completeness per (source_name, run_date)."""
    return extraction_status(pages, specs).groupBy("source_name", "run_date").agg(
        F.count(F.lit(1)).alias("extractions"),
        F.sum("pages").alias("pages"),
        F.sum("records").alias("records"),
        F.sum("missing_pages").alias("missing_pages"),
        F.min("complete").alias("complete"))


def source_health(pages: DataFrame, specs: Mapping[str, SourceSpec] = SPECS) -> DataFrame:
    """Whether each (source_name, run_date) extracted cleanly, with the first failed rule.

    Rules in order: every requested (extract_id, request_cursor) has a counted
    page ('no_response'); every extraction is complete ('incomplete_chain');
    no record of a counted page is one that the loader rejects ('bad_record').
    """
    reason = (F.when(~F.min("answered"), "no_response")
              .when(~F.min("complete"), "incomplete_chain")
              .when(F.sum("bad_records") > 0, "bad_record"))
    return (extraction_status(pages, specs).groupBy("source_name", "run_date")
            .agg(reason.alias("reason"), F.sum("records").alias("records"))
            .select("source_name", "run_date", F.col("reason").isNull().alias("healthy"), "records", "reason"))


def counted_records(pages: DataFrame, source: str) -> DataFrame:
    """Normalised records of a source's counted pages, with their page's run_date."""
    spec = SPECS[source]
    return spec.normalize(scan_records(pages, source, counted_only=True))


def healthy_records(pages: DataFrame, health: DataFrame, source: str) -> DataFrame:
    """Normalised counted records of the healthy (source, run_date) pairs only."""
    ok = health.where(F.col("healthy") & (F.col("source_name") == source)).select("run_date")
    return counted_records(pages, source).join(ok, "run_date", "left_semi")


def day_window(charges: DataFrame) -> DataFrame:
    """Charges created within the UTC day of their page's run date.

    ``[midnight, midnight + 86400)`` in epoch seconds; NULL creation times drop.
    """
    lo = F.unix_date(F.col("run_date")).cast("long") * 86400
    created = F.col("created_at")
    return charges.where((created >= lo) & (created < lo + 86400))
