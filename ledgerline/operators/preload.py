"""Pre-load checks of extracted batches: non-empty, required columns, NULL rates.

A batch is the records of one source's counted pages for one run date.  The
three checks of all batches come from one scan: wire-key presence and NULLs of
the normalised columns are counted per page, and counted pages add up to batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.pages import PAGE_KEYS, mark_counted, parse_pages
from ledgerline.sources.specs import SPECS, SourceSpec, has_key

EMPTY_MESSAGE = "No records returned — API may be down or auth expired."


def batch_profiles(pages: DataFrame, required: Mapping[str, tuple[str, ...]],
                   specs: Mapping[str, SourceSpec] = SPECS) -> DataFrame:
    """Per (source_name, run_date) of the pages and required column:
    record_count, present_count and null_count (``column_name`` NULL for a
    batch without records, which has no column rows)."""
    known = {name: specs[name] for name in required if name in specs}
    source = F.col("__source_name")
    # Page keys get names that no normalised column has.
    rows = parse_pages(pages.where(F.col("source_name").isin(list(required))), known).select(
        *[F.col(c).alias(f"__{c}") for c in PAGE_KEYS], F.col("ok").alias("__ok"),
        F.when(F.col("records").isNull(), 0).otherwise(F.size("records")).alias("__records"),
        F.explode_outer("records").alias("__record"))
    page, counts = rows.columns[:-1], {}
    for name, spec in known.items():
        mine = (source == name) & (F.col("__records") > 0)
        flags = {}
        for i, c in enumerate(required[name]):
            flags[f"__{name}_present{i}"] = mine & has_key(F.col("__record"), spec.required[c])
            flags[f"__{name}_null{i}"] = mine & F.col(c).isNull()
        normalized = spec.normalize(rows.withColumn("record", F.when(mine, F.col("__record"))))
        rows = normalized.select(*rows.columns, *[flag.alias(c) for c, flag in flags.items()])
        counts |= {c: F.count_if(c) for c in flags}
    per_page = rows.groupBy(*page).agg(*[n.alias(c) for c, n in counts.items()])
    marked = mark_counted(per_page.withColumnsRenamed({f"__{c}": c for c in (*PAGE_KEYS, "ok")}))
    batches = marked.groupBy("source_name", "run_date").agg(*[
        F.coalesce(F.sum(F.when(F.col("counted"), F.col(c))), F.lit(0)).cast("bigint").alias(c)
        for c in ("__records", *counts)])
    columns = F.coalesce(*[
        F.when((F.col("source_name") == name) & (F.col("__records") > 0), F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                     F.col(f"__{name}_present{i}").alias("present_count"),
                     F.col(f"__{name}_null{i}").alias("null_count"))
            for i, c in enumerate(required[name])]))
        for name in known])
    return batches.select("source_name", "run_date", F.col("__records").alias("record_count"),
                          F.inline_outer(columns))


def non_empty(profiles: DataFrame) -> DataFrame:
    """Records per batch; a batch passes when it has any."""
    return (profiles.groupBy("source_name", "run_date").agg(F.max("record_count").alias("record_count"))
            .withColumn("passed", F.col("record_count") > 0))


def required_columns(profiles: DataFrame) -> DataFrame:
    """Per non-empty batch and required column: records where the wire key exists; passes when any does."""
    return (profiles.where(F.col("record_count") > 0)
            .select("source_name", "run_date", "column_name",
                    F.col("present_count").cast("bigint").alias("present_count"),
                    (F.col("present_count") > 0).alias("passed")))


def null_rate(profiles: DataFrame, limit: float) -> DataFrame:
    """Per batch and present required column: absent-or-NULL share; passes at or below ``limit``."""
    rate = F.col("null_count").cast("double") / F.col("record_count").cast("double")
    return (profiles.where((F.col("record_count") > 0) & (F.col("present_count") > 0))
            .select("source_name", "run_date", "column_name",
                    F.col("null_count").cast("bigint").alias("null_count"),
                    F.col("record_count").alias("total"), rate.alias("null_rate"),
                    (rate <= limit).alias("passed")))


def failure_messages(profiles: DataFrame, limit: float) -> DataFrame:
    """One row per failing batch with its errors joined by '; ' in column order."""
    n, p, k = F.col("record_count"), F.col("present_count"), F.col("null_count")
    rate = k.cast("double") / n.cast("double")
    threshold = f"{limit * 100:g}%"
    msg = (F.when(p == 0, F.format_string("Column '%s' missing from all %d records. Possible API schema change.",
                                          F.col("column_name"), n))
           .when(rate > limit,
                 F.concat(F.lit("Column '"), F.col("column_name"), F.lit("' has "),
                          F.format_number(rate * 100, 1), F.lit("% null rate ("),
                          k.cast("string"), F.lit("/"), n.cast("string"),
                          F.lit(f" records). Threshold: {threshold}."))))
    errors = (profiles.where(n > 0).withColumn("__msg", msg).where(F.col("__msg").isNotNull())
              .groupBy("source_name", "run_date")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "__msg"))),
                                            lambda x: x["__msg"]), "; ").alias("message")))
    empty = (profiles.where(n == 0).select("source_name", "run_date").distinct()
             .withColumn("message", F.lit(EMPTY_MESSAGE)))
    return errors.unionByName(empty)
