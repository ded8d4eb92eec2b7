"""Landing jobs: parse landed API pages, check them, and append raw tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import preload, tables as tbl
from ledgerline.plans.contracts import NULL_RATE_LIMIT, REQUIRED_COLUMNS
from ledgerline.plans.inputs import Inputs
from ledgerline.plans.params import INGEST_RUN_DATE, INGEST_RUN_TS
from ledgerline.session import new_run_dir
from ledgerline.sources import pages as pg
from ledgerline.sources import fields, specs, tables as src

log = logging.getLogger(__name__)

LANDED_SOURCES = ("stripe", "hubspot")
CONFIGURED_SOURCES = ("stripe", "hubspot", "shopify")
CHECKED = {s: REQUIRED_COLUMNS[s] for s in CONFIGURED_SOURCES}
NORMALIZED_CHARGE_COLUMNS = ("page_id", "record_index", "payment_id", "customer_id", "amount",
                             "amount_refunded", "currency", "status", "paid", "refunded",
                             "description", "receipt_email", "failure_code", "failure_message",
                             "created_at", "source_name", "is_valid")
RAW_CHARGE_COLUMNS = tuple(f.name for f in src.CHARGE_LOADS_SCHEMA.fields)
RAW_CONTACT_COLUMNS = tuple(f.name for f in src.CONTACT_LOADS_SCHEMA.fields)


class ValidationFailed(RuntimeError):
    """The pre-load checks failed; nothing was written."""


def _pages(spark, data_dir) -> DataFrame:
    return Inputs(spark, data_dir).pages()


def scan_charge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per charge object of every ok charge page, as JSON text."""
    return pg.scan_records(_pages(spark, data_dir), "stripe")


def scan_contact_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contact of every ok CRM page with its requested properties."""
    scanned = specs.contact_properties(pg.scan_records(_pages(spark, data_dir), "hubspot"))
    return scanned.select("page_id", "record_index", "customer_id", "properties")


def normalize_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat raw charge records with the loader's acceptance flag."""
    return specs.normalize_charges(pg.scan_records(_pages(spark, data_dir), "stripe")).select(
        *NORMALIZED_CHARGE_COLUMNS)


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat raw contact records of every ok CRM page, values kept as text."""
    scanned = specs.contact_properties(pg.scan_records(_pages(spark, data_dir), "hubspot"))
    return specs.normalize_contacts(scanned.drop("run_date", "extract_id"))


def day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges created within the UTC day of their page's run date."""
    charges = specs.normalize_charges(pg.scan_records(_pages(spark, data_dir), "stripe"))
    return pg.day_window(charges).select("page_id", "record_index", "run_date", "payment_id", "created_at")


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, records and cursor-chain completeness per source and run date."""
    return pg.chain_audit(_pages(spark, data_dir))


def ingest_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of each (source, run date): only healthy pairs are loaded downstream."""
    return pg.source_health(_pages(spark, data_dir))


def scan_custom_source(spark: SparkSession, data_dir: str, source: str = "shopify") -> DataFrame:
    """Any spec'd source read through the generic page job; the shop orders by default."""
    rows = pg.counted_records(_pages(spark, data_dir), source).drop("extract_id")
    keys = ["page_id", "record_index", "run_date"]
    return rows.select(*keys, *[c for c in rows.columns if c not in keys])


def quarantine_bad_charges(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Charge records the loader cannot accept, with reasons, written to their own table."""
    recs = pg.scan_records(_pages(spark, data_dir), "stripe")
    flagged = recs.select("page_id", "record_index",
                          F.get_json_object("record", "$.id").alias("payment_id"),
                          specs.charge_reasons(F.json_object_keys("record"),
                                               F.from_json("record", specs.CHARGE_RECORD)).alias("reasons"))
    bad = flagged.where(F.col("reasons").isNotNull())
    path = target or new_run_dir(spark, "quarantine")
    bad.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _profiles(spark, data_dir) -> DataFrame:
    return preload.batch_profiles(_pages(spark, data_dir), CHECKED)


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-load check: every batch returned records."""
    return preload.non_empty(_profiles(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-load check: no required column is missing from every record of a batch."""
    return preload.required_columns(_profiles(spark, data_dir))


def check_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-load check: required columns at most five percent NULL per batch."""
    return preload.null_rate(_profiles(spark, data_dir), NULL_RATE_LIMIT)


def validate_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """One failure message per failing batch; any row blocks that run's load."""
    return preload.failure_messages(_profiles(spark, data_dir), NULL_RATE_LIMIT)


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types an automatic-detection load infers from newline-delimited JSON.

    Valid charge records of healthy run dates are written as JSON lines with
    every key present, then read back with schema inference.
    """
    pages = _pages(spark, data_dir)
    records = pg.healthy_records(pages, pg.source_health(pages), "stripe")
    raw = records.select(*[F.col(c).cast("double").alias(c) if c in ("amount", "amount_refunded") else c
                           for c in RAW_CHARGE_COLUMNS if c not in ("_partition_date", "_loaded_at")])
    path = new_run_dir(spark, "raw_json")
    raw.write.option("ignoreNullFields", "false").json(path)
    inferred = spark.read.json(path).schema
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in inferred.fields],
                                 "column_name string, data_type string")


# --- loading --------------------------------------------------------------


def charge_batch(pages: DataFrame, run_date) -> DataFrame:
    """Loadable charges of one run date: valid records of counted pages in its UTC day."""
    day = pages.where(F.col("run_date") == F.lit(run_date).cast("date"))
    recs = pg.day_window(pg.counted_records(day, "stripe"))
    return recs.where(F.col("is_valid"))


def contact_batch(pages: DataFrame, run_date) -> DataFrame:
    """Loadable contacts of one run date: every record of its counted CRM pages."""
    day = pages.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return pg.counted_records(day, "hubspot")


def as_raw(batch: DataFrame, columns, run_date, loaded_at) -> DataFrame:
    """Batch rows in a raw table's layout with the load-audit columns set."""
    audit = {"_partition_date": F.lit(run_date).cast("date"),
             "_loaded_at": F.lit(loaded_at).cast("timestamp")}
    return batch.withColumns(audit).select(*columns)


@dataclass
class RawTables:
    """Raw tables: loaded history plus the partitions this job appended."""
    spark: SparkSession
    root: str
    charges_base: DataFrame | None = None
    contacts_base: DataFrame | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def charges(self) -> DataFrame:
        return tbl.raw_table(self.spark, self.charges_base, self.path("charge_loads"),
                             src.CHARGE_LOADS_SCHEMA)

    def contacts(self) -> DataFrame:
        return tbl.raw_table(self.spark, self.contacts_base, self.path("contact_loads"),
                             src.CONTACT_LOADS_SCHEMA)


def append_batch(raw: RawTables, source: str, batch: DataFrame, run_date, loaded_at,
                 replace: bool = False) -> int:
    """Append one source's batch to its raw table with the audit columns; return rows written."""
    table = src.RAW_TABLE_OF_SOURCE[source]
    columns = RAW_CHARGE_COLUMNS if source == "stripe" else RAW_CONTACT_COLUMNS
    return tbl.append_partitioned(as_raw(batch, columns, run_date, loaded_at), raw.path(table),
                                  replace=replace)


def append_raw(spark: SparkSession, data_dir: str, partition_date=INGEST_RUN_DATE,
               loaded_at=INGEST_RUN_TS) -> DataFrame:
    """Append one run date's loadable charges to the raw charge table; read the partition back."""
    inputs = Inputs(spark, data_dir)
    raw = RawTables(spark, new_run_dir(spark, "raw"), charges_base=inputs.charges())
    n = append_batch(raw, "stripe", charge_batch(inputs.pages(), partition_date), partition_date, loaded_at)
    log.info("appended %d charge rows for %s", n, partition_date)
    return raw.charges().where(F.col("_partition_date") == F.lit(partition_date).cast("date"))


def _summary_frame(spark, counts: dict[str, int], sources) -> DataFrame:
    rows = [(s, int(counts.get(s, 0))) for s in sources]
    return spark.createDataFrame(rows, "source_name string, rows_loaded bigint")


def load_all(spark: SparkSession, data_dir: str, run_date=INGEST_RUN_DATE,
             loaded_at=INGEST_RUN_TS) -> DataFrame:
    """Append each source's batch of one run date to its own raw table, one after another."""
    inputs = Inputs(spark, data_dir)
    raw = RawTables(spark, new_run_dir(spark, "raw"), inputs.charges(), inputs.contacts())
    pages = inputs.pages()
    counts = {"stripe": append_batch(raw, "stripe", charge_batch(pages, run_date), run_date, loaded_at),
              "hubspot": append_batch(raw, "hubspot", contact_batch(pages, run_date), run_date, loaded_at)}
    return _summary_frame(spark, counts, LANDED_SOURCES)


def load_summary(spark: SparkSession, data_dir: str, run_date=INGEST_RUN_DATE) -> DataFrame:
    """Rows per configured source (0 when it loaded nothing) plus a total row.

    Counts the run's batches with one aggregation; the total counts rows,
    not sources.
    """
    pages = Inputs(spark, data_dir).pages()
    tagged = (charge_batch(pages, run_date).select(F.lit("stripe").alias("source_name"))
              .unionByName(contact_batch(pages, run_date).select(F.lit("hubspot").alias("source_name"))))
    counts = tagged.groupBy("source_name").agg(F.count(F.lit(1)).alias("n"))
    configured = spark.createDataFrame([(s,) for s in CONFIGURED_SOURCES], "source_name string")
    per_source = configured.join(counts, "source_name", "left").select(
        "source_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_loaded"))
    total = per_source.agg(F.lit(None).cast("string").alias("source_name"),
                           F.sum("rows_loaded").cast("bigint").alias("rows_loaded"))
    return per_source.unionByName(total)


@dataclass
class IngestResult:
    health: DataFrame
    loaded: dict[str, int]

    def summary(self, spark: SparkSession) -> DataFrame:
        rows = [(s, n) for s, n in self.loaded.items() if n > 0]
        rows.append((None, sum(self.loaded.values())))
        return spark.createDataFrame(rows, "source_name string, rows_loaded bigint")


def ingest_run_date(spark: SparkSession, pages: DataFrame, raw: RawTables, run_date, run_ts,
                    sources=LANDED_SOURCES, replace: bool = False) -> IngestResult:
    """Land one run date: keep healthy sources, gate on validation, append, count.

    Unhealthy sources are dropped and their status kept in ``health``.  If a
    kept source fails validation, nothing is written and ``ValidationFailed``
    is raised.  With ``replace`` the run date's raw partitions are overwritten
    rather than appended to, which makes a retried run land its rows once.
    """
    day = pages.where(F.col("run_date") == F.lit(run_date).cast("date"))
    health = pg.source_health(day).where(F.col("source_name").isin(list(sources))).cache()
    healthy = [r["source_name"] for r in health.where("healthy").select("source_name").collect()]
    if healthy:
        failures = preload.failure_messages(
            preload.batch_profiles(day, {s: REQUIRED_COLUMNS[s] for s in healthy}), NULL_RATE_LIMIT
        ).collect()
        if failures:
            raise ValidationFailed("; ".join(f"[{r['source_name']}] {r['message']}" for r in failures))
    loaded = {}
    for source in healthy:
        batch = charge_batch(day, run_date) if source == "stripe" else contact_batch(day, run_date)
        loaded[source] = append_batch(raw, source, batch, run_date, run_ts, replace=replace)
    return IngestResult(health, loaded)


def daily_ingest(spark: SparkSession, data_dir: str, run_date=INGEST_RUN_DATE,
                 run_ts=INGEST_RUN_TS, raw_root: str | None = None) -> DataFrame:
    """Land one run date into the raw tables and report rows loaded per source and in total."""
    inputs = Inputs(spark, data_dir)
    raw = RawTables(spark, raw_root or new_run_dir(spark, "raw"), inputs.charges(), inputs.contacts())
    result = ingest_run_date(spark, inputs.pages(), raw, run_date, run_ts)
    return result.summary(spark)


def source_schema_changes(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The fields each source delivered per run date, and what changed since its date before.

    Removed and retyped fields raise an alert, which is logged and written to
    ``{work_dir}/alerts`` for whatever sends it.
    """
    root = work_dir or new_run_dir(spark, "schema-changes")
    fields.schema_changes(_pages(spark, data_dir)).write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    fields.change_alerts(changes).write.parquet(f"{root}/alerts")
    for alert in spark.read.parquet(f"{root}/alerts").toLocalIterator():
        log.warning("%s records of %s: removed fields %s, retyped fields %s",
                    alert.source_name, alert.run_date, alert.removed, alert.retyped)
    return changes
