"""Revenue table maintenance: full builds, incremental merges, restatements."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import surrogate_key
from ledgerline.operators import marts, quality, staging, tables as tbl
from ledgerline.operators.live_tables import LiveTable
from ledgerline.plans.inputs import Inputs
from ledgerline.plans.params import INCREMENTAL_SPLIT, MERGE_BATCH_FROM, RESTATEMENT_SPLIT
from ledgerline.session import new_run_dir

log = logging.getLogger(__name__)

PARTITION = "payment_date"
CLUSTER = ("currency", "status")
KEY = "revenue_key"


def _date(d):
    return F.lit(d).cast("date")


def mart_from(charges: DataFrame, contacts: DataFrame) -> DataFrame:
    """Revenue rows from raw charges and raw contacts."""
    return marts.revenue_mart(staging.stage_payments(charges), staging.stage_contacts(contacts))


def revenue_table(spark: SparkSession, path: str) -> LiveTable:
    """The maintained revenue table at ``path``, one folder per payment_date."""
    return LiveTable(spark, path, PARTITION, CLUSTER, {KEY: surrogate_key("payment_id")})


def write_revenue_table(mart: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``mart``."""
    revenue_table(mart.sparkSession, path).replace(mart)


def read_revenue_table(spark: SparkSession, path: str) -> DataFrame:
    """The revenue table at ``path`` in its column order."""
    table = revenue_table(spark, path).read()
    if table is None:
        raise FileNotFoundError(f"no revenue table was built at {path}")
    return table.select(*marts.REVENUE_MART_COLUMNS)


@dataclass
class BuildReport:
    """Outcome of a build: status, the folder that names all offending payments, and their number."""
    status: str
    offending_path: str | None
    offending_count: int


def build_revenue_table(spark: SparkSession, charges: DataFrame, contacts: DataFrame,
                        path: str, staged: bool = False) -> BuildReport:
    """Full rebuild: stage, join, derive, write partitioned, then assert MRR >= 0.

    With ``staged`` the given rows are staged payments and contacts already.  A
    failed assertion reports the run failed and writes every offending payment
    to a folder of its own; the written table stays in place.
    """
    write_revenue_table((marts.revenue_mart if staged else mart_from)(charges, contacts), path)
    bad = quality.negative_mrr_rows(read_revenue_table(spark, path))
    if not bad.isEmpty():
        offending = new_run_dir(spark, "negative-mrr")
        bad.write.parquet(offending)
        total = spark.read.parquet(offending).count()
        log.error("revenue table build failed: negative MRR for %d payments, listed in %s", total, offending)
        return BuildReport("failed", offending, total)
    return BuildReport("succeeded", None, 0)


def high_water_mark(table: DataFrame):
    """Greatest load date in the table; None for an empty table."""
    return table.agg(F.max("_partition_date")).first()[0]


def incremental_rows(payments: DataFrame, mark) -> DataFrame:
    """Raw or staged payments loaded after the mark (strictly); a None mark admits all."""
    if mark is None:
        return payments
    return payments.where(F.col("_partition_date") > _date(mark))


def refresh_revenue_table(spark: SparkSession, path: str, charges: DataFrame,
                          contacts: DataFrame) -> list:
    """Incremental run: admit payments loaded after the table's mark and merge
    them by revenue_key, rewriting only the payment_date partitions touched.

    Only payments with a load after the mark are staged again, each from all its
    raw rows, so the work follows the new loads and not the whole history.
    """
    mark = high_water_mark(read_revenue_table(spark, path))
    return _restage(spark, path, charges, incremental_rows(charges, mark), contacts, mark)


def restate_payments(spark: SparkSession, path: str, all_charges: DataFrame, late: DataFrame,
                     contacts: DataFrame) -> list:
    """Restate every payment present in ``late`` raw rows.

    Each affected payment is re-staged from all its raw rows (latest load
    wins) and its revenue row replaced or inserted; a row whose payment_date
    changed leaves its old partition.  Old rows are looked up only under the
    creation days of the affected raw rows, and only touched partitions are
    rewritten.
    """
    return _restage(spark, path, all_charges, late, contacts, None)


def _restage(spark, path, charges, late, contacts, mark) -> list:
    """Stage the payments of ``late`` from all their raw rows and merge those whose latest load is after ``mark``."""
    history = tbl.stored_once(tbl.among(charges, "payment_id", late))
    # A stored row carries the creation day of one of its payment's raw versions.
    days = [r[0] for r in history.select(F.to_date(F.timestamp_seconds("created_at"))).distinct().collect()]
    payers = tbl.possibly_among(contacts, "customer_id", history)
    batch = marts.revenue_mart(incremental_rows(staging.stage_payments(history), mark), staging.stage_contacts(payers))
    return revenue_table(spark, path).merge(batch, KEY, candidates=days)


# --- jobs over a data folder ------------------------------------------------


def materialize(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build staged payments as a table twice (each build overwrites) and
    register staged contacts as a view evaluated at read time."""
    inputs = Inputs(spark, data_dir)
    path = target or new_run_dir(spark, "stage_payments")
    for _ in range(2):
        inputs.staged_payments().write.mode("overwrite").parquet(path)
    inputs.staged_contacts().createOrReplaceTempView("stage_contacts")
    return spark.read.parquet(path)


def write_partitioned(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The revenue table written in payment_date folders, read back."""
    path = target or new_run_dir(spark, "revenue_mart")
    write_revenue_table(Inputs(spark, data_dir).revenue_mart(), path)
    return read_revenue_table(spark, path)


def merge_by_key(spark: SparkSession, data_dir: str, target_until=INCREMENTAL_SPLIT,
                 batch_from=MERGE_BATCH_FROM) -> DataFrame:
    """Upsert a later batch of revenue rows into an earlier table by revenue_key."""
    inputs = Inputs(spark, data_dir)
    path = new_run_dir(spark, "revenue_mart")
    write_revenue_table(mart_from(inputs.charges_until(target_until), inputs.contacts()), path)
    batch = mart_from(inputs.charges().where(F.col("_partition_date") >= _date(batch_from)),
                      inputs.contacts())
    revenue_table(spark, path).merge(batch, KEY)
    return read_revenue_table(spark, path)


def sync_schema(spark: SparkSession, data_dir: str, split=INCREMENTAL_SPLIT) -> DataFrame:
    """Merge a batch into a table written with an older schema; every row ends
    in the batch's columns and types."""
    inputs = Inputs(spark, data_dir)
    path = new_run_dir(spark, "revenue_mart")
    old = (mart_from(inputs.charges_until(split), inputs.contacts())
           .drop("lifecycle_stage")
           .withColumn("legacy_flag", F.lit(True))
           .withColumn("amount", F.col("amount").cast("double")))
    table = revenue_table(spark, path)
    table.replace(old)
    batch = mart_from(inputs.charges().where(F.col("_partition_date") > _date(split)), inputs.contacts())
    table.sync(batch, KEY)
    return read_revenue_table(spark, path)


def incremental_slice(spark: SparkSession, data_dir: str, split=INCREMENTAL_SPLIT) -> DataFrame:
    """Staged payments loaded after the high-water mark of an earlier table."""
    inputs = Inputs(spark, data_dir)
    path = new_run_dir(spark, "revenue_mart")
    write_revenue_table(mart_from(inputs.charges_until(split), inputs.contacts()), path)
    mark = high_water_mark(read_revenue_table(spark, path))
    return incremental_rows(inputs.staged_payments(), mark)


def build_revenue_mart(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Full rebuild of the revenue table, read back after the MRR assertion."""
    inputs = Inputs(spark, data_dir)
    path = target or new_run_dir(spark, "revenue_mart")
    report = build_revenue_table(spark, inputs.charges(), inputs.contacts(), path)
    log.info("revenue table build %s", report.status)
    return read_revenue_table(spark, path)


def refresh_revenue_mart(spark: SparkSession, data_dir: str, split=INCREMENTAL_SPLIT) -> DataFrame:
    """Run 1 builds the table from early loads; run 2 merges what was loaded after its mark."""
    inputs = Inputs(spark, data_dir)
    path = new_run_dir(spark, "revenue_mart")
    build_revenue_table(spark, inputs.charges_until(split), inputs.contacts(), path)
    refresh_revenue_table(spark, path, inputs.charges(), inputs.contacts())
    return read_revenue_table(spark, path)


def late_data_restatement(spark: SparkSession, data_dir: str, split=RESTATEMENT_SPLIT) -> DataFrame:
    """Restate payments that changed after an earlier build."""
    inputs = Inputs(spark, data_dir)
    path = new_run_dir(spark, "revenue_mart")
    write_revenue_table(mart_from(inputs.charges_until(split), inputs.contacts()), path)
    late = inputs.charges().where(F.col("_partition_date") > _date(split))
    restate_payments(spark, path, inputs.charges(), late, inputs.contacts())
    return read_revenue_table(spark, path)
