"""Streaming revenue jobs: the incremental revenue table and running daily totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import marts, staging, tables as tbl
from ledgerline.plans import revenue_tables
from ledgerline.sources.tables import CHARGE_LOADS_SCHEMA
from ledgerline.streaming.files import file_stream, run_until_caught_up


class RevenueRefresh:
    """``foreachBatch`` step keeping a revenue table current from raw charge loads.

    Per micro-batch: the new raw rows are stored under the batch id, bucketed
    by a hash of payment_id (a replay overwrites them); every payment in the
    batch is re-staged from all raw rows seen so far, read from its bucket
    only, derived as revenue rows and merged by revenue_key into only the
    payment_date partitions involved.  An older version arriving late cannot
    replace a newer one, because staging picks the latest load.
    """

    def __init__(self, spark: SparkSession, state_dir: str, contacts: DataFrame, buckets: int = 256):
        self.spark = spark
        self.raw_path = f"{state_dir}/raw_charges"
        self.table_path = f"{state_dir}/revenue_mart"
        self.contacts = contacts
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tbl.write_batch(batch, self.raw_path, batch_id, key="payment_id", buckets=self.buckets)
        bucket = tbl.key_bucket("payment_id", self.buckets)
        touched_buckets = [r[0] for r in batch.select(bucket).distinct().collect()]
        others = tbl.read_batches(self.spark, self.raw_path, CHARGE_LOADS_SCHEMA, buckets=touched_buckets, without=batch_id)
        touched = batch.unionByName(tbl.stored_once(tbl.among(others, "payment_id", batch)))
        # A payment's stored row carries the creation day of one of its raw versions.
        days = [r[0] for r in touched.select(F.to_date(F.timestamp_seconds("created_at"))).distinct().collect()]
        payments = staging.stage_payments(touched)
        payers = tbl.possibly_among(self.contacts, "customer_id", touched)
        rows = marts.revenue_mart(payments, staging.stage_contacts(payers))
        revenue_tables.revenue_table(self.spark, self.table_path).merge(rows, revenue_tables.KEY, candidates=days)

    def table(self) -> DataFrame:
        return revenue_tables.read_revenue_table(self.spark, self.table_path)


def refresh_revenue_stream(spark: SparkSession, landing: str, contacts: DataFrame, state_dir: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           buckets: int = 256) -> DataFrame:
    """Process every raw charge file landed so far and return the revenue table."""
    step = RevenueRefresh(spark, state_dir, contacts, buckets)
    query = (file_stream(spark, landing, CHARGE_LOADS_SCHEMA, max_files_per_trigger)
             .writeStream.foreachBatch(step)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return step.table()


# What of a payment's version its share of the totals follows from.
COUNTED = ("currency", "status", "is_refunded", "amount", "amount_refunded", "created_at")
MEASURES = {"gross_revenue": ("amount", "decimal(28,2)"), "net_revenue": ("net_revenue", "decimal(29,2)"),
            "mrr": ("mrr_contribution", "decimal(28,2)")}


@dataclass(frozen=True)
class TotalChanges:
    """Succeeded revenue per (payment_date, currency), stored as what each micro-batch changed in it."""

    spark: SparkSession
    path: str

    def store(self, versions: DataFrame, batch_id: int) -> None:
        """Store what a batch's new ``versions`` add, less what the versions they ``replaced`` had added."""
        new = F.struct(F.lit(1).alias("sign"), *COUNTED)
        old = F.struct(F.lit(-1).alias("sign"), *[F.col("replaced")[c].alias(c) for c in COUNTED])
        rows = marts.with_revenue_measures(versions.select(F.inline(F.array(new, old)))).where("status = 'succeeded'")
        sums = [F.sum("sign").alias("payment_count")]
        for name, (column, _) in MEASURES.items():
            sums.append(F.sum(F.when(F.col("sign") > 0, F.col(column)).otherwise(-F.col(column))).alias(name))
            sums.append(F.sum(F.when(F.col(column).isNotNull(), F.col("sign"))).alias(f"{name}_values"))
        tbl.write_batch(rows.groupBy("payment_date", "currency").agg(*sums).coalesce(1), self.path, batch_id)

    def read(self) -> DataFrame:
        """The totals after all batches; sums of no values are NULL."""
        changes = self.spark.read.parquet(self.path)
        sums = [F.when(F.sum(f"{name}_values") > 0, F.sum(name)).cast(kind).alias(name)
                for name, (_, kind) in MEASURES.items()]
        return (changes.groupBy("payment_date", "currency").agg(F.sum("payment_count").alias("payment_count"), *sums)
                .where("payment_count > 0"))


class TotalsRefresh:
    """``foreachBatch`` step keeping daily totals current from raw charge loads.

    Per micro-batch, each payment's greatest version is compared with the one
    kept from earlier batches, in one shuffle.  Versions that take over are
    stored under the batch id, bucketed by a hash of payment_id, with what they
    replace; the totals then change by the difference, so a new version takes
    its old one's revenue off, even from another day.  A replay overwrites both.
    """

    def __init__(self, spark: SparkSession, state_dir: str, buckets: int = 256):
        self.spark = spark
        self.versions_path = f"{state_dir}/payment_versions"
        self.totals = TotalChanges(spark, f"{state_dir}/total_changes")
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        order = staging.version_order()
        landed = staging.clean_payments(batch).select("payment_id", F.struct(*order).alias("version"))
        schema = T.StructType([landed.schema["payment_id"], *landed.schema["version"].dataType.fields])
        buckets = [r[0] for r in batch.select(tbl.key_bucket("payment_id", self.buckets)).distinct().collect()]
        earlier = tbl.read_batches(self.spark, self.versions_path, schema, buckets=buckets, without=batch_id)
        kept = tbl.possibly_among(earlier, "payment_id", batch).select("payment_id", F.struct(*order).alias("version"))
        latest = (landed.withColumn("kept", F.lit(None).cast(landed.schema["version"].dataType))
                  .unionByName(kept.withColumn("kept", F.col("version")))
                  .groupBy("payment_id").agg(F.max("version").alias("version"), F.max("kept").alias("kept"))
                  .where(~F.col("version").eqNullSafe(F.col("kept"))))
        replaced = F.when(F.col("kept").isNotNull(), F.struct(*[F.col("kept")[c].alias(c) for c in COUNTED]))
        tbl.write_batch(latest.select("payment_id", "version.*", replaced.alias("replaced")),
                        self.versions_path, batch_id, key="payment_id", buckets=self.buckets)
        stored = self.spark.read.parquet(self.versions_path).where(F.col("_batch_id") == batch_id)
        self.totals.store(stored, batch_id)


def daily_totals_stream(spark: SparkSession, landing: str, state_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, buckets: int = 256) -> DataFrame:
    """Running succeeded revenue per (payment_date, currency) from the raw charge stream.

    Each payment counts once, by its latest version.
    """
    step = TotalsRefresh(spark, state_dir, buckets)
    query = (file_stream(spark, landing, CHARGE_LOADS_SCHEMA, max_files_per_trigger)
             .writeStream.foreachBatch(step)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return step.totals.read()
