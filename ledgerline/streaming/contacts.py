"""Streaming customer history from raw contact loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import history, marts, staging, tables as tbl
from ledgerline.operators.live_tables import LiveTable
from ledgerline.sources.tables import CONTACT_LOADS_SCHEMA
from ledgerline.streaming.files import file_stream, run_until_caught_up

BUCKETS = 64
BUCKET = "_customer_bucket"


def customer_bucket(col: str = "customer_id", buckets: int = BUCKETS):
    """Stable hash bucket of a customer; the history table and the stored raw rows
    are partitioned by it, so a batch touching a few customers reads and rewrites
    only their buckets."""
    return tbl.key_bucket(col, buckets)


class HistoryRefresh:
    """``foreachBatch`` step keeping the type-2 customer history current.

    The batch's raw rows are stored under the batch id (a replay overwrites
    them); the history of every customer in the batch is recomputed from all
    of that customer's rows seen so far and replaces their old rows.
    """

    def __init__(self, spark: SparkSession, state_dir: str, built_at, buckets: int = BUCKETS):
        self.spark = spark
        self.raw_path = f"{state_dir}/raw_contacts"
        self.stored = LiveTable(spark, f"{state_dir}/customer_history", BUCKET)
        self.built_at = built_at
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tbl.write_batch(batch, self.raw_path, batch_id, key="customer_id", buckets=self.buckets)
        ids = batch.select("customer_id", customer_bucket(buckets=self.buckets).alias("b")).distinct()
        touched_buckets = [r[0] for r in ids.select("b").distinct().collect()]
        raw = tbl.read_batches(self.spark, self.raw_path, CONTACT_LOADS_SCHEMA, buckets=touched_buckets)
        touched = raw.join(ids.select("customer_id"), "customer_id", "left_semi")
        rows = history.scd2_history(staging.clean_contacts(touched), self.built_at)
        self.stored.merge(rows.withColumn(BUCKET, customer_bucket(buckets=self.buckets)), "customer_id",
                          unique=False, candidates=touched_buckets)

    def table(self) -> DataFrame:
        return self.stored.read().select(*marts.DIMENSION_COLUMNS)


def contact_history_stream(spark: SparkSession, landing: str, state_dir: str, checkpoint: str,
                           built_at, max_files_per_trigger: int | None = None,
                           buckets: int = BUCKETS) -> DataFrame:
    """Process every raw contact file landed so far and return the stored history."""
    step = HistoryRefresh(spark, state_dir, built_at, buckets)
    query = (file_stream(spark, landing, CONTACT_LOADS_SCHEMA, max_files_per_trigger)
             .writeStream.foreachBatch(step)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return step.table()
