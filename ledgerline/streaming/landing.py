"""Streaming landing of API pages into the raw tables, one complete run date at a time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import tables as tbl
from ledgerline.plans import ingest_jobs as ingest
from ledgerline.sources.tables import LANDED_PAGES_SCHEMA, LANDING_MANIFEST_SCHEMA
from ledgerline.streaming.files import file_stream, run_until_caught_up

log = logging.getLogger(__name__)

PAGE_COLUMNS = LANDED_PAGES_SCHEMA.fieldNames()
STORED_PAGES = T.StructType([*LANDED_PAGES_SCHEMA.fields, T.StructField("_run_date", T.DateType())])
LEDGER = "run_date date, status string"


class LandingStep:
    """``foreachBatch`` step landing each run date once, when all of its pages are there.

    Extractions list the responses they landed in a manifest.  Arrived pages are
    kept in a folder per run date.  A run date is complete when every response
    listed for it has arrived, in whatever files and order; it is then landed
    exactly as the daily ingest with ``run_ts = run_date + 1 day 06:00``, and
    noted in a ledger.  Run dates are landed in order, so a late page holds up
    the dates after its own.  A step that stops halfway is repeated by
    overwriting what it wrote, so no page is loaded twice or skipped.
    """

    def __init__(self, spark: SparkSession, manifest: str, state_dir: str, run_hour: int = 6):
        self.spark = spark
        self.manifest = manifest
        self.raw = ingest.RawTables(spark, f"{state_dir}/raw")
        self.ledger_path = f"{state_dir}/ledger"
        self.pages_path = f"{state_dir}/pages"
        self.run_hour = run_hour

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        # Pages are parsed several times; spread over files, they are parsed by many tasks.
        (pages.repartition(self.spark.sparkContext.defaultParallelism, "page_id")
         .withColumns({"_run_date": F.col("run_date"), "_batch_id": F.lit(batch_id)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_run_date", "_batch_id").parquet(self.pages_path))
        self.land_complete_dates()

    def _arrived(self) -> DataFrame:
        pages = tbl.read_folder(self.spark, self.pages_path, STORED_PAGES)
        return self.spark.createDataFrame([], STORED_PAGES) if pages is None else pages

    def waiting_dates(self) -> list[tuple]:
        """Run dates that are not landed yet, in order, with the number of responses still missing."""
        landed = tbl.read_folder(self.spark, self.ledger_path)
        done = [] if landed is None else [r[0] for r in landed.select("run_date").distinct().collect()]
        listed = (self.spark.read.schema(LANDING_MANIFEST_SCHEMA).parquet(self.manifest)
                  .where(~F.col("run_date").isin(done)).select("run_date", "page_id").distinct())
        here = self._arrived().where(~F.col("_run_date").isin(done)).select("page_id", F.lit(True).alias("here")).distinct()
        missing = listed.join(here, "page_id", "left").groupBy("run_date").agg(F.count_if(F.col("here").isNull()))
        return sorted(map(tuple, missing.collect()))

    def land_complete_dates(self) -> None:
        """Land the run dates that are complete, up to the first that is not."""
        for run_date, missing in self.waiting_dates():
            if missing:
                log.info("run date %s waits for %d responses", run_date, missing)
                return
            pages = self._arrived().where(F.col("_run_date") == F.lit(run_date)).select(*PAGE_COLUMNS)
            run_ts = F.timestamp_add("HOUR", F.lit(24 + self.run_hour), F.lit(run_date).cast("timestamp"))
            status = "loaded"
            try:
                ingest.ingest_run_date(self.spark, pages, self.raw, run_date, run_ts, replace=True)
            except ingest.ValidationFailed as e:
                log.error("run date %s not loaded: %s", run_date, e)
                status = "validation_failed"
            self.spark.createDataFrame([(run_date, status)], LEDGER).coalesce(1).write.mode("append").parquet(self.ledger_path)

    def summary(self) -> DataFrame:
        charges = self.raw.charges().groupBy(F.lit("stripe").alias("source_name"), "_partition_date").count()
        contacts = self.raw.contacts().groupBy(F.lit("hubspot").alias("source_name"), "_partition_date").count()
        return charges.unionByName(contacts).select(
            "source_name", "_partition_date", F.col("count").cast("bigint").alias("rows_loaded"))


def land_pages_stream(spark: SparkSession, landing: str, manifest: str, state_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every run date that is complete by now; return rows loaded per source and run date.

    ``landing`` is the folder that page files are appended to, ``manifest`` the
    table that lists the responses of each run date.
    """
    step = LandingStep(spark, manifest, state_dir)
    query = (file_stream(spark, landing, LANDED_PAGES_SCHEMA, max_files_per_trigger)
             .writeStream.foreachBatch(step)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    # The manifest may have been written after the last page.
    step.land_complete_dates()
    return step.summary()
