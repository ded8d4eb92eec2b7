"""Stored tables that nightly runs keep current, and the dashboard cards read from them.

A night appends its landed rows to the raw tables and then changes only what
they concern: the revenue rows of the landed payments, the history of the landed
customers, and the daily totals of the days whose revenue rows changed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import history, marts, metrics, staging, tables as tbl
from ledgerline.operators.live_tables import LiveTable
from ledgerline.plans import dashboard, ingest_jobs, revenue_tables
from ledgerline.plans.daily_totals import DailyTotals
from ledgerline.plans.inputs import Inputs
from ledgerline.plans.params import FIRST_RUN, LAST_RUN
from ledgerline.session import new_run_dir

log = logging.getLogger(__name__)

BUCKET = "_customer_bucket"
BUCKETS = 64
NIGHTS = tuple(f"2024-10-0{day}" for day in range(1, 8))


class NightlyTables:
    """The revenue table, its daily totals and the customer history under ``root``, over growing raw tables.

    ``buckets`` is the number of folders the history is kept in; a night
    rewrites those that its customers fall in.
    """

    def __init__(self, raw: ingest_jobs.RawTables, root: str, buckets: int = BUCKETS):
        self.spark, self.raw, self.buckets = raw.spark, raw, buckets
        self.revenue_path = f"{root}/revenue_mart"
        self.revenue = revenue_tables.revenue_table(raw.spark, self.revenue_path)
        self.history = LiveTable(raw.spark, f"{root}/customer_history", BUCKET)
        self.totals = DailyTotals(self.revenue, f"{root}/daily_totals")

    def build(self, built_at) -> None:
        """Build all tables from the raw tables as they are."""
        self.revenue.replace(revenue_tables.mart_from(self.raw.charges(), self.raw.contacts()))
        self.totals.build()
        self.history.replace(self._versions(self.raw.contacts(), built_at))

    def _versions(self, contacts: DataFrame, built_at) -> DataFrame:
        return history.contact_history(contacts, built_at).withColumn(BUCKET, tbl.key_bucket("customer_id", self.buckets))

    def refresh(self, run_date, built_at) -> None:
        """Bring the tables up to date with the raw rows of one run date; doing so again changes nothing."""
        landed = F.col("_partition_date") == F.lit(run_date).cast("date")
        charges = self.raw.charges()
        days = revenue_tables.restate_payments(
            self.spark, self.revenue_path, charges, charges.where(landed), self.raw.contacts())
        self.totals.refresh(days)
        contacts = self.raw.contacts()
        customers = tbl.cut_lineage(contacts.where(landed).select("customer_id").distinct())
        buckets = [r[0] for r in customers.select(tbl.key_bucket("customer_id", self.buckets)).distinct().collect()]
        if buckets:
            self.history.merge(self._versions(tbl.among(contacts, "customer_id", customers), built_at),
                               "customer_id", unique=False, candidates=buckets)

    def cards(self, as_of) -> DataFrame:
        """The dashboard's headline cards as of a date, from the stored tables alone."""
        current = self.history.read().where("is_current")
        return dashboard.cards(self.totals.read(), metrics.customer_summary(current), as_of)


def nightly_dashboard_refresh(spark: SparkSession, data_dir: str, nights=NIGHTS, root: str | None = None,
                              buckets: int = BUCKETS) -> DataFrame:
    """Run the given nights over landed pages and return each night's loaded rows and dashboard cards.

    A night whose checks fail loads nothing, but its cards are still computed
    and later nights go on.  Each night's row is stored in a folder of its own.
    """
    inputs = Inputs(spark, data_dir)
    root = root or new_run_dir(spark, "nightly")
    raw = ingest_jobs.RawTables(spark, f"{root}/raw", inputs.charges(), inputs.contacts())
    tables = NightlyTables(raw, root, buckets)
    tables.build(F.lit(nights[0]).cast("timestamp"))
    for night in nights:
        run_ts = F.timestamp_add("HOUR", F.lit(30), F.lit(night).cast("timestamp"))
        loaded = 0
        try:
            loaded = sum(ingest_jobs.ingest_run_date(spark, inputs.pages(), raw, night, run_ts, replace=True).loaded.values())
        except ingest_jobs.ValidationFailed as error:
            log.error("night %s loads nothing: %s", night, error)
        if loaded:
            tables.refresh(night, run_ts)
        (tables.cards(night).select(F.lit(loaded).cast("bigint").alias("rows_loaded"), "*")
         .write.mode("overwrite").parquet(f"{root}/cards/run_date={night}"))
    return spark.read.parquet(f"{root}/cards").select(
        F.col("run_date").cast("date").alias("run_date"), "rows_loaded", *dashboard.CARDS)


def refresh_customer_dimension(spark: SparkSession, data_dir: str, run_date=NIGHTS[0], root: str | None = None,
                               buckets: int = BUCKETS) -> DataFrame:
    """Merge the version rows of one more landed day into the stored customer dimension.

    The dimension of all earlier days is stored first.  The day's contacts are
    then appended to the raw table, and one version row per customer, made from
    all loads, replaces the stored row with its key or is added.
    """
    inputs = Inputs(spark, data_dir)
    root = root or new_run_dir(spark, "customer-dimension")
    raw = ingest_jobs.RawTables(spark, f"{root}/raw", inputs.charges(), inputs.contacts())
    table = LiveTable(spark, f"{root}/dimension", BUCKET)
    table.replace(_bucketed(history.dimension_over_runs(
        staging.clean_contacts(inputs.contacts()), FIRST_RUN, LAST_RUN), buckets))
    merge_day_of_contacts(raw, table, inputs.pages(), run_date, buckets)
    return table.read().select(*marts.DIMENSION_COLUMNS)


def merge_day_of_contacts(raw: ingest_jobs.RawTables, dimension: LiveTable, pages: DataFrame, run_date,
                          buckets: int = BUCKETS) -> None:
    """Append one run date's contacts and merge everyone's version row; doing so again changes nothing.

    The dimension lies in folders by a hash of its key, and each folder is
    rewritten once from its own rows and the new ones.
    """
    run_ts = F.timestamp_add("HOUR", F.lit(30), F.lit(run_date).cast("timestamp"))
    ingest_jobs.append_batch(raw, "hubspot", ingest_jobs.contact_batch(pages, run_date), run_date, run_ts, replace=True)
    dimension.merge(_bucketed(marts.customer_versions(staging.stage_contacts(raw.contacts()), run_ts), buckets),
                    "customer_surrogate_key")


def _bucketed(dimension: DataFrame, buckets: int) -> DataFrame:
    return dimension.withColumn(BUCKET, tbl.key_bucket("customer_surrogate_key", buckets))
