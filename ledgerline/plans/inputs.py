"""Shared inputs of the jobs: raw tables and their staged models, as lazy plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import marts, staging
from ledgerline.session import use_utc
from ledgerline.sources import tables


class Inputs:
    """Lazy DataFrames over one data folder.  Nothing is read until an action."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir

    def charges(self) -> DataFrame:
        return tables.charge_loads(self.spark, self.data_dir)

    def contacts(self) -> DataFrame:
        return tables.contact_loads(self.spark, self.data_dir)

    def pages(self) -> DataFrame:
        return tables.landed_pages(self.spark, self.data_dir)

    def charges_until(self, last_date) -> DataFrame:
        return self.charges().where(F.col("_partition_date") <= F.lit(last_date).cast("date"))

    def staged_payments(self) -> DataFrame:
        return staging.stage_payments(self.charges())

    def staged_contacts(self) -> DataFrame:
        return staging.stage_contacts(self.contacts())

    def revenue_mart(self) -> DataFrame:
        return marts.revenue_mart(self.staged_payments(), self.staged_contacts())

    def measured_payments(self) -> DataFrame:
        """Staged payments with revenue measures but no contact attributes.

        Reports that use payment columns only read this instead of the mart:
        the mart is a many-to-one left join that keeps every payment once, so
        the rows are the same without paying for the join.
        """
        return marts.with_revenue_measures(self.staged_payments())
