"""Customer dimension and history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import history, marts, staging
from ledgerline.plans.params import FIRST_RUN, LAST_RUN, RUN_TS
from ledgerline.plans.inputs import Inputs
from ledgerline.session import new_run_dir


def customer_versions(spark: SparkSession, data_dir: str, run_ts=RUN_TS) -> DataFrame:
    """One never-closed version row per staged contact."""
    return marts.customer_versions(Inputs(spark, data_dir).staged_contacts(), run_ts)


def scd2_history(spark: SparkSession, data_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Type-2 customer history over every contact row loaded."""
    return history.contact_history(Inputs(spark, data_dir).contacts(), run_ts)


def scd2_hard_deletes(spark: SparkSession, data_dir: str, snapshot_date=LAST_RUN,
                      run_ts=RUN_TS) -> DataFrame:
    """History with customers missing from the newest full snapshot closed at ``run_ts``."""
    contacts = Inputs(spark, data_dir).contacts()
    snapshot = contacts.where(F.col("_partition_date") == F.lit(snapshot_date).cast("date"))
    return history.close_missing(history.contact_history(contacts, run_ts), snapshot, run_ts)


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage moves between consecutive history versions."""
    return history.stage_transitions(history.contact_history(Inputs(spark, data_dir).contacts(), RUN_TS))


def days_to_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from creation to the first customer-stage version, per converted contact."""
    return history.days_to_customer(history.contact_history(Inputs(spark, data_dir).contacts(), RUN_TS))


def snapshot_diff(spark: SparkSession, data_dir: str, earlier=FIRST_RUN, later=LAST_RUN) -> DataFrame:
    """Added, deleted and changed customers between two full contact snapshots."""
    contacts = Inputs(spark, data_dir).contacts()

    def snapshot(d):
        return staging.stage_contacts(contacts.where(F.col("_partition_date") == F.lit(d).cast("date")))

    return history.snapshot_diff(snapshot(earlier), snapshot(later))


def contact_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails shared by two or more contacts, with their sorted ids."""
    return history.email_duplicates(Inputs(spark, data_dir).staged_contacts())


def build_customer_dimension(spark: SparkSession, data_dir: str, first_run=FIRST_RUN,
                             last_run=LAST_RUN, target: str | None = None) -> DataFrame:
    """The dimension after one run per date from ``first_run`` to ``last_run``.

    Each run's version rows are merged by surrogate key (see
    ``history.dimension_over_runs``); the result is written as the dimension
    table and read back.
    """
    inputs = Inputs(spark, data_dir)
    dim = history.dimension_over_runs(staging.clean_contacts(inputs.contacts()), first_run, last_run)
    path = target or new_run_dir(spark, "customer_dimension")
    dim.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
