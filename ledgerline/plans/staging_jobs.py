"""Staging and fact-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions import surrogate_key as key_of
from ledgerline.operators import marts, staging
from ledgerline.plans.inputs import Inputs


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw charge row, cast and tidied."""
    return staging.clean_payments(Inputs(spark, data_dir).charges())


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest loaded version of each payment."""
    return Inputs(spark, data_dir).staged_payments()


def latest_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest load of each raw charge, uncleaned."""
    return staging.latest_payment(Inputs(spark, data_dir).charges())


def clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw contact row, tidied."""
    return staging.clean_contacts(Inputs(spark, data_dir).contacts())


def stage_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest source update of each contact."""
    return Inputs(spark, data_dir).staged_contacts()


def map_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw analytics-source code seen in the contacts with its channel."""
    return staging.channel_codes(Inputs(spark, data_dir).contacts())


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute hash and surrogate key of each staged contact."""
    staged = marts.with_attribute_hash(Inputs(spark, data_dir).staged_contacts())
    return staged.select("customer_id", "attributes_hash",
                         key_of("customer_id", "attributes_hash").alias("customer_surrogate_key"))


def revenue_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment date, net revenue and MRR contribution of each staged payment."""
    return marts.revenue_measures(Inputs(spark, data_dir).staged_payments())


def revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue fact rows."""
    return Inputs(spark, data_dir).revenue_mart()
