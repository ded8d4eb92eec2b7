"""Revenue and raw-load audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions import surrogate_key
from ledgerline.operators import audits, history, revenue_changes
from ledgerline.plans.contracts import REQUIRED_COLUMNS
from ledgerline.plans.inputs import Inputs
from ledgerline.plans.params import RUN_TS


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with payments but no CRM contact."""
    inputs = Inputs(spark, data_dir)
    return audits.orphan_payments(inputs.measured_payments(), inputs.contacts())


def refund_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully and partly refunded payments and refunded amounts per currency."""
    return audits.refund_breakdown(Inputs(spark, data_dir).measured_payments())


def top_customers_by_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty customers with the most succeeded net revenue."""
    return audits.top_customers(Inputs(spark, data_dir).measured_payments(), 20)


def customer_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime revenue per customer with the current channel and stage."""
    inputs = Inputs(spark, data_dir)
    return audits.customer_revenue_totals(inputs.measured_payments(), inputs.staged_contacts())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw charge rows per load date by days late against their creation day."""
    return audits.late_arrival_profile(Inputs(spark, data_dir).charges())


def duplicate_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloads, exact repeats and NULL ids per load date, to size the deduplication."""
    return audits.duplicate_load_audit(Inputs(spark, data_dir).charges())


def null_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL rates of the required raw columns per source and load date."""
    inputs = Inputs(spark, data_dir)
    return audits.null_rate_trend(inputs.charges(), inputs.contacts(),
                                  REQUIRED_COLUMNS["stripe"], REQUIRED_COLUMNS["hubspot"])


def approx_paying_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying customers per day."""
    return audits.approx_paying_customers(Inputs(spark, data_dir).measured_payments())


def payment_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of succeeded amounts per currency."""
    return audits.amount_quantiles(Inputs(spark, data_dir).staged_payments())


def revenue_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and net revenue of monthly customer cohorts, by months since the first payment."""
    return audits.revenue_cohorts(Inputs(spark, data_dir).measured_payments())


def revenue_at_payment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rows with the stage, channel and country that their customer had when paying."""
    inputs = Inputs(spark, data_dir)
    keyed = inputs.measured_payments().withColumn("revenue_key", surrogate_key("payment_id"))
    return revenue_changes.attributes_when_paying(keyed, history.contact_history(inputs.contacts(), RUN_TS))


def revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the revenue reported for each day changed with each later load."""
    return revenue_changes.revisions(Inputs(spark, data_dir).charges())


def mrr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, reactivated, expanded, contracted and churned recurring revenue per month and currency."""
    return revenue_changes.mrr_movements(Inputs(spark, data_dir).measured_payments())


def attribute_unlinked_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rows with their contact, found by receipt email where the customer id leads to none."""
    inputs = Inputs(spark, data_dir)
    keyed = inputs.measured_payments().withColumn("revenue_key", surrogate_key("payment_id"))
    return revenue_changes.contacts_of_payments(keyed, inputs.staged_contacts())
