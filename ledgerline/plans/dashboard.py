"""Dashboard reports: trailing-window revenue and customer funnel figures.

The revenue reports take ``table``, the folder of a maintained revenue table (see
``revenue_tables``), and then read only the days of their window from it.  Without
it they derive the figures from the raw loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import history, metrics
from ledgerline.plans.inputs import Inputs
from ledgerline.plans.params import AS_OF, TRAILING_DAYS
from ledgerline.plans.revenue_tables import read_revenue_table

CARDS = ("net_revenue", "delta_pct", "avg_daily_mrr", "total_contacts", "paying_contacts", "conversion_pct")


def _revenue(spark, data_dir, table, attributed: bool = False) -> DataFrame:
    """Revenue rows; contact columns are joined from the raw loads only when ``attributed``."""
    inputs = Inputs(spark, data_dir)
    if table is not None:
        return read_revenue_table(spark, table)
    return inputs.revenue_mart() if attributed else inputs.measured_payments()


def _daily(spark, data_dir, as_of, table) -> DataFrame:
    return metrics.daily_revenue(_revenue(spark, data_dir, table, attributed=True), as_of, TRAILING_DAYS)


def _daily_totals(spark, data_dir, as_of, table) -> DataFrame:
    """The daily frame over all channels together."""
    return metrics.daily_revenue(_revenue(spark, data_dir, table), as_of, TRAILING_DAYS,
                                 by=("payment_date", "currency"))


def daily_revenue(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Succeeded revenue per day, currency and channel over the trailing window."""
    return _daily(spark, data_dir, as_of, table).orderBy(F.col("payment_date").desc())


def net_revenue_30d(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Net revenue of the trailing window, all currencies added."""
    return metrics.net_revenue_total(_daily_totals(spark, data_dir, as_of, table))


def revenue_delta(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Current against prior period net revenue, in percent."""
    return metrics.period_delta(_revenue(spark, data_dir, table), as_of, TRAILING_DAYS)


def avg_daily_mrr(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Mean daily MRR over the dates of the window that have payments."""
    return metrics.average_daily_mrr(_daily_totals(spark, data_dir, as_of, table))


def daily_net_revenue(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Net revenue per day of the trailing window, for the trend chart."""
    return metrics.daily_net_revenue(_daily_totals(spark, data_dir, as_of, table))


def revenue_by_channel(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Net revenue per channel over the trailing window; unattributed payments left out."""
    return metrics.revenue_by_channel(_daily(spark, data_dir, as_of, table))


def revenue_by_channel_with_unattributed(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Net revenue per channel over the trailing window, unattributed payments as their own row."""
    return metrics.revenue_by_channel(_daily(spark, data_dir, as_of, table), include_unattributed=True)


def revenue_by_currency_30d(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """Trailing-window revenue per currency."""
    return metrics.revenue_by_currency(_daily_totals(spark, data_dir, as_of, table))


def _summary(spark, data_dir) -> DataFrame:
    return metrics.customer_summary(history.current_contacts(Inputs(spark, data_dir).contacts()))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per lifecycle stage and channel, from the customer history."""
    return _summary(spark, data_dir)


def customer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total contacts, paying contacts and the conversion percentage."""
    return metrics.customer_conversion(_summary(spark, data_dir))


def lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-stage funnel in fixed order, absent stages as zero."""
    return metrics.lifecycle_funnel(_summary(spark, data_dir))


def lifecycle_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-stage funnel per acquisition channel."""
    return metrics.lifecycle_funnel_by_channel(_summary(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str, as_of=AS_OF, table: str | None = None) -> DataFrame:
    """The four headline cards in one row, with one pass over the last two periods."""
    wide = metrics.daily_revenue(_revenue(spark, data_dir, table), as_of, TRAILING_DAYS, lookback=2 * TRAILING_DAYS,
                                 by=("payment_date", "currency"))
    return cards(wide, _summary(spark, data_dir), as_of)


def cards(totals: DataFrame, summary: DataFrame, as_of) -> DataFrame:
    """The headline cards from daily revenue totals and the summary of current customers.

    ``totals`` may hold more days than the last two periods.  The one-row
    results are stacked and collapsed with ``max``, so no join is needed to put
    them side by side.
    """
    end = F.lit(as_of).cast("date")
    start, prior = F.date_sub(end, TRAILING_DAYS), F.date_sub(end, 2 * TRAILING_DAYS)
    wide = totals.where(F.col("payment_date") >= prior)
    current = wide.where(F.col("payment_date") >= start)
    stacked = metrics.net_revenue_total(current)
    for part in (metrics.period_delta_from(wide, start, prior).select("delta_pct"),
                 metrics.average_daily_mrr(current), metrics.customer_conversion(summary)):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in CARDS])
