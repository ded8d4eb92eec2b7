"""Dashboard figures derived from the revenue mart and the customer history.

Every figure is an aggregate DataFrame; scalar cards are one-row frames.
Trailing windows have a lower bound only (``as_of - days``), so future-dated
rows count, as on the dashboard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NET = "decimal(29,2)"
SUM_MONEY = "decimal(28,2)"

# The six funnel stages in funnel order, with their display labels.
FUNNEL_STAGES = (
    ("subscriber", "subscriber"),
    ("lead", "lead"),
    ("marketingqualifiedlead", "MQL"),
    ("salesqualifiedlead", "SQL"),
    ("opportunity", "opportunity"),
    ("customer", "customer"),
)


def _since(as_of, days: int) -> Column:
    return F.date_sub(F.lit(as_of).cast("date"), days)


def daily_revenue(mart: DataFrame, as_of, days: int = 30, lookback: int | None = None,
                  by: Sequence[str] = ("payment_date", "currency", "acquisition_channel")) -> DataFrame:
    """Succeeded revenue per (payment_date, currency, channel) since ``as_of - days``.

    ``lookback`` widens the date filter (for period comparisons) without
    changing the grouping.  With fewer columns in ``by``, ``mart`` needs no others.  The date predicate reaches the Parquet scan, and
    partition pruning applies when the mart is partitioned by payment_date.
    """
    start = _since(as_of, lookback if lookback is not None else days)
    return succeeded_totals(mart.where(F.col("payment_date") >= start), by)


def succeeded_totals(mart: DataFrame, by: Sequence[str], key: str = "payment_id") -> DataFrame:
    """Number and sums of the succeeded payments per group of ``by``; those without a ``key`` are not counted."""
    return (mart.where(F.col("status") == "succeeded").groupBy(*by)
            .agg(F.count(key).alias("payment_count"),
                 F.sum("amount").alias("gross_revenue"),
                 F.sum("net_revenue").alias("net_revenue"),
                 F.sum("mrr_contribution").alias("mrr")))


def net_revenue_total(daily: DataFrame) -> DataFrame:
    """All currencies added; 0 when there is nothing to add."""
    return daily.agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(NET).alias("net_revenue"))


def period_delta(mart: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Current period (>= as_of - days) against the prior one of equal length."""
    cur_start, prior_start = _since(as_of, days), _since(as_of, 2 * days)
    d = F.col("payment_date")
    rows = mart.where((F.col("status") == "succeeded") & (d >= prior_start))
    return period_delta_from(rows, cur_start, prior_start)


def period_delta_from(rows: DataFrame, cur_start: Column, prior_start: Column) -> DataFrame:
    """Current and prior net revenue and their change in percent (0 when the prior period is 0)."""
    d = F.col("payment_date")
    cur = F.coalesce(F.sum(F.when(d >= cur_start, F.col("net_revenue"))), F.lit(0)).cast(NET)
    prior = F.coalesce(F.sum(F.when((d >= prior_start) & (d < cur_start), F.col("net_revenue"))),
                       F.lit(0)).cast(NET)
    totals = rows.agg(cur.alias("current_net_revenue"), prior.alias("prior_net_revenue"))
    c, p = F.col("current_net_revenue"), F.col("prior_net_revenue")
    delta = F.when(p == 0, F.lit(0.0)).otherwise((c - p).cast("double") / p.cast("double") * 100)
    return totals.withColumn("delta_pct", delta)


def average_daily_mrr(daily: DataFrame) -> DataFrame:
    """Mean of the per-date MRR sums over dates present; NULL when none."""
    per_day = daily.groupBy("payment_date").agg(F.sum("mrr").alias("day_mrr"))
    return per_day.agg(
        F.try_divide(F.sum("day_mrr").cast("double"), F.count("day_mrr").cast("double"))
        .alias("avg_daily_mrr"))


def net_revenue_by(daily: DataFrame, *keys: str) -> DataFrame:
    """Net revenue summed per group of ``keys``."""
    return daily.groupBy(*keys).agg(F.sum("net_revenue").cast(NET).alias("net_revenue"))


def daily_net_revenue(daily: DataFrame) -> DataFrame:
    """Net revenue per date present (missing dates are not filled), ascending."""
    return net_revenue_by(daily, "payment_date").orderBy("payment_date")


def revenue_by_channel(daily: DataFrame, include_unattributed: bool = False) -> DataFrame:
    """Net revenue per channel; unattributed payments only when asked for."""
    rows = daily if include_unattributed else daily.where(F.col("acquisition_channel").isNotNull())
    return (net_revenue_by(rows, "acquisition_channel")
            .orderBy(F.col("net_revenue").desc_nulls_last(), F.col("acquisition_channel")))


def revenue_by_currency(daily: DataFrame) -> DataFrame:
    """The daily frame's counts and sums per currency, kept apart because currencies are not converted."""
    return daily.groupBy("currency").agg(
        F.sum("payment_count").alias("payment_count"),
        F.sum("gross_revenue").cast(SUM_MONEY).alias("gross_revenue"),
        F.sum("net_revenue").cast(NET).alias("net_revenue"),
        F.sum("mrr").cast(SUM_MONEY).alias("mrr"))


def customer_summary(current: DataFrame) -> DataFrame:
    """Current customers per (lifecycle_stage, acquisition_channel), one row of ``current`` each."""
    return (current.groupBy("lifecycle_stage", "acquisition_channel")
            .agg(F.count("customer_id").alias("customer_count")))


def customer_conversion(summary: DataFrame) -> DataFrame:
    """Total contacts, paying contacts (stage customer) and their ratio in percent; 0 when there are none."""
    total = F.coalesce(F.sum("customer_count"), F.lit(0)).cast("bigint")
    paying = F.coalesce(F.sum(F.when(F.col("lifecycle_stage") == "customer",
                                     F.col("customer_count"))), F.lit(0)).cast("bigint")
    t, p = F.col("total_contacts"), F.col("paying_contacts")
    return (summary.agg(total.alias("total_contacts"), paying.alias("paying_contacts"))
            .withColumn("conversion_pct",
                        F.when(t == 0, F.lit(0.0))
                        .otherwise(p.cast("double") / t.cast("double") * 100)))


def _funnel_rows(summary: DataFrame, *keys: str) -> DataFrame:
    """Six funnel rows per group of ``keys``: one conditional sum per stage, then
    unpacked to rows, so absent stages are zero without a join to a spine."""
    sums = [F.coalesce(F.sum(F.when(F.col("lifecycle_stage") == stage, F.col("customer_count"))),
                       F.lit(0)).cast("bigint").alias(f"n{i}")
            for i, (stage, _) in enumerate(FUNNEL_STAGES, start=1)]
    grouped = summary.groupBy(*keys).agg(*sums)
    rows = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(stage).alias("stage"),
                 F.lit(label).alias("label"), F.col(f"n{i}").alias("count"))
        for i, (stage, label) in enumerate(FUNNEL_STAGES, start=1)])
    return grouped.select(*keys, F.inline(rows))


def lifecycle_funnel(summary: DataFrame) -> DataFrame:
    """Six rows in funnel order; stages outside the funnel are dropped."""
    return _funnel_rows(summary).orderBy("position")


def lifecycle_funnel_by_channel(summary: DataFrame) -> DataFrame:
    """The six funnel rows for every channel present, absent stages as zero."""
    return (_funnel_rows(summary, "acquisition_channel")
            .select("acquisition_channel", "position", "stage", "count"))
