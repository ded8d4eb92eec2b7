"""Revenue and raw-load audit reports.

Per-customer reports aggregate payments before touching contacts, so the join
sees one row per customer and a customer holding a large share of the
payments costs no more than any other (partial aggregation runs map-side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NET = "decimal(29,2)"
SUM_MONEY = "decimal(28,2)"


def orphan_payments(payments: DataFrame, contact_ids: DataFrame) -> DataFrame:
    """Payments whose non-null customer_id has no contact, per customer.

    ``payments`` carry net_revenue; ``contact_ids`` has a customer_id column.
    """
    per_customer = (payments.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("payments"),
                         F.sum("net_revenue").cast(NET).alias("net_revenue")))
    known = contact_ids.select("customer_id").distinct()
    return per_customer.join(known, "customer_id", "left_anti")


def refund_breakdown(payments: DataFrame) -> DataFrame:
    """Fully and partly refunded payments and refunded amounts per currency."""
    amt, ref = F.col("amount"), F.col("amount_refunded")
    return payments.groupBy("currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if((amt > 0) & (ref == amt)).alias("fully_refunded"),
        F.count_if((ref > 0) & (ref < amt)).alias("partly_refunded"),
        F.coalesce(F.sum(ref), F.lit(0)).cast(SUM_MONEY).alias("refunded_amount"))


def top_customers(payments: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most succeeded net revenue.

    ``orderBy().limit()`` is planned as a per-partition top-n followed by a
    merge of ``n`` rows per partition, so the ranking never gathers all
    customers in one place; the rank is numbered over the final ``n`` rows.
    """
    per_customer = (payments.where((F.col("status") == "succeeded") & F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.sum("net_revenue").cast(NET).alias("net_revenue"),
                         F.count(F.lit(1)).alias("payments")))
    order = [F.col("net_revenue").desc_nulls_last(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "customer_id", "net_revenue", "payments")


def customer_revenue_totals(payments: DataFrame, contacts: DataFrame) -> DataFrame:
    """Lifetime revenue per customer with the current channel and stage."""
    per_customer = (payments.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("payments"),
                         F.sum("amount").cast(SUM_MONEY).alias("gross_revenue"),
                         F.sum("net_revenue").cast(NET).alias("net_revenue"),
                         F.sum("mrr_contribution").cast(SUM_MONEY).alias("total_mrr"),
                         F.min("payment_date").alias("first_payment_date"),
                         F.max("payment_date").alias("last_payment_date")))
    attrs = contacts.select("customer_id", "acquisition_channel", "lifecycle_stage")
    return per_customer.join(attrs, "customer_id", "left")


def late_arrival_profile(charges: DataFrame) -> DataFrame:
    """Rows and distinct payments per load date and days late (load date minus creation day)."""
    created_day = F.to_date(F.timestamp_seconds("created_at"))
    lag = F.datediff(F.col("_partition_date"), created_day).cast("int")
    return (charges.select("_partition_date", "payment_id", lag.alias("lag_days"))
            .groupBy("_partition_date", "lag_days")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("payment_id").alias("payments")))


def duplicate_load_audit(charges: DataFrame) -> DataFrame:
    """Per load date: rows, distinct payments, exact repeats, reloads and NULL ids.

    Whole rows are grouped once to count repeats; the (payment, load date)
    pairs that remain are small, and a window over each payment's pairs finds
    the ones first loaded on an earlier date.
    """
    whole = charges.groupBy(*charges.columns).agg(F.count(F.lit(1)).alias("__n"))
    pairs = whole.groupBy("payment_id", "_partition_date").agg(
        F.sum("__n").alias("__rows"), F.sum(F.col("__n") - 1).alias("__repeats"))
    first = F.min("_partition_date").over(Window.partitionBy("payment_id"))
    flagged = pairs.withColumn(
        "__reloaded", F.col("payment_id").isNotNull() & (F.col("_partition_date") > first))
    return flagged.groupBy("_partition_date").agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        F.count("payment_id").alias("distinct_payments"),
        F.sum("__repeats").cast("bigint").alias("repeated_rows"),
        F.count_if("__reloaded").alias("reloaded_payments"),
        F.coalesce(F.sum(F.when(F.col("payment_id").isNull(), F.col("__rows"))), F.lit(0))
        .cast("bigint").alias("null_ids"))


def null_rates(df: DataFrame, columns, by: list[str]) -> DataFrame:
    """NULL counts of ``columns`` per group of ``by`` in one pass, as one row per column."""
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in columns]
    grouped = df.groupBy(*by).agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{c}").alias("null_count"))
                        for c in columns])
    return (grouped.select(*by, "total", F.inline(per_col))
            .withColumn("null_rate", F.col("null_count").cast("double") / F.col("total").cast("double")))


def null_rate_trend(charges: DataFrame, contacts: DataFrame, charge_required, contact_required,
                    limit: float = 0.05) -> DataFrame:
    """NULL rates of the required raw columns per source and load date; passed when at most ``limit``."""
    by = ["source_name", "_partition_date"]
    both = null_rates(charges, charge_required, by).unionByName(null_rates(contacts, contact_required, by))
    return both.select(*by, "column_name", "null_count", "total", "null_rate",
                       (F.col("null_rate") <= limit).alias("passed"))


def approx_paying_customers(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct paying customers per day, estimated with HyperLogLog++.

    Sketches merge map-side, so the cost is one small sketch per task and day
    whatever the number of customers.
    """
    return (payments.where((F.col("status") == "succeeded") & F.col("customer_id").isNotNull())
            .groupBy("payment_date")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("paying_customers")))


def amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of succeeded amounts per currency.

    Rank error is at most ``1/accuracy`` of the group size; the count is exact.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (payments.where((F.col("status") == "succeeded") & F.col("amount").isNotNull())
            .groupBy("currency")
            .agg(F.count(F.lit(1)).alias("payments"), q.alias("__q"))
            .select("currency", "payments",
                    *[F.col("__q")[i].cast("decimal(18,2)").alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))]))


def revenue_cohorts(payments: DataFrame) -> DataFrame:
    """Monthly cohorts of paying customers: retention and revenue by months since
    each customer's first succeeded payment month.

    Payments are first reduced to one row per (customer, month) with map-side
    aggregation, so a customer with many payments costs no more than others;
    the cohort of each customer is the minimum month over its few rows.
    """
    paid = (payments.where((F.col("status") == "succeeded") & F.col("customer_id").isNotNull()
                           & F.col("payment_date").isNotNull())
            .withColumn("month", F.trunc("payment_date", "month")))
    per_month = paid.groupBy("customer_id", "month").agg(F.sum("net_revenue").alias("net_revenue"))
    with_cohort = per_month.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    sizes = (with_cohort.where(F.col("month") == F.col("cohort_month"))
             .groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers")))
    cells = (with_cohort
             .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
             .groupBy("cohort_month", "months_since")
             .agg(F.count(F.lit(1)).alias("active_customers"),
                  F.sum("net_revenue").cast(NET).alias("net_revenue")))
    return (cells.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_customers", "active_customers",
                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
                    "net_revenue"))
