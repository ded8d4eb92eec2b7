"""Scores and alerts derived from the revenue mart and the customer history.

All three are aggregations first: per-day or per-customer rows are built with
partial (map-side) aggregation, so a customer or day holding a large share of
the payments does not concentrate work in one task; windows run only over
the small aggregated series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.channels import REPORTING_CHANNELS

FUNNEL_RANK = {"subscriber": 1, "lead": 2, "marketingqualifiedlead": 3, "salesqualifiedlead": 4,
               "opportunity": 5, "customer": 6}


def _rank(col: str):
    expr = None
    for stage, rank in FUNNEL_RANK.items():
        expr = F.when(F.col(col) == stage, rank) if expr is None else expr.when(F.col(col) == stage, rank)
    return expr


# --- revenue anomalies -------------------------------------------------------


def revenue_anomalies(mart: DataFrame, lookback: int = 28, min_history: int = 14,
                      threshold: float = 3.5) -> DataFrame:
    """Flag (day, currency) net revenue far from its trailing level.

    Succeeded net revenue per day and currency is gap-filled with zero days
    between the currency's first and last day.  Each day is compared with
    the median of the previous ``lookback`` days, scaled by a robust spread
    (interquartile range / 1.349, the standard deviation of normal data), so
    one spike does not hide the days after it.  A day with at least
    ``min_history`` earlier days is flagged when ``|z| >= threshold``; a
    flat history (spread 0) flags any change.
    """
    daily = (mart.where(F.col("status") == "succeeded")
             .groupBy("currency", "payment_date")
             .agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).alias("net_revenue"),
                  F.count(F.lit(1)).alias("payments")))
    bounds = daily.groupBy("currency").agg(F.min("payment_date").alias("lo"), F.max("payment_date").alias("hi"))
    spine = bounds.select("currency", F.explode(F.sequence("lo", "hi")).alias("payment_date"))
    on_day = (spine["currency"].eqNullSafe(daily["currency"])) & (spine["payment_date"] == daily["payment_date"])
    series = (spine.join(daily, on_day, "left")
              .select(spine["currency"], spine["payment_date"],
                      F.coalesce("net_revenue", F.lit(0)).cast("decimal(29,2)").alias("net_revenue"),
                      F.coalesce("payments", F.lit(0)).alias("payments")))
    w = Window.partitionBy("currency").orderBy("payment_date")
    past = w.rowsBetween(-lookback, -1)
    x = F.col("net_revenue").cast("double")
    scored = series.select(
        "*",
        F.percentile(x, [0.25, 0.5, 0.75]).over(past).alias("__q"),
        F.count(x).over(past).alias("history_days"))
    expected = F.col("__q")[1]
    spread = (F.col("__q")[2] - F.col("__q")[0]) / 1.349
    z = F.when(spread > 0, (x - expected) / spread)
    flat_change = (spread == 0) & (x != expected)
    enough = F.col("history_days") >= min_history
    anomaly = enough & (F.coalesce(F.abs(z) >= threshold, F.lit(False)) | flat_change)
    return scored.select(
        "payment_date", "currency", "net_revenue", "payments",
        F.round(expected, 2).alias("expected_net_revenue"),
        F.round(spread, 2).alias("robust_spread"),
        F.round(z, 3).alias("z_score"),
        anomaly.alias("is_anomaly"),
        F.when(anomaly, F.when(x > expected, "spike").otherwise("drop")).alias("direction"))


# --- churn risk --------------------------------------------------------------


def churn_risk(payments: DataFrame, contacts: DataFrame, as_of, window_days: int = 30) -> DataFrame:
    """Score paying customers' risk of stopping payment, as of ``as_of``.

    Features per customer (one aggregation): succeeded payments, first and
    last payment dates, average gap between payments ((last - first) /
    (n - 1), no per-customer window needed), payments in the last and the
    previous ``window_days``, failed payments in the last window, and the
    refunded share of succeeded amounts.  The score in [0, 1] combines
    overdue-ness (days since the last payment against the customer's own
    gap), a falling payment rate, recent failures and refunds.
    """
    d = F.col("payment_date")
    day = F.lit(as_of).cast("date")
    recent = d > F.date_sub(day, window_days)
    prior = (d <= F.date_sub(day, window_days)) & (d > F.date_sub(day, 2 * window_days))
    ok = F.col("status") == "succeeded"
    hist = payments.where(F.col("customer_id").isNotNull() & (d <= day))
    per_customer = hist.groupBy("customer_id").agg(
        F.count_if(ok).alias("payments"),
        F.min(F.when(ok, d)).alias("first_payment_date"),
        F.max(F.when(ok, d)).alias("last_payment_date"),
        F.count_if(ok & recent).alias("recent_payments"),
        F.count_if(ok & prior).alias("prior_payments"),
        F.count_if((F.col("status") == "failed") & recent).alias("recent_failures"),
        F.sum(F.when(ok, F.col("amount"))).alias("__paid"),
        F.sum(F.when(ok, F.col("amount_refunded"))).alias("__refunded"))
    paying = per_customer.where(F.col("payments") > 0)
    since = F.datediff(day, F.col("last_payment_date"))
    span = F.datediff(F.col("last_payment_date"), F.col("first_payment_date"))
    gap = F.when(F.col("payments") > 1, span / (F.col("payments") - 1))
    expected_gap = F.greatest(F.coalesce(gap, F.lit(float(window_days))), F.lit(1.0))
    overdue = F.least(F.col("days_since_last_payment") / (2.0 * F.col("avg_gap_days_filled")), F.lit(1.0))
    slowdown = F.when(F.col("prior_payments") > 0,
                      F.greatest(F.lit(0.0), 1.0 - F.col("recent_payments") / F.col("prior_payments"))
                      ).otherwise(F.when(F.col("recent_payments") == 0, 1.0).otherwise(0.0))
    failures = F.least(F.col("recent_failures") / 3.0, F.lit(1.0))
    refund_share = F.coalesce(F.try_divide(F.col("__refunded"), F.col("__paid")).cast("double"), F.lit(0.0))
    features = paying.select(
        "customer_id", "payments", "first_payment_date", "last_payment_date",
        since.alias("days_since_last_payment"), F.round(gap, 2).alias("avg_gap_days"),
        expected_gap.alias("avg_gap_days_filled"),
        "recent_payments", "prior_payments", "recent_failures",
        F.least(F.greatest(refund_share, F.lit(0.0)), F.lit(1.0)).alias("refund_share"))
    score = (0.5 * overdue + 0.25 * slowdown + 0.15 * failures + 0.10 * F.col("refund_share"))
    scored = features.withColumn("churn_score", F.round(score, 4)).drop("avg_gap_days_filled")
    band = (F.when(F.col("churn_score") >= 0.6, "high").when(F.col("churn_score") >= 0.3, "medium")
            .otherwise("low"))
    attrs = contacts.select("customer_id", "acquisition_channel", "lifecycle_stage")
    return (scored.withColumn("risk_band", band)
            .withColumn("refund_share", F.round("refund_share", 4))
            .join(attrs, "customer_id", "left"))


# --- conversion propensity ---------------------------------------------------


def conversion_propensity(history: DataFrame, current: DataFrame, payments: DataFrame,
                          smoothing: float = 5.0) -> DataFrame:
    """Score each open contact's chance of reaching the customer stage.

    From the type-2 history, every version in a funnel stage before
    ``customer`` is an observation of a cohort (stage, channel, has_paid);
    it converted when the contact reached the customer stage after it, and
    ``has_paid`` says whether the contact had paid when it began.  Cohort
    rates are smoothed towards the overall rate with ``smoothing``
    pseudo-observations.  Open contacts (current stage in the funnel but not
    customer) get the rate of their current cohort.
    """
    payers = (payments.where((F.col("status") == "succeeded") & F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min("created_at").alias("first_paid_at")))
    milestones = history.groupBy("customer_id").agg(
        F.max(F.when(F.col("lifecycle_stage") == "customer", F.col("valid_from"))).alias("became_customer_at"),
        F.max("valid_from").alias("current_since"))
    has_paid = F.coalesce(F.col("first_paid_at") <= F.col("since"), F.lit(False)).alias("has_paid")
    visits = (history.where(_rank("lifecycle_stage") < FUNNEL_RANK["customer"])
              .join(milestones, "customer_id", "left")
              .join(payers, "customer_id", "left")
              .withColumn("since", F.col("valid_from"))
              .select("lifecycle_stage", "acquisition_channel", has_paid,
                      F.coalesce(F.col("became_customer_at") > F.col("valid_from"), F.lit(False))
                      .cast("int").alias("converted")))
    cohort_keys = ["lifecycle_stage", "acquisition_channel", "has_paid"]
    observed = visits.groupBy(*cohort_keys).agg(F.count(F.lit(1)).alias("observations"),
                                                 F.sum("converted").alias("conversions"))
    # Every open contact falls in one of 5 funnel stages x 7 reporting channels x
    # 2 payment flags: 70 cohorts whatever the data size, so the grid and its rates
    # are small and safe to broadcast.
    spark = visits.sparkSession
    grid = spark.createDataFrame(
        [(stage, channel, paid) for stage, rank in FUNNEL_RANK.items() if rank < FUNNEL_RANK["customer"]
         for channel in REPORTING_CHANNELS for paid in (False, True)],
        "lifecycle_stage string, acquisition_channel string, has_paid boolean")
    everything = Window.partitionBy()
    rates = (grid.join(observed, cohort_keys, "left")
             .withColumns({"observations": F.coalesce("observations", F.lit(0)).cast("bigint"),
                           "conversions": F.coalesce("conversions", F.lit(0)).cast("bigint")})
             .withColumn("__base", F.coalesce(F.sum("conversions").over(everything)
                                              / F.sum("observations").over(everything), F.lit(0.0)))
             .withColumn("propensity", (F.col("conversions") + smoothing * F.col("__base"))
                         / (F.col("observations") + F.lit(smoothing))))
    open_contacts = (current.where(_rank("lifecycle_stage") < FUNNEL_RANK["customer"])
                     .join(milestones.withColumnRenamed("current_since", "since"), "customer_id", "left")
                     .join(payers, "customer_id", "left")
                     .select("customer_id", "lifecycle_stage", "acquisition_channel", "lead_status", has_paid))
    keyed = [open_contacts[k].eqNullSafe(rates[k]) for k in cohort_keys]
    return open_contacts.join(F.broadcast(rates), keyed, "left").select(
        open_contacts["customer_id"], open_contacts["lifecycle_stage"],
        open_contacts["acquisition_channel"], open_contacts["lead_status"], open_contacts["has_paid"],
        F.coalesce(rates["observations"], F.lit(0)).cast("bigint").alias("cohort_size"),
        F.round("propensity", 4).alias("propensity"))
