"""How revenue came about over time: who the payer was then, what later loads changed, and recurring revenue by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import trim_ws
from ledgerline.operators import sequence, staging
from ledgerline.operators.marts import attach_contacts

VERSION_ATTRIBUTES = ("customer_surrogate_key", "lifecycle_stage", "acquisition_channel", "country")
MONEY = "decimal(38,2)"


def attributes_when_paying(mart: DataFrame, history: DataFrame) -> DataFrame:
    """Each revenue row with the customer attributes that were valid when its payment was created.

    Payments and versions of a customer are laid on one timeline, where each
    payment takes the last version at or before it.  The timeline is cut by day
    with carries between days, so a customer with very many payments is spread
    over many tasks.  Attributes are NULL for payments without a customer or
    time and for those before the customer's first version.
    """
    payment = mart.select("revenue_key", "payment_id", "net_revenue", "customer_id", F.col("created_at").alias("at"))
    placed = F.col("customer_id").isNotNull() & F.col("at").isNotNull()
    versions = history.select(
        F.col("customer_surrogate_key").alias("revenue_key"), "customer_id", F.col("valid_from").alias("at"),
        F.struct("valid_to", *VERSION_ATTRIBUTES).alias("version"))
    timeline = payment.where(placed).unionByName(versions, allowMissingColumns=True).withColumns({
        "is_version": F.col("version").isNotNull(), "day": F.to_date("at")})
    # At one instant the new version comes before the payments.
    timeline = timeline.withColumn("place", F.struct("at", (~F.col("is_version")).alias("later"), "revenue_key"))
    found = sequence.last_marked(timeline, "customer_id", "place", "day", "is_version", "version", "valid")
    open_ = F.col("valid.valid_to").isNull() | (F.col("at") < F.col("valid.valid_to"))
    attributed = found.where(~F.col("is_version")).select(
        "revenue_key", "payment_id", "net_revenue",
        *[F.when(open_, F.col("valid")[c]).alias(c) for c in VERSION_ATTRIBUTES])
    return attributed.unionByName(payment.where(~placed).select("revenue_key", "payment_id", "net_revenue"),
                                  allowMissingColumns=True)


def revisions(charges: DataFrame) -> DataFrame:
    """What each load date changed in the succeeded revenue of each payment date.

    A version of a payment counts from its load until a later load replaces it.
    A load that replaces one takes the old version's revenue off its day and adds
    the new one's, so the figures after every load come from one pass over the
    rows instead of one per load date.
    """
    order = staging.version_order()
    per_load = (staging.clean_payments(charges).groupBy("payment_id", F.col("_partition_date").alias("loaded_on"))
                .agg(F.max(F.struct(*order)).alias("best")))
    loads = Window.partitionBy("payment_id").orderBy("loaded_on")
    known = per_load.select("payment_id", "loaded_on", F.max("best").over(loads).alias("now")).withColumn(
        "before", F.lag("now").over(loads))

    def counted(version: str, sign: int):
        v = F.col(version)
        net = F.coalesce(v["amount"] - v["amount_refunded"], F.lit(0))
        paid = v["status"] == "succeeded"
        return F.struct(F.to_date(v["created_at"]).alias("payment_date"),
                        F.when(paid, sign).otherwise(0).alias("payments"),
                        F.when(paid, sign * net).otherwise(0).cast(MONEY).alias("net"))

    changes = (known.where(~F.col("now").eqNullSafe(F.col("before")))
               .select("loaded_on", F.inline(F.array(counted("now", 1), counted("before", -1))))
               .groupBy("payment_date", "loaded_on").agg(F.sum("payments").alias("payments"), F.sum("net").alias("net"))
               .where("payments <> 0 or net <> 0"))
    so_far = Window.partitionBy("payment_date").orderBy("loaded_on")
    return changes.select(
        "payment_date", "loaded_on", F.sum("payments").over(so_far).alias("payment_count"),
        F.sum("net").over(so_far).cast("decimal(29,2)").alias("net_revenue"), F.col("net").cast("decimal(30,2)").alias("change"))


def mrr_movements(payments: DataFrame) -> DataFrame:
    """Recurring revenue per month and currency, and what moved it since the month before.

    An account is a customer in one currency.  Only months in which an account
    has revenue are kept; a month that follows without any is its churn.  So the
    work follows the payments, not accounts times months.
    """
    monthly = (payments.where("customer_id is not null and payment_date is not null")
               .groupBy("customer_id", "currency", F.trunc("payment_date", "MM").alias("month"))
               .agg(F.greatest(F.coalesce(F.sum("mrr_contribution"), F.lit(0)), F.lit(0)).cast(MONEY).alias("mrr")))
    account = Window.partitionBy("customer_id", "currency").orderBy("month")
    zero = F.lit(0).cast(MONEY)
    active = monthly.where("mrr > 0").withColumns({
        "last": F.lag(F.struct("month", "mrr")).over(account), "next": F.lead("month").over(account)})
    lasted = F.coalesce(F.col("last.month") == F.add_months("month", -1), F.lit(False))
    ended = F.col("next").isNull() | (F.col("next") > F.add_months("month", 1))
    rise = F.col("mrr") - F.when(lasted, F.col("last.mrr")).otherwise(zero)

    def moved(month, **amounts):
        names = ("opening", "new", "reactivated", "expansion", "contraction", "churned", "closing")
        return F.struct(month.alias("month"), *[amounts.get(n, zero).cast(MONEY).alias(n) for n in names],
                        amounts.get("accounts", F.lit(0)).alias("accounts"), amounts.get("lost", F.lit(0)).alias("lost"))

    here = moved(F.col("month"), closing=F.col("mrr"), opening=F.when(lasted, F.col("last.mrr")).otherwise(zero),
                 new=F.when(F.col("last").isNull(), rise).otherwise(zero),
                 reactivated=F.when(F.col("last").isNotNull() & ~lasted, rise).otherwise(zero),
                 expansion=F.when(lasted, F.greatest(rise, zero)).otherwise(zero),
                 contraction=F.when(lasted, F.greatest(-rise, zero)).otherwise(zero), accounts=lasted.cast("int"))
    gone = moved(F.add_months("month", 1), opening=F.col("mrr"), churned=F.col("mrr"), accounts=F.lit(1), lost=F.lit(1))
    moves = active.select("currency", F.inline(F.when(ended, F.array(here, gone)).otherwise(F.array(here))))
    # Every currency has a row for every month; there are few currencies.
    currencies = Window.partitionBy()
    spine = (monthly.groupBy("currency").agg(F.min("month").alias("first"), F.max("month").alias("last"))
             .select("currency", F.min("first").over(currencies).alias("first"), F.max("last").over(currencies).alias("last"))
             .select("currency", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")))
    rows = spine.select("currency", F.inline(F.array(moved(F.col("month")))), F.lit(True).alias("within")).unionByName(
        moves, allowMissingColumns=True)
    totals = rows.groupBy("month", "currency").agg(
        *[F.sum(c).cast(MONEY).alias(f"{c}_mrr") for c in
          ("opening", "new", "reactivated", "expansion", "contraction", "churned", "closing")],
        F.sum("accounts").alias("accounts"), F.sum("lost").alias("lost"), F.max("within").alias("within"))
    return totals.where("within").select(
        "month", "currency", "opening_mrr", "new_mrr", "reactivated_mrr", "expansion_mrr", "contraction_mrr",
        "churned_mrr", "closing_mrr", (12 * F.col("closing_mrr")).cast(MONEY).alias("arr"),
        F.try_divide(F.col("lost").cast("double"), F.col("accounts").cast("double")).alias("churn_rate"))


def contacts_of_payments(payments: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each payment with its contact: by customer id, else by the receipt email.

    ``payments`` have a revenue key, ``contacts`` one row per customer.  An
    email counts only if a single contact holds it.  Payments that need no email
    look up a key of their own, which no trimmed email equals, so they spread
    over the tasks of the join.
    """
    known = contacts.select("customer_id", F.col("customer_id").alias("contact_id"), "acquisition_channel")
    by_id = attach_contacts(payments.select("revenue_key", "payment_id", "net_revenue", "customer_id", "receipt_email"),
                            known, ("contact_id", "acquisition_channel"))
    holders = (contacts.where(F.col("email") != "").groupBy("email")
               .agg(F.count(F.lit(1)).alias("holders"), F.min("customer_id").alias("holder"),
                    F.min("acquisition_channel").alias("holder_channel"))
               .where("holders = 1").drop("holders"))
    wanted = F.when(F.col("contact_id").isNull(), F.lower(trim_ws("receipt_email")))
    rows = by_id.withColumn("email", F.coalesce(wanted, F.concat(F.lit(" "), "revenue_key"))).join(holders, "email", "left")
    return rows.select(
        "revenue_key", "payment_id", "net_revenue", F.coalesce("contact_id", "holder").alias("contact_id"),
        F.when(F.col("contact_id").isNotNull(), F.col("acquisition_channel")).otherwise(F.col("holder_channel"))
        .alias("acquisition_channel"),
        F.when(F.col("contact_id").isNotNull(), "customer_id").when(F.col("holder").isNotNull(), "receipt_email")
        .alias("matched_by"))
