"""Revenue fact rows and customer dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import surrogate_key

CONTACT_ATTRIBUTES = ("email", "acquisition_channel", "country", "lifecycle_stage")

REVENUE_MART_COLUMNS = (
    "revenue_key", "payment_id", "customer_id", "email", "acquisition_channel", "country",
    "lifecycle_stage", "payment_date", "currency", "status", "is_paid", "is_refunded",
    "amount", "amount_refunded", "net_revenue", "mrr_contribution", "created_at",
    "_partition_date",
)

# Attributes whose change makes a new customer version.
TRACKED_ATTRIBUTES = ("lifecycle_stage", "lead_status", "acquisition_channel", "country")

DIMENSION_COLUMNS = (
    "customer_surrogate_key", "customer_id", "email", "first_name", "last_name", "company",
    "lifecycle_stage", "lead_status", "acquisition_channel", "country", "city", "owner_id",
    "attributes_hash", "created_at", "valid_from", "valid_to", "is_current", "built_at",
)


def with_revenue_measures(payments: DataFrame) -> DataFrame:
    """Add payment_date (UTC date), net_revenue and mrr_contribution.

    net_revenue is amount minus refunds for every status; MRR counts the full
    amount of a succeeded, not fully refunded charge (a NULL flag gives 0).
    """
    mrr = F.when((F.col("status") == "succeeded") & (F.col("is_refunded") == F.lit(False)),
                 F.col("amount")).otherwise(F.lit(0))
    return payments.withColumns({
        "payment_date": F.to_date("created_at"),
        "net_revenue": F.col("amount") - F.col("amount_refunded"),
        "mrr_contribution": mrr.cast("decimal(18,2)"),
    })


def revenue_measures(payments: DataFrame) -> DataFrame:
    """payment_id with its payment_date, net_revenue and mrr_contribution."""
    return with_revenue_measures(payments).select(
        "payment_id", "payment_date", "net_revenue", "mrr_contribution")


def attach_contacts(payments: DataFrame, contacts: DataFrame,
                    attributes: tuple[str, ...] = CONTACT_ATTRIBUTES) -> DataFrame:
    """Left-join each payment to its contact's attributes (many to one).

    Guest payments (NULL customer_id) can never match, so they bypass the join
    instead of all hashing to one shuffle partition; they keep NULL
    attributes.  Paying customers go through an equi-join that adaptive
    execution turns into a broadcast when the measured contact side is small,
    and splits when one customer's partition is skewed.
    """
    right = contacts.select("customer_id", *attributes)
    known = payments.where(F.col("customer_id").isNotNull()).join(right, "customer_id", "left")
    guests = payments.where(F.col("customer_id").isNull()).withColumns(
        {a: F.lit(None).cast(contacts.schema[a].dataType) for a in attributes})
    return known.unionByName(guests)


def revenue_mart(payments: DataFrame, contacts: DataFrame) -> DataFrame:
    """Revenue fact rows: staged payments with measures and the latest contact.

    ``payments`` are staged payments and ``contacts`` staged contacts (one row
    per customer_id), so the row count equals the payments'.
    """
    # Derived after the join, so that its shuffle does not carry them.
    return with_revenue_measures(attach_contacts(payments, contacts)).withColumn(
        "revenue_key", surrogate_key("payment_id")).select(*REVENUE_MART_COLUMNS)


def with_attribute_hash(contacts: DataFrame) -> DataFrame:
    """Add the key of the tracked attributes, whose change makes a new customer version."""
    return contacts.withColumn("attributes_hash", surrogate_key(*TRACKED_ATTRIBUTES))


def customer_versions(staged_contacts: DataFrame, built_at) -> DataFrame:
    """One never-closed version row per staged contact, keyed by customer and
    attribute hash (the dimension as the daily model writes it)."""
    return (with_attribute_hash(staged_contacts)
            .withColumn("customer_surrogate_key", surrogate_key("customer_id", "attributes_hash"))
            .withColumns({
                "valid_from": F.col("updated_at"),
                "valid_to": F.lit(None).cast("timestamp"),
                "is_current": F.lit(True),
                "built_at": F.lit(built_at).cast("timestamp"),
            })
            .select(*DIMENSION_COLUMNS))
