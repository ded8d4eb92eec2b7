"""Staging models: cleaned raw rows and the latest version of each key.

``clean_*`` keep every raw row (repeats included) and only cast and tidy;
``stage_*`` reduce them to one row per business key.  Both are lazy plans, so a
downstream filter or projection is pushed into the raw Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import map_channel, parse_iso_utc, trim_ws
from ledgerline.operators.dedup import greatest_first, latest_per_key

PAYMENT_COLUMNS = (
    "payment_id", "customer_id", "amount", "amount_refunded", "currency", "status",
    "is_paid", "is_refunded", "description", "receipt_email", "failure_code",
    "failure_message", "created_at", "_partition_date", "_loaded_at",
)

CONTACT_COLUMNS = (
    "customer_id", "email", "first_name", "last_name", "phone", "company",
    "lifecycle_stage", "lead_status", "country", "city", "acquisition_channel",
    "owner_id", "created_at", "updated_at", "_partition_date", "_loaded_at",
)

CHARGE_LOAD_COLUMNS = (
    "payment_id", "customer_id", "amount", "amount_refunded", "currency", "status",
    "paid", "refunded", "description", "receipt_email", "failure_code",
    "failure_message", "created_at", "source_name", "_partition_date", "_loaded_at",
)

LOAD_ORDER = ("_loaded_at", "_partition_date")


def _tie_break(key: str, first: tuple[str, ...], columns: tuple[str, ...]) -> list[str]:
    """``first`` then every other column in column order, skipping the key."""
    rest = [c for c in columns if c != key and c not in first]
    return list(first) + rest


def clean_payments(charges: DataFrame) -> DataFrame:
    """Cast and tidy raw charges: currency upper, status lower, epoch to timestamp."""
    return charges.select(
        "payment_id", "customer_id", "amount", "amount_refunded",
        F.upper("currency").alias("currency"),
        F.lower("status").alias("status"),
        F.col("paid").alias("is_paid"),
        F.col("refunded").alias("is_refunded"),
        "description", "receipt_email", "failure_code", "failure_message",
        F.timestamp_seconds("created_at").alias("created_at"),
        "_partition_date", "_loaded_at",
    )


def version_order() -> list[str]:
    """The columns by which staging picks a payment's version: the greatest row wins, NULLs lowest."""
    return _tie_break("payment_id", LOAD_ORDER, PAYMENT_COLUMNS)


def latest_load(df: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """The row of each key from the latest load; ties by partition date, then by
    the greatest value of each remaining column in ``columns`` order."""
    order = greatest_first(_tie_break(key, LOAD_ORDER, columns))
    return latest_per_key(df, [key], order)


def stage_payments(charges: DataFrame) -> DataFrame:
    """Staged payments: the latest loaded version of each cleaned charge."""
    return latest_load(clean_payments(charges), "payment_id", PAYMENT_COLUMNS)


def latest_payment(charges: DataFrame) -> DataFrame:
    """The latest load of each raw charge, uncleaned, for auditing reruns."""
    return latest_load(charges.select(*CHARGE_LOAD_COLUMNS), "payment_id", CHARGE_LOAD_COLUMNS)


def clean_contacts(contacts: DataFrame) -> DataFrame:
    """Tidy raw contacts.

    Email is trimmed then lower-cased; names trimmed; stage, lead status,
    country and city lower-cased but not trimmed; the channel recoded; both
    times parsed from strict ISO-8601 UTC text (anything else is NULL).
    """
    return contacts.select(
        "customer_id",
        F.lower(trim_ws("email")).alias("email"),
        trim_ws("first_name").alias("first_name"),
        trim_ws("last_name").alias("last_name"),
        "phone", "company",
        F.lower("lifecycle_stage").alias("lifecycle_stage"),
        F.lower("lead_status").alias("lead_status"),
        F.lower("country").alias("country"),
        F.lower("city").alias("city"),
        map_channel("acquisition_channel").alias("acquisition_channel"),
        "owner_id",
        parse_iso_utc("created_at").alias("created_at"),
        parse_iso_utc("updated_at").alias("updated_at"),
        "_partition_date", "_loaded_at",
    )


CONTACT_ORDER = ("updated_at", "_loaded_at", "_partition_date")


def latest_update(cleaned: DataFrame) -> DataFrame:
    """One row per customer: the newest source update, NULL update times last,
    then the latest load, then the greatest remaining column values."""
    order = greatest_first(_tie_break("customer_id", CONTACT_ORDER, CONTACT_COLUMNS))
    return latest_per_key(cleaned, ["customer_id"], order)


def stage_contacts(contacts: DataFrame) -> DataFrame:
    """Staged contacts: the latest source update of each cleaned contact."""
    return latest_update(clean_contacts(contacts))


def channel_codes(contacts: DataFrame) -> DataFrame:
    """Each distinct raw analytics-source code with its reporting channel."""
    return (contacts.select(F.col("acquisition_channel").alias("raw_channel")).distinct()
            .select("raw_channel", map_channel("raw_channel").alias("acquisition_channel")))
