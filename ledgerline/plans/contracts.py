"""Data contracts of the staged models and the pre-load requirements of each source."""

from ledgerline.functions.channels import REPORTING_CHANNELS

# Declared columns and types; "numeric" accepts any decimal.
PAYMENT_SCHEMA = (
    ("payment_id", "string"), ("amount", "numeric"), ("amount_refunded", "numeric"),
    ("currency", "string"), ("status", "string"), ("is_paid", "boolean"),
    ("is_refunded", "boolean"), ("created_at", "timestamp"),
)
CONTACT_SCHEMA = (
    ("customer_id", "string"), ("email", "string"), ("lifecycle_stage", "string"),
    ("acquisition_channel", "string"), ("created_at", "timestamp"), ("updated_at", "timestamp"),
)

# Staged columns made from a raw column of another name.
RAW_COLUMN = {"is_paid": "paid", "is_refunded": "refunded"}

PAYMENT_NOT_NULL = ("payment_id", "amount", "amount_refunded", "currency", "status", "is_paid",
                    "is_refunded", "created_at")
CONTACT_NOT_NULL = ("customer_id", "email", "created_at")

PAYMENT_STATUSES = ("succeeded", "pending", "failed")
LIFECYCLE_STAGES = ("subscriber", "lead", "marketingqualifiedlead", "salesqualifiedlead",
                    "opportunity", "customer", "evangelist", "other")
PAYMENT_ACCEPTED = {"status": PAYMENT_STATUSES}
CONTACT_ACCEPTED = {"lifecycle_stage": LIFECYCLE_STAGES, "acquisition_channel": REPORTING_CHANNELS}

PAYMENT_RULES = {
    "amount_non_negative": "amount >= 0",
    "refund_not_exceeds_charge": "amount_refunded <= amount",
}
CONTACT_RULES = {
    "updated_at_after_created_at": "updated_at >= created_at or updated_at is null",
}

# Columns every batch of a source must carry, each at most NULL_RATE_LIMIT null.
REQUIRED_COLUMNS = {
    "stripe": ("payment_id", "amount", "currency", "status", "created_at"),
    "hubspot": ("customer_id", "email", "created_at"),
    "shopify": ("order_id", "total_price", "created_at"),
}
NULL_RATE_LIMIT = 0.05
