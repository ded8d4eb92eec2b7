"""Recoding of raw analytics-source codes into reporting channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw analytics-source code (lower-cased) -> reporting channel.  Any other value,
# NULL included, is reported as "other".
CHANNEL_CODES = {
    "organic_search": "organic_search",
    "paid_search": "paid_search",
    "social": "social_media",
    "email_marketing": "email",
    "direct_traffic": "direct",
    "referrals": "referral",
}

# The seven reporting channels accepted by the contact contract.
REPORTING_CHANNELS = (
    "organic_search",
    "paid_search",
    "social_media",
    "email",
    "direct",
    "referral",
    "other",
)


def map_channel(col: Column | str) -> Column:
    """Case-insensitive recode; white space is kept, so ``' social'`` is other."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    expr = None
    for raw, channel in CHANNEL_CODES.items():
        expr = (F.when(c == raw, F.lit(channel)) if expr is None
                else expr.when(c == raw, F.lit(channel)))
    return expr.otherwise(F.lit("other"))
