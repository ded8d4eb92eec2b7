"""Column expressions shared by the jobs; all are built-in Spark functions."""

from ledgerline.functions.channels import CHANNEL_CODES, REPORTING_CHANNELS, map_channel
from ledgerline.functions.keys import NULL_SENTINEL, surrogate_key
from ledgerline.functions.text import parse_iso_utc, trim_ws
from ledgerline.functions.money import minor_to_major

__all__ = [
    "CHANNEL_CODES",
    "REPORTING_CHANNELS",
    "NULL_SENTINEL",
    "map_channel",
    "minor_to_major",
    "parse_iso_utc",
    "surrogate_key",
    "trim_ws",
]
