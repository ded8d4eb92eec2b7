"""Text clean-up and timestamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends by trim_ws: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"

# The only accepted time text: YYYY-MM-DDTHH:MM:SS, an optional fraction of 1 to 9
# digits, then a literal Z (UTC).
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]'Z'"


def trim_ws(col: Column | str) -> Column:
    """Remove spaces, tabs, CR and LF at both ends (``trim`` removes spaces only)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def parse_iso_utc(col: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.f{1,9}]Z`` as a UTC timestamp, else NULL.

    Offsets (``+02:00``), bare dates and junk give NULL, as does an impossible
    calendar date.  The session zone must be UTC (see ``session.use_utc``).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(c, F.lit(ISO_UTC_FORMAT)))
