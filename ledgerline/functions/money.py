"""Money conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def minor_to_major(col: Column | str) -> Column:
    """Minor units (cents) to an exact ``decimal(18,2)`` of major units.

    Every currency is divided by 100, as the payment source does.  The
    division is done in decimals, so no floating-point rounding occurs.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
