"""Stored daily revenue totals that follow a maintained revenue table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import metrics, tables as tbl
from ledgerline.operators.live_tables import LiveTable

MONTH = "_month"
KEY = ("payment_date", "currency")


def _totals(revenue: DataFrame) -> DataFrame:
    # Every revenue row has a key, also that of payments without an id.
    return metrics.succeeded_totals(revenue, KEY, key="revenue_key")


class DailyTotals:
    """Number and sums of succeeded payments per day and currency, stored at ``path``.

    Only days whose revenue rows changed are added up again, each from its own
    folder of ``revenue``, so renewing them twice changes nothing.
    """

    def __init__(self, revenue: LiveTable, path: str):
        self.revenue = revenue
        self.stored = LiveTable(revenue.spark, path, MONTH)

    def _with_month(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn(MONTH, F.date_format("payment_date", "yyyyMM").cast("int"))

    def build(self) -> None:
        """Add up all days."""
        self.stored.replace(self._with_month(_totals(self.revenue.read())))

    def refresh(self, days: Sequence) -> None:
        """Add up the given days again; a day that lost its last payment keeps a row without sums."""
        if not days:
            return
        totals = _totals(self.revenue.read().where(tbl.in_values("payment_date", days)))
        listed = self.revenue.spark.createDataFrame([(d,) for d in days], "day date")
        rows = listed.join(totals, F.col("day").eqNullSafe(F.col("payment_date")), "left").withColumn("payment_date", F.col("day"))
        self.stored.merge(self._with_month(rows.select(*totals.columns)), "payment_date", unique=False)

    def read(self) -> DataFrame:
        """The totals of all days that have payments."""
        return self.stored.read().drop(MONTH).where(F.col("payment_count").isNotNull())
