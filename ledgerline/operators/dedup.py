"""Top-1 per key: keep the best row of each key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def greatest_first(cols: Sequence[str]) -> list[Column]:
    """Sort expressions putting the greatest value first and NULLs last."""
    return [F.col(c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order``; NULL keys form one group.

    ``row_number() = 1`` over a key partition is planned as a partial
    ``WindowGroupLimit`` before the shuffle and a final one after it, so every
    map task already reduces each key to a single row.  A hot key therefore
    ships one row per task, not all of its rows.  ``order`` should be total
    (end with every remaining column) so the result is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
