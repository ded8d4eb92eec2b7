"""Reading embedding columns into numpy inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column | str) -> Column:
    """True for a vector that is not NULL or empty and holds only finite numbers."""
    column = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce((F.size(column) > 0) & ~bad, F.lit(False))


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """The vectors of a pandas column as rows of doubles."""
    return np.array(column.tolist(), np.float64).reshape(len(column), width)


def sampled_rows(df: DataFrame, id_col: str, rows: int, total: int) -> DataFrame:
    """About ``rows`` of ``total`` rows, never more than twice as many, chosen by a hash of the id."""
    kept = df if total <= rows else df.where(
        F.pmod(F.xxhash64(F.lit(11), id_col), F.lit(1 << 30)) < F.lit(int((1 << 30) * rows / total)))
    return kept.limit(2 * rows)
