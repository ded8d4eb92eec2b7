"""Deterministic text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands in for NULL inside a key, so (a, NULL) and (NULL, a) differ.
NULL_SENTINEL = "__null__"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values as text, NULL as ``__null__``, joined by ``-``."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_SENTINEL))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
