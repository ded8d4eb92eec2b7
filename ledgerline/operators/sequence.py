"""Ordered per-key operations that stay parallel when one key holds most rows.

A window partitioned by the key alone sends all of a key's rows to one task.
These helpers partition by (key, bucket) instead, where the bucket is a
coarse function of the order column (for example its day), compute the
value locally, and fix up the first or last row of each bucket from a
per-bucket summary that is carried across buckets by a window over the
summaries only.  The summaries of one key hold one row per bucket, so a key
with many rows is spread over many tasks and its summary stays small.

``order`` must be unique within a key and ``bucket`` must not decrease as
``order`` grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _local(key: str, bucket: str, order: str | Column):
    return Window.partitionBy(key, bucket).orderBy(order)


def previous_value(df: DataFrame, key: str, order: str, bucket: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key in ``order``
    (NULL for the key's first row)."""
    w = _local(key, bucket, order)
    local = df.withColumns({name: F.lag(value).over(w), "__seq_first": F.row_number().over(w) == 1})
    last = df.groupBy(key, bucket).agg(F.max_by(value, order).alias("__seq_last"))
    carry = last.select(key, bucket, F.lag("__seq_last").over(Window.partitionBy(key).orderBy(bucket))
                        .alias("__seq_carry"))
    joined = local.join(carry, [key, bucket], "left")
    return joined.withColumn(name, F.when(F.col("__seq_first"), F.col("__seq_carry")).otherwise(F.col(name))) \
        .drop("__seq_first", "__seq_carry")


def next_value(df: DataFrame, key: str, order: str, bucket: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same key in ``order``
    (NULL for the key's last row)."""
    w = _local(key, bucket, order)
    last_w = Window.partitionBy(key, bucket).orderBy(F.col(order).desc())
    local = df.withColumns({name: F.lead(value).over(w), "__seq_last": F.row_number().over(last_w) == 1})
    first = df.groupBy(key, bucket).agg(F.min_by(value, order).alias("__seq_first_v"))
    carry = first.select(key, bucket, F.lead("__seq_first_v").over(Window.partitionBy(key).orderBy(bucket))
                         .alias("__seq_carry"))
    joined = local.join(carry, [key, bucket], "left")
    return joined.withColumn(name, F.when(F.col("__seq_last"), F.col("__seq_carry")).otherwise(F.col(name))) \
        .drop("__seq_last", "__seq_carry")


def last_marked(df: DataFrame, key: str, order: str, bucket: str, mark: str, value: str,
                name: str) -> DataFrame:
    """Add ``name``: ``value`` of the latest row at or before this one (same key,
    in ``order``) whose ``mark`` is true."""
    w = _local(key, bucket, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = F.when(F.col(mark), F.col(value))
    local = df.withColumn(name, F.last(marked, ignorenulls=True).over(w))
    per_bucket = df.groupBy(key, bucket).agg(F.max_by(marked, F.when(F.col(mark), F.col(order)))
                                             .alias("__seq_last_marked"))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, bucket, F.last("__seq_last_marked", ignorenulls=True).over(before)
                              .alias("__seq_carry"))
    joined = local.join(carry, [key, bucket], "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.col("__seq_carry"))).drop("__seq_carry")
