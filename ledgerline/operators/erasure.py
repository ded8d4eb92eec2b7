"""Erasing the personal data of deleted customers from stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import tables as tbl
from ledgerline.operators.live_tables import LiveTable
from ledgerline.operators.marts import attach_contacts

DELETED = "__deleted"


def deleted_customers(contacts: DataFrame, snapshot_date) -> DataFrame:
    """The ids of contacts that the full snapshot of ``snapshot_date`` no longer holds."""
    present = F.max(F.col("_partition_date") == F.lit(snapshot_date).cast("date"))
    return contacts.groupBy("customer_id").agg(present.alias("present")).where("not present").select("customer_id")


def _looked_up(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    marked = attach_contacts(rows, deleted.withColumn(DELETED, F.lit(True)), (DELETED,))
    return marked.withColumn(DELETED, F.coalesce(DELETED, F.lit(False)))


def mark_deleted(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """Add whether each row belongs to one of the ``deleted`` customers; rows without a customer do not."""
    others = tbl.surely_not_among(rows, "customer_id", deleted).withColumn(DELETED, F.lit(False))
    return _looked_up(tbl.possibly_among(rows, "customer_id", deleted), deleted).unionByName(others)


def erase(table: LiveTable, deleted: DataFrame, columns: Sequence[str]) -> list:
    """Set ``columns`` to NULL in the rows of ``deleted`` customers; return the partitions written again.

    Only partitions that still hold such a value are written, so erasing again
    changes nothing.  All rows and all other values stay.  The folders that were
    replaced keep the old values until they are removed from storage: the
    erasure is complete only then.
    """
    rows = table.read()
    filled = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
    holding = tbl.among(rows.where(filled & F.col("customer_id").isNotNull()), "customer_id", deleted)
    parts = [r[0] for r in holding.select(table.partition_col).distinct().collect()]
    if parts:
        old = rows.where(tbl.in_values(table.partition_col, parts))
        marked = _looked_up(tbl.possibly_among(old, "customer_id", deleted), deleted)
        cleared = marked.withColumns({c: F.when(~F.col(DELETED), F.col(c)) for c in columns}).select(*rows.columns)
        build = table.store_changed(parts, cleared, tbl.surely_not_among(old, "customer_id", deleted))
        table.publish(build, rows.schema, parts)
    return parts


def remaining_values(rows: DataFrame, deleted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per load date: rows, rows of ``deleted`` customers, and values left in ``columns`` over all rows."""
    values = reduce(lambda a, b: a + b, [F.count(c) for c in columns])
    return mark_deleted(rows, deleted).groupBy("_partition_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(DELETED).alias("deleted_rows"), values.alias("personal_values"))
