"""Publishing a rebuilt table only if its stored files keep the contract."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerline.operators import quality
from ledgerline.operators.live_tables import LiveTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """Whether a build was published, the declared columns it lacks or has mistyped, and its name."""

    published: bool
    failed_columns: list[str]
    build: str


def publish_checked(table: LiveTable, rows: DataFrame, declared: Sequence[tuple[str, str]]) -> Publication:
    """Store ``rows`` as a build of ``table`` and publish it if its files hold every declared column.

    The check reads the columns and types of the stored files, so it sees what
    readers would get.  A refused build stays where it was stored, for
    inspection; an alert naming its faults is logged and added to the table's
    ``alerts``, and readers keep the last good build.  Extra columns are allowed.
    """
    build = table.store(rows)
    stored = table.stored_schema(build)
    faults = [column for column, want in declared if not quality.has_type(stored, column, want)]
    if not faults:
        table.publish(build, stored)
        return Publication(True, faults, build)
    log.error("build %s of %s was refused for the columns %s", build, table.path, ", ".join(faults))
    (table.spark.createDataFrame([(build, faults)], "build string, failed_columns array<string>")
     .coalesce(1).write.mode("append").parquet(f"{table.path}/alerts"))
    return Publication(False, faults, build)
