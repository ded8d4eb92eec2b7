"""Jobs that remove personal data from everything this library stores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import erasure, history, tables as tbl
from ledgerline.operators.live_tables import LiveTable
from ledgerline.plans.inputs import Inputs
from ledgerline.plans.nightly_tables import BUCKET, BUCKETS
from ledgerline.plans.params import LAST_RUN, RUN_TS
from ledgerline.plans.revenue_tables import mart_from, revenue_table
from ledgerline.session import new_run_dir

log = logging.getLogger(__name__)

RAW_PERSONAL = {
    "contact_loads": ("email", "first_name", "last_name", "phone", "company"),
    "charge_loads": ("receipt_email", "description"),
}
DERIVED_PERSONAL = {
    "revenue_mart": ("email",),
    "customer_history": ("email", "first_name", "last_name", "company"),
}


def stored_tables(spark: SparkSession, root: str) -> dict[str, LiveTable]:
    """The stored tables under ``root`` that hold personal data, by name."""
    return {"contact_loads": LiveTable(spark, f"{root}/contact_loads", "_partition_date"),
            "charge_loads": LiveTable(spark, f"{root}/charge_loads", "_partition_date"),
            "revenue_mart": revenue_table(spark, f"{root}/revenue_mart"),
            "customer_history": LiveTable(spark, f"{root}/customer_history", BUCKET)}


def erase_from_all(tables: dict[str, LiveTable], snapshot_date=LAST_RUN) -> tuple[DataFrame, dict[str, list]]:
    """Erase the customers missing from a full snapshot from every stored table.

    Returns their ids and the partitions written again per table.  The raw
    tables go first, so a table rebuilt from them later cannot bring values back.
    """
    deleted = tbl.cut_lineage(erasure.deleted_customers(tables["contact_loads"].read(), snapshot_date))
    changed = {name: erasure.erase(tables[name], deleted, columns)
               for name, columns in (RAW_PERSONAL | DERIVED_PERSONAL).items()}
    for name, parts in changed.items():
        log.info("erased deleted customers from %d partitions of %s", len(parts), name)
    return deleted, changed


def erase_deleted_customers(spark: SparkSession, data_dir: str, snapshot_date=LAST_RUN, run_ts=RUN_TS,
                            root: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Erase the personal data of customers deleted from the CRM; their payments keep counting.

    Stores the raw tables, the revenue table and the customer history under
    ``root`` and erases from all four.  Returns, per raw table and load date, the
    rows, the rows of deleted customers and the personal values left.
    """
    inputs = Inputs(spark, data_dir)
    tables = stored_tables(spark, root or new_run_dir(spark, "erasure"))
    tables["contact_loads"].replace(inputs.contacts())
    tables["charge_loads"].replace(inputs.charges())
    charges, contacts = tables["charge_loads"].read(), tables["contact_loads"].read()
    tables["revenue_mart"].replace(mart_from(charges, contacts))
    tables["customer_history"].replace(
        history.contact_history(contacts, run_ts).withColumn(BUCKET, tbl.key_bucket("customer_id", buckets)))
    deleted, _ = erase_from_all(tables, snapshot_date)
    first, second = [erasure.remaining_values(tables[name].read(), deleted, columns)
                     .select(F.lit(name).alias("table_name"), "*") for name, columns in RAW_PERSONAL.items()]
    return first.unionByName(second)
