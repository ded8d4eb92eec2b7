"""Shop orders from landed pages to daily counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import preload, tables as tbl
from ledgerline.operators.dedup import latest_per_key
from ledgerline.plans.contracts import NULL_RATE_LIMIT, REQUIRED_COLUMNS
from ledgerline.plans.inputs import Inputs
from ledgerline.session import new_run_dir
from ledgerline.sources import pages as pg

log = logging.getLogger(__name__)

SOURCE = "shopify"


def load_orders(pages: DataFrame, root: str) -> DataFrame:
    """Land the orders of every run date that passes its checks; return the raw orders.

    Raw orders lie in one folder per run date, which a repeated load replaces.
    Refused run dates load nothing and are listed with their reasons in
    ``refused``; they do not stop the others.
    """
    spark = pages.sparkSession
    pages = pages.where(F.col("source_name") == SOURCE)
    unhealthy = pg.source_health(pages).where(~F.col("healthy")).select("run_date", "reason")
    failing = preload.failure_messages(preload.batch_profiles(pages, {SOURCE: REQUIRED_COLUMNS[SOURCE]}), NULL_RATE_LIMIT)
    refused = unhealthy.unionByName(failing.select("run_date", F.col("message").alias("reason")))
    refused.write.mode("overwrite").parquet(f"{root}/refused")
    refused = spark.read.schema(refused.schema).parquet(f"{root}/refused")
    for row in refused.groupBy("run_date").agg(F.array_join(F.collect_list("reason"), "; ").alias("why")).collect():
        log.warning("orders of %s are not loaded: %s", row.run_date, row.why)
    orders = pg.counted_records(pages, SOURCE).drop("extract_id").join(refused, "run_date", "left_anti")
    tbl.append_partitioned(orders.withColumn("_partition_date", F.col("run_date")), f"{root}/orders", replace=True)
    return tbl.raw_table(spark, None, f"{root}/orders", orders.schema)


def stage_orders(orders: DataFrame) -> DataFrame:
    """The last delivered row of each order, its currency in upper case."""
    newest = [F.col(c).desc() for c in ("run_date", "page_id", "record_index")]
    return latest_per_key(orders, ["order_id"], newest).withColumn("currency", F.upper("currency"))


def daily_orders(staged: DataFrame) -> DataFrame:
    """Orders and their value per creation day and currency."""
    return staged.groupBy(F.to_date("created_at").alias("order_date"), "currency").agg(
        F.count("*").alias("orders"), F.sum("total_price").cast("decimal(28,2)").alias("order_value"))


def shop_orders_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all landed shop orders that pass their checks and count them per day and currency."""
    return daily_orders(stage_orders(load_orders(Inputs(spark, data_dir).pages(), root or new_run_dir(spark, "orders"))))
