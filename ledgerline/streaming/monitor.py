"""Streaming load monitor: rows, distinct keys and last load time per source and load date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import CHARGE_LOADS_SCHEMA, CONTACT_LOADS_SCHEMA
from ledgerline.session import use_utc
from ledgerline.streaming.files import file_stream, run_until_caught_up

# Business key of each raw table.
KEYS = {"stripe": ("payment_id", CHARGE_LOADS_SCHEMA), "hubspot": ("customer_id", CONTACT_LOADS_SCHEMA)}


class OverwriteSink:
    """``foreachBatch`` step replacing a small result table with the complete aggregate."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path)


def _loads(spark: SparkSession, landings: dict[str, str]) -> DataFrame:
    """Both raw streams as (source_name, _partition_date, key, _loaded_at)."""
    streams = []
    for source, path in landings.items():
        key, schema = KEYS[source]
        streams.append(file_stream(spark, path, schema).select(
            F.lit(source).alias("source_name"), "_partition_date", F.col(key).alias("key"), "_loaded_at"))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def load_monitor_stream(spark: SparkSession, landings: dict[str, str], state_dir: str,
                        checkpoint_dir: str, state_partitions: int | None = None) -> DataFrame:
    """Run the monitor over every file landed so far and return its table.

    Two streaming queries with built-in state: row counts and last load time
    per (source, load date), and distinct keys counted after streaming
    de-duplication of (source, load date, key).  ``state_partitions`` sets the
    number of state parts for these streams only (in a child session); the
    checkpoint fixes it at the first run.
    """
    if state_partitions:
        spark = spark.newSession()
        use_utc(spark)
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    totals = _loads(spark, landings).groupBy("source_name", "_partition_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max("_loaded_at").alias("last_loaded_at"))
    keys = (_loads(spark, landings).where(F.col("key").isNotNull())
            .dropDuplicates(["source_name", "_partition_date", "key"])
            .groupBy("source_name", "_partition_date").agg(F.count(F.lit(1)).alias("distinct_keys")))
    for name, df in (("totals", totals), ("keys", keys)):
        query = (df.writeStream.outputMode("complete").foreachBatch(OverwriteSink(f"{state_dir}/{name}"))
                 .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                 .trigger(availableNow=True).start())
        run_until_caught_up(query)
    t = spark.read.parquet(f"{state_dir}/totals")
    k = spark.read.parquet(f"{state_dir}/keys")
    return (t.join(k, ["source_name", "_partition_date"], "left")
            .select("source_name", "_partition_date", F.col("rows").cast("bigint").alias("rows"),
                    F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
                    "last_loaded_at"))
