"""Raw table schemas and readers.

Raw tables are read with their declared schema, so a file written with a
drifted schema fails loudly instead of changing the meaning of a column, and
no schema inference is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHARGE_LOADS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("amount_refunded", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("paid", T.BooleanType()),
    T.StructField("refunded", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("receipt_email", T.StringType()),
    T.StructField("failure_code", T.StringType()),
    T.StructField("failure_message", T.StringType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("_partition_date", T.DateType()),
    T.StructField("_loaded_at", T.TimestampType()),
])

CONTACT_LOADS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "customer_id", "email", "first_name", "last_name", "phone", "company",
        "lifecycle_stage", "lead_status", "country", "city", "acquisition_channel",
        "owner_id", "created_at", "updated_at", "source_name")]
    + [T.StructField("_partition_date", T.DateType()),
       T.StructField("_loaded_at", T.TimestampType())]
)

LANDED_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("extract_id", T.StringType()),
    T.StructField("request_cursor", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The responses that each extraction says it landed.
LANDING_MANIFEST_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("extract_id", T.StringType()),
    T.StructField("closed_at", T.TimestampType()),
])

RAW_SCHEMAS = {
    "charge_loads": CHARGE_LOADS_SCHEMA,
    "contact_loads": CONTACT_LOADS_SCHEMA,
    "landed_pages": LANDED_PAGES_SCHEMA,
    "landing_manifest": LANDING_MANIFEST_SCHEMA,
}

# Raw table of each source that lands records.
RAW_TABLE_OF_SOURCE = {"stripe": "charge_loads", "hubspot": "contact_loads"}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of the data folder; raw tables with their declared schema."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def charge_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw charge table of a data folder."""
    return read_table(spark, data_dir, "charge_loads")


def contact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw contact table of a data folder."""
    return read_table(spark, data_dir, "contact_loads")


def landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed API responses of a data folder."""
    return read_table(spark, data_dir, "landed_pages")
