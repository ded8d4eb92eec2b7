"""Contract checks of the staged models and the model-build test stage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import quality, staging
from ledgerline.plans import contracts as C
from ledgerline.plans.inputs import Inputs
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import RAW_SCHEMAS, table_path

log = logging.getLogger(__name__)


def _staged(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    return inputs, inputs.staged_payments(), inputs.staged_contacts()


def contract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared columns and types of the staged models against what the stored files give."""
    return _schema_reports(spark, data_dir)


def _schema_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    pay = _stored_shape(spark, data_dir, "charge_loads", staging.stage_payments)
    con = _stored_shape(spark, data_dir, "contact_loads", staging.stage_contacts)
    return quality.schema_report(spark, pay, "stage_payments", C.PAYMENT_SCHEMA).unionByName(
        quality.schema_report(spark, con, "stage_contacts", C.CONTACT_SCHEMA))


def _stored_shape(spark: SparkSession, data_dir: str, table: str, stage) -> T.StructType:
    """The staged model's columns and types as the files of ``table`` allow them.

    Each raw column is followed to the staged columns made from it: a column
    that the files lack is missing from the model too, and one stored with
    another type than declared shows that type, whatever staging makes of it.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(data_dir, table)).schema.fields}
    model = stage(spark.createDataFrame([], RAW_SCHEMAS[table])).schema
    fields = []
    for field in model.fields:
        raw = C.RAW_COLUMN.get(field.name, field.name)
        declared = RAW_SCHEMAS[table][raw].dataType
        if raw in stored:
            fields.append(T.StructField(field.name, field.dataType if stored[raw] == declared or (
                isinstance(declared, T.DecimalType) and isinstance(stored[raw], T.DecimalType)) else stored[raw]))
    return T.StructType(fields)


def contract_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared not-null columns of the staged models, with no tolerance."""
    _, pay, con = _staged(spark, data_dir)
    return quality.not_null_report(pay, "stage_payments", C.PAYMENT_NOT_NULL).unionByName(
        quality.not_null_report(con, "stage_contacts", C.CONTACT_NOT_NULL))


def _unique_reports(inputs, staged_only: bool) -> DataFrame:
    reports = [quality.unique_report(inputs.staged_payments(), "stage_payments", "payment_id"),
               quality.unique_report(inputs.staged_contacts(), "stage_contacts", "customer_id")]
    if not staged_only:
        reports += [
            quality.unique_report(staging.clean_payments(inputs.charges()), "clean_payments", "payment_id"),
            quality.unique_report(staging.clean_contacts(inputs.contacts()), "clean_contacts", "customer_id")]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def contract_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key uniqueness before and after deduplication."""
    return _unique_reports(Inputs(spark, data_dir), staged_only=False)


def contract_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerated columns of the staged models outside their accepted values."""
    _, pay, con = _staged(spark, data_dir)
    return quality.accepted_values_report(pay, "stage_payments", C.PAYMENT_ACCEPTED).unionByName(
        quality.accepted_values_report(con, "stage_contacts", C.CONTACT_ACCEPTED))


def contract_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row rules: non-negative amounts, refunds within amounts, updates after creation."""
    _, pay, con = _staged(spark, data_dir)
    return quality.expression_report(pay, "stage_payments", C.PAYMENT_RULES).unionByName(
        quality.expression_report(con, "stage_contacts", C.CONTACT_RULES))


def assert_mrr_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rows with a negative MRR contribution; no rows means pass."""
    return quality.negative_mrr_rows(Inputs(spark, data_dir).revenue_mart())


def assert_customer_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose total MRR contribution is negative; no rows means pass."""
    return quality.negative_customer_mrr(Inputs(spark, data_dir).revenue_mart())


def model_test_report(spark: SparkSession, inputs: Inputs, mart: DataFrame) -> DataFrame:
    """Every contract check and assertion as (dataset, check, column_name, failing, total, passed).

    Each staged dataset is read by one aggregation for its not-null,
    accepted-value and rule checks and one grouping for key uniqueness; the
    mart by one aggregation for both assertions.
    """
    pay, con = inputs.staged_payments(), inputs.staged_contacts()
    schema = (_schema_reports(spark, inputs.data_dir)
              .select("dataset", F.lit("schema").alias("check"), "column_name",
                      F.when(F.col("passed"), 0).otherwise(1).cast("bigint").alias("failing_rows"),
                      F.lit(1).cast("bigint").alias("total_rows"), "passed"))
    rows = (quality.contract_report(pay, "stage_payments", C.PAYMENT_NOT_NULL, C.PAYMENT_ACCEPTED,
                                    C.PAYMENT_RULES)
            .unionByName(quality.contract_report(con, "stage_contacts", C.CONTACT_NOT_NULL,
                                                 C.CONTACT_ACCEPTED, C.CONTACT_RULES)))
    unique = _unique_reports(inputs, staged_only=True).select(
        "dataset", F.lit("unique").alias("check"), "column_name", "failing_rows", "total_rows", "passed")
    per_customer = mart.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("mrr_contribution") < 0).alias("negative_rows"),
        F.sum("mrr_contribution").alias("total_mrr"))
    mart_agg = per_customer.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("negative_rows"), F.lit(0)).cast("bigint").alias("__f0"),
        F.count_if(F.col("total_mrr") < 0).alias("__f1"))
    assertions = F.array(
        F.struct(F.lit("mrr_non_negative").alias("check"), F.col("__f0").alias("failing_rows")),
        F.struct(F.lit("customer_mrr_non_negative").alias("check"), F.col("__f1").alias("failing_rows")))
    asserted = mart_agg.select(F.lit("revenue_mart").alias("dataset"), "total_rows", F.inline(assertions)).select(
        "dataset", "check", F.lit(None).cast("string").alias("column_name"), "failing_rows", "total_rows",
        (F.col("failing_rows") == 0).alias("passed"))
    return rows.unionByName(unique).unionByName(asserted).unionByName(schema)


def contract_tests(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """The model-build test stage: all checks in one report.

    The run's folder keeps the report and, beside it, a one-row table ``status``:
    the build is failed when any check fails.  With ``fail_on_error`` a failed
    build also raises ``quality.CheckFailed``.
    """
    inputs = Inputs(spark, data_dir)
    folder = new_run_dir(spark, "model-tests")
    return recorded_tests(model_test_report(spark, inputs, inputs.revenue_mart()), folder, fail_on_error)


def recorded_tests(report: DataFrame, folder: str, fail_on_error: bool = False) -> DataFrame:
    """Write a test report and the build status that follows from it; return the written report."""
    spark = report.sparkSession
    report.write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    failed = F.count_if(~F.col("passed"))
    status = report.agg(F.when(failed > 0, "failed").otherwise("succeeded").alias("status"), failed.alias("failed_checks"))
    status.write.parquet(f"{folder}/status")
    outcome = spark.read.parquet(f"{folder}/status").first()
    log.log(logging.ERROR if outcome.failed_checks else logging.INFO,
            "model build %s: %d failed checks, see %s", outcome.status, outcome.failed_checks, folder)
    if fail_on_error:
        quality.require_passed(report, "model tests")
    return report
