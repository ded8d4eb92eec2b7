"""Data-contract checks and assertions.

Each check returns a small report DataFrame with failing and total row
counts; checks of one dataset share a single aggregation pass.  A report is
data: the gate that fails a build is ``require_passed``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_COLUMNS = ("dataset", "column_name", "failing_rows", "total_rows", "passed")


class CheckFailed(RuntimeError):
    """Raised by a gate when a report holds failing rows."""


def _unpivot(agg_row: DataFrame, dataset: str, name_col: str, names: Sequence[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(f"__f{i}").alias("failing_rows"))
                     for i, n in enumerate(names)])
    return (agg_row.select(F.lit(dataset).alias("dataset"), "total_rows", F.inline(rows))
            .select("dataset", name_col, "failing_rows", "total_rows",
                    (F.col("failing_rows") == 0).alias("passed")))


def _count_failures(df: DataFrame, failures: Sequence) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count_if(f).alias(f"__f{i}") for i, f in enumerate(failures)])


def has_type(schema: T.StructType, column: str, want: str) -> bool:
    """Whether a schema has a column with the declared type; ``numeric`` accepts any decimal."""
    kind = next((f.dataType for f in schema.fields if f.name == column), None)
    return isinstance(kind, T.DecimalType) if want == "numeric" else kind is not None and kind.simpleString() == want


def schema_report(spark: SparkSession, schema: T.StructType, dataset: str,
                  declared: Sequence[tuple[str, str]]) -> DataFrame:
    """Declared column names and types against a schema; undeclared columns are allowed."""
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = [(dataset, name, want, actual.get(name), has_type(schema, name, want)) for name, want in declared]
    return spark.createDataFrame(
        rows, "dataset string, column_name string, declared_type string, actual_type string, passed boolean")


def not_null_report(df: DataFrame, dataset: str, columns: Sequence[str]) -> DataFrame:
    """NULL values of each declared not-null column; no tolerance."""
    return _unpivot(_count_failures(df, [F.col(c).isNull() for c in columns]),
                    dataset, "column_name", columns)


def unique_report(df: DataFrame, dataset: str, key: str) -> DataFrame:
    """Rows whose non-null key occurs more than once; NULL keys are not counted."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    agg = counts.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("__n") > 1), F.col("__n"))),
                   F.lit(0)).cast("bigint").alias("__f0"))
    return _unpivot(agg, dataset, "column_name", [key])


def accepted_values_report(df: DataFrame, dataset: str,
                           accepted: Mapping[str, Sequence[str]]) -> DataFrame:
    """Non-null values outside the accepted set; exact match, NULL passes."""
    names = list(accepted)
    failures = [F.col(c).isNotNull() & ~F.col(c).isin(list(accepted[c])) for c in names]
    return _unpivot(_count_failures(df, failures), dataset, "column_name", names)


def expression_report(df: DataFrame, dataset: str, rules: Mapping[str, str]) -> DataFrame:
    """Rows where a rule is false; a NULL result passes."""
    names = list(rules)
    failures = [F.coalesce(~F.expr(rules[r]), F.lit(False)) for r in names]
    return _unpivot(_count_failures(df, failures), dataset, "rule", names)


def contract_report(df: DataFrame, dataset: str, not_null: Sequence[str],
                    accepted: Mapping[str, Sequence[str]], rules: Mapping[str, str]) -> DataFrame:
    """Not-null, accepted-value and row-rule checks of one dataset in a single pass.

    Rows: (dataset, check, column_name, failing_rows, total_rows, passed), with
    check 'not_null' or 'accepted_values' per column, or the rule name with
    column_name NULL.
    """
    checks = ([("not_null", c, F.col(c).isNull()) for c in not_null]
              + [("accepted_values", c, F.col(c).isNotNull() & ~F.col(c).isin(list(v)))
                 for c, v in accepted.items()]
              + [(r, None, F.coalesce(~F.expr(e), F.lit(False))) for r, e in rules.items()])
    agg = _count_failures(df, [cond for _, _, cond in checks])
    rows = F.array(*[F.struct(F.lit(check).alias("check"), F.lit(col).cast("string").alias("column_name"),
                              F.col(f"__f{i}").alias("failing_rows"))
                     for i, (check, col, _) in enumerate(checks)])
    return (agg.select(F.lit(dataset).alias("dataset"), "total_rows", F.inline(rows))
            .select("dataset", "check", "column_name", "failing_rows", "total_rows",
                    (F.col("failing_rows") == 0).alias("passed")))


def negative_mrr_rows(mart: DataFrame) -> DataFrame:
    """Revenue rows with a negative MRR contribution; no rows means pass."""
    return (mart.where(F.col("mrr_contribution") < 0)
            .select("payment_id", "mrr_contribution", "amount", "amount_refunded"))


def negative_customer_mrr(mart: DataFrame) -> DataFrame:
    """Customers (NULL is one group) whose total MRR contribution is negative."""
    return (mart.groupBy("customer_id")
            .agg(F.sum("mrr_contribution").cast("decimal(28,2)").alias("total_mrr"))
            .where(F.col("total_mrr") < 0))


def require_passed(report: DataFrame, what: str) -> None:
    """Raise ``CheckFailed`` naming the failing checks when any row has passed false."""
    failing = report.where(~F.col("passed")).collect()
    if failing:
        raise CheckFailed(f"{what}: {len(failing)} failing check(s): " +
                          "; ".join(str(r.asDict()) for r in failing))
