"""Scoring and alert jobs: revenue anomalies, churn risk, conversion propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import history, scores
from ledgerline.plans.inputs import Inputs
from ledgerline.plans.params import AS_OF, RUN_TS


def revenue_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose succeeded net revenue departs from the trailing level, per currency."""
    return scores.revenue_anomalies(Inputs(spark, data_dir).measured_payments())


def churn_risk_scores(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Risk of stopping payment for every paying customer."""
    inputs = Inputs(spark, data_dir)
    return scores.churn_risk(inputs.measured_payments(), inputs.staged_contacts(), as_of)


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each open contact reaching the customer stage."""
    inputs = Inputs(spark, data_dir)
    hist = history.contact_history(inputs.contacts(), RUN_TS)
    return scores.conversion_propensity(hist, inputs.staged_contacts(), inputs.staged_payments())
