"""The nightly job: extract, validate, load, transform, test."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import history, preload, staging
from ledgerline.plans import ingest_jobs as ingest
from ledgerline.plans.contracts import NULL_RATE_LIMIT, REQUIRED_COLUMNS
from ledgerline.plans.inputs import Inputs
from ledgerline.plans.params import INGEST_RUN_DATE, INGEST_RUN_TS
from ledgerline.plans.quality_jobs import model_test_report
from ledgerline.plans.revenue_tables import build_revenue_table, read_revenue_table
from ledgerline.session import new_run_dir
from ledgerline.sources import pages as pg

log = logging.getLogger(__name__)

STAGES = ("extract", "validate", "load", "transform", "test")


class _StagedInputs(Inputs):
    """Inputs whose staged models are this run's, kept since its revenue table was built."""

    def __init__(self, spark, data_dir, payments: DataFrame, contacts: DataFrame):
        super().__init__(spark, data_dir)
        self._payments, self._contacts = payments, contacts

    def staged_payments(self) -> DataFrame:
        return self._payments

    def staged_contacts(self) -> DataFrame:
        return self._contacts


def notice(statuses: list[tuple], loaded: dict[str, int]) -> str:
    """The success or failure message sent after the run, with the load summary."""
    failed = [s for s, _, st, _ in statuses if st == "failed"]
    counts = ", ".join(f"{s}: {n:,}" for s, n in loaded.items())
    total = sum(loaded.values())
    if failed:
        return f"Pipeline failed at stage {failed[0]}. Rows loaded: {counts or 'none'} (total {total:,})."
    return f"Pipeline succeeded. Rows loaded: {counts or 'none'} (total {total:,})."


def nightly_run(spark: SparkSession, data_dir: str, run_date=INGEST_RUN_DATE,
                run_ts=INGEST_RUN_TS, work_dir: str | None = None) -> DataFrame:
    """Run the five stages for one run date; a failed stage skips the later ones.

    Returns one row per stage: status and a row count (records extracted,
    failing batches, rows loaded, revenue rows built, failing checks).  The
    success or failure notice, with the rows loaded per source, is logged and
    written to ``{work_dir}/notice`` for the alerting step to send.
    """
    inputs = Inputs(spark, data_dir)
    root = work_dir or new_run_dir(spark, "nightly")
    raw = ingest.RawTables(spark, f"{root}/raw", inputs.charges(), inputs.contacts())
    day = inputs.pages().where(F.col("run_date") == F.lit(run_date).cast("date"))
    results: list[tuple] = []
    loaded: dict[str, int] = {}
    state: dict = {}

    def extract():
        health = pg.source_health(day).where(F.col("source_name").isin(list(ingest.LANDED_SOURCES)))
        rows = health.where("healthy").collect()
        state["healthy"] = [r["source_name"] for r in rows]
        return sum(int(r["records"]) for r in rows), False

    def validate():
        healthy = state["healthy"]
        if not healthy:
            return 0, False
        failures = preload.failure_messages(
            preload.batch_profiles(day, {s: REQUIRED_COLUMNS[s] for s in healthy}), NULL_RATE_LIMIT).count()
        return failures, failures > 0

    def load():
        for source in state["healthy"]:
            batch = (ingest.charge_batch(day, run_date) if source == "stripe"
                     else ingest.contact_batch(day, run_date))
            loaded[source] = ingest.append_batch(raw, source, batch, run_date, run_ts)
        return sum(loaded.values()), False

    def transform():
        mart_path, hist_path = f"{root}/revenue_mart", f"{root}/customer_history"
        # Both the revenue table and the tests read the staged models.
        staged = state["staged"] = (staging.stage_payments(raw.charges()).persist(),
                                    staging.stage_contacts(raw.contacts()).persist())
        build_revenue_table(spark, *staged, mart_path, staged=True)
        history.contact_history(raw.contacts(), run_ts).write.mode("overwrite").parquet(hist_path)
        state["mart"] = read_revenue_table(spark, mart_path)
        return state["mart"].count(), False

    def test():
        report = model_test_report(spark, _StagedInputs(spark, data_dir, *state["staged"]), state["mart"])
        failing = report.where(~F.col("passed")).count()
        return failing, failing > 0

    steps = dict(zip(STAGES, (extract, validate, load, transform, test)))
    stopped = False
    for position, stage in enumerate(STAGES, start=1):
        if stopped:
            results.append((stage, position, "skipped", None))
            continue
        try:
            rows, failed = steps[stage]()
        except Exception as e:  # whatever stops a stage must still be reported
            log.error("stage %s failed: %s", stage, e)
            rows, failed = None, True
        results.append((stage, position, "failed" if failed else "succeeded", rows))
        stopped = failed
    for model in state.get("staged", ()):
        model.unpersist()
    message = notice(results, loaded)
    failed = any(st == "failed" for _, _, st, _ in results)
    (log.error if failed else log.info)(message)
    (spark.createDataFrame([(str(run_date), "failed" if failed else "succeeded", message)],
                           "run_date string, status string, message string")
     .write.mode("overwrite").parquet(f"{root}/notice"))
    return spark.createDataFrame(results, "stage string, position int, status string, rows bigint")
