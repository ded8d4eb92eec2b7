"""Landing jobs equal their reference SQL over the landed pages."""

from __future__ import annotations

import json

import pytest

from ledgerline.plans import ingest_jobs, ingest_sql as S
from tests.compare import assert_same, normalized

CASES = [
    (ingest_jobs.normalize_charges, S.NORMALIZE_CHARGES_SQL),
    (ingest_jobs.normalize_contacts, S.NORMALIZE_CONTACTS_SQL),
    (ingest_jobs.day_window, S.DAY_WINDOW_SQL),
    (ingest_jobs.quarantine_bad_charges, S.QUARANTINE_BAD_CHARGES_SQL),
    (ingest_jobs.scan_custom_source, S.SCAN_CUSTOM_SOURCE_SQL),
    (ingest_jobs.page_chain_audit, S.PAGE_CHAIN_AUDIT_SQL),
    (ingest_jobs.ingest_isolated, S.INGEST_ISOLATED_SQL),
    (ingest_jobs.check_non_empty, S.CHECK_NON_EMPTY_SQL),
    (ingest_jobs.check_required_columns, S.CHECK_REQUIRED_COLUMNS_SQL),
    (ingest_jobs.check_null_rate, S.CHECK_NULL_RATE_SQL),
    (ingest_jobs.validate_all, S.VALIDATE_ALL_SQL),
    (ingest_jobs.load_all, S.LOAD_ALL_SQL),
    (ingest_jobs.load_summary, S.LOAD_SUMMARY_SQL),
    (ingest_jobs.append_raw, S.APPEND_RAW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_landing_job_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_landing_job_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_scanned_records_parse_to_the_page_elements(spark, sf_dir, duck):
    def parsed(rows):
        return normalized((r[0], r[3], json.dumps(json.loads(r[4]), sort_keys=True)) for r in rows)

    got = parsed(tuple(r) for r in ingest_jobs.scan_charge_pages(spark, sf_dir).collect())
    want = parsed(duck.sql(S.SCAN_CHARGE_PAGES_SQL).fetchall())
    assert got == want
