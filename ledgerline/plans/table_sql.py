"""Reference SQL (DuckDB dialect) for the revenue-table maintenance jobs.

Each maintained table must equal a plain expression over the raw tables: a
full mart, a mart over a slice of the loads, or a key merge of two marts.
"""

from __future__ import annotations

from ledgerline.plans.params import INCREMENTAL_SPLIT, MERGE_BATCH_FROM
from ledgerline.plans.reference_sql import (CLEAN_CONTACTS_CTE, CLEAN_PAYMENTS_CTE, MART_CTES,
                                            REVENUE_MART_CTE, STAGE_CONTACTS_CTE, STAGE_PAYMENTS_CTE,
                                            with_ctes)


def mart_over(prefix: str, where: str) -> tuple[str, ...]:
    """The payment-side mart CTEs over the charge rows matching ``where``, renamed with ``prefix``."""
    def rename(cte: str) -> str:
        return (cte.replace("clean_payments", f"{prefix}clean_payments")
                .replace("stage_payments", f"{prefix}stage_payments")
                .replace("revenue_mart", f"{prefix}revenue_mart"))
    clean = rename(CLEAN_PAYMENTS_CTE).replace(
        "FROM charge_loads", f"FROM (SELECT * FROM charge_loads WHERE {where})")
    return clean, rename(STAGE_PAYMENTS_CTE), rename(REVENUE_MART_CTE)


CONTACT_CTES = (CLEAN_CONTACTS_CTE, STAGE_CONTACTS_CTE)

FULL_MART_SQL = with_ctes(*MART_CTES, "SELECT * FROM revenue_mart")
WRITE_PARTITIONED_SQL = FULL_MART_SQL
BUILD_REVENUE_MART_SQL = FULL_MART_SQL
REFRESH_REVENUE_MART_SQL = FULL_MART_SQL
LATE_DATA_RESTATEMENT_SQL = FULL_MART_SQL

MATERIALIZE_SQL = with_ctes(CLEAN_PAYMENTS_CTE, STAGE_PAYMENTS_CTE, "SELECT * FROM stage_payments")

INCREMENTAL_SLICE_SQL = with_ctes(
    CLEAN_PAYMENTS_CTE, STAGE_PAYMENTS_CTE,
    f"""SELECT * FROM stage_payments WHERE _partition_date >
  (SELECT max(_partition_date) FROM charge_loads WHERE _partition_date <= DATE '{INCREMENTAL_SPLIT}')""")

MERGE_BY_KEY_SQL = with_ctes(
    *CONTACT_CTES,
    *mart_over("t_", f"_partition_date <= DATE '{INCREMENTAL_SPLIT}'"),
    *mart_over("b_", f"_partition_date >= DATE '{MERGE_BATCH_FROM}'"),
    """SELECT * FROM t_revenue_mart WHERE revenue_key NOT IN (SELECT revenue_key FROM b_revenue_mart)
UNION ALL SELECT * FROM b_revenue_mart""")

SYNC_SCHEMA_SQL = with_ctes(
    *CONTACT_CTES,
    *mart_over("t_", f"_partition_date <= DATE '{INCREMENTAL_SPLIT}'"),
    *mart_over("b_", f"_partition_date > DATE '{INCREMENTAL_SPLIT}'"),
    """SELECT revenue_key, payment_id, customer_id, email, acquisition_channel, country,
       CAST(NULL AS VARCHAR) AS lifecycle_stage, payment_date, currency, status, is_paid, is_refunded,
       amount, amount_refunded, net_revenue, mrr_contribution, created_at, _partition_date
FROM t_revenue_mart WHERE revenue_key NOT IN (SELECT revenue_key FROM b_revenue_mart)
UNION ALL SELECT * FROM b_revenue_mart""")
