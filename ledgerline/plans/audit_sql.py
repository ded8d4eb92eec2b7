"""Reference SQL (DuckDB dialect) for the audit, contract and customer-history jobs."""

from __future__ import annotations

from ledgerline.plans import contracts as C
from ledgerline.plans.params import FIRST_RUN, LAST_RUN, RUN_TS
from ledgerline.plans.reference_sql import (ATTRIBUTES_HASH, CLEAN_CONTACTS_CTE, CLEAN_PAYMENTS_CTE,
                                            CONTACT_TIE, HISTORY_CTES, MART_CTES, STAGE_CONTACTS_CTE,
                                            STAGE_PAYMENTS_CTE, _key, with_ctes)

ORPHAN_PAYMENTS_SQL = with_ctes(*MART_CTES, """SELECT customer_id, count(*) AS payments,
  CAST(sum(net_revenue) AS DECIMAL(29,2)) AS net_revenue
FROM revenue_mart m
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stage_contacts c WHERE c.customer_id = m.customer_id)
GROUP BY customer_id""")

REFUND_BREAKDOWN_SQL = with_ctes(*MART_CTES, """SELECT currency, count(*) AS payments,
  count(*) FILTER (WHERE amount > 0 AND amount_refunded = amount) AS fully_refunded,
  count(*) FILTER (WHERE amount_refunded > 0 AND amount_refunded < amount) AS partly_refunded,
  CAST(coalesce(sum(amount_refunded), 0) AS DECIMAL(28,2)) AS refunded_amount
FROM revenue_mart GROUP BY currency""")

TOP_CUSTOMERS_BY_NET_REVENUE_SQL = with_ctes(*MART_CTES, """SELECT
  CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
  customer_id, net_revenue, payments
FROM (SELECT customer_id, CAST(sum(net_revenue) AS DECIMAL(29,2)) AS net_revenue, count(*) AS payments
      FROM revenue_mart WHERE status = 'succeeded' AND customer_id IS NOT NULL GROUP BY customer_id)
QUALIFY rank <= 20""")

CUSTOMER_REVENUE_TOTALS_SQL = with_ctes(*MART_CTES, """SELECT t.*, c.acquisition_channel, c.lifecycle_stage
FROM (SELECT customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS gross_revenue,
             CAST(sum(net_revenue) AS DECIMAL(29,2)) AS net_revenue,
             CAST(sum(mrr_contribution) AS DECIMAL(28,2)) AS total_mrr,
             min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
      FROM revenue_mart WHERE customer_id IS NOT NULL GROUP BY customer_id) t
LEFT JOIN stage_contacts c ON c.customer_id = t.customer_id""")

LATE_ARRIVAL_PROFILE_SQL = """SELECT _partition_date,
  CAST(_partition_date - CAST(make_timestamp(created_at * 1000000) AS DATE) AS INTEGER) AS lag_days,
  count(*) AS rows, count(DISTINCT payment_id) AS payments
FROM charge_loads GROUP BY 1, 2"""

DUPLICATE_LOAD_AUDIT_SQL = """WITH d AS (
  SELECT _partition_date, count(*) AS rows, count(DISTINCT payment_id) AS distinct_payments,
         count(*) FILTER (WHERE payment_id IS NULL) AS null_ids
  FROM charge_loads GROUP BY 1),
w AS (SELECT _partition_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM charge_loads) GROUP BY 1),
f AS (SELECT payment_id, min(_partition_date) AS first_date FROM charge_loads
      WHERE payment_id IS NOT NULL GROUP BY 1),
r AS (SELECT c._partition_date, count(DISTINCT c.payment_id) AS reloaded FROM charge_loads c
      JOIN f ON f.payment_id = c.payment_id WHERE c._partition_date > f.first_date GROUP BY 1)
SELECT d._partition_date, d.rows, d.distinct_payments, d.rows - w.distinct_rows AS repeated_rows,
       coalesce(r.reloaded, 0) AS reloaded_payments, d.null_ids
FROM d JOIN w ON w._partition_date = d._partition_date
LEFT JOIN r ON r._partition_date = d._partition_date"""


def _null_rate_select(table: str, cols) -> str:
    return "\nUNION ALL ".join(
        f"SELECT source_name, _partition_date, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total "
        f"FROM {table} GROUP BY source_name, _partition_date" for c in cols)


NULL_RATE_TREND_SQL = f"""SELECT source_name, _partition_date, column_name, null_count, total,
  CAST(null_count AS DOUBLE) / total AS null_rate, CAST(null_count AS DOUBLE) / total <= {C.NULL_RATE_LIMIT} AS passed
FROM ({_null_rate_select('charge_loads', C.REQUIRED_COLUMNS['stripe'])}
UNION ALL {_null_rate_select('contact_loads', C.REQUIRED_COLUMNS['hubspot'])})"""

ASSERT_MRR_ROWS_SQL = with_ctes(*MART_CTES, """SELECT payment_id, mrr_contribution, amount, amount_refunded
FROM revenue_mart WHERE mrr_contribution < 0""")

ASSERT_CUSTOMER_MRR_SQL = with_ctes(*MART_CTES, """SELECT customer_id,
  CAST(sum(mrr_contribution) AS DECIMAL(28,2)) AS total_mrr
FROM revenue_mart GROUP BY customer_id HAVING sum(mrr_contribution) < 0""")

STAGED_CTES = (CLEAN_PAYMENTS_CTE, STAGE_PAYMENTS_CTE, CLEAN_CONTACTS_CTE, STAGE_CONTACTS_CTE)
DATASETS = (("stage_payments", C.PAYMENT_SCHEMA, C.PAYMENT_NOT_NULL, C.PAYMENT_ACCEPTED, C.PAYMENT_RULES),
            ("stage_contacts", C.CONTACT_SCHEMA, C.CONTACT_NOT_NULL, C.CONTACT_ACCEPTED, C.CONTACT_RULES))

# DuckDB type names as Spark names them.
_SPARK_TYPE = ("CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t = 'BOOLEAN' THEN 'boolean' "
               "WHEN t LIKE 'TIMESTAMP%' THEN 'timestamp' WHEN t LIKE 'DECIMAL%' THEN lower(t) ELSE lower(t) END")


def _schema_rows() -> str:
    parts = []
    for ds, schema, *_ in DATASETS:
        for col, want in schema:
            parts.append(f"SELECT '{ds}' AS dataset, '{col}' AS column_name, '{want}' AS declared_type, "
                         f"(SELECT {_SPARK_TYPE} FROM (SELECT typeof({col}) AS t FROM {ds} LIMIT 1)) AS actual_type")
    return "\nUNION ALL ".join(parts)


def _schema_checked() -> str:
    return f"""SELECT dataset, column_name, declared_type, actual_type,
  coalesce(CASE WHEN declared_type = 'numeric' THEN actual_type LIKE 'decimal%'
                ELSE actual_type = declared_type END, false) AS passed
FROM ({_schema_rows()})"""


def _not_null_rows() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{ds}' AS dataset, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failing_rows, "
        f"count(*) AS total_rows FROM {ds}" for ds, _, cols, *_ in DATASETS for c in cols)


def _unique_rows(datasets) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{ds}' AS dataset, '{k}' AS column_name, "
        f"CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT) AS failing_rows, "
        f"CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows "
        f"FROM (SELECT {k} AS k, count(*) AS n FROM {ds} GROUP BY 1)" for ds, k in datasets)


def _accepted_rows() -> str:
    parts = []
    for ds, _, _, accepted, _ in DATASETS:
        for c, values in accepted.items():
            vals = ", ".join(f"'{v}'" for v in values)
            parts.append(f"SELECT '{ds}' AS dataset, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})) AS failing_rows, "
                         f"count(*) AS total_rows FROM {ds}")
    return "\nUNION ALL ".join(parts)


def _rule_rows() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{ds}' AS dataset, '{r}' AS rule, count(*) FILTER (WHERE NOT coalesce({e}, true)) AS failing_rows, "
        f"count(*) AS total_rows FROM {ds}" for ds, _, _, _, rules in DATASETS for r, e in rules.items())


def _passed(select: str, name_col: str = "column_name") -> str:
    return f"SELECT dataset, {name_col}, failing_rows, total_rows, failing_rows = 0 AS passed FROM ({select})"


ALL_UNIQUE = (("stage_payments", "payment_id"), ("stage_contacts", "customer_id"),
              ("clean_payments", "payment_id"), ("clean_contacts", "customer_id"))

CONTRACT_SCHEMA_SQL = with_ctes(*STAGED_CTES, _schema_checked())
CONTRACT_NOT_NULL_SQL = with_ctes(*STAGED_CTES, _passed(_not_null_rows()))
CONTRACT_UNIQUE_SQL = with_ctes(*STAGED_CTES, _passed(_unique_rows(ALL_UNIQUE)))
CONTRACT_ACCEPTED_VALUES_SQL = with_ctes(*STAGED_CTES, _passed(_accepted_rows()))
CONTRACT_EXPRESSIONS_SQL = with_ctes(*STAGED_CTES, _passed(_rule_rows(), "rule"))

CONTRACT_TESTS_SQL = with_ctes(*MART_CTES, f"""SELECT dataset, 'not_null' AS "check", column_name, failing_rows, total_rows, passed
FROM ({_passed(_not_null_rows())})
UNION ALL SELECT dataset, 'unique', column_name, failing_rows, total_rows, passed
FROM ({_passed(_unique_rows(ALL_UNIQUE[:2]))})
UNION ALL SELECT dataset, 'accepted_values', column_name, failing_rows, total_rows, passed
FROM ({_passed(_accepted_rows())})
UNION ALL SELECT dataset, rule, NULL, failing_rows, total_rows, passed FROM ({_passed(_rule_rows(), 'rule')})
UNION ALL SELECT 'revenue_mart', 'mrr_non_negative', NULL, f, t, f = 0
FROM (SELECT (SELECT count(*) FROM revenue_mart WHERE mrr_contribution < 0) AS f,
             (SELECT count(*) FROM revenue_mart) AS t)
UNION ALL SELECT 'revenue_mart', 'customer_mrr_non_negative', NULL, f, t, f = 0
FROM (SELECT (SELECT count(*) FROM (SELECT customer_id FROM revenue_mart GROUP BY customer_id
                                    HAVING sum(mrr_contribution) < 0)) AS f,
             (SELECT count(*) FROM revenue_mart) AS t)
UNION ALL SELECT dataset, 'schema', column_name, CASE WHEN passed THEN 0 ELSE 1 END, 1, passed
FROM ({_schema_checked()})""")

DIMENSION_SELECT = """customer_surrogate_key, customer_id, email, first_name, last_name, company,
  lifecycle_stage, lead_status, acquisition_channel, country, city, owner_id, attributes_hash,
  created_at, valid_from, valid_to, is_current, built_at"""

CUSTOMER_VERSIONS_SQL = with_ctes(CLEAN_CONTACTS_CTE, STAGE_CONTACTS_CTE, f"""SELECT
  {_key('customer_id', 'attributes_hash')} AS customer_surrogate_key, customer_id, email, first_name,
  last_name, company, lifecycle_stage, lead_status, acquisition_channel, country, city, owner_id,
  attributes_hash, created_at, updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
  true AS is_current, TIMESTAMP '{RUN_TS}' AS built_at
FROM (SELECT *, {ATTRIBUTES_HASH} AS attributes_hash FROM stage_contacts)""")

SCD2_HISTORY_SQL = with_ctes(CLEAN_CONTACTS_CTE, *HISTORY_CTES, f"SELECT {DIMENSION_SELECT} FROM scd2_history")

SCD2_HARD_DELETES_SQL = with_ctes(CLEAN_CONTACTS_CTE, *HISTORY_CTES, f"""SELECT customer_surrogate_key,
  h.customer_id, email, first_name, last_name, company, lifecycle_stage, lead_status,
  acquisition_channel, country, city, owner_id, attributes_hash, created_at, valid_from,
  CASE WHEN is_current AND s.customer_id IS NULL THEN TIMESTAMP '{RUN_TS}' ELSE valid_to END AS valid_to,
  is_current AND s.customer_id IS NOT NULL AS is_current, built_at
FROM scd2_history h
LEFT JOIN (SELECT DISTINCT customer_id FROM contact_loads WHERE _partition_date = DATE '{LAST_RUN}') s
  ON s.customer_id = h.customer_id""")

STAGE_TRANSITIONS_SQL = with_ctes(CLEAN_CONTACTS_CTE, *HISTORY_CTES, """SELECT from_stage, to_stage,
  count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM (SELECT customer_id, lag(lifecycle_stage) OVER w AS from_stage, lifecycle_stage AS to_stage,
             row_number() OVER w AS n
      FROM scd2_history WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
WHERE n > 1 AND from_stage IS DISTINCT FROM to_stage GROUP BY 1, 2""")

DAYS_TO_CUSTOMER_SQL = with_ctes(CLEAN_CONTACTS_CTE, *HISTORY_CTES, """SELECT customer_id,
  valid_from AS first_customer_at, created_at,
  CAST(floor((epoch_us(valid_from) - epoch_us(created_at)) / 86400000000.0) AS INTEGER) AS days_to_convert
FROM scd2_history WHERE lifecycle_stage = 'customer'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) = 1""")


def _snapshot(name: str, d: str) -> str:
    return f"""{name} AS (SELECT *, {ATTRIBUTES_HASH} AS h FROM clean_contacts
  WHERE _partition_date = DATE '{d}'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {CONTACT_TIE}) = 1)"""


SNAPSHOT_DIFF_SQL = with_ctes(CLEAN_CONTACTS_CTE, _snapshot("snap_old", FIRST_RUN), _snapshot("snap_new", LAST_RUN),
    """SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
  CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'deleted'
       WHEN o.h <> n.h THEN 'changed' ELSE 'unchanged' END AS change,
  o.lifecycle_stage AS old_stage, n.lifecycle_stage AS new_stage
FROM snap_old o FULL OUTER JOIN snap_new n ON o.customer_id = n.customer_id""")

CONTACT_EMAIL_DUPLICATES_SQL = with_ctes(CLEAN_CONTACTS_CTE, STAGE_CONTACTS_CTE, """SELECT email,
  count(DISTINCT customer_id) AS customers, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM stage_contacts WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT customer_id) >= 2""")

# Every daily run replayed: stage the rows loaded up to the run date, then keep
# each key's row from the last run that produced it.
BUILD_CUSTOMER_DIMENSION_SQL = with_ctes(CLEAN_CONTACTS_CTE, f"""runs AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '{FIRST_RUN}', DATE '{LAST_RUN}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))""",
    f"""run_stage AS (
  SELECT r.d, c.* FROM runs r JOIN clean_contacts c ON c._partition_date <= r.d
  QUALIFY row_number() OVER (PARTITION BY r.d, c.customer_id ORDER BY {CONTACT_TIE}) = 1)""",
    f"""run_rows AS (
  SELECT {_key('customer_id', 'attributes_hash')} AS customer_surrogate_key, customer_id, email,
         first_name, last_name, company, lifecycle_stage, lead_status, acquisition_channel, country,
         city, owner_id, attributes_hash, created_at, updated_at AS valid_from,
         CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current,
         CAST(d AS TIMESTAMP) + INTERVAL 30 HOUR AS built_at, d
  FROM (SELECT *, {ATTRIBUTES_HASH} AS attributes_hash FROM run_stage))""",
    f"""SELECT {DIMENSION_SELECT} FROM run_rows
QUALIFY row_number() OVER (PARTITION BY customer_surrogate_key ORDER BY d DESC) = 1""")

REVENUE_COHORTS_SQL = with_ctes(*MART_CTES, """per_month AS (
  SELECT customer_id, date_trunc('month', payment_date) AS month, sum(net_revenue) AS net_revenue
  FROM revenue_mart
  WHERE status = 'succeeded' AND customer_id IS NOT NULL AND payment_date IS NOT NULL
  GROUP BY 1, 2)""", """cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM per_month GROUP BY 1)""",
    """SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, p.month) AS INTEGER) AS months_since,
       (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_customers,
       count(*) AS active_customers,
       count(*) / (SELECT count(*) FROM cohorts c2 WHERE c2.cohort_month = c.cohort_month) AS retention,
       CAST(sum(p.net_revenue) AS DECIMAL(29,2)) AS net_revenue
FROM per_month p JOIN cohorts c ON c.customer_id = p.customer_id
GROUP BY c.cohort_month, p.month""")
