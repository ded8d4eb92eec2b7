"""Reference SQL (DuckDB dialect) stating what the staging, mart and dashboard
jobs return, over the raw tables registered as views under their own names.

The tests run each statement in DuckDB and compare it with the Spark job.
Timestamps are produced as UTC wall-clock values.
"""

from __future__ import annotations

from datetime import date, timedelta

from ledgerline.functions.channels import CHANNEL_CODES
from ledgerline.operators.staging import (CHARGE_LOAD_COLUMNS, CONTACT_COLUMNS, CONTACT_ORDER,
                                          LOAD_ORDER, PAYMENT_COLUMNS, _tie_break)
from ledgerline.plans.params import AS_OF, RUN_TS, TRAILING_DAYS

_WS = "' ' || chr(9) || chr(13) || chr(10)"
_ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z'"


def _order(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _iso(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, {_ISO}) "
            f"THEN try_cast(replace(replace({c}, 'T', ' '), 'Z', '') AS TIMESTAMP) END")


def _channel(c: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CHANNEL_CODES.items())
    return f"CASE lower({c}) {whens} ELSE 'other' END"


def _key(*cols: str) -> str:
    return "md5(" + " || '-' || ".join(f"coalesce(CAST({c} AS VARCHAR), '__null__')" for c in cols) + ")"


def _ts_text(c: str) -> str:
    """Timestamp as 'YYYY-MM-DD HH:MM:SS[.ffffff]' without trailing fraction zeros."""
    frac = f"rtrim(lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0'), '0')"
    return (f"(strftime({c}, '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN {frac} = '' THEN '' ELSE '.' || {frac} END)")


def _minus_days(d: str, n: int) -> str:
    return (date.fromisoformat(d) - timedelta(days=n)).isoformat()


def with_ctes(*parts: str) -> str:
    """Join CTE definitions and a final SELECT into one statement."""
    *ctes, select = parts
    return ("WITH " + ",\n".join(ctes) + "\n" + select) if ctes else select


CLEAN_PAYMENTS_CTE = """clean_payments AS (
  SELECT payment_id, customer_id, amount, amount_refunded, upper(currency) AS currency,
         lower(status) AS status, paid AS is_paid, refunded AS is_refunded, description,
         receipt_email, failure_code, failure_message,
         make_timestamp(created_at * 1000000) AS created_at, _partition_date,
         timezone('UTC', _loaded_at) AS _loaded_at
  FROM charge_loads)"""

STAGE_PAYMENTS_CTE = f"""stage_payments AS (
  SELECT * FROM clean_payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY
    {_order(_tie_break('payment_id', LOAD_ORDER, PAYMENT_COLUMNS))}) = 1)"""

CLEAN_CONTACTS_CTE = f"""clean_contacts AS (
  SELECT customer_id, lower(trim(email, {_WS})) AS email,
         trim(first_name, {_WS}) AS first_name, trim(last_name, {_WS}) AS last_name,
         phone, company, lower(lifecycle_stage) AS lifecycle_stage,
         lower(lead_status) AS lead_status, lower(country) AS country, lower(city) AS city,
         {_channel('acquisition_channel')} AS acquisition_channel, owner_id,
         {_iso('created_at')} AS created_at, {_iso('updated_at')} AS updated_at,
         _partition_date, timezone('UTC', _loaded_at) AS _loaded_at
  FROM contact_loads)"""

CONTACT_TIE = _order(_tie_break("customer_id", CONTACT_ORDER, CONTACT_COLUMNS))

STAGE_CONTACTS_CTE = f"""stage_contacts AS (
  SELECT * FROM clean_contacts
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {CONTACT_TIE}) = 1)"""

REVENUE_MART_CTE = f"""revenue_mart AS (
  SELECT {_key('p.payment_id')} AS revenue_key, p.payment_id, p.customer_id, c.email,
         c.acquisition_channel, c.country, c.lifecycle_stage,
         CAST(p.created_at AS DATE) AS payment_date, p.currency, p.status, p.is_paid,
         p.is_refunded, p.amount, p.amount_refunded,
         p.amount - p.amount_refunded AS net_revenue,
         CAST(CASE WHEN p.status = 'succeeded' AND p.is_refunded = false THEN p.amount ELSE 0 END
              AS DECIMAL(18,2)) AS mrr_contribution,
         p.created_at, p._partition_date
  FROM stage_payments p LEFT JOIN stage_contacts c ON p.customer_id = c.customer_id)"""

MART_CTES = (CLEAN_PAYMENTS_CTE, STAGE_PAYMENTS_CTE, CLEAN_CONTACTS_CTE, STAGE_CONTACTS_CTE,
             REVENUE_MART_CTE)

WINDOW_START = _minus_days(AS_OF, TRAILING_DAYS)
PRIOR_START = _minus_days(AS_OF, 2 * TRAILING_DAYS)

DAILY_REVENUE_CTE = f"""daily_revenue AS (
  SELECT payment_date, currency, acquisition_channel, count(payment_id) AS payment_count,
         sum(amount) AS gross_revenue, sum(net_revenue) AS net_revenue,
         sum(mrr_contribution) AS mrr
  FROM revenue_mart
  WHERE status = 'succeeded' AND payment_date >= DATE '{WINDOW_START}'
  GROUP BY payment_date, currency, acquisition_channel)"""

ATTRIBUTES_HASH = _key("lifecycle_stage", "lead_status", "acquisition_channel", "country")

HISTORY_CTES = (
    f"""hist_rows AS (
  SELECT *, coalesce(updated_at, created_at) AS t, {ATTRIBUTES_HASH} AS attributes_hash
  FROM clean_contacts WHERE coalesce(updated_at, created_at) IS NOT NULL)""",
    f"""hist_kept AS (
  SELECT * FROM hist_rows
  QUALIFY row_number() OVER (PARTITION BY customer_id, t ORDER BY {CONTACT_TIE}) = 1)""",
    """hist_flag AS (
  SELECT *, CASE WHEN lag(attributes_hash) OVER (PARTITION BY customer_id ORDER BY t)
                      IS DISTINCT FROM attributes_hash THEN 1 ELSE 0 END AS s
  FROM hist_kept)""",
    """hist_num AS (
  SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY t
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM hist_flag)""",
    """hist_ver AS (
  SELECT *, min(t) OVER (PARTITION BY customer_id, v) AS valid_from
  FROM hist_num
  QUALIFY row_number() OVER (PARTITION BY customer_id, v ORDER BY t DESC) = 1)""",
    f"""scd2_history AS (
  SELECT {_key('customer_id', 'attributes_hash', _ts_text('valid_from'))} AS customer_surrogate_key,
         customer_id, email, first_name, last_name, company, lifecycle_stage, lead_status,
         acquisition_channel, country, city, owner_id, attributes_hash, created_at, valid_from,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
         lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current,
         TIMESTAMP '{RUN_TS}' AS built_at
  FROM hist_ver)""",
)

CUSTOMER_SUMMARY_CTE = """customer_summary AS (
  SELECT lifecycle_stage, acquisition_channel, count(customer_id) AS customer_count
  FROM scd2_history WHERE is_current GROUP BY lifecycle_stage, acquisition_channel)"""

SUMMARY_CTES = (CLEAN_CONTACTS_CTE, *HISTORY_CTES, CUSTOMER_SUMMARY_CTE)

CLEAN_PAYMENTS_SQL = with_ctes(CLEAN_PAYMENTS_CTE, "SELECT * FROM clean_payments")
STAGE_PAYMENTS_SQL = with_ctes(CLEAN_PAYMENTS_CTE, STAGE_PAYMENTS_CTE, "SELECT * FROM stage_payments")
LATEST_PAYMENT_SQL = f"""SELECT {', '.join(CHARGE_LOAD_COLUMNS[:-1])}, timezone('UTC', _loaded_at) AS _loaded_at
FROM charge_loads
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY
  {_order(_tie_break('payment_id', LOAD_ORDER, CHARGE_LOAD_COLUMNS))}) = 1"""
CLEAN_CONTACTS_SQL = with_ctes(CLEAN_CONTACTS_CTE, "SELECT * FROM clean_contacts")
STAGE_CONTACTS_SQL = with_ctes(CLEAN_CONTACTS_CTE, STAGE_CONTACTS_CTE, "SELECT * FROM stage_contacts")
MAP_CHANNEL_SQL = (f"SELECT raw_channel, {_channel('raw_channel')} AS acquisition_channel "
                   "FROM (SELECT DISTINCT acquisition_channel AS raw_channel FROM contact_loads)")
SURROGATE_KEY_SQL = with_ctes(
    CLEAN_CONTACTS_CTE, STAGE_CONTACTS_CTE,
    f"""SELECT customer_id, attributes_hash, {_key('customer_id', 'attributes_hash')} AS customer_surrogate_key
FROM (SELECT customer_id, {ATTRIBUTES_HASH} AS attributes_hash FROM stage_contacts)""")
REVENUE_MEASURES_SQL = with_ctes(
    *MART_CTES, "SELECT payment_id, payment_date, net_revenue, mrr_contribution FROM revenue_mart")
REVENUE_MART_SQL = with_ctes(*MART_CTES, "SELECT * FROM revenue_mart")

DAILY_REVENUE_SQL = with_ctes(*MART_CTES, DAILY_REVENUE_CTE, "SELECT * FROM daily_revenue")
NET_REVENUE_30D_SQL = with_ctes(
    *MART_CTES, DAILY_REVENUE_CTE,
    "SELECT CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(29,2)) AS net_revenue FROM daily_revenue")
REVENUE_DELTA_SQL = with_ctes(*MART_CTES, f"""SELECT c AS current_net_revenue, p AS prior_net_revenue,
       CASE WHEN p = 0 THEN 0.0 ELSE CAST(c - p AS DOUBLE) / CAST(p AS DOUBLE) * 100 END AS delta_pct
FROM (SELECT
  CAST(coalesce(sum(net_revenue) FILTER (WHERE payment_date >= DATE '{WINDOW_START}'), 0) AS DECIMAL(29,2)) AS c,
  CAST(coalesce(sum(net_revenue) FILTER (WHERE payment_date >= DATE '{PRIOR_START}'
                                         AND payment_date < DATE '{WINDOW_START}'), 0) AS DECIMAL(29,2)) AS p
  FROM revenue_mart WHERE status = 'succeeded')""")
AVG_DAILY_MRR_SQL = with_ctes(*MART_CTES, DAILY_REVENUE_CTE, """SELECT
  CASE WHEN count(m) = 0 THEN NULL ELSE CAST(sum(m) AS DOUBLE) / count(m) END AS avg_daily_mrr
FROM (SELECT payment_date, sum(mrr) AS m FROM daily_revenue GROUP BY payment_date)""")
DAILY_NET_REVENUE_SQL = with_ctes(*MART_CTES, DAILY_REVENUE_CTE, """SELECT payment_date,
  CAST(sum(net_revenue) AS DECIMAL(29,2)) AS net_revenue FROM daily_revenue GROUP BY payment_date""")
REVENUE_BY_CHANNEL_SQL = with_ctes(*MART_CTES, DAILY_REVENUE_CTE, """SELECT acquisition_channel,
  CAST(sum(net_revenue) AS DECIMAL(29,2)) AS net_revenue FROM daily_revenue
WHERE acquisition_channel IS NOT NULL GROUP BY acquisition_channel""")
REVENUE_BY_CHANNEL_WITH_UNATTRIBUTED_SQL = with_ctes(*MART_CTES, DAILY_REVENUE_CTE, """SELECT acquisition_channel,
  CAST(sum(net_revenue) AS DECIMAL(29,2)) AS net_revenue FROM daily_revenue GROUP BY acquisition_channel""")
REVENUE_BY_CURRENCY_30D_SQL = with_ctes(*MART_CTES, DAILY_REVENUE_CTE, """SELECT currency,
  CAST(sum(payment_count) AS BIGINT) AS payment_count, CAST(sum(gross_revenue) AS DECIMAL(28,2)) AS gross_revenue,
  CAST(sum(net_revenue) AS DECIMAL(29,2)) AS net_revenue, CAST(sum(mrr) AS DECIMAL(28,2)) AS mrr
FROM daily_revenue GROUP BY currency""")

CUSTOMER_SUMMARY_SQL = with_ctes(*SUMMARY_CTES, "SELECT * FROM customer_summary")
CUSTOMER_CONVERSION_CTE = """customer_conversion AS (
  SELECT total_contacts, paying_contacts,
         CASE WHEN total_contacts = 0 THEN 0.0
              ELSE CAST(paying_contacts AS DOUBLE) / total_contacts * 100 END AS conversion_pct
  FROM (SELECT CAST(coalesce(sum(customer_count), 0) AS BIGINT) AS total_contacts,
               CAST(coalesce(sum(customer_count) FILTER (WHERE lifecycle_stage = 'customer'), 0)
                    AS BIGINT) AS paying_contacts
        FROM customer_summary))"""
CUSTOMER_CONVERSION_SQL = with_ctes(*SUMMARY_CTES, CUSTOMER_CONVERSION_CTE,
                                    "SELECT * FROM customer_conversion")
FUNNEL_SPINE = """(VALUES (1, 'subscriber', 'subscriber'), (2, 'lead', 'lead'),
  (3, 'marketingqualifiedlead', 'MQL'), (4, 'salesqualifiedlead', 'SQL'),
  (5, 'opportunity', 'opportunity'), (6, 'customer', 'customer')) AS f(position, stage, label)"""
LIFECYCLE_FUNNEL_SQL = with_ctes(*SUMMARY_CTES, f"""SELECT f.position, f.stage, f.label,
  CAST(coalesce(sum(s.customer_count), 0) AS BIGINT) AS count
FROM {FUNNEL_SPINE} LEFT JOIN customer_summary s ON s.lifecycle_stage = f.stage
GROUP BY f.position, f.stage, f.label""")
LIFECYCLE_FUNNEL_BY_CHANNEL_SQL = with_ctes(*SUMMARY_CTES, f"""SELECT ch.acquisition_channel, f.position, f.stage,
  CAST(coalesce((SELECT sum(s.customer_count) FROM customer_summary s
                 WHERE s.lifecycle_stage = f.stage
                   AND s.acquisition_channel IS NOT DISTINCT FROM ch.acquisition_channel), 0) AS BIGINT) AS count
FROM (SELECT DISTINCT acquisition_channel FROM customer_summary) ch, {FUNNEL_SPINE}""")
DASHBOARD_KPIS_SQL = with_ctes(*MART_CTES, DAILY_REVENUE_CTE, *SUMMARY_CTES[1:], CUSTOMER_CONVERSION_CTE,
    f"""SELECT (SELECT CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(29,2)) FROM daily_revenue) AS net_revenue,
  (SELECT CASE WHEN p = 0 THEN 0.0 ELSE CAST(c - p AS DOUBLE) / CAST(p AS DOUBLE) * 100 END FROM
    (SELECT coalesce(sum(net_revenue) FILTER (WHERE payment_date >= DATE '{WINDOW_START}'), 0) AS c,
            coalesce(sum(net_revenue) FILTER (WHERE payment_date >= DATE '{PRIOR_START}'
                                              AND payment_date < DATE '{WINDOW_START}'), 0) AS p
     FROM revenue_mart WHERE status = 'succeeded')) AS delta_pct,
  (SELECT CASE WHEN count(m) = 0 THEN NULL ELSE CAST(sum(m) AS DOUBLE) / count(m) END
     FROM (SELECT sum(mrr) AS m FROM daily_revenue GROUP BY payment_date)) AS avg_daily_mrr,
  k.total_contacts, k.paying_contacts, k.conversion_pct
FROM customer_conversion k""")
