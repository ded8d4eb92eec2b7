"""Reference SQL (DuckDB dialect) for revenue over time and the shop orders."""

from __future__ import annotations

from ledgerline.operators.staging import version_order
from ledgerline.plans.audit_sql import SCD2_HISTORY_SQL
from ledgerline.plans.ingest_sql import INGEST_ISOLATED_SQL, SCAN_CUSTOM_SOURCE_SQL, VALIDATE_ALL_SQL
from ledgerline.plans.reference_sql import CLEAN_PAYMENTS_CTE, MART_CTES, REVENUE_MART_SQL, _order, with_ctes

REVENUE_AT_PAYMENT_TIME_SQL = f"""SELECT r.revenue_key, r.payment_id, r.net_revenue, h.customer_surrogate_key,
  h.lifecycle_stage, h.acquisition_channel, h.country
FROM ({REVENUE_MART_SQL}) r LEFT JOIN ({SCD2_HISTORY_SQL}) h
  ON h.customer_id = r.customer_id AND h.valid_from <= r.created_at
 AND (h.valid_to IS NULL OR r.created_at < h.valid_to)"""

REVENUE_REVISIONS_SQL = with_ctes(
    CLEAN_PAYMENTS_CTE,
    "loads AS (SELECT DISTINCT _partition_date AS loaded_on FROM charge_loads)",
    f"""known AS (
  SELECT l.loaded_on, p.* FROM loads l JOIN clean_payments p ON p._partition_date <= l.loaded_on
  QUALIFY row_number() OVER (PARTITION BY l.loaded_on, payment_id ORDER BY {_order(version_order())}) = 1)""",
    """figures AS (
  SELECT CAST(created_at AS DATE) AS payment_date, loaded_on, count(*) AS n, coalesce(sum(amount - amount_refunded), 0) AS net
  FROM known WHERE status = 'succeeded' GROUP BY 1, 2)""",
    """every AS (
  SELECT d.payment_date, l.loaded_on, coalesce(f.n, 0) AS n, coalesce(f.net, 0) AS net
  FROM (SELECT DISTINCT payment_date FROM figures) d CROSS JOIN loads l
  LEFT JOIN figures f ON f.payment_date IS NOT DISTINCT FROM d.payment_date AND f.loaded_on = l.loaded_on)""",
    """steps AS (
  SELECT *, coalesce(lag(n) OVER w, 0) AS n0, coalesce(lag(net) OVER w, 0) AS net0
  FROM every WINDOW w AS (PARTITION BY payment_date ORDER BY loaded_on))""",
    """SELECT payment_date, loaded_on, n AS payment_count, net AS net_revenue, net - net0 AS change
FROM steps WHERE n <> n0 OR net <> net0""")

MRR_MOVEMENTS_SQL = with_ctes(
    *MART_CTES,
    """given AS (
  SELECT customer_id, currency, CAST(date_trunc('month', payment_date) AS DATE) AS month, mrr_contribution
  FROM revenue_mart WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL)""",
    """months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM given)""",
    """grid AS (
  SELECT a.customer_id, a.currency, m.month, greatest(coalesce(sum(g.mrr_contribution), 0), 0) AS mrr
  FROM (SELECT DISTINCT customer_id, currency FROM given) a CROSS JOIN months m
  LEFT JOIN given g ON g.customer_id = a.customer_id AND g.currency IS NOT DISTINCT FROM a.currency AND g.month = m.month
  GROUP BY 1, 2, 3)""",
    """moves AS (
  SELECT *, coalesce(lag(mrr) OVER w, 0) AS before,
         coalesce(max(mrr) OVER (PARTITION BY customer_id, currency ORDER BY month
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
  FROM grid WINDOW w AS (PARTITION BY customer_id, currency ORDER BY month))""",
    """SELECT month, currency, sum(before) AS opening_mrr,
  coalesce(sum(mrr) FILTER (WHERE before = 0 AND most = 0), 0) AS new_mrr,
  coalesce(sum(mrr) FILTER (WHERE before = 0 AND most > 0), 0) AS reactivated_mrr,
  coalesce(sum(mrr - before) FILTER (WHERE before > 0 AND mrr > before), 0) AS expansion_mrr,
  coalesce(sum(before - mrr) FILTER (WHERE mrr > 0 AND mrr < before), 0) AS contraction_mrr,
  coalesce(sum(before) FILTER (WHERE mrr = 0), 0) AS churned_mrr,
  sum(mrr) AS closing_mrr, 12 * sum(mrr) AS arr,
  CASE WHEN count(*) FILTER (WHERE before > 0) > 0
       THEN CAST(count(*) FILTER (WHERE before > 0 AND mrr = 0) AS DOUBLE) / count(*) FILTER (WHERE before > 0) END AS churn_rate
FROM moves GROUP BY 1, 2""")

SHOP_ORDERS_DAILY_SQL = f"""WITH orders AS ({SCAN_CUSTOM_SOURCE_SQL}), health AS ({INGEST_ISOLATED_SQL}),
failing AS ({VALIDATE_ALL_SQL}),
loaded AS (
  SELECT * FROM orders
  WHERE run_date IN (SELECT run_date FROM health WHERE source_name = 'shopify' AND healthy)
    AND run_date NOT IN (SELECT run_date FROM failing WHERE source_name = 'shopify')),
staged AS (
  SELECT * FROM loaded
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC, page_id DESC, record_index DESC) = 1)
SELECT CAST(created_at AS DATE) AS order_date, upper(currency) AS currency, count(*) AS orders, sum(total_price) AS order_value
FROM staged GROUP BY 1, 2"""

ATTRIBUTE_UNLINKED_PAYMENTS_SQL = with_ctes(
    *MART_CTES,
    """holders AS (
  SELECT email, min(customer_id) AS customer_id, min(acquisition_channel) AS acquisition_channel
  FROM stage_contacts WHERE email <> '' GROUP BY email HAVING count(*) = 1)""",
    """SELECT r.revenue_key, r.payment_id, r.net_revenue, coalesce(c.customer_id, h.customer_id) AS contact_id,
  CASE WHEN c.customer_id IS NULL THEN h.acquisition_channel ELSE c.acquisition_channel END AS acquisition_channel,
  CASE WHEN c.customer_id IS NOT NULL THEN 'customer_id' WHEN h.customer_id IS NOT NULL THEN 'receipt_email' END AS matched_by
FROM revenue_mart r JOIN stage_payments p ON p.payment_id IS NOT DISTINCT FROM r.payment_id
LEFT JOIN stage_contacts c ON c.customer_id = p.customer_id
LEFT JOIN holders h ON c.customer_id IS NULL AND h.email = lower(trim(p.receipt_email, ' ' || chr(9) || chr(10) || chr(13)))""")

ERASE_DELETED_CUSTOMERS_SQL = """WITH deleted AS (
  SELECT customer_id FROM contact_loads GROUP BY customer_id HAVING NOT bool_or(_partition_date = DATE '2024-09-30')),
counted AS (
  SELECT 'contact_loads' AS table_name, _partition_date, customer_id IN (FROM deleted) AS gone,
    (email IS NOT NULL)::INT + (first_name IS NOT NULL)::INT + (last_name IS NOT NULL)::INT
      + (phone IS NOT NULL)::INT + (company IS NOT NULL)::INT AS filled
  FROM contact_loads
  UNION ALL
  SELECT 'charge_loads', _partition_date, coalesce(customer_id IN (FROM deleted), false),
    (receipt_email IS NOT NULL)::INT + (description IS NOT NULL)::INT
  FROM charge_loads)
SELECT table_name, _partition_date, count(*) AS rows, count(*) FILTER (WHERE gone) AS deleted_rows,
  coalesce(sum(filled) FILTER (WHERE NOT gone), 0) AS personal_values
FROM counted GROUP BY ALL"""
