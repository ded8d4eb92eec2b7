"""Reference SQL (DuckDB dialect) for the landed-page jobs, over ``landed_pages``."""

from __future__ import annotations

from ledgerline.plans.contracts import NULL_RATE_LIMIT, REQUIRED_COLUMNS
from ledgerline.plans.params import INGEST_RUN_DATE, INGEST_RUN_TS
from ledgerline.plans.reference_sql import _iso, with_ctes
from ledgerline.sources.specs import CONTACT_PROPERTIES

PAGE_CTES = (
    """pages_parsed AS (
  SELECT *, coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END,
                     false) AS ok
  FROM landed_pages)""",
    """pages_env AS (
  SELECT *, CASE WHEN ok THEN CASE source_name
      WHEN 'stripe' THEN json_extract(body, '$.data[*]')
      WHEN 'hubspot' THEN json_extract(body, '$.results[*]')
      WHEN 'shopify' THEN json_extract(body, '$.orders[*]') END END AS recs
  FROM pages_parsed)""",
    """pages_next AS (
  SELECT *, CASE WHEN ok THEN CASE source_name
      WHEN 'stripe' THEN CASE WHEN try_cast(json_extract(body, '$.has_more') AS BOOLEAN) AND len(recs) > 0
                              THEN json_extract_string(recs[len(recs)], '$.id') END
      WHEN 'hubspot' THEN json_extract_string(body, '$.paging.next.after')
      WHEN 'shopify' THEN json_extract_string(body, '$.next_page_info') END END AS next_cursor
  FROM pages_env)""",
    "ok_pages AS (SELECT * FROM pages_next WHERE ok)",
    """counted AS (
  SELECT * FROM pages_next WHERE ok
  QUALIFY row_number() OVER (PARTITION BY extract_id, request_cursor ORDER BY fetched_at DESC, page_id DESC) = 1)""",
)


def _records(name: str, source: str, table: str) -> str:
    return f"""{name} AS (
  SELECT page_id, run_date, extract_id, CAST(i - 1 AS INTEGER) AS record_index, recs[i] AS rec
  FROM (SELECT *, unnest(range(1, len(recs) + 1)) AS i FROM {table} WHERE source_name = '{source}'))"""


def _money(path: str) -> str:
    return f"CAST(try_cast(json_extract(rec, '{path}') AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))"


def _has(key: str) -> str:
    return f"list_contains(json_keys(rec), '{key}')"


# Loader rules of a charge record, in report order.
CHARGE_RULES_SQL = (
    ("missing_id", f"NOT {_has('id')}"),
    ("missing_amount", f"NOT {_has('amount')}"),
    ("missing_currency", f"NOT {_has('currency')}"),
    ("missing_status", f"NOT {_has('status')}"),
    ("missing_paid", f"NOT {_has('paid')}"),
    ("missing_created", f"NOT {_has('created')}"),
    ("null_amount", f"{_has('amount')} AND json_type(rec, '$.amount') = 'NULL'"),
    ("null_amount_refunded", f"{_has('amount_refunded')} AND json_type(rec, '$.amount_refunded') = 'NULL'"),
    ("null_currency", f"{_has('currency')} AND json_type(rec, '$.currency') = 'NULL'"),
)

REASONS = ("nullif(concat_ws(',', " + ", ".join(
    f"CASE WHEN {cond} THEN '{name}' END" for name, cond in CHARGE_RULES_SQL) + "), '')")


def _charges_norm(name: str, records: str) -> str:
    return f"""{name} AS (
  SELECT page_id, record_index, run_date, extract_id,
         json_extract_string(rec, '$.id') AS payment_id,
         json_extract_string(rec, '$.customer') AS customer_id,
         {_money('$.amount')} AS amount,
         CASE WHEN {_has('amount_refunded')} THEN {_money('$.amount_refunded')}
              ELSE CAST(0 AS DECIMAL(18,2)) END AS amount_refunded,
         upper(json_extract_string(rec, '$.currency')) AS currency,
         json_extract_string(rec, '$.status') AS status,
         try_cast(json_extract(rec, '$.paid') AS BOOLEAN) AS paid,
         CASE WHEN {_has('refunded')} THEN try_cast(json_extract(rec, '$.refunded') AS BOOLEAN)
              ELSE false END AS refunded,
         json_extract_string(rec, '$.description') AS description,
         json_extract_string(rec, '$.receipt_email') AS receipt_email,
         json_extract_string(rec, '$.failure_code') AS failure_code,
         json_extract_string(rec, '$.failure_message') AS failure_message,
         try_cast(json_extract(rec, '$.created') AS BIGINT) AS created_at,
         'stripe' AS source_name,
         {REASONS} IS NULL AS is_valid,
         {REASONS} AS reasons,
         rec
  FROM {records})"""


def _contacts_norm(name: str, records: str) -> str:
    props = ",\n         ".join(
        f"json_extract_string(rec, '$.properties.{p}') AS {c}" for p, c in CONTACT_PROPERTIES.items())
    return f"""{name} AS (
  SELECT page_id, record_index, run_date, extract_id, json_extract_string(rec, '$.id') AS customer_id,
         {props},
         'hubspot' AS source_name, rec
  FROM {records})"""


def _orders_norm(name: str, records: str) -> str:
    return f"""{name} AS (
  SELECT page_id, record_index, run_date, try_cast(json_extract(rec, '$.id') AS BIGINT) AS order_id,
         try_cast(json_extract_string(rec, '$.total_price') AS DECIMAL(18,2)) AS total_price,
         json_extract_string(rec, '$.currency') AS currency,
         json_extract_string(rec, '$.financial_status') AS financial_status,
         json_extract_string(rec, '$.email') AS email,
         json_extract_string(rec, '$.customer.id') AS customer_id,
         {_iso("json_extract_string(rec, '$.created_at')")} AS created_at, rec
  FROM {records})"""


SCAN_CHARGE_PAGES_SQL = with_ctes(*PAGE_CTES, _records("charge_records", "stripe", "ok_pages"),
                                  "SELECT page_id, run_date, extract_id, record_index, CAST(rec AS VARCHAR) AS record "
                                  "FROM charge_records")

NORMALIZE_CHARGES_SQL = with_ctes(
    *PAGE_CTES, _records("charge_records", "stripe", "ok_pages"), _charges_norm("charges_norm", "charge_records"),
    """SELECT page_id, record_index, payment_id, customer_id, amount, amount_refunded, currency, status, paid,
       refunded, description, receipt_email, failure_code, failure_message, created_at, source_name, is_valid
FROM charges_norm""")

NORMALIZE_CONTACTS_SQL = with_ctes(
    *PAGE_CTES, _records("contact_records", "hubspot", "ok_pages"),
    _contacts_norm("contacts_norm", "contact_records"),
    """SELECT page_id, record_index, customer_id, email, first_name, last_name, phone, company, lifecycle_stage,
       lead_status, country, city, created_at, updated_at, owner_id, acquisition_channel, source_name
FROM contacts_norm""")

DAY_WINDOW_SQL = with_ctes(
    *PAGE_CTES, _records("charge_records", "stripe", "ok_pages"), _charges_norm("charges_norm", "charge_records"),
    """SELECT page_id, record_index, run_date, payment_id, created_at FROM charges_norm
WHERE created_at >= (run_date - DATE '1970-01-01') * 86400
  AND created_at < (run_date - DATE '1970-01-01') * 86400 + 86400""")

QUARANTINE_BAD_CHARGES_SQL = with_ctes(
    *PAGE_CTES, _records("charge_records", "stripe", "ok_pages"), _charges_norm("charges_norm", "charge_records"),
    "SELECT page_id, record_index, payment_id, reasons FROM charges_norm WHERE reasons IS NOT NULL")

SCAN_CUSTOM_SOURCE_SQL = with_ctes(
    *PAGE_CTES, _records("order_records", "shopify", "counted"), _orders_norm("orders_norm", "order_records"),
    """SELECT page_id, record_index, run_date, order_id, total_price, currency, financial_status, email,
       customer_id, created_at FROM orders_norm""")

EXTRACT_STATUS_CTES = (
    """extract_counts AS (
  SELECT c.source_name, c.run_date, c.extract_id, count(*) AS pages, sum(len(c.recs)) AS records,
         bool_or(c.request_cursor IS NULL) AS has_first,
         count(*) FILTER (WHERE c.next_cursor IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM counted c2 WHERE c2.extract_id = c.extract_id AND c2.request_cursor = c.next_cursor))
           AS missing
  FROM counted c GROUP BY 1, 2, 3)""",
    """extract_status AS (
  SELECT a.source_name, a.run_date, a.extract_id, coalesce(e.pages, 0) AS pages,
         coalesce(e.records, 0) AS records, coalesce(e.missing, 0) AS missing,
         coalesce(e.has_first, false) AND coalesce(e.missing, 0) = 0 AS complete
  FROM (SELECT DISTINCT source_name, run_date, extract_id FROM landed_pages) a
  LEFT JOIN extract_counts e ON e.extract_id = a.extract_id AND e.source_name = a.source_name
                            AND e.run_date = a.run_date)""",
)

PAGE_CHAIN_AUDIT_SQL = with_ctes(*PAGE_CTES, *EXTRACT_STATUS_CTES, """SELECT source_name, run_date,
  count(DISTINCT extract_id) AS extractions, CAST(sum(pages) AS BIGINT) AS pages,
  CAST(sum(records) AS BIGINT) AS records, CAST(sum(missing) AS BIGINT) AS missing_pages,
  bool_and(complete) AS complete
FROM extract_status GROUP BY 1, 2""")

INGEST_ISOLATED_SQL = with_ctes(
    *PAGE_CTES, *EXTRACT_STATUS_CTES, _records("counted_charges", "stripe", "counted"),
    _charges_norm("counted_norm", "counted_charges"),
    """answered AS (
  SELECT source_name, run_date, bool_and(a) AS all_answered
  FROM (SELECT source_name, run_date, extract_id, request_cursor, bool_or(ok) AS a
        FROM pages_parsed GROUP BY 1, 2, 3, 4) GROUP BY 1, 2)""",
    """status AS (SELECT source_name, run_date, bool_and(complete) AS complete,
                 CAST(sum(records) AS BIGINT) AS records FROM extract_status GROUP BY 1, 2)""",
    """bad AS (SELECT run_date, count(*) FILTER (WHERE NOT is_valid) AS bad FROM counted_norm GROUP BY 1)""",
    """reasons AS (
  SELECT a.source_name, a.run_date, coalesce(s.records, 0) AS records,
         CASE WHEN NOT a.all_answered THEN 'no_response'
              WHEN NOT coalesce(s.complete, false) THEN 'incomplete_chain'
              WHEN a.source_name = 'stripe' AND coalesce(b.bad, 0) > 0 THEN 'bad_record' END AS reason
  FROM answered a LEFT JOIN status s ON s.source_name = a.source_name AND s.run_date = a.run_date
  LEFT JOIN bad b ON b.run_date = a.run_date)""",
    "SELECT source_name, run_date, reason IS NULL AS healthy, records, reason FROM reasons")

# Presence (wire key) of each required column, per source; NULLs are counted on the
# normalised column.
_PRESENCE = {
    "stripe": {"payment_id": _has("id"), "amount": _has("amount"), "currency": _has("currency"),
               "status": _has("status"), "created_at": _has("created")},
    "hubspot": {"customer_id": _has("id"),
                "email": "coalesce(list_contains(json_keys(rec, '$.properties'), 'email'), false)",
                "created_at": "coalesce(list_contains(json_keys(rec, '$.properties'), 'createdate'), false)"},
    "shopify": {"order_id": _has("id"), "total_price": _has("total_price"), "created_at": _has("created_at")},
}
_NORMALISED = {"stripe": "charges_b", "hubspot": "contacts_b", "shopify": "orders_b"}


def _profile_ctes() -> tuple[str, ...]:
    ctes = [_records("counted_stripe", "stripe", "counted"), _charges_norm("charges_b", "counted_stripe"),
            _records("counted_hubspot", "hubspot", "counted"), _contacts_norm("contacts_b", "counted_hubspot"),
            _records("counted_shopify", "shopify", "counted"), _orders_norm("orders_b", "counted_shopify")]
    parts = []
    for source, presence in _PRESENCE.items():
        for pos, col in enumerate(REQUIRED_COLUMNS[source], start=1):
            parts.append(f"""SELECT '{source}' AS source_name, run_date, {pos} AS position, '{col}' AS column_name,
         count(*) FILTER (WHERE {presence[col]}) AS present_count,
         count(*) FILTER (WHERE {col} IS NULL) AS null_count, count(*) AS n
  FROM {_NORMALISED[source]} GROUP BY run_date""")
    ctes.append("column_profiles AS (\n  " + "\n  UNION ALL ".join(parts) + ")")
    ctes.append("""batches AS (
  SELECT b.source_name, b.run_date, coalesce(max(p.n), 0) AS record_count
  FROM (SELECT DISTINCT source_name, run_date FROM landed_pages
        WHERE source_name IN ('stripe', 'hubspot', 'shopify')) b
  LEFT JOIN column_profiles p ON p.source_name = b.source_name AND p.run_date = b.run_date
  GROUP BY 1, 2)""")
    return tuple(ctes)


PROFILE_CTES = (*PAGE_CTES, *_profile_ctes())

CHECK_NON_EMPTY_SQL = with_ctes(*PROFILE_CTES, """SELECT source_name, run_date,
  CAST(record_count AS BIGINT) AS record_count, record_count > 0 AS passed FROM batches""")

CHECK_REQUIRED_COLUMNS_SQL = with_ctes(*PROFILE_CTES, """SELECT source_name, run_date, column_name,
  CAST(present_count AS BIGINT) AS present_count, present_count > 0 AS passed FROM column_profiles""")

CHECK_NULL_RATE_SQL = with_ctes(*PROFILE_CTES, f"""SELECT source_name, run_date, column_name,
  CAST(null_count AS BIGINT) AS null_count, CAST(n AS BIGINT) AS total, CAST(null_count AS DOUBLE) / n AS null_rate,
  CAST(null_count AS DOUBLE) / n <= {NULL_RATE_LIMIT} AS passed
FROM column_profiles WHERE present_count > 0""")

VALIDATE_ALL_SQL = with_ctes(*PROFILE_CTES, f"""messages AS (
  SELECT source_name, run_date, position,
         CASE WHEN present_count = 0
              THEN 'Column ''' || column_name || ''' missing from all ' || n
                   || ' records. Possible API schema change.'
              WHEN CAST(null_count AS DOUBLE) / n > {NULL_RATE_LIMIT}
              THEN 'Column ''' || column_name || ''' has '
                   || printf('%.1f', CAST(null_count AS DOUBLE) / n * 100) || '% null rate ('
                   || null_count || '/' || n || ' records). Threshold: 5%.' END AS msg
  FROM column_profiles)""", """SELECT source_name, run_date, string_agg(msg, '; ' ORDER BY position) AS message
FROM messages WHERE msg IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT source_name, run_date, 'No records returned — API may be down or auth expired.' FROM batches
WHERE record_count = 0""")

# Loadable batches of the ingest run date: valid charges of counted pages inside the
# run date's UTC day, and every record of the counted contact pages.
_DAY = f"DATE '{INGEST_RUN_DATE}'"
RUN_BATCH_CTES = (
    *PAGE_CTES,
    _records("counted_stripe", "stripe", "counted"), _charges_norm("charges_b", "counted_stripe"),
    _records("counted_hubspot", "hubspot", "counted"), _contacts_norm("contacts_b", "counted_hubspot"),
    f"""charge_batch AS (SELECT * FROM charges_b WHERE run_date = {_DAY} AND is_valid
  AND created_at >= (run_date - DATE '1970-01-01') * 86400
  AND created_at < (run_date - DATE '1970-01-01') * 86400 + 86400)""",
    f"contact_batch AS (SELECT * FROM contacts_b WHERE run_date = {_DAY})",
)

LOAD_ALL_SQL = with_ctes(*RUN_BATCH_CTES, """SELECT 'stripe' AS source_name, count(*) AS rows_loaded FROM charge_batch
UNION ALL SELECT 'hubspot', count(*) FROM contact_batch""")

LOAD_SUMMARY_SQL = with_ctes(*RUN_BATCH_CTES, """per_source AS (
  SELECT 'stripe' AS source_name, count(*) AS rows_loaded FROM charge_batch
  UNION ALL SELECT 'hubspot', count(*) FROM contact_batch
  UNION ALL SELECT 'shopify', 0)""", """SELECT * FROM per_source
UNION ALL SELECT NULL, sum(rows_loaded) FROM per_source""")

APPEND_RAW_SQL = with_ctes(*RUN_BATCH_CTES, f"""SELECT payment_id, customer_id, amount, amount_refunded, currency,
  status, paid, refunded, description, receipt_email, failure_code, failure_message, created_at, source_name,
  {_DAY} AS _partition_date, TIMESTAMP '{INGEST_RUN_TS}' AS _loaded_at
FROM charge_batch""")
