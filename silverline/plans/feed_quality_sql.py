"""Reference SQL (DuckDB dialect) for the feed quality reports."""

from silverline.plans.oracle_sql import (
    ORDERS_REJECTED_UNKNOWN_CURRENCY_SQL,
    SILVER_GEOLOCATION_SQL,
    SILVER_STORE_ORDERS_SQL,
)

_FEEDS = ("store_customer_feed", "store_order_feed", "product_feed", "rate_feed", "ip_range_feed",
          "web_log_feed", "ecomm_message", "crm_contacts")

BATCH_VOLUME_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, batch, count(*) AS rows, count(DISTINCT f) AS distinct_rows "
    f"FROM {t} f GROUP BY batch" for t in _FEEDS
)

ORDER_FEED_QUALITY_DAILY_SQL = """
WITH rc AS (
  SELECT folder_code AS code, min(batch) AS first_batch FROM rate_feed
  WHERE folder_code <> 'USD' GROUP BY folder_code
), d AS (
  SELECT batch, count(DISTINCT f) AS dn FROM store_order_feed f GROUP BY batch
), k AS (
  SELECT f.*, (f.currency = 'USD' OR EXISTS (
      SELECT 1 FROM rc WHERE rc.code = f.currency AND rc.first_batch <= f.batch)) AS known
  FROM store_order_feed f
)
SELECT k.batch, count(*) AS rows, count(*) - any_value(d.dn) AS repeated_rows,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
  count(*) FILTER (WHERE product_id IS NULL) AS null_product,
  count(*) FILTER (WHERE order_date IS NOT NULL AND NOT coalesce(
      regexp_full_match(order_date, '\\d{2}/\\d{2}/\\d{4}')
      AND try_strptime(order_date, '%m/%d/%Y') IS NOT NULL, false)) AS bad_dates,
  count(*) FILTER (WHERE NOT coalesce(known, false)) AS unknown_currency,
  count(*) FILTER (WHERE order_mode IS NULL OR order_mode NOT IN ('NEW', 'EDIT', 'DELETE')) AS odd_modes
FROM k JOIN d ON k.batch = d.batch
GROUP BY k.batch
"""

CUSTOMER_FEED_QUALITY_DAILY_SQL = """
SELECT batch, count(*) AS rows, count(*) - count(DISTINCT f) AS repeated_rows,
  count(*) FILTER (WHERE customer_name = 'customer_name' AND email = 'email') AS header_lines,
  count(*) FILTER (WHERE email IS NULL) AS null_emails,
  count(*) FILTER (WHERE email <> trim(email)) AS padded_emails,
  count(*) FILTER (WHERE country IS NOT NULL AND country NOT IN
    ('United States', 'USA', 'United Kingdom', 'UK', 'Canada', 'CAN', 'India', 'IND')) AS unmapped_countries
FROM store_customer_feed f GROUP BY batch
"""

MERGE_KEY_CONFLICTS_SQL = """
SELECT batch, lower(email) AS email, count(*) AS rows, count(DISTINCT customer_id) AS customer_ids
FROM store_customer_feed f WHERE email IS NOT NULL
GROUP BY batch, lower(email) HAVING count(DISTINCT f) >= 2
"""

SHARED_CUSTOMER_EMAILS_SQL = """
SELECT lower(trim(email)) AS mailbox, count(DISTINCT customer_id) AS customer_ids,
  min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id,
  count(DISTINCT email) AS spellings
FROM store_customer_feed WHERE email IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""

RATE_FEED_GAPS_SQL = """
WITH codes AS (SELECT DISTINCT folder_code FROM rate_feed WHERE folder_code <> 'USD'),
days AS (SELECT DISTINCT batch FROM rate_feed),
g AS (
  SELECT c.folder_code, d.batch,
    (SELECT count(*) FROM rate_feed r WHERE r.folder_code = c.folder_code AND r.batch = d.batch) AS n,
    (SELECT count(*) FROM rate_feed r WHERE r.folder_code = c.folder_code AND r.batch = d.batch
       AND r.currency_value > 0) AS u
  FROM codes c, days d
)
SELECT folder_code, batch,
  CASE WHEN n = 0 THEN 'missing' WHEN u = 0 THEN 'unusable' WHEN n > 1 THEN 'several_lines' END AS issue
FROM g WHERE n = 0 OR u = 0 OR n > 1
"""

RATE_HISTORY_DAILY_SQL = """
WITH d AS (SELECT folder_code, batch, max(currency_value) AS v FROM rate_feed GROUP BY 1, 2),
codes AS (SELECT folder_code, min(batch) AS fb FROM rate_feed GROUP BY 1),
days AS (SELECT DISTINCT batch FROM rate_feed),
g AS (SELECT c.folder_code, s.batch FROM codes c JOIN days s ON s.batch >= c.fb)
SELECT CAST(strptime(substr(g.batch, 1, 10), '%Y/%m/%d') AS DATE) AS day,
  g.folder_code AS currency_name, d.v AS currency_value,
  EXISTS (SELECT 1 FROM rate_feed r WHERE r.folder_code = g.folder_code AND r.batch = g.batch) AS delivered
FROM g ASOF JOIN d ON g.folder_code = d.folder_code AND g.batch >= d.batch
"""

IP_RANGE_QUALITY_SQL = f"""
WITH g AS ({SILVER_GEOLOCATION_SQL}),
v AS (SELECT * FROM g WHERE ip1 IS NOT NULL AND ip2 IS NOT NULL AND ip1 <= ip2),
o AS (
  SELECT a.ip1, count(*) AS overlaps FROM v a JOIN v b
    ON a.ip1 <> b.ip1 AND a.ip1 <= b.ip2 AND b.ip1 <= a.ip2 GROUP BY a.ip1
)
SELECT ip1, ip2, country_code,
  CASE WHEN ip1 IS NULL OR ip2 IS NULL THEN 'null_bound' ELSE 'inverted' END AS problem,
  CAST(0 AS BIGINT) AS overlaps
FROM g WHERE ip1 IS NULL OR ip2 IS NULL OR ip1 > ip2
UNION ALL
SELECT v.ip1, v.ip2, v.country_code, 'overlap', o.overlaps FROM v JOIN o ON v.ip1 = o.ip1
"""

IP_RANGE_COMPACTION_SQL = f"""
WITH g AS ({SILVER_GEOLOCATION_SQL}),
v AS (SELECT * FROM g WHERE ip1 IS NOT NULL AND ip2 IS NOT NULL AND ip1 <= ip2),
s AS (
  SELECT *, CASE WHEN max(ip2) OVER (PARTITION BY country_code ORDER BY ip1, ip2
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 >= ip1 THEN 0 ELSE 1 END AS st
  FROM v
), r AS (
  SELECT *, sum(st) OVER (PARTITION BY country_code ORDER BY ip1, ip2
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s
)
SELECT country_code, min(ip1) AS run_start, max(ip2) AS run_end, count(*) AS ranges
FROM r GROUP BY country_code, run
"""

ECOMM_SCHEMA_DRIFT_SQL = """
WITH m AS (
  SELECT batch, CAST(decode(body) AS JSON) AS j FROM ecomm_message
  WHERE json_valid(decode(body)) AND json_type(decode(body)) = 'OBJECT' AND json_type(decode(body), '$.data') = 'OBJECT'
), x AS (
  SELECT unnest(['customer_name', 'address', 'city', 'country', 'currency', 'email', 'order_date', 'order_mode',
    'order_number', 'phone', 'postalcode', 'product_name', 'sale_price']) AS field
), k AS (SELECT batch, j, unnest(list_distinct(json_keys(j, '$.data'))) AS field FROM m),
t AS (
  SELECT field, batch, CASE json_type(j->'data'->field) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type FROM k
  UNION ALL
  SELECT field, batch, 'absent' FROM m, x WHERE NOT list_contains(json_keys(j, '$.data'), field)
)
SELECT field, json_type, field IN (FROM x) AS expected, count(*) AS messages, min(batch) AS first_batch, max(batch) AS last_batch
FROM t GROUP BY ALL
"""

ORDER_FEED_RECONCILIATION_SQL = f"""
WITH o AS ({SILVER_STORE_ORDERS_SQL}), r AS ({ORDERS_REJECTED_UNKNOWN_CURRENCY_SQL}),
all_rows AS (SELECT batch, count(*) AS n FROM store_order_feed GROUP BY batch),
no_rate AS (SELECT batch, count(*) AS n FROM r GROUP BY batch),
rated AS (
  SELECT f.* FROM store_order_feed f
  WHERE f.currency = 'USD' OR EXISTS (SELECT 1 FROM rate_feed x WHERE x.folder_code = f.currency AND x.batch <= f.batch)
),
parts AS (
  SELECT batch, 'no_rate' AS outcome, n AS records FROM no_rate
  UNION ALL SELECT batch, 'tombstone', count(*) FROM rated WHERE order_mode = 'DELETE' GROUP BY batch
  UNION ALL SELECT batch, 'deleted', count(*) FROM rated
    WHERE order_mode IS DISTINCT FROM 'DELETE' AND order_number NOT IN (SELECT order_number FROM o) GROUP BY batch
  UNION ALL SELECT strftime(updated_at, '%Y/%m/%d/%H'), 'current', count(*) FROM o GROUP BY 1
)
SELECT * FROM parts
UNION ALL
SELECT a.batch, 'replaced', a.n - coalesce(sum(p.records), 0)::BIGINT AS records
FROM all_rows a LEFT JOIN parts p ON a.batch = p.batch GROUP BY a.batch, a.n HAVING records > 0
"""
