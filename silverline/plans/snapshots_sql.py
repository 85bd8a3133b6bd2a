"""Reference SQL (DuckDB dialect) for snapshots and extracts."""

from silverline.plans.oracle_sql import _country

_STAMP = "TIMESTAMP '2024-04-01 09:00:00'"

SNAPSHOT_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, sha256(address) AS address, city, postalcode,
  {_country()} AS country, sha256(phone) AS phone, lower(email) AS email,
  sha256(sha256(credit_card)) AS credit_card, {_STAMP} AS updated_at
FROM store_customer_feed
"""

SNAPSHOT_ORDERS_SQL = f"""
SELECT order_number, customer_id, product_id,
  CASE WHEN regexp_full_match(order_date, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
       THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_date,
  units, sale_price, currency, order_mode, {_STAMP} AS updated_at
FROM store_order_feed
"""

SNAPSHOT_PRODUCTS_SQL = f"""
SELECT product_id AS product_code, product_name, product_category, {_STAMP} AS updated_at
FROM product_feed
"""

COUNTRY_CUSTOMER_EXTRACT_SQL = """
SELECT * FROM store_customer_feed WHERE country = 'United Kingdom'
ORDER BY customer_id ASC NULLS FIRST, batch LIMIT 100
"""

TEXT_LINE_COUNTS_SQL = """
WITH l AS (SELECT unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS line FROM documents)
SELECT count(*) FILTER (WHERE contains(line, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(line, 'b')) AS lines_with_b
FROM l
"""
