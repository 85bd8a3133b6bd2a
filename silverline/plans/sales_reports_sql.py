"""Reference SQL (DuckDB dialect) for the sales reports, over the feeds as views."""

from silverline.plans.oracle_sql import (
    SILVER_ECOMMERCE_BY_ORDER_SQL,
    SILVER_ECOMMERCE_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_STORE_CUSTOMERS_SQL,
    SILVER_STORE_ORDERS_SQL,
    _RATES_CTE,
    _country,
    _usd,
)

_O = f"o AS ({SILVER_STORE_ORDERS_SQL})"
_C = f"c AS ({SILVER_STORE_CUSTOMERS_SQL})"
_P = f"p AS ({SILVER_PRODUCTS_SQL})"

DAILY_SALES_USD_SQL = f"""
WITH {_O}
SELECT order_date, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units,
       sum(CAST(sale_price_usd AS DOUBLE)) AS revenue_usd,
       count(*) FILTER (WHERE sale_price_usd IS NULL) AS orders_without_usd
FROM o GROUP BY order_date
"""

SALES_BY_COUNTRY_MONTH_SQL = f"""
WITH {_O}, {_C},
cc AS (
  SELECT customer_id, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, email ASC NULLS LAST) AS rn
    FROM c WHERE customer_id IS NOT NULL) WHERE rn = 1
)
SELECT cc.country, CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS orders,
       sum(CAST(o.sale_price_usd AS DOUBLE)) AS revenue_usd
FROM o LEFT JOIN cc ON o.customer_id = cc.customer_id
GROUP BY 1, 2
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH {_O}, {_P}
SELECT p.product_category, count(*) AS orders, CAST(sum(o.units) AS BIGINT) AS units,
       sum(CAST(o.sale_price_usd AS DOUBLE)) AS revenue_usd,
       count(DISTINCT o.product_id) AS products
FROM o LEFT JOIN p ON o.product_id = p.product_id
GROUP BY 1
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {_O},
g AS (
  SELECT customer_id, coalesce(sum(CAST(sale_price_usd AS DOUBLE)), 0) AS revenue_usd,
         count(*) AS orders
  FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue_usd DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, revenue_usd, orders
FROM g ORDER BY revenue_usd DESC, customer_id ASC LIMIT 100
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {_O}
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS orders, CAST(sum(units) AS BIGINT) AS units,
       sum(CAST(sale_price_usd AS DOUBLE)) AS revenue_usd,
       count(DISTINCT currency) AS currencies
FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

PRODUCTS_NEVER_ORDERED_SQL = f"""
WITH {_O}, {_P}
SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.product_id = p.product_id)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
WITH {_O}, {_C}
SELECT customer_id, customer_name, email, country, updated_at FROM c
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM o WHERE o.customer_id = c.customer_id)
"""

CHANNEL_SALES_DAILY_SQL = f"""
WITH {_O}, e AS ({SILVER_ECOMMERCE_SQL}),
s AS (SELECT order_date, count(*) AS n, sum(CAST(sale_price_usd AS DOUBLE)) AS r
      FROM o WHERE order_date IS NOT NULL GROUP BY 1),
m AS (SELECT order_date, count(*) AS n, sum(CAST(sale_price_usd AS DOUBLE)) AS r
      FROM e WHERE order_date IS NOT NULL GROUP BY 1)
SELECT coalesce(s.order_date, m.order_date) AS order_date, coalesce(s.n, 0) AS store_orders,
       s.r AS store_revenue_usd, coalesce(m.n, 0) AS ecomm_orders, m.r AS ecomm_revenue_usd
FROM s FULL OUTER JOIN m ON s.order_date = m.order_date
"""

_VALID_SALES = f"""v AS (
  SELECT sequence_number, batch, CAST(decode(body) AS JSON) AS j FROM ecomm_message
  WHERE json_valid(decode(body)) AND json_type(decode(body)) = 'OBJECT'
    AND json_type(decode(body), '$.data') = 'OBJECT'
), s AS (
  SELECT {_country("json_extract_string(j, '$.data.country')")} AS country,
    lower(trim(json_extract_string(j, '$.data.email'))) AS buyer,
    TRY_CAST(json_extract_string(j, '$.data.order_number') AS BIGINT) AS order_number,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.data.order_date'), '\\d{{2}}/\\d{{2}}/\\d{{4}}')
         THEN CAST(try_strptime(json_extract_string(j, '$.data.order_date'), '%d/%m/%Y') AS DATE)
    END AS order_date
  FROM v
)"""

ECOMM_REPEAT_BUYERS_SQL = f"""
WITH {_VALID_SALES}
SELECT buyer, count(DISTINCT order_number) AS orders, count(*) AS messages,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM s WHERE buyer IS NOT NULL GROUP BY buyer HAVING count(DISTINCT order_number) >= 2
"""

ECOMM_PRODUCT_SALES_SQL = f"""
WITH e AS ({SILVER_ECOMMERCE_BY_ORDER_SQL})
SELECT product_name, count(*) AS orders, sum(CAST(sale_price_usd AS DOUBLE)) AS revenue_usd,
       count(DISTINCT lower(trim(email))) AS buyers
FROM e GROUP BY product_name
"""

CUSTOMER_COUNTRY_DISTRIBUTION_SQL = f"""
WITH {_C}
SELECT country, count(*) AS customers, count(*) / (SELECT count(*) FROM c) AS share,
       count(phone) AS with_phone
FROM c GROUP BY country
"""

EMAIL_DOMAIN_SUMMARY_SQL = f"""
WITH {_C}, d AS (
  SELECT CASE WHEN strpos(email, '@') > 0
              THEN trim(regexp_extract(email, '@([^@]*)$', 1), ' ') ELSE '' END AS domain
  FROM c WHERE email IS NOT NULL
)
SELECT domain, count(*) AS customers, count(*) / (SELECT count(*) FROM d) AS share
FROM d GROUP BY domain
"""

ORDER_CHANGE_AUDIT_SQL = """
SELECT order_number, count(*) AS records,
  count(*) FILTER (WHERE order_mode = 'NEW') AS new_rows,
  count(*) FILTER (WHERE order_mode = 'EDIT') AS edit_rows,
  count(*) FILTER (WHERE order_mode = 'DELETE') AS delete_rows,
  count(*) FILTER (WHERE order_mode IS NULL OR order_mode NOT IN ('NEW', 'EDIT', 'DELETE')) AS other_rows,
  min(batch) AS first_batch, max(batch) AS last_batch,
  count(*) FILTER (WHERE order_mode = 'DELETE') > 0 AS deleted,
  count(*) FILTER (WHERE order_mode = 'NEW') = 0 AS never_new
FROM store_order_feed GROUP BY order_number
"""

LATE_ORDERS_REPORT_SQL = """
WITH t AS (
  SELECT order_number,
    CASE WHEN regexp_full_match(order_date, '\\d{2}/\\d{2}/\\d{4}')
         THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_date,
    batch, CAST(strptime(substr(batch, 1, 10), '%Y/%m/%d') AS DATE) AS bd
  FROM store_order_feed WHERE order_mode = 'NEW'
)
SELECT order_number, order_date, batch, CAST(bd - order_date AS INTEGER) AS lag_days
FROM t WHERE order_date IS NOT NULL AND bd - order_date > 7
"""

RATES_IN_FORCE_FOR_ORDERS_SQL = f"""
WITH {_RATES_CTE},
found AS (
  SELECT o.order_number, o.batch, o.currency, o.sale_price, r.rb AS rate_batch,
    r.code IS NOT NULL OR coalesce(o.currency = 'USD', false) AS has_rate,
    CASE WHEN o.currency = 'USD' THEN CAST(1 AS FLOAT) ELSE r.rate END AS rate
  FROM store_order_feed o ASOF LEFT JOIN rc r ON o.currency = r.code AND o.batch >= r.rb
)
SELECT order_number, batch, currency, sale_price, has_rate, rate AS currency_value, rate_batch,
       {_usd()} AS sale_price_usd
FROM found
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH {_O},
firsts AS (
  SELECT customer_id, date_trunc('month', min(order_date)) AS cohort_month
  FROM o WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort_month, date_trunc('month', order_date)) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers, count(*) AS orders,
       sum(CAST(sale_price_usd AS DOUBLE)) AS revenue_usd, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention
FROM o JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
WHERE order_date IS NOT NULL GROUP BY 1, 2
"""
