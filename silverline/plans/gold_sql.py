"""Reference SQL (DuckDB dialect) for the gold tables, over the feeds as views."""

from silverline.plans.oracle_sql import (
    SILVER_ECOMMERCE_BY_ORDER_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_STORE_CUSTOMERS_SQL,
    SILVER_STORE_ORDERS_SQL,
)

GOLD_SALES_SQL = f"""
WITH o AS ({SILVER_STORE_ORDERS_SQL}), p AS ({SILVER_PRODUCTS_SQL}), c AS ({SILVER_STORE_CUSTOMERS_SQL}),
e AS ({SILVER_ECOMMERCE_BY_ORDER_SQL}),
b AS (
  SELECT * FROM c WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, email NULLS LAST,
    customer_name NULLS LAST, country NULLS LAST) = 1
)
SELECT 'store' AS channel, o.order_number, o.order_date, b.customer_name, b.country, p.product_name, p.product_category,
       o.units, o.currency, o.sale_price_usd, o.updated_at
FROM o LEFT JOIN b ON o.customer_id = b.customer_id LEFT JOIN p ON o.product_id = p.product_id
UNION ALL
SELECT 'ecommerce', order_number, order_date, customer_name, country, product_name, NULL, NULL, currency, sale_price_usd,
       updated_at
FROM e
"""
