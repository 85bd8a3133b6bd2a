"""Reference SQL (DuckDB dialect) for the curated silver tables.

Each constant states, independently of the Spark code, what a job returns when
all batches of the bronze feeds (registered as views under their feed names) are
applied in folder order. The tests run them in DuckDB and compare results with
the Spark jobs row for row.
"""

_BATCH_TIME = "strptime(batch, '%Y/%m/%d/%H')"


def _country(col: str = "country") -> str:
    return f"""CASE WHEN {col} IN ('United States', 'USA') THEN 'USA'
       WHEN {col} IN ('United Kingdom', 'UK') THEN 'UK'
       WHEN {col} IN ('Canada', 'CAN') THEN 'CAN'
       WHEN {col} IN ('India', 'IND') THEN 'IND' ELSE {col} END"""


_COUNTRY = _country()

# Rates in force at each sale's batch: an as-of join on the latest rate delivery
# at or before the batch; US dollars always convert at 1.
_RATES_CTE = f"""rc AS (
  SELECT folder_code AS code, batch AS rb, max(currency_value) AS rate
  FROM rate_feed WHERE folder_code <> 'USD' GROUP BY folder_code, batch
)"""


def _usd(price: str = "sale_price") -> str:
    return (f"CASE WHEN currency = 'USD' THEN {price} ELSE CAST(CAST({price} AS DOUBLE) / "
            f"NULLIF(CAST(CAST(rate AS VARCHAR) AS DOUBLE), 0) AS FLOAT) END")


SILVER_STORE_ORDERS_SQL = f"""
WITH {_RATES_CTE},
conv AS (
  SELECT o.*, r.rate FROM store_order_feed o ASOF JOIN rc r
    ON o.currency = r.code AND o.batch >= r.rb
  UNION ALL
  SELECT o.*, CAST(1 AS FLOAT) AS rate FROM store_order_feed o WHERE o.currency = 'USD'
),
typed AS (
  SELECT order_number, customer_id, product_id,
    CASE WHEN regexp_full_match(order_date, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
         THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_date,
    units, sale_price, currency, order_mode, {_usd()} AS sale_price_usd,
    {_BATCH_TIME} AS updated_at, batch,
    CASE order_mode WHEN 'NEW' THEN 0 WHEN 'DELETE' THEN 2 ELSE 1 END AS mr
  FROM conv
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY batch DESC, mr DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    units DESC NULLS LAST, sale_price DESC NULLS LAST, currency DESC NULLS LAST,
    order_mode DESC NULLS LAST, sale_price_usd DESC NULLS LAST) AS rn
  FROM typed
)
SELECT order_number, customer_id, product_id, order_date, units, sale_price, currency,
       order_mode, sale_price_usd, updated_at
FROM ranked WHERE rn = 1 AND order_mode IS DISTINCT FROM 'DELETE'
"""

SILVER_CURRENCY_SQL = f"""
WITH d AS (
  SELECT folder_code, batch, max(currency_value) AS v FROM rate_feed GROUP BY folder_code, batch
), r AS (
  SELECT *, row_number() OVER (PARTITION BY folder_code ORDER BY batch DESC) AS rn FROM d
)
SELECT v AS currency_value, folder_code AS currency_name, {_BATCH_TIME} AS updated_at
FROM r WHERE rn = 1
"""

SILVER_GEOLOCATION_SQL = f"""
WITH w AS (
  SELECT *, row_number() OVER (PARTITION BY ip1, batch
      ORDER BY ip2 DESC NULLS LAST, country_code ASC, country_name DESC NULLS LAST) AS rb
  FROM ip_range_feed WHERE ip1 IS NOT NULL
), l AS (
  SELECT *, row_number() OVER (PARTITION BY ip1 ORDER BY batch DESC) AS rn FROM w WHERE rb = 1
)
SELECT ip1, ip2, country_code, country_name, {_BATCH_TIME} AS updated_at FROM l WHERE rn = 1
UNION ALL
SELECT ip1, ip2, country_code, country_name, {_BATCH_TIME} FROM ip_range_feed WHERE ip1 IS NULL
"""

SILVER_PRODUCTS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch DESC,
      updated_at DESC NULLS LAST, product_name DESC NULLS LAST,
      product_category DESC NULLS LAST) AS rn
  FROM product_feed
)
SELECT product_id, product_name, product_category, {_BATCH_TIME} AS updated_at
FROM r WHERE rn = 1
"""

_CURATED_CUSTOMERS = f"""c AS (
  SELECT customer_id, customer_name, sha256(address) AS address, city, postalcode,
    {_COUNTRY} AS country,
    sha256(phone) AS phone, lower(email) AS email, sha256(sha256(credit_card)) AS credit_card,
    {_BATCH_TIME} AS updated_at, batch, updated_at AS src
  FROM store_customer_feed
)"""

_CUSTOMER_COLS = ("customer_id, customer_name, address, city, postalcode, country, phone, email, "
                  "credit_card, updated_at")

SILVER_STORE_CUSTOMERS_SQL = f"""
WITH {_CURATED_CUSTOMERS},
r AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY batch DESC, src DESC NULLS LAST,
    customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, address DESC NULLS LAST,
    city DESC NULLS LAST, postalcode DESC NULLS LAST, country DESC NULLS LAST,
    phone DESC NULLS LAST, credit_card DESC NULLS LAST) AS rn
  FROM c WHERE email IS NOT NULL
)
SELECT {_CUSTOMER_COLS} FROM r WHERE rn = 1
UNION ALL
SELECT {_CUSTOMER_COLS} FROM c WHERE email IS NULL
"""

_IP_NUMBER = """CASE WHEN regexp_full_match(remote_ip, '\\d+\\.\\d+\\.\\d+\\.\\d+')
       AND TRY_CAST(split_part(remote_ip, '.', 1) AS BIGINT) <= 255
       AND TRY_CAST(split_part(remote_ip, '.', 2) AS BIGINT) <= 255
       AND TRY_CAST(split_part(remote_ip, '.', 3) AS BIGINT) <= 255
       AND TRY_CAST(split_part(remote_ip, '.', 4) AS BIGINT) <= 255
  THEN TRY_CAST(split_part(remote_ip, '.', 1) AS BIGINT) * 16777216
     + TRY_CAST(split_part(remote_ip, '.', 2) AS BIGINT) * 65536
     + TRY_CAST(split_part(remote_ip, '.', 3) AS BIGINT) * 256
     + TRY_CAST(split_part(remote_ip, '.', 4) AS BIGINT) END"""

_LOG_TIME = """CASE WHEN regexp_full_match(time, '\\d{2}/\\d{2}/\\d{4}:([01]\\d|2[0-3]):[0-5]?\\d:[0-5]\\d')
  THEN try_strptime(regexp_replace(time, ':(\\d):(\\d\\d)$', ':0\\1:\\2'), '%d/%m/%Y:%H:%M:%S') END"""

# Ranges in force per batch: each (ip1, batch) winner is valid until the next
# batch that re-sends the same ip1.
_RANGE_VERSIONS = """rw AS (
  SELECT *, row_number() OVER (PARTITION BY ip1, batch
      ORDER BY ip2 DESC NULLS LAST, country_code ASC, country_name DESC NULLS LAST) AS rb
  FROM ip_range_feed WHERE ip1 IS NOT NULL
), rv AS (
  SELECT ip1, ip2, country_code, country_name, batch AS vf,
         lead(batch) OVER (PARTITION BY ip1 ORDER BY batch) AS vt
  FROM rw WHERE rb = 1
)"""

SILVER_WEB_LOGS_SQL = f"""
WITH {_RANGE_VERSIONS},
l AS (SELECT *, {_IP_NUMBER} AS ip_number FROM web_log_feed),
m AS (
  SELECT l.*, rv.country_name FROM l JOIN rv
    ON l.ip_number BETWEEN rv.ip1 AND rv.ip2 AND rv.vf <= l.batch
   AND (rv.vt IS NULL OR l.batch < rv.vt)
),
f AS (SELECT remote_ip, min(batch) AS fb FROM m GROUP BY remote_ip)
SELECT strftime({_LOG_TIME}, '%Y-%m-%d %H:%M:%S') AS time, m.remote_ip, country_name,
       ip_number, request, response, agent, {_BATCH_TIME} AS updated_at
FROM m JOIN f ON m.remote_ip = f.remote_ip AND m.batch = f.fb
"""

_ECOMM_PARSED = f"""{_RATES_CTE},
msg AS (
  SELECT sequence_number, batch, decode(body) AS t FROM ecomm_message
), ok AS (
  SELECT sequence_number, batch, CAST(t AS JSON) AS j FROM msg
  WHERE json_valid(t) AND json_type(t) = 'OBJECT' AND json_type(t, '$.data') = 'OBJECT'
), f AS (
  SELECT sequence_number, batch,
    json_extract_string(j, '$.data.customer_name') AS customer_name,
    sha256(json_extract_string(j, '$.data.address')) AS address,
    json_extract_string(j, '$.data.city') AS city,
    json_extract_string(j, '$.data.country') AS country0,
    json_extract_string(j, '$.data.currency') AS currency,
    json_extract_string(j, '$.data.email') AS email,
    json_extract_string(j, '$.data.order_date') AS od,
    json_extract_string(j, '$.data.order_mode') AS order_mode,
    TRY_CAST(json_extract_string(j, '$.data.order_number') AS BIGINT) AS order_number,
    sha256(json_extract_string(j, '$.data.phone')) AS phone,
    json_extract_string(j, '$.data.postalcode') AS postalcode,
    json_extract_string(j, '$.data.product_name') AS product_name,
    TRY_CAST(json_extract_string(j, '$.data.sale_price') AS FLOAT) AS sale_price
  FROM ok
), conv AS (
  SELECT f.*, r.rate FROM f ASOF JOIN rc r ON f.currency = r.code AND f.batch >= r.rb
  UNION ALL
  SELECT f.*, CAST(1 AS FLOAT) FROM f WHERE f.currency = 'USD'
), e AS (
  SELECT sequence_number, batch, customer_name, address, city,
    {_country('country0')} AS country,
    currency, email,
    CASE WHEN regexp_full_match(od, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
         THEN CAST(try_strptime(od, '%d/%m/%Y') AS DATE) END AS order_date,
    order_mode, order_number, phone, postalcode, product_name, sale_price,
    {_usd()} AS sale_price_usd, {_BATCH_TIME} AS updated_at
  FROM conv
)"""

_ECOMM_COLS = ("customer_name, address, city, country, currency, email, order_date, order_mode, "
               "order_number, phone, postalcode, product_name, sale_price, sale_price_usd, updated_at")

SILVER_ECOMMERCE_SQL = f"""
WITH {_ECOMM_PARSED},
r AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY batch DESC, sequence_number DESC) AS rn
  FROM e WHERE email IS NOT NULL
)
SELECT {_ECOMM_COLS} FROM r WHERE rn = 1
UNION ALL SELECT {_ECOMM_COLS} FROM e WHERE email IS NULL
"""

SILVER_ECOMMERCE_BY_ORDER_SQL = f"""
WITH {_ECOMM_PARSED},
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY batch DESC, sequence_number DESC) AS rn
  FROM e WHERE order_number IS NOT NULL
)
SELECT {_ECOMM_COLS} FROM r WHERE rn = 1 AND order_mode IS DISTINCT FROM 'DELETE'
UNION ALL SELECT {_ECOMM_COLS} FROM e WHERE order_number IS NULL AND order_mode IS DISTINCT FROM 'DELETE'
"""

ORPHAN_ORDERS_SQL = f"""
WITH o AS ({SILVER_STORE_ORDERS_SQL}), p AS ({SILVER_PRODUCTS_SQL})
SELECT * FROM o WHERE product_id NOT IN (SELECT product_id FROM p)
"""

STORE_ORDERS_AS_OF_SQL = SILVER_STORE_ORDERS_SQL.replace(
    "FROM store_order_feed o", "FROM (SELECT * FROM store_order_feed WHERE batch <= '2024/02/15/09') o"
).replace("FROM rate_feed WHERE", "FROM rate_feed WHERE batch <= '2024/02/15/09' AND")

ORDERS_REJECTED_UNKNOWN_CURRENCY_SQL = f"""
WITH {_RATES_CTE}
SELECT order_number, customer_id, product_id, order_date, units, sale_price, currency, order_mode, batch
FROM store_order_feed o
WHERE o.currency IS NULL OR (o.currency <> 'USD'
  AND NOT EXISTS (SELECT 1 FROM rc WHERE rc.code = o.currency AND rc.rb <= o.batch))
"""

ECOMM_QUARANTINE_SQL = """
WITH m AS (SELECT sequence_number, batch, decode(body) AS t FROM ecomm_message),
r AS (
  SELECT sequence_number, batch, t,
    CASE WHEN NOT json_valid(t) THEN 'invalid_json'
         WHEN json_type(t) <> 'OBJECT' OR coalesce(json_type(t, '$.data'), '') <> 'OBJECT' THEN 'no_data'
         WHEN TRY_CAST(json_extract_string(t, '$.data.order_number') AS BIGINT) IS NULL
           THEN 'bad_order_number' END AS reason
  FROM m
)
SELECT sequence_number, batch, reason, t AS body_text FROM r WHERE reason IS NOT NULL
"""

SILVER_GEOLOCATION_HISTORY_SQL = f"""
WITH {_RANGE_VERSIONS}
SELECT ip1, ip2, country_code, country_name, strptime(vf, '%Y/%m/%d/%H') AS valid_from,
       strptime(vt, '%Y/%m/%d/%H') AS valid_to
FROM rv
"""

ORDERS_UNKNOWN_CURRENCY_DAILY_SQL = f"""
WITH r AS ({ORDERS_REJECTED_UNKNOWN_CURRENCY_SQL})
SELECT batch, currency, count(*) AS records FROM r GROUP BY batch, currency
"""
