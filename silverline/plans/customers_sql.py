"""Reference SQL (DuckDB dialect) for customer history."""

from silverline.plans.oracle_sql import _CURATED_CUSTOMERS

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH {_CURATED_CUSTOMERS},
r AS (
  SELECT *, row_number() OVER (PARTITION BY email, batch ORDER BY src DESC NULLS LAST,
    customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, address DESC NULLS LAST,
    city DESC NULLS LAST, postalcode DESC NULLS LAST, country DESC NULLS LAST,
    phone DESC NULLS LAST, credit_card DESC NULLS LAST) AS rn
  FROM c WHERE email IS NOT NULL
), b AS (SELECT * FROM r WHERE rn = 1),
f AS (
  SELECT *, lag(row(customer_id, customer_name, address, city, postalcode, country, phone, credit_card))
      OVER (PARTITION BY email ORDER BY batch) AS prev,
    row(customer_id, customer_name, address, city, postalcode, country, phone, credit_card) AS cur
  FROM b
), v AS (SELECT * FROM f WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT email, customer_id, customer_name, address, city, postalcode, country, phone, credit_card,
  updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY email ORDER BY batch) AS valid_to,
  lead(updated_at) OVER (PARTITION BY email ORDER BY batch) IS NULL AS is_current
FROM v
"""
