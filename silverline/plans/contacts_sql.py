"""Reference SQL (DuckDB dialect) for the contacts reports."""

CONTACTS_VIOLATION_REPORT_SQL = """
WITH r AS (
  SELECT *, CASE WHEN id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY batch, id) END AS nid,
            CASE WHEN email IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY batch, email) END AS nem
  FROM crm_contacts
)
SELECT batch, id, email, 'null_id' AS rule FROM r WHERE id IS NULL
UNION ALL SELECT batch, id, email, 'repeated_id' FROM r WHERE nid > 1
UNION ALL SELECT batch, id, email, 'null_name' FROM r WHERE first_name IS NULL OR last_name IS NULL
UNION ALL SELECT batch, id, email, 'long_name' FROM r WHERE length(first_name) > 100 OR length(last_name) > 100
UNION ALL SELECT batch, id, email, 'null_email' FROM r WHERE email IS NULL
UNION ALL SELECT batch, id, email, 'long_email' FROM r WHERE length(email) > 255
UNION ALL SELECT batch, id, email, 'repeated_email' FROM r WHERE nem > 1
"""
