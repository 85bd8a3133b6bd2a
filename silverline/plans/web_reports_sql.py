"""Reference SQL (DuckDB dialect) for the web log reports."""

from silverline.plans.oracle_sql import SILVER_GEOLOCATION_SQL, _IP_NUMBER, _LOG_TIME, _RANGE_VERSIONS

_G = f"g AS ({SILVER_GEOLOCATION_SQL})"
_TS = f"({_LOG_TIME})"

TRAFFIC_BY_COUNTRY_DAILY_SQL = f"""
WITH {_G}, l AS (SELECT *, {_IP_NUMBER} AS ip_number, CAST({_TS} AS DATE) AS day FROM web_log_feed)
SELECT l.day, g.country_name, count(*) AS requests, count(DISTINCT l.remote_ip) AS addresses
FROM l LEFT JOIN g ON l.ip_number BETWEEN g.ip1 AND g.ip2
GROUP BY 1, 2
"""

TOP_REMOTE_IPS_SQL = """
WITH g AS (SELECT remote_ip, count(*) AS requests, count(DISTINCT batch) AS days
           FROM web_log_feed WHERE remote_ip IS NOT NULL GROUP BY remote_ip)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, remote_ip) AS INTEGER) AS rank,
       remote_ip, requests, days
FROM g ORDER BY requests DESC, remote_ip LIMIT 20
"""

RESPONSE_STATUS_DAILY_SQL = f"""
WITH l AS (SELECT CAST({_TS} AS DATE) AS day, response FROM web_log_feed)
SELECT day, response, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM l GROUP BY day, response
"""

UNRESOLVED_LOG_ADDRESSES_SQL = f"""
WITH {_G}, a AS (
  SELECT remote_ip, {_IP_NUMBER} AS ip_number, count(*) AS requests
  FROM web_log_feed WHERE remote_ip IS NOT NULL GROUP BY remote_ip
)
SELECT remote_ip, CASE WHEN ip_number IS NULL THEN 'malformed' ELSE 'no_range' END AS reason,
       ip_number, requests
FROM a WHERE ip_number IS NULL
   OR NOT EXISTS (SELECT 1 FROM g WHERE a.ip_number BETWEEN g.ip1 AND g.ip2)
"""

WEB_SESSIONS_SQL = f"""
WITH e AS (
  SELECT remote_ip, agent, request, {_TS} AS ts FROM web_log_feed
  WHERE remote_ip IS NOT NULL AND {_TS} IS NOT NULL
), s AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800
                 THEN 1 ELSE 0 END AS st
  FROM e WINDOW w AS (PARTITION BY remote_ip, agent ORDER BY ts)
), n AS (
  SELECT *, sum(st) OVER (PARTITION BY remote_ip, agent ORDER BY ts, st DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s
)
SELECT remote_ip, agent, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(DISTINCT request) AS pages
FROM n GROUP BY remote_ip, agent, sid
"""

PAGE_POPULARITY_SQL = """
SELECT CASE WHEN len(string_split(request, ' ')) >= 2
            THEN split_part(string_split(request, ' ')[2], '?', 1) END AS path,
       count(*) AS requests, count(DISTINCT remote_ip) AS addresses,
       count(*) FILTER (WHERE response = '404') AS not_found
FROM web_log_feed GROUP BY 1
"""

IP_COUNTRY_LOOKUP_SQL = f"""
WITH {_G}, a AS (SELECT DISTINCT remote_ip, {_IP_NUMBER} AS ip_number FROM web_log_feed)
SELECT a.remote_ip, a.ip_number, g.ip1, g.country_code, g.country_name
FROM a JOIN g ON a.ip_number BETWEEN g.ip1 AND g.ip2
"""

WEB_LOG_GEOLOCATION_AS_OF_SQL = f"""
WITH {_RANGE_VERSIONS}, l AS (SELECT *, {_IP_NUMBER} AS ip_number FROM web_log_feed)
SELECT l.batch, l.time, l.remote_ip, l.ip_number, rv.country_code, rv.country_name, l.request, l.response
FROM l JOIN rv ON l.ip_number BETWEEN rv.ip1 AND rv.ip2 AND rv.vf <= l.batch
  AND (rv.vt IS NULL OR l.batch < rv.vt)
"""

HEAVY_ADDRESSES_DAILY_SQL = """
WITH l AS (SELECT CAST(strptime(substr(batch, 1, 10), '%Y/%m/%d') AS DATE) AS day, remote_ip, agent
           FROM web_log_feed),
t AS (SELECT day, count(*) AS total FROM l GROUP BY day),
c AS (SELECT day, remote_ip, count(*) AS requests FROM l WHERE remote_ip IS NOT NULL GROUP BY 1, 2),
a AS (
  SELECT day, remote_ip, agent FROM (
    SELECT day, remote_ip, agent, row_number() OVER (PARTITION BY day, remote_ip
        ORDER BY count(*) DESC, agent ASC) AS rn
    FROM l WHERE remote_ip IS NOT NULL AND agent IS NOT NULL GROUP BY 1, 2, 3) WHERE rn = 1
)
SELECT c.day, c.remote_ip, c.requests, c.requests / t.total AS share, a.agent AS top_agent
FROM c JOIN t ON c.day = t.day LEFT JOIN a ON a.day = c.day AND a.remote_ip = c.remote_ip
WHERE c.requests >= 0.01 * t.total
"""

HOURLY_ERROR_RATE_SQL = f"""
WITH l AS (SELECT date_trunc('hour', {_TS}) AS hour, response FROM web_log_feed)
SELECT hour, count(*) AS requests,
  count(*) FILTER (WHERE length(response) = 3 AND starts_with(response, '5')) AS errors,
  count(*) FILTER (WHERE length(response) = 3 AND starts_with(response, '5')) / count(*) AS error_rate
FROM l WHERE hour IS NOT NULL GROUP BY hour
"""

SESSIONS_DAILY_SUMMARY_SQL = f"""
WITH s AS ({WEB_SESSIONS_SQL})
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions,
       avg(epoch(session_end) - epoch(session_start)) AS avg_session_seconds,
       avg(requests) AS avg_requests, avg(pages) AS avg_pages
FROM s GROUP BY 1
"""
