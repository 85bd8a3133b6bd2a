"""Web log reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from silverline.plans import web_reports as R
from silverline.plans import web_reports_sql as Q
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (R.traffic_by_country_daily, Q.TRAFFIC_BY_COUNTRY_DAILY_SQL),
    (R.top_remote_ips, Q.TOP_REMOTE_IPS_SQL),
    (R.response_status_daily, Q.RESPONSE_STATUS_DAILY_SQL),
    (R.unresolved_log_addresses, Q.UNRESOLVED_LOG_ADDRESSES_SQL),
    (R.web_sessions, Q.WEB_SESSIONS_SQL),
    (R.page_popularity, Q.PAGE_POPULARITY_SQL),
    (R.ip_country_lookup, Q.IP_COUNTRY_LOOKUP_SQL),
    (R.web_log_geolocation_as_of, Q.WEB_LOG_GEOLOCATION_AS_OF_SQL),
    (R.heavy_addresses_daily, Q.HEAVY_ADDRESSES_DAILY_SQL),
    (R.hourly_error_rate, Q.HOURLY_ERROR_RATE_SQL),
    (R.sessions_daily_summary, Q.SESSIONS_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)
