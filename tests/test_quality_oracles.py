"""Feed quality reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from silverline.plans import feed_quality as R
from silverline.plans import feed_quality_sql as Q
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (R.batch_volume_report, Q.BATCH_VOLUME_REPORT_SQL),
    (R.order_feed_quality_daily, Q.ORDER_FEED_QUALITY_DAILY_SQL),
    (R.customer_feed_quality_daily, Q.CUSTOMER_FEED_QUALITY_DAILY_SQL),
    (R.merge_key_conflicts, Q.MERGE_KEY_CONFLICTS_SQL),
    (R.shared_customer_emails, Q.SHARED_CUSTOMER_EMAILS_SQL),
    (R.rate_feed_gaps, Q.RATE_FEED_GAPS_SQL),
    (R.rate_history_daily, Q.RATE_HISTORY_DAILY_SQL),
    (R.ip_range_quality, Q.IP_RANGE_QUALITY_SQL),
    (R.ip_range_compaction, Q.IP_RANGE_COMPACTION_SQL),
    (R.ecomm_schema_drift, Q.ECOMM_SCHEMA_DRIFT_SQL),
    (R.order_feed_reconciliation, Q.ORDER_FEED_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)
