"""Results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from silverline.config import Bronze
from silverline.plans import silver as S
from silverline.plans import web_reports as W
from tests.conftest import data_dir


def _instants(df):
    cols = [F.unix_seconds(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_logs_and_hours_same_in_any_zone(spark):
    folder = data_dir("odd")
    b = Bronze(spark, folder)
    results = []
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            logs = S.logs_state(b.web_log_feed, b.ip_range_feed)
            hours = W.hourly_error_rate(spark, folder)
            results.append((_instants(logs), _instants(hours)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
