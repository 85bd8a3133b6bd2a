"""Busy addresses of a day, on log rows made up for the test."""

from __future__ import annotations

from silverline.plans.web_reports import heavy_addresses_daily


def test_only_agents_of_heavy_addresses_are_counted(spark, tmp_path):
    day = "2024/02/15/09"
    rows = [("1.1.1.1", "b", day)] * 40 + [("1.1.1.1", "a", day)] * 40 + [("1.1.1.1", None, day)] * 60
    rows += [("2.2.2.2", None, day)] * 5 + [(None, "a", day)] * 50 + [(f"9.9.9.{i}", "c", day) for i in range(105)]
    spark.createDataFrame(rows, "remote_ip STRING, agent STRING, batch STRING").write.parquet(f"{tmp_path}/web_log_feed.parquet")
    found = heavy_addresses_daily(spark, str(tmp_path))
    assert {(r.remote_ip, r.requests, r.share, r.top_agent) for r in found.collect()} == {
        ("1.1.1.1", 140, 140 / 300, "a"), ("2.2.2.2", 5, 5 / 300, None)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
