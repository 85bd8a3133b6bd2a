"""Bucketed sessionisation against a plain per-client walk."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from silverline.operators.sessions import session_summaries
from silverline.plans import web_reports

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def brute(events, gap):
    out = {}
    by_client = {}
    for ip, agent, t, item in events:
        by_client.setdefault((ip, agent), []).append((t, item))
    for client, evs in by_client.items():
        evs.sort()
        start, last, n, items = None, None, 0, set()
        for t, item in evs:
            if start is not None and (t - last).total_seconds() > gap:
                out[(client, start)] = (last, n, len(items))
                start, n, items = None, 0, set()
            if start is None:
                start = t
            last, n = t, n + 1
            items.add(item)
        out[(client, start)] = (last, n, len(items))
    return out


# Made-up request events: few clients (one very busy, one with no agent), times spread
# over several hours so sessions cross bucket borders, repeated times included.
event = st.tuples(st.sampled_from(["1.1.1.1", "2.2.2.2"]), st.sampled_from(["a", None]),
                  st.integers(0, 6 * 3600), st.sampled_from(["/x", "/y", "/z"]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, max_size=40), st.sampled_from([60, 600, 1800]), st.sampled_from([300, 3600]))
def test_matches_a_plain_walk(spark, raw, gap, bucket):
    events = [(ip, ag, BASE + timedelta(seconds=s), item) for ip, ag, s, item in raw]
    df = spark.createDataFrame(events, "remote_ip STRING, agent STRING, ts TIMESTAMP, request STRING")
    got = {((r["remote_ip"], r["agent"]), r["session_start"].replace(tzinfo=timezone.utc)):
           (r["session_end"].replace(tzinfo=timezone.utc), r["events"], r["items"])
           for r in session_summaries(df, ["remote_ip", "agent"], "ts", "request", gap, bucket).collect()}
    assert got == brute(events, gap)


def windows(df):
    """The lines of the plan that put rows in order."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Window [" in line]


def test_single_events_are_never_sorted(spark):
    """Only buckets are put in order, so a busy client takes no more memory than others."""
    df = spark.createDataFrame([("1.1.1.1", None, BASE, "/x")], "remote_ip STRING, agent STRING, ts TIMESTAMP, request STRING")
    found = windows(session_summaries(df, ["remote_ip", "agent"], "ts", "request"))
    assert found and not any("_us" in line for line in found)


def test_more_requests_make_more_tasks(spark, monkeypatch, tmp_path):
    """No step keeps to the session's few partitions, whatever the number of requests."""
    folder = str(tmp_path)  # requests made up for the test
    spark.range(2000).selectExpr(
        "concat('10.0.0.', id % 7) AS remote_ip", "if(id % 3 = 0, NULL, 'agent') AS agent", "concat('/', id % 11) AS request",
        "date_format(timestamp_seconds(1704067200 + id * 97), 'dd/MM/yyyy:HH:mm:ss') AS time").write.parquet(f"{folder}/web_log_feed.parquet")
    few = web_reports.web_sessions(spark, folder)
    monkeypatch.setattr(web_reports, "REQUESTS_PER_TASK", 100)
    many = web_reports.web_sessions(spark, folder)
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert {int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)} == {20}
    assert few.count() > 0
    assert many.exceptAll(few).count() == 0 == few.exceptAll(many).count()
