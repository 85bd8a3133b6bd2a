"""Reports over the web server logs.

Requests are aggregated per address before any IP-range lookup, so the lookup
(and any join) sees one row per address, never one per request; a crawler that
sends a tenth of all requests is a single row by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.config import Bronze
from silverline.functions import ipv4_to_number, parse_log_time, request_path
from silverline.functions.dates import batch_date, utc_date
from silverline.operators.aggregates import (
    approx_distinct,
    heavy_hitters,
    share_within,
    top_k,
)
from silverline.operators.sessions import session_summaries
from silverline.plans import silver as S

#: Requests that a task puts into sessions at a time, however many there are in all.
REQUESTS_PER_TASK = 250_000


def _is_error(response: F.Column) -> F.Column:
    return (F.length(response) == 3) & response.startswith("5")


def _current_ranges(b: Bronze) -> DataFrame:
    return S.geolocation_state(b.ip_range_feed)


def _located_addresses(b: Bronze, addresses: DataFrame) -> DataFrame:
    """Distinct addresses paired with each current range containing them."""
    pts = addresses.select("remote_ip").distinct().withColumn(
        "ip_number", ipv4_to_number("remote_ip")).where(F.col("ip_number").isNotNull())
    located = S.geolocate(pts, _current_ranges(b))
    return located.select("remote_ip", "ip_number", F.col("_ip1").alias("ip1"),
                          F.col("_country_code").alias("country_code"),
                          F.col("_country_name").alias("country_name"))


def traffic_by_country_daily(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Requests and distinct addresses per request day and country (current IP ranges)."""
    b = Bronze(spark, bronze_dir)
    logs = b.web_log_feed
    per_ip = logs.groupBy(utc_date(parse_log_time("time")).alias("day"), "remote_ip").agg(
        F.count(F.lit(1)).alias("n"))
    countries = _located_addresses(b, per_ip.where(F.col("remote_ip").isNotNull())).select(
        "remote_ip", "country_name")
    joined = per_ip.join(countries, "remote_ip", "left")
    return joined.groupBy("day", "country_name").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count_distinct("remote_ip").alias("addresses"),
    )


def top_remote_ips(spark: SparkSession, bronze_dir: str, k: int = 20) -> DataFrame:
    """The k addresses with the most requests, with the number of days they appear."""
    logs = Bronze(spark, bronze_dir).web_log_feed.where(F.col("remote_ip").isNotNull())
    per = logs.groupBy("remote_ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("batch").alias("days"))
    top = top_k(per, [F.col("requests").desc(), F.col("remote_ip").asc()], k)
    return top.select("rank", "remote_ip", "requests", "days")


def response_status_daily(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Requests per request day and response code, with the code's share of the day."""
    logs = Bronze(spark, bronze_dir).web_log_feed
    per = logs.groupBy(utc_date(parse_log_time("time")).alias("day"), "response").agg(
        F.count(F.lit(1)).alias("requests"))
    return share_within(per, "requests", ["day"]).select("day", "response", "requests", "share")


def unresolved_log_addresses(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Addresses that cannot be geolocated: malformed, or in no current range."""
    b = Bronze(spark, bronze_dir)
    per = b.web_log_feed.where(F.col("remote_ip").isNotNull()).groupBy("remote_ip").agg(
        F.count(F.lit(1)).alias("requests")).withColumn("ip_number", ipv4_to_number("remote_ip"))
    resolved = _located_addresses(b, per).select("remote_ip").distinct()
    unresolved = per.join(resolved, "remote_ip", "left_anti")
    reason = F.when(F.col("ip_number").isNull(), F.lit("malformed")).otherwise(F.lit("no_range"))
    return unresolved.select("remote_ip", reason.alias("reason"), "ip_number", "requests")


def web_sessions(spark: SparkSession, bronze_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per client (address, agent) split by more than ``gap_seconds`` of inactivity."""
    logs = Bronze(spark, bronze_dir).web_log_feed
    events = logs.select("remote_ip", "agent", "request", parse_log_time("time").alias("ts")).where(
        F.col("remote_ip").isNotNull() & F.col("ts").isNotNull())
    tasks = logs.count() // REQUESTS_PER_TASK
    if tasks <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        tasks = None
    s = session_summaries(events, ["remote_ip", "agent"], "ts", "request", gap_seconds, tasks=tasks)
    return s.select("remote_ip", "agent", "session_start", "session_end",
                    F.col("events").alias("requests"), F.col("items").alias("pages"))


def page_popularity(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Requests, distinct clients and 404s per requested path."""
    logs = Bronze(spark, bronze_dir).web_log_feed
    return logs.groupBy(request_path("request").alias("path")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("remote_ip").alias("addresses"),
        F.count_if(F.col("response") == "404").alias("not_found"),
    )


def ip_country_lookup(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every distinct well-formed address with each current range that contains it."""
    b = Bronze(spark, bronze_dir)
    return _located_addresses(b, b.web_log_feed.where(F.col("remote_ip").isNotNull()))


def web_log_geolocation_as_of(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every log row geolocated with the IP ranges in force at the row's own batch."""
    b = Bronze(spark, bronze_dir)
    rows = S.log_rows(b.web_log_feed)
    pairs = rows.where(F.col("ip_number").isNotNull()).select(
        "remote_ip", "batch", "ip_number").distinct()
    located = S.geolocate_as_of(pairs, S.range_versions(b.ip_range_feed)).select(
        "remote_ip", "batch", F.col("_country_code").alias("country_code"),
        F.col("_country_name").alias("country_name"))
    joined = rows.join(located, ["remote_ip", "batch"], "inner")
    return joined.select("batch", "time", "remote_ip", "ip_number", "country_code",
                         "country_name", "request", "response")


def heavy_addresses_daily(spark: SparkSession, bronze_dir: str, threshold: float = 0.01) -> DataFrame:
    """Per delivery day, addresses sending at least ``threshold`` of the day's requests."""
    logs = Bronze(spark, bronze_dir).web_log_feed.withColumn("day", batch_date("batch"))
    per_ip = logs.groupBy("day", "remote_ip").agg(F.count(F.lit(1)).alias("requests"))
    shared = share_within(per_ip, "requests", ["day"], few_groups=True)
    heavy = shared.where(F.col("remote_ip").isNotNull() & (F.col("share") >= threshold))
    # A day has at most 1 / threshold such addresses, so only their agents are counted.
    few = F.broadcast(heavy.select("day", "remote_ip")) if threshold >= 0.001 else heavy.select("day", "remote_ip")
    agents = logs.where(F.col("agent").isNotNull()).join(few, ["day", "remote_ip"], "left_semi").groupBy(
        "day", "remote_ip", "agent").agg(F.count(F.lit(1)).alias("n"))
    top = agents.groupBy("day", "remote_ip").agg(F.min(F.struct((-F.col("n")).alias("neg"), "agent")).alias("_top"))
    return heavy.join(top, ["day", "remote_ip"], "left").select(
        "day", "remote_ip", "requests", "share", F.col("_top.agent").alias("top_agent"))


def hourly_error_rate(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Requests and the share of server errors per hour of request time (UTC)."""
    logs = Bronze(spark, bronze_dir).web_log_feed
    ts = parse_log_time("time")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
    per = logs.where(ts.isNotNull()).groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(_is_error(F.col("response"))).alias("errors"),
    )
    return per.withColumn("error_rate", F.col("errors") / F.col("requests"))


def approx_distinct_ips_daily(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Requests and estimated distinct addresses per delivery batch (HLL sketches)."""
    logs = Bronze(spark, bronze_dir).web_log_feed
    return logs.groupBy("batch").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(approx_distinct("remote_ip"), F.lit(0)).alias("addresses_estimate"),
    )


def heavy_hitter_ips_approx(spark: SparkSession, bronze_dir: str, share: float = 0.01,
                            counters: int = 1000) -> DataFrame:
    """Addresses sending at least ``share`` of all requests, from one bounded-memory pass.

    A Misra-Gries summary with ``counters`` counters per partition undercounts by at
    most N/(counters+1); keeping estimates of at least ``share`` minus that slack
    returns every true heavy hitter and nothing below ``share - 1/counters``.
    """
    logs = Bronze(spark, bronze_dir).web_log_feed
    summary = heavy_hitters(logs, "remote_ip", counters, count_rows=True)
    # The summary is bounded (counters x partitions rows), so one window over it is cheap.
    both = summary.withColumn(
        "_n", F.sum(F.when(F.col("remote_ip").isNull(), F.col("count"))).over(Window.partitionBy()))
    cut = F.col("_n") * (share - 1.0 / counters)
    return both.where(F.col("remote_ip").isNotNull() & (F.col("count") >= cut)).select(
        "remote_ip", F.col("count").alias("requests_estimate"))


def sessions_daily_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per UTC day of session start: sessions, mean length in seconds, mean requests
    and mean distinct pages per session."""
    s = web_sessions(spark, bronze_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("session_start") / 86400).cast("int"))
    length = (F.unix_seconds("session_end") - F.unix_seconds("session_start")).cast("double")
    return s.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(length).alias("avg_session_seconds"),
        F.avg("requests").alias("avg_requests"),
        F.avg("pages").alias("avg_pages"),
    )
