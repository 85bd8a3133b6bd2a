"""Approximate queries against exact answers computed with plain aggregates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from silverline.config import Bronze
from silverline.functions import mailbox, normalize_country
from silverline.plans import sales_reports as R
from silverline.plans import silver as S
from silverline.plans import web_reports as W
from silverline.sources.messages import unpack_messages
from tests.conftest import data_dir

SCALES = ["odd", "sf0.01"]


def _close(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_ips_per_batch(spark, scale):
    folder = data_dir(scale)
    logs = Bronze(spark, folder).web_log_feed
    exact = {r["batch"]: (r["n"], r["d"]) for r in logs.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("remote_ip").alias("d")).collect()}
    got = W.approx_distinct_ips_daily(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r["batch"]]
        assert r["requests"] == n and _close(r["addresses_estimate"], d)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_buyers_per_country(spark, scale):
    folder = data_dir(scale)
    sales = unpack_messages(Bronze(spark, folder).ecomm_message).select(
        normalize_country("country").alias("country"), mailbox("email").alias("buyer"))
    exact = {r["country"]: (r["n"], r["d"]) for r in sales.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("buyer").alias("d")).collect()}
    got = R.approx_distinct_buyers_by_country(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r["country"]]
        assert r["messages"] == n and _close(r["buyers_estimate"], d)


@pytest.mark.parametrize("scale", SCALES)
def test_quantile_ranks(spark, scale):
    folder = data_dir(scale)
    b = Bronze(spark, folder)
    orders = S.orders_state(b.store_order_feed, b.rate_feed).where(F.col("sale_price_usd").isNotNull())
    values = {}
    for r in orders.select("currency", F.col("sale_price_usd").cast("double").alias("v")).collect():
        values.setdefault(r["currency"], []).append(r["v"])
    got = R.approx_sale_price_quantiles(spark, folder).collect()
    assert {r["currency"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["currency"]])
        n = len(vs)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks, (col, r[col])
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, scale):
    folder = data_dir(scale)
    logs = Bronze(spark, folder).web_log_feed
    n = logs.count()
    exact = {r["remote_ip"]: r["c"] for r in logs.where(F.col("remote_ip").isNotNull())
             .groupBy("remote_ip").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["remote_ip"]: r["requests_estimate"] for r in W.heavy_hitter_ips_approx(spark, folder).collect()}
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.009 * n:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - exact[ip]) <= 0.001 * n


def test_heavy_hitters_bound_with_few_counters(spark):
    # Made-up skewed stream: one value holds a third of the rows.
    values = ["hot"] * 300 + [f"v{i % 97}" for i in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "x STRING").repartition(4)
    from silverline.operators.aggregates import heavy_hitters
    got = {r["x"]: r["count"] for r in heavy_hitters(df, "x", counters=10).collect()}
    assert 300 - len(values) / 11 <= got["hot"] <= 300
