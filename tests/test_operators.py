"""Merges, joins and plans on small hand-built rows, plus property tests."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverline.config import Bronze
from silverline.operators.history import as_of_join, versions
from silverline.operators.joins import not_in, range_join
from silverline.operators.merge import apply_changes, delete_where, insert_only, latest_per_key, upsert
from silverline.plans import silver as S
from silverline.plans import web_reports
from tests.conftest import data_dir

T = "k INT, v STRING"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_cases(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], T)
    batch = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], T)
    got = rows(upsert(target, batch, ["k"]))
    assert got == rows(spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "n"), (None, "m")], T))
    empty = spark.createDataFrame([], T)
    assert rows(upsert(empty, batch, ["k"])) == rows(batch)
    assert rows(upsert(target, empty, ["k"])) == rows(target)
    assert rows(upsert(upsert(target, batch, ["k"]), batch.where("k is not null"), ["k"])) == got


def test_latest_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, "x", "b1"), (1, "y", "b1"), (1, "a", "b0"), (None, "n", "b2"),
                                (None, "n", "b2")], "k INT, v STRING, batch STRING")
    got = rows(latest_per_key(df, ["k"], [F.col("batch")]))
    assert got == rows(spark.createDataFrame([(1, "y", "b1"), (None, "n", "b2"), (None, "n", "b2")],
                                             "k INT, v STRING, batch STRING"))


def test_composite_keys(spark):
    t = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "a INT, b INT, v STRING")
    u = spark.createDataFrame([(1, 2, "c")], "a INT, b INT, v STRING")
    assert rows(upsert(t, u, ["a", "b"])) == [(1, 1, "a"), (1, 2, "c")]


def test_insert_only_first_delivery_wins(spark):
    # Made-up addresses and delivery folders.
    target = spark.createDataFrame([("1.1.1.1", "old", "b0")], "k STRING, v STRING, batch STRING")
    batch = spark.createDataFrame([("1.1.1.1", "x", "b1"), ("2.2.2.2", "y", "b1"), ("2.2.2.2", "y", "b1"),
                                   ("2.2.2.2", "z", "b2"), (None, "n", "b2")], "k STRING, v STRING, batch STRING")
    got = rows(insert_only(target, batch, ["k"], batch_col="batch"))
    assert got == sorted([("1.1.1.1", "old", "b0"), ("2.2.2.2", "y", "b1"), ("2.2.2.2", "y", "b1"),
                          (None, "n", "b2")], key=str)


def test_delete_and_apply_changes(spark):
    t = spark.createDataFrame([(1, "NEW"), (2, None), (3, "delete")], "k INT, m STRING")
    assert rows(delete_where(t, F.col("m") == "DELETE")) == rows(t)
    b = spark.createDataFrame([(1, "DELETE"), (4, "DELETE")], "k INT, m STRING")
    assert rows(apply_changes(t, b, ["k"], F.col("m") == "DELETE")) == rows(t.where("k <> 1"))


def test_not_in_sql_rules(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k INT")
    one = spark.createDataFrame([(1,)], "k INT")
    with_null = spark.createDataFrame([(1,), (None,)], "k INT")
    empty = spark.createDataFrame([], "k INT")
    assert rows(not_in(child, one, "k", "k")) == [(2,)]
    assert rows(not_in(child, with_null, "k", "k")) == []
    assert rows(not_in(child, empty, "k", "k")) == rows(child)
    assert rows(not_in(child, one, "k", "k", null_aware=False)) == rows(spark.createDataFrame([(2,), (None,)], "k INT"))


ranges_st = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5_000_000)),
                               st.one_of(st.none(), st.integers(0, 5_000_000))), max_size=12)
points_st = st.lists(st.integers(0, 5_000_000), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ranges=ranges_st, points=points_st, bits=st.sampled_from([4, 12, 20]))
def test_range_join_equals_brute_force(spark, ranges, points, bits):
    r = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(ranges)], "rid INT, lo BIGINT, hi BIGINT")
    p = spark.createDataFrame([(i, v) for i, v in enumerate(points)], "pid INT, v BIGINT")
    got = sorted((x["pid"], x["rid"]) for x in range_join(p, "v", r, "lo", "hi", bits=bits).collect())
    want = sorted((pi, ri) for pi, v in enumerate(points) for ri, (lo, hi) in enumerate(ranges)
                  if lo is not None and hi is not None and lo <= v <= hi)
    assert got == want


def test_as_of_join_both_paths(spark):
    changes = spark.createDataFrame([("EUR", "b1", 1.0), ("EUR", "b3", 3.0), ("CAD", "b2", 2.0)],
                                    "code STRING, batch STRING, rate DOUBLE")
    hist = versions(changes, ["code"])
    facts = spark.createDataFrame([("EUR", "b0"), ("EUR", "b1"), ("EUR", "b2"), ("EUR", "b4"), ("CAD", "b1"),
                                   ("CAD", "b9"), (None, "b5")], "cur STRING, batch STRING")
    for bc in (True, False):
        got = rows(as_of_join(facts, hist, ["cur"], ["code"], broadcast=bc).select("cur", "batch", "rate"))
        assert got == sorted([("EUR", "b1", 1.0), ("EUR", "b2", 1.0), ("EUR", "b4", 3.0), ("CAD", "b9", 2.0)],
                             key=str)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_avoid_nested_loops(spark):
    folder = data_dir("odd")
    b = Bronze(spark, folder)
    for df in (S.orders_state(b.store_order_feed, b.rate_feed),
               S.customers_state(b.store_customer_feed),
               S.logs_state(b.web_log_feed, b.ip_range_feed),
               web_reports.traffic_by_country_daily(spark, folder)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_lookup_join_drops_unknown_and_null(spark):
    from silverline.operators.joins import lookup_join
    facts = spark.createDataFrame([("EUR", 1), ("XXX", 2), (None, 3)], "cur STRING, n INT")
    rates = spark.createDataFrame([("EUR", 0.9)], "cur STRING, rate DOUBLE")
    assert rows(lookup_join(facts, rates, ["cur"])) == [("EUR", 1, 0.9)]


def test_conform_casts_and_orders_columns(spark):
    from silverline.schemas import conform
    df = spark.createDataFrame([("x", "12", "1.5")], "extra STRING, units STRING, price STRING")
    out = conform(df, "price FLOAT, units INT")
    assert out.columns == ["price", "units"] and tuple(out.first()) == (1.5, 12)
    bad = conform(spark.createDataFrame([("n/a", "1")], "price STRING, units STRING"), "price FLOAT, units INT")
    assert tuple(bad.first()) == (None, 1)


def test_global_row_number_matches_a_window(spark):
    from pyspark.sql import Window

    from silverline.operators.aggregates import global_row_number

    df = spark.range(0, 2000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    order = [F.col("a").desc(), F.col("b").asc()]
    got = {(r["a"], r["b"]): r["rank"] for r in global_row_number(df, order, partitions=7).collect()}
    want = {(r["a"], r["b"]): r["rank"] for r in
            df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_scans_read_only_needed_columns_and_push_filters(spark):
    folder = data_dir("odd")
    b = Bronze(spark, folder)
    plan = _plan(S.orders_state(b.store_order_feed, b.rate_feed))
    order_scans = [line for line in plan.split("\n") if "store_order_feed" in line]
    assert order_scans, plan
    for line in order_scans:
        assert "sale_price_usd" not in line and "updated_at" not in line
        assert "PushedFilters: [IsNotNull(currency)" in line
    logs_plan = _plan(web_reports.top_remote_ips(spark, folder))
    scan = [line for line in logs_plan.split("\n") if "web_log_feed" in line][0]
    assert "ReadSchema: struct<remote_ip:string,batch:string>" in scan
