"""The per-batch refresh equals the one-write catch-up, and survives being stopped."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from silverline.config import new_workspace
from silverline.plans import curation
from silverline.plans import silver as S
from silverline.plans.jobs import STEP_ORDER, SilverJobs
from silverline.plans.jobs import TABLES as TABLE_SPECS
from silverline.sources.messages import quarantined_messages, unpack_messages
from tests.conftest import data_dir

FEEDS = ("store_customer_feed", "store_order_feed", "product_feed", "rate_feed", "ip_range_feed",
         "web_log_feed", "ecomm_message")
TABLES = [t for t in STEP_ORDER if t != "orphan_orders"]


@pytest.fixture(scope="module")
def mini_bronze(spark):
    """The first five delivery folders of the odd tables: a short run with dirty rows."""
    src = data_dir("odd")
    first = sorted(r[0] for r in spark.read.parquet(f"{src}/store_order_feed.parquet")
                   .select("batch").distinct().collect())[:5]
    out = new_workspace(spark, "mini-bronze")
    for feed in FEEDS:
        spark.read.parquet(f"{src}/{feed}.parquet").where(F.col("batch").isin(first)).write.parquet(
            f"{out}/{feed}.parquet")
    return out, first


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _tables(jobs):
    return {t: jobs.read(t) for t in STEP_ORDER}


def test_refresh_equals_catch_up(spark, mini_bronze):
    folder, _ = mini_bronze
    stepped = SilverJobs(spark, folder, new_workspace(spark, "lake"))
    stepped.refresh()
    fused = SilverJobs(spark, folder, new_workspace(spark, "lake"))
    fused.catch_up(list(STEP_ORDER))
    for t in STEP_ORDER:
        assert _same(stepped.read(t), fused.read(t)), t


def test_catalog_tables_show_committed_versions(spark, mini_bronze):
    folder, _ = mini_bronze
    root = new_workspace(spark, "lake")
    jobs = SilverJobs(spark, folder, root, database="catalog_probe_" + uuid.uuid4().hex[:8])
    jobs.refresh()
    for t in STEP_ORDER:
        catalogued = spark.table(f"{jobs.database}.{t}")
        assert _same(catalogued, jobs.read(t)), t


@pytest.mark.parametrize("stop_table", ["products", "store_orders", "orphan_orders"])
def test_resume_after_stop_matches_uninterrupted(spark, mini_bronze, stop_table):
    folder, batches = mini_bronze
    clean = SilverJobs(spark, folder, new_workspace(spark, "lake"))
    want_counts = {r["table_name"]: r["row_count"] for r in clean.refresh().collect()}
    root = new_workspace(spark, f"lake-{uuid.uuid4().hex[:6]}")
    got = curation.refresh_with_restart(spark, folder, batches[2], stop_table, lake_root=root)
    assert {r["table_name"]: r["row_count"] for r in got.collect()} == want_counts
    resumed = SilverJobs(spark, folder, root)
    for t in STEP_ORDER:
        assert _same(resumed.read(t), clean.read(t)), t
    assert resumed.last_complete_batch() == batches[-1]
    # Every table took each of its folders once.
    for t in TABLES:
        record = resumed.tables.record(t)
        assert record["written"] == len(record["folders"][TABLE_SPECS[t].feeds[0]]), t


def test_a_day_writes_only_its_own_rows(spark, mini_bronze):
    folder, batches = mini_bronze
    root = new_workspace(spark, "lake")
    jobs = SilverJobs(spark, folder, root)
    jobs.catch_up(TABLES, hi=batches[3])
    files = lambda: {f for t in TABLES for f in jobs.changes(t).inputFiles()}
    before = files()
    jobs.refresh()
    after = files()
    assert before < after and all(f"batch={batches[4].replace('/', '%252F')}" in f or batches[4].replace("/", "%2F") in f
                                  for f in after - before)


def test_merge_history_follows_the_tables(spark, mini_bronze):
    folder, batches = mini_bronze
    jobs = SilverJobs(spark, folder, new_workspace(spark, "lake"))
    jobs.catch_up(TABLES)
    history = {(r.table_name, r.batch): r for r in jobs.merge_history().collect()}
    for t in TABLES:
        key, before = TABLE_SPECS[t].key, {}
        for b in [x for x in batches if (t, x) in history]:
            rows, r = jobs.read(t, upto=b).collect(), history[t, b]
            keys = {x[key] for x in rows if key and x[key] is not None}
            written = {x[key] for x in rows if key and x.updated_at.strftime("%Y/%m/%d/%H") == b} - {None}
            loose = len(rows) - len(keys)
            assert r.row_count == len(rows), (t, b)
            assert r.deleted == len(before.get("keys", set()) - keys), (t, b)
            assert r.inserted == len(keys - before.get("keys", set())) + loose - before.get("loose", 0), (t, b)
            assert r.updated == len(written & before.get("keys", set())), (t, b)
            before = {"keys": keys, "loose": loose}


def test_orphans_follow_from_the_last_set_and_the_changed_orders(spark, mini_bronze, monkeypatch):
    folder, batches = mini_bronze
    tables = ["store_orders", "products", "orphan_orders"]
    jobs = SilverJobs(spark, folder, new_workspace(spark, "lake"))
    jobs.catch_up(tables, hi=batches[2])
    read, whole = jobs.read, []
    monkeypatch.setattr(jobs, "read", lambda table, upto=None: whole.append(table) or read(table, upto))
    for b in batches[3:]:
        for t in tables:
            jobs.apply(t, b)
    assert "store_orders" not in whole
    clean = SilverJobs(spark, folder, new_workspace(spark, "lake"))
    clean.catch_up(tables)
    assert _same(read("orphan_orders"), clean.read("orphan_orders"))


def test_rows_are_counted_without_their_values(spark, mini_bronze):
    """Counts equal those of the whole rows, but only keys, times and modes are shuffled."""
    folder, _ = mini_bronze
    jobs = SilverJobs(spark, folder, new_workspace(spark, "lake"))
    jobs.catch_up(list(STEP_ORDER))
    for t in STEP_ORDER:
        assert _same(jobs.rows_by_update([t]).drop("table_name"),
                     jobs.read(t).groupBy("updated_at").agg(F.count(F.lit(1)).alias("row_count"))), t
    plan = jobs.rows_by_update()._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert any("order_number" in line for line in aggregates)
    assert not any(value in line for line in aggregates for value in ("sale_price", "customer_name"))


def test_a_delivery_meets_only_what_is_in_force(spark, mini_bronze, monkeypatch):
    """The last folder's orders are compared with one rate per currency, not with its history."""
    folder, batches = mini_bronze
    jobs = SilverJobs(spark, folder, new_workspace(spark, "lake"))
    jobs.catch_up(["store_orders", "logs"], hi=batches[3])
    used = {}
    orders, locate = S.order_changes, S.locate_addresses
    monkeypatch.setattr(S, "order_changes", lambda f, r, rates, b: used.update(rates=rates) or orders(f, r, rates, b))
    monkeypatch.setattr(S, "locate_addresses", lambda f, ranges, b: used.update(ranges=ranges) or locate(f, ranges, b))
    for t in ("store_orders", "logs"):
        jobs.apply(t, batches[4])
    for item, key in (("rates", "currency_name"), ("ranges", "ip1")):
        assert 0 < used[item].count() == used[item].select(key).distinct().count() < jobs.reference(item)[0].count()


def test_each_message_is_parsed_once(spark, mini_bronze):
    messages = spark.read.parquet(f"{mini_bronze[0]}/ecomm_message.parquet")
    for rows in (unpack_messages(messages).where("currency = 'USD'"), quarantined_messages(messages)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
