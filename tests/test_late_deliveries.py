"""Late and corrected delivery folders, and values that must survive files and parsing."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from silverline.functions.dates import epoch_to_timestamp
from silverline.functions.network import ipv4_to_number
from silverline.operators.aggregates import approx_distinct, global_row_number
from silverline.plans.jobs import STEP_ORDER, SilverJobs
from silverline.sinks.files import write_csv
from silverline.sources.files import read_csv_header_strings, read_tagged_folders
from silverline.sources.messages import quarantined_messages, unpack_messages
from tests.conftest import data_dir

FEEDS = ("store_customer_feed", "store_order_feed", "product_feed", "rate_feed", "ip_range_feed", "web_log_feed", "ecomm_message")
DAYS = ("2024/01/01/09", "2024/01/02/09", "2024/01/03/09", "2024/01/04/09")


@pytest.fixture(scope="module")
def four_days(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("bronze"))
    for feed in FEEDS:
        spark.read.parquet(f"{data_dir('odd')}/{feed}.parquet").where(F.col("batch").isin(*DAYS)).write.parquet(
            f"{root}/{feed}.parquet")
    clean = SilverJobs(spark, root, f"{root}/clean-lake")
    clean.refresh()
    return root, {t: Counter(map(str, clean.read(t).collect())) for t in STEP_ORDER}


@pytest.mark.parametrize("late", [DAYS[0], DAYS[1], DAYS[3]])
def test_a_late_folder_gives_the_tables_of_a_clean_run(spark, four_days, tmp_path, late):
    root, clean = four_days
    rows = lambda jobs: {t: Counter(map(str, jobs.read(t).collect())) for t in STEP_ORDER}
    jobs = SilverJobs(spark, root, str(tmp_path))
    jobs.catch_up(STEP_ORDER, within=[d for d in DAYS if d != late])
    before = rows(jobs)
    assert before["store_orders"] != clean["store_orders"]
    report = {r.table_name: r for r in jobs.apply_folder(late).collect()}
    assert rows(jobs) == clean
    for t in STEP_ORDER:
        assert report[t].row_count == clean[t].total()
        assert report[t].added == (clean[t] - before[t]).total() and report[t].removed == (before[t] - clean[t]).total()
    for folder in (late, "2024/01/02/10"):  # a second time, and a folder that no feed has
        assert all(r.added == r.removed == 0 for r in jobs.apply_folder(folder).collect())


def test_new_and_late_folders_reach_a_running_job(spark, four_days, tmp_path):
    """One object, refreshed again after a late folder of each feed arrived."""
    root, clean = four_days
    for feed in FEEDS:
        spark.read.parquet(f"{root}/{feed}.parquet").where(F.col("batch") != DAYS[1]).write.parquet(f"{tmp_path}/{feed}.parquet")
    jobs = SilverJobs(spark, str(tmp_path), f"{tmp_path}/lake")
    jobs.refresh()
    for feed in FEEDS:
        spark.read.parquet(f"{root}/{feed}.parquet").where(F.col("batch") == DAYS[1]).write.mode("append").parquet(
            f"{tmp_path}/{feed}.parquet")
    jobs.refresh()
    assert {t: Counter(map(str, jobs.read(t).collect())) for t in STEP_ORDER} == clean
    records = {t: jobs.tables.record(t) for t in (*STEP_ORDER, "_refresh")}
    jobs.refresh()
    assert {t: jobs.tables.record(t) for t in records} == records


def test_csv_keeps_values(spark, tmp_path):
    rows = [("a \"quoted\" title, with comma ", datetime(2024, 1, 1, 2, 3, 4, 123456, tzinfo=timezone.utc))]
    write_csv(spark.createDataFrame(rows, "title string, at timestamp"), str(tmp_path / "t"))
    got = read_csv_header_strings(spark, str(tmp_path / "t")).first()
    assert got.title == rows[0][0] and "04.123456" in got.at


def test_tagged_folder_without_a_delivery(spark, tmp_path):
    spark.range(1).write.csv(f"{tmp_path}/EUR/2024/01/01/09")
    read = lambda codes: read_tagged_folders(spark, str(tmp_path), codes, "2024/01/01/09", "id long")
    assert [r.folder_code for r in read(["EUR", "GBP"]).collect()] == ["EUR"]
    assert read(["GBP"]).count() == 0


def test_values_at_the_edge(spark):
    one = spark.range(1)
    assert one.select(ipv4_to_number(F.lit("1.2.3.4\n"))).first()[0] is None
    assert one.select(epoch_to_timestamp(F.lit("1704067200000000"))).first()[0] is None
    values = spark.createDataFrame([("",), ("a",), (None,)], "v string")
    assert values.select(approx_distinct("v")).first()[0] == 2
    repeated = '{"data": {"order_number": "x", "order_number": 2}}'  # the last value counts
    bodies = ['{"data": {"order_number": 1}} trailing', '{"data": {"order_number": 1}}', "{", '{"data": 1}', repeated]
    messages = spark.createDataFrame([(i, "b", b.encode()) for i, b in enumerate(bodies)],
                                     "sequence_number long, batch string, body binary")
    assert {r.sequence_number: r.reason for r in quarantined_messages(messages).collect()} == {
        0: "invalid_json", 2: "invalid_json", 3: "no_data"}
    assert unpack_messages(messages.where("sequence_number = 4")).first().order_number == "2"


def test_global_numbers_have_no_gaps(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("h"))
    ranked = global_row_number(rows, [F.col("h")], "rank")
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (300_000, 1, 300_000)


def test_late_rates_rewrite_only_the_sales_they_convert(spark, tmp_path):
    days = [f"2024/01/0{i}/09" for i in range(1, 6)]
    tables = {
        "rate_feed": ([(days[0], "EUR", 1.0), (days[1], "EUR", 2.0), (days[3], "EUR", 4.0)],
                      "batch string, folder_code string, currency_value float"),
        "store_order_feed": ([(i, 1, 1, "01/01/2024", 1, 8.0, currency, "NEW", d) for i, (d, currency) in
                              enumerate((d, c) for d in days for c in ("EUR", "none"))],
                             "order_number long, customer_id long, product_id long, order_date string, units int, "
                             "sale_price float, currency string, order_mode string, batch string"),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = SilverJobs(spark, str(tmp_path), f"{tmp_path}/lake")
    spark.createDataFrame(tables["rate_feed"][0][:1] + tables["rate_feed"][0][2:], tables["rate_feed"][1]).write.parquet(
        f"{tmp_path}/early/rate_feed.parquet")
    jobs.bronze.folders["rate_feed"] = f"{tmp_path}/early/rate_feed.parquet"
    jobs.catch_up(["store_orders"])
    jobs.bronze.folders.clear()
    jobs._start()
    assert jobs.apply("store_orders", days[-1]) == days[1:3]
    clean = SilverJobs(spark, str(tmp_path), f"{tmp_path}/clean")
    clean.catch_up(["store_orders"])
    assert Counter(jobs.read("store_orders").collect()) == Counter(clean.read("store_orders").collect())
