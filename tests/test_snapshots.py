"""Snapshots, extracts, previews and text line counts."""

from __future__ import annotations

from datetime import datetime

import pytest

from silverline.config import Bronze
from silverline.plans import snapshots as P
from silverline.plans import snapshots_sql as Q
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (P.snapshot_customers, Q.SNAPSHOT_CUSTOMERS_SQL),
    (P.snapshot_orders, Q.SNAPSHOT_ORDERS_SQL),
    (P.snapshot_products, Q.SNAPSHOT_PRODUCTS_SQL),
    (P.country_customer_extract, Q.COUNTRY_CUSTOMER_EXTRACT_SQL),
    (P.text_line_counts, Q.TEXT_LINE_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


def test_preview_rows_come_from_the_feed(spark):
    folder = data_dir("odd")
    feed = Bronze(spark, folder).store_customer_feed
    preview = P.feed_preview(spark, folder)
    assert preview.count() == min(20, feed.count())
    assert preview.exceptAll(feed).count() == 0


def test_text_lines_split_on_every_break(spark):
    # Made-up documents for the test.
    docs = spark.createDataFrame(
        [(1, "a\r\nb\rab\nxyz"), (2, "A only"), (3, None), (4, "banana\n\nb")],
        "doc_id BIGINT, text STRING")
    row = P.count_lines_containing(docs, ("a", "b")).first()
    assert (row["lines_with_a"], row["lines_with_b"]) == (3, 4)


def test_publications_replace_only_their_own_target(spark, tmp_path):
    """Made-up products whose text is hard for CSV."""
    names = ['say "hi", you', " outer ", "", None, "two\nlines", "cr\r\nlf", "back\\slash\\", "über 中文", "same", "same"]
    for feed in ("store_customer_feed", "store_order_feed", "product_feed"):
        rows = spark.read.parquet(f"{data_dir('odd')}/{feed}.parquet").limit(50)
        if feed == "product_feed":
            rows = spark.createDataFrame([(1, n, n, None, "b") for n in names], rows.schema)
        rows.write.parquet(f"{tmp_path}/{feed}.parquet")
    run = lambda target, minute: {(r.table_name, r.form): r[2:] for r in P.snapshot_publish_all(
        spark, str(tmp_path), f"{tmp_path}/{target}", datetime(2024, 1, 1, 0, minute, 30)).collect()}
    one, two, again = run("a", 1), run("b", 2), run("a", 3)
    assert one["products", "csv"][:2] == (10, 9) and {k[1] for k in one} == {"csv", "parquet", "table"}
    for table in ("customers", "orders", "products"):
        for target, minute, found in (("a", 3, again), ("b", 2, two)):
            assert len({found[table, form] for form in ("csv", "parquet", "table")}) == 1
            stamps = spark.read.parquet(f"{tmp_path}/{target}/parquet/{table}").select("updated_at").distinct().collect()
            assert [r[0].minute for r in stamps] == [minute]
