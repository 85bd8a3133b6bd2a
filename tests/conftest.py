"""Shared fixtures: one local Spark session, the test data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = (
    "store_customer_feed", "store_order_feed", "product_feed", "rate_feed", "ip_range_feed",
    "web_log_feed", "ecomm_message", "movies", "ratings", "crm_contacts", "documents",
)


def data_dir(scale: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("silverline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="silverline-tests-"))
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="silverline-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.6g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(tz=None).replace(tzinfo=None) if False else v.replace(tzinfo=None) \
                if v.utcoffset().total_seconds() == 0 else v
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    cols, expected = duck(sql, folder)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a = normalized([tuple(r) for r in got])
    b = normalized(expected)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
