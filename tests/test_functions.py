"""Column functions on hand-written edge cases."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from silverline.functions import (
    batch_time,
    epoch_to_timestamp,
    ipv4_to_number,
    normalize_country,
    normalize_email,
    normalize_log_time,
    parse_date_dmy,
    parse_date_mdy,
    parse_log_time,
    plain_decimal,
    price_to_usd,
    rate_as_double,
    request_path,
    sha256_hex,
    stamp_updated_at,
)


def one(spark, expr, value, ddl="x STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("x")).alias("y")).first()["y"]


def test_sha256_once_twice_and_null(spark):
    once = hashlib.sha256(b"abc").hexdigest()
    assert one(spark, sha256_hex, "abc") == once
    assert one(spark, lambda c: sha256_hex(c, rounds=2), "abc") == hashlib.sha256(once.encode()).hexdigest()
    assert one(spark, sha256_hex, "") == hashlib.sha256(b"").hexdigest()
    assert one(spark, sha256_hex, "Zoë") == hashlib.sha256("Zoë".encode()).hexdigest()
    assert one(spark, sha256_hex, None) is None


@pytest.mark.parametrize("raw,want", [
    ("United States", "USA"), ("USA", "USA"), ("United Kingdom", "UK"), ("UK", "UK"),
    ("Canada", "CAN"), ("CAN", "CAN"), ("India", "IND"), ("IND", "IND"),
    ("canada", "canada"), (" Canada", " Canada"), ("usa", "usa"), ("", ""), (None, None),
])
def test_country(spark, raw, want):
    assert one(spark, normalize_country, raw) == want


def test_email_lower_not_trimmed(spark):
    # A made-up address for the test.
    assert one(spark, normalize_email, " Ann@X.COM ") == " ann@x.com "


# Made-up client addresses, well formed and malformed.
@pytest.mark.parametrize("raw,want", [
    ("0.0.0.0", 0), ("127.255.255.255", 2147483647), ("128.0.0.0", 2147483648),
    ("255.255.255.255", 4294967295), ("1.2.3", None), ("1.2.3.999", None), ("::1", None),
    (" 1.2.3.4", None), ("", None), (None, None), ("1.2.3.4.5", None), ("01.2.3.4", 16909060),
])
def test_ipv4(spark, raw, want):
    assert one(spark, ipv4_to_number, raw) == want


@pytest.mark.parametrize("raw,mdy,dmy", [
    ("07/02/2022", date(2022, 7, 2), date(2022, 2, 7)),
    ("02/30/2022", None, None),
    ("30/02/2022", None, None),
    ("2022-07-02", None, None),
    ("", None, None),
    ("Jul 2 2022", None, None),
    ("7/2/2022", None, None),
])
def test_dates(spark, raw, mdy, dmy):
    assert one(spark, parse_date_mdy, raw) == mdy
    assert one(spark, parse_date_dmy, raw) == dmy


@pytest.mark.parametrize("raw,want", [
    ("01/02/2024:10:5:07", "2024-02-01 10:05:07"),
    ("01/02/2024:10:05:07", "2024-02-01 10:05:07"),
    ("01/Feb/2024:10:05:07 +0000", None),
    ("31/02/2024:10:05:07", None),
    ("01/02/2024:24:05:07", None),
    (None, None),
])
def test_log_time(spark, raw, want):
    assert one(spark, normalize_log_time, raw) == want


def test_log_time_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.createDataFrame([("01/02/2024:10:5:07", "2024/02/01/09")], "t STRING, b STRING").select(
            F.unix_seconds(parse_log_time("t")).alias("a"), F.unix_seconds(batch_time("b")).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got["a"] == int(datetime(2024, 2, 1, 10, 5, 7).timestamp() - datetime(1970, 1, 1).timestamp())
    assert got["b"] == int(datetime(2024, 2, 1, 9, 0).timestamp() - datetime(1970, 1, 1).timestamp())


def test_epoch_and_decimal_text(spark):
    assert one(spark, lambda c: F.unix_seconds(epoch_to_timestamp(c)), "1579189807") == 1579189807
    assert one(spark, epoch_to_timestamp, "2019-05-01 10:00:00") is None
    for raw, want in (("3.5", 3.5), (" 5.0 ", 5.0), ("4,5", None), ("N/A", None), ("", None),
                      ("NaN", None), ("1e3", None), (".5", 0.5)):
        assert one(spark, plain_decimal, raw) == want


def test_price_to_usd(spark):
    df = spark.createDataFrame(
        [("USD", 0.0, 10.0), ("EUR", 0.85, 10.0), ("EUR", 0.0, 10.0), ("EUR", None, 10.0),
         ("EUR", 0.85, None)], "c STRING, r FLOAT, p FLOAT")
    got = [r[0] for r in df.select(price_to_usd("c", rate_as_double("r"), "p")).collect()]
    assert got[0] == 10.0
    assert abs(got[1] - 11.764706) < 1e-5
    assert got[2:] == [None, None, None]


def test_rate_text_is_shortest_decimal(spark):
    got = spark.createDataFrame([(0.85,)], "r FLOAT").select(rate_as_double("r")).first()[0]
    assert got == 0.85


def test_request_path(spark):
    for raw, want in (("GET /a/b?x=1 HTTP/1.1", "/a/b"), ("GET /", "/"), ("GET", None), (None, None)):
        assert one(spark, request_path, raw) == want


def test_stamp_is_run_time_to_the_minute(spark):
    v = spark.range(1).select(F.unix_seconds(stamp_updated_at(datetime(2024, 4, 1, 9, 0, 30)))).first()[0]
    assert v == int((datetime(2024, 4, 1, 9, 0) - datetime(1970, 1, 1)).total_seconds())


def test_address_number_stays_cheap_in_join_conditions(spark):
    """Spark copies the expression into filters, so each copy must match an address only once."""
    rows = spark.createDataFrame([("1.2.3.4",), ("001.2.3.255",), ("1.2.3.256",), ("1.2.3",)], "ip STRING")
    located = rows.select("ip", ipv4_to_number("ip").alias("n")).where(F.col("n").isNotNull())
    assert {tuple(r) for r in located.collect()} == {("1.2.3.4", 16909060), ("001.2.3.255", 16909311)}
    plan = located._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("regexp_extract") == 0 and plan.count("rlike") <= 2
