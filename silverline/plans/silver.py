"""Curation rules of the silver tables, as pure functions of bronze DataFrames.

Every feed carries ``batch``, its delivery folder ``yyyy/MM/dd/HH``; folder text
sorts in delivery order. Each silver table is a keyed current-state table:

* ``*_changes`` curates feed rows into the rows a merge would apply, one per key
  and batch after the batch's own tie-break rules;
* ``*_state`` gives the table after every batch up to ``upto`` (all by default).

Because every upsert replaces a matched row entirely, the state after many batches
is, per key, the last curated row, so a backfill of any number of batches is one
aggregate, and the daily job applies a single batch with the same functions.
Rows dropped by a join are kept available through the matching anti join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.functions import (
    batch_time,
    ipv4_to_number,
    normalize_country,
    normalize_email,
    normalize_log_time,
    parse_date_dmy,
    parse_date_mdy,
    price_to_usd,
    rate_as_double,
    sha256_hex,
)
from silverline.operators.history import as_of_join, in_force, versions
from silverline.operators.joins import range_join
from silverline.operators.merge import first_per_key, latest_per_key
from silverline.schemas import (
    SILVER_CURRENCY,
    SILVER_CUSTOMERS,
    SILVER_ECOMMERCE,
    SILVER_GEOLOCATION,
    SILVER_LOGS,
    SILVER_ORDERS,
    SILVER_PRODUCTS,
    column_names,
)
from silverline.sources.messages import unpack_messages

BASE_CURRENCY = "USD"
TOMBSTONE = "DELETE"


def upto_batch(feed: DataFrame, upto: str | None) -> DataFrame:
    """The feed's rows delivered at or before the batch folder ``upto`` (all if None)."""
    return feed if upto is None else feed.where(F.col("batch") <= F.lit(upto))


# ---------------------------------------------------------------- currency

def currency_changes(rate_feed: DataFrame) -> DataFrame:
    """One rate per currency folder and batch: the greatest value (NULL lowest).

    The currency is the folder the file sits in; the name written in the file is
    not trusted.
    """
    return rate_feed.groupBy(F.col("folder_code").alias("currency_name"), "batch").agg(
        F.max("currency_value").alias("currency_value")
    )


def currency_state(rate_feed: DataFrame, upto: str | None = None) -> DataFrame:
    """The current-rate table after the rate batches up to ``upto``."""
    changes = currency_changes(upto_batch(rate_feed, upto))
    latest = latest_per_key(changes, ["currency_name"], [F.col("batch")])
    return latest.select(
        "currency_value", "currency_name", batch_time("batch").alias("updated_at")
    )


def rate_versions(rate_feed: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Rates in force per currency over batches, for conversion of sales.

    Any delivered base-currency rate is replaced by exactly one base row of rate 1,
    in force from the beginning.
    """
    changes = currency_changes(rate_feed).where(F.col("currency_name") != F.lit(base))
    hist = versions(changes, ["currency_name"]).select(
        "currency_name", F.col("currency_value").alias("rate"), "valid_from", "valid_to"
    )
    spark = rate_feed.sparkSession
    base_row = spark.createDataFrame(
        [(base, 1.0, "", None)],
        "currency_name STRING, rate FLOAT, valid_from STRING, valid_to STRING",
    )
    return hist.unionByName(base_row)


def convert_to_usd(sales: DataFrame, rates: DataFrame, how: str = "inner",
                   broadcast: bool | None = None) -> DataFrame:
    """Attaches the rate in force at each sale's batch and the price in US dollars.

    Sales whose currency is NULL or has no rate at their batch are dropped (or, with
    ``how='left_anti'``, are the only ones returned).
    """
    joined = as_of_join(sales, rates, ["currency"], ["currency_name"], "batch", how=how,
                        broadcast=broadcast)
    if how == "left_anti":
        return joined
    return joined.withColumn(
        "sale_price_usd", price_to_usd(F.col("currency"), rate_as_double(F.col("rate")),
                                       F.col("sale_price"))
    ).drop("currency_name", "rate")


# ---------------------------------------------------------------- store orders

def mode_rank(mode: Column) -> Column:
    """Apply order of one order's records inside a batch: NEW, then others, then DELETE."""
    return F.when(mode == F.lit("NEW"), 0).when(mode == F.lit(TOMBSTONE), 2).otherwise(1)


def order_changes(order_feed: DataFrame, rate_feed: DataFrame | None,
                  rates: DataFrame | None = None, broadcast: bool | None = None) -> DataFrame:
    """Store order records converted to US dollars and typed, with their batch.

    ``order_date`` is read as text and parsed month-first; records whose currency
    has no rate at their batch are dropped, tombstones included. ``rates`` may pass
    precomputed ``rate_versions`` instead of the raw ``rate_feed``.
    """
    sales = order_feed.select(
        "order_number", "customer_id", "product_id", "order_date", "units", "sale_price",
        "currency", "order_mode", "batch",
    )
    rates = rates if rates is not None else rate_versions(rate_feed)
    converted = convert_to_usd(sales, rates, broadcast=broadcast)
    return converted.select(
        "order_number", "customer_id", "product_id",
        parse_date_mdy("order_date").alias("order_date"),
        "units", "sale_price", "currency", "order_mode", "sale_price_usd",
        batch_time("batch").alias("updated_at"),
        "batch",
    )


def orders_rejected_for_currency(order_feed: DataFrame, rate_feed: DataFrame | None,
                                 rates: DataFrame | None = None,
                                 broadcast: bool | None = None) -> DataFrame:
    """Raw order records that the currency join drops: currency NULL or without a rate."""
    rates = rates if rates is not None else rate_versions(rate_feed)
    return convert_to_usd(order_feed, rates, how="left_anti", broadcast=broadcast)


def apply_order_changes(changes: DataFrame) -> DataFrame:
    """Orders after applying change rows (any number of batches) to an empty table.

    Per order the last record wins: latest batch, then mode order NEW, others,
    DELETE, then the greatest row. An order whose last record is a tombstone
    (mode exactly 'DELETE') is removed.
    """
    last = latest_per_key(
        changes, ["order_number"], [F.col("batch"), mode_rank(F.col("order_mode"))]
    )
    return last.where(F.coalesce(F.col("order_mode") != F.lit(TOMBSTONE), F.lit(True)))


def orders_state(order_feed: DataFrame, rate_feed: DataFrame, upto: str | None = None) -> DataFrame:
    """The silver store orders after the order and rate batches up to ``upto``."""
    changes = order_changes(upto_batch(order_feed, upto), upto_batch(rate_feed, upto))
    return apply_order_changes(changes).select(*column_names(SILVER_ORDERS))


# ---------------------------------------------------------------- store customers

def curate_customers(feed: DataFrame) -> DataFrame:
    """Store customer records with email and country normalised and personal data hashed.

    Phone and address are hashed once, the card twice. ``updated_at`` becomes the
    batch time; the source's own time is kept as ``source_updated_at``.
    """
    return feed.select(
        "customer_id", "customer_name",
        sha256_hex("address").alias("address"),
        "city", "postalcode",
        normalize_country("country").alias("country"),
        sha256_hex("phone").alias("phone"),
        normalize_email("email").alias("email"),
        sha256_hex("credit_card", rounds=2).alias("credit_card"),
        batch_time("batch").alias("updated_at"),
        "batch",
        F.col("updated_at").alias("source_updated_at"),
    )


def customer_changes(curated: DataFrame) -> DataFrame:
    """One row per email and batch: latest source time, then greatest id, then greatest row."""
    by_batch = latest_per_key(
        curated.withColumn("_k", F.struct("email", "batch")),
        ["_k"],
        [F.col("source_updated_at"), F.col("customer_id")],
    )
    return by_batch.drop("_k")


def customers_state(feed: DataFrame, upto: str | None = None) -> DataFrame:
    """The silver store customers after the batches up to ``upto``.

    Keyed by the lower-cased email; rows with a NULL email never match and are each kept.
    """
    curated = curate_customers(upto_batch(feed, upto))
    last = latest_per_key(
        curated, ["email"],
        [F.col("batch"), F.col("source_updated_at"), F.col("customer_id")],
    )
    return last.select(*column_names(SILVER_CUSTOMERS))


# ---------------------------------------------------------------- products

def products_state(feed: DataFrame, upto: str | None = None) -> DataFrame:
    """The silver products after the batches up to ``upto``, keyed by product id.

    Inside a batch the latest source time wins (NULL earliest), then the greatest
    name, then category. Values are copied as delivered.
    """
    rows = upto_batch(feed, upto).select(
        "product_id", "product_name", "product_category",
        F.col("updated_at").alias("source_updated_at"), "batch",
    )
    last = latest_per_key(
        rows, ["product_id"],
        [F.col("batch"), F.col("source_updated_at"), F.col("product_name"),
         F.col("product_category")],
    )
    return last.select(
        "product_id", "product_name", "product_category", batch_time("batch").alias("updated_at")
    )


# ---------------------------------------------------------------- geolocation

def geolocation_changes(feed: DataFrame) -> DataFrame:
    """One range per start ``ip1`` and batch: greatest ip2, then least code, then greatest name.

    Rows with a NULL ``ip1`` are all kept.
    """
    rows = feed.select("ip1", "ip2", "country_code", "country_name", "batch")
    return first_per_key(
        rows.withColumn("_k", F.struct("ip1", "batch")).withColumn(
            "_k", F.when(F.col("ip1").isNotNull(), F.col("_k"))
        ),
        ["_k"],
        [F.col("ip2").desc_nulls_last(), F.col("country_code").asc_nulls_last(),
         F.col("country_name").desc_nulls_last()],
    ).drop("_k")


def geolocation_state(feed: DataFrame, upto: str | None = None) -> DataFrame:
    """The silver IP-range table after the batches up to ``upto``, keyed by ``ip1``.

    Ranges are kept as delivered: inverted, overlapping and gapped ranges stay.
    """
    changes = geolocation_changes(upto_batch(feed, upto))
    last = latest_per_key(changes, ["ip1"], [F.col("batch")])
    return last.select(
        "ip1", "ip2", "country_code", "country_name", batch_time("batch").alias("updated_at")
    )


def range_versions(feed: DataFrame) -> DataFrame:
    """IP ranges in force over batches: one row per (ip1, batch) change with validity."""
    changes = geolocation_changes(feed).where(F.col("ip1").isNotNull())
    return versions(changes, ["ip1"]).select(
        "ip1", "ip2", "country_code", "country_name", "valid_from", "valid_to"
    )


def geolocate_as_of(points: DataFrame, ranges: DataFrame, value: str = "ip_number",
                    batch: str = "batch", broadcast: bool | None = None) -> DataFrame:
    """Pairs each point with every range in force at its batch that contains it."""
    renamed = ranges.select(
        F.col("ip1").alias("_ip1"), F.col("ip2").alias("_ip2"),
        F.col("country_code").alias("_country_code"),
        F.col("country_name").alias("_country_name"),
        F.col("valid_from").alias("_valid_from"), F.col("valid_to").alias("_valid_to"),
    )
    joined = range_join(
        points, value, renamed, "_ip1", "_ip2",
        extra=in_force(points[batch], renamed["_valid_from"], renamed["_valid_to"]),
        broadcast=broadcast,
    )
    return joined.drop("_valid_from", "_valid_to")


def geolocate(points: DataFrame, ranges: DataFrame, value: str = "ip_number") -> DataFrame:
    """Pairs each point with every current range ``[ip1, ip2]`` that contains it."""
    renamed = ranges.select(
        F.col("ip1").alias("_ip1"), F.col("ip2").alias("_ip2"),
        F.col("country_code").alias("_country_code"),
        F.col("country_name").alias("_country_name"),
    )
    return range_join(points, value, renamed, "_ip1", "_ip2")


# ---------------------------------------------------------------- web logs

def log_rows(feed: DataFrame) -> DataFrame:
    return feed.select(
        "time", "remote_ip", "request", "response", "agent", "batch",
        ipv4_to_number("remote_ip").alias("ip_number"),
    )


def logs_state(log_feed: DataFrame, range_feed: DataFrame, upto: str | None = None) -> DataFrame:
    """The silver web log table after the batches up to ``upto`` (insert only on remote_ip)."""
    changes = log_changes(upto_batch(log_feed, upto), range_versions(upto_batch(range_feed, upto)))
    return changes.select(*column_names(SILVER_LOGS))


def log_changes(log_feed: DataFrame, ranges: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """The requests that the deliveries of ``log_feed`` insert, with their batch.

    Each address is geolocated with the ranges in force at its batch; rows of an
    address are inserted only from the first batch in which it resolves, so later
    requests of a known address are dropped. Addresses are resolved once per
    (address, batch), not once per request.
    """
    return located_requests(log_feed, first_located(locate_addresses(log_feed, ranges, broadcast)))


def first_located(located: DataFrame) -> DataFrame:
    """Each located address in its first batch only."""
    first = located.groupBy("remote_ip").agg(F.min("batch").alias("batch"))
    return located.join(first, ["remote_ip", "batch"], "left_semi")


def locate_addresses(log_feed: DataFrame, ranges: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Each address and batch of the requests with its number and the countries in force."""
    pairs = log_feed.select("remote_ip", "batch").distinct().withColumn("ip_number", ipv4_to_number("remote_ip"))
    return geolocate_as_of(pairs, ranges, broadcast=broadcast).select(
        "remote_ip", "batch", "ip_number", F.col("_country_name").alias("country_name"))


def located_requests(log_feed: DataFrame, located: DataFrame) -> DataFrame:
    """The requests of the located addresses and batches, as the silver web log keeps them."""
    rows = log_feed.select("time", "remote_ip", "request", "response", "agent", "batch")
    return rows.join(located, ["remote_ip", "batch"]).select(
        normalize_log_time("time").alias("time"), "remote_ip", "country_name", "ip_number",
        "request", "response", "agent", batch_time("batch").alias("updated_at"), "batch",
    )


# ---------------------------------------------------------------- e-commerce

def ecommerce_changes(messages: DataFrame, rate_feed: DataFrame | None,
                      rates: DataFrame | None = None, broadcast: bool | None = None) -> DataFrame:
    """Valid e-commerce sale messages, typed, masked, normalised and converted to US dollars."""
    sales = unpack_messages(messages)
    typed = sales.select(
        "sequence_number", "batch", "customer_name",
        sha256_hex("address").alias("address"),
        "city",
        normalize_country("country").alias("country"),
        "currency", "email",
        parse_date_dmy("order_date").alias("order_date"),
        "order_mode",
        F.col("order_number").try_cast("long").alias("order_number"),
        sha256_hex("phone").alias("phone"),
        "postalcode", "product_name",
        F.col("sale_price").try_cast("float").alias("sale_price"),
    )
    rates = rates if rates is not None else rate_versions(rate_feed)
    converted = convert_to_usd(typed, rates, broadcast=broadcast)
    return converted.withColumn("updated_at", batch_time("batch"))


def ecommerce_state(messages: DataFrame, rate_feed: DataFrame, upto: str | None = None,
                    key: str = "email", remove_tombstones: bool = False) -> DataFrame:
    """The silver e-commerce table after the batches up to ``upto``.

    Upserted on ``key`` (the raw email by default, exact and case-sensitive); per
    batch a key keeps its greatest sequence number. NULL keys never match.
    With ``remove_tombstones`` rows whose mode is exactly 'DELETE' are removed
    after each batch.
    """
    changes = ecommerce_changes(upto_batch(messages, upto), upto_batch(rate_feed, upto))
    last = latest_per_key(changes, [key], [F.col("batch"), F.col("sequence_number")])
    if remove_tombstones:
        last = last.where(F.coalesce(F.col("order_mode") != F.lit(TOMBSTONE), F.lit(True)))
    return last.select(*column_names(SILVER_ECOMMERCE))
