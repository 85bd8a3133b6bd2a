"""Snapshot publication of curated feeds, extracts and previews.

A snapshot curates every delivered record without merging and publishes it three
ways: CSV with a header, Snappy Parquet and a catalog table. The Parquet copy is
written first and the other two are derived from it, so the curation (and the
hashing) runs once rather than once per output. Outputs are overwritten so a
rerun succeeds.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import Bronze, new_workspace
from silverline.functions import (
    normalize_country,
    normalize_email,
    parse_date_mdy,
    sha256_hex,
    stamp_updated_at,
)
from silverline.sinks.files import overwrite_table, write_csv, write_csv_single_file, write_parquet
from silverline.sources.files import read_csv_typed

RUN_TIME = datetime(2024, 4, 1, 9, 0, 30)


def curate_customer_snapshot(feed: DataFrame, run_time: datetime) -> DataFrame:
    return feed.select(
        "customer_id", "customer_name",
        sha256_hex("address").alias("address"), "city", "postalcode",
        normalize_country("country").alias("country"),
        sha256_hex("phone").alias("phone"),
        normalize_email("email").alias("email"),
        sha256_hex("credit_card", rounds=2).alias("credit_card"),
        stamp_updated_at(run_time).alias("updated_at"),
    )


def curate_order_snapshot(feed: DataFrame, run_time: datetime) -> DataFrame:
    return feed.select(
        "order_number", "customer_id", "product_id", parse_date_mdy("order_date").alias("order_date"),
        "units", "sale_price", "currency", "order_mode", stamp_updated_at(run_time).alias("updated_at"),
    )


def curate_product_snapshot(feed: DataFrame, run_time: datetime) -> DataFrame:
    return feed.select(
        F.col("product_id").alias("product_code"), "product_name", "product_category",
        stamp_updated_at(run_time).alias("updated_at"),
    )


def publish(df: DataFrame, root: str, table: str, catalog_name: str | None = None) -> DataFrame:
    """Writes Parquet, then CSV and a catalog table from that Parquet; returns the table."""
    spark = df.sparkSession
    parquet_path = f"{root}/parquet/{table}"
    write_parquet(df, parquet_path, mode="overwrite")
    published = spark.read.parquet(parquet_path)
    write_csv(published, f"{root}/csv/{table}", mode="overwrite")
    overwrite_table(published, catalog_name or table, f"{root}/table/{table}")
    return spark.table(catalog_name or table)


def snapshot_customers(spark: SparkSession, bronze_dir: str, run_time: datetime = RUN_TIME) -> DataFrame:
    """Every store customer record curated and masked, published as CSV, Parquet and a table."""
    feed = Bronze(spark, bronze_dir).store_customer_feed
    return publish(curate_customer_snapshot(feed, run_time), new_workspace(spark, "snapshots"),
                   "snapshot_customers")


def snapshot_orders(spark: SparkSession, bronze_dir: str, run_time: datetime = RUN_TIME) -> DataFrame:
    """Every store order record typed and dated, published as CSV, Parquet and a table."""
    feed = Bronze(spark, bronze_dir).store_order_feed
    return publish(curate_order_snapshot(feed, run_time), new_workspace(spark, "snapshots"),
                   "snapshot_orders")


def snapshot_products(spark: SparkSession, bronze_dir: str, run_time: datetime = RUN_TIME) -> DataFrame:
    """Every product record with its id as product_code, published as CSV, Parquet and a table."""
    feed = Bronze(spark, bronze_dir).product_feed
    return publish(curate_product_snapshot(feed, run_time), new_workspace(spark, "snapshots"),
                   "snapshot_products")


def snapshot_publish_all(spark: SparkSession, bronze_dir: str, target: str | None = None,
                         run_time: datetime | None = None, database: str | None = None) -> DataFrame:
    """Publishes all three snapshots under one folder and measures what was published.

    Each run replaces the nine outputs at ``target`` (a new folder by default) and leaves
    other targets alone; the catalog tables are in a database of the target's own.
    ``run_time`` (UTC) is the start of the run by default. Returns ``table_name``, ``form``
    (csv, parquet, table), ``row_count``, ``distinct_rows`` and ``updated_at``.
    """
    run_time = run_time or datetime.now(timezone.utc).replace(tzinfo=None)
    target = (target or new_workspace(spark, "publication")).rstrip("/")
    database = database or f"snapshots_{hashlib.sha256(target.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{target}/_database'")
    b, measured = Bronze(spark, bronze_dir), None
    for name, rows in (("customers", curate_customer_snapshot(b.store_customer_feed, run_time)),
                       ("orders", curate_order_snapshot(b.store_order_feed, run_time)),
                       ("products", curate_product_snapshot(b.product_feed, run_time))):
        table = publish(rows, target, name, f"{database}.{name}")
        csv = read_csv_typed(spark, f"{target}/csv/{name}", table.schema, header=True, multi_line=True)
        for form, copy in (("csv", csv), ("parquet", spark.read.parquet(f"{target}/parquet/{name}")), ("table", table)):
            counts = copy.groupBy(*copy.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
                F.max("updated_at").alias("updated_at"))
            counts = counts.select(F.lit(name).alias("table_name"), F.lit(form).alias("form"), "*")
            measured = counts if measured is None else measured.union(counts)
    return measured


def country_customer_extract(spark: SparkSession, bronze_dir: str, country: str = "United Kingdom",
                             n: int = 100) -> DataFrame:
    """The first n raw customer records of one exact country, by customer id then batch,
    exported as one CSV file with a header."""
    feed = Bronze(spark, bronze_dir).store_customer_feed
    top = feed.where(F.col("country") == F.lit(country)).orderBy(
        F.col("customer_id").asc_nulls_first(), F.col("batch").asc()).limit(n)
    path = f"{new_workspace(spark, 'extracts')}/country_customers"
    write_csv_single_file(top, path)
    return top


def feed_preview(spark: SparkSession, bronze_dir: str, n: int = 20) -> DataFrame:
    """Any n rows of the store customer feed."""
    return Bronze(spark, bronze_dir).store_customer_feed.limit(n)


def _contains(needle: str):
    return lambda line: line.contains(needle)


def count_lines_containing(docs: DataFrame, needles: tuple[str, ...], text: str = "text") -> DataFrame:
    """One row: for each needle, the lines (split at \\n, \\r\\n or \\r) that contain it.

    Lines are counted inside each document's array, so nothing is exploded into
    one row per line.
    """
    lines = F.split(F.col(text), r"\r\n|\r|\n")
    counts = [
        F.coalesce(F.sum(F.size(F.filter(lines, _contains(s)))), F.lit(0)).cast("bigint").alias(
            f"lines_with_{s}")
        for s in needles
    ]
    return docs.agg(*counts)


def text_line_counts(spark: SparkSession, bronze_dir: str, needles: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Lines of the document texts containing each needle (lines, not occurrences)."""
    return count_lines_containing(Bronze(spark, bronze_dir).table("documents"), needles)
