"""Runnable silver curation jobs over a folder of bronze feeds.

Each function takes a session and the folder holding the bronze feeds. The silver
jobs run into a fresh lakehouse under the session's shared checkpoint folder and
return the resulting table, read back from what was written (so the returned
DataFrame does not recompute the job). The point-in-time, history and exception
queries compute their answer from the feeds as one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import Bronze, new_workspace
from silverline.plans import silver as S
from silverline.plans.jobs import STEP_ORDER, SilverJobs, StopRequested
from silverline.sources.messages import quarantined_messages


def open_lakehouse(spark: SparkSession, bronze_dir: str, lake_root: str | None = None) -> SilverJobs:
    """Jobs over a lakehouse of their own (a new one by default), catalogued in a database
    named after it."""
    root = lake_root or new_workspace(spark, "lake")
    return SilverJobs(spark, bronze_dir, root, database=_database_for(root))


def _database_for(root: str) -> str:
    return "lake_" + "".join(ch if ch.isalnum() else "_" for ch in root.rstrip("/").split("/")[-1])


def _catch_up(spark: SparkSession, bronze_dir: str, table: str) -> DataFrame:
    jobs = open_lakehouse(spark, bronze_dir)
    jobs.catch_up([table])
    return jobs.read(table)


def silver_currency(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current rate per currency folder code after all rate batches."""
    return _catch_up(spark, bronze_dir, "currency")


def silver_geolocation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current IPv4 ranges keyed by range start after all range batches."""
    return _catch_up(spark, bronze_dir, "geolocation")


def silver_store_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Curated, masked store customers keyed by lower-cased email."""
    return _catch_up(spark, bronze_dir, "store_customers")


def silver_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current products keyed by product id."""
    return _catch_up(spark, bronze_dir, "products")


def silver_store_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current store orders in US dollars after all change batches and tombstones."""
    return _catch_up(spark, bronze_dir, "store_orders")


def silver_web_logs(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Geolocated requests of each client address's first delivery."""
    return _catch_up(spark, bronze_dir, "logs")


def silver_ecommerce(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Unpacked, masked e-commerce sales upserted on the raw email."""
    return _catch_up(spark, bronze_dir, "ecommerce")


def silver_ecommerce_by_order(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """E-commerce sales upserted on order number, tombstoned orders removed."""
    return _catch_up(spark, bronze_dir, "ecommerce_by_order_number")


def orphan_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current store orders whose product id is NOT IN the current product ids."""
    jobs = open_lakehouse(spark, bronze_dir)
    jobs.catch_up(["store_orders", "products", "orphan_orders"])
    return jobs.read("orphan_orders")


def silver_refresh_all(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every batch applied to every silver table in order; row count per table."""
    jobs = open_lakehouse(spark, bronze_dir)
    return jobs.refresh()


def refresh_with_restart(spark: SparkSession, bronze_dir: str, stop_batch: str | None,
                         stop_table: str, lake_root: str | None = None) -> DataFrame:
    """Runs the full refresh, interrupting it after ``stop_table`` of ``stop_batch``,
    then starts it again with the same configuration and returns the row counts."""
    root = lake_root or new_workspace(spark, "lake")
    first = SilverJobs(spark, bronze_dir, root, database=_database_for(root))
    batches = first.batches()
    target = stop_batch or batches[len(batches) // 2]

    def stop(batch: str, table: str) -> None:
        if batch == target and table == stop_table:
            raise StopRequested(f"stopped after {table} of {batch}")

    try:
        first.refresh(stop=stop)
    except StopRequested:
        pass
    second = SilverJobs(spark, bronze_dir, root, database=_database_for(root))
    return second.refresh()


def silver_resume_after_stop(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """A refresh stopped inside a middle batch, after some tables were written, then resumed."""
    return refresh_with_restart(spark, bronze_dir, None, STEP_ORDER[3])


def late_folder_backfill(spark: SparkSession, bronze_dir: str, folder: str = "2024/02/15/09") -> DataFrame:
    """One delivery folder applied after all others, and the rows it added and removed per table."""
    jobs = open_lakehouse(spark, bronze_dir)
    jobs.catch_up(STEP_ORDER, within=[b for b in jobs.batches() if b != folder])
    return jobs.apply_folder(folder)


def silver_merge_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Keys that every delivery inserted, updated and deleted in each merged table."""
    tables = [t for t in STEP_ORDER if t != "orphan_orders"]
    jobs = open_lakehouse(spark, bronze_dir)
    jobs.catch_up(tables)
    return jobs.merge_history(tables)


def store_orders_as_of(spark: SparkSession, bronze_dir: str, as_of: str = "2024/02/15/09") -> DataFrame:
    """Store orders as they stood right after the batch folder ``as_of``."""
    b = Bronze(spark, bronze_dir)
    return S.orders_state(b.store_order_feed, b.rate_feed, upto=as_of)


def orders_rejected_unknown_currency(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Raw order records dropped because their currency has no rate at their batch."""
    b = Bronze(spark, bronze_dir)
    rejected = S.orders_rejected_for_currency(b.store_order_feed, b.rate_feed)
    return rejected.select(
        "order_number", "customer_id", "product_id", "order_date", "units", "sale_price",
        "currency", "order_mode", "batch",
    )


def ecomm_quarantine(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """E-commerce messages that cannot be unpacked into a sale, with the reason."""
    return quarantined_messages(Bronze(spark, bronze_dir).ecomm_message)


def silver_geolocation_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every version of each IP range (by start) with the batch times it was in force."""
    ranges = S.range_versions(Bronze(spark, bronze_dir).ip_range_feed)
    return ranges.select(
        "ip1", "ip2", "country_code", "country_name",
        S.batch_time("valid_from").alias("valid_from"), S.batch_time("valid_to").alias("valid_to"),
    )


def orders_unknown_currency_daily(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Order records the currency join drops, per delivery batch and currency text."""
    rejected = orders_rejected_unknown_currency(spark, bronze_dir)
    return rejected.groupBy("batch", "currency").agg(F.count(F.lit(1)).alias("records"))
