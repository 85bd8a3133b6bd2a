"""Gold tables: what analysts read, built from the saved silver tables of a lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.operators.merge import first_per_key
from silverline.plans.curation import open_lakehouse
from silverline.plans.jobs import SilverJobs

SALES_SOURCES = ("store_customers", "products", "store_orders", "ecommerce_by_order_number")


def build_gold_sales(jobs: SilverJobs) -> DataFrame:
    """Every current sale of both channels with its buyer, country and product.

    Reads the silver tables as they stand and replaces the gold table ``sales`` beside
    them. A store sale takes its product and customer by id; of customers that share an id,
    the one updated last counts, then the smallest email, name and country. Sales without
    a match keep NULLs, so no sale is lost or doubled.
    """
    customers, products, orders, messages = map(jobs.read, SALES_SOURCES)
    buyers = first_per_key(
        customers.where(F.col("customer_id").isNotNull()).select("customer_id", "updated_at", "email", "customer_name", "country"),
        ["customer_id"], [F.desc("updated_at"), *(F.asc_nulls_last(c) for c in ("email", "customer_name", "country"))],
    ).select("customer_id", "customer_name", "country")
    store = orders.join(buyers, "customer_id", "left").join(products.drop("updated_at"), "product_id", "left")
    own = ("currency", "sale_price_usd", "updated_at")
    first = ("order_number", "order_date", "customer_name", "country", "product_name")
    sales = store.select(F.lit("store").alias("channel"), *first, "product_category", "units", *own).union(
        messages.select(F.lit("ecommerce"), *first, F.lit(None).cast("string"), F.lit(None).cast("int"), *own))
    path = f"{jobs.root}/gold/sales"
    sales.write.mode("overwrite").parquet(path)
    return jobs.spark.read.schema(sales.schema).parquet(path)


def gold_sales(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The gold sales table of a lakehouse that holds every delivery."""
    jobs = open_lakehouse(spark, bronze_dir)
    jobs.catch_up(SALES_SOURCES)
    return build_gold_sales(jobs)
