"""Reports over the current store and e-commerce sales.

"Current" tables are the silver tables after all delivered batches, computed here
straight from the bronze feeds as one plan (see ``silverline.plans.silver``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.config import Bronze
from silverline.functions import mailbox, normalize_country, parse_date_dmy, parse_date_mdy
from silverline.functions.dates import batch_date
from silverline.functions.money import price_to_usd, rate_as_double
from silverline.operators.aggregates import approx_distinct, top_k, total_rows, with_share
from silverline.operators.history import as_of_join
from silverline.plans import silver as S
from silverline.sources.messages import unpack_messages

def _orders(b: Bronze) -> DataFrame:
    return S.orders_state(b.store_order_feed, b.rate_feed)

def _usd_sum() -> F.Column:
    return F.sum(F.col("sale_price_usd").cast("double"))

def daily_sales_usd(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders, units and US-dollar revenue per order date over the current orders."""
    o = _orders(Bronze(spark, bronze_dir))
    return o.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        _usd_sum().alias("revenue_usd"),
        F.count_if(F.col("sale_price_usd").isNull()).alias("orders_without_usd"),
    )

def _customer_country(b: Bronze) -> DataFrame:
    """One curated country per customer id: the row with the latest update, then the
    smallest email (rows without an email last)."""
    c = S.customers_state(b.store_customer_feed).where(F.col("customer_id").isNotNull())
    best = F.min(F.struct((-F.unix_micros("updated_at")).alias("t"),
                          F.col("email").isNull().alias("no_email"), F.col("email").alias("e"),
                          F.col("country").alias("country")))
    return c.groupBy("customer_id").agg(best.alias("_b")).select(
        "customer_id", F.col("_b.country").alias("country"))

def sales_by_country_month(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """US-dollar revenue per curated customer country and calendar month of the order."""
    b = Bronze(spark, bronze_dir)
    # A reseller's orders are a row a month before the join.
    per_customer = _orders(b).groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), _usd_sum().alias("revenue_usd"))
    return per_customer.join(_customer_country(b), "customer_id", "left").groupBy("country", "month").agg(
        F.sum("orders").alias("orders"), F.sum("revenue_usd").alias("revenue_usd"))

def revenue_by_category(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """US-dollar revenue and units per product category of the current products."""
    b = Bronze(spark, bronze_dir)
    p = S.products_state(b.product_feed).select("product_id", "product_category")
    per_product = _orders(b).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        _usd_sum().alias("revenue_usd"),
    )
    return per_product.join(p, "product_id", "left").groupBy("product_category").agg(
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue_usd").alias("revenue_usd"),
        F.count("product_id").alias("products"),
    )

def top_customers_by_revenue(spark: SparkSession, bronze_dir: str, k: int = 100) -> DataFrame:
    """The k customers with the highest US-dollar spend over current orders."""
    o = _orders(Bronze(spark, bronze_dir)).where(F.col("customer_id").isNotNull())
    per = o.groupBy("customer_id").agg(
        F.coalesce(_usd_sum(), F.lit(0.0)).alias("revenue_usd"),
        F.count(F.lit(1)).alias("orders"),
    )
    top = top_k(per, [F.col("revenue_usd").desc(), F.col("customer_id").asc()], k)
    return top.select("rank", "customer_id", "revenue_usd", "orders")

def customer_order_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per customer: first and last order date, orders, units, spend and currencies used."""
    o = _orders(Bronze(spark, bronze_dir)).where(F.col("customer_id").isNotNull())
    return o.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        _usd_sum().alias("revenue_usd"),
        F.count_distinct("currency").alias("currencies"),
    )

def products_never_ordered(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current products that no current order refers to."""
    b = Bronze(spark, bronze_dir)
    ordered = _orders(b).where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return S.products_state(b.product_feed).join(ordered, "product_id", "left_anti")

def customers_without_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current customers whose id appears in no current order."""
    b = Bronze(spark, bronze_dir)
    ordered = _orders(b).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    c = S.customers_state(b.store_customer_feed).where(F.col("customer_id").isNotNull())
    return c.join(ordered, "customer_id", "left_anti").select(
        "customer_id", "customer_name", "email", "country", "updated_at")

def channel_sales_daily(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Store against e-commerce US-dollar revenue per order date."""
    b = Bronze(spark, bronze_dir)
    store = _orders(b).where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("store_orders"), _usd_sum().alias("store_revenue_usd"))
    ecomm = S.ecommerce_state(b.ecomm_message, b.rate_feed).where(
        F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("ecomm_orders"), _usd_sum().alias("ecomm_revenue_usd"))
    both = store.join(ecomm, "order_date", "full_outer")
    return both.select(
        "order_date",
        F.coalesce("store_orders", F.lit(0)).alias("store_orders"), "store_revenue_usd",
        F.coalesce("ecomm_orders", F.lit(0)).alias("ecomm_orders"), "ecomm_revenue_usd",
    )

def _valid_sales(b: Bronze) -> DataFrame:
    sales = unpack_messages(b.ecomm_message)
    return sales.select(
        "sequence_number", "batch",
        normalize_country("country").alias("country"),
        mailbox("email").alias("buyer"),
        F.col("order_number").try_cast("long").alias("order_number"),
        parse_date_dmy("order_date").alias("order_date"),
    )

def ecomm_repeat_buyers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """E-commerce buyers (email ignoring case and spaces) with two or more distinct orders."""
    s = _valid_sales(Bronze(spark, bronze_dir)).where(F.col("buyer").isNotNull())
    per = s.groupBy("buyer").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("messages"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return per.where(F.col("orders") >= 2)

def ecomm_product_sales(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Orders, US-dollar revenue and distinct buyers per product over current e-commerce orders."""
    b = Bronze(spark, bronze_dir)
    e = S.ecommerce_state(b.ecomm_message, b.rate_feed, key="order_number", remove_tombstones=True)
    return e.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("orders"),
        _usd_sum().alias("revenue_usd"),
        F.count_distinct(mailbox("email")).alias("buyers"),
    )

def customer_country_distribution(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current customers per curated country, with their share and how many have a phone."""
    c = S.customers_state(Bronze(spark, bronze_dir).store_customer_feed)
    per = c.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("phone").alias("with_phone"),
    )
    shared = with_share(per, "customers", total_rows(c))
    return shared.select("country", "customers", "share", "with_phone")

def email_domain_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current customers per email domain (text after the last '@', trimmed)."""
    c = S.customers_state(Bronze(spark, bronze_dir).store_customer_feed).where(
        F.col("email").isNotNull())
    domain = F.when(F.col("email").contains("@"),
                    F.trim(F.substring_index("email", "@", -1))).otherwise(F.lit(""))
    per = c.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("customers"))
    return with_share(per, "customers", total_rows(c))

def approx_sale_price_quantiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of US-dollar order value per currency."""
    o = _orders(Bronze(spark, bronze_dir)).where(F.col("sale_price_usd").isNotNull())
    q = F.percentile_approx(F.col("sale_price_usd").cast("double"), [0.5, 0.9, 0.99], 10000)
    per = o.groupBy("currency").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per.select("currency", "orders", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))

def approx_distinct_buyers_by_country(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Estimated distinct e-commerce buyers per curated country, from HLL sketches."""
    s = _valid_sales(Bronze(spark, bronze_dir))
    return s.groupBy("country").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(approx_distinct("buyer"), F.lit(0)).alias("buyers_estimate"),
    )

def order_change_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per order number, change records by kind and the batches they arrived in."""
    f = Bronze(spark, bronze_dir).store_order_feed
    mode = F.col("order_mode")
    per = f.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(mode == "NEW").alias("new_rows"),
        F.count_if(mode == "EDIT").alias("edit_rows"),
        F.count_if(mode == "DELETE").alias("delete_rows"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
    )
    other = F.col("records") - F.col("new_rows") - F.col("edit_rows") - F.col("delete_rows")
    return per.select(
        "order_number", "records", "new_rows", "edit_rows", "delete_rows",
        other.alias("other_rows"), "first_batch", "last_batch",
        (F.col("delete_rows") > 0).alias("deleted"), (F.col("new_rows") == 0).alias("never_new"),
    )

def late_orders_report(spark: SparkSession, bronze_dir: str, days: int = 7) -> DataFrame:
    """NEW order records delivered more than ``days`` after their order date."""
    f = Bronze(spark, bronze_dir).store_order_feed.where(F.col("order_mode") == "NEW")
    rows = f.select("order_number", parse_date_mdy("order_date").alias("order_date"), "batch",
                    F.datediff(batch_date("batch"), parse_date_mdy("order_date")).alias("lag_days"))
    return rows.where(F.col("lag_days") > days).select(
        "order_number", "order_date", "batch", F.col("lag_days").cast("int").alias("lag_days"))

def rates_in_force_for_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The exchange rate behind every delivered order record, to reconcile US-dollar prices.

    ``rate_batch`` is the delivery that brought the rate (NULL for US dollars). Records
    whose currency has no rate yet are kept, with ``has_rate`` false.
    """
    b = Bronze(spark, bronze_dir)
    records = b.store_order_feed.select("order_number", "batch", "currency", "sale_price")
    rates = S.rate_versions(b.rate_feed).withColumn("rate_batch", F.nullif("valid_from", F.lit("")))
    return as_of_join(records, rates, ["currency"], ["currency_name"], how="left").select(
        "order_number", "batch", "currency", "sale_price",
        F.col("currency_name").isNotNull().alias("has_rate"),
        F.col("rate").alias("currency_value"), "rate_batch",
        price_to_usd("currency", rate_as_double("rate"), "sale_price").alias("sale_price_usd"))

def customer_retention_cohorts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Customers by month of their first order: how many order again in later months.

    Orders are summed per customer and month first, so a reseller's many orders are a
    row a month before its first month is looked up.
    """
    o = _orders(Bronze(spark, bronze_dir)).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    active = o.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), _usd_sum().alias("revenue_usd"))
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cohorts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
        F.sum("revenue_usd").alias("revenue_usd"))
    # Every customer orders in the first month of their cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))
