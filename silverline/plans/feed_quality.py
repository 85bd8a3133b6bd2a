"""Quality reports on the bronze feeds and the reference tables.

Per-batch counts of repeated rows group identical rows once
(``groupBy(all columns)``), so "rows" and "distinct rows" come from one shuffle of
the feed; every other per-batch measure is summed from those groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.config import Bronze
from silverline.functions import COUNTRY_ALIASES, normalize_email, parse_date_mdy
from silverline.functions.dates import batch_date
from silverline.operators.history import as_of_join
from silverline.plans import silver as S
from silverline.sources.messages import field_types

BATCHED_FEEDS = (
    "store_customer_feed", "store_order_feed", "product_feed", "rate_feed", "ip_range_feed",
    "web_log_feed", "ecomm_message", "crm_contacts",
)


def identical_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULLs equal) with ``_n``, how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def _n_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).cast("bigint")


def batch_volume_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows and distinct rows per feed and delivery batch."""
    b = Bronze(spark, bronze_dir)
    parts = []
    for name in BATCHED_FEEDS:
        g = identical_rows(b.table(name)).groupBy("batch").agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(g.select(F.lit(name).alias("table_name"), "batch", "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_feed_quality_daily(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per order batch: repeats, missing ids, bad dates, currency-join rejects and odd modes."""
    b = Bronze(spark, bronze_dir)
    g = identical_rows(b.store_order_feed)
    rates = S.rate_versions(b.rate_feed).select(
        F.col("currency_name").alias("_code"), "valid_from", "valid_to")
    flagged = as_of_join(g, rates, ["currency"], ["_code"], how="left")
    mode = F.col("order_mode")
    return flagged.groupBy("batch").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        _n_if(F.col("customer_id").isNull()).alias("null_customer"),
        _n_if(F.col("product_id").isNull()).alias("null_product"),
        _n_if(F.col("order_date").isNotNull() & parse_date_mdy("order_date").isNull()).alias("bad_dates"),
        _n_if(F.col("_code").isNull()).alias("unknown_currency"),
        _n_if(mode.isNull() | ~mode.isin("NEW", "EDIT", "DELETE")).alias("odd_modes"),
    )


def customer_feed_quality_daily(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per customer batch: repeats, stray header lines, missing and padded emails, unmapped countries."""
    g = identical_rows(Bronze(spark, bronze_dir).store_customer_feed)
    email = F.col("email")
    country = F.col("country")
    return g.groupBy("batch").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        _n_if((F.col("customer_name") == "customer_name") & (email == "email")).alias("header_lines"),
        _n_if(email.isNull()).alias("null_emails"),
        _n_if(email != F.trim(email)).alias("padded_emails"),
        _n_if(country.isNotNull() & ~country.isin(*COUNTRY_ALIASES)).alias("unmapped_countries"),
    )


def merge_key_conflicts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """(batch, lower-cased email) keys that several different rows of one batch carry."""
    feed = Bronze(spark, bronze_dir).store_customer_feed
    g = identical_rows(feed).withColumn("_key", normalize_email("email")).where(
        F.col("_key").isNotNull())
    per = g.groupBy("batch", F.col("_key").alias("email")).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct("customer_id").alias("customer_ids"),
    )
    return per.where(F.col("_distinct") >= 2).select("batch", "email", "rows", "customer_ids")


def shared_customer_emails(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Mailboxes (email trimmed and lower-cased) used by two or more customer ids."""
    feed = Bronze(spark, bronze_dir).store_customer_feed.where(
        F.col("email").isNotNull() & F.col("customer_id").isNotNull())
    per = feed.groupBy(F.lower(F.trim("email")).alias("mailbox")).agg(
        F.count_distinct("customer_id").alias("customer_ids"),
        F.min("customer_id").alias("min_customer_id"),
        F.max("customer_id").alias("max_customer_id"),
        F.count_distinct("email").alias("spellings"),
    )
    return per.where(F.col("customer_ids") >= 2)


def _batch_list(df: DataFrame) -> list[str]:
    """Distinct delivery folders (one per day, bounded by the calendar, not the data)."""
    return sorted(r[0] for r in df.select("batch").distinct().collect())


def _code_days(codes: DataFrame, days: list[str]) -> DataFrame:
    """Every (code, batch) pair, generated per code from the list of delivery days."""
    return codes.select("folder_code", F.explode(F.array(*[F.lit(d) for d in days])).alias("batch"))


def rate_feed_gaps(spark: SparkSession, bronze_dir: str, base: str = "USD") -> DataFrame:
    """(code, day) pairs where a currency delivered no rate, no usable rate, or several lines."""
    feed = Bronze(spark, bronze_dir).rate_feed
    days = _batch_list(feed)
    codes = feed.where(F.col("folder_code") != base).select("folder_code").distinct()
    per = feed.groupBy("folder_code", "batch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("currency_value") > 0).alias("usable"),
    )
    grid = _code_days(codes, days).join(per, ["folder_code", "batch"], "left")
    issue = (
        F.when(F.col("lines").isNull(), F.lit("missing"))
        .when(F.col("usable") == 0, F.lit("unusable"))
        .when(F.col("lines") > 1, F.lit("several_lines"))
    )
    return grid.select("folder_code", "batch", issue.alias("issue")).where(F.col("issue").isNotNull())


def rate_history_daily(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The rate in force per currency and delivery day, carrying values over days without a file."""
    feed = Bronze(spark, bronze_dir).rate_feed
    days = _batch_list(feed)
    changes = S.currency_changes(feed).select(
        F.col("currency_name").alias("folder_code"), "batch", "currency_value")
    first = changes.groupBy("folder_code").agg(F.min("batch").alias("_first"))
    grid = _code_days(first, days).join(first, "folder_code").where(F.col("batch") >= F.col("_first"))
    marks = grid.join(changes.withColumn("_d", F.lit(True)), ["folder_code", "batch"], "left")
    w = Window.partitionBy("folder_code").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    carried = marks.withColumn(
        "_v", F.last(F.when(F.col("_d"), F.struct(F.col("currency_value").alias("v"))), True).over(w))
    return carried.select(
        batch_date("batch").alias("day"),
        F.col("folder_code").alias("currency_name"),
        F.col("_v.v").alias("currency_value"),
        F.coalesce(F.col("_d"), F.lit(False)).alias("delivered"),
    )


def ip_range_quality(spark: SparkSession, bronze_dir: str, bits: int = 20) -> DataFrame:
    """Current ranges that lack a bound, are inverted, or overlap other valid ranges."""
    geo = S.geolocation_state(Bronze(spark, bronze_dir).ip_range_feed)
    valid = geo.where(F.col("ip1").isNotNull() & F.col("ip2").isNotNull() & (F.col("ip1") <= F.col("ip2")))
    buckets = F.explode(F.sequence(F.shiftright("ip1", bits), F.shiftright("ip2", bits)))
    a = valid.select("ip1", "ip2", buckets.alias("bucket"))
    bb = valid.select(F.col("ip1").alias("o1"), F.col("ip2").alias("o2"), buckets.alias("bucket"))
    first_common = F.greatest(F.shiftright("ip1", bits), F.shiftright("o1", bits))
    pairs = a.join(bb, "bucket").where(
        (F.col("ip1") != F.col("o1")) & (F.col("ip1") <= F.col("o2")) & (F.col("o1") <= F.col("ip2"))
        & (F.col("bucket") == first_common)
    )
    counts = pairs.groupBy("ip1").agg(F.count(F.lit(1)).alias("overlaps"))
    overl = valid.join(counts, "ip1").select(
        "ip1", "ip2", "country_code", F.lit("overlap").alias("problem"), "overlaps")
    bad = geo.where(~(F.col("ip1").isNotNull() & F.col("ip2").isNotNull() & (F.col("ip1") <= F.col("ip2"))))
    problem = F.when(F.col("ip1").isNull() | F.col("ip2").isNull(), F.lit("null_bound")).otherwise(
        F.lit("inverted"))
    flagged = bad.select("ip1", "ip2", "country_code", problem.alias("problem"),
                         F.lit(0).cast("bigint").alias("overlaps"))
    return flagged.unionByName(overl)


def ip_range_compaction(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Touching or overlapping ranges of one country merged into maximal runs."""
    geo = S.geolocation_state(Bronze(spark, bronze_dir).ip_range_feed)
    valid = geo.where(F.col("ip1").isNotNull() & F.col("ip2").isNotNull() & (F.col("ip1") <= F.col("ip2")))
    w = Window.partitionBy("country_code").orderBy("ip1", "ip2")
    prev_end = F.max("ip2").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = valid.withColumn(
        "_start", F.when(prev_end.isNull() | (F.col("ip1") > prev_end + 1), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("country_code", "_run").agg(
        F.min("ip1").alias("run_start"), F.max("ip2").alias("run_end"),
        F.count(F.lit(1)).alias("ranges"),
    ).drop("_run")


def ecomm_schema_drift(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Which fields e-commerce messages carry, and as which JSON type."""
    return field_types(Bronze(spark, bronze_dir).ecomm_message)


def order_feed_reconciliation(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """What became of every delivered store order record, counted per batch and outcome.

    ``no_rate`` (its currency has no rate), ``tombstone``, ``deleted`` (the order no longer
    exists), ``current`` (it is the order's row; one of equal records counts) or
    ``replaced``. Records are counted per order and batch first, so no single record
    must be followed through the merge.
    """
    b = Bronze(spark, bronze_dir)
    records = b.store_order_feed.select("order_number", "currency", "order_mode", "batch")
    rated = as_of_join(records, S.rate_versions(b.rate_feed), ["currency"], ["currency_name"], "batch", how="left")
    has_rate, is_tombstone = F.col("currency_name").isNotNull(), F.coalesce(F.col("order_mode") == S.TOMBSTONE, F.lit(False))
    per_order = rated.groupBy("order_number", "batch").agg(
        F.count_if(~has_rate).alias("no_rate"), F.count_if(has_rate & is_tombstone).alias("tombstone"),
        F.count_if(has_rate & ~is_tombstone).alias("sales"))
    # An order's last batch with a rate decides; within it a tombstone comes last.
    orders = Window.partitionBy("order_number")
    last = F.max(F.when(F.col("tombstone") + F.col("sales") > 0, F.struct("batch", (F.col("tombstone") > 0).alias("gone")))).over(orders)
    known, exists = F.col("order_number").isNotNull(), ~F.col("last.gone")
    current = F.when(~known, F.col("sales")).when(exists & (F.col("last.batch") == F.col("batch")), 1).otherwise(0)
    deleted = F.when(known & ~exists, F.col("sales")).otherwise(0)
    counts = per_order.withColumn("last", last).withColumns({"current": current, "deleted": deleted}).withColumn(
        "replaced", F.col("sales") - F.col("current") - F.col("deleted"))
    outcomes = ("no_rate", "tombstone", "deleted", "current", "replaced")
    return counts.groupBy("batch").agg(*(F.sum(o).alias(o) for o in outcomes)).unpivot(
        "batch", list(outcomes), "outcome", "records").where("records > 0")
