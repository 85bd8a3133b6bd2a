"""Streaming curation jobs and web log metrics.

Each ``start_*`` function starts a streaming query and returns it; the silver
table it maintains is read with ``read_*``. Upsert streams keep curated change
rows, with hidden columns (the delivery folder, tie-break fields), so that the
current table, the last change per key, is exact however folders are split across
micro-batches. The insert-only log stream adds the rows it keeps.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from silverline.config import Bronze
from silverline.functions import parse_log_time
from silverline.operators.merge import latest_per_key
from silverline.plans import silver as S
from silverline.schemas import (
    ECOMM_MESSAGE,
    SILVER_CUSTOMERS,
    SILVER_ECOMMERCE,
    SILVER_LOGS,
    SILVER_ORDERS,
    STORE_CUSTOMER_FEED,
    STORE_ORDER_FEED,
    WEB_LOG_FEED,
    column_names,
)
from silverline.sources.messages import quarantined_messages
from silverline.streaming.micro_batches import MicroBatchTable
from silverline.streaming.sources import read_deliveries


class StreamingSilver:
    """Streaming silver tables in one lakehouse, with static reference feeds (rates, ranges).

    With ``interval`` (for instance ``"1 minute"``) the queries run on and take files as
    they arrive; without it they stop once all present files are read.
    """

    def __init__(self, spark: SparkSession, lake_root: str, reference_dir: str,
                 compact_after: int = 64, interval: str | None = None):
        self.spark = spark
        self.compact_after = compact_after
        self.interval = interval
        self.root = lake_root.rstrip("/")
        self.reference = Bronze(spark, reference_dir)

    def _table(self, name: str, ddl: str, fold: Callable[[DataFrame], DataFrame] | None = None) -> MicroBatchTable:
        return MicroBatchTable(self.spark, f"{self.root}/stream-silver/{name}", ddl, fold, self.compact_after)

    def _writer(self, rows: DataFrame, name: str) -> DataStreamWriter:
        writer = rows.writeStream.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        return writer.trigger(processingTime=self.interval) if self.interval else writer.trigger(availableNow=True)

    def _start(self, name: str, source: DataFrame, table: MicroBatchTable,
               changes: Callable[[DataFrame, int], DataFrame]) -> StreamingQuery:
        """Starts a query that adds ``changes(rows, batch id)`` of each micro-batch to the table."""
        return self._writer(source, name).foreachBatch(
            lambda micro, batch_id: table.add(changes(micro, batch_id), batch_id)).start()

    # ------------------------------------------------------------ store orders
    ORDERS_STATE = SILVER_ORDERS + ", batch STRING"

    @staticmethod
    def _latest_orders(changelog: DataFrame) -> DataFrame:
        """Each order's last record (tombstones included)."""
        return latest_per_key(changelog, ["order_number"],
                              [F.col("batch"), S.mode_rank(F.col("order_mode"))])

    def _orders(self) -> MicroBatchTable:
        return self._table("store_orders", self.ORDERS_STATE, self._latest_orders)

    def start_orders(self, landing: str, max_files: int | None = None) -> StreamingQuery:
        rates = self.reference.rate_feed
        src = read_deliveries(self.spark, landing, STORE_ORDER_FEED, max_files)
        return self._start("store_orders", src, self._orders(), lambda micro, _: S.order_changes(micro, rates))

    def read_orders(self) -> DataFrame:
        last = self._latest_orders(self._orders().read())
        alive = F.coalesce(F.col("order_mode") != F.lit(S.TOMBSTONE), F.lit(True))
        return last.where(alive).select(*column_names(SILVER_ORDERS))

    # ------------------------------------------------------------ store customers
    CUSTOMERS_STATE = SILVER_CUSTOMERS + ", batch STRING, source_updated_at TIMESTAMP"

    @staticmethod
    def _latest_customers(changelog: DataFrame) -> DataFrame:
        return latest_per_key(changelog, ["email"],
                              [F.col("batch"), F.col("source_updated_at"), F.col("customer_id")])

    def _customers(self) -> MicroBatchTable:
        return self._table("store_customers", self.CUSTOMERS_STATE, self._latest_customers)

    def start_customers(self, landing: str, max_files: int | None = None) -> StreamingQuery:
        src = read_deliveries(self.spark, landing, STORE_CUSTOMER_FEED, max_files)
        return self._start("store_customers", src, self._customers(), lambda micro, _: S.curate_customers(micro))

    def read_customers(self) -> DataFrame:
        return self._latest_customers(self._customers().read()).select(*column_names(SILVER_CUSTOMERS))

    # ------------------------------------------------------------ e-commerce
    ECOMM_STATE = SILVER_ECOMMERCE + ", batch STRING, sequence_number BIGINT"

    @staticmethod
    def _latest_sales(changelog: DataFrame) -> DataFrame:
        return latest_per_key(changelog, ["email"], [F.col("batch"), F.col("sequence_number")])

    def _sales(self) -> MicroBatchTable:
        return self._table("ecommerce", self.ECOMM_STATE, self._latest_sales)

    def start_ecommerce(self, landing: str, max_files: int | None = None) -> StreamingQuery:
        rates = self.reference.rate_feed
        quarantine = f"{self.root}/quarantine/ecommerce"
        columns = column_names(self.ECOMM_STATE)

        def changes(micro: DataFrame, batch_id: int) -> DataFrame:
            quarantined_messages(micro).write.mode("overwrite").parquet(
                f"{quarantine}/micro_batch={batch_id}")
            return S.ecommerce_changes(micro, rates).select(*columns)

        src = read_deliveries(self.spark, landing, ECOMM_MESSAGE, max_files)
        return self._start("ecommerce", src, self._sales(), changes)

    def read_quarantine(self) -> DataFrame:
        return self.spark.read.schema(
            "sequence_number BIGINT, batch STRING, reason STRING, body_text STRING").parquet(
            f"{self.root}/quarantine/ecommerce")

    def read_ecommerce(self) -> DataFrame:
        return self._latest_sales(self._sales().read()).select(*column_names(SILVER_ECOMMERCE))

    # ------------------------------------------------------------ web logs
    LOGS_STATE = SILVER_LOGS + ", batch STRING"

    def start_logs(self, landing: str, max_files: int | None = None) -> StreamingQuery:
        table = self._table("logs", self.LOGS_STATE)
        # Written once per start: every micro-batch reads the ranges in force, none derives them again.
        path = f"{self.root}/_reference/ranges-{uuid.uuid4().hex[:12]}"
        S.range_versions(self.reference.ip_range_feed).write.parquet(path)
        ranges = self.spark.read.parquet(path)

        def new_rows(micro: DataFrame, batch_id: int) -> DataFrame:
            located = S.locate_addresses(micro, ranges)
            # Only arriving addresses are looked up in the (large) table.
            seen = table.read(before=batch_id).select("remote_ip", "batch").join(
                micro.select("remote_ip").distinct(), "remote_ip", "left_semi").distinct()
            first = located.select("remote_ip", "batch").unionByName(seen).groupBy(
                "remote_ip").agg(F.min("batch").alias("batch"))
            return S.located_requests(micro, located.join(first, ["remote_ip", "batch"], "left_semi"))

        src = read_deliveries(self.spark, landing, WEB_LOG_FEED, max_files)
        return self._start("logs", src, table, new_rows)

    def read_logs(self) -> DataFrame:
        return self._table("logs", self.LOGS_STATE).read().select(*column_names(SILVER_LOGS))

    # ------------------------------------------------------------ live metrics
    def _events(self, landing: str, max_files: int | None, lateness: str) -> DataFrame:
        src = read_deliveries(self.spark, landing, WEB_LOG_FEED, max_files)
        events = src.withColumn("ts", parse_log_time("time")).where(F.col("ts").isNotNull())
        return events.withWatermark("ts", lateness)

    def _start_with_state_partitions(self, writer, state_partitions: int | None) -> StreamingQuery:
        """Starts a stateful query with its own number of state partitions.

        The number is fixed when a query first starts (it is kept in the checkpoint),
        so it is set on the session only for the start call and then restored.
        """
        if state_partitions is None:
            return writer.start()
        key = "spark.sql.shuffle.partitions"
        old = self.spark.conf.get(key)
        self.spark.conf.set(key, str(state_partitions))
        try:
            return writer.start()
        finally:
            self.spark.conf.set(key, old)

    def start_requests_per_minute(self, landing: str, max_files: int | None = None,
                                  lateness: str = "7 days",
                                  state_partitions: int | None = None) -> StreamingQuery:
        """Requests and server errors per event-time minute, each window emitted once final."""
        events = self._events(landing, max_files, lateness)
        is_error = (F.length("response") == 3) & F.col("response").startswith("5")
        per_minute = events.groupBy(F.window("ts", "1 minute")).agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(is_error).alias("errors"))
        out = per_minute.select(F.col("window.start").alias("window_start"),
                                F.col("window.end").alias("window_end"), "requests", "errors")
        writer = self._writer(out, "requests_per_minute").outputMode("append").format("parquet").option(
            "path", f"{self.root}/metrics/requests_per_minute")
        return self._start_with_state_partitions(writer, state_partitions)

    def read_requests_per_minute(self) -> DataFrame:
        return self.spark.read.schema(
            "window_start TIMESTAMP, window_end TIMESTAMP, requests BIGINT, errors BIGINT").parquet(
            f"{self.root}/metrics/requests_per_minute")

    def start_crawler_alerts(self, landing: str, max_files: int | None = None, threshold: int = 20,
                             lateness: str = "7 days",
                             state_partitions: int | None = None) -> StreamingQuery:
        """One alert per (five-minute window, address) with at least ``threshold`` requests."""
        # The watermark follows all rows, also those without an address.
        events = self._events(landing, max_files, lateness).where(F.col("remote_ip").isNotNull())
        counts = events.groupBy(F.window("ts", "5 minutes"), "remote_ip").agg(F.count(F.lit(1)).alias("requests"))
        alerts = counts.where(F.col("requests") >= threshold).select(
            F.col("window.start").alias("window_start"), "remote_ip", "requests")
        writer = self._writer(alerts, "crawler_alerts").outputMode("append").format("parquet").option(
            "path", f"{self.root}/alerts/crawlers")
        return self._start_with_state_partitions(writer, state_partitions)

    def read_crawler_alerts(self) -> DataFrame:
        return self.spark.read.schema(
            "window_start TIMESTAMP, remote_ip STRING, requests BIGINT").parquet(
            f"{self.root}/alerts/crawlers")
