"""The silver curation jobs: apply delivered folders to the silver tables.

``SilverJobs`` owns one lakehouse. Each silver table is a ``ChangeTables`` table: the
curated rows of every delivery, one partition each, from which reading takes the last row
per key. So a step curates the rows of the folders it applies and writes those partitions,
whatever the size of the table:

* ``refresh`` applies the folders in order, one write per table and folder. Orders, logs
  and e-commerce use the rates and ranges in force at their own folder, so each table's
  chain depends only on the feeds and the chains run side by side.
* ``catch_up`` applies all new folders of a table in one write: a backfill.
* ``apply_folder`` applies one named folder, late or corrected, and reports what changed.

Each table records the folders of every feed it was built from. A folder that arrives after
later ones replaces or adds its own partition; where later rows depend on it (sales on
rates, log rows on ranges and on addresses seen before), their partitions are written
again as well. A stopped run repeats only the write it was in.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.config import Bronze
from silverline.operators.joins import DEFAULT_BROADCAST_ROWS, not_in
from silverline.operators.merge import latest_per_key
from silverline.plans import silver as S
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
from silverline.sinks.changes import ChangeTables
from silverline.sources.messages import quarantined_messages


@dataclass(frozen=True)
class SilverTable:
    """A silver table: its columns, and how its current rows follow from the changes.

    The last change per ``key`` counts: the latest folder, then the greatest ``order``.
    Rows without a key are all kept, and so are all rows of a table without one. ``extra``
    columns are stored only for the order. ``feeds`` names the feed whose rows the table
    holds, then those that the rows depend on.
    """

    ddl: str
    feeds: tuple[str, ...]
    key: str | None = None
    order: tuple[str, ...] = ()
    extra: str | None = None
    tombstones: bool = False

    @property
    def stored(self) -> str:
        return f"{self.ddl}, {self.extra}" if self.extra else self.ddl


_MODE_ORDER = f"CASE order_mode WHEN 'NEW' THEN 0 WHEN '{S.TOMBSTONE}' THEN 2 ELSE 1 END"
_SALES = {"extra": "sequence_number BIGINT", "order": ("sequence_number",)}

TABLES = {
    "currency": SilverTable(SILVER_CURRENCY, ("rate_feed",), "currency_name"),
    "geolocation": SilverTable(SILVER_GEOLOCATION, ("ip_range_feed",), "ip1"),
    "store_customers": SilverTable(SILVER_CUSTOMERS, ("store_customer_feed",), "email",
                                   ("source_updated_at", "customer_id"), "source_updated_at TIMESTAMP"),
    "products": SilverTable(SILVER_PRODUCTS, ("product_feed",), "product_id",
                            ("source_updated_at", "product_name", "product_category"), "source_updated_at TIMESTAMP"),
    "store_orders": SilverTable(SILVER_ORDERS, ("store_order_feed", "rate_feed"), "order_number", (_MODE_ORDER,),
                                tombstones=True),
    "logs": SilverTable(SILVER_LOGS, ("web_log_feed", "ip_range_feed")),
    "ecommerce": SilverTable(SILVER_ECOMMERCE, ("ecomm_message", "rate_feed"), "email", **_SALES),
    "ecommerce_by_order_number": SilverTable(SILVER_ECOMMERCE, ("ecomm_message", "rate_feed"), "order_number",
                                             tombstones=True, **_SALES),
    "orphan_orders": SilverTable(SILVER_ORDERS, ("store_order_feed", "rate_feed", "product_feed")),
}

STEP_ORDER = (
    "currency", "geolocation", "store_customers", "products",
    "store_orders", "logs", "ecommerce", "orphan_orders",
)
EXTRA_TABLES = ("ecommerce_by_order_number",)


class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt a refresh at a chosen point."""


class SilverJobs:
    def __init__(self, spark: SparkSession, bronze_dir: str, lake_root: str,
                 database: str | None = None,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 layouts: dict | None = None):
        self.spark = spark
        self.bronze = Bronze(spark, bronze_dir, layouts)
        self.root = lake_root.rstrip("/")
        self.tables = ChangeTables(spark, f"{self.root}/silver")
        self.exceptions = ChangeTables(spark, f"{self.root}/exceptions")
        self.database = database
        self.max_broadcast_rows = max_broadcast_rows
        self._lock = threading.RLock()
        self._start()

    def _start(self, within: Collection[str] | None = None, keep_reference: bool = True) -> None:
        """Forgets what an earlier run knew about the feeds: new folders may have arrived."""
        self.bronze.within = None if within is None else set(within)
        self._reference: dict[str, tuple[DataFrame, bool]] = {}
        self._deliveries: dict[str, list[str]] = {}
        self._keep_reference = keep_reference

    # ------------------------------------------------------------ reference data
    def reference(self, item: str) -> tuple[DataFrame, bool]:
        """Rates (``"rates"``) or IP ranges (``"ranges"``) in force over all batches,
        written once per run, with whether they are small enough to broadcast.

        Their validity intervals give the version in force at any batch, so one copy
        serves every step; their size is checked once. A one-shot catch-up uses them
        once and skips writing them.
        """
        with self._lock:
            if item not in self._reference:
                df = S.rate_versions(self.bronze.rate_feed) if item == "rates" else S.range_versions(self.bronze.ip_range_feed)
                if self._keep_reference:
                    path = f"{self.root}/_reference/{item}-{uuid.uuid4().hex[:12]}"
                    df.write.parquet(path)
                    df = self.spark.read.parquet(path)
                if item == "rates":
                    size = df.count()
                else:  # a range counts once for each of the blocks that a range join splits it into
                    blocks = F.shiftright("ip2", 20) - F.shiftright("ip1", 20) + 1
                    size = df.where("ip1 <= ip2").agg(F.sum(blocks)).first()[0] or 0
                self._reference[item] = (df, size <= self.max_broadcast_rows)
            return self._reference[item]

    def _versions_for(self, item: str, batches: Collection[str]) -> tuple[DataFrame, bool]:
        """The reference rows in force at some of the folders ``batches``.

        A row of a folder is compared with each version of its key, and most ended long before.
        """
        versions, small = self.reference(item)
        ended = F.coalesce(F.col("valid_to") <= min(batches), F.lit(False))
        return versions.where((F.col("valid_from") <= max(batches)) & ~ended), small

    def deliveries(self, feed: str) -> list[str]:
        """The batch folders a feed has rows in (looked up once per feed and run)."""
        with self._lock:
            if feed not in self._deliveries:
                self._deliveries[feed] = self.bronze.batches(feed)
            return self._deliveries[feed]

    # ------------------------------------------------------------ steps
    # Each returns the rows that the given folders bring to its table, with their batch.
    def step_currency(self, batches: list[str]) -> DataFrame:
        return S.currency_changes(self.bronze.only("rate_feed", batches)).withColumn("updated_at", S.batch_time("batch"))

    def step_geolocation(self, batches: list[str]) -> DataFrame:
        return S.geolocation_changes(self.bronze.only("ip_range_feed", batches)).withColumn(
            "updated_at", S.batch_time("batch"))

    def step_store_customers(self, batches: list[str]) -> DataFrame:
        return S.curate_customers(self.bronze.only("store_customer_feed", batches))

    def step_products(self, batches: list[str]) -> DataFrame:
        return self.bronze.only("product_feed", batches).select(
            "product_id", "product_name", "product_category", S.batch_time("batch").alias("updated_at"), "batch",
            F.col("updated_at").alias("source_updated_at"))

    def step_store_orders(self, batches: list[str]) -> DataFrame:
        """Order records in US dollars; those without a rate go to the exceptions."""
        rates, small = self._versions_for("rates", batches)
        feed = self.bronze.only("store_order_feed", batches)
        self.exceptions.write("orders_unknown_currency", S.orders_rejected_for_currency(feed, None, rates, small), batches)
        return S.order_changes(feed, None, rates, small)

    def step_logs(self, batches: list[str]) -> DataFrame:
        """Requests of addresses that no earlier folder brought."""
        ranges, small = self._versions_for("ranges", batches)
        feed = self.bronze.only("web_log_feed", batches)
        located = S.locate_addresses(feed, ranges, small)
        if len(batches) > 1:
            located = S.first_located(located)
        if any(b < min(batches) for b in self.tables.record("logs").get("filled", ())):
            # Only arriving addresses are looked up in the (large) table, and requests only for new ones.
            earlier = self.changes("logs").where(F.col("batch") < min(batches)).select("remote_ip")
            known = earlier.join(feed.select("remote_ip").distinct(), "remote_ip", "left_semi")
            located = located.join(known, "remote_ip", "left_anti")
        return S.located_requests(feed, located)

    def step_ecommerce(self, batches: list[str]) -> DataFrame:
        """Sales messages in US dollars; those that can't be read go to the exceptions."""
        feed = self.bronze.only("ecomm_message", batches)
        self.exceptions.write("ecommerce_quarantine", quarantined_messages(feed), batches)
        return self.step_ecommerce_by_order_number(batches)

    def step_ecommerce_by_order_number(self, batches: list[str]) -> DataFrame:
        rates, small = self._versions_for("rates", batches)
        return S.ecommerce_changes(self.bronze.only("ecomm_message", batches), None, rates, small)

    # ------------------------------------------------------------ writing
    def batches(self, tables: Sequence[str] = STEP_ORDER) -> list[str]:
        """All delivery folders of the feeds the tables read, in order (one row per day)."""
        return sorted({b for t in tables for f in TABLES[t].feeds for b in self.deliveries(f)})

    def _stale(self, table: str, delivered: dict[str, list[str]], again: str | None) -> list[str]:
        """The folders of a table's own feed whose rows must be written (again)."""
        held = self.tables.record(table).get("folders", {})
        new = {feed: [b for b in found if b == again or b not in set(held.get(feed, ()))]
               for feed, found in delivered.items()}
        own, *others = TABLES[table].feeds
        # Rates and ranges hold for later folders, and logs depend on all earlier ones.
        depends = [b for feed in (TABLES[table].feeds if table == "logs" else others) for b in new[feed]]
        after = min(depends) if depends else None
        later = {b for b in delivered[own] if after is not None and b >= after}
        if others == ["rate_feed"] and again not in held.get("rate_feed", ()) and later - set(new[own]):
            later = self._in_force(new["rate_feed"], later)
        return [b for b in delivered[own] if b in set(new[own]) or b in later]

    def _in_force(self, added: list[str], folders: Collection[str]) -> set[str]:
        """Those of ``folders`` in which a rate from one of the ``added`` folders is in force."""
        rates, _ = self.reference("rates")
        spans = rates.where(F.col("valid_from").isin(added)).select("valid_from", "valid_to").distinct().collect()
        return {b for b in folders if any(start <= b and (end is None or b < end) for start, end in spans)}

    def apply(self, table: str, hi: str, again: str | None = None, keep_old: str | None = None) -> list[str]:
        """Brings one table to folder ``hi``; returns the folders whose rows were written.

        ``again`` names a folder whose files were corrected. With ``keep_old`` the rows that
        the write replaces are copied to that path first.
        """
        if table == "orphan_orders":
            return self._apply_orphans(hi, keep_old)
        record = self.tables.record(table)
        hi = max(hi, record.get("batch") or hi)
        delivered = {feed: [b for b in self.deliveries(feed) if b <= hi] for feed in TABLES[table].feeds}
        stale = self._stale(table, delivered, again)
        if keep_old and stale:
            self.changes(table).where(F.col("batch").isin(stale)).write.parquet(keep_old)
        if stale:
            columns = [*column_names(TABLES[table].stored), "batch"]
            rows = getattr(self, f"step_{table}")(stale).select(*columns)
            behind = min(stale) <= max(record.get("filled") or [""])
            self.tables.write(table, rows, stale, folders=delivered, batch=hi,
                              written=record.get("written", 0) + len(stale), rewrites=record.get("rewrites", 0) + behind)
        elif record.get("folders") != delivered or record.get("batch") != hi:
            self.tables.save_record(table, folders=delivered, batch=hi)
        return stale

    def _apply_orphans(self, hi: str, keep_old: str | None = None) -> list[str]:
        """Writes the orders without a product, as of folder ``hi``, as that folder's exception set.

        Products are never removed, so an order that has one keeps it until the order changes.
        The set therefore follows from the last one and the orders that changed since, unless
        a folder before it was written again.
        """
        record = self.tables.record("orphan_orders")
        hi, at = max(hi, record.get("batch") or hi), record.get("at")
        sources = {t: self.tables.record(t) for t in ("store_orders", "products")}
        # Rows written for later folders don't matter here, but a late folder counts.
        state = {t: [r.get("written", 0), sum(b <= hi for b in r.get("filled", ())), r.get("rewrites", 0)]
                 for t, r in sources.items()}
        last = record.get("sources")
        if last == state:
            if record["batch"] != hi:
                self.tables.save_record("orphan_orders", batch=hi)
            return []
        if keep_old:
            self.changes("orphan_orders").where(F.col("batch") == at).write.parquet(keep_old)
        if last and at < hi and all(last[t][2:] == state[t][2:] for t in state):
            changed = self.changes("store_orders").where((F.col("batch") > at) & (F.col("batch") <= hi))
            unchanged = self.read("orphan_orders").join(changed.select("order_number"), "order_number", "left_anti")
            orders = self._current("store_orders", changed).unionByName(unchanged)
        else:
            orders = self.read("store_orders", upto=hi)
        products = self.changes("products").where(F.col("batch") <= hi)
        orphans = not_in(orders, products, "product_id", "product_id").withColumn("batch", F.lit(hi))
        self.tables.write("orphan_orders", orphans, [hi], batch=hi, at=hi, sources=state)
        return [hi]

    def catch_up(self, tables: Sequence[str], hi: str | None = None, within: Collection[str] | None = None) -> None:
        """Brings the tables to batch ``hi`` (the newest by default), one write each.

        ``within`` can name the only folders to take.
        """
        self._start(within, keep_reference=False)
        if hi is None:
            hi = self.batches(tables)[-1]
        for table in (*STEP_ORDER, *EXTRA_TABLES):
            if table in tables:
                self.apply(table, hi)
        self.publish(tables)

    def refresh(self, tables: Sequence[str] = STEP_ORDER,
                stop: Callable[[str, str], None] | None = None) -> DataFrame:
        """Applies every batch, in order, to every table; returns the row counts.

        Each table walks the batches in order on its own thread; the orphan orders
        of a batch start once the orders and products hold it, and then the batch is
        recorded as fully applied. ``stop(batch, table)`` is called after each
        table's write (a hook to interrupt a run, for tests of restarts). The first
        step error stops every chain and is raised.
        """
        self._start()
        batches = self.batches(tables)
        chains = [t for t in STEP_ORDER if t in tables and t != "orphan_orders"]
        done = {t: -1 for t in chains}
        cond = threading.Condition()
        failed = threading.Event()

        def chain(table: str) -> None:
            for i, b in enumerate(batches):
                if failed.is_set():
                    return
                self.apply(table, b)
                if stop is not None:
                    stop(b, table)
                with cond:
                    done[table] = i
                    cond.notify_all()

        def orphans() -> None:
            sources = [t for t in ("store_orders", "products") if t in done]
            for i, b in enumerate(batches):
                for needed in (sources, chains):
                    with cond:
                        cond.wait_for(lambda: failed.is_set() or all(done[t] >= i for t in needed))
                    if failed.is_set():
                        return
                    if needed is sources:
                        self.apply("orphan_orders", b)
                        if stop is not None:
                            stop(b, "orphan_orders")
                if (self.last_complete_batch() or "") < b:
                    self.tables.save_record("_refresh", batch=b)

        def guarded(work: Callable, *args) -> None:
            try:
                work(*args)
            except BaseException:
                failed.set()
                with cond:
                    cond.notify_all()
                raise

        workers = [(chain, t) for t in chains] + ([(orphans,)] if "orphan_orders" in tables else [])
        with ThreadPoolExecutor(max_workers=len(workers)) as pool:
            futures = [pool.submit(guarded, *w) for w in workers]
        for error in [f.exception() for f in futures]:
            if error is not None:
                raise error
        self.publish(tables)
        return self.row_counts(tables)

    def apply_folder(self, folder: str, tables: Sequence[str] = STEP_ORDER) -> DataFrame:
        """Applies one delivery folder, whether it is new, late or corrected, and no other.

        Every table then equals that of a run with all folders in order. Returns
        ``table_name``, ``row_count`` afterwards, and how many rows were ``added`` and
        ``removed`` (equal rows counted, all columns compared).
        """
        held = {b for t in tables for found in self.tables.record(t).get("folders", {}).values() for b in found}
        self._start(within={*held, folder})
        report = []
        for table in (*STEP_ORDER, *EXTRA_TABLES):
            if table in tables:
                old = f"{self.root}/_replaced/{uuid.uuid4().hex}"
                delivered = any(folder in self.deliveries(f) for f in TABLES[table].feeds)
                stale = self.apply(table, folder, again=folder, keep_old=old) if delivered else []
                added, removed = self._difference(table, old, stale) if stale else (0, 0)
                report.append((table, self.read(table).count(), added, removed))
        self.publish(tables)
        return self.spark.createDataFrame(report, "table_name STRING, row_count BIGINT, added BIGINT, removed BIGINT")

    def _difference(self, table: str, old_path: str, written: list[str]) -> tuple[int, int]:
        """Current rows that a write of the folders ``written`` added and removed."""
        spec, rows = TABLES[table], self.changes(table)
        old = self.spark.read.schema(rows.schema).parquet(old_path)
        new = rows.where(F.col("batch").isin(written))
        before, after = old, new
        if spec.key:  # only keys in the written folders can differ
            touched = old.select(spec.key).union(new.select(spec.key)).where(F.col(spec.key).isNotNull()).distinct()
            rest = rows.where(~F.col("batch").isin(written)).join(touched, spec.key, "left_semi").select(*rows.columns)
            before, after = (self._current(table, rest.union(part)) for part in (old, new))
        columns = column_names(spec.ddl)
        change = before.select(*columns, F.lit(-1).alias("_n")).union(after.select(*columns, F.lit(1).alias("_n")))
        total = F.col("_n")
        found = change.groupBy(*columns).agg(F.sum("_n").alias("_n")).agg(
            F.sum(F.greatest(total, F.lit(0))), F.sum(F.greatest(-total, F.lit(0)))).first()
        return found[0] or 0, found[1] or 0

    # ------------------------------------------------------------ reading
    def changes(self, table: str) -> DataFrame:
        """Every row that any delivery brought to the table, with its ``batch``."""
        return self.tables.read(table, TABLES[table].stored)

    def _current(self, table: str, rows: DataFrame) -> DataFrame:
        spec = TABLES[table]
        if spec.key:
            rows = latest_per_key(rows, [spec.key], [F.col("batch"), *map(F.expr, spec.order)])
        if spec.tombstones:
            rows = rows.where(F.coalesce(F.col("order_mode") != F.lit(S.TOMBSTONE), F.lit(True)))
        return rows.select(*column_names(spec.ddl))

    def read(self, table: str, upto: str | None = None) -> DataFrame:
        """The table's current rows, or those right after the folder ``upto``."""
        rows = self.changes(table)
        if table == "orphan_orders":  # each folder has a whole set of its own
            rows = rows.where(F.col("batch") == F.lit(upto or self.tables.record(table).get("at")))
        elif upto is not None:
            rows = rows.where(F.col("batch") <= upto)
        return self._current(table, rows)

    def updates(self, table: str) -> DataFrame:
        """``updated_at`` of every current row.

        It is the folder's time, so equal changes of a folder don't matter, and only the columns
        that decide which change is the last are shuffled.
        """
        spec = TABLES[table]
        if not spec.key or (spec.tombstones and spec.order != (_MODE_ORDER,)):
            return self.read(table).select("updated_at")
        mode = ["order_mode"] if spec.tombstones else []
        last = latest_per_key(self.changes(table).select(spec.key, "updated_at", *mode, "batch"), [spec.key],
                              [F.col("batch"), *(F.expr(_MODE_ORDER) for _ in mode)])
        alive = F.coalesce(F.col("order_mode") != F.lit(S.TOMBSTONE), F.lit(True)) if mode else F.lit(True)
        return last.where(alive).select("updated_at")

    def last_complete_batch(self) -> str | None:
        """The last batch that every table of the last refresh fully holds."""
        return self.tables.record("_refresh").get("batch")

    def row_counts(self, tables: Sequence[str] = STEP_ORDER) -> DataFrame:
        """One row per table with its number of rows (0 for an empty table)."""
        parts = [
            self.updates(table).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "row_count")
            for table in STEP_ORDER if table in tables
        ]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return union

    def rows_by_update(self, tables: Sequence[str] = STEP_ORDER) -> DataFrame:
        """How many rows of each table carry which ``updated_at``."""
        whole = None
        for table in tables:
            counts = self.updates(table).groupBy(F.lit(table).alias("table_name"), "updated_at").agg(
                F.count(F.lit(1)).alias("row_count"))
            whole = counts if whole is None else whole.union(counts)
        return whole

    def merge_history(self, tables: Sequence[str] = STEP_ORDER) -> DataFrame:
        """What each delivery did to every merged table; kept beside the tables.

        One row per table and folder of its own feed: keys ``inserted``, ``updated`` (written
        again, even with equal values) and ``deleted``, and ``row_count`` afterwards. Rows
        without a key, and all web log rows, count as inserted.
        """
        parts = []
        for table in tables:
            if table == "orphan_orders":
                continue
            spec, rows = TABLES[table], self.changes(table)
            alive = F.coalesce(F.col("order_mode") != S.TOMBSTONE, F.lit(True)) if spec.tombstones else F.lit(True)
            if spec.key:
                single = rows.where(F.col(spec.key).isNull()).select("batch", alive.alias("alive"), F.lit(False).alias("known"))
                last = F.max_by(alive, F.struct(*map(F.expr, spec.order), F.lit(0)))
                per_key = Window.partitionBy(spec.key).orderBy("batch")
                keyed = rows.where(F.col(spec.key).isNotNull()).groupBy(spec.key, "batch").agg(last.alias("alive"))
                events = keyed.select("batch", "alive", F.lag("alive", 1, False).over(per_key).alias("known")).union(single)
            else:
                events = rows.select("batch", alive.alias("alive"), F.lit(False).alias("known"))
            counts = events.groupBy("batch").agg(
                F.count_if(F.expr("alive AND NOT known")).alias("inserted"), F.count_if(F.expr("alive AND known")).alias("updated"),
                F.count_if(F.expr("known AND NOT alive")).alias("deleted"))
            folders = self.tables.record(table).get("folders", {}).get(spec.feeds[0], [])
            days = self.spark.createDataFrame([(b,) for b in folders], "batch STRING")
            parts.append(days.join(counts, "batch", "left").na.fill(0).select(F.lit(table).alias("table_name"), "*"))
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.union(part)
        so_far = Window.partitionBy("table_name").orderBy("batch")  # a row per folder
        path = f"{self.root}/merge_history"
        whole.withColumn("row_count", F.sum(F.col("inserted") - F.col("deleted")).over(so_far)).write.mode(
            "overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------ catalog
    def publish(self, tables: Sequence[str]) -> None:
        """Shows each table in the catalog: its changes, and a view of its current rows."""
        if not self.database:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_database'")
        for table in tables:
            name, spec = f"{self.database}.{table}", TABLES[table]
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_changes ({spec.stored}, batch STRING) USING parquet "
                           f"PARTITIONED BY (batch) LOCATION '{self.tables.rows_path(table)}'")
            self.spark.sql(f"MSCK REPAIR TABLE {name}_changes")
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {self._view(table)}")

    def _view(self, table: str) -> str:
        """SQL for the current rows, over the recorded partitions of the table's changes."""
        spec, record = TABLES[table], self.tables.record(table)
        listed = [record.get("at")] if table == "orphan_orders" else record.get("filled", [])
        source = f"{self.database}.{table}_changes WHERE batch IN ({', '.join(repr(b) for b in listed if b) or 'NULL'})"
        columns = column_names(spec.ddl)
        if not spec.key:
            return f"SELECT {', '.join(columns)} FROM {source}"
        values = [c for c in (*column_names(spec.stored), "batch") if c != spec.key]
        best = ", ".join(["batch AS o0", *(f"{o} AS o{i}" for i, o in enumerate(spec.order, 1)), f"struct({', '.join(values)}) AS r"])
        own = f"CASE WHEN {spec.key} IS NULL THEN monotonically_increasing_id() END"
        picked = ", ".join(c if c == spec.key else f"best.r.{c} AS {c}" for c in columns)
        alive = f" WHERE best.r.order_mode IS DISTINCT FROM '{S.TOMBSTONE}'" if spec.tombstones else ""
        return (f"SELECT {picked} FROM (SELECT {spec.key}, max(struct({best})) AS best FROM {source} "
                f"GROUP BY {spec.key}, {own}){alive}")
