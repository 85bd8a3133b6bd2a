"""Sessionisation of event streams that survives very hot clients.

A session of one client ends when the next event comes more than ``gap`` seconds
later. A plain window over each client would put a crawler's whole history into
one task. Instead events are cut into time buckets per client; sessions are found
inside each (client, bucket) in parallel, and only the per-bucket partial sessions
(a handful per client and ten minutes, whatever the traffic) are stitched across bucket
borders with a second, small window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_summaries(events: DataFrame, client: Sequence[str], ts: str, item: str,
                      gap_seconds: int = 1800, bucket_seconds: int = 600, tasks: int | None = None) -> DataFrame:
    """One row per session: ``session_start``, ``session_end``, ``events`` and ``items``
    (distinct values of ``item``).

    ``client`` columns may be NULL (NULL is a client value of its own); equal times
    never split a session. Buckets are no longer than the gap, so a session never ends
    inside one: events are only counted, never sorted or kept side by side.

    ``tasks`` says into how many parts each step is cut, which bounds the memory of a task
    if it grows with the events. By default the session's setting counts.
    """
    def spread(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(*([tasks] if tasks else []), *keys)

    gap_us = gap_seconds * 1_000_000
    width_us = max(min(gap_us, bucket_seconds * 1_000_000), 1)
    us = F.unix_micros(F.col(ts))
    # Inside a struct NULL equals NULL, also in a join.
    cut = events.select(F.struct(*client).alias("_client"), F.col(item).alias("_item"), us.alias("_us"),
                        F.floor(us / F.lit(width_us)).alias("_bucket"))
    counted = spread(cut, "_client", "_bucket").groupBy("_client", "_bucket", "_item").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count(F.lit(1)).alias("_n"))

    local = counted.groupBy("_client", "_bucket").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    per_client = Window.partitionBy("_client").orderBy("_bucket")
    prev_last = F.lag("_last").over(per_client)
    opens = F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_us), F.col("_first"))
    # A bucket belongs to the last session that was opened.
    local = spread(local, "_client").withColumn("_opens", opens).select("_client", "_bucket", F.last(
        "_opens", ignorenulls=True).over(per_client.rowsBetween(Window.unboundedPreceding, 0)).alias("_start"))

    # The items of a long session are counted in several parts.
    mapped = counted.join(spread(local, "_client", "_bucket"), ["_client", "_bucket"]).withColumn(
        "_part", F.pmod(F.hash("_item"), F.lit(tasks or 32)))
    parts = spread(mapped, "_client", "_start", "_part").groupBy("_client", "_start", "_part", "_item").agg(
        F.max("_last").alias("_last"), F.sum("_n").alias("_n")).groupBy("_client", "_start", "_part").agg(
        F.max("_last").alias("_last"), F.sum("_n").alias("_n"), F.count("_item").alias("_items"))
    return spread(parts, "_client", "_start").groupBy("_client", "_start").agg(
        F.max("_last").alias("_end"), F.sum("_n").alias("events"), F.sum("_items").alias("items")).select(
        *(F.col("_client")[c].alias(c) for c in client),
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        F.col("items").cast("bigint").alias("items"),
    )
