"""Aggregation helpers: shares, ranked top-k and bounded-memory sketches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.config import scratch_root
from silverline.operators.joins import null_safe_join


def with_share(df: DataFrame, count_col: str, total: int | Column, name: str = "share") -> DataFrame:
    """Adds ``count_col / total`` as a double. ``total`` is a number or a column."""
    t = F.lit(total) if isinstance(total, int) else total
    return df.withColumn(name, F.col(count_col).cast("double") / t.cast("double"))


def total_rows(df: DataFrame) -> int:
    """A table's row count as one number on the driver (one aggregate job)."""
    return int(df.agg(F.count(F.lit(1))).first()[0])


def share_within(df: DataFrame, count_col: str, group: Sequence[str], name: str = "share",
                 few_groups: bool = False) -> DataFrame:
    """Adds each row's share of its group's total of ``count_col``.

    The group totals are aggregated separately and joined back. With ``few_groups`` (days,
    for instance) they are sent to the rows, so that no group's rows are gathered in one task.
    """
    totals = df.groupBy(*group).agg(F.sum(count_col).alias("_total"))
    totals = F.broadcast(totals) if few_groups else totals
    joined = null_safe_join(df, totals, list(group))
    return joined.withColumn(name, F.col(count_col).cast("double") / F.col("_total").cast("double")).drop("_total")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, with their 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k rows per
    partition (``TakeOrderedAndProject``); the rank is numbered over those k rows.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Adds the 1-based position of each row under a total ``order``, without a
    single-partition window.

    Rows are range-partitioned on the order, numbered inside each range, and
    shifted by the row counts of the ranges before them (one number per range is
    collected).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    scratch_root(spark)
    # Range bounds come from a sample, so the ranges are written once and then both
    # counted and numbered: computed twice they could differ.
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    counts = sorted((r["_range"], r["count"]) for r in ranged.groupBy("_range").count().collect())
    offsets, total = [], 0
    for rid, c in counts:
        offsets.append((rid, total))
        total += c
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("long"))
    shift = spark.createDataFrame(offsets, "_range INT, _offset LONG")
    return (local.join(F.broadcast(shift), "_range")
            .withColumn(name, F.col("_local") + F.col("_offset"))
            .drop("_range", "_local", "_offset"))


def approx_distinct(col: Column | str, lg_k: int = 14) -> Column:
    """Distinct-count estimate from an HLL sketch (exact for small counts, ~1% error above)."""
    c = F.col(col) if isinstance(col, str) else col
    # The sketch leaves out empty text, so every value gets a first character.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), lg_k))


def heavy_hitters(df: DataFrame, col: str, counters: int = 1000, count_rows: bool = False) -> DataFrame:
    """Misra-Gries summary of ``col``: candidate values with lower-bound counts.

    Each partition keeps at most ``counters`` counters, so memory is bounded
    whatever the data; the per-partition summaries are then merged by summing.
    Every estimate lies in ``[true - N/(counters+1), true]`` for N non-NULL rows.
    With ``count_rows`` the same pass also returns the number of all rows (NULLs
    included) under a NULL value.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            vc = pdf[col].dropna().value_counts()
            for value, n in vc.items():
                counts[value] = counts.get(value, 0) + int(n)
            if len(counts) > counters:
                ordered = sorted(counts.values(), reverse=True)
                cut = ordered[counters]
                counts = {v: n - cut for v, n in counts.items() if n - cut > 0}
        keys = list(counts.keys())
        values = list(counts.values())
        if count_rows:
            keys.append(None)
            values.append(rows)
        yield pd.DataFrame({col: keys, "count": values}, columns=[col, "count"]).astype(
            {"count": "int64"})

    summary = df.select(col).mapInPandas(summarize, schema=f"{col} string, count long")
    return summary.groupBy(col).agg(F.sum("count").alias("count"))
