"""Keyed merges of change batches into current-state tables.

Without a transactional table format a merge is a pure DataFrame function of the
target and the batch; the caller writes the result as one new version of the
table. Every upsert here replaces all non-key columns of a matched row, so applying
several batches at once (after ``latest_per_key`` has picked each key's last row
across them) gives exactly the table that applying them one by one would give.
That is what lets a backfill of many daily batches run as one plan.

Keys with a NULL part never match anything: such rows are each inserted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _pick_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], pick) -> DataFrame:
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order_by)]
    best = pick(F.struct(*order_fields, F.struct(*[F.col(c) for c in values]).alias("_row")))
    # Rows with a NULL key part form a group of their own (a per-row id), so one
    # aggregate handles both kinds of rows and the input is read once.
    solo = F.when(~_key_present(keys), F.monotonically_increasing_id()).alias("_solo")
    return (
        df.groupBy(*keys, solo)
        .agg(best.alias("_best"))
        .select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in values])
        .select(*df.columns)
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order_by`` tuple (NULL lowest).

    Ties on ``order_by`` fall to the greatest row in column order, so the result is
    deterministic. Rows with a NULL key part are all kept. It is one aggregate of
    ``max(struct)`` with map-side partial aggregation, so a hot key costs one
    partial row per task instead of a sort of all its rows in one place.
    """
    return _pick_per_key(df, keys, order_by, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], sort: Sequence[Column]) -> DataFrame:
    """One row per non-NULL key: the first row under the sort order ``sort``.

    For mixed sort directions that a ``max(struct)`` cannot express. It sorts each
    key's rows, so use it where a key has few rows. NULL-key rows are all kept.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*sort)
    keyed = (
        df.where(_key_present(keys))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
    return keyed.unionByName(df.where(~_key_present(keys)))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched target rows take the batch row, NULLs included; new keys are inserted.

    ``batch`` must hold at most one row per non-NULL key (see ``latest_per_key``);
    extra batch columns are ignored and missing ones raise. Target rows whose key
    is absent from the batch are kept, as are target rows with NULL keys.
    """
    keys = list(keys)
    batch = batch.select(*target.columns)
    batch_keys = batch.where(_key_present(keys)).select(*keys)
    kept = target.join(batch_keys, on=keys, how="left_anti")
    return kept.unionByName(batch)


def insert_only(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                batch_col: str | None = None) -> DataFrame:
    """Inserts the batch rows whose key is absent from the target; repeats are kept.

    When ``batch_col`` is given the batch may span several deliveries: a key's rows
    are inserted only from the first delivery that carries it, as if the deliveries
    had been applied one at a time in order.
    """
    keys = list(keys)
    rows = batch
    if batch_col is not None:
        first = (
            batch.where(_key_present(keys))
            .groupBy(*keys)
            .agg(F.min(batch_col).alias(batch_col))
        )
        rows = batch.join(first, on=[*keys, batch_col], how="left_semi").unionByName(
            batch.where(~_key_present(keys))
        )
    known = target.select(*keys).where(_key_present(keys)).distinct()
    fresh = rows.join(known, on=keys, how="left_anti")
    return target.unionByName(fresh.select(*target.columns))


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Removes the rows where the predicate is true; where it is NULL the row stays."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def apply_changes(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  tombstone: Column) -> DataFrame:
    """Upserts a change batch and then removes tombstoned rows, as one plan."""
    return delete_where(upsert(target, batch, keys), tombstone)
