"""State of keyed tables over delivery batches.

A keyed silver table changes only in the batches that deliver a key. Its state
"after batch b" is, per key, the last change at or before b. ``versions`` turns
the per-batch changes into validity intervals ``[valid_from, valid_to)`` over batch
folder text (which sorts in time order), and ``as_of_join`` attaches to each fact
the version in force at the fact's own batch. These give point-in-time answers
(rates in force, IP ranges in force) in one join instead of replaying batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.operators.joins import DEFAULT_BROADCAST_ROWS, sized_broadcast


def versions(changes: DataFrame, keys: Sequence[str], batch_col: str = "batch") -> DataFrame:
    """Validity intervals of per-batch changes: one row per (key, batch) change.

    ``changes`` holds at most one row per key and batch. ``valid_from`` is the
    change's batch and ``valid_to`` the next batch that changed the key (NULL
    while current). The window is per key; a key has one row per delivery.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(batch_col))
    return (
        changes.withColumn("valid_to", F.lead(F.col(batch_col)).over(w))
        .withColumnRenamed(batch_col, "valid_from")
    )


def in_force(batch: Column, valid_from: Column, valid_to: Column) -> Column:
    """Whether a version ``[valid_from, valid_to)`` is in force at ``batch``."""
    return (valid_from <= batch) & (valid_to.isNull() | (batch < valid_to))


def as_of_join(facts: DataFrame, history: DataFrame, fact_keys: Sequence[str],
               history_keys: Sequence[str], fact_batch: str = "batch",
               how: str = "inner", max_rows: int = DEFAULT_BROADCAST_ROWS,
               broadcast: bool | None = None) -> DataFrame:
    """Joins each fact to the version of ``history`` in force at the fact's batch.

    ``history`` comes from ``versions`` (columns ``valid_from`` and ``valid_to``).
    When it is small it is broadcast and matched on the key with the interval as a
    residual condition. Otherwise it is expanded into one row per (key, fact batch)
    and joined on both, so a low-cardinality key (a currency code) never funnels
    all facts into one shuffle partition. ``broadcast`` passes a size decision the
    caller already made (True or False) instead of counting ``history`` again.
    """
    if broadcast is None:
        side, small = sized_broadcast(history, max_rows)
    else:
        side, small = (F.broadcast(history), True) if broadcast else (history, False)
    if small:
        cond = None
        for fk, hk in zip(fact_keys, history_keys):
            eq = facts[fk] == side[hk]
            cond = eq if cond is None else cond & eq
        cond = cond & in_force(facts[fact_batch], side["valid_from"], side["valid_to"])
        return facts.join(side, cond, how).drop("valid_from", "valid_to")
    fact_batches = facts.select(F.col(fact_batch).alias("_at")).distinct()
    calendar = (
        history.join(fact_batches, in_force(F.col("_at"), F.col("valid_from"), F.col("valid_to")))
        .drop("valid_from", "valid_to")
    )
    cond = facts[fact_batch] == calendar["_at"]
    for fk, hk in zip(fact_keys, history_keys):
        cond = cond & (facts[fk] == calendar[hk])
    return facts.join(calendar, cond, how).drop("_at")
