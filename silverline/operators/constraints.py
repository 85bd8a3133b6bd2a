"""Constrained appends: a relational table's key, uniqueness, NOT NULL and length rules
checked on DataFrames, rejecting a whole batch on any violation.

Rules that look only inside a batch (NULLs, lengths, repeats) are evaluated for
all batches at once with grouped aggregates. Rules against the table (a key or
email already present) depend on which earlier batches were accepted, so they are
reduced to pairs "batch x shares a value with earlier batch y"; the accept/reject
walk then runs over those few pairs.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Constraints:
    key: str
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)


def with_repeat_counts(rows: DataFrame, cols, batch_col: str = "batch") -> DataFrame:
    """Adds ``_n_<col>``: how often the row's non-NULL value of ``col`` occurs in its batch.

    Counts are a grouped aggregate joined back, so a value repeated many times is
    one row in the aggregate rather than a window over all its rows.
    """
    df = rows
    for col in cols:
        counts = rows.where(F.col(col).isNotNull()).groupBy(batch_col, col).agg(
            F.count(F.lit(1)).alias(f"_n_{col}"))
        df = df.join(counts, [batch_col, col], "left")
    return df


def row_violations(batch_rows: DataFrame, c: Constraints, batch_col: str = "batch") -> DataFrame:
    """One row per (row, rule broken) judged within the row's own batch.

    Rules: ``null_<col>``, ``long_<col>``, ``repeated_<col>`` for the key and unique
    columns. Repeats count exact values; NULLs never repeat.
    """
    df = with_repeat_counts(batch_rows, (c.key, *c.unique), batch_col)
    rules: list[Column] = []
    for col in c.not_null:
        rules.append(F.when(F.col(col).isNull(), F.lit(f"null_{col}")))
    for col, n in c.max_length.items():
        rules.append(F.when(F.char_length(col) > n, F.lit(f"long_{col}")))
    for col in (c.key, *c.unique):
        rules.append(F.when(F.col(f"_n_{col}") > 1, F.lit(f"repeated_{col}")))
    out = df.withColumn("rule", F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())))
    return out.drop(*[f"_n_{col}" for col in (c.key, *c.unique)])


def append_constrained(target: DataFrame, batch: DataFrame, c: Constraints) -> tuple[DataFrame, str | None]:
    """Appends ``batch`` to ``target`` if it breaks no rule, else leaves ``target`` as is.

    Returns the new table and the first rule broken (None when appended). One
    aggregate job decides; the append itself stays lazy.
    """
    b = batch.withColumn("_b", F.lit(0))
    local = row_violations(b, c, "_b").select("rule").limit(1).collect()
    if local:
        return target, local[0]["rule"]
    for col in (c.key, *c.unique):
        clash = batch.join(target.select(col).where(F.col(col).isNotNull()), col, "left_semi")
        if clash.limit(1).count() > 0:
            return target, f"existing_{col}"
    return target.unionByName(batch.select(*target.columns)), None


def clashing_batches(rows: DataFrame, c: Constraints, batch_col: str = "batch") -> DataFrame:
    """Pairs of batches that share a key or unique value: ``batch``, ``earlier``, ``rule``.

    Values are first reduced to the sets of batches they occur in. Few sets differ, so a
    value that every batch repeats costs no more than any other.
    """
    pairs = None
    for col in (c.key, *c.unique):
        sets = rows.where(F.col(col).isNotNull()).groupBy(col).agg(
            F.array_sort(F.collect_set(batch_col)).alias("held")).where(F.size("held") > 1).select("held").distinct()
        found = sets.select("held", F.explode("held").alias("batch")).select(
            "batch", F.explode(F.filter("held", lambda b: b < F.col("batch"))).alias("earlier")).distinct()
        found = found.withColumn("rule", F.lit(f"existing_{col}"))
        pairs = found if pairs is None else pairs.union(found)
    return pairs


def replay_constrained_appends(rows: DataFrame, c: Constraints, batch_col: str = "batch", held: Collection[str] = ()
                               ) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The table after applying every batch in folder order.

    Batches in ``held`` are in the table already. Returns the accepted rows (batch column
    kept) and ``(batch, rule)`` for each rejected batch. One job finds the rules that
    batches break by themselves and the clashes between batches; which batch is accepted
    then follows from these few pairs.
    """
    local = row_violations(rows.where(~F.col(batch_col).isin(list(held))), c, batch_col).groupBy(
        F.col(batch_col).alias("batch")).agg(F.min("rule").alias("rule"))
    every = rows.select(F.col(batch_col).alias("batch")).distinct()
    none = F.lit(None).cast("string")
    facts = every.select("batch", none.alias("earlier"), none.alias("rule")).union(
        local.select("batch", none, "rule")).union(clashing_batches(rows, c, batch_col)).collect()
    broken = {r.batch: r.rule for r in facts if r.rule and r.earlier is None}
    clashes: dict[str, dict[str, set[str]]] = {}
    for r in facts:
        if r.earlier is not None:
            clashes.setdefault(r.batch, {}).setdefault(r.rule, set()).add(r.earlier)
    accepted, rejected = set(held), []
    for batch in sorted({r.batch for r in facts} - accepted):
        found = clashes.get(batch, {})
        existing = (f"existing_{col}" for col in (c.key, *c.unique))
        rule = broken.get(batch) or next((x for x in existing if found.get(x, set()) & accepted), None)
        if rule:
            rejected.append((batch, rule))
        else:
            accepted.add(batch)
    return rows.where(F.col(batch_col).isin(sorted(accepted))), rejected
