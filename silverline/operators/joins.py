"""Joins that need care: size-checked broadcasts, IP range joins and NOT IN.

Range join: a theta join ``lo <= v <= hi`` has no equality key, so Spark would plan
a nested loop (points x ranges). Instead each range is exploded into the buckets
``lo >> k .. hi >> k`` and joined on ``v >> k`` with the exact bounds as a residual
condition. A point falls in exactly one bucket, so no pair is produced twice, and
the join is an ordinary hash or sort-merge join that scales with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Marks ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count runs the (small) side once. Returns the frame and whether it is broadcast;
    above the bound the caller's join stays a shuffle join.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; the key columns appear once."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = eq if cond is None else cond & eq
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: Sequence[str],
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner join of facts to a small lookup table; facts whose key is unknown or NULL vanish."""
    side, _ = sized_broadcast(lookup, max_rows)
    return facts.join(side, on=list(keys), how="inner")


def range_buckets(lo: Column, hi: Column, bits: int) -> Column:
    """The array of buckets ``lo >> bits .. hi >> bits`` a closed range covers."""
    return F.sequence(F.shiftright(lo, bits), F.shiftright(hi, bits))


def range_join(points: DataFrame, value: str, ranges: DataFrame, lo: str, hi: str,
               bits: int = 20, extra: Column | None = None,
               max_rows: int = DEFAULT_BROADCAST_ROWS, broadcast: bool | None = None) -> DataFrame:
    """Inner join of points to closed ranges ``[lo, hi]`` containing ``points[value]``.

    Ranges with a NULL bound or ``lo > hi`` match nothing; overlapping ranges give one
    row per range. ``extra`` is an additional join condition over the two sides
    (for instance a validity interval). Narrow buckets (small ``bits``) multiply wide
    ranges; wide buckets add comparisons. Range columns must not share names with
    point columns. The exploded range side is broadcast when its row count is within
    ``max_rows`` (or when the caller passes ``broadcast=True`` after its own size
    check); otherwise both sides are shuffled on the bucket.
    """
    valid = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    exploded = valid.withColumn("_bucket", F.explode(range_buckets(F.col(lo), F.col(hi), bits)))
    if broadcast is None:
        side, _ = sized_broadcast(exploded, max_rows)
    else:
        side = F.broadcast(exploded) if broadcast else exploded
    pts = points.withColumn("_pbucket", F.shiftright(F.col(value), bits))
    cond = (
        (pts["_pbucket"] == side["_bucket"])
        & (pts[value] >= side[lo])
        & (pts[value] <= side[hi])
    )
    if extra is not None:
        cond = cond & extra
    return pts.join(side, cond, "inner").drop("_pbucket", "_bucket")


def not_in(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
           null_aware: bool = True) -> DataFrame:
    """Rows of ``child`` whose key is NOT IN the parent's keys, under SQL rules.

    With ``null_aware`` (SQL ``NOT IN``): if any parent key is NULL nothing is
    returned; a child with a NULL key is returned only when the parent is empty.
    Without it this is a plain anti join that also returns NULL child keys.

    Spark plans ``NOT IN`` as a null-aware anti join that broadcasts the whole
    parent. Here the anti join is an ordinary shuffle join on the distinct parent
    keys, and the NULL rules come from two scalar subqueries over the parent (its
    row count and its NULL-key count), so a large parent is fine and the whole
    result stays one lazy plan.
    """
    keys = parent.select(F.col(parent_key).alias("_pk"))
    anti = child.join(keys.where(F.col("_pk").isNotNull()).distinct(),
                      child[child_key] == F.col("_pk"), "left_anti")
    if not null_aware:
        return anti
    parent_rows = keys.select(F.count(F.lit(1))).scalar()
    parent_nulls = keys.select(F.count_if(F.col("_pk").isNull())).scalar()
    keep = (parent_rows == 0) | ((parent_nulls == 0) & F.col(child_key).isNotNull())
    return anti.where(keep)
