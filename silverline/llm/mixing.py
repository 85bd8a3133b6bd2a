"""Mixing document sources to target weights by hash thresholds.

A source that must shrink or grow to its target keeps whole copies of all its
documents and, for the rest, the documents whose hash lies below a threshold. The
threshold is found from histograms: sizes are summed by source and hash bucket, the
bucket in which the budget runs out is cut into finer buckets, and so on, until it
holds one hash. No rows are sorted, and since the hash order never changes, a smaller
budget always selects a subset of what a larger one does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import scratch_root
from silverline.llm.text import fresh, split_words

#: Hash bits that each level of histograms resolves; five levels cover all 60 bits.
BITS, LEVELS = 12, 5


def fill_targets(sizes: Sequence[int], weights: Sequence[float], max_repeat: float) -> list[float]:
    """Share ``sum(sizes)`` by weight; nobody gets over ``max_repeat`` times its size.

    What a capped source can't take is shared again among the others by weight.
    """
    targets, open_ = [0.0] * len(sizes), list(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > max_repeat * sizes[i]]
        for i in full or open_:
            targets[i] = max_repeat * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def _rows(spark: SparkSession, rows: Sequence[Sequence[Column]], names: Sequence[str]) -> DataFrame:
    """A small table of literals, made in the JVM."""
    structs = [F.struct(*(c.alias(n) for c, n in zip(row, names))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _thresholds(sized: DataFrame, budgets: dict[int, float]) -> dict[int, int]:
    """Per source the hash below which documents fill its budget as nearly as they can."""
    spark = sized.sparkSession
    low, left, done = dict.fromkeys(budgets, 0), dict(budgets), {}
    for level in range(LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        open_ = [s for s in budgets if s not in done]
        if not open_:
            break
        bounds = _rows(spark, [(F.lit(s), F.lit(low[s]).cast("long")) for s in open_], ("source_no", "low"))
        # Of the buckets so far only the one at the boundary is read again.
        inside = sized.join(F.broadcast(bounds), "source_no").where(
            (F.shiftright("hash", shift + BITS) == F.shiftright("low", shift + BITS)))
        buckets = inside.groupBy("source_no", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"))
        by_source: dict[int, list] = {s: [] for s in open_}
        for row in buckets.collect():
            by_source[row.source_no].append((row.bucket, row.size, row.rows))
        for s in open_:
            edge = None
            for bucket, size, rows in sorted(by_source[s]):
                if size > left[s]:
                    edge = (bucket, size, rows)
                    break
                left[s] -= size
            if edge is None:  # everything here fits
                done[s] = low[s] + (1 << (shift + BITS))
                continue
            low[s] = edge[0] << shift
            if edge[2] == 1 or level == LEVELS - 1:
                take = edge[1] - left[s] < left[s]  # whichever ends nearer to the budget
                done[s] = low[s] + ((1 << shift) if take else 0)
    return done


def _row_hash(id_col: Column, text_hash: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col, text_hash), 64 - BITS * LEVELS)


def _sized(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    sized = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        F.col(source_col).cast("string").alias("source"), F.size(split_words(F.col(text_col))).cast("long").alias("size"))
    return sized.withColumn("hash", _row_hash(F.col("id"), F.col("text_hash"))).checkpoint()


def _plan(sized: DataFrame, weights: Sequence[float], max_repeat: int) -> DataFrame | None:
    """Per source its size and target, its whole copies, and the hash below which one more is taken."""
    totals = [(r.source, r.size) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    if not totals:
        return None
    totals.sort(key=lambda t: (t[0] is None, t[0] or ""))
    targets = fill_targets([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))], max_repeat)
    whole = [min(int(t // n), max_repeat) if n else 0 for t, (_, n) in zip(targets, totals)]
    numbers = _rows(sized.sparkSession, [(F.lit(i), F.lit(name).cast("string")) for i, (name, _) in enumerate(totals)],
                    ("source_no", "name"))
    below = _thresholds(
        sized.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name"))).select("source_no", "hash", "size"),
        {i: t - w * n for i, ((_, n), t, w) in enumerate(zip(totals, targets, whole)) if w < max_repeat})
    return _rows(sized.sparkSession, [
        (F.lit(name).cast("string"), F.lit(n).cast("long"), F.lit(t).cast("double"), F.lit(w),
         F.lit(below.get(i, 0)).cast("long"))
        for i, ((name, n), t, w) in enumerate(zip(totals, targets, whole))],
        ("name", "source_size", "target", "whole", "below"))


def mix_sources(docs: DataFrame, weights: Sequence[float], *, max_repeat: int = 3, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often each document is taken so that sources reach their targets.

    Sources in code-point order, null last, get ``weights`` in turn, repeating, and
    share the corpus's number of words (white-space separated); a target stops at
    ``max_repeat`` times its source's size and the excess goes to the others by weight.

    Returns one row per row of ``docs``: ``id``, ``text_hash``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` (0 to ``max_repeat``) and ``taken`` (copies
    times size). A source's taken words miss its target by at most half its boundary
    document. Identical rows share a hash and are taken or left together. The result
    depends on the rows alone, not on their order or partitions. The driver handles one
    row per source and hash bucket; sources are few, as each needs a weight.
    """
    scratch_root(docs.sparkSession)
    sized = _sized(docs, id_col, source_col, text_col)
    plan = _plan(sized, weights, max_repeat)
    if plan is None:
        return sized.select("id", "text_hash", "source", "size", F.col("size").alias("source_size"),
                            F.lit(0.0).alias("target"), F.lit(0).alias("copies"), F.col("size").alias("taken"))
    copies = F.col("whole") + (F.col("hash") < F.col("below")).cast("int")
    return sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "text_hash", "source", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, weights: Sequence[float], *, max_repeat: int = 3, id_col: str = "doc_id",
             source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it.

    The decision is a comparison with the source's threshold on the row itself, so the
    texts are not shuffled.
    """
    scratch_root(docs.sparkSession)
    plan = _plan(_sized(docs, id_col, source_col, text_col), weights, max_repeat)
    if plan is None:
        return docs
    (limits,) = fresh(docs, "limits")
    plan = plan.select(F.struct("name", "whole", "below").alias(limits))
    mixed = docs.join(F.broadcast(plan), docs[source_col].cast("string").eqNullSafe(plan[limits]["name"]))
    one_more = _row_hash(F.col(id_col), F.xxhash64(text_col)) < F.col(limits)["below"]
    copies = F.col(limits)["whole"] + one_more.cast("int")
    return mixed.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), copies)).alias(limits)).drop(limits)
