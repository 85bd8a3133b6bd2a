"""Rule-based and statistical quality filtering of documents.

Base rules reject texts that are too short or mostly repeat themselves. The rest
are scored by how much more likely their words are in trusted text than in the
corpus at large: the log-likelihood ratio of two multinomials over hashed 1- and
2-word runs, averaged over the runs of a document. How low the score of good text may
be depends on how much trusted text there is, so each fit measures it: every trusted
document is scored as if it were unknown, with its own words taken out of the trusted
counts. Everything is a native column expression on the document's own row, so nothing
but bucket counts is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.text import fresh, run_hashes, split_words, word_hashes


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratios per hash bucket, in millionths so that sums are exact.

    ``min_score`` is the least score of a good document.
    """

    weights: tuple[int, ...]
    min_score: float = -math.inf

    @property
    def buckets(self) -> int:
        return len(self.weights)


def _runs(hashes: Column, buckets: int) -> Column:
    """Hash buckets of all single words and all pairs of neighbouring words."""
    return F.transform(F.concat(hashes, run_hashes(hashes, 2)),
                       lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def _constants(values: Iterable[int], kind: str) -> Column:
    """An array column that is folded to a constant."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _left_out_scores(hashes: DataFrame, raw: list[int], trusted: list[int], smoothing: float,
                     min_words: int) -> list[float]:
    """Scores of trusted documents, each without its own words in the trusted counts, in order."""
    buckets = len(raw)
    in_raw, in_trusted = _constants(raw, "long"), _constants(trusted, "long")

    def step(acc: Column, bucket: Column) -> Column:
        """Equal buckets follow each other; their ratio is added when the next one comes."""
        at, own = acc["at"], acc["own"]
        ratio = F.log(F.get(in_trusted, at) - own + smoothing) - F.log(F.get(in_raw, at) + smoothing)
        return F.when(at == bucket, F.struct(acc["total"].alias("total"), at.alias("at"), (own + 1).alias("own"))).otherwise(
            F.struct((acc["total"] + own * F.round(1e6 * ratio).cast("long")).alias("total"), bucket.alias("at"),
                     F.lit(1).cast("long").alias("own")))

    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("own"))
    runs = F.concat(F.sort_array(_runs(F.col("hashes"), buckets)), F.array(F.lit(-1)))
    sums = hashes.where(F.size("hashes") >= max(min_words, 1)).select(
        (2 * F.size("hashes") - 1).alias("n"), F.aggregate(runs, start, step, lambda acc: acc["total"]).alias("total"))
    n_raw, n_trusted = sum(raw) + smoothing * buckets, sum(trusted) + smoothing * buckets
    return sorted(r.total / (1e6 * r.n) + math.log(n_raw / (n_trusted - r.n)) for r in sums.collect())


def fit(docs: DataFrame, trusted_ids: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
        buckets: int = 1 << 16, max_trusted: int = 20_000, smoothing: float = 1.0,
        min_words: int = 50, lost_percent: float = 1.0) -> QualityModel:
    """Count word runs over all documents and over the trusted ones.

    ``trusted_ids`` has one column with ids of trusted documents; of more than
    ``max_trusted`` distinct ids, those with the least hashes are used (that bounds
    what is broadcast). The raw counts cover every document. The driver receives
    one row per bucket and one per trusted document. Without trusted text every weight is 0.

    ``min_score`` is set so that of the trusted documents with ``min_words`` or more, at
    most ``lost_percent`` would fail if they were unknown. Without such documents no
    score is too low.
    """
    ids = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("trusted_id")).dropna().distinct()
    ids = ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(max_trusted)
    hashed = docs.select(F.col(id_col).alias("id"), word_hashes(split_words(F.col(text_col))).alias("hashes"))
    flagged = hashed.join(F.broadcast(ids), F.col("id") == F.col("trusted_id"), "left").select(
        "hashes", F.col("trusted_id").isNotNull().cast("long").alias("trusted"))
    counts = (
        flagged.select("trusted", F.explode(_runs(F.col("hashes"), buckets)).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted"))
        .collect()
    )
    raw, trusted = [0] * buckets, [0] * buckets
    for row in counts:
        raw[row.bucket], trusted[row.bucket] = row.raw, row.trusted
    n_raw, n_trusted = sum(raw) + smoothing * buckets, sum(trusted) + smoothing * buckets
    if not any(trusted):
        return QualityModel((0,) * buckets)
    weights = tuple(
        round(1e6 * (math.log((t + smoothing) / n_trusted) - math.log((r + smoothing) / n_raw)))
        for t, r in zip(trusted, raw))
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(ids), F.col("id") == F.col("trusted_id"), "left_semi")
    scores = _left_out_scores(known.select(word_hashes(split_words(F.col("text"))).alias("hashes")),
                              raw, trusted, smoothing, min_words)
    return QualityModel(weights, scores[int(len(scores) * lost_percent / 100)] if scores else -math.inf)


def _in_hash_order(runs: Column) -> Column:
    """The runs as (hash, position) sorted by hash; empty if all are different."""
    numbered = F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct(runs)) < F.size(runs)
    return F.when(repeats, F.sort_array(numbered)).otherwise(F.slice(numbered, 1, 0))


def _repeated_words(runs: Column) -> Column:
    """How many words lie in 3-word runs found twice or more; ``runs`` is in hash order."""
    repeated = F.filter(runs, lambda r, k: F.coalesce(
        (k > 0) & (F.get(runs, k - 1)["h"] == r["h"]) | (F.get(runs, k + 1)["h"] == r["h"]), F.lit(False)))
    starts = F.sort_array(F.transform(repeated, lambda r: r["i"]))
    # Runs overlap: each one adds the words past the end of the previous run.
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("at"))
    return F.aggregate(starts, start, lambda acc, i: F.struct(
        (acc["n"] + F.least(F.lit(3), i - acc["at"])).alias("n"), i.alias("at")), lambda acc: acc["n"])


def assess(docs: DataFrame, model: QualityModel, *, text_col: str = "text", out: str = "quality",
           min_words: int = 50, max_repeat_percent: int = 50, min_score: float | None = None) -> DataFrame:
    """Every row of ``docs`` with a struct column ``out`` of its measures and verdict.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` (mean log-likelihood ratio per word
    run; null without words) and ``kept``. A null text counts as empty and fails the
    word minimum. Equal texts get equal verdicts wherever they are computed. Scores below
    ``min_score`` fail, the model's own if none is given.
    ``out`` must not be a column of ``docs``.
    """
    if out in docs.columns:
        raise ValueError(f"column {out} exists already")
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, hashes, runs, lines, chars = fresh(docs, "words", "hashes", "runs", "lines", "chars")
    table = docs.select("*", split_words(text).alias(words), F.filter(
        F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias(lines))
    table = table.select(*docs.columns, lines, word_hashes(F.col(words)).alias(hashes),
                         F.char_length(F.array_join(words, "")).cast("long").alias(chars))
    table = table.select("*", run_hashes(F.col(hashes), 3).alias(runs))
    table = table.withColumn(runs, _in_hash_order(F.col(runs)))
    ratios = _constants(model.weights, "int")
    total = F.aggregate(_runs(F.col(hashes), model.buckets), F.lit(0).cast("long"),
                        lambda acc, b: acc + F.get(ratios, b))
    n_words = F.size(hashes).cast("long")
    table = table.select(*docs.columns, F.struct(
        n_words.alias("n_words"),
        F.col(chars).alias("word_chars"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col(runs)).alias("n_repeat_words"),
        (total / (1e6 * F.nullif(2 * n_words - 1, F.lit(-1)))).alias("score")).alias(out))
    got = F.col(out)
    base_failed = (got["n_words"] < min_words) | (
        100 * got["n_repeat_words"] > max_repeat_percent * got["n_words"])
    # Always true, but it keeps the optimiser from moving a filter on the verdict below
    # the steps that store the arrays, where it would compute them once per word.
    stored = F.spark_partition_id() >= 0
    least = model.min_score if min_score is None else min_score
    kept = ~base_failed & F.coalesce(got["score"] >= least, F.lit(False)) & stored
    return table.withColumn(out, F.struct(
        got["n_words"].alias("n_words"), got["word_chars"].alias("word_chars"),
        got["n_symbols"].alias("n_symbols"), got["n_dup_lines"].alias("n_dup_lines"),
        got["n_repeat_words"].alias("n_repeat_words"), base_failed.alias("base_failed"),
        got["score"].alias("score"), kept.alias("kept")))


def keep_good(docs: DataFrame, model: QualityModel, *, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that pass ``assess``, unchanged."""
    (verdict,) = fresh(docs, "quality")
    assessed = assess(docs, model, text_col=text_col, out=verdict, **options)
    return assessed.where(F.col(verdict)["kept"]).select(*docs.columns)
