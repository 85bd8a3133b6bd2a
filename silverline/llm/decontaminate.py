"""Finding benchmark passages in training documents by a prefix-filtered set join.

An item is cut into windows of consecutive words. A document contains a window only
if it contains each of its shingles (short word runs), so it is enough to look up one
necessary shingle per window: the one that is rarest in the corpus. The few places
where that shingle occurs are checked word by word, at the only position the window
can have there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.config import scratch_root
from silverline.llm.text import NON_ALPHANUMERIC, ascii_lower, run_hashes, split_words, word_hashes

SHINGLE = 3


def _words(text: Column) -> Column:
    return split_words(ascii_lower(text), NON_ALPHANUMERIC)


def item_windows(items: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows with the ids of the items that hold them: ``(window, items)``.

    An item of fewer than ``window`` words, but not none, is one window.
    """
    words = items.select(F.col(id_col).cast("string").alias("item"), _words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return (
        words.where((F.size("words") > 0) & F.col("item").isNotNull())
        .select("item", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), window).alias("window"))
        .agg(F.collect_set("item").alias("items"))
    )


def _shingles(table: DataFrame, words: str, size: int) -> DataFrame:
    """Every row once per shingle of its words, with the shingle's hash and position."""
    hashed = table.withColumn("hashes", word_hashes(F.col(words)))
    return hashed.select(*table.columns, F.posexplode(run_hashes(F.col("hashes"), size)).alias("at", "shingle"))


def _rarest(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """For each window the shingle that is rarest in the documents, and its offset."""
    parts = _shingles(windows, "window", size)
    wanted = parts.select("shingle").distinct()
    counts = (
        _shingles(docs.select("words"), "words", size).join(F.broadcast(wanted), "shingle")
        .groupBy("shingle").agg(F.count("*").alias("n"))
    )
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at")
    return (
        parts.join(counts, "shingle", "left").groupBy("window")
        .agg(F.min(order).alias("least"), F.first("items").alias("items"))
        .select("window", "items", F.col("least.shingle").alias("shingle"), F.col("least.at").alias("offset"))
    )


def _hits(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Occurrences of windows: ``(id, text_hash, start, n, items)``."""
    placed = _shingles(docs, "words", size).join(F.broadcast(_rarest(docs, windows, size)), "shingle")
    start = F.col("at") - F.col("offset")
    there = F.slice("words", F.greatest(start + 1, F.lit(1)), F.size("window"))
    return placed.where((start >= 0) & (start + F.size("window") <= F.size("words")) & (there == F.col("window"))
                        ).select("id", "text_hash", start.alias("start"), F.size("window").alias("n"), "items")


def _covered(spans: Column) -> Column:
    """Words inside any of the spans, which are sorted by start."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["start"] + s["n"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n"),
        F.greatest(acc["end"], s["start"] + s["n"]).alias("end")), lambda acc: acc["n"])


def find_contamination(docs: DataFrame, items: DataFrame, *, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                       block_windows: int = 200_000) -> DataFrame:
    """Exact occurrences of the items' windows in every document.

    Returns one row per row of ``docs``: ``id``, ``text_hash``, ``n_words``, ``n_hit``
    (words inside occurrences), ``items`` (ids of the items concerned, as sorted
    strings) and ``spans`` (first word and length of each occurrence). Words are runs
    of letters and digits with A-Z lower-cased; null texts have none. Items without
    words or id are ignored. Repeated rows each get the same result.

    Windows are broadcast in blocks of about ``block_windows``, so a benchmark of any
    size is looked up in bounded memory, one pass over the documents per block.
    """
    scratch_root(docs.sparkSession)
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        _words(F.col(text_col)).alias("words"))
    windows = item_windows(items, window, item_id_col, item_text_col).checkpoint()
    lengths = {r.size: r.n for r in windows.groupBy(F.least(F.size("window"), F.lit(SHINGLE)).alias("size"))
               .agg(F.count("*").alias("n")).collect()}
    sizes = words.select("id", "text_hash", F.size("words").cast("long").alias("n_words"))
    hits = []
    for size, n in sorted(lengths.items()):
        blocks = -(-n // block_windows)
        for block in range(blocks):
            part = windows.where((F.least(F.size("window"), F.lit(SHINGLE)) == size)
                                 & (F.pmod(F.xxhash64("window"), F.lit(blocks)) == block))
            hits.append(_hits(words, part, size))
    if not hits:
        return sizes.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"),
                            F.array().cast("array<struct<start:int,n:int>>").alias("spans"))
    found = (
        reduce(DataFrame.unionByName, hits).groupBy("id", "text_hash")
        .agg(F.sort_array(F.collect_set(F.struct("start", "n"))).alias("spans"),
             F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "spans", "items")
    )
    joined = sizes.join(found, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    return joined.select(
        "id", "text_hash", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,n:int>>")).alias("spans"))


def remove_contaminated(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        **options) -> DataFrame:
    """The rows of ``docs`` in which no window of any item occurs, unchanged."""
    found = find_contamination(docs, items, id_col=id_col, text_col=text_col, **options)
    hit = found.where("n_hit > 0").select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).distinct()
    same = docs[id_col].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs[text_col]) == hit["hit_hash"])
    return docs.join(hit, same, "left_anti")
