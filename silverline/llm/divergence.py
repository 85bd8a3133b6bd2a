"""How the vocabulary of a corpus's sources differs within each language.

Every source is compared with every other of its language over all common terms, so the
work grows with sources x sources x terms. It is cut into cells along all three axes: a
task gets two blocks of sources and one block of terms, builds the two small tables of
shares, and returns partial divergences, which are summed along the terms. No task holds
a whole source or vocabulary, however large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.config import new_workspace
from silverline.llm.hashing import text_bytes, word_bounds
from silverline.llm.tokens import slices

#: Sources and terms of a cell: two blocks of sources give tables of 2 x 32 x 8,192 shares.
SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 32, 8192
#: Text that is counted at a time; more of it repeats more terms.
COUNTED_BYTES = 8 << 20
#: Letters: A-Z, a-z and all characters beyond ASCII.
LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term per language and source, and the documents that hold it."""
    for part in (p for batch in batches for p in slices(batch, "text", COUNTED_BYTES)):
        data, bounds = text_bytes(part.column("text"))
        first, final = word_bounds(data, bounds, LETTER)
        offsets = np.zeros(len(first) + 1, np.int64)
        np.cumsum(final - first, out=offsets[1:])
        letters = LOWER[data[LETTER[data]]]
        words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
        width = len(words.dictionary)
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        row = np.repeat(np.arange(len(part)), np.diff(np.searchsorted(first, bounds)))
        held, times = np.unique(row * width + words.indices.to_numpy(), return_counts=True)
        key = group[held // max(width, 1)] * width + held % max(width, 1)
        order = np.argsort(key, kind="stable")
        key, times = key[order], times[order]
        at = np.flatnonzero(np.diff(key, prepend=-1))
        n = np.add.reduceat(times, at) if len(at) else times
        group, term = key[at] // max(width, 1), key[at] % max(width, 1)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(group // len(sources.dictionary))),
             sources.dictionary.take(pa.array(group % len(sources.dictionary))),
             words.dictionary.take(pa.array(term)).cast(pa.string()), pa.array(n.astype(np.int64)),
             pa.array(np.diff(at, append=len(key)).astype(np.int64))],
            ["lang", "source", "term", "n", "docs"])


def share(count: Column, total: Column) -> Column:
    """``1 + floor(10**9 * (count + 1) / total)`` in whole numbers, exact up to 2.9e14 words."""
    div = lambda a, b: F.call_function("div", a, b)
    scaled = (count + 1) * 31250
    return 1 + div(scaled, total) * 32000 + div((scaled % total) * 32000, total)


def _gain(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare(block_size: int):
    """Partial divergences between the sources of a cell's two blocks, over its terms."""

    def run(cell: pa.Table) -> pa.Table:
        is_head = cell.column("term").is_null().to_numpy()
        heads, rows = cell.filter(pa.array(is_head)), cell.filter(pa.array(~is_head))
        order = np.argsort(heads.column("number").to_numpy())
        heads = heads.take(pa.array(order)).combine_chunks()
        numbers, base = heads.column("number").to_numpy(), heads.column("p").to_numpy()
        terms = pa.concat_arrays([pa.array([], pa.string()), *rows.column("term").chunks]).dictionary_encode()
        width = len(terms.dictionary)
        shares = np.repeat(base[:, None], width, axis=1)
        places = np.searchsorted(numbers, rows.column("number").to_numpy())
        shares[places, terms.indices.to_numpy()] = rows.column("p").to_numpy()
        block = numbers // block_size
        one, two, value = ([np.zeros(0, np.int64)] for _ in range(3))
        for i in range(len(numbers)):
            # Within one block all pairs meet here, otherwise those across the two.
            others = np.flatnonzero(block != block[i] if block[0] != block[-1] else numbers != numbers[i])
            away = shares[i] - shares[others]
            one.append(np.full(len(others), i))
            two.append(others)
            value.append((away * away // shares[others]).sum(axis=1))
        one, two = np.concatenate(one), np.concatenate(two)
        return pa.table({
            "lang": heads.column("lang").take(pa.array(one)), "source": heads.column("source").take(pa.array(one)),
            "item": heads.column("source").take(pa.array(two)), "value": np.concatenate(value), "p": base[one], "q": base[two],
            "terms": np.full(len(one), width)})

    return run


def audit_sources(docs: DataFrame, *, min_docs: int = 3, top_terms: int = 200, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Divergence of each source from the others of its language, and the terms that mark it.

    Terms are runs of letters (A-Z lower-cased, everything beyond ASCII is a letter) found
    in at least ``min_docs`` documents of the language. A source gives a term the share
    ``1 + floor(10**9 * (count + 1) / (all counts + number of terms))``; a term on which
    shares p and q differ adds ``floor((p - q)**2 / q)``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair``
    lists every other source of the language with the sum over all terms; part ``term``
    the source's own terms that it uses more than the language does, up to rank
    ``top_terms``. Ranks count from 1, the highest value first, equal ones by item. Null
    texts, languages and sources are empty strings; repeated rows are separate documents.
    """
    folder = new_workspace(docs.sparkSession, "divergence")
    read = docs.sparkSession.read.parquet
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = rows.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    counts.select(
        "lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("lang_docs"),
        (F.min("source").over(of_term) == F.col("source")).alias("first"),
    ).where(F.col("lang_docs") >= min_docs).write.parquet(f"{folder}/terms")
    terms = read(f"{folder}/terms")

    # One row per source: its number within the language, its words, and what all sources share.
    langs = terms.groupBy("lang").agg(F.count_if("first").alias("v"), F.sum("n").alias("lang_words"))
    words = terms.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    sources = rows.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(langs, "lang", "left")
    sources.select(
        "lang", "source", zero("words"), zero("v"), zero("lang_words"),
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("bigint").alias("number"),
        F.count("*").over(Window.partitionBy("lang")).alias("sources"),
    ).write.parquet(f"{folder}/sources")
    sources = read(f"{folder}/sources").withColumn("total", F.greatest(F.col("words") + F.col("v"), F.lit(1)))
    known = terms.join(sources, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total")))

    # Each source's slice of a term block goes to the cells of all other source blocks.
    own = F.call_function("div", F.col("number"), F.lit(SOURCES_PER_BLOCK))
    last = lambda n, size: F.call_function("div", F.greatest(F.col(n) - 1, F.lit(0)), F.lit(size))
    cut = F.pmod(F.xxhash64("term"), last("v", TERMS_PER_BLOCK) + 1)
    heads = sources.select("*", F.lit(None).cast("string").alias("term"), share(F.lit(0), F.col("total")).alias("p"),
                           F.explode(F.sequence(F.lit(0), last("v", TERMS_PER_BLOCK))).alias("terms"))
    columns = ("lang", "source", "number", "sources", "term", "p", "terms")
    slices_ = known.withColumn("terms", cut).select(*columns).union(heads.select(*columns))
    cells = slices_.select("*", F.explode(F.sequence(F.lit(0), last("sources", SOURCES_PER_BLOCK))).alias("other")).select(
        "lang", F.least(own, "other").alias("a"), F.greatest(own, "other").alias("b"), "terms", "source", "number", "term", "p")
    partial = cells.groupBy("lang", "a", "b", "terms").applyInArrow(
        _compare(SOURCES_PER_BLOCK), "lang string, source string, item string, value bigint, p bigint, q bigint, terms bigint")
    pairs = partial.groupBy("lang", "source", "item", "p", "q").agg(F.sum("value").alias("value"), F.sum("terms").alias("met"))
    # Terms that neither block has are equal ones: each adds what two absent terms do.
    pairs = pairs.join(langs.select("lang", "v"), "lang", "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        (F.col("value") + (F.coalesce("v", F.lit(0)) - F.col("met")) * _gain(F.col("p"), F.col("q"))).alias("value"))

    q = share(F.col("lang_n"), F.col("lang_words") + F.col("v"))
    marks = known.withColumn("q", q).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gain(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).union(
        marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
