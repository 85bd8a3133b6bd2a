"""Near-duplicate documents by word shingles, with HyperMinHash signatures.

1. Each document becomes the set of its distinct 5-word shingles. Equal sets are one
   node from here on, however many copies there are.
2. A node's signature has a register per hash bucket: the leading zeros and the next
   bits of the least shingle hash in the bucket. Nodes that agree in a whole band of
   registers are candidates.
3. Among the nodes that share a band, similarity is estimated from all registers,
   corrected for chance collisions. Pairs that may reach the threshold join nodes to
   clusters; only a spanning forest of each group leaves its task, never all pairs.
4. In each cluster links are confirmed on the full sets. Large clusters are cut into
   blocks, and every pair of blocks is compared in a task of its own.
5. The confirmed links' connected components are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.config import scratch_root
from silverline.llm.batches import groups
from silverline.llm.hashing import mix, shingles, word_hashes
from silverline.llm.tokens import slices
from silverline.operators.graph import connected_components

BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: Buckets and clusters above this many nodes are not compared in one task.
BLOCK_NODES, BLOCK_SHINGLES = 1000, 2_000_000

#: The order in which an empty register looks for a full one to copy.
_PROBES = np.argsort(mix(np.arange(REGISTERS**2, dtype=np.uint64), 3).reshape(REGISTERS, REGISTERS), axis=1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The registers of a non-empty sorted set of 64-bit shingle hashes.

    The top 7 bits choose the bucket, so its least hash is the first at or after the
    bucket's bound. Registers hold 6 bits of leading zeros and ``MANTISSA`` bits.
    """
    shift = np.uint64(57)
    at = np.searchsorted(hashes, np.arange(REGISTERS, dtype=np.uint64) << shift)
    least = hashes[np.minimum(at, len(hashes) - 1)]
    full = (least >> shift) == np.arange(REGISTERS, dtype=np.uint64)
    rest = (least << np.uint64(7)) | np.uint64(1)
    zeros = np.uint64(63) - np.log2(rest.astype(np.longdouble)).astype(np.uint64)
    tail = (rest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA)
    registers = (np.minimum(zeros, np.uint64(63)) << np.uint64(MANTISSA) | tail).astype(np.uint16)
    if not full.all():
        source = _PROBES[np.arange(REGISTERS), np.argmax(full[_PROBES], axis=1)]
        registers = np.where(full, registers, registers[source])
    return registers


def chance_collision() -> float:
    """Probability that two different least hashes give the same register."""
    return sum(0.25 ** (z + 1) for z in range(54)) / (1 << MANTISSA)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges of a spanning forest of a graph given by a boolean matrix."""
    edges, left = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            node = queue.pop()
            found = np.flatnonzero(linked[node] & left)
            left[found] = False
            queue.extend(found.tolist())
            edges.extend((node, other) for other in found.tolist())
    return edges


def _edges(nodes: np.ndarray, edges: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = nodes[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])


def _fixed(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            nodes, counts, registers = [], [], []
            for hashes in shingles(*word_hashes(part.column("text")), size):
                hashes = np.unique(hashes)
                counts.append(len(hashes))
                registers.append(signature(hashes).tobytes() if len(hashes) else None)
                # Sum and count of well-mixed hashes identify the set.
                nodes.append(int(mix(mix(hashes, 1).sum(dtype=np.uint64)[None], len(hashes)).view(np.int64)[0])
                             if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text_hash"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(registers, pa.binary())], ["id", "text_hash", "n_shingles", "node", "registers"])

    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            bands = _fixed(batch.column("registers"), np.uint64)  # four 16-bit registers each
            keys = mix(bands + np.arange(BANDS, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), batch.column("node").take(
                    pa.array(np.repeat(np.arange(len(bands)), BANDS)))], ["bucket", "node"])


def _estimate(threshold: float):
    """Keep pairs whose estimate is within five standard deviations of the threshold."""
    chance = chance_collision()
    least = threshold - 5 * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    agree = (least * (1 - chance) + chance) * REGISTERS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bucket"):
            registers = _fixed(group.column("registers"), np.uint16)
            close = np.stack([(registers == row).sum(axis=1) >= agree for row in registers])
            if edges := _forest(close):
                yield _edges(group.column("node").to_numpy(), edges)

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            found = [np.unique(s).tobytes() for s in shingles(*word_hashes(part.column("text")), size)]
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), part.column("cluster"), part.column("blocks"), pa.array(found, pa.large_binary())
                 .cast(pa.binary())], ["node", "cluster", "blocks", "hashes"])

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "cluster", "a", "b"):
            if group.num_rows < 2:
                continue
            sets = [np.frombuffer(x, np.uint64) for x in group.column("hashes").to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            _, column, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            row = np.repeat(np.arange(len(sets)), sizes)
            shared = df[column] > 1
            number = np.cumsum(df > 1) - 1
            row, column, width = row[shared], number[column[shared]], int((df > 1).sum())
            both = np.zeros((len(sets), len(sets)), np.float32)
            step = max(1, 4_000_000 // len(sets))
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            for low in range(0, width, step):  # a dense slice of the incidence matrix at a time
                a, b = np.searchsorted(column, (low, low + step))
                part = np.zeros((len(sets), min(step, width - low)), np.float32)
                part[row[a:b], column[a:b] - low] = 1
                both += part @ part.T
            common = both.astype(np.int64)
            linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
            if edges := _forest(linked):
                yield _edges(group.column("node").to_numpy(), edges)

    return run


def find_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                         percent: int = 75) -> DataFrame:
    """Groups of documents whose shingle sets overlap by ``percent`` of their union.

    Words are separated by ASCII white space, A-Z lower-cased; a document's set holds
    its distinct runs of ``size`` words, or all its words as one run if it has fewer.
    Documents without words are linked with nothing.

    Returns one row per row of ``docs``: ``id``, ``text_hash``, ``n_shingles``,
    ``group`` (a number shared by linked documents; null without words) and
    ``component_id``, the least id in the group. Banding finds a pair at exactly 75 %
    with probability 0.999995, and more similar ones more surely; each link is then
    confirmed exactly. A pair need not be found itself if others connect it.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    described = rows.mapInArrow(
        _describe(size), f"id {kind}, text_hash bigint, n_shingles bigint, node bigint, registers binary").checkpoint()
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min(F.struct("id", "text_hash")).alias("copy"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers"))

    bands = nodes.select("node", "registers").mapInArrow(_bands, "bucket bigint, node bigint")
    buckets = bands.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("node").alias("hub"), F.bit_xor(F.xxhash64("node")).alias("members"))
    # Close pairs share many buckets with the same members; one of them is enough.
    buckets = buckets.where("n > 1").groupBy("n", "hub", "members").agg(F.min("bucket").alias("bucket"))
    members = bands.join(buckets.select("bucket", "n", "hub"), "bucket").checkpoint()
    certain = members.where(F.col("n") > BLOCK_NODES).select(F.col("hub").alias("u"), F.col("node").alias("v"))
    likely = (
        members.where(F.col("n") <= BLOCK_NODES).select("bucket", "node")
        .join(nodes.select("node", "registers"), "node")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_estimate(percent / 100), "u bigint, v bigint")
    )
    near = certain.unionByName(likely).where("u != v").distinct().checkpoint()
    touched = near.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    clusters = connected_components(touched, near).withColumnRenamed("component", "cluster").join(
        nodes.select("node", "copy", "n_shingles"), "node").checkpoint()
    blocks = clusters.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    chosen = clusters.join(blocks, "cluster").select(
        "node", "cluster", "blocks", F.col("copy.id").alias("id"), F.col("copy.text_hash").alias("text_hash"))
    texts = rows.withColumnRenamed("id", "row_id").withColumnRenamed("text_hash", "row_hash")
    texts = texts.join(chosen, F.col("id").eqNullSafe(F.col("row_id")) & (F.col("row_hash") == F.col("text_hash")))
    sets = texts.select("node", "cluster", "blocks", "text").mapInArrow(
        _sets(size), "node bigint, cluster bigint, blocks int, hashes binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    links = (
        sets.withColumn("own", own).withColumn("other", other)
        .select("node", "cluster", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "hashes")
        .repartition("cluster", "a", "b").sortWithinPartitions("cluster", "a", "b", "node")
        .mapInArrow(_confirm(percent), "u bigint, v bigint").where("u != v").distinct().checkpoint()
    )
    linked = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    found = connected_components(linked, links)
    grouped = described.drop("registers").join(found, "node", "left").withColumn(
        "group", F.coalesce("component", "node"))
    least = grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "id", "text_hash", "n_shingles", "group", F.coalesce("least", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group, the one with the least id; all without words stay."""
    found = find_near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    # The document that stands for a group: of repeated ids the one with the least text hash.
    first = found.where("group is not null").groupBy("group").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    kept = first.select(F.col("first.id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    empty = found.where("group is null").select(F.col("id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    kept = kept.unionByName(empty.distinct())
    same = docs[id_col].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs[text_col]) == kept["kept_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates([id_col, text_col])
