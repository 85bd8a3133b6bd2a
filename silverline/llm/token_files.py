"""Tokenised corpora as Parquet files that can be read selectively.

Each row is a document: its id, its token ids as a list and their number. Token ids are
dictionary-encoded (a vocabulary fits one dictionary page), ids and counts are
delta-encoded; small row groups and pages with page indexes let a reader fetch some
documents, or the counts alone, without touching the rest. Files are in id order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverline.llm.tokens import ENCODED_BYTES, encoder, slices

ROW_GROUP_BYTES, PAGE_BYTES = 32 << 20, 256 << 10


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` in id order.

    A null text is empty, so its row holds the end id alone. Rows with equal ids are
    ordered by their texts' hashes; null ids come first. ``tokenizer`` is the path of a
    byte-level BPE tokenizer that every executor can read; ``path`` must not exist yet.
    Columns: ``doc_id``, ``token_ids``, ``n_tokens`` and ``offset`` (tokens before the
    document among those of its task).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, offset = encoder(tokenizer), 0
        for part in (p for batch in batches for p in slices(batch, "text", ENCODED_BYTES)):
            ids, ends = encode_texts(part.column("text"))
            ids = np.insert(ids, ends, end_id)
            ends = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                pa.array(np.diff(ends), pa.int64()), pa.array(ends[:-1] + offset, pa.int64())],
                ["doc_id", "token_ids", "n_tokens", "offset"])
            offset += int(ends[-1])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    order = ("doc_id", F.xxhash64("text"))
    (
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(encode, f"doc_id {kind}, token_ids array<int>, n_tokens bigint, offset bigint")
        .write.option("parquet.writer.version", "v2")
        .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#token_ids.list.element", "true")
        .option("compression", "zstd").parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files with ``start``, the number of ids in all before them."""
    # The tasks that wrote the files are numbered in id order; one may have written several.
    task = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    rows = spark.read.parquet(path).withColumn("task", task)
    tasks = rows.groupBy("task").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # a row per task
    starts = tasks.select("task", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("task_start"))
    return rows.join(F.broadcast(starts), "task").select(
        "doc_id", (F.col("task_start") + F.col("offset")).alias("start"), "n_tokens", "token_ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` in place of ``token_ids``: over the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("token_ids"))
            data = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            ends = ids.offsets.to_numpy()
            crcs = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            names = [n for n in batch.schema.names if n != "token_ids"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(crcs, pa.int64())], [*names, "ids_crc32"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "token_ids")
    return tokens.mapInArrow(digest, f"{kept}, ids_crc32 bigint")
