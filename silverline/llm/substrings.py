"""Removing long byte strings that occur more than once in a corpus.

Two suffixes share ``length`` bytes exactly if their prefixes of that length are equal,
and prefix polynomial hashes compare these in constant time. To compare few of them,
each window of ``length`` bytes is represented by its anchor, the substring of 5/8 that
length with the least hash: equal windows have equal anchors at equal places.

1. Neighbouring windows with one anchor form a cell. Anchors that occur once end here.
2. If all cells of an anchor hold the same bytes, all their windows are repeated.
3. Otherwise the common extension differs from cell to cell: the windows of those cells
   are compared one by one, by a second, independent hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.batches import groups
from silverline.llm.hashing import BYTE_VALUES, mix, powers, text_bytes
from silverline.llm.tokens import slices

#: Cells of one anchor that are compared in one task; more are dealt out by hash.
CELLS_PER_TASK = 20_000
_LOW = np.uint64(0xFFFFFFFF)


class Hasher:
    """Hashes of substrings by differences of prefix sums, modulo 2**64."""

    def __init__(self, data: np.ndarray, base: int, table: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * powers(base, len(data)), out=self.sums[1:])
        self.back = powers(pow(base, -1, 2**64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def hashers(data: np.ndarray) -> tuple[Hasher, Hasher]:
    return (Hasher(data, 0x9E3779B97F4A7C15, BYTE_VALUES),
            Hasher(data, 0xD1342543DE82EF95, mix(BYTE_VALUES, 5)))


def cells(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, anchor hash, content hash, first start and number of starts of all cells."""
    size = 5 * length // 8
    width = length - size + 1
    texts = np.flatnonzero(np.diff(bounds) >= length)
    none = np.zeros(0, np.int64)
    if not len(texts):
        return none, none.view(np.uint64), none.view(np.uint64), none, none
    one, two = hashers(data)
    at = np.arange(len(data) - size + 1)
    grams = one(at, at + size)
    # Least hash first, then the leftmost place.
    least, span = (grams & ~_LOW) | at.astype(np.uint64), 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    anchor = (least & _LOW).astype(np.int64)
    usable = np.zeros(len(anchor) + 1, np.int64)
    np.add.at(usable, bounds[texts], 1)
    np.add.at(usable, bounds[texts + 1] - length + 1, -1)
    usable = np.cumsum(usable)[:-1] > 0
    new = np.ones(len(anchor), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    new[bounds[texts]] = True
    starts = np.flatnonzero(usable & (new | ~np.concatenate([[False], usable[:-1]])))
    last = np.concatenate([new[1:], [True]]) | ~np.concatenate([usable[1:], [False]])
    ends = np.flatnonzero(usable & last)
    content = two(starts, ends + length) ^ mix((anchor[starts] - starts).astype(np.uint64), 9)
    text = np.searchsorted(bounds, starts, side="right") - 1
    return text, grams[anchor[starts]], content, starts, ends - starts + 1


def _summaries(length: int):
    """A row per text and anchor: how many cells, and whether their contents differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            text, anchor, content, _, _ = cells(*text_bytes(part.column("text")), length)
            anchor, content = anchor.view(np.int64), content.view(np.int64)  # signed, as Spark compares them
            order = np.lexsort((content, anchor, text))
            text, anchor, content = text[order], anchor[order], content[order]
            first = np.ones(len(text), bool)
            first[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
            at = np.flatnonzero(first)
            ends = np.concatenate([at[1:], [len(text)]])[:len(at)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc").take(pa.array(text[at])), pa.array(anchor[at]), pa.array(content[at]),
                 pa.array(content[ends - 1]), pa.array(ends - at)], ["doc", "anchor", "content", "other", "n"])

    return run


def _candidates(length: int):
    """Runs of windows that are surely repeated, and hashes of those still to compare.

    Windows that a task meets twice are repeated as well. One of them stays as a witness for
    other tasks, so a common passage costs a row per task and not one per document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            data, bounds = text_bytes(part.column("text"))
            text, anchor, _, starts, counts = cells(data, bounds, length)
            listed = part.column("anchors")
            owner = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
            fields = listed.flatten()
            known, parts = (fields.field(i).to_numpy() for i in (0, 1))
            key = mix(anchor, 1) + mix(text.astype(np.uint64), 2)
            wanted = mix(known.view(np.uint64), 1) + mix(owner.astype(np.uint64), 2)
            order = np.argsort(wanted)
            place = np.minimum(np.searchsorted(wanted, key, sorter=order), max(len(wanted) - 1, 0))
            found = np.flatnonzero(wanted[order[place]] == key)
            split, starts, counts = parts[order[place[found]]].astype(np.int64), starts[found], counts[found]
            text, anchor = text[found], anchor[found].view(np.int64)

            repeated = np.zeros(len(data) + 1, np.int64)
            np.add.at(repeated, starts[split == 0], 1)
            np.add.at(repeated, (starts + counts)[split == 0], -1)
            repeated = np.cumsum(repeated) > 0
            open_ = np.flatnonzero(split)
            cell = np.repeat(open_, counts[open_])
            offset = np.arange(len(cell)) - np.repeat(np.cumsum(counts[open_]) - counts[open_], counts[open_])
            window = starts[cell] + offset
            hashes = hashers(data)[1](window, window + length) if len(cell) else np.zeros(0, np.uint64)
            _, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            repeated[window[times[which] > 1]] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
            at, n = edges[::2], edges[1::2] - edges[::2]
            row = np.searchsorted(bounds, at, side="right") - 1
            docs = part.column("doc").to_numpy()

            # The witnesses, a row for each cell and task that compares them.
            first = np.sort(first)
            cell, offset, hashes = cell[first], offset[first], hashes[first]
            share = (hashes % split[cell].astype(np.uint64)).astype(np.int64)
            order = np.lexsort((offset, share, cell))
            cell, offset, hashes, share = cell[order], offset[order], hashes[order], share[order]
            new = np.flatnonzero((np.diff(cell, prepend=-1) != 0) | (np.diff(share, prepend=-1) != 0))
            cuts, which = np.append(new, len(cell)), cell[new]
            packed = [pa.Array.from_buffers(pa.large_binary(), len(new), [
                None, pa.py_buffer(cuts * x.itemsize), pa.py_buffer(x)]).cast(pa.binary())
                for x in (hashes, offset.astype(np.uint16))]
            none = pa.nulls(len(at), pa.binary())
            join = lambda one, two: pa.array(np.concatenate([one, two]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [join(docs[row], docs[text[which]]), join(docs[row], anchor[which]), join(np.zeros(len(at)), share[new]),
                 join(at - bounds[row], (starts - bounds[text])[which]), join(n, np.zeros(len(new))),
                 *(pa.concat_arrays([none, x]) for x in packed)],
                ["doc", "anchor", "part", "start", "n", "hashes", "offsets"])

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of window starts whose hash occurs twice or more under the same anchor."""
    for table in groups(batches, "anchor", "part", rows=2000):
        docs, starts, counts = (table.column(c).to_numpy() for c in ("doc", "start", "n"))
        sure = table.column("hashes").is_null().to_numpy()
        hashes = np.frombuffer(b"".join(table.column("hashes").drop_null().to_pylist()), np.uint64)
        offsets = np.frombuffer(b"".join(table.column("offsets").drop_null().to_pylist()), np.uint16)
        sizes = pc.fill_null(pc.binary_length(table.column("hashes")), 0).to_numpy() // 8
        row = np.repeat(np.arange(len(sizes)), sizes)
        keyed = hashes + mix(table.column("anchor").to_numpy().view(np.uint64), 4)[row]
        _, which, times = np.unique(keyed, return_inverse=True, return_counts=True)
        again = times[which] > 1
        row, at = row[again], offsets[again].astype(np.int64)
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(new)
        size = np.diff(np.concatenate([first, [len(row)]]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([docs[sure], docs[row[first]]])),
             pa.array(np.concatenate([starts[sure], starts[row[first]] + at[first]])),
             pa.array(np.concatenate([counts[sure], size]))], ["doc", "start", "n"])


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of starts of repeated windows: ``(doc, start, n)``, for ``docs`` of ``(id, text, doc)``.

    All columns of ``docs`` go through the join here, so that a later join of the same
    table on ``doc`` reuses its shuffle.
    """
    found = docs.select("doc", "text").mapInArrow(_summaries(length), "doc bigint, anchor bigint, content bigint, other bigint, n bigint")
    repeated = found.groupBy("anchor").agg(
        F.sum("n").alias("cells"), F.min("content").alias("least"), F.max("other").alias("most")).where("cells > 1")
    same = F.col("least") == F.col("most")
    repeated = repeated.select("anchor", F.when(same, 0).otherwise(
        F.ceil(F.col("cells") / CELLS_PER_TASK)).cast("int").alias("parts"))
    wanted = found.select("anchor", "doc").join(repeated, "anchor").groupBy("doc").agg(
        F.collect_set(F.struct("anchor", "parts")).alias("anchors"))
    return (
        docs.join(wanted, "doc").select("id", "doc", "text", "anchors")
        .mapInArrow(_candidates(length), "doc bigint, anchor bigint, part bigint, start bigint, n bigint, "
                                         "hashes binary, offsets binary")
        .repartition("anchor", "part").sortWithinPartitions("anchor", "part")
        .mapInArrow(_repeated, "doc bigint, start bigint, n bigint")
    )


def _cut(length: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            rows = []
            for text, runs in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("runs").to_pylist()):
                spans: list[list[int]] = []
                for r in sorted(runs or (), key=lambda r: r["start"]):
                    end = r["start"] + r["n"] - 1 + length
                    if spans and r["start"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([r["start"], end])
                edges = [0, *(e for span in spans for e in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(),
                             kept if with_text else None))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3]),
                 pa.array(columns[4], pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def remove_repeated(docs: DataFrame, *, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                    with_text: bool = False) -> DataFrame:
    """Every document without the bytes of strings that also start elsewhere.

    A byte goes if any ``length``-byte string that covers it starts at another place as
    well, in the same or another document; all places lose it, the first included.
    Matches never cross documents and are judged on the input. Null texts are empty;
    repeated rows count as separate documents.

    Returns one row per row of ``docs``: ``id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept_sha256`` and, on request, the ``kept`` bytes (cuts may fall
    inside a character).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("id", "text"))
    runs = repeated_runs(rows, length).groupBy("doc").agg(
        F.collect_set(F.struct("start", "n")).alias("runs"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(runs, "doc", "left").select("id", "text", "runs").mapInArrow(
        _cut(length, with_text), f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                 "kept_sha256 string, kept binary")
