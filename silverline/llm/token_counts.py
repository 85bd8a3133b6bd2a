"""Token counts that follow edits without encoding whole documents again.

A document is cut at places that no pre-token crosses. Each leaf of its segment tree
holds the tokens between two such places, each node the sum of its two children. An
edit encodes the leaves it touches and one more on either side, whose text decides
whether the cuts there still hold, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.tokens import ENCODED_BYTES, encoder, slices

#: Stretches of text per leaf.
LEAF = 16
EDITS = "array<struct<start:int,end:int,text:string>>"
#: Personal data that is masked before training, and what replaces it.
MASKS = {
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+": "<email>",
    r"\b\d{1,3}(?:\.\d{1,3}){3}\b": "<address>",
    r"\+?\d[\d -]{7,}\d": "<number>",
}


def build(leaves: np.ndarray) -> np.ndarray:
    """The tree over leaf counts as an array: the root at 1, children of ``i`` at ``2i`` and ``2i + 1``."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros(2 * width, np.int64)
    tree[width:width + len(leaves)] = leaves
    while width > 1:
        half = width // 2
        tree[half:width] = tree[width:2 * width:2] + tree[width + 1:2 * width:2]
        width = half
    return tree


def update(tree: np.ndarray, leaf: int, count: int) -> None:
    at = len(tree) // 2 + leaf
    change = count - tree[at]
    while at:
        tree[at] += change
        at //= 2


def touched(bounds: np.ndarray, edits: list[dict]) -> list[tuple[int, int, list[dict]]]:
    """Runs of leaves to encode again (with a neighbour on each side) and their edits."""
    runs: list[tuple[int, int, list[dict]]] = []
    last = len(bounds) - 2
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"])):
        a = max(0, int(np.searchsorted(bounds, edit["start"], side="right")) - 2)
        b = min(last, int(np.searchsorted(bounds, edit["end"], side="left")))
        if runs and a <= runs[-1][1] + 1:
            runs[-1] = (runs[-1][0], max(b, runs[-1][1]), [*runs[-1][2], edit])
        else:
            runs.append((a, b, [edit]))
    return runs


def edited(text: str, start: int, end: int, edits: list[dict]) -> str:
    """``text[start:end]`` after the edits; one that begins inside its predecessor is left out."""
    out, at = [], start
    for edit in edits:
        if edit["start"] >= at:
            out += [text[at:edit["start"]], edit["text"] or ""]
            at = max(edit["end"], edit["start"])
    return "".join(out) + text[at:end]


def propose_masks(docs: DataFrame, masks: Mapping[str, str] = MASKS, *, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``edits`` that replaces what the patterns find."""
    patterns = [(re.compile(p), new) for p, new in masks.items()]

    @F.pandas_udf(EDITS)
    def find(texts):
        return texts.map(lambda text: [
            {"start": m.start(), "end": m.end(), "text": new}
            for pattern, new in patterns for m in pattern.finditer(text or "")])

    return docs.withColumn("edits", find(F.col(text_col)))


def count_trees(docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
                edits_col: str = "edits") -> DataFrame:
    """Documents with their segment trees: ``id``, ``text``, ``edits``, ``bounds`` and ``tree``.

    ``bounds`` are the characters where leaves start, and the length. The table can be
    stored, and edits joined to it later.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for part in (p for batch in batches for p in slices(batch, "text", ENCODED_BYTES)):
            chars, ids, counts = encode.measure(part.column("text"))
            bounds, trees, at = [], [], 0
            for n in counts.tolist():
                leaves, sizes = np.zeros(1, np.int64), np.zeros(1, np.int64)  # an empty text has one empty leaf
                if n:
                    cuts = np.arange(0, n, LEAF)
                    leaves, sizes = (np.add.reduceat(x[at:at + n], cuts) for x in (ids, chars))
                bounds.append(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                trees.append(build(leaves).astype(np.int32))
                at += n
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text"), part.column("edits"), pa.array(bounds, pa.list_(pa.int32())),
                 pa.array(trees, pa.list_(pa.int32()))], ["id", "text", "edits", "bounds", "tree"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.col(edits_col).cast(EDITS).alias("edits"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text string, edits {EDITS}, bounds array<int>, tree array<int>")


def count_after_edits(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of documents before and after their edits.

    ``trees`` comes from ``count_trees``. Edits replace characters ``start`` to ``end``
    by ``text``, all in terms of the text before; of overlapping edits the first holds.
    Returns ``id``, ``n_edits``, ``n_before``, ``n_after`` and ``n_encoded``, the
    characters that were encoded again. Null texts and edits count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for part in (p for batch in batches for p in slices(batch, "text", ENCODED_BYTES)):
            trees, regions, places = [], [], []
            edits = part.column("edits").to_pylist()
            before, encoded = [], [0] * len(edits)
            for row, changes in enumerate(edits):
                trees.append(part.column("tree")[row].values.to_numpy().copy())
                before.append(int(trees[row][1]))
                if changes:
                    bounds = part.column("bounds")[row].values.to_numpy()
                    text = part.column("text")[row].as_py()
                    for a, b, own in touched(bounds, changes):
                        regions.append(edited(text, int(bounds[a]), int(bounds[b + 1]), own))
                        places.append((row, a, b))
                        encoded[row] += len(regions[-1])
            _, ends = encode(pa.array(regions, pa.string()))
            for (row, a, b), n in zip(places, np.diff(ends, prepend=0).tolist()):
                for leaf in range(a, b + 1):
                    update(trees[row], leaf, n if leaf == a else 0)
            columns = ([len(e or ()) for e in edits], before, [int(t[1]) for t in trees], encoded)
            yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["id", "n_edits", "n_before", "n_after", "n_encoded"])

    kind = trees.schema["id"].dataType.simpleString()
    return trees.mapInArrow(run, f"id {kind}, n_edits bigint, n_before bigint, n_after bigint, n_encoded bigint")
