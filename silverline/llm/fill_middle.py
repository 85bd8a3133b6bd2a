"""Rearranging documents so that a model learns to fill in a missing middle.

A text is cut at two places between words (or characters) into prefix, middle and
suffix, and the middle moves to the end, behind markers. Cuts are needed in bytes to
slice the text and in characters to describe it. ``CharIndex`` converts between them
from the few characters that take more than one byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverline.llm.hashing import NOT_BLANK, text_bytes
from silverline.llm.tokens import slices

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


class CharIndex:
    """Converts cuts of a UTF-8 text between bytes and characters.

    Only characters of several bytes are recorded, each with the excess bytes up to and
    including it. Between two of them a cut is one number minus a constant.
    """

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.zeros(len(self.at) + 1, np.int64)
        np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), out=self.excess[1:])
        self.char_at = self.at - self.excess[:-1]

    def to_chars(self, cuts: np.ndarray) -> np.ndarray:
        """Characters before each byte cut."""
        return cuts - self.excess[np.searchsorted(self.at, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each character cut."""
        return cuts + self.excess[np.searchsorted(self.char_at, cuts)]


def word_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Ends of all words, and of texts that end with white space."""
    inside = NOT_BLANK[data]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def _rearrange(markers: Sequence[str], by_word: bool, rate: int, suffix_first: int):
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in markers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            texts = part.column("text")
            data, bounds = text_bytes(texts)
            starts, stops = bounds[:-1], bounds[1:]
            index = CharIndex(data)
            if by_word:
                ends = word_ends(data, bounds)
                first = np.searchsorted(ends, starts, side="right")
                n = np.searchsorted(ends, stops, side="right") - first
            else:
                first = index.to_chars(starts)
                n = index.to_chars(stops) - first
            draws = [part.column(f"draw{i}").to_numpy() for i in range(4)]
            low, high = np.sort(np.stack([draws[0] % (n + 1), draws[1] % (n + 1)]), axis=0)
            if by_word:
                one, two = (np.where(k > 0, np.append(ends, 0)[first + k - 1], starts) for k in (low, high))
            else:
                one, two = (index.to_bytes(first + k) for k in (low, high))
            marked = np.zeros(len(n), bool)
            for m in markers:
                marked |= pc.match_substring(texts, m).to_numpy(zero_copy_only=False)
            plain = marked | (stops == starts) | (draws[2] % 100 >= rate)
            form = np.where(plain, "plain", np.where(draws[3] % 100 < suffix_first, "spm", "psm"))
            raw, output = data.tobytes(), []
            for kind, a, b, c, d in zip(form.tolist(), starts.tolist(), one.tolist(), two.tolist(), stops.tolist()):
                if kind == "plain":
                    output.append(raw[a:d])
                    continue
                prefix, suffix = prefix_mark + raw[a:b], suffix_mark + raw[c:d]
                both = prefix + suffix if kind == "psm" else suffix + prefix
                output.append(both + middle_mark + raw[b:c])
            chars = [index.to_chars(x) for x in (starts, one, two)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n, pa.int64()), pa.array(form.tolist(), pa.string()),
                 pa.array(chars[1] - chars[0], pa.int64(), mask=plain), pa.array(chars[2] - chars[1], pa.int64(), mask=plain),
                 pa.array(output, pa.binary()).cast(pa.string())],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(docs: DataFrame, *, seed: int = 42, rate: int = 50, suffix_first: int = 80, unit: str = "word",
                   markers: Sequence[str] = MARKERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its middle moved to the end, or as it is.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of these as
    suffix, prefix, middle (``spm``), the others as prefix, suffix, middle (``psm``). The
    two cuts fall after words with the white space before them (``unit="word"``) or
    anywhere between characters (``"character"``). All choices follow from ``seed`` and
    the document's id, so reruns agree, and repeated rows are treated alike.

    Returns ``id``, ``n`` (units of the text), ``form`` (``plain``, ``spm`` or ``psm``),
    ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``. Null texts are
    empty; empty texts and those that hold a marker stay plain. A null id draws as an
    empty one.
    """
    if {m[0] for m in markers} & {c for m in markers for c in m[1:]}:  # a text's end could complete a marker
        raise ValueError("a marker's first character must not occur again in a marker")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *draws)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _rearrange(markers, unit == "word", rate, suffix_first),
        f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restore(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(order)
