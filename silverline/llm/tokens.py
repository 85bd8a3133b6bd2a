"""Encoding columns of texts with a byte-level BPE tokenizer, an Arrow batch at a time.

Such tokenizers never join characters across certain places: a word's end, the last white
space before a word, a full stop or comma after a letter. The ids of a text are those of
the pieces between these places in a row. Pieces are found and compared by array
operations on bytes, so that only pieces a worker has not met lately become strings and
are encoded, several times faster than encoding whole texts.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from silverline.llm.hashing import NOT_BLANK, span_hashes, text_bytes

#: Bytes of remembered pieces and ids; beyond it a worker forgets all but the latest.
MEMORY_BYTES = 32 << 20
#: Text that is encoded at a time; a smaller part than elsewhere, as its pieces take memory too.
ENCODED_BYTES = 1 << 20
#: The tokenizer's results take far more memory than the ids they hold.
ENCODED_AT_ONCE = 4096
#: Longer pieces are seldom met twice and are not remembered.
LONGEST_REMEMBERED = 64
#: Text bytes handled at a time, which bounds a task's memory whatever the batch size.
SLICE_BYTES = 2 << 20
_BYTES = np.arange(256)
BLANK = ~NOT_BLANK
#: First bytes of characters that may be white space beyond ASCII, and control characters.
UNSURE = np.isin(_BYTES, [0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3])
_PLAIN = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_STOPS = np.isin(_BYTES, [44, 46])


@functools.lru_cache(maxsize=2)
def load(path: str):
    """The tokenizer in a JSON file; strings of special tokens count as ordinary text.

    It runs in the task's own thread: every core has a task already.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces start, and which of them follow a word directly.

    Whatever comes before or after one of the latter, the ids on its other side stay.
    """
    n = len(data)
    blank = BLANK[data]
    unsure = UNSURE[data]
    wide = np.flatnonzero(unsure)
    for k in (1, 2):  # the rest of such a character
        unsure[np.minimum(wide + k, n - 1)] = True
    solid = ~blank & ~unsure
    cut, after_word = np.zeros(n, bool), np.zeros(n, bool)
    after_word[1:] = solid[:-1] & blank[1:] | _PLAIN[data[:-1]] & _STOPS[data[1:]]
    # The last white space of several belongs to the word after it if it is a space.
    last = blank[:-1] & solid[1:]
    last[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < n)] - 1] = False
    cut[:-1] = last
    cut[1:] |= last & (data[:-1] != 32)
    cut |= after_word
    first = bounds[:-1][np.diff(bounds) > 0]
    cut[first] = after_word[first] = True
    starts = np.flatnonzero(cut)
    return starts, after_word[starts]


class Encoder:
    """Encodes arrays of texts and remembers the short pieces it has met lately.

    Pieces are known by 64-bit hashes: sorted ``keys``, and for each where its ids begin
    in ``ids`` and how many there are.
    """

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.keys, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A table of ids, and for every piece where its ids begin there and how many there are."""
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[place] == keys if len(self.keys) else np.zeros(len(keys), bool)
        begin, size = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        begin[known], size[known] = self.begin[place[known]], self.size[place[known]]
        new, table = np.flatnonzero(~known), self.ids
        if len(new):
            raw = data.tobytes()
            pieces = [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            found = [x.ids for i in range(0, len(pieces), ENCODED_AT_ONCE) for x in self.tokenizer.encode_batch_fast(
                pieces[i:i + ENCODED_AT_ONCE], add_special_tokens=False)]
            size[new] = np.fromiter(map(len, found), np.int64, len(found))
            begin[new] = len(table) + np.cumsum(size[new]) - size[new]
            table = np.concatenate([table, np.fromiter(itertools.chain.from_iterable(found), np.int32, int(size[new].sum()))])
            self._remember(keys, begin, size, table, new, (ends - starts)[first] <= LONGEST_REMEMBERED)
        return table, begin[which], size[which]

    def _remember(self, keys, begin, size, table, new, short) -> None:
        added = new[short[new]]
        if table.nbytes + 24 * (len(self.keys) + len(added)) <= MEMORY_BYTES:
            every = [np.concatenate(x) for x in ((self.keys, keys[added]), (self.begin, begin[added]), (self.size, size[added]))]
            order = np.argsort(every[0], kind="stable")
            self.keys, self.begin, self.size = (x[order] for x in every)
            self.ids = table
        else:  # only the pieces of this slice
            kept = np.flatnonzero(short)
            self.keys, self.size = keys[kept], size[kept]
            self.ids = gather(table, begin[kept], size[kept])
            self.begin = np.cumsum(self.size) - self.size

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters and ids of all stretches in a row, and how many each text has.

        A stretch is one piece or several. Text on one side of its end never changes the
        ids on the other side.
        """
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        starts, free = piece_starts(data, bounds)
        _, _, size = self._encode(data, starts)
        first = np.flatnonzero(free)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[np.append(starts[first], len(data))]
        return np.diff(chars), np.add.reduceat(size, first), np.diff(np.searchsorted(starts[first], bounds))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        starts, _ = piece_starts(data, bounds)
        table, begin, size = self._encode(data, starts)
        ends = np.concatenate([[0], np.cumsum(size)])
        return gather(table, begin, size), ends[np.searchsorted(starts, bounds[1:])]


def gather(table: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``table`` that start at ``begin``, in a row."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return table[np.arange(total) + np.repeat(begin - ends + size, size)]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, with the pieces of earlier tasks."""
    return Encoder(path)
