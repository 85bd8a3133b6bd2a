"""Walking through sorted Arrow batches group by group, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], *keys: str, rows: int = 1) -> Iterator[pa.Table]:
    """The rows of each run of equal ``keys`` (integers without nulls), in order.

    The input must be sorted by the keys. With ``rows``, short runs come together in
    tables of about so many rows. Only what is yielded next and one batch are held.
    """
    held: list[pa.RecordBatch] = []
    last, n = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy() for k in keys]
        changed = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            changed |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        if rows > 1:  # cut at the first new run after every so many rows
            at = [0]
            for cut in cuts[1:-1]:
                if cut - at[-1] >= rows:
                    at.append(cut)
            cuts = [*at, batch.num_rows]
        if n >= rows and last != tuple(c[0] for c in columns):
            yield pa.Table.from_batches(held)
            held, n = [], 0
        for a, b in zip(cuts, cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held, n = [], 0
            held.append(batch.slice(a, b - a))
            n += b - a
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)
