"""Masking of personal data by unsalted SHA-256.

Unsalted hashes of short values (phone numbers, card numbers) can be recovered by
guessing, so this is pseudonymisation for joins and deduplication, not anonymisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(col: Column | str, rounds: int = 1) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text, applied ``rounds`` times; NULL stays NULL.

    The second and later rounds hash the hex text of the previous round.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    out = F.col(col) if isinstance(col, str) else col
    for _ in range(rounds):
        out = F.sha2(out.cast("string"), 256)
    return out
