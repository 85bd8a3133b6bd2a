"""Column expressions for words and stable row keys, all evaluated in the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of ASCII white space; what lies between them is a word.
SPACES = r"[\x20\x09-\x0D]+"
#: Runs of ASCII characters other than letters and digits.
NON_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay (``lower`` alone would change them)."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column, separator: str = SPACES) -> Column:
    """The non-empty parts between separators, in order; an empty array for null."""
    parts = F.split(F.coalesce(text, F.lit("")), separator)
    return F.array_remove(parts, "")


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def run_hashes(hashes: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` consecutive words, from the words' hashes.

    Empty if there are fewer words. ``hashes`` should be a stored column: it is read
    once per word.
    """
    runs = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, n))))
    return F.slice(runs, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0)))


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names for intermediate results that clash with none of the table's."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out
