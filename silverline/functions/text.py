"""Small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def plain_decimal(col: Column | str) -> Column:
    """Text read as a double when it is a plain decimal number, ignoring surrounding spaces.

    '', 'N/A', '4,5', 'NaN' and exponent forms give NULL.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(_PLAIN_DECIMAL), c.try_cast("double"))


def request_path(col: Column | str) -> Column:
    """The path of an HTTP request line: its second space-separated token, cut before '?'.

    Request lines with fewer than two tokens give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    token = F.get(F.split(c, " "), 1)
    return F.split_part(token, F.lit("?"), F.lit(1))
