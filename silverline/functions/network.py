"""IPv4 address arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PART = r"0*(25[0-5]|2[0-4]\d|1\d\d|\d?\d)"
_ADDRESS = rf"^{_PART}(\.{_PART}){{3}}\z"


def ipv4_to_number(col: Column | str) -> Column:
    """Dotted quad ``a.b.c.d`` to ``a*2^24 + b*2^16 + c*2^8 + d`` as BIGINT.

    Exactly four dot-separated decimal parts, each 0 to 255, without spaces;
    anything else (three parts, 256, IPv6, padding, empty) gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    # One pattern and one split: Spark copies this expression into filters and join conditions.
    number = F.aggregate(F.split(c, r"\."), F.lit(0).cast("long"), lambda n, part: n * 256 + part.cast("long"))
    return F.when(c.rlike(_ADDRESS), number)
