"""Currency conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_as_double(col: Column | str) -> Column:
    """A FLOAT rate as the double of its shortest decimal text (0.85, not 0.8500000238)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string").try_cast("double")


def price_to_usd(currency: Column | str, rate: Column | str, price: Column | str,
                 base: str = "USD") -> Column:
    """The price itself for the base currency, else price divided by the rate, as FLOAT.

    Division is in double precision; a NULL price, or a NULL or zero rate, gives NULL.
    """
    cur = F.col(currency) if isinstance(currency, str) else currency
    r = F.col(rate) if isinstance(rate, str) else rate
    p = F.col(price) if isinstance(price, str) else price
    converted = F.try_divide(p.cast("double"), F.when(r != 0, r.cast("double")))
    return F.when(cur == F.lit(base), p.cast("double")).otherwise(converted).cast("float")
