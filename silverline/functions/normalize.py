"""Normalisation of emails and country names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country spellings mapped to the curated code, by exact and case-sensitive match.
# Any other value, NULL included, passes through unchanged.
COUNTRY_ALIASES = {
    "United States": "USA",
    "USA": "USA",
    "United Kingdom": "UK",
    "UK": "UK",
    "Canada": "CAN",
    "CAN": "CAN",
    "India": "IND",
    "IND": "IND",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_email(col: Column | str) -> Column:
    """Lower-cases an email; does not trim or validate it. NULL stays NULL."""
    return F.lower(_col(col))


def mailbox(col: Column | str) -> Column:
    """The mailbox an email names: trimmed of spaces and lower-cased."""
    return F.lower(F.trim(_col(col)))


def normalize_country(col: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Maps known country spellings to their code; other values pass through."""
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    c = _col(col)
    expr = None
    for spelling, code in aliases.items():
        cond = c == F.lit(spelling)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(c) if expr is not None else c
