"""Scalar column functions: masking, normalisation, parsing and conversion.

All are native Spark expressions (no Python UDFs), so they stay inside whole-stage
code generation and work on any number of rows.
"""

from silverline.functions.dates import (
    batch_date,
    batch_time,
    epoch_to_timestamp,
    normalize_log_time,
    parse_date_dmy,
    parse_date_mdy,
    parse_log_time,
    stamp_updated_at,
)
from silverline.functions.masking import sha256_hex
from silverline.functions.money import price_to_usd, rate_as_double
from silverline.functions.network import ipv4_to_number
from silverline.functions.normalize import (
    COUNTRY_ALIASES,
    mailbox,
    normalize_country,
    normalize_email,
)
from silverline.functions.text import plain_decimal, request_path

__all__ = [
    "COUNTRY_ALIASES",
    "batch_date",
    "batch_time",
    "epoch_to_timestamp",
    "ipv4_to_number",
    "mailbox",
    "normalize_country",
    "normalize_email",
    "normalize_log_time",
    "parse_date_dmy",
    "parse_date_mdy",
    "parse_log_time",
    "plain_decimal",
    "price_to_usd",
    "rate_as_double",
    "request_path",
    "sha256_hex",
    "stamp_updated_at",
]
