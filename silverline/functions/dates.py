"""Parsing of the feeds' date and time texts, independent of the session time zone.

Texts are matched against a strict pattern first and then parsed with the
``try_`` functions, so impossible dates (``02/30/2024``) and foreign forms give
NULL rather than an error under ANSI mode. A time read "as UTC" is UTC whatever
``spark.sql.session.timeZone`` says: in a UTC session the built-in parser is used
directly; in any other zone the fields are extracted and the instant is built
with an explicit UTC zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Etc/Universal", "Universal", "Zulu"}


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    return spark.conf.get("spark.sql.session.timeZone") in _UTC_ZONES

_MDY = r"^(\d{2})/(\d{2})/(\d{4})$"
_DMY = _MDY
# dd/MM/yyyy:HH:m:ss with the minute written with one or two digits.
_LOG_TIME = r"^(\d{2})/(\d{2})/(\d{4}):([01]\d|2[0-3]):([0-5]?\d):([0-5]\d)$"
_BATCH = r"^(\d{4})/(\d{2})/(\d{2})/(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).cast("int")


def parse_date_mdy(col: Column | str) -> Column:
    """Month-first ``MM/dd/yyyy`` text as a DATE; anything else gives NULL."""
    c = _col(col)
    return F.when(c.rlike(_MDY), F.try_to_date(c, "MM/dd/yyyy"))


def parse_date_dmy(col: Column | str) -> Column:
    """Day-first ``dd/MM/yyyy`` text as a DATE; anything else gives NULL."""
    c = _col(col)
    return F.when(c.rlike(_DMY), F.try_to_date(c, "dd/MM/yyyy"))


def _log_time_ntz(c: Column) -> Column:
    p = _LOG_TIME
    return F.when(
        c.rlike(p),
        F.try_make_timestamp_ntz(
            _part(c, p, 3), _part(c, p, 2), _part(c, p, 1),
            _part(c, p, 4), _part(c, p, 5), _part(c, p, 6),
        ),
    )


def parse_log_time(col: Column | str) -> Column:
    """Web log time ``dd/MM/yyyy:HH:m:ss`` read as UTC, as a TIMESTAMP; other forms NULL."""
    c = _col(col)
    if _session_is_utc():
        return F.when(c.rlike(_LOG_TIME), F.try_to_timestamp(c, F.lit("dd/MM/yyyy:HH:m:ss")))
    ntz = _log_time_ntz(c)
    return F.try_make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz),
        F.hour(ntz), F.minute(ntz), F.second(ntz), F.lit("UTC"),
    )


def normalize_log_time(col: Column | str) -> Column:
    """Rewrites web log time as ``yyyy-MM-dd HH:mm:ss`` text; other forms give NULL."""
    c = _col(col)
    if _session_is_utc():
        return F.date_format(parse_log_time(c), "yyyy-MM-dd HH:mm:ss")
    return F.date_format(_log_time_ntz(c), "yyyy-MM-dd HH:mm:ss")


def epoch_to_timestamp(col: Column | str) -> Column:
    """Whole epoch seconds given as text, as a TIMESTAMP.

    Text that is no number, or no second of the years 1 to 9999, gives NULL.
    """
    seconds = _col(col).try_cast("long")
    return F.timestamp_seconds(F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds))


def utc_date(timestamp: Column) -> Column:
    """The calendar date of a TIMESTAMP in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


def batch_time(col: Column | str = "batch") -> Column:
    """The delivery folder ``yyyy/MM/dd/HH`` as a UTC TIMESTAMP."""
    c = _col(col)
    p = _BATCH
    if _session_is_utc():
        return F.when(c.rlike(p), F.try_to_timestamp(c, F.lit("yyyy/MM/dd/HH")))
    return F.when(
        c.rlike(p),
        F.try_make_timestamp(
            _part(c, p, 1), _part(c, p, 2), _part(c, p, 3), _part(c, p, 4),
            F.lit(0), F.lit(0), F.lit("UTC"),
        ),
    )


def batch_date(col: Column | str = "batch") -> Column:
    """The calendar date of a delivery folder ``yyyy/MM/dd/HH``."""
    c = _col(col)
    return F.when(c.rlike(_BATCH), F.try_to_date(F.substring(c, 1, 10), "yyyy/MM/dd"))


def stamp_updated_at(run_time: datetime | None = None) -> Column:
    """One audit time for a whole run, in UTC and truncated to the minute."""
    if run_time is None:
        run_time = datetime.now(timezone.utc)
    if run_time.tzinfo is not None:
        run_time = run_time.astimezone(timezone.utc).replace(tzinfo=None)
    t = run_time.replace(second=0, microsecond=0)
    return F.make_timestamp(
        F.lit(t.year), F.lit(t.month), F.lit(t.day), F.lit(t.hour), F.lit(t.minute),
        F.lit(0), F.lit("UTC"),
    )
