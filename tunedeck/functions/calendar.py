"""Time and key expressions, all built-in Spark functions (JVM side, codegen-able).

Start times are zone-less wall-clock values (``timestamp_ntz``): every extraction
below reads the wall clock and is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_seconds(ts_ms: Column | str) -> Column:
    """Whole seconds of an epoch-millisecond count, rounding toward minus infinity."""
    ts = _col(ts_ms)
    return ((ts - F.pmod(ts, F.lit(1000))) / F.lit(1000)).cast("bigint")


def epoch_ms_to_start_time(ts_ms: Column | str) -> Column:
    """floor(ts / 1000) seconds after 1970-01-01 00:00:00, as a zone-less timestamp."""
    return F.timestamp_add("SECOND", floor_seconds(ts_ms), F.expr(_EPOCH_NTZ))


def event_date(ts_ms: Column | str) -> Column:
    """Calendar date of an epoch-millisecond time, read as UTC wall clock."""
    return F.to_date(epoch_ms_to_start_time(ts_ms))


def songplay_key(session_id: Column | str, start_time: Column | str) -> Column:
    """Lower-case hex MD5 of the session number followed by 'yyyy-MM-dd HH:mm:ss'.

    A null part gives a null key. ``cast('string')`` renders an NTZ value without
    any zone conversion, unlike ``date_format``.
    """
    return F.md5(F.concat(_col(session_id).cast("string"), _col(start_time).cast("string")))


def hour_of(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def day_of_month(ts: Column | str) -> Column:
    return F.dayofmonth(_col(ts))


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week, 1-53 (2018-12-31 is week 1; 2021-01-01 is week 53)."""
    return F.weekofyear(_col(ts))


def iso_week_year(ts: Column | str) -> Column:
    """The ISO-8601 week-numbering year (2018-12-31 belongs to 2019)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts))


def month_of(ts: Column | str) -> Column:
    return F.month(_col(ts))


def year_of(ts: Column | str) -> Column:
    return F.year(_col(ts))


def weekday_from_sunday(ts: Column | str) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(_col(ts)) - F.lit(1)


def date_in_path(path: Column | str) -> Column:
    """The YYYY-MM-DD embedded in a daily log file name, as a date."""
    return F.to_date(F.regexp_extract(_col(path), r"(\d{4}-\d{2}-\d{2})", 1))
