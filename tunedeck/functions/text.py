"""Text expressions over the activity log, built from Spark's string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device platforms by the first marker found in a user agent, checked in this
# order, case-sensitive: (marker text, platform name).
PLATFORM_MARKERS = (
    ("iPhone", "iPhone"),
    ("iPad", "iPad"),
    ("Android", "Android"),
    ("Windows", "Windows"),
    ("Macintosh", "Mac"),
    ("Linux", "Linux"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_number(userid: Column | str) -> Column:
    """A user id given as text, as a number: '' and null give null."""
    c = _col(userid)
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c).cast("bigint")


def has_user(userid: Column | str) -> Column:
    """True for a logged-in row: a non-null, non-empty user id."""
    c = _col(userid)
    return c.isNotNull() & (c != F.lit(""))


def platform_of(useragent: Column | str) -> Column:
    """Device platform of a user agent; 'other' if no marker, 'unknown' if null."""
    ua = _col(useragent)
    expr = F.when(ua.isNull(), F.lit("unknown"))
    for marker, name in PLATFORM_MARKERS:
        expr = expr.when(F.instr(ua, marker) > 0, F.lit(name))
    return expr.otherwise(F.lit("other"))


def state_codes(location: Column | str) -> Column:
    """Distinct state codes of a 'Town, ST' or 'Town-Town, ST-ST' location.

    The state part is the text after the last ', '; multi-state metro areas are
    split on '-'. Null when the location is null or has no ', '.
    """
    loc = _col(location)
    state_part = F.substring_index(loc, ", ", -1)
    has_sep = F.instr(loc, ", ") > 0
    return F.when(loc.isNotNull() & has_sep, F.array_distinct(F.split(state_part, "-")))
