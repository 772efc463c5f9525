"""Slowly changing user dimensions kept up to date file date by file date.

* ``users_current_level``: one row per user with the latest attributes. The
  latest row is a maximum, which is associative and commutative, so merging the
  stored table with any day's rows in any order, or a day twice, gives the same
  table as one pass.
* ``users_level_history``: validity intervals of each user's level. A day's
  rows that are not stored yet go to a level-event table; only the users they
  touch get their spells recomputed, and their old spells are replaced. A date
  that is merged again brings no new row, so it changes nothing.

Each merge is materialised with a reliable checkpoint before the overwrite, so
a table is never overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunedeck.functions.text import has_user, user_number
from tunedeck.plans import sessions
from tunedeck.plans.warehouse import Warehouse
from tunedeck.schemas import TableSpec, _struct, L, S
from tunedeck.session import ensure_checkpoint_dir
from tunedeck.sources.inputs import file_dates, split_by_file_date
from pyspark.sql import types as T

USERS_CURRENT = TableSpec(
    "users_current",
    _struct(("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S), ("last_seen_ms", L)),
    key="user_id",
)
LEVEL_EVENTS = TableSpec("level_events", _struct(("user_id", L), ("ts", L), ("level", S)))
LEVEL_HISTORY = TableSpec(
    "users_level_history",
    _struct(
        ("user_id", L), ("level", S), ("valid_from_ms", L), ("valid_to_ms", L), ("is_current", T.BooleanType())
    ),
    key="user_id",
)


def upsert_current_level(wh: Warehouse, rows: DataFrame) -> None:
    """Merge a slice of the log into the one-row-per-user current table."""
    ensure_checkpoint_dir(wh.spark)
    wh.create_table(USERS_CURRENT)
    incoming = rows.where(has_user("userid")).select(
        user_number("userid").alias("user_id"),
        F.struct(
            F.col("ts").alias("last_seen_ms"),
            "level",
            F.col("firstname").alias("first_name"),
            F.col("lastname").alias("last_name"),
            "gender",
        ).alias("_r"),
    )
    stored = wh.table(USERS_CURRENT).select(
        "user_id", F.struct("last_seen_ms", "level", "first_name", "last_name", "gender").alias("_r")
    )
    merged = sessions.latest_of(stored.unionByName(incoming)).checkpoint()
    wh.overwrite(USERS_CURRENT, merged)


def merge_level_history(wh: Warehouse, rows: DataFrame) -> None:
    """Merge a slice of the log into the stored level history."""
    ensure_checkpoint_dir(wh.spark)
    wh.create_table(LEVEL_EVENTS)
    wh.create_table(LEVEL_HISTORY)
    stored = wh.table(LEVEL_EVENTS)
    new_events = sessions.level_rows(rows).select(*LEVEL_EVENTS.columns).subtract(stored).checkpoint()
    touched = new_events.select("user_id").distinct()
    events = stored.join(touched, "user_id", "left_semi").unionByName(new_events)
    recomputed = sessions.level_spells_from(events)
    kept = wh.table(LEVEL_HISTORY).join(touched, "user_id", "left_anti")
    wh.overwrite(LEVEL_HISTORY, kept.unionByName(recomputed).checkpoint())
    # Events are stored last: until then a merge that stopped finds them new again.
    wh.append(LEVEL_EVENTS, new_events)


def users_current_level(wh: Warehouse, play_log: DataFrame, days_per_merge: int = 14) -> DataFrame:
    log = split_by_file_date(play_log)
    dates = file_dates(log)
    for i in range(0, len(dates), days_per_merge):
        upsert_current_level(wh, log.where(F.col("file_date").isin(dates[i : i + days_per_merge])))
    return wh.table(USERS_CURRENT)


def users_level_history(wh: Warehouse, play_log: DataFrame, days_per_merge: int = 14) -> DataFrame:
    """Merge the log file date by file date in date order, then the whole log again."""
    log = split_by_file_date(play_log)
    dates = file_dates(log)
    for i in range(0, len(dates), days_per_merge):
        merge_level_history(wh, log.where(F.col("file_date").isin(dates[i : i + days_per_merge])))
    merge_level_history(wh, log)
    return wh.table(LEVEL_HISTORY)
