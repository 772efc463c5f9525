"""Reference SQL (DuckDB dialect) for the single-operator jobs in ``steps`` and
the user-dimension upserts, over the input tables registered as views."""

from tunedeck.plans.star_sql import STAR_CTES

_ST = "make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000)"


def _with(body: str) -> str:
    return "WITH " + STAR_CTES + body


FILTER_PLAYS_SQL = _with("SELECT * EXCLUDE (start_time) FROM plays")
PROJECT_RENAME_SQL = _with(
    "SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level FROM plays"
)
DERIVE_COLUMN_SQL = _with("SELECT start_time, * EXCLUDE (start_time) FROM plays")
ASSIGNMENT_CAST_SQL = _with(
    "SELECT song_id, title, artist_id, CAST(year AS SMALLINT) AS year, duration FROM stg_songs"
)
ENFORCE_NOT_NULL_SQL = _with("SELECT * FROM songplay")
MATCH_CATALOGUE_SQL = _with(
    """
SELECT p.song, p.artist, p.length, s.song_id, s.artist_id
FROM plays p LEFT JOIN stg_songs s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
"""
)
DISTINCT_ROWS_SQL = _with(
    "SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level FROM plays"
)
INTEGER_DIVIDE_SQL = f"SELECT ts, CAST((ts - ((ts % 1000) + 1000) % 1000) // 1000 AS BIGINT) AS seconds FROM play_log"
EPOCH_TO_TIMESTAMP_SQL = f"SELECT ts, {_ST} AS start_time FROM play_log"
CONCAT_AS_TEXT_SQL = _with(
    """
SELECT sessionid, start_time, CAST(sessionid AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S') AS text
FROM plays
"""
)
MD5_KEY_SQL = _with(
    """
SELECT sessionid, start_time, md5(CAST(sessionid AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S'))
       AS songplay_id
FROM plays
"""
)
EXTRACT_HOUR_SQL = _with("SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour FROM plays")
EXTRACT_DAY_SQL = _with("SELECT start_time, CAST(day(start_time) AS INTEGER) AS day FROM plays")
EXTRACT_WEEK_SQL = _with("SELECT start_time, CAST(weekofyear(start_time) AS INTEGER) AS week FROM plays")
EXTRACT_MONTH_SQL = _with("SELECT start_time, CAST(month(start_time) AS INTEGER) AS month FROM plays")
EXTRACT_YEAR_SQL = _with("SELECT start_time, CAST(year(start_time) AS INTEGER) AS year FROM plays")
EXTRACT_WEEKDAY_SQL = _with("SELECT start_time, CAST(dayofweek(start_time) AS INTEGER) AS weekday FROM plays")
INSERT_SELECT_SQL = _with("SELECT * FROM users")
WRITE_BY_KEY_SQL = _with("SELECT * FROM songplay")
WRITE_SORTED_SQL = _with("SELECT * FROM time_dim")
REPLICATE_DIMENSION_SQL = _with(
    """
, t AS (SELECT DISTINCT * FROM time_dim)
SELECT f.start_time, f.songplay_id, f.user_id, f.song_id, f.artist_id, f.session_id, f.level, f.location,
       f.user_agent, t.hour, t.day, t.week, t.month, t.year, t.weekday
FROM songplay f LEFT JOIN t ON t.start_time = f.start_time
"""
)

USERS_CURRENT_LEVEL_SQL = """
WITH r AS (SELECT CAST(userid AS BIGINT) AS user_id, ts, level, firstname, lastname, gender
           FROM play_log WHERE userid <> ''),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
             firstname DESC NULLS LAST, lastname DESC NULLS LAST, gender DESC NULLS LAST) AS rn FROM r)
SELECT user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_seen_ms
FROM o WHERE rn = 1
"""

USERS_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT CAST(userid AS BIGINT) AS user_id, ts, level FROM play_log
           WHERE userid <> '' AND level IS NOT NULL),
o AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev FROM r),
s AS (SELECT user_id, level, ts AS valid_from_ms FROM o WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, valid_from_ms,
       lead(valid_from_ms) OVER (PARTITION BY user_id ORDER BY valid_from_ms, level) AS valid_to_ms,
       lead(valid_from_ms) OVER (PARTITION BY user_id ORDER BY valid_from_ms, level) IS NULL AS is_current
FROM s
"""
