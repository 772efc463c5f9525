"""Reference SQL (DuckDB dialect) for the staging conversions, table builds and
star questions, over the input tables registered as views under their names.

These state what the DataFrame jobs compute in plain set-based SQL; the test
suite runs both and compares the results row for row.
"""

# Staging, plays and the five star tables as common table expressions.
STAR_CTES = """
stg_events AS (
  SELECT artist, auth, firstname, gender, iteminsession, lastname,
         CAST(trunc(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
         registration, sessionid, song, status, ts, useragent,
         CAST(NULLIF(userid, '') AS BIGINT) AS userid
  FROM play_log),
stg_songs AS (
  SELECT num_songs, artist_id, artist_name,
         CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
         CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
         artist_location, song_id, title,
         CAST(trunc(duration) AS DECIMAL(18,0)) AS duration, year
  FROM song_catalog),
plays AS (
  SELECT *, make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS start_time
  FROM stg_events WHERE page = 'NextSong'),
songplay AS (
  SELECT md5(CAST(p.sessionid AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
         p.userid AS user_id, s.song_id, s.artist_id, p.sessionid AS session_id, p.start_time,
         p.level, p.location, p.useragent AS user_agent
  FROM plays p LEFT JOIN stg_songs s
    ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration),
users AS (
  SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
  FROM plays WHERE userid IS NOT NULL),
song AS (
  SELECT DISTINCT song_id, title, artist_id, CAST(year AS SMALLINT) AS year, duration FROM stg_songs),
artist AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         CAST(artist_latitude AS VARCHAR) AS latitude, CAST(artist_longitude AS VARCHAR) AS longitude
  FROM stg_songs),
time_dim AS (
  SELECT start_time, CAST(hour(start_time) AS SMALLINT) AS hour,
         CAST(day(start_time) AS SMALLINT) AS day, CAST(weekofyear(start_time) AS SMALLINT) AS week,
         CAST(month(start_time) AS VARCHAR) AS month, CAST(year(start_time) AS SMALLINT) AS year,
         CAST(dayofweek(start_time) AS VARCHAR) AS weekday
  FROM songplay)
"""


def _with(body: str) -> str:
    return "WITH " + STAR_CTES + body


STAGE_PARSED_EVENTS_SQL = _with("SELECT * FROM stg_events")
STAGE_SONG_CATALOG_SQL = _with("SELECT * FROM stg_songs")
BUILD_SONGPLAY_SQL = _with("SELECT * FROM songplay")
BUILD_USERS_SQL = _with("SELECT * FROM users")
BUILD_SONG_SQL = _with("SELECT * FROM song")
BUILD_ARTIST_SQL = _with("SELECT * FROM artist")
BUILD_TIME_SQL = _with("SELECT * FROM time_dim")

TABLE_ROW_COUNTS_SQL = _with(
    """
SELECT 'stg_events' AS table_name, count(*) AS n_rows FROM stg_events
UNION ALL SELECT 'stg_songs', count(*) FROM stg_songs
UNION ALL SELECT 'songplay', count(*) FROM songplay
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'song', count(*) FROM song
UNION ALL SELECT 'artist', count(*) FROM artist
UNION ALL SELECT 'time', count(*) FROM time_dim
"""
)

_STAR_COLUMNS = {
    "songplay": "songplay_id user_id song_id artist_id session_id start_time level location user_agent",
    "users": "user_id first_name last_name gender level",
    "song": "song_id title artist_id year duration",
    "artist": "artist_id name location latitude longitude",
    "time": "start_time hour day week month year weekday",
}
PLACEMENT_KEY_REPORT_SQL = _with(
    " UNION ALL ".join(
        f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, (SELECT count(*) FROM {source}) AS n_rows,
  (SELECT count(*) FROM {source} WHERE {column} IS NULL) AS null_rows, count(*) AS distinct_values,
  coalesce(max(n), 0) AS top_rows, {column == f"{table.rstrip('s') if table == 'users' else table}_id"} AS is_key
FROM (SELECT {column}, count(*) AS n FROM {source} WHERE {column} IS NOT NULL GROUP BY {column})"""
        for table, columns in _STAR_COLUMNS.items()
        for source in ["time_dim" if table == "time" else table]
        for column in columns.split()
    )
)

MOST_PLAYED_SONG_SQL = _with(
    """
, top AS (
  SELECT song_id, count(*) AS plays FROM songplay WHERE song_id IS NOT NULL
  GROUP BY song_id ORDER BY plays DESC, song_id LIMIT 1),
label AS (
  SELECT song_id, title, row_number() OVER (PARTITION BY song_id
    ORDER BY title NULLS FIRST, artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) AS rn
  FROM song)
SELECT t.song_id, l.title, t.plays FROM top t LEFT JOIN label l ON l.song_id = t.song_id AND l.rn = 1
"""
)

MOST_POPULAR_ARTIST_SQL = _with(
    """
, top AS (
  SELECT artist_id, count(*) AS plays FROM songplay WHERE artist_id IS NOT NULL
  GROUP BY artist_id ORDER BY plays DESC, artist_id LIMIT 1),
label AS (
  SELECT artist_id, name, row_number() OVER (PARTITION BY artist_id
    ORDER BY name NULLS FIRST, location NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS rn
  FROM artist)
SELECT t.artist_id, l.name, t.plays FROM top t LEFT JOIN label l ON l.artist_id = t.artist_id AND l.rn = 1
"""
)

MOST_ACTIVE_USERS_SQL = _with(
    """
, top AS (
  SELECT user_id, count(*) AS plays FROM songplay WHERE user_id IS NOT NULL
  GROUP BY user_id ORDER BY plays DESC, user_id LIMIT 10),
label AS (
  SELECT user_id, first_name, last_name, row_number() OVER (PARTITION BY user_id
    ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, level NULLS FIRST) AS rn
  FROM users)
SELECT t.user_id, l.first_name, l.last_name, t.plays
FROM top t LEFT JOIN label l ON l.user_id = t.user_id AND l.rn = 1
"""
)

STAR_JOIN_SQL = _with(
    """
, u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
          ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, level NULLS FIRST) rn
        FROM users) WHERE rn = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id
          ORDER BY title NULLS FIRST, artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) rn
        FROM song) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY artist_id
          ORDER BY name NULLS FIRST, location NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) rn
        FROM artist) WHERE rn = 1)
SELECT f.songplay_id, f.start_time, f.user_id, u.first_name, u.last_name, u.gender, f.level,
       f.song_id, s.title, s.year AS song_year, s.duration, f.artist_id, a.name AS artist_name,
       a.location AS artist_location, f.session_id, f.location, f.user_agent,
       CAST(hour(f.start_time) AS SMALLINT) AS hour, CAST(day(f.start_time) AS SMALLINT) AS day,
       CAST(weekofyear(f.start_time) AS SMALLINT) AS week, CAST(month(f.start_time) AS VARCHAR) AS month,
       CAST(year(f.start_time) AS SMALLINT) AS year, CAST(dayofweek(f.start_time) AS VARCHAR) AS weekday
FROM songplay f
LEFT JOIN u ON u.user_id = f.user_id
LEFT JOIN s ON s.song_id = f.song_id
LEFT JOIN a ON a.artist_id = f.artist_id
"""
)

PRIMARY_KEY_AUDIT_SQL = _with(
    """
SELECT 'songplay' AS table_name, songplay_id AS key_value, count(*) AS n_rows
  FROM songplay WHERE songplay_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), count(*)
  FROM users WHERE user_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'song', song_id, count(*) FROM song WHERE song_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'artist', artist_id, count(*) FROM artist WHERE artist_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""
)

CATALOGUE_MATCH_REPORT_SQL = _with(
    """
, keys AS (
  SELECT title, artist_name, duration, count(*) AS m FROM stg_songs GROUP BY ALL),
per_play AS (
  SELECT coalesce(k.m, 0) AS m FROM plays p LEFT JOIN keys k
    ON p.song = k.title AND p.artist = k.artist_name AND p.length = k.duration),
summary AS (
  SELECT count(*) AS plays, count(*) FILTER (WHERE m >= 1) AS matched_plays,
         count(*) FILTER (WHERE m >= 2) AS multi_matched_plays,
         coalesce(sum(greatest(m, 1)), 0) AS fact_rows FROM per_play)
SELECT plays, matched_plays, plays - matched_plays AS unmatched_plays, multi_matched_plays,
       CAST(fact_rows AS BIGINT) AS fact_rows,
       (SELECT count(DISTINCT song_id) FROM songplay WHERE song_id IS NOT NULL) AS matched_songs,
       CASE WHEN plays > 0 THEN matched_plays / plays ELSE 0.0 END AS match_rate
FROM summary
"""
)

SONG_LISTENERS_SQL = _with(
    """
SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplay WHERE song_id IS NOT NULL GROUP BY song_id
"""
)

PLAYS_BY_RELEASE_DECADE_SQL = _with(
    """
, s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id
          ORDER BY title NULLS FIRST, artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) rn
        FROM song) WHERE rn = 1)
SELECT CASE WHEN s.year IS NULL OR s.year = 0 THEN NULL ELSE CAST(floor(s.year / 10) * 10 AS INTEGER) END
         AS decade,
       count(*) AS plays, count(DISTINCT f.song_id) AS songs
FROM songplay f LEFT JOIN s ON s.song_id = f.song_id
WHERE f.song_id IS NOT NULL GROUP BY 1
"""
)

UNMATCHED_SONGS_TOP_SQL = _with(
    """
SELECT p.artist, p.song, count(*) AS plays, count(DISTINCT p.userid) AS listeners
FROM plays p
WHERE p.artist IS NOT NULL AND p.song IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_songs s
                  WHERE p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration)
GROUP BY p.artist, p.song
ORDER BY plays DESC, p.artist, p.song LIMIT 20
"""
)
