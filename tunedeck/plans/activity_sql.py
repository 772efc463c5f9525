"""Reference SQL (DuckDB dialect) for the activity-log, session and catalogue
reports, over the input tables registered as views under their names.

``log`` adds the zone-less start time ``st`` and ``uid``, the user id when it
names a user (non-empty), to every play_log row.
"""

LOG_CTE = """
log AS (
  SELECT *, make_timestamp(((ts - ((ts % 1000) + 1000) % 1000) // 1000) * 1000000) AS st,
         CASE WHEN userid <> '' THEN userid END AS uid,
         page = 'NextSong' AS is_play
  FROM play_log)
"""


def _with(body: str) -> str:
    return "WITH " + LOG_CTE + body


ARTIST_REACH_SQL = _with(
    """
SELECT artist, count(*) AS plays, count(DISTINCT uid) AS listeners, count(DISTINCT song) AS songs
FROM log WHERE is_play AND artist IS NOT NULL GROUP BY artist
"""
)

TOP_SONGS_PER_DAY_SQL = _with(
    """
, c AS (SELECT CAST(st AS DATE) AS day, artist, song, count(*) AS plays
        FROM log WHERE is_play AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL)
SELECT day, rank, artist, song, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY plays DESC, artist, song) AS INTEGER) AS rank
  FROM c) WHERE rank <= 10
"""
)

TOP_SONGS_BY_LOCATION_SQL = _with(
    """
, c AS (SELECT location, artist, song, count(*) AS plays FROM log
        WHERE is_play AND artist IS NOT NULL AND song IS NOT NULL AND location IS NOT NULL GROUP BY ALL)
SELECT location, rank, artist, song, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist, song) AS INTEGER)
         AS rank FROM c) WHERE rank <= 3
"""
)

TRENDING_SONGS_WEEK_OVER_WEEK_SQL = _with(
    """
, w AS (SELECT CAST(date_trunc('week', st) AS DATE) AS wk, artist, song, count(*) AS plays
        FROM log WHERE is_play AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL),
g AS (SELECT cur.wk, cur.artist, cur.song, cur.plays, prev.plays AS prev_plays,
             cur.plays / prev.plays AS growth
      FROM w cur JOIN w prev ON prev.wk = cur.wk - INTERVAL 7 DAY
        AND prev.artist = cur.artist AND prev.song = cur.song
      WHERE cur.plays >= 20),
r AS (SELECT *, row_number() OVER (PARTITION BY wk ORDER BY growth DESC, plays DESC, artist, song) AS rank
      FROM g)
SELECT CAST(isoyear(wk) AS INTEGER) AS iso_year, CAST(weekofyear(wk) AS INTEGER) AS iso_week,
       CAST(rank AS INTEGER) AS rank, artist, song, plays, prev_plays, growth
FROM r WHERE rank <= 10
"""
)

PLAYS_BY_STATE_SQL = _with(
    """
, s AS (SELECT DISTINCT rowid_ AS r, unnest(string_split(state_part, '-')) AS state, uid FROM (
          SELECT row_number() OVER () AS rowid_, uid,
                 split_part(location, ', ', len(string_split(location, ', '))) AS state_part
          FROM log WHERE is_play AND location IS NOT NULL AND contains(location, ', ')))
SELECT state, count(*) AS plays, count(DISTINCT uid) AS listeners FROM s GROUP BY state
"""
)

USER_AGENT_PLATFORMS_SQL = _with(
    """
SELECT CASE WHEN useragent IS NULL THEN 'unknown'
            WHEN contains(useragent, 'iPhone') THEN 'iPhone'
            WHEN contains(useragent, 'iPad') THEN 'iPad'
            WHEN contains(useragent, 'Android') THEN 'Android'
            WHEN contains(useragent, 'Windows') THEN 'Windows'
            WHEN contains(useragent, 'Macintosh') THEN 'Mac'
            WHEN contains(useragent, 'Linux') THEN 'Linux'
            ELSE 'other' END AS platform,
       count(*) AS rows, count(DISTINCT uid) AS users
FROM log GROUP BY 1
"""
)

PLAYS_BY_HOUR_OF_DAY_SQL = _with(
    """
SELECT CAST(hour(st) AS INTEGER) AS hour, count(*) AS plays, count(DISTINCT uid) AS listeners
FROM log WHERE is_play GROUP BY 1
"""
)

PLAYS_BY_WEEKDAY_SQL = _with(
    """
SELECT CAST(dayofweek(st) AS INTEGER) AS weekday, count(*) AS plays,
       count(*) / sum(count(*)) OVER () AS share
FROM log WHERE is_play GROUP BY 1
"""
)

DAILY_ACTIVE_USERS_SQL = _with(
    """
SELECT CAST(st AS DATE) AS day, count(DISTINCT uid) AS active_users,
       count(DISTINCT uid) FILTER (WHERE level = 'paid') AS paying_users,
       count(*) FILTER (WHERE is_play) AS plays
FROM log GROUP BY 1 HAVING count(uid) > 0
"""
)

WEEKLY_ACTIVE_USERS_SQL = _with(
    """
SELECT CAST(isoyear(st) AS INTEGER) AS iso_year, CAST(weekofyear(st) AS INTEGER) AS iso_week,
       count(DISTINCT uid) AS active_users, count(*) FILTER (WHERE is_play) AS plays
FROM log GROUP BY 1, 2 HAVING count(uid) > 0
"""
)

MONTHLY_ACTIVE_USERS_SQL = _with(
    """
SELECT CAST(year(st) AS INTEGER) AS year, CAST(month(st) AS INTEGER) AS month,
       count(DISTINCT uid) AS active_users,
       count(DISTINCT uid) FILTER (WHERE level = 'paid') AS paying_users,
       count(*) FILTER (WHERE is_play) AS plays
FROM log GROUP BY 1, 2 HAVING count(uid) > 0
"""
)

PAID_SHARE_BY_DAY_SQL = _with(
    """
SELECT CAST(st AS DATE) AS day, count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(*) FILTER (WHERE level = 'paid') / count(*) AS paid_share
FROM log WHERE is_play GROUP BY 1
"""
)

ERROR_RATE_BY_DAY_SQL = _with(
    """
SELECT CAST(st AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE status = 404) AS errors,
       count(*) FILTER (WHERE status = 404) / count(*) AS error_rate
FROM log GROUP BY 1
"""
)

PAGE_VIEW_COUNTS_SQL = _with(
    """
SELECT page, auth, count(*) AS rows, count(DISTINCT uid) AS users FROM log GROUP BY page, auth
"""
)

DUPLICATE_EVENT_REPORT_SQL = """
SELECT src_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS extra_copies
FROM (SELECT *, count(*) AS n FROM play_log GROUP BY ALL) GROUP BY src_file
"""

LATE_EVENT_REPORT_SQL = _with(
    """
, f AS (SELECT src_file, CAST(regexp_extract(src_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
               CAST(st AS DATE) AS ed FROM log)
SELECT src_file, any_value(file_date) AS file_date, count(*) AS rows,
       count(*) FILTER (WHERE ed < file_date) AS late_rows,
       count(*) FILTER (WHERE ed > file_date) AS early_rows,
       CAST(coalesce(max(file_date - ed) FILTER (WHERE ed < file_date), 0) AS INTEGER) AS max_late_days
FROM f GROUP BY src_file
"""
)

DEDUPE_EVENTS_SQL = """
SELECT artist, auth, firstname, gender, iteminsession, lastname, length, level, location, method, page,
       registration, sessionid, song, status, ts, useragent, userid, min(src_file) AS src_file
FROM play_log
GROUP BY artist, auth, firstname, gender, iteminsession, lastname, length, level, location, method, page,
         registration, sessionid, song, status, ts, useragent, userid
"""

USER_LIFETIME_SQL = _with(
    """
SELECT CAST(uid AS BIGINT) AS user_id, min(ts) AS first_ms, max(ts) AS last_ms,
       count(DISTINCT CAST(st AS DATE)) AS active_days, count(DISTINCT sessionid) AS sessions,
       count(*) FILTER (WHERE is_play) AS plays, min(registration) AS registration
FROM log WHERE uid IS NOT NULL GROUP BY 1
"""
)

LISTENING_TIME_PER_USER_SQL = _with(
    """
SELECT CAST(uid AS BIGINT) AS user_id, count(*) AS plays, count(length) AS timed_plays,
       sum(length) AS listening_s,
       CASE WHEN count(length) > 0 THEN sum(length) / count(length) END AS avg_length_s
FROM log WHERE is_play AND uid IS NOT NULL GROUP BY 1
"""
)

PLAYS_ROLLUP_CALENDAR_SQL = _with(
    """
SELECT CAST(year(st) AS INTEGER) AS year, CAST(month(st) AS INTEGER) AS month,
       CAST(day(st) AS INTEGER) AS day, count(*) AS plays
FROM log WHERE is_play GROUP BY ROLLUP (1, 2, 3)
"""
)

PLAYS_CUBE_LEVEL_GENDER_SQL = _with(
    """
SELECT level, gender, grouping(level) = 1 AS level_all, grouping(gender) = 1 AS gender_all,
       count(*) AS plays, count(DISTINCT uid) AS listeners
FROM log WHERE is_play GROUP BY CUBE (level, gender)
"""
)

REPEAT_LISTENS_SQL = _with(
    """
, c AS (SELECT CAST(uid AS BIGINT) AS user_id, artist, song, count(*) AS plays FROM log
        WHERE is_play AND uid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist, song) AS rn,
             sum(plays) OVER (PARTITION BY user_id) AS total FROM c)
SELECT user_id, artist, song, plays, plays / total AS share FROM r WHERE rn = 1
"""
)

NEW_VS_RETURNING_WEEKLY_SQL = _with(
    """
, f AS (SELECT uid, arg_min(st, ts) AS fst FROM log WHERE uid IS NOT NULL GROUP BY uid),
w AS (SELECT DISTINCT uid, isoyear(st) AS y, weekofyear(st) AS wk FROM log WHERE uid IS NOT NULL)
SELECT CAST(w.y AS INTEGER) AS iso_year, CAST(w.wk AS INTEGER) AS iso_week,
       count(*) FILTER (WHERE isoyear(f.fst) = w.y AND weekofyear(f.fst) = w.wk) AS new_users,
       count(*) FILTER (WHERE NOT (isoyear(f.fst) = w.y AND weekofyear(f.fst) = w.wk)) AS returning_users,
       count(*) AS active_users
FROM w JOIN f USING (uid) GROUP BY 1, 2
"""
)

RETENTION_COHORTS_SQL = _with(
    """
, r AS (SELECT uid, make_timestamp(((CAST(CAST(min(registration) AS DECIMAL(38,6)) AS BIGINT) // 1000)) * 1000000)
               AS reg_ts FROM log WHERE uid IS NOT NULL AND registration IS NOT NULL GROUP BY uid),
a AS (SELECT DISTINCT uid, year(st) * 12 + month(st) AS am FROM log WHERE uid IS NOT NULL),
j AS (SELECT strftime(r.reg_ts, '%Y-%m') AS cohort_month,
             CAST(a.am - (year(r.reg_ts) * 12 + month(r.reg_ts)) AS INTEGER) AS month_offset, a.uid
      FROM a JOIN r USING (uid)),
s AS (SELECT cohort_month, count(DISTINCT uid) AS cohort_size FROM j GROUP BY 1)
SELECT j.cohort_month, j.month_offset, count(DISTINCT j.uid) AS active_users, s.cohort_size,
       count(DISTINCT j.uid) / s.cohort_size AS retention
FROM j JOIN s USING (cohort_month) GROUP BY j.cohort_month, j.month_offset, s.cohort_size
"""
)

CHURNED_USERS_SQL = _with(
    """
, c AS (SELECT CAST(uid AS BIGINT) AS user_id, min(ts) AS cancelled_ms FROM log
        WHERE uid IS NOT NULL AND page = 'Cancellation Confirmation' GROUP BY 1),
l AS (SELECT c.user_id, max(g.level) AS level_at_cancel FROM c JOIN log g
        ON CAST(g.uid AS BIGINT) = c.user_id AND g.ts = c.cancelled_ms
        AND g.page = 'Cancellation Confirmation' GROUP BY 1),
a AS (SELECT c.user_id, count(*) FILTER (WHERE g.is_play AND g.ts < c.cancelled_ms) AS plays_before,
             count(DISTINCT CAST(g.st AS DATE)) FILTER (WHERE g.ts <= c.cancelled_ms) AS active_days
      FROM c JOIN log g ON CAST(g.uid AS BIGINT) = c.user_id GROUP BY 1)
SELECT c.user_id, c.cancelled_ms, l.level_at_cancel, a.plays_before, a.active_days
FROM c JOIN l USING (user_id) JOIN a USING (user_id)
"""
)

PAGE_FUNNEL_SQL = _with(
    """
, u AS (SELECT uid, min(ts) AS t1, min(ts) FILTER (WHERE is_play) AS t2 FROM log
        WHERE uid IS NOT NULL GROUP BY uid),
u3 AS (SELECT u.uid, u.t1, u.t2, (SELECT min(g.ts) FROM log g WHERE g.uid = u.uid AND g.page = 'Upgrade'
                                  AND g.ts >= u.t2) AS t3 FROM u),
u4 AS (SELECT *, (SELECT min(g.ts) FROM log g WHERE g.uid = u3.uid AND g.page = 'Submit Upgrade'
                  AND g.ts >= u3.t3) AS t4 FROM u3),
c AS (SELECT count(t1) AS s1, count(t2) AS s2, count(t3) AS s3, count(t4) AS s4 FROM u4)
SELECT step, step_name, users, CASE WHEN s1 > 0 THEN users / s1 ELSE 0.0 END AS conversion FROM (
  SELECT 1 AS step, 'visit' AS step_name, s1 AS users, s1 FROM c
  UNION ALL SELECT 2, 'play', s2, s1 FROM c
  UNION ALL SELECT 3, 'upgrade_page', s3, s1 FROM c
  UNION ALL SELECT 4, 'submit_upgrade', s4, s1 FROM c)
"""
)

SESSION_SUMMARY_SQL = _with(
    """
SELECT sessionid AS session_id, min(CAST(uid AS BIGINT)) AS user_id, min(ts) AS first_ms, max(ts) AS last_ms,
       (max(ts) - min(ts)) / 1000.0 AS duration_s, count(*) AS events,
       count(*) FILTER (WHERE is_play) AS plays,
       count(DISTINCT (artist, song)) FILTER (WHERE is_play AND artist IS NOT NULL AND song IS NOT NULL)
         AS distinct_songs
FROM log GROUP BY sessionid
"""
)

SESSIONIZE_BY_GAP_SQL = _with(
    """
, o AS (SELECT CAST(uid AS BIGINT) AS user_id, ts, is_play,
               lag(ts) OVER (PARTITION BY uid ORDER BY ts) AS prev_ts FROM log WHERE uid IS NOT NULL),
f AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts,
                      CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800000 THEN 0 ELSE 1 END
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM o)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_ms, max(ts) AS end_ms,
       count(*) AS events, count(*) FILTER (WHERE is_play) AS plays
FROM f GROUP BY user_id, session_no
"""
)

LEVEL_CHANGES_SQL = _with(
    """
, o AS (SELECT CAST(uid AS BIGINT) AS user_id, ts, level,
               lag(level) OVER (PARTITION BY uid ORDER BY ts, level) AS prev_level
        FROM log WHERE uid IS NOT NULL AND level IS NOT NULL)
SELECT user_id, ts AS changed_ms, prev_level AS from_level, level AS to_level
FROM o WHERE prev_level IS NOT NULL AND level <> prev_level
"""
)

NEXT_SONG_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT artist, auth, firstname, gender, iteminsession, lastname, length, level,
                  location, method, page, registration, sessionid, song, status, ts, useragent, userid
           FROM play_log WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
o AS (SELECT artist, song,
             lag(artist) OVER w AS from_artist, lag(song) OVER w AS from_song
      FROM p WINDOW w AS (PARTITION BY sessionid ORDER BY ts, iteminsession, artist, song))
SELECT from_artist, from_song, artist AS to_artist, song AS to_song, count(*) AS transitions
FROM o WHERE from_artist IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
"""

CO_LISTENED_SONG_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT sessionid, artist, song FROM play_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL)
SELECT a.artist AS artist_a, a.song AS song_a, b.artist AS artist_b, b.song AS song_b,
       count(*) AS sessions
FROM s a JOIN s b ON a.sessionid = b.sessionid
  AND (a.artist < b.artist OR (a.artist = b.artist AND a.song < b.song))
GROUP BY ALL HAVING count(*) >= 5
"""

CATALOGUE_QUALITY_REPORT_SQL = """
WITH c AS (SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
                  song_id, title, duration, year FROM song_catalog),
d AS (SELECT DISTINCT * FROM c),
m AS (SELECT
  (SELECT count(*) FROM c) AS records,
  (SELECT count(*) FROM d) AS distinct_records,
  (SELECT count(DISTINCT song_id) FROM c) AS distinct_song_ids,
  (SELECT count(*) FROM (SELECT song_id FROM d WHERE song_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2))
    AS conflicting_song_ids,
  (SELECT count(*) FROM c WHERE year = 0) AS unknown_year,
  (SELECT count(*) FROM c WHERE artist_location = '') AS empty_location,
  (SELECT count(*) FROM c WHERE artist_latitude IS NULL OR artist_longitude IS NULL) AS missing_coordinates,
  (SELECT count(*) FROM (SELECT artist_id FROM c WHERE artist_id IS NOT NULL GROUP BY 1
                         HAVING count(DISTINCT artist_name) >= 2)) AS renamed_artists)
SELECT 'records' AS metric, records AS n FROM m
UNION ALL SELECT 'distinct_records', distinct_records FROM m
UNION ALL SELECT 'repeated_records', records - distinct_records FROM m
UNION ALL SELECT 'distinct_song_ids', distinct_song_ids FROM m
UNION ALL SELECT 'conflicting_song_ids', conflicting_song_ids FROM m
UNION ALL SELECT 'unknown_year', unknown_year FROM m
UNION ALL SELECT 'empty_location', empty_location FROM m
UNION ALL SELECT 'missing_coordinates', missing_coordinates FROM m
UNION ALL SELECT 'renamed_artists', renamed_artists FROM m
"""

ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, list_sort(list(DISTINCT artist_name)) AS names,
       CAST(count(DISTINCT artist_name) AS INTEGER) AS n_names
FROM song_catalog WHERE artist_name IS NOT NULL GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2
"""

SONG_SKIP_RATE_SQL = _with(
    """
, p AS (SELECT DISTINCT * EXCLUDE (src_file) FROM log WHERE is_play),
n AS (SELECT sessionid, ts, lead(ts) OVER (PARTITION BY sessionid ORDER BY ts) AS next_ts
      FROM (SELECT DISTINCT sessionid, ts FROM p))
SELECT artist, song, count(*) AS judged, count(*) FILTER ((next_ts - ts) / 1000.0 < length) AS skipped,
       skipped / judged AS skip_rate
FROM p JOIN n USING (sessionid, ts)
WHERE next_ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL GROUP BY artist, song
"""
)

# The most sessions are open at the start of one of them, or at midnight.
PEAK_CONCURRENT_SESSIONS_SQL = """
WITH s AS (SELECT sessionid, min(ts) AS a, max(ts) AS b FROM play_log GROUP BY sessionid),
d AS (SELECT unnest(range((SELECT min(a) // 86400000 FROM s), (SELECT max(b) // 86400000 + 1 FROM s))) * 86400000 AS ms),
m AS (SELECT a AS ms FROM s UNION SELECT ms FROM d),
c AS (SELECT ms, count(*) AS n FROM m JOIN s ON ms BETWEEN a AND b GROUP BY ms)
SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS day, max(n) AS peak_sessions, arg_min(ms, (-n, ms)) AS peak_ms
FROM c GROUP BY day
"""

RECOVER_MISSED_MATCHES_SQL = """
WITH p AS (SELECT artist, song, length, count(*) AS plays FROM play_log
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL GROUP BY ALL),
missed AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM song_catalog
           WHERE title = song AND artist_name = artist AND trunc(duration) = trunc(length))),
fits AS (SELECT m.*, song_id, artist_id, abs(length - duration) AS gap_s FROM missed m JOIN song_catalog c
         ON trim(lower(nfc_normalize(song))) = trim(lower(nfc_normalize(title)))
        AND trim(lower(nfc_normalize(artist))) = trim(lower(nfc_normalize(artist_name)))
        AND abs(length - duration) <= 2)
SELECT artist, song, length, song_id, artist_id, gap_s, plays FROM fits
QUALIFY row_number() OVER (PARTITION BY artist, song, length ORDER BY gap_s, song_id, artist_id) = 1
"""
