"""Index of the reference SQL statements by the job they describe.

Each value is DuckDB SQL over the input tables registered as views under their
names; each key is the name of the function in ``tunedeck.jobs`` it restates.
"""

from tunedeck import steps_sql as o
from tunedeck.plans import activity_sql as a
from tunedeck.plans import star_sql as s

REFERENCE_SQL = {
    "stage_parsed_events": s.STAGE_PARSED_EVENTS_SQL,
    "stage_song_catalog": s.STAGE_SONG_CATALOG_SQL,
    "build_songplay": s.BUILD_SONGPLAY_SQL,
    "build_users": s.BUILD_USERS_SQL,
    "build_song": s.BUILD_SONG_SQL,
    "build_artist": s.BUILD_ARTIST_SQL,
    "build_time": s.BUILD_TIME_SQL,
    "table_row_counts": s.TABLE_ROW_COUNTS_SQL,
    "placement_key_report": s.PLACEMENT_KEY_REPORT_SQL,
    "most_played_song": s.MOST_PLAYED_SONG_SQL,
    "most_popular_artist": s.MOST_POPULAR_ARTIST_SQL,
    "most_active_users": s.MOST_ACTIVE_USERS_SQL,
    "star_join": s.STAR_JOIN_SQL,
    "primary_key_audit": s.PRIMARY_KEY_AUDIT_SQL,
    "catalogue_match_report": s.CATALOGUE_MATCH_REPORT_SQL,
    "song_listeners": s.SONG_LISTENERS_SQL,
    "plays_by_release_decade": s.PLAYS_BY_RELEASE_DECADE_SQL,
    "unmatched_songs_top": s.UNMATCHED_SONGS_TOP_SQL,
    "artist_reach": a.ARTIST_REACH_SQL,
    "top_songs_per_day": a.TOP_SONGS_PER_DAY_SQL,
    "top_songs_by_location": a.TOP_SONGS_BY_LOCATION_SQL,
    "trending_songs_week_over_week": a.TRENDING_SONGS_WEEK_OVER_WEEK_SQL,
    "plays_by_state": a.PLAYS_BY_STATE_SQL,
    "user_agent_platforms": a.USER_AGENT_PLATFORMS_SQL,
    "plays_by_hour_of_day": a.PLAYS_BY_HOUR_OF_DAY_SQL,
    "plays_by_weekday": a.PLAYS_BY_WEEKDAY_SQL,
    "daily_active_users": a.DAILY_ACTIVE_USERS_SQL,
    "weekly_active_users": a.WEEKLY_ACTIVE_USERS_SQL,
    "monthly_active_users": a.MONTHLY_ACTIVE_USERS_SQL,
    "paid_share_by_day": a.PAID_SHARE_BY_DAY_SQL,
    "error_rate_by_day": a.ERROR_RATE_BY_DAY_SQL,
    "page_view_counts": a.PAGE_VIEW_COUNTS_SQL,
    "duplicate_event_report": a.DUPLICATE_EVENT_REPORT_SQL,
    "late_event_report": a.LATE_EVENT_REPORT_SQL,
    "dedupe_events": a.DEDUPE_EVENTS_SQL,
    "user_lifetime": a.USER_LIFETIME_SQL,
    "listening_time_per_user": a.LISTENING_TIME_PER_USER_SQL,
    "plays_rollup_calendar": a.PLAYS_ROLLUP_CALENDAR_SQL,
    "plays_cube_level_gender": a.PLAYS_CUBE_LEVEL_GENDER_SQL,
    "repeat_listens": a.REPEAT_LISTENS_SQL,
    "new_vs_returning_weekly": a.NEW_VS_RETURNING_WEEKLY_SQL,
    "retention_cohorts": a.RETENTION_COHORTS_SQL,
    "churned_users": a.CHURNED_USERS_SQL,
    "page_funnel": a.PAGE_FUNNEL_SQL,
    "session_summary": a.SESSION_SUMMARY_SQL,
    "sessionize_by_gap": a.SESSIONIZE_BY_GAP_SQL,
    "level_changes": a.LEVEL_CHANGES_SQL,
    "next_song_transitions": a.NEXT_SONG_TRANSITIONS_SQL,
    "co_listened_song_pairs": a.CO_LISTENED_SONG_PAIRS_SQL,
    "catalogue_quality_report": a.CATALOGUE_QUALITY_REPORT_SQL,
    "artist_name_variants": a.ARTIST_NAME_VARIANTS_SQL,
    "song_skip_rate": a.SONG_SKIP_RATE_SQL,
    "peak_concurrent_sessions": a.PEAK_CONCURRENT_SESSIONS_SQL,
    "recover_missed_matches": a.RECOVER_MISSED_MATCHES_SQL,
    "users_current_level": o.USERS_CURRENT_LEVEL_SQL,
    "users_level_history": o.USERS_LEVEL_HISTORY_SQL,
}

# Single-operator jobs in ``tunedeck.steps``.
STEP_SQL = {
    "filter_plays": o.FILTER_PLAYS_SQL,
    "project_rename": o.PROJECT_RENAME_SQL,
    "derive_column": o.DERIVE_COLUMN_SQL,
    "assignment_cast": o.ASSIGNMENT_CAST_SQL,
    "enforce_not_null": o.ENFORCE_NOT_NULL_SQL,
    "match_catalogue": o.MATCH_CATALOGUE_SQL,
    "distinct_rows": o.DISTINCT_ROWS_SQL,
    "integer_divide": o.INTEGER_DIVIDE_SQL,
    "epoch_to_timestamp": o.EPOCH_TO_TIMESTAMP_SQL,
    "concat_as_text": o.CONCAT_AS_TEXT_SQL,
    "md5_key": o.MD5_KEY_SQL,
    "extract_hour": o.EXTRACT_HOUR_SQL,
    "extract_day": o.EXTRACT_DAY_SQL,
    "extract_week": o.EXTRACT_WEEK_SQL,
    "extract_month": o.EXTRACT_MONTH_SQL,
    "extract_year": o.EXTRACT_YEAR_SQL,
    "extract_weekday": o.EXTRACT_WEEKDAY_SQL,
    "insert_select": o.INSERT_SELECT_SQL,
    "write_by_key": o.WRITE_BY_KEY_SQL,
    "write_sorted": o.WRITE_SORTED_SQL,
    "replicate_dimension": o.REPLICATE_DIMENSION_SQL,
}
