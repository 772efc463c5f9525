"""Table specifications for the warehouse: columns, keys, required columns, layout.

Every table is a flat relation. Keys are declared, never enforced (they repeat in
practice; see ``plans.analytics.primary_key_audit``). Required columns are
guarded on write by ``operators.conform.enforce_not_null``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# Whole-number decimal used for lengths, durations and coordinates. Loads truncate
# toward zero to this scale, so 152.92036 becomes 152.
WHOLE = T.DecimalType(18, 0)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str | None = None
    required: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    replicated: bool = False
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def by_file_date(self) -> TableSpec:
        """The same table with a last column ``file_date``, stored in a folder per date."""
        dated = T.StructType([*self.schema.fields, T.StructField("file_date", T.DateType())])
        return replace(self, schema=dated, partition_by="file_date")


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, SH = T.StringType(), T.IntegerType(), T.LongType(), T.ShortType()
NTZ = T.TimestampNTZType()

STG_EVENTS = TableSpec(
    "stg_events",
    _struct(
        ("artist", S), ("auth", S), ("firstname", S), ("gender", S),
        ("iteminsession", I), ("lastname", S), ("length", WHOLE), ("level", S),
        ("location", S), ("method", S), ("page", S), ("registration", S),
        ("sessionid", L), ("song", S), ("status", I), ("ts", L),
        ("useragent", S), ("userid", L),
    ),
)

STG_SONGS = TableSpec(
    "stg_songs",
    _struct(
        ("num_songs", I), ("artist_id", S), ("artist_name", S),
        ("artist_latitude", WHOLE), ("artist_longitude", WHOLE),
        ("artist_location", S), ("song_id", S), ("title", S),
        ("duration", WHOLE), ("year", I),
    ),
)

SONGPLAY = TableSpec(
    "songplay",
    _struct(
        ("songplay_id", S), ("user_id", L), ("song_id", S), ("artist_id", S),
        ("session_id", L), ("start_time", NTZ), ("level", S), ("location", S),
        ("user_agent", S),
    ),
    key="songplay_id",
    required=("songplay_id", "start_time"),
    sort_by=("session_id", "start_time"),
)

USERS = TableSpec(
    "users",
    _struct(("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    key="user_id",
    required=("user_id",),
)

SONG = TableSpec(
    "song",
    _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", SH), ("duration", WHOLE)),
    key="song_id",
    required=("song_id",),
)

ARTIST = TableSpec(
    "artist",
    _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", S), ("longitude", S)),
    key="artist_id",
    required=("artist_id",),
)

TIME = TableSpec(
    "time",
    _struct(
        ("start_time", NTZ), ("hour", SH), ("day", SH), ("week", SH), ("month", S),
        ("year", SH), ("weekday", S),
    ),
    required=("start_time",),
    sort_by=("start_time",),
    replicated=True,
)

# Creation and load order of the warehouse tables.
ALL_TABLES: tuple[TableSpec, ...] = (STG_EVENTS, STG_SONGS, SONGPLAY, USERS, SONG, ARTIST, TIME)
STAR_TABLES: tuple[TableSpec, ...] = (SONGPLAY, USERS, SONG, ARTIST, TIME)
BY_NAME = {t.name: t for t in ALL_TABLES}

# Raw activity-log keys: camel-case JSON keys of a log line, in staging column order.
EVENT_JSON_KEYS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
)

# Split activity log as it arrives: the 18 staging keys lower-cased, plus its file.
PLAY_LOG_COLUMNS = (
    "artist", "auth", "firstname", "gender", "iteminsession", "lastname", "length",
    "level", "location", "method", "page", "registration", "sessionid", "song",
    "status", "ts", "useragent", "userid", "src_file",
)

PLAY_LOG = _struct(
    ("artist", S), ("auth", S), ("firstname", S), ("gender", S), ("iteminsession", I),
    ("lastname", S), ("length", T.DoubleType()), ("level", S), ("location", S),
    ("method", S), ("page", S), ("registration", S), ("sessionid", L), ("song", S),
    ("status", I), ("ts", L), ("useragent", S), ("userid", S), ("src_file", S),
)

# Page value that marks a song play. Compared exactly: 'nextsong' is not a play.
PLAY_PAGE = "NextSong"

# Quarantine for records a load sets aside instead of failing the whole load.
BAD_LOG_LINES = TableSpec(
    "bad_log_lines", _struct(("src_file", S), ("line_no", I), ("reason", S))
)
BAD_SONG_FILES = TableSpec("bad_song_files", _struct(("src_file", S), ("reason", S)))
PLAYS_WITHOUT_USER = TableSpec(
    "plays_without_user",
    _struct(("session_id", L), ("ts", L), ("level", S), ("location", S), ("user_agent", S)),
)
PLAYS_WITHOUT_KEY = TableSpec("plays_without_key", STG_EVENTS.schema)
SONGS_WITHOUT_ID = TableSpec("songs_without_id", STG_SONGS.schema)
# Per raw load: how many records went to a staging table, and how many were set aside.
LOAD_TOTALS = TableSpec("load_totals", _struct(("table_name", S), ("good", L), ("bad", L)))
QUARANTINE_TABLES: tuple[TableSpec, ...] = (
    BAD_LOG_LINES, BAD_SONG_FILES, PLAYS_WITHOUT_USER, PLAYS_WITHOUT_KEY, SONGS_WITHOUT_ID,
)
