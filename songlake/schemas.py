"""Declared schemas of the feeds and of the star-schema tables, and their layouts."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One song record per track file; the track id is the file name.
SONG_RECORD = _struct(
    [
        ("track_id", S),
        ("num_songs", L),
        ("artist_id", S),
        ("artist_latitude", D),
        ("artist_longitude", D),
        ("artist_location", S),
        ("artist_name", S),
        ("song_id", S),
        ("title", S),
        ("duration", D),
        ("year", L),
    ]
)

# Fields of a song file's JSON object (the track id comes from the file name).
SONG_FILE_FIELDS = _struct([f for f in ((x.name, x.dataType) for x in SONG_RECORD) if f[0] != "track_id"])

# One app event per line of a daily log file, fields in alphabetical order.
LOG_EVENT = _struct(
    [
        ("artist", S),
        ("auth", S),
        ("firstName", S),
        ("gender", S),
        ("itemInSession", L),
        ("lastName", S),
        ("length", D),
        ("level", S),
        ("location", S),
        ("method", S),
        ("page", S),
        ("registration", D),
        ("sessionId", L),
        ("song", S),
        ("status", L),
        ("ts", L),
        ("userAgent", S),
        ("userId", S),
    ]
)

# Column order of the parsed activity log table.
LOG_EVENT_COLUMNS = [
    "ts", "userId", "sessionId", "itemInSession", "page", "auth", "level", "song", "artist",
    "length", "firstName", "lastName", "gender", "location", "userAgent", "registration",
    "method", "status",
]

SONGS = _struct([("song_id", S), ("title", S), ("artist_id", S), ("year", L), ("duration", D)])
ARTISTS = _struct([("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)])
USERS = _struct([("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)])
TIME = _struct(
    [("start_time", S), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I), ("weekday", I)]
)
SONGPLAYS = _struct(
    [
        ("songplay_id", L),
        ("start_time", S),
        ("user_id", I),
        ("level", S),
        ("song_id", S),
        ("artist_id", S),
        ("session_id", L),
        ("location", S),
        ("user_agent", S),
        ("year", I),
        ("month", I),
    ]
)

# Star-schema tables: schema and partition columns, in the order they nest on disk.
TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "songs": (SONGS, ["year", "artist_id"]),
    "artists": (ARTISTS, []),
    "users": (USERS, []),
    "time": (TIME, ["year", "month"]),
    "songplays": (SONGPLAYS, ["year", "month"]),
}
