"""Star-schema builders: the song, artist, user and time dimensions and the play fact.

The default builders compute what the batch job always computed, including
its multiplicities: plays match songs on title alone, and the fact is joined
to a time dimension that holds one row per play, so k plays in one second
give k copies of each. The ``unique_*``, ``latest_*`` and ``songplays_*``
variants give the tables the grain their names promise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlake.functions import columns as C

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]


def plays(log: DataFrame) -> DataFrame:
    """Song plays of the activity log; repeated rows stay separate plays."""
    return log.where(C.is_play("page"))


def exact_row_dedupe(song_records: DataFrame) -> DataFrame:
    """Catalogue rows equal in every column kept once (NULLs equal)."""
    return song_records.dropDuplicates()


def distinct_song_records(song_records: DataFrame) -> DataFrame:
    """Distinct song records, compared on every column but the file name (track_id)."""
    cols = [c for c in song_records.columns if c != "track_id"]
    return song_records.select(*cols).dropDuplicates()


def build_songs(song_records: DataFrame) -> DataFrame:
    """Song dimension: one row per distinct (song_id, title, artist_id, year, duration).

    The whole-record dedupe of the song feed is subsumed by this projection's
    distinct, so only five columns are read and shuffled.
    """
    return song_records.select(*SONG_COLUMNS).distinct()


def build_artists(song_records: DataFrame) -> DataFrame:
    """Artist dimension as the batch job builds it: one row per distinct song record."""
    return distinct_song_records(song_records).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def build_users(log: DataFrame) -> DataFrame:
    """User dimension: distinct (user_id, names, gender, level) seen on plays."""
    return (
        plays(log)
        .select(
            C.user_id("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def build_time(log: DataFrame) -> DataFrame:
    """Time dimension: the UTC calendar breakdown of every play's start second, one row per play."""
    sec = plays(log).select(C.epoch_second("ts").alias("sec"))
    parts = C.time_parts("sec")
    return sec.select(*[parts[k].alias(k) for k in ("start_time", "hour", "day", "week", "month", "year", "weekday")])


def build_unique_time(log: DataFrame) -> DataFrame:
    """Time dimension with one row per distinct play second."""
    sec = plays(log).select(C.epoch_second("ts").alias("sec")).distinct()
    parts = C.time_parts("sec")
    return sec.select(*[parts[k].alias(k) for k in ("start_time", "hour", "day", "week", "month", "year", "weekday")])


def _play_columns(log: DataFrame) -> DataFrame:
    return _untimed_plays(log).select("*", *_second_parts())


def _untimed_plays(log: DataFrame) -> DataFrame:
    return plays(log).select(
        C.epoch_second("ts").alias("sec"),
        "song",
        C.user_id("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "artist",
        "length",
    )


def _second_parts() -> list[Column]:
    """What the fact shows of the time of a play, from its second ``sec``."""
    parts = C.time_parts("sec")
    return [parts[name].alias(name) for name in ("start_time", "year", "month")]


FACT_COLUMNS = [
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
    "user_agent", "year", "month",
]


def _with_id(df: DataFrame) -> DataFrame:
    return df.select(F.monotonically_increasing_id().alias("songplay_id"), *FACT_COLUMNS)


def match_songs(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play paired with every song dimension row of exactly its title.

    No join hint is given: adaptive execution broadcasts the song side when it
    turns out small at run time and otherwise splits hot titles of the
    sort-merge join.
    """
    return _with_songs(_play_columns(log), songs)


def _with_songs(played: DataFrame, songs: DataFrame) -> DataFrame:
    s = songs.select(F.col("title").alias("song"), "song_id", "artist_id").where(F.col("song").isNotNull())
    return played.join(s, "song", "inner")


# Pairs of plays and songs of one title that one task makes.
PAIRS_TOGETHER = 5_000_000


def pair_titles(played: DataFrame, songs: DataFrame, how: str = "inner", together: int = PAIRS_TOGETHER) -> DataFrame:
    """Joins plays with the songs of their title, spreading busy titles over several tasks.

    A title with many plays and many songs makes far more pairs than it has
    rows. Where there are over ``together``, each play goes to one of several
    parts of the title, and every part gets all of the title's songs.
    """
    s = songs.select(F.col("title").alias("song"), "song_id", "artist_id").where(F.col("song").isNotNull())
    counts = played.groupBy("song").agg(F.count("*").alias("n")).join(s.groupBy("song").agg(F.count("*").alias("m")), "song")
    pairs = F.col("n") * F.col("m")
    busy = counts.where(pairs > together).select("song", F.ceil(pairs / F.lit(together)).cast("int").alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = played.join(F.broadcast(busy), "song", "left").withColumn("_part", F.pmod(F.xxhash64(*played.columns), parts).cast("int"))
    copied = s.join(F.broadcast(busy), "song", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(copied.drop("_parts"), ["song", "_part"], how).drop("_part")


def build_songplays(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Songplays fact as the batch job builds it.

    Plays are matched to songs by title and to the time dimension by start
    second. Because the time dimension holds one row per play, a play in a
    second with k plays appears k times. Each play gets its k from a
    pre-aggregated count first, then its songs, and is repeated last, so only
    single plays are shuffled, not the many rows they turn into. Texts of the
    time are made once per second, not for every row. Seconds and songs are
    hashed, so that a task never has to sort all plays of a popular title.
    """
    per_second = plays(log).groupBy(C.epoch_second("ts").alias("sec")).agg(F.count(F.lit(1)).alias("k"))
    seconds = per_second.select("*", *_second_parts()).hint("shuffle_hash")
    played = _untimed_plays(log).drop("artist", "length").join(seconds, "sec", "inner")
    matched = _with_songs(played, songs.hint("shuffle_hash"))
    repeated = matched.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("k"))))
    return _with_id(repeated)


def added_songplays(old_log: DataFrame, old_songs: DataFrame, new_log: DataFrame, new_songs: DataFrame) -> DataFrame:
    """What ``build_songplays`` gives over old and new rows together, less what it gives over the old ones.

    Rows are only ever added: new plays match all songs, old plays match new
    songs, and old plays of old songs gain a copy per new play in their second.
    ``new_songs`` must not repeat ``old_songs``. The rows have no ids.
    """
    both = old_log.select(F.lit(0).alias("new"), "page", "ts").union(new_log.select(F.lit(1).alias("new"), "page", "ts"))
    per_second = plays(both).groupBy(C.epoch_second("ts").alias("sec")).agg(F.count("*").alias("k"), F.sum("new").alias("k_new"))
    # As in build_songplays, plays get their numbers of copies before they are multiplied by songs.
    old_plays, new_plays = (_play_columns(log).join(per_second, "sec") for log in (old_log, new_log))
    gaining = _with_songs(old_plays.where("k_new > 0").withColumn("copies", F.col("k_new")), old_songs)
    others = _with_songs(old_plays.withColumn("copies", F.col("k")), new_songs).union(
        _with_songs(new_plays.withColumn("copies", F.col("k")), old_songs.union(new_songs))
    )
    rows = gaining.union(others)
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*FACT_COLUMNS)


def build_songplays_keep_unmatched(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Songplays keeping every play once per matching song, or once with NULL song keys."""
    return _with_id(pair_titles(_play_columns(log), songs, "left"))


def strict_candidates(song_records: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, artist_name, duration) of the catalogue."""
    return song_records.select("song_id", "title", "artist_id", "artist_name", "duration").distinct()


def strict_matches(log: DataFrame, song_records: DataFrame) -> DataFrame:
    """Plays matched on title, artist name and duration together (NULLs never match).

    The songs are hashed, so that a task never has to sort all plays of a popular one.
    """
    c = strict_candidates(song_records).select(
        F.col("title").alias("song"),
        F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"),
        "song_id",
        "artist_id",
    )
    return _play_columns(log).join(c.hint("shuffle_hash"), ["song", "artist", "length"], "inner")


def build_songplays_strict(log: DataFrame, song_records: DataFrame) -> DataFrame:
    """Songplays matched strictly, removing false matches on shared titles."""
    return _with_id(strict_matches(log, song_records))


def play_song_match(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Each play paired with every song dimension row carrying exactly its title."""
    played = plays(log).select("ts", "userId", "sessionId", "itemInSession", "song")
    return pair_titles(played, songs).select("ts", "userId", "sessionId", "itemInSession", "song", "song_id", "artist_id")


def user_id_cast(log: DataFrame) -> DataFrame:
    """Each distinct user id text with its lenient integer value."""
    return log.select("userId").distinct().select("userId", C.user_id("userId").alias("user_id"))


def build_unique_artists(song_records: DataFrame) -> DataFrame:
    """One row per artist: the description carried by most distinct song records.

    Ties go to the greatest (name, location, latitude, longitude), NULL lowest.
    The counts are pre-aggregated per (artist, description), so a prolific
    artist never gathers its records in one task.
    """
    desc = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
    counted = distinct_song_records(song_records).groupBy("artist_id", *desc).agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("artist_id").agg(F.max(F.struct("n", *desc)).alias("b"))
    return best.select(
        "artist_id",
        F.col("b.artist_name").alias("name"),
        F.col("b.artist_location").alias("location"),
        F.col("b.artist_latitude").alias("latitude"),
        F.col("b.artist_longitude").alias("longitude"),
    )


def latest_user_plays(log: DataFrame) -> DataFrame:
    """Per user id, the attributes of the latest play, with that play's ts as ``last_ts``.

    Ties on ts go to the greatest (level, first_name, last_name, gender), NULL
    lowest; ``max`` over a struct is partially aggregated, so a heavy user is
    combined map-side.
    """
    p = plays(log).select(
        C.user_id("userId").alias("user_id"),
        F.struct(
            "ts",
            "level",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
        ).alias("s"),
    ).where(F.col("user_id").isNotNull())
    best = p.groupBy("user_id").agg(F.max("s").alias("b"))
    return best.select(
        "user_id",
        F.col("b.first_name").alias("first_name"),
        F.col("b.last_name").alias("last_name"),
        F.col("b.gender").alias("gender"),
        F.col("b.level").alias("level"),
        F.col("b.ts").alias("last_ts"),
    )


def build_latest_users(log: DataFrame) -> DataFrame:
    """User dimension with one row per user id, from the user's latest play."""
    return latest_user_plays(log).drop("last_ts")
