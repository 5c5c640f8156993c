"""Per-user and per-session sequence analytics: sessions, periods, transitions, streaks.

Ordered scans over a user's events are split by time: rows are windowed within
(key, hour bucket), and a small table of per-bucket summaries carries the
state from one bucket to the next. A user holding a large share of the log is
thus spread over many tasks instead of being sorted in one, and no Python
runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songlake.functions import columns as C

HOUR_MS = 3_600_000
# Target rows per (key, bucket) window; keys busier than this per hour get narrower buckets.
ROWS_PER_BUCKET = 1_000_000
SESSION_GAP_MS = 1_800_000
RATING_PAGES = ("Thumbs Up", "Thumbs Down")


def _on(keys: list[str], left: DataFrame, right: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def with_buckets(
    df: DataFrame, keys: list[str], ts: str = "ts", bucket_ms: int = HOUR_MS, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Adds ``_bucket``: a time bucket of ``ts`` whose width adapts to each key's rate.

    Buckets are ``bucket_ms`` wide, except for keys whose average rows per
    bucket exceed ``rows_per_bucket``: those get proportionally narrower ones
    (down to 1 ms), so a key holding a large share of all rows is still cut
    into windows of bounded size. Per-key counts are combined map-side and
    only the busy keys are joined back, by broadcast: a busy key has more than
    ``rows_per_bucket`` rows, so there are at most N / ``rows_per_bucket`` of
    them for N input rows (a million keys at 10**12 rows). Buckets grow with
    ``ts`` within a key.
    """
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_lo"), F.max(ts).alias("_hi")
    )
    spans = F.greatest((F.col("_hi") - F.col("_lo")) / F.lit(bucket_ms), F.lit(1.0))
    per_bucket = F.col("_n") / spans
    busy = stats.where(per_bucket > rows_per_bucket).select(
        *keys, F.greatest(F.lit(1), F.floor(F.lit(bucket_ms * rows_per_bucket) / per_bucket)).cast("long").alias("_w")
    )
    width = F.coalesce(F.col("_w"), F.lit(bucket_ms))
    t = F.col(ts)
    return (
        df.join(F.broadcast(busy), keys, "left")
        .withColumn("_bucket", ((t - F.pmod(t, width)) / width).cast("long"))
        .drop("_w")
    )


def preceding_max(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column,
    out: str,
    ts: str = "ts",
    bucket_ms: int = HOUR_MS,
    inclusive: bool = False,
    null_keys: bool = False,
    keep_bucket: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Adds ``out``: the max of ``value`` over the earlier rows of the same ``keys``.

    Rows are ordered by ``order``, whose first column must be ``ts``; with
    ``inclusive`` the row itself and every row tied with it in ``order`` count
    too, so tied rows always get the same result. NULL values are ignored.
    With ``null_keys`` NULL keys form their own group (a null-safe join);
    otherwise keys must not be NULL.

    The scan runs as a window per (keys, time bucket) plus a prefix max over
    per-bucket maxima, joined back on (keys, bucket), so no single task has to
    hold all rows of one key; bucket widths adapt to busy keys
    (``with_buckets``). ``keep_bucket`` keeps the bucket column so that a
    following scan over the same keys reuses it and its partitioning.
    """
    d = df if "_bucket" in df.columns else with_buckets(df, keys, ts, bucket_ms, rows_per_bucket)
    d = d.withColumn("_v", value)
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    if inclusive:
        w_in = w_in.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w_in = w_in.rowsBetween(Window.unboundedPreceding, -1)
    inside = d.withColumn("_in", F.max("_v").over(w_in))
    w_b = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        d.groupBy(*keys, "_bucket")
        .agg(F.max("_v").alias("_bmax"))
        .withColumn("_before", F.max("_bmax").over(w_b))
        .drop("_bmax")
    )
    if null_keys:
        s = summary.alias("_s")
        r = inside.alias("_r")
        joined = r.join(s, _on([*keys, "_bucket"], r, s), "inner")
        cols = [F.col(f"_r.{c}") for c in inside.columns if c not in ("_v", "_in")]
        result = joined.select(*cols, F.greatest(F.col("_r._in"), F.col("_s._before")).alias(out))
    else:
        result = inside.join(summary, [*keys, "_bucket"], "inner").withColumn(
            out, F.greatest(F.col("_in"), F.col("_before"))
        ).drop("_v", "_in", "_before")
    return result if keep_bucket else result.drop("_bucket")


def _known_users(log: DataFrame) -> DataFrame:
    return log.withColumn("user_id", C.user_id("userId")).where(F.col("user_id").isNotNull())


def inactivity_sessions(log: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each user's events split at gaps longer than ``gap_ms``."""
    rows = _known_users(log).select("user_id", "ts", "page")
    rows = preceding_max(rows, ["user_id"], ["ts"], F.col("ts"), "prev_ts", keep_bucket=True)
    new = F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > gap_ms)
    rows = rows.withColumn("start_mark", F.when(new, F.col("ts")))
    rows = preceding_max(rows, ["user_id"], ["ts"], F.col("start_mark"), "session_start", inclusive=True)
    return rows.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(C.is_play("page"), F.lit(1))).alias("plays"),
    )


def level_rank(level: str | Column = "level") -> Column:
    """Sort rank of a subscription level at equal ts: 'free' before 'paid', others last."""
    lv = F.col(level) if isinstance(level, str) else level
    return F.when(lv == "free", 0).when(lv == "paid", 1).otherwise(2)


def user_level_history(log: DataFrame) -> DataFrame:
    """Periods of constant subscription level per user, with their validity interval."""
    rows = _known_users(log).select("user_id", "ts", "level").withColumn("rank", level_rank())
    order = ["ts", "rank", "level"]
    rows = preceding_max(rows, ["user_id"], order, F.struct("ts", "rank", "level"), "prev", keep_bucket=True)
    new = F.col("prev").isNull() | ~F.col("prev.level").eqNullSafe(F.col("level"))
    rows = rows.withColumn("mark", F.when(new, F.struct("ts", "rank")))
    rows = preceding_max(rows, ["user_id"], order, F.col("mark"), "period", inclusive=True)
    periods = rows.groupBy("user_id", "period").agg(
        F.first("level").alias("level"), F.count(F.lit(1)).alias("events")
    )
    w = Window.partitionBy("user_id").orderBy("period")
    return periods.select(
        "user_id",
        "level",
        F.col("period.ts").alias("valid_from"),
        F.lead("period.ts").over(w).alias("valid_to"),
        "events",
    )


SCANNED = ["user_id", "sessionId", "ts", "itemInSession", "page", "song"]


def _session_rows(log: DataFrame) -> DataFrame:
    """Distinct log rows with ``user_id`` and a time bucket per (user, app session).

    Buckets are assigned before the dedupe: identical rows get identical
    buckets, and the bucket statistics read the log once instead of
    repeating the whole-log dedupe. Columns that no scan needs are compared by
    their digest.
    """
    rows = with_buckets(log.withColumn("user_id", C.user_id("userId")), ["user_id", "sessionId"])
    return C.comparable(rows, [*SCANNED, "_bucket"]).dropDuplicates().drop("_rest")


def next_song_transitions(log: DataFrame) -> DataFrame:
    """Counts and shares of consecutive play pairs within (user, app session)."""
    p = (
        _session_rows(log)
        .where(C.is_play("page") & F.col("song").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", "sessionId", "ts", "itemInSession", "song", "_bucket")
    )
    p = preceding_max(
        p, ["user_id", "sessionId"], ["ts", "itemInSession", "song"], F.struct("ts", "itemInSession", "song"), "prev"
    )
    pairs = (
        p.where(F.col("prev").isNotNull())
        .groupBy(F.col("prev.song").alias("from_song"), F.col("song").alias("to_song"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    leaving = F.sum("transitions").over(Window.partitionBy("from_song"))
    return pairs.withColumn("share", F.col("transitions") / leaving)


def song_feedback(log: DataFrame) -> DataFrame:
    """Thumbs up and down per song, credited to the last play before the rating in its session."""
    is_playing, is_rating = C.is_play("page") & F.col("song").isNotNull(), F.col("page").isin(*RATING_PAGES)
    rows = _session_rows(log).where(is_playing | is_rating)
    playing = F.when(is_playing, F.struct("ts", "itemInSession", "song"))
    rated = preceding_max(
        rows, ["user_id", "sessionId"], ["ts", "itemInSession"], playing, "last_play", null_keys=True
    )
    # Plays count for their own song and ratings for the one before, so one pass over the rows counts both.
    credited = rated.withColumn("song", F.when(is_rating, F.col("last_play.song")).otherwise(F.col("song")))
    return (
        credited.where(F.col("song").isNotNull())
        .groupBy("song")
        .agg(
            F.count_if(F.col("page") == "Thumbs Up").alias("ups"),
            F.count_if(F.col("page") == "Thumbs Down").alias("downs"),
            F.count_if(C.is_play("page")).alias("plays"),
        )
        .where(F.col("ups") + F.col("downs") > 0)
    )


def upgrade_conversion_time(log: DataFrame) -> DataFrame:
    """Time from a free user's first event to their first paid event, and plays before it."""
    rows = _known_users(log).select("user_id", "ts", "level", "page")
    per_user = rows.groupBy("user_id").agg(
        F.min(F.struct("ts", level_rank().alias("rank"), "level")).alias("first"),
        F.min(F.when(F.col("level") == "paid", F.col("ts"))).alias("paid_ts"),
    )
    conv = per_user.where((F.col("first.level") == "free") & F.col("paid_ts").isNotNull()).select(
        "user_id", F.col("first.ts").alias("first_ts"), "paid_ts"
    )
    before = (
        rows.where(C.is_play("page"))
        .join(conv, "user_id")
        .where(F.col("ts") < F.col("paid_ts"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return conv.join(before, "user_id", "left").select(
        "user_id",
        "first_ts",
        "paid_ts",
        ((F.col("paid_ts") - F.col("first_ts")) / 86_400_000.0).alias("days_to_paid"),
        F.coalesce("plays_before", F.lit(0)).cast("long").alias("plays_before"),
    )


def listening_streaks(log: DataFrame) -> DataFrame:
    """Days with plays and the longest run of consecutive play days per user.

    Works on distinct (user, date) pairs, at most one per user and day.
    """
    days = (
        _known_users(log.where(C.is_play("page")))
        .select("user_id", C.utc_date("ts").alias("d"))
        .distinct()
    )
    w = Window.partitionBy("user_id").orderBy("d")
    islands = days.withColumn("grp", F.date_sub(F.col("d"), F.row_number().over(w).cast("int")))
    streaks = islands.groupBy("user_id", "grp").agg(F.count(F.lit(1)).alias("n"), F.min("d").alias("start"))
    best = streaks.groupBy("user_id").agg(
        F.sum("n").alias("play_days"),
        F.max(F.struct(F.col("n"), F.negative(F.unix_date("start")).alias("neg"), F.col("start"))).alias("b"),
    )
    return best.select(
        "user_id",
        F.col("play_days").cast("long").alias("play_days"),
        F.col("b.n").alias("longest_streak"),
        F.col("b.start").alias("streak_start"),
    )


def co_listened_songs(log: DataFrame, min_sessions: int = 20) -> DataFrame:
    """Song pairs played in at least ``min_sessions`` of the same (user, app session).

    A pair can only reach the threshold if each of its songs does, so only
    songs present in ``min_sessions`` sessions or more are paired, within each
    session's sorted set of distinct songs. Counts are exact.
    """
    played = (
        log.where(C.is_play("page") & F.col("song").isNotNull())
        .select(C.user_id("userId").alias("user_id"), "sessionId", "song")
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    frequent = played.groupBy("song").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sessions).select("song")
    sets = (
        played.join(frequent, "song", "left_semi")
        .groupBy("user_id", "sessionId")
        .agg(F.array_sort(F.collect_list("song")).alias("s"))
        .where(F.size("s") >= 2)
    )
    # One song after the other is paired with those behind it, so a long session never holds all its pairs at once.
    firsts = sets.select("s", F.posexplode("s").alias("i", "song_a"))
    pairs = firsts.select("song_a", F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("song_b"))
    return (
        pairs.groupBy("song_a", "song_b")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= min_sessions)
    )
