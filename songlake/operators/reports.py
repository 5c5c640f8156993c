"""Activity and catalogue reports.

Distinct-listener counts are computed in two levels: first one row per
(group, user) with its partial counts, then the group totals. Both levels
combine map-side, so a user or a song holding a large share of the log never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlake.functions import columns as C
from songlake.operators.dimensions import build_songs, plays



def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _with_user(df: DataFrame) -> DataFrame:
    return df.withColumn("user_id", C.user_id("userId"))


def listener_totals(df: DataFrame, keys: list, extra: dict | None = None) -> DataFrame:
    """Plays and distinct non-NULL listeners per group of ``keys``.

    ``extra`` maps output names to conditions counted as plays meeting them.
    """
    extra = extra or {}
    per_user = df.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("plays"), *[_count_if(c).alias(n) for n, c in extra.items()]
    )
    return per_user.groupBy(*keys).agg(
        F.sum("plays").alias("plays"),
        F.count("user_id").alias("listeners"),
        *[F.sum(n).alias(n) for n in extra],
    )


def top_played(log: DataFrame, column: str, n: int = 10) -> DataFrame:
    """Top ``n`` values of ``column`` by plays (ties by value, code-point order), with listeners."""
    p = _with_user(plays(log).where(F.col(column).isNotNull()).select(column, "userId"))
    totals = listener_totals(p, [column])
    top = totals.orderBy(F.desc("plays"), F.asc(column)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("plays"), F.asc(column)))
    return top.select(rank.alias("rank"), column, "plays", "listeners")


def plays_by_hour(log: DataFrame) -> DataFrame:
    p = _with_user(plays(log)).select(C.utc_hour("ts").alias("hour"), "user_id", "level")
    return listener_totals(p, ["hour"], {"paid_plays": F.col("level") == "paid"})


def plays_by_weekday(log: DataFrame) -> DataFrame:
    p = _with_user(plays(log)).select(F.dayofweek(C.utc_date("ts")).alias("weekday"), "user_id")
    return listener_totals(p, ["weekday"])


def plays_per_region(log: DataFrame) -> DataFrame:
    p = _with_user(plays(log)).select(C.region("location").alias("region"), "user_id")
    return listener_totals(p, ["region"])


def plays_by_platform(log: DataFrame) -> DataFrame:
    p = _with_user(plays(log)).select(C.platform("userAgent").alias("platform"), "user_id")
    return listener_totals(p, ["platform"])


def _active_users(log: DataFrame, keys: dict) -> DataFrame:
    rows = _with_user(log).select(
        *[c.alias(k) for k, c in keys.items()], "user_id", "level", "page"
    )
    per_user = rows.groupBy(*keys, "user_id").agg(
        F.max(F.when(F.col("level") == "paid", F.lit(1)).otherwise(0)).alias("paid"),
        _count_if(C.is_play("page")).alias("plays"),
    )
    out = per_user.groupBy(*keys).agg(
        F.count("user_id").alias("active_users"),
        F.count(F.when(F.col("user_id").isNotNull() & (F.col("paid") == 1), F.lit(1))).alias("paid_users"),
        F.sum("plays").alias("plays"),
    )
    return out.where(F.col("active_users") > 0)


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC date with a known user: active users, paying users, and all plays of the day."""
    return _active_users(log, {"date": C.utc_date("ts")})


def monthly_active_users(log: DataFrame) -> DataFrame:
    d = C.utc_date("ts")
    return _active_users(log, {"year": F.year(d), "month": F.month(d)})


def level_play_share(log: DataFrame) -> DataFrame:
    d = C.utc_date("ts")
    counts = plays(log).groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "level").agg(
        F.count(F.lit(1)).alias("plays")
    )
    month_total = F.sum("plays").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", F.col("plays") / month_total)


def session_summary(log: DataFrame) -> DataFrame:
    """One row per (user_id, sessionId); guests group by session with a NULL user_id."""
    is_p = C.is_play("page")
    rows = _with_user(log)
    return rows.groupBy("user_id", F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        _count_if(is_p).alias("plays"),
        F.coalesce(F.sum(F.when(is_p, F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
        F.countDistinct(F.when(is_p, F.col("song"))).alias("distinct_songs"),
    )


def user_listening_time(log: DataFrame) -> DataFrame:
    p = _with_user(plays(log)).where(F.col("user_id").isNotNull())
    return p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        (F.coalesce(F.sum("length"), F.lit(0.0)) / 3600.0).alias("listened_hours"),
        F.countDistinct("song").alias("distinct_songs"),
        F.min("ts").alias("first_play_ts"),
        F.max("ts").alias("last_play_ts"),
    )


def artist_catalog_size(song_records: DataFrame) -> DataFrame:
    known_year = F.when(F.col("year") != 0, F.col("year"))
    return song_records.groupBy("artist_id").agg(
        F.countDistinct("song_id").alias("songs"),
        F.countDistinct("title").alias("titles"),
        F.min(known_year).alias("first_year"),
        F.max(known_year).alias("last_year"),
    )


def songs_per_year(song_records: DataFrame) -> DataFrame:
    return build_songs(song_records).groupBy("year").agg(
        F.countDistinct("song_id").alias("songs"), F.countDistinct("artist_id").alias("artists")
    )


def error_rate_by_platform(log: DataFrame) -> DataFrame:
    d = C.utc_date("ts")
    out = log.groupBy(
        C.platform("userAgent").alias("platform"), F.year(d).alias("year"), F.month(d).alias("month")
    ).agg(F.count(F.lit(1)).alias("requests"), _count_if(F.col("status") == 404).alias("errors"))
    return out.withColumn("error_rate", F.col("errors") / F.col("requests"))


def first_play_cohorts(log: DataFrame) -> DataFrame:
    """Users by month of first play, counted in every month they play.

    Works on the distinct (user, month) pairs, which are bounded by users
    times months, so the per-user window never sees raw events.
    """
    months = (
        _with_user(plays(log))
        .where(F.col("user_id").isNotNull())
        .select("user_id", C.year_month("ts").alias("activity_month"))
        .distinct()
    )
    cohort = F.min("activity_month").over(Window.partitionBy("user_id"))
    return (
        months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("users"))
    )


MS_PER_WEEK = 7 * C.MS_PER_DAY


def listener_retention_by_level(log: DataFrame) -> DataFrame:
    """Per level at first play and week since then: the users observed for that whole week, and how many of them played in it.

    A week counts for a user only if the log covers it to its end, so recent
    users don't look lost. Works on the distinct (user, week) pairs.
    """
    plays_of = _with_user(plays(log)).where(F.col("user_id").isNotNull()).select("user_id", "ts", "level")
    end = log.agg(F.max("ts").alias("end"))
    first = plays_of.groupBy("user_id").agg(F.min(F.struct("ts", "level")).alias("first"))
    users = first.crossJoin(F.broadcast(end)).select(  # ``end`` is a single row
        "user_id", F.col("first.ts").alias("start"), F.col("first.level").alias("level"),
        C.floor_div(F.col("end") - F.col("first.ts"), MS_PER_WEEK).cast("int").alias("weeks"),
    )
    week = C.floor_div(F.col("ts") - F.col("start"), MS_PER_WEEK).cast("int").alias("week")
    active = plays_of.drop("level").join(users, "user_id").select("user_id", "level", "weeks", week).where("week < weeks").distinct()
    observed = users.where("weeks > 0").select("level", F.explode(F.expr("sequence(0, weeks - 1)")).alias("week"))
    retained = active.groupBy("level", "week").agg(F.count("*").alias("retained"))
    sizes = observed.groupBy("level", "week").agg(F.count("*").alias("users"))
    return retained.join(sizes, ["level", "week"]).select("level", "week", "users", "retained", (F.col("retained") / F.col("users")).alias("retention"))


CANCEL_PAGE = "Cancellation Confirmation"


def churned_users(log: DataFrame) -> DataFrame:
    """Users with a cancellation: its time, plays and active days before it, level at it."""
    rows = _with_user(log).where(F.col("user_id").isNotNull()).select("user_id", "ts", "page", "level")
    churn = rows.where(F.col("page") == CANCEL_PAGE).groupBy("user_id").agg(F.min("ts").alias("churn_ts"))
    joined = rows.join(churn, "user_id").where(F.col("ts") <= F.col("churn_ts"))
    return joined.groupBy("user_id", "churn_ts").agg(
        _count_if(C.is_play("page") & (F.col("ts") < F.col("churn_ts"))).alias("plays_before"),
        F.max(F.when(F.col("ts") == F.col("churn_ts"), F.col("level"))).alias("level_at_churn"),
        F.countDistinct(C.utc_date("ts")).alias("active_days"),
    ).select("user_id", "churn_ts", "plays_before", "level_at_churn", "active_days")


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Users reaching each step: active, played, visited upgrade after playing, submitted after visiting."""
    rows = _with_user(log).where(F.col("user_id").isNotNull()).select("user_id", "ts", "page")
    users = rows.groupBy("user_id").agg(
        F.min(F.when(C.is_play("page"), F.col("ts"))).alias("first_play"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("last_submit"),
    )
    visits = rows.where(F.col("page") == "Upgrade").select("user_id", "ts")
    steps = users.join(visits, "user_id", "left").groupBy("user_id", "first_play", "last_submit").agg(
        F.min(F.when(F.col("ts") >= F.col("first_play"), F.col("ts"))).alias("visit")
    )
    reached = steps.agg(
        F.count(F.lit(1)).alias("active"),
        F.count("first_play").alias("played"),
        F.count("visit").alias("visited_upgrade"),
        F.count_if(F.col("last_submit") >= F.col("visit")).alias("submitted_upgrade"),
    )
    numbered = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(c).alias("step_name"), F.col(c).alias("users"))
                         for i, c in enumerate(reached.columns, 1)])
    return reached.select(F.inline(numbered))


def unmatched_play_titles(log: DataFrame, song_records: DataFrame) -> DataFrame:
    """Played titles matching no catalogue title; ``near_match`` when equal once trimmed and lower-cased."""
    p = _with_user(plays(log).where(F.col("song").isNotNull()).select("song", "userId"))
    titles = song_records.where(F.col("title").isNotNull()).select(F.col("title").alias("song")).distinct()
    totals = listener_totals(p, ["song"]).join(titles, "song", "left_anti")
    norm = song_records.where(F.col("title").isNotNull()).select(
        F.lower(C.strip_blanks("title")).alias("norm")
    ).distinct()
    keyed = totals.withColumn("norm", F.lower(C.strip_blanks("song")))
    hits = norm.withColumn("near_match", F.lit(True))
    return keyed.join(hits, "norm", "left").select(
        "song", "plays", "listeners", F.coalesce("near_match", F.lit(False)).alias("near_match")
    )


def shared_title_report(song_records: DataFrame, log: DataFrame) -> DataFrame:
    """Catalogue titles carried by two or more songs, with the plays they multiply."""
    shared = (
        song_records.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.countDistinct("song_id").alias("songs"), F.countDistinct("artist_id").alias("artists"))
        .where(F.col("songs") >= 2)
    )
    play_counts = plays(log).groupBy(F.col("song").alias("title")).agg(F.count(F.lit(1)).alias("plays"))
    return shared.join(play_counts, "title", "left").select(
        "title", "songs", "artists", F.coalesce("plays", F.lit(0)).cast("long").alias("plays")
    )


def artist_reach(log: DataFrame, song_records: DataFrame) -> DataFrame:
    """Plays, listeners and songs per artist, attributing plays by strict match."""
    from songlake.operators.dimensions import strict_matches

    m = strict_matches(log, song_records)
    return m.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
    )


def artist_weekly_plays(log: DataFrame, song_records: DataFrame) -> DataFrame:
    """Plays and distinct listeners per catalogue artist and UTC week (starting Monday), strict matching."""
    from songlake.operators.dimensions import strict_matches

    d = C.utc_date(F.col("sec") * 1000)
    week_start = F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)).cast("int"))
    m = strict_matches(log, song_records).select("artist_id", week_start.alias("week_start"), "user_id")
    return listener_totals(m, ["artist_id", "week_start"])


def session_funnel_by_platform(log: DataFrame) -> DataFrame:
    """Per client platform: known-user app sessions and the share reaching a play, a rating and an upgrade page.

    A session's platform is that of its first row (ties to the smallest);
    sessions are aggregated first, so a long session is combined map-side.
    """
    rows = _with_user(log).where(F.col("user_id").isNotNull())
    per_session = rows.groupBy("user_id", "sessionId").agg(
        F.min(F.struct("ts", C.platform("userAgent").alias("p"))).alias("first"),
        F.max(C.is_play("page").cast("int")).alias("played"),
        F.max(F.col("page").isin("Thumbs Up", "Thumbs Down").cast("int")).alias("rated"),
        F.max((F.col("page") == "Upgrade").cast("int")).alias("upgrade"),
    )
    out = per_session.groupBy(F.col("first.p").alias("platform")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("played").cast("long").alias("played_sessions"),
        F.sum("rated").cast("long").alias("rated_sessions"),
        F.sum("upgrade").cast("long").alias("upgrade_sessions"),
    )
    return out.select(
        "platform",
        "sessions",
        "played_sessions",
        "rated_sessions",
        "upgrade_sessions",
        (F.col("played_sessions") / F.col("sessions")).alias("played_share"),
        (F.col("rated_sessions") / F.col("sessions")).alias("rated_share"),
        (F.col("upgrade_sessions") / F.col("sessions")).alias("upgrade_share"),
    )


def peak_concurrent_plays(log: DataFrame) -> DataFrame:
    """Per UTC hour with a starting play: plays started, the most going on at once, and the first ms of that.

    A play goes on for its ``length``. Rows that are equal in all columns are
    found by a digest, which needs little memory. Starts and ends are added up per
    millisecond, so an hour has at most 3.6 million rows to run through however
    many plays it has. What earlier hours leave going on is a running total over
    one row per hour.
    """
    hour_ms = 3_600_000
    ms = F.floor(F.col("length") * 1000)
    lasting = C.comparable(plays(log).where((F.col("length") > 0) & (F.col("length") < float("inf"))), ["ts", "length"]).dropDuplicates()
    changes = lasting.select(
        F.explode(
            F.array(
                F.struct(F.col("ts").alias("ms"), F.lit(1).alias("change"), F.lit(1).alias("started")),
                F.struct((F.col("ts") + ms).alias("ms"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
            )
        ).alias("c")
    ).select("c.*")
    per_ms = changes.groupBy("ms").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    per_ms = per_ms.withColumn("hour", C.floor_div("ms", hour_ms))
    totals = per_ms.groupBy("hour").agg(F.sum("change").alias("net"), F.sum("started").alias("plays_started"))
    before = F.sum("net").over(Window.orderBy("hour")) - F.col("net")
    # An hour opens with the plays that are still going on.
    opening = totals.select("hour", "plays_started", before.alias("change")).where("plays_started > 0")
    steps = per_ms.select("hour", "ms", "change").union(opening.select("hour", F.col("hour") * hour_ms, "change"))
    steps = steps.groupBy("hour", "ms").agg(F.sum("change").alias("change"))
    going = steps.withColumn("going", F.sum("change").over(Window.partitionBy("hour").orderBy("ms")))
    peaks = going.groupBy("hour").agg(F.max(F.struct("going", (-F.col("ms")).alias("ms"))).alias("peak"))
    return peaks.join(opening.select("hour", "plays_started"), "hour").select(
        F.timestamp_millis(F.col("hour") * hour_ms).alias("hour"), "plays_started",
        F.col("peak.going").alias("peak_plays"), (-F.col("peak.ms")).alias("peak_ts"),
    )


def artist_payout_shares(log: DataFrame, song_records: DataFrame) -> DataFrame:
    """Monthly royalty statement: each paying listener's month is one unit, divided over the artists they played.

    A listener's plays in a month weigh the same, and a play's part is divided
    over the catalogue artists that match its title, artist name and duration,
    or goes to the NULL artist. Plays are added up per listener and song before
    they are matched, so neither a busy listener nor a hit song is a hot key.
    """
    rows = _with_user(plays(log).where(F.col("level") == "paid").dropDuplicates()).where(F.col("user_id").isNotNull())
    song = ["song", "artist", "length"]
    heard = rows.groupBy(C.year_month("ts").alias("month"), "user_id", *song).agg(F.count("*").alias("n"))
    months = heard.groupBy("month", "user_id").agg(F.sum("n").alias("month_plays"))
    known = song_records.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    artists = known.agg(F.collect_set("artist_id").alias("artist_ids"))
    parts = heard.join(months, ["month", "user_id"]).join(artists, song, "left")
    divided = parts.select(
        "month", "user_id", "n", (F.col("n") / F.col("month_plays") / F.greatest(F.size("artist_ids"), F.lit(1))).alias("part"),
        F.explode_outer("artist_ids").alias("artist_id"),
    )
    per_user = divided.groupBy("month", "artist_id", "user_id").agg(F.sum("n").alias("plays"), F.sum("part").alias("units"))
    return per_user.groupBy("month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("listeners"), F.sum("units").alias("units")
    )
