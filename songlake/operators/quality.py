"""Data-quality reports over the parsed feeds: profiles, duplicates, conflicts and likely misspellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlake.functions import columns as C
from songlake.operators.dimensions import plays


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, blank strings and exact distinct non-NULL values.

    NULL and blank counts come from one plain aggregation. Distinct counts come
    from one narrow unpivot of (column, value) pairs, each value kept in a slot
    of its own type so equality is that of the column's type; duplicates are
    dropped map-side before the shuffle. This avoids one wide copy of every
    row per distinct count.
    """
    fields = df.schema.fields
    counts = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        counts.append(F.count(c).alias(f"_n{i}"))
        blank = F.count(F.when(c.rlike(r"^\s*$"), F.lit(1))) if isinstance(f.dataType, T.StringType) else F.lit(0)
        counts.append(blank.cast("long").alias(f"_b{i}"))
    stats = df.agg(*counts).select(
        F.col("_rows").alias("row_count"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("idx"),
                        (F.col("_rows") - F.col(f"_n{i}")).alias("null_count"),
                        F.col(f"_b{i}").alias("blank_count"),
                    )
                    for i in range(len(fields))
                ]
            )
        ).alias("p"),
    ).select("row_count", "p.*")

    slots = {"s": T.StringType(), "d": T.DoubleType(), "l": T.LongType()}

    def slot_of(dt):
        if isinstance(dt, T.StringType):
            return "s"
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            return "d"
        if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return "l"
        return "s"

    def cell(i, f):
        c = F.col(f"`{f.name}`")
        slot = slot_of(f.dataType)
        vals = {k: (c.cast(t) if k == slot else F.lit(None).cast(t)) for k, t in slots.items()}
        return F.struct(F.lit(i).alias("idx"), *[v.alias(k) for k, v in vals.items()])

    pairs = df.select(F.explode(F.array(*[cell(i, f) for i, f in enumerate(fields)])).alias("v")).select("v.*")
    present = pairs.where(F.col("s").isNotNull() | F.col("d").isNotNull() | F.col("l").isNotNull())
    distinct = present.distinct().groupBy("idx").agg(F.count(F.lit(1)).alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "idx int, column_name string")
    return (
        stats.join(names, "idx")
        .join(distinct, "idx", "left")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
            "blank_count",
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        )
    )


def feed_quality_report(song_records: DataFrame, log: DataFrame) -> DataFrame:
    return column_profile(song_records, "song_records").unionByName(column_profile(log, "log_events"))


def duplicate_event_report(log: DataFrame) -> DataFrame:
    """Log events delivered more than once: one row per group of identical rows."""
    shown = ["ts", "userId", "sessionId", "itemInSession", "page"]
    return (
        C.comparable(log, shown)
        .groupBy(*shown, "_rest")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*shown, "copies")
    )


ARTIST_DESCRIPTION = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]


def artist_description_conflicts(song_records: DataFrame) -> DataFrame:
    """Artists whose records carry more than one description (NULLs equal, '' not NULL)."""
    per_desc = song_records.groupBy("artist_id", *ARTIST_DESCRIPTION).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_desc.groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("descriptions"), F.sum("n").alias("records"))
        .where(F.col("descriptions") > 1)
        .select("artist_id", "descriptions", F.col("records").cast("long").alias("records"))
    )


def _shared_pieces(text: str, within: int) -> tuple[F.Column, F.Column]:
    """Keys of a stored text's pieces, and of the pieces that a text at most ``within`` edits away can share with it.

    A text is cut into one piece more than there can be edits, so one piece
    stays whole. Another text is searched for it only at the places that the
    edits before and after the piece allow.
    """
    size, parts = f"char_length({text})", within + 1

    def place(n: str) -> tuple[str, str]:
        return f"CAST(i * {n} DIV {parts} AS INT)", f"CAST((i + 1) * {n} DIV {parts} - i * {n} DIV {parts} AS INT)"

    start, width = place(size)
    stored = f"transform(sequence(0, {within}), i -> struct({size} AS size, i AS part, substring({text}, {start} + 1, {width}) AS piece))"
    start, width = place("n")
    lowest = f"greatest({start} - i, {start} + {size} - n - ({within} - i), 0)"
    highest = f"least({start} + i, {start} + {size} - n + ({within} - i), {size} - {width})"
    places = f"filter(sequence({lowest}, greatest({highest}, {lowest})), at -> at <= {highest})"
    pieces = f"transform({places}, at -> struct(n AS size, i AS part, substring({text}, at + 1, {width}) AS piece))"
    lengths = f"sequence(greatest({size} - {within}, 1), {size} + {within})"
    searched = f"flatten(transform({lengths}, n -> flatten(transform(sequence(0, {within}), i -> {pieces}))))"
    return F.expr(stored), F.expr(searched)


def title_match_suggestions(log: DataFrame, song_records: DataFrame, within: int = 2) -> DataFrame:
    """The catalogue songs that a played title matching none may mean: those at the least edit distance, up to ``within``.

    The distance adds up the edits of title and artist name, without regard to
    case and surrounding white space. Only pairs that share a piece of text at
    about the same place are compared, which loses no near pair.
    """
    played = plays(log).where("song IS NOT NULL AND artist IS NOT NULL").groupBy("song", "artist").agg(F.count("*").alias("plays"))
    played = played.join(song_records.select(F.col("title").alias("song")), "song", "left_anti")
    known = song_records.select("title", "artist_name").where("title IS NOT NULL AND artist_name IS NOT NULL").distinct()

    def plain(title: str, artist: str) -> list[F.Column]:
        both = [F.lower(C.strip_blanks(c)) for c in (title, artist)]
        return [both[0].alias(f"{title}_plain"), both[1].alias(f"{artist}_plain"), F.concat_ws("\n", *both).alias("text")]

    stored, searched = _shared_pieces("text", within)
    left = played.select("*", *plain("song", "artist")).withColumn("key", F.explode(F.array_distinct(searched))).drop("text")
    right = known.select("*", *plain("title", "artist_name")).withColumn("key", F.explode(stored)).drop("text")
    pairs = left.select("*", "key.*").drop("key").join(right.select("*", "key.*").drop("key"), ["size", "part", "piece"])
    # Distances beyond the limit come as -1, without being worked out.
    edits = [F.levenshtein(f"{a}_plain", f"{b}_plain", within) for a, b in (("song", "title"), ("artist", "artist_name"))]
    near = pairs.withColumns({"a": edits[0], "b": edits[1]}).where(f"a >= 0 AND b >= 0 AND a + b <= {int(within)}")
    near = near.select("song", "artist", "title", "artist_name", (F.col("a") + F.col("b")).alias("distance"), "plays").distinct()
    least = F.min("distance").over(Window.partitionBy("song", "artist"))
    return near.withColumn("least", least).where("distance = least").drop("least").select(
        "song", "artist", "title", "artist_name", "distance", "plays"
    )
