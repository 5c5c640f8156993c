"""Column expressions on hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from songlake.functions import columns as C
from songlake.operators import dimensions as D


def test_user_id_lenient_cast(spark):
    good = [("7", 7), (" 7 ", 7), ("+4", 4), ("-3", -3), ("12.7", 12), ("5.", 5), ("007", 7), ("\t8\n", 8)]
    bad = ["", "abc", "1e2", "1_0", ".5", "99999999999", " ", "1 2", None]
    rows = [(s,) for s, _ in good] + [(s,) for s in bad]
    got = dict(spark.createDataFrame(rows, "u string").select("u", C.user_id("u").alias("v")).collect())
    for s, v in good:
        assert got[s] == v, s
    for s in bad:
        assert got[s] is None, s


def _parts(spark, ts_values):
    df = spark.createDataFrame([(t,) for t in ts_values], "ts bigint")
    parts = C.time_parts(C.epoch_second("ts"))
    return {r["ts"]: r for r in df.select("ts", *[v.alias(k) for k, v in parts.items()]).collect()}


def test_calendar_parts_iso_week_and_sunday_first(spark):
    got = _parts(spark, [1546214400999, 1546128000000, 1999, -1500])
    a = got[1546214400999]
    assert (a.start_time, a.week, a.year, a.weekday, a.month, a.day, a.hour) == ("2018-12-31 00:00:00", 1, 2018, 2, 12, 31, 0)
    b = got[1546128000000]
    assert (b.start_time, b.week, b.year, b.weekday) == ("2018-12-30 00:00:00", 52, 2018, 1)
    assert got[1999].start_time == "1970-01-01 00:00:01"
    # The instant -1.5 s lies in the second that starts at -2 s.
    assert got[-1500].start_time == "1969-12-31 23:59:58"


def test_an_unknown_time_has_no_text(spark):
    assert _parts(spark, [None])[None].start_time is None


def test_calendar_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _parts(spark, [1541320200000, 1541323800000])
        assert got[1541320200000].start_time == "2018-11-04 08:30:00"
        assert got[1541323800000].start_time == "2018-11-04 09:30:00"
        d = spark.createDataFrame([(1541376000000 - 1,)], "ts bigint").select(C.utc_date("ts")).first()[0]
        assert d == dt.date(2018, 11, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_platform_and_region_rules(spark):
    rows = [
        (None, None),
        ("Mozilla (iPhone; Windows)", "City, ST"),
        ("X (Windows NT 10.0)", "A, B , CD "),
        ("X (Macintosh; Intel)", "NoComma"),
        ("X (X11; Linux x86_64)", ", "),
        ("curl/7", "a,b,"),
    ]
    df = spark.createDataFrame(rows, "ua string, loc string")
    got = df.select(C.platform("ua").alias("p"), C.region("loc").alias("r")).collect()
    assert [g.p for g in got] == ["Unknown", "iPhone", "Windows", "Mac", "Linux", "Other"]
    assert [g.r for g in got] == [None, "ST", "CD", None, "", ""]


def test_distinct_song_descriptions_treat_nulls_and_zeros_alike(spark):
    rows = [
        ("t1", None, float("nan")),
        ("t2", None, float("nan")),
        ("t3", "S1", 0.0),
        ("t4", "S1", -0.0),
    ]
    df = spark.createDataFrame(rows, "track_id string, song_id string, duration double").select(
        "track_id", "song_id", F.lit("x").alias("title"), F.lit("A").alias("artist_id"),
        F.lit(0).cast("long").alias("year"), "duration",
    )
    assert D.build_songs(df).count() == 2
    assert D.exact_row_dedupe(df).count() == 4
