"""The bucketed ordered scan against a brute-force scan, and sessions across hour buckets."""

import random

from pyspark.sql import functions as F

from songlake.operators import sequences as S
from songlake.operators.quality import duplicate_event_report
from songlake.operators.reports import peak_concurrent_plays
from tests.conftest import data_dir


def test_preceding_max_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for key in ["a", "b", None]:
        t = 0
        for _ in range(200):
            t += rnd.choice([0, 1, 50, 4_000_000, 90_000_000])
            rows.append((key, t, rnd.randint(0, 9), rnd.choice([None, rnd.randint(0, 100)])))
    df = spark.createDataFrame(rows, "k string, ts bigint, o int, v int")
    got = S.preceding_max(df, ["k"], ["ts", "o", "v"], F.col("v"), "m", null_keys=True).collect()
    inc = S.preceding_max(df, ["k"], ["ts", "o", "v"], F.col("v"), "m", inclusive=True, null_keys=True).collect()
    plain = S.preceding_max(df.where("k is not null"), ["k"], ["ts", "o", "v"], F.col("v"), "m").collect()
    fine = S.preceding_max(df, ["k"], ["ts", "o", "v"], F.col("v"), "m", null_keys=True, rows_per_bucket=2).collect()
    assert sorted(map(tuple, fine), key=repr) == sorted(map(tuple, got), key=repr)
    fine_inc = S.preceding_max(
        df, ["k"], ["ts", "o", "v"], F.col("v"), "m", inclusive=True, null_keys=True, rows_per_bucket=2
    ).collect()
    assert sorted(map(tuple, fine_inc), key=repr) == sorted(map(tuple, inc), key=repr)
    assert sorted(map(tuple, plain), key=repr) == sorted((tuple(r) for r in got if r.k is not None), key=repr)

    def brute(inclusive):
        out = {}
        for key in ["a", "b", None]:
            seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], -1 if r[3] is None else r[3]))
            best = None
            for r in seq:
                if inclusive:
                    order = (r[1], r[2], -1 if r[3] is None else r[3])
                    peers = [x[3] for x in seq if (x[1], x[2], -1 if x[3] is None else x[3]) <= order]
                    vals = [v for v in peers if v is not None]
                    out.setdefault((key, r[1], r[2], r[3]), []).append(max(vals) if vals else None)
                    continue
                out.setdefault((key, r[1], r[2], r[3]), []).append(best)
                if r[3] is not None:
                    best = r[3] if best is None else max(best, r[3])
        return out

    for result, inclusive in ((got, False), (inc, True)):
        want = brute(inclusive)
        have = {}
        for r in result:
            have.setdefault((r.k, r.ts, r.o, r.v), []).append(r.m)
        assert {k: sorted(v, key=str) for k, v in have.items()} == {k: sorted(v, key=str) for k, v in want.items()}


def test_sessions_split_only_on_long_gaps(spark):
    h = 3_600_000
    # Made-up events of one user: one session spanning three hour buckets, with a
    # gap of exactly 30 minutes inside it, then a gap of 35 minutes.
    m = 60_000
    ts = [0, 20 * m, 50 * m, 75 * m, 100 * m, 125 * m, 160 * m, 160 * m]
    rows = [(t, "7", "NextSong" if i % 2 == 0 else "Home") for i, t in enumerate(ts)]
    log = spark.createDataFrame(rows, "ts bigint, userId string, page string")
    got = sorted(tuple(r) for r in S.inactivity_sessions(log).collect())
    assert got == [(7, 0, 125 * m, 6, 3), (7, 160 * m, 160 * m, 2, 1)]
    assert h == 60 * m


def test_busy_keys_get_narrow_buckets(spark):
    rows = [("hot", i * 1000) for i in range(3600)] + [("cold", i * 600_000) for i in range(6)]
    df = spark.createDataFrame(rows, "k string, ts bigint")
    b = S.with_buckets(df, ["k"], rows_per_bucket=100)
    sizes = {r.k: r.n for r in b.groupBy("k", "_bucket").count().groupBy("k").agg(F.max("count").alias("n")).collect()}
    assert sizes["hot"] <= 101 and sizes["cold"] == 6


def test_busy_titles_are_paired_in_parts(spark):
    from collections import Counter

    from songlake.operators.dimensions import pair_titles

    played = spark.createDataFrame([(i, "busy") for i in range(40)] * 2 + [(1, "calm"), (2, "unknown"), (3, None)], "ts long, song string")
    songs = spark.createDataFrame([(f"S{i}", "busy", "A") for i in range(5)] + [("S9", "calm", None), ("S8", None, "B")], "song_id string, title string, artist_id string")
    titles = {"busy": [f"S{i}" for i in range(5)], "calm": ["S9"]}
    want = Counter((r.ts, s) for r in played.collect() for s in titles.get(r.song, [None]))
    got = pair_titles(played, songs, "left", together=50)
    assert Counter((r.ts, r.song_id) for r in got.collect()) == want
    known = Counter({pair: n for pair, n in want.items() if pair[1]})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = pair_titles(played, songs.hint("merge"), together=50).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter((r.ts, r.song_id) for r in parts) == known
    assert len({r.task for r in parts if r.song == "busy"}) > 1


def test_concurrent_plays_compare_digests_of_rows(spark, capsys):
    log = spark.read.parquet(str(data_dir() / "sf0.001" / "log_events.parquet"))
    peak_concurrent_plays(log).explain()
    exchanged = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(ts" in line]
    assert exchanged and all("_rest" in line and "userAgent" not in line for line in exchanged)
