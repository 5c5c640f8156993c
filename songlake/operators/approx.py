"""Approximate answers with bounded memory: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.functions import columns as C
from songlake.operators.dimensions import plays


def approx_distinct_listeners(log: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct known listeners per played title, from an HLL sketch per title.

    The sketch keeps exact hash coupons while a title has few listeners, so
    small counts are not distorted by register collisions, and switches to
    ``2**lg_k`` registers (relative error about 1.6% at 12) as it grows;
    sketches merge map-side, so a hot title never gathers its rows.
    """
    p = plays(log).where(F.col("song").isNotNull()).select("song", C.user_id("userId").alias("user_id"))
    est = p.groupBy("song").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("n"))
    return est.select("song", F.col("n").cast("double").alias("listeners"))


def approx_daily_active_users(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct known users per UTC date, from an HLL sketch per day (error about 0.8%)."""
    rows = log.select(C.utc_date("ts").alias("date"), C.user_id("userId").alias("user_id")).where(
        F.col("user_id").isNotNull()
    )
    est = rows.groupBy("date").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("n"))
    return est.select("date", F.col("n").cast("double").alias("active_users"))


def approx_session_length_quantiles(
    log: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of events per (user, app session); rank error at most 1/accuracy."""
    sessions = log.groupBy(C.user_id("userId").alias("user_id"), "sessionId").agg(F.count(F.lit(1)).alias("events"))
    q = sessions.agg(F.percentile_approx("events", list(quantiles), accuracy).alias("q"))
    return q.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.col("q").alias("events"))
        ).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.events").cast("double").alias("events"))


def approx_heavy_songs(log: DataFrame, share: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Titles with at least ``share`` of plays, found in one pass with bounded memory per task.

    Spark's frequent-items sketch is off by at most 3.5 times all plays over
    its size, which is chosen to keep that within ``error``. Reporting estimates
    of at least ``(share - error)`` of all plays keeps every title with
    ``share`` of them and none below ``share - 2 * error``.
    """
    tracked, most = math.ceil(4 / error), math.ceil(1 / (share - 2 * error))
    p = plays(log).where(F.col("song").isNotNull())
    found = p.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(song, {most}, {tracked})").alias("top"))
    heavy = found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= (share - error) * F.col("total"))
    return heavy.select(F.col("t.item").alias("song"), F.col("t.count").cast("double").alias("est_plays"))
