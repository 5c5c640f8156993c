"""Sketches against exact answers, the graph rank against a dense solve, and the models' contracts."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from songlake.functions import columns as C
from songlake.plans import reports
from tests.conftest import data_dir
from tests.compare import duck


def _root(sf="sf0.01"):
    return str(data_dir() / sf)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_distinct_estimates_within_bounds(spark, sf):
    log = spark.read.parquet(f"{_root(sf)}/log_events.parquet").withColumn("user_id", C.user_id("userId"))
    exact = dict(
        log.where(C.is_play("page") & F.col("song").isNotNull()).groupBy("song").agg(F.countDistinct("user_id")).collect()
    )
    est = dict(reports.approx_distinct_listeners(spark, _root(sf)).collect())
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= 0.10 * exact[s] for s in exact)
    daily = dict(
        log.where(F.col("user_id").isNotNull()).groupBy(C.utc_date("ts")).agg(F.countDistinct("user_id")).collect()
    )
    dest = dict(reports.approx_daily_active_users(spark, _root(sf)).collect())
    assert set(dest) == set(daily)
    assert all(abs(dest[d] - daily[d]) <= 0.05 * daily[d] for d in daily)


def test_session_length_quantiles_rank_condition(spark):
    log = spark.read.parquet(f"{_root()}/log_events.parquet")
    counts = sorted(
        r[0] for r in log.groupBy(C.user_id("userId"), "sessionId").count().select("count").collect()
    )
    n = len(counts)
    for q, v in reports.approx_session_length_quantiles(spark, _root()).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (q, v)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_heavy_songs_bounds(spark, sf):
    log = spark.read.parquet(f"{_root(sf)}/log_events.parquet")
    p = log.where(C.is_play("page") & F.col("song").isNotNull())
    n = p.count()
    exact = dict(p.groupBy("song").count().collect())
    got = dict(reports.approx_heavy_songs(spark, _root(sf)).collect())
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.005 * n for s in got)
    assert all(abs(got[s] - exact[s]) <= 0.005 * n for s in got)


def test_transition_rank_matches_dense_solve(spark):
    from pathlib import Path

    root = data_dir() / "sf0.01"
    text = (Path(reports.__file__).parent / "sql" / "next_song_transitions.sql").read_text()
    edges = duck(root).sql(text).fetchall()
    names = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {s: i for i, s in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b, t, _ in edges:
        w[idx[a], idx[b]] += t
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        if out[i] > 0:
            m[:, i] = w[i] / out[i]
    dangling = (out == 0).astype(float)
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    got = dict(reports.song_rank_by_transitions(spark, str(root)).collect())
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[s] - r[idx[s]]) for s in names) < 1e-10


def test_listener_clusters_cover_every_user_once(spark):
    rows = reports.listener_clusters(spark, _root()).collect()
    users = [r.user_id for r in rows]
    assert len(users) == len(set(users)) > 0
    assert {r.cluster for r in rows} <= set(range(5))


@pytest.mark.parametrize("sf", ["sf0.1"])
def test_churn_model_separates_later_cancellations(spark, sf):
    root = _root(sf)
    scores = reports.churn_prediction(spark, root)
    log = spark.read.parquet(f"{root}/log_events.parquet").withColumn("user_id", C.user_id("userId"))
    later = (
        log.where((F.col("page") == "Cancellation Confirmation") & (F.col("ts") >= 1546300800000))
        .select("user_id").distinct().withColumn("label", F.lit(1.0))
    )
    labelled = scores.join(later, "user_id", "left").fillna(0.0, ["label"])
    assert labelled.where("churn_probability < 0 or churn_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.65


def test_rank_vector_is_not_broadcast(spark, monkeypatch):
    from songlake.operators import graph

    asked = []
    monkeypatch.setattr(graph.F, "broadcast", lambda df: asked.append(df) or df)
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("b", "c", 1.0)], "src string, dst string, weight double")
    rank = dict(graph.stationary_rank(edges).collect())
    assert not asked and abs(sum(rank.values()) - 1) < 1e-9
    assert rank["b"] > rank["a"] and abs(rank["a"] - rank["c"]) < 1e-9
