"""Dimension builds and reports over the parsed feeds, one function per query.

Each function takes the session and the data root and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.operators import dimensions as D
from songlake.operators import reports as R
from songlake.operators import approx as AP
from songlake.operators import graph as G
from songlake.operators import quality as Q
from songlake.operators import sequences as S
from songlake.sources.lake import load_input


def _log(spark: SparkSession, root: str) -> DataFrame:
    return load_input(spark, root, "log_events")


def _songs(spark: SparkSession, root: str) -> DataFrame:
    return load_input(spark, root, "song_records")


# Dimensions and the fact, as the batch job builds them.
def songs_dimension(spark: SparkSession, root: str) -> DataFrame:
    return D.build_songs(_songs(spark, root))


def artists_dimension(spark: SparkSession, root: str) -> DataFrame:
    return D.build_artists(_songs(spark, root))


def users_dimension(spark: SparkSession, root: str) -> DataFrame:
    return D.build_users(_log(spark, root))


def time_dimension(spark: SparkSession, root: str) -> DataFrame:
    return D.build_time(_log(spark, root))


def songplays_fact(spark: SparkSession, root: str) -> DataFrame:
    return D.build_songplays(_log(spark, root), D.build_songs(_songs(spark, root)))


def exact_row_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return D.exact_row_dedupe(_songs(spark, root))


def play_song_match(spark: SparkSession, root: str) -> DataFrame:
    return D.play_song_match(_log(spark, root), D.build_songs(_songs(spark, root)))


def user_id_cast(spark: SparkSession, root: str) -> DataFrame:
    return D.user_id_cast(_log(spark, root))


# Dimensions at the grain their descriptions intend.
def unique_time_dimension(spark: SparkSession, root: str) -> DataFrame:
    return D.build_unique_time(_log(spark, root))


def unique_artists_dimension(spark: SparkSession, root: str) -> DataFrame:
    return D.build_unique_artists(_songs(spark, root))


def latest_user_dimension(spark: SparkSession, root: str) -> DataFrame:
    return D.build_latest_users(_log(spark, root))


def songplays_keep_unmatched(spark: SparkSession, root: str) -> DataFrame:
    return D.build_songplays_keep_unmatched(_log(spark, root), D.build_songs(_songs(spark, root)))


def songplays_strict_match(spark: SparkSession, root: str) -> DataFrame:
    return D.build_songplays_strict(_log(spark, root), _songs(spark, root))


# Reports.
def top_songs(spark: SparkSession, root: str) -> DataFrame:
    return R.top_played(_log(spark, root), "song")


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    return R.top_played(_log(spark, root), "artist")


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return R.plays_by_hour(_log(spark, root))


def plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return R.plays_by_weekday(_log(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_active_users(_log(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_active_users(_log(spark, root))


def level_play_share(spark: SparkSession, root: str) -> DataFrame:
    return R.level_play_share(_log(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.session_summary(_log(spark, root))


def user_listening_time(spark: SparkSession, root: str) -> DataFrame:
    return R.user_listening_time(_log(spark, root))


def artist_catalog_size(spark: SparkSession, root: str) -> DataFrame:
    return R.artist_catalog_size(_songs(spark, root))


def songs_per_year(spark: SparkSession, root: str) -> DataFrame:
    return R.songs_per_year(_songs(spark, root))


def plays_per_region(spark: SparkSession, root: str) -> DataFrame:
    return R.plays_per_region(_log(spark, root))


def plays_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return R.plays_by_platform(_log(spark, root))


def error_rate_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return R.error_rate_by_platform(_log(spark, root))


def first_play_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return R.first_play_cohorts(_log(spark, root))


def listener_retention_by_level(spark: SparkSession, root: str) -> DataFrame:
    return R.listener_retention_by_level(_log(spark, root))


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    return R.churned_users(_log(spark, root))


def upgrade_funnel(spark: SparkSession, root: str) -> DataFrame:
    return R.upgrade_funnel(_log(spark, root))


def unmatched_play_titles(spark: SparkSession, root: str) -> DataFrame:
    return R.unmatched_play_titles(_log(spark, root), _songs(spark, root))


def shared_title_report(spark: SparkSession, root: str) -> DataFrame:
    return R.shared_title_report(_songs(spark, root), _log(spark, root))


def artist_reach(spark: SparkSession, root: str) -> DataFrame:
    return R.artist_reach(_log(spark, root), _songs(spark, root))


# Sequences within users and sessions.
def inactivity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return S.inactivity_sessions(_log(spark, root))


def next_song_transitions(spark: SparkSession, root: str) -> DataFrame:
    return S.next_song_transitions(_log(spark, root))


def co_listened_songs(spark: SparkSession, root: str) -> DataFrame:
    return S.co_listened_songs(_log(spark, root))


def song_feedback(spark: SparkSession, root: str) -> DataFrame:
    return S.song_feedback(_log(spark, root))


def upgrade_conversion_time(spark: SparkSession, root: str) -> DataFrame:
    return S.upgrade_conversion_time(_log(spark, root))


def listening_streaks(spark: SparkSession, root: str) -> DataFrame:
    return S.listening_streaks(_log(spark, root))


# Data quality.
def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.feed_quality_report(_songs(spark, root), _log(spark, root))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_event_report(_log(spark, root))


def artist_description_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Q.artist_description_conflicts(_songs(spark, root))


# Approximate answers and graph scores.
def approx_distinct_listeners(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_distinct_listeners(_log(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_daily_active_users(_log(spark, root))


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_session_length_quantiles(_log(spark, root))


def approx_heavy_songs(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_heavy_songs(_log(spark, root))


def song_rank_by_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Stationary random-walk rank of songs over consecutive-play transitions."""
    t = S.next_song_transitions(_log(spark, root))
    edges = t.select(F.col("from_song").alias("src"), F.col("to_song").alias("dst"), F.col("transitions").cast("double").alias("weight"))
    return G.stationary_rank(edges).select(F.col("node").alias("song"), "rank")


# Models.
def song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    from songlake.operators import learning as ML

    return ML.recommend_songs(_log(spark, root), D.build_songs(_songs(spark, root)))


def listener_clusters(spark: SparkSession, root: str) -> DataFrame:
    from songlake.operators import learning as ML

    return ML.listener_clusters(_log(spark, root))


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability after 2019-01-01 for users active and not cancelled before it."""
    from songlake.operators import learning as ML

    return ML.churn_scores(_log(spark, root))


def artist_weekly_plays(spark: SparkSession, root: str) -> DataFrame:
    """Weekly plays and listeners per catalogue artist, attributing plays by strict match."""
    return R.artist_weekly_plays(_log(spark, root), _songs(spark, root))


def session_funnel_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Share of known-user app sessions reaching a play, a rating and an upgrade page, per platform."""
    return R.session_funnel_by_platform(_log(spark, root))


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """The most plays going on at once in each hour, for capacity planning."""
    return R.peak_concurrent_plays(_log(spark, root))


def artist_payout_shares(spark: SparkSession, root: str) -> DataFrame:
    """Monthly royalty shares per artist, one unit per paying listener."""
    return R.artist_payout_shares(_log(spark, root), _songs(spark, root))


def title_match_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue songs that misspelt played titles may mean."""
    return Q.title_match_suggestions(_log(spark, root), _songs(spark, root))


def churn_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Weekly features of every active user, with whether they cancel in the four weeks after."""
    from songlake.operators import learning as ML

    return ML.churn_training_table(_log(spark, root))
