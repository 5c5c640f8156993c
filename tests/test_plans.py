"""Physical plans: filters reach the scan, columns are pruned, no cartesian products or Python in core jobs."""

from songlake.plans import reports
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_columns_reach_the_scan(spark):
    plan = _plan(reports.top_songs(spark, str(data_dir() / "sf0.01")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong), IsNotNull(song)]" in plan
    assert "ReadSchema: struct<userId:string,page:string,song:string>" in plan


def test_core_jobs_have_no_cartesian_product_or_python(spark):
    root = str(data_dir() / "sf0.01")
    for name in ["songplays_fact", "users_dimension", "time_dimension", "inactivity_sessions", "next_song_transitions",
                 "co_listened_songs", "daily_active_users", "churned_users", "upgrade_conversion_time"]:
        plan = _plan(getattr(reports, name)(spark, root))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name
