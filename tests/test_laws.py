"""Laws between the forms of each job: a daily step from the stored previous
snapshot equals the one-pass backfill, reruns change nothing, a replay that
stops and resumes ends where a full replay does, and plans keep their shape."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cumulus.operators.activity import active_days, datelist_map_snapshot, datelist_map_step, pair_active_days
from cumulus.operators.growth import growth_backfill, growth_step
from cumulus.plans import films, matches, players, reduced_facts, web_activity
from cumulus.operators.arrays import hit_array_snapshot, hit_array_step
from cumulus.sources.tables import read_table
from oracle import data_dir, diff, rows_of_spark

D = dt.date


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def same(a, b):
    problem = diff(rows_of_spark(a), rows_of_spark(b.select(*a.columns)))
    assert problem is None, problem


def test_users_cumulated_step_equals_backfill_and_rerun_is_idempotent(spark, base):
    target = tempfile.mkdtemp(prefix="uc-")
    day = D(2023, 2, 1)
    first = web_activity.users_cumulated_step(spark, base, day, target=target)
    rows = rows_of_spark(first)
    again = web_activity.users_cumulated_step(spark, base, day, target=target)
    assert diff(rows_of_spark(again), rows) is None
    backfill = web_activity.users_cumulated_backfill(spark, base, end=day).where(F.col("date") == day)
    same(again, backfill)


def test_replay_stop_and_resume(spark, base):
    end = D(2023, 1, 12)
    target = tempfile.mkdtemp(prefix="replay-")
    web_activity.users_cumulated_replay(spark, base, end=end, target=target, stop_after=D(2023, 1, 5))
    resumed = web_activity.users_cumulated_replay(spark, base, end=end, target=target)
    full = web_activity.users_cumulated_replay(spark, base, end=end, target=tempfile.mkdtemp(prefix="replay-"))
    same(resumed, full)
    stored = spark.read.parquet(f"{target}/users_cumulated")
    backfill = web_activity.users_cumulated_backfill(spark, base, end=end)
    same(stored.select("user_id", "date", "dates_active"), backfill)


def test_growth_step_equals_backfill(spark, base):
    hits = read_table(spark, base, "web_events")
    day = D(2023, 2, 20)
    prev = growth_backfill(hits, ["user_id"], "event_time", D(2023, 1, 1), day - dt.timedelta(days=1),
                           emit=[day - dt.timedelta(days=1)])
    step = growth_step(prev, active_days(hits, ["user_id"], "event_time", day, day), ["user_id"], day)
    full = growth_backfill(hits, ["user_id"], "event_time", D(2023, 1, 1), day, emit=[day])
    same(step, full)


def test_browser_map_step_equals_snapshot(spark, base):
    pairs = pair_active_days(read_table(spark, base, "web_events"), read_table(spark, base, "devices"),
                             "device_id", "device_id", ["user_id"], "browser_type", "event_time",
                             D(2023, 1, 1), D(2023, 3, 31))
    day = D(2023, 3, 31)
    prev = datelist_map_snapshot(pairs, ["user_id"], "browser_type", day - dt.timedelta(days=1), "m")
    step = datelist_map_step(prev, pairs, ["user_id"], "browser_type", day, "m")
    same(step, datelist_map_snapshot(pairs, ["user_id"], "browser_type", day, "m"))


def test_players_step_equals_backfill(spark, base):
    snap = players.players_season_snapshot(spark, base, 2005, target=tempfile.mkdtemp(prefix="pl-"))
    full = players.players_backfill(spark, base, end=2010, target=tempfile.mkdtemp(prefix="pl-"))
    same(snap, full.where(F.col("current_season") == 2005))


def test_actors_step_equals_snapshot(spark, base):
    step = films.actors_year_snapshot(spark, base, 1995, target=tempfile.mkdtemp(prefix="ac-"))
    same(step, films.actors_snapshot(read_table(spark, base, "actor_films"), 1995))


def test_monthly_hits_step_equals_snapshot(spark, base):
    hits = read_table(spark, base, "web_events")
    day = D(2023, 3, 9)
    prev = hit_array_snapshot(hits, ["user_id"], "event_time", day - dt.timedelta(days=1))
    same(hit_array_step(prev, hits, ["user_id"], "event_time", day),
         hit_array_snapshot(hits, ["user_id"], "event_time", day))


def test_upsert_loads_equal_one_pass_arrays(spark, base):
    loaded = reduced_facts.array_metrics_upsert(
        spark, base, loads=[D(2023, 1, d) for d in (1, 2, 3, 2, 4, 4)], target=tempfile.mkdtemp(prefix="am-"))
    same(loaded, reduced_facts.metric_arrays(read_table(spark, base, "web_events"), D(2023, 1, 1), D(2023, 1, 4)))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_has_no_exchange(spark, base):
    plan = _plan(matches.match_bucketed_tables(spark, base, target=tempfile.mkdtemp(prefix="mb-")))
    assert "Exchange" not in plan
    assert "BroadcastHashJoin" not in plan


def test_bitmaps_and_ratios_add_no_shuffle_beyond_the_snapshot(spark, base):
    plan = _plan(web_activity.user_datelist_bits(spark, base))
    assert plan.count("Exchange") == 2  # the distinct (user, day) and the per-user gather
    assert "Join" not in plan


def test_only_user_functions_run_python(spark, base):
    for job in (web_activity.retention_curve_job, web_activity.user_date_spine, players.players_backfill):
        plan = _plan(job(spark, base) if job is not players.players_backfill
                     else players.players_snapshots(read_table(spark, base, "player_seasons"), 2022))
        assert "EvalPython" not in plan


def test_actor_history_incremental_equals_backfill(spark, base):
    from cumulus.operators.dimensions import scd2_backfill, scd2_incremental
    films_df = read_table(spark, base, "actor_films")
    tracked = ["quality_class", "is_active"]

    def history(end):
        return scd2_backfill(films.actor_yearly_states(films_df, end), ["actorid"], "current_year", tracked,
                             "start_year", "end_year", "current_year", end)
    snapshot = films.actor_yearly_states(films_df, 2022).where(F.col("current_year") == 2022)
    step = scd2_incremental(history(2021), snapshot, ["actorid"], 2022, tracked,
                            "start_year", "end_year", "current_year")
    same(step.select(*films.SCD_COLUMNS), history(2022).select(*films.SCD_COLUMNS))


def test_replaying_a_stored_day_again_changes_nothing(spark, base):
    target = tempfile.mkdtemp(prefix="uc-day-")
    hits = read_table(spark, base, "web_events")
    for day in (D(2023, 1, 1), D(2023, 1, 2), D(2023, 1, 3)):
        web_activity.users_cumulated_day(spark, hits, target, day)
    before = rows_of_spark(spark.read.parquet(target))
    web_activity.users_cumulated_day(spark, hits, target, D(2023, 1, 2))
    web_activity.users_cumulated_day(spark, hits, target, D(2023, 1, 3))
    assert diff(rows_of_spark(spark.read.parquet(target)), before) is None


def test_replay_reads_yesterday_in_place(spark, base):
    import hashlib

    from cumulus.operators.activity import datelist_step
    target = tempfile.mkdtemp(prefix="replay-plan-")
    web_activity.users_cumulated_replay(spark, base, end=D(2023, 1, 3), target=target, buckets=8)
    snapshots = f"{target}/users_cumulated"
    table = "users_cumulated_" + hashlib.sha1(snapshots.encode()).hexdigest()[:16]
    prev = spark.table(table).where(F.col("date") == F.lit(D(2023, 1, 3)))
    today = spark.createDataFrame([(1,)], "user_id bigint")
    plan = _plan(datelist_step(prev, today, ["user_id"], D(2023, 1, 4)))
    assert "Bucketed: true" in plan or "SelectedBucketsCount" in plan
    assert plan.count("Exchange") == 1  # only the day's active users move


def test_upsert_reads_the_stored_month_in_place(spark, base):
    from cumulus.operators.arrays import upsert_day_arrays
    from cumulus.sources.sinks import read_latest_version

    target = tempfile.mkdtemp(prefix="am-plan-")
    reduced_facts.array_metrics_upsert(spark, base, loads=[D(2023, 1, 1), D(2023, 1, 2)], target=target,
                                       buckets=8)
    month = f"{target}/month=2023-01-01"
    current = read_latest_version(spark, month, reduced_facts.METRIC_SCHEMA, bucket_by="user_id")
    day_values = (read_table(spark, base, "web_events").where(F.col("user_id").isNotNull())
                  .where(F.to_date("event_time") == F.lit(D(2023, 1, 3)))
                  .groupBy("user_id").agg(F.count(F.lit(1)).alias("value")))
    plan = _plan(upsert_day_arrays(current, day_values, ["user_id"], D(2023, 1, 3),
                                   {"metric_array": "value"}, "float", match={"metric_name": "site_hits"}))
    assert plan.count("Exchange") == 1  # the day's values only; the stored month is read in place
