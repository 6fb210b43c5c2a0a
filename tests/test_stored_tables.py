"""Jobs on tables that already exist: steps after backfills, extended replays, refreshes."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from oracle import data_dir, diff, rows_of_spark
from pyspark.sql import functions as F

from cumulus.operators.activity import datelist_step
from cumulus.plans import engagement, films, graph, layouts, metric_changes, players, reduced_facts, web_activity
from cumulus.sources.sinks import open_snapshot_table, write_version

D = dt.date


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def same(a, b):
    problem = diff(rows_of_spark(a), rows_of_spark(b.select(*a.columns)))
    assert problem is None, problem


def new_dir():
    return tempfile.mkdtemp(prefix="stored-")


@pytest.mark.parametrize("buckets", [1, 4])
def test_a_daily_step_can_follow_a_backfill(spark, base, buckets):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        day, eve = D(2023, 1, 9), D(2023, 1, 8)
        for backfill, step in ((web_activity.users_cumulated_backfill, web_activity.users_cumulated_step),
                               (web_activity.growth_accounting_backfill, web_activity.growth_accounting_step)):
            target = new_dir()
            backfill(spark, base, end=eve, target=target, buckets=buckets)
            same(step(spark, base, day, target=target), backfill(spark, base, end=day).where(F.col("date") == day))
        target = new_dir()
        players.players_backfill(spark, base, end=2001, target=target, buckets=buckets)
        same(players.players_season_snapshot(spark, base, 2002, target=target),
             players.players_backfill(spark, base, end=2002).where("current_season = 2002"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_replay_can_be_extended(spark, base):
    target, end = new_dir(), D(2023, 1, 6)
    web_activity.users_cumulated_replay(spark, base, end=D(2023, 1, 3), target=target)
    os.makedirs(f"{target}/_active_days/left-behind/day=2023-01-05")  # as a run leaves it that stopped while staging
    same(web_activity.users_cumulated_replay(spark, base, end=end, target=target),
         web_activity.users_cumulated_backfill(spark, base, end=end).where(F.col("date") == end))


def test_a_refresh_replaces_the_graph(spark, base):
    target, other = new_dir(), new_dir()
    for name in ("games", "game_details"):
        shutil.copyfile(f"{base}/{name}.parquet", f"{other}/{name}.parquet")
    spark.read.parquet(f"{base}/teams.parquet").where("team_id % 2 = 0").write.parquet(f"{other}/teams.parquet")
    graph.graph_build(spark, base, target)
    second = graph.graph_build(spark, other, target)
    same(second, graph.graph_build(spark, other))
    assert graph.graph_edges(spark, target).count() > 0


def test_loads_drop_only_the_versions_they_replaced_themselves(spark, base):
    target, days = new_dir(), [D(2023, 1, d) for d in (1, 2, 3, 2)]

    def versions():
        return sorted(d for d in os.listdir(f"{target}/month=2023-01-01") if d.startswith("v="))
    reduced_facts.array_metrics_upsert(spark, base, loads=days[:1], target=target)
    table = reduced_facts.array_metrics_upsert(spark, base, loads=days[1:], target=target)
    assert versions() == ["v=0", "v=2", "v=3"]
    same(table, reduced_facts.metric_arrays(spark.read.parquet(f"{base}/web_events.parquet"), days[0], days[2]))


def test_length_report_finds_a_short_array(spark, base):
    target = new_dir()
    rows = [(1, D(2023, 1, 1), "m", [1.0, 0.0, 2.0]), (2, D(2023, 1, 1), "m", [1.0])]
    write_version(spark, spark.createDataFrame(rows, reduced_facts.METRIC_SCHEMA), f"{target}/month=2023-01-01", bucket_by="user_id")
    assert reduced_facts.array_metric_lengths(spark, base, target=target).count() == 2


def test_daily_date_jobs_equal_their_one_pass_forms(spark, base):
    for step, whole in ((web_activity.host_cumulated_step, web_activity.host_cumulated),):
        target = new_dir()
        whole(spark, base, D(2023, 1, 7), target=target)
        same(step(spark, base, D(2023, 1, 8), target=target), whole(spark, base, D(2023, 1, 8)))
        same(step(spark, base, D(2023, 1, 8)), whole(spark, base, D(2023, 1, 8)))

    def flat(df):
        return df.select("user_id", F.explode("device_activity_datelist").alias("browser", "days"))
    same(flat(web_activity.user_devices_cumulated_step(spark, base, D(2023, 1, 8))), flat(web_activity.user_devices_cumulated(spark, base, D(2023, 1, 8))))


def test_actor_history_advances_from_its_stored_version(spark, base):
    same(films.actors_history_incremental(spark, base), films.actors_history_scd(spark, base))


def test_dated_copy_has_few_files_a_day(spark, base):
    target = new_dir()
    events = spark.read.parquet(f"{base}/web_events.parquet").repartition(16)
    layouts.write_events_by_date(events, target, files_per_date=2)
    days = [d for d in os.listdir(target) if d.startswith("event_date=")]
    assert days and max(len([f for f in os.listdir(f"{target}/{d}") if f.endswith(".parquet")]) for d in days) <= 2


def test_rolling_users_equal_a_plain_count(spark, base):
    hits = spark.read.parquet(f"{base}/web_events.parquet").select("host", "user_id", F.to_date("event_time").alias("d")).dropna().distinct().toPandas()
    got = engagement.rolling_active_users(spark, base).toPandas()
    for day in (D(2023, 1, 1), D(2023, 1, 20), D(2023, 3, 31)):
        for host in [None, hits["host"].iloc[0]]:
            own = hits if host is None else hits[hits["host"] == host]
            row = got[(got["date"] == day) & (got["host"].isna() if host is None else got["host"] == host)].iloc[0]
            for name, size in engagement.WINDOWS.items():
                assert row[name] == own[(own["d"] <= day) & (own["d"] > day - dt.timedelta(days=size))]["user_id"].nunique()


def test_signups_count_once_in_each_column(spark, base):
    got = engagement.signup_channel_attribution(spark, base).toPandas()
    users = spark.read.parquet(f"{base}/web_events.parquet").where("url = '/signup'").agg(F.count_distinct("user_id")).first()[0]
    assert got["first_touch_signups"].sum() == got["last_touch_signups"].sum() == users


def test_box_scores_are_neither_dropped_nor_doubled_by_class(spark, base):
    scores = spark.read.parquet(f"{base}/game_details.parquet").distinct().where("pts is not null")
    games = spark.read.parquet(f"{base}/games.parquet").select("game_id").distinct()
    assert players.points_by_class_in_force(spark, base).agg(F.sum("appearances")).first()[0] == scores.join(games, "game_id").count()


def test_a_stopped_host_load_goes_on_after_its_last_version(spark, base):
    target, jan = new_dir(), D(2023, 1, 1)
    reduced_facts.host_activity_reduced(spark, base, last=D(2023, 1, 4), target=target)
    month = f"{target}/table/month={jan}"
    os.makedirs(f"{month}/v=99")  # a version whose write was cut off
    fifth = reduced_facts.host_daily_values(spark.read.parquet(f"{base}/web_events.parquet"), D(2023, 1, 3), D(2023, 1, 3)).drop("day")
    reduced_facts.load_host_day(spark, fifth, f"{target}/table", D(2023, 1, 3))  # loaded a second time

    def versions():
        return [name for name in os.listdir(month) if name.startswith("v=")]
    before = len(versions())
    table = reduced_facts.host_activity_reduced(spark, base, last=D(2023, 1, 6), target=target)
    same(table, reduced_facts.host_month_arrays(spark.read.parquet(f"{base}/web_events.parquet"), jan, D(2023, 1, 6)))
    assert len(versions()) == before + 2  # only the two days that were missing


def test_changes_over_a_base_read_like_one_table(spark):
    month = f"{new_dir()}/month=2023-01-01"

    def load(day, rows):
        metric_changes.store_day(spark, spark.createDataFrame(rows, "user_id bigint, value bigint"), month, D(2023, 1, day))

    def seen():
        return {r.user_id: r.metric_array for r in metric_changes.read_month(spark, month).collect()}
    load(1, [(1, 5), (2, 1)])
    load(3, [(1, 2), (3, 4)])
    rows = {1: [5, 0, 2], 2: [1, 0, 0], 3: [0, 0, 4]}
    assert seen() == rows
    metric_changes.compact_month(spark, month)
    assert seen() == rows
    load(1, [(1, 7)])  # loaded again: user 2 has no hits on that day after all
    load(2, [])
    assert seen() == {1: [7, 0, 2], 3: [0, 0, 4]}
    os.makedirs(f"{month}/base/v=9")  # a compaction that was cut off
    assert seen() == {1: [7, 0, 2], 3: [0, 0, 4]}
    metric_changes.compact_month(spark, month)
    assert seen() == {1: [7, 0, 2], 3: [0, 0, 4]}


def test_loaded_changes_equal_the_upserted_arrays(spark, base):
    last = D(2023, 1, 12)
    same(metric_changes.array_metrics_compaction(spark, base, last=last, compact_every=5),
         reduced_facts.metric_arrays(spark.read.parquet(f"{base}/web_events.parquet"), D(2023, 1, 1), last))


def test_buckets_split_in_two_without_a_shuffle_of_the_snapshot(spark, base):
    before, target, day = spark.conf.get("spark.sql.shuffle.partitions"), new_dir(), D(2023, 1, 20)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = web_activity.users_cumulated_bucket_growth(spark, base, day, target=target)
        same(got.drop("old_bucket", "bucket"), web_activity.users_cumulated_step(spark, base, day))
        assert got.where("bucket % 16 <> old_bucket OR bucket NOT BETWEEN 0 AND 31").count() == 0
        table = open_snapshot_table(spark, f"{target}/buckets=32", web_activity.USERS_CUMULATED_DDL, "date", "user_id", prefix="users_cumulated")
        today = spark.createDataFrame([(1,)], "user_id bigint")
        step = datelist_step(spark.table(table).where(F.col("date") == day), today, ["user_id"], D(2023, 1, 21))
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 2 and "Bucketed: true" in plan  # today's users: made distinct, then dealt to the 32 buckets
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
