"""Jobs that keep stored tables in step with a log: late arrivals, nightly releases; and walks over the player graph."""

import datetime as dt
import os
import tempfile
from collections import deque

import pytest
from oracle import data_dir, diff, rows_of_spark
from pyspark.sql import functions as F

from cumulus.operators.experiments import outcomes_by_window
from cumulus.operators.graph import link_distances
from cumulus.plans import hit_traffic, nightly, web_activity
from cumulus.plans.graph import player_separation
from cumulus.plans.reduced_facts import host_activity_reduced
from cumulus.streaming.decode import RAW_HIT_SCHEMA, decode_hits

D = dt.date


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def same(a, b):
    problem = diff(rows_of_spark(a), rows_of_spark(b.select(*a.columns)))
    assert problem is None, problem


def new_dir():
    return tempfile.mkdtemp(prefix="web-jobs-")


def distances(memberships, start):
    """Plain breadth-first search over (member, group) pairs."""
    found, waiting = {start: 0}, deque([start])
    while waiting:
        m = waiting.popleft()
        groups = {g for x, g in memberships if x == m}
        for other in {x for x, g in memberships if g in groups} - found.keys():
            found[other] = found[m] + 1
            waiting.append(other)
    return found


def test_walk_equals_a_plain_search(spark):
    rows = [(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (1, 13), (4, 14), (5, 14), (7, 20), (8, 20), (9, None), (1, 10)]
    df = spark.createDataFrame(rows, "m int, g int")
    got = {r.m: r.links for r in link_distances(df, "m", ["g"], df.where("m = 1"), new_dir()).collect()}
    assert got == distances([r for r in rows if r[1]], 1) == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4}


def test_players_are_as_far_apart_as_a_plain_search_says(spark, base):
    scores = spark.read.parquet(f"{base}/game_details.parquet").select("player_id", "game_id", "team_id").distinct().toPandas()
    games = scores.groupby("player_id")["game_id"].nunique()
    members = {}
    for p, g, t in scores.itertuples(index=False):
        members.setdefault((g, t), set()).add(p)
    found, newest = {}, {min(games[games == games.max()].index)}
    while newest:
        found |= dict.fromkeys(newest, len(set(found.values())))
        newest = set().union(*[m for m in members.values() if m & newest]) - found.keys()
    got = player_separation(spark, base).collect()
    assert len(got) == len(games) and {r.player_id: r.links for r in got if r.links is not None} == found


def message(offset, received, event_time, host="a"):
    # Made-up hits: only the host and the event time matter here.
    value = f'{{"host": "{host}", "event_time": "{event_time}"}}' if event_time else "{cut off"
    return 0, offset, received, value


def test_late_and_redelivered_hits_restate_their_own_day(spark):
    day1, day2, day3 = (dt.datetime(2023, 1, n, 12) for n in (1, 2, 3))
    rows = [message(1, day1, "2023-01-01T10:00:00.000Z"), message(2, day1, None), message(3, day1, "2023-01-01T11:00:00.000Z"),
            message(4, day2, "2023-01-02T09:00:00.000Z"), message(5, day2, "2023-01-01T10:00:00.000Z"),  # the first one again
            message(6, day3, "2023-01-01T23:00:00.000Z"), message(7, day3, "not-a-time"), message(8, day3, "2023-01-03T01:00:00.000Z", "b")]
    raw, target = spark.createDataFrame(rows, RAW_HIT_SCHEMA), new_dir()

    def files(day):
        folder = f"{target}/traffic/event_date={day}"
        return sorted(os.listdir(folder)) if os.path.isdir(folder) else None

    assert hit_traffic.load_arrival_day(spark, raw, target, D(2023, 1, 1)) == [D(2023, 1, 1)]
    assert hit_traffic.load_arrival_day(spark, raw, target, D(2023, 1, 2)) == [D(2023, 1, 1), D(2023, 1, 2)]
    kept = files("2023-01-02")
    for _ in range(2):  # loading a day again changes nothing
        assert hit_traffic.load_arrival_day(spark, raw, target, D(2023, 1, 3)) == [D(2023, 1, 1), D(2023, 1, 3)]
        assert files("2023-01-02") == kept
        got = sorted(tuple(r) for r in spark.read.parquet(f"{target}/traffic").select(*hit_traffic.TRAFFIC_COLUMNS).collect())
        assert got == [(D(2023, 1, 1), "a", 3, 1, D(2023, 1, 3)), (D(2023, 1, 2), "a", 1, 0, D(2023, 1, 2)), (D(2023, 1, 3), "b", 1, 0, D(2023, 1, 3))]
    assert hit_traffic.quarantined_messages(spark, target).count() == 2


def test_traffic_equals_one_count_of_the_whole_log(spark, base):
    raw = spark.read.parquet(f"{base}/raw_hits.parquet")
    values = raw.groupBy("value").agg(F.min("received_at").alias("received_at"), F.min("topic_partition").alias("topic_partition"),
                                      F.min("msg_offset").alias("msg_offset"))
    hits = decode_hits(values, keep_received=True).where("event_timestamp IS NOT NULL").select(
        F.to_date("event_timestamp").alias("event_date"), "host", F.to_date("received_at").alias("arrived"))
    same(hit_traffic.daily_hits_late_restatement(spark, base), hits.groupBy("event_date", "host").agg(
        F.count("*").alias("num_hits"), F.count_if(F.col("arrived") > F.col("event_date")).alias("late_hits"), F.max("arrived").alias("last_load_date")))


def test_nightly_tables_equal_the_single_jobs(spark, base):
    root, day = new_dir(), D(2023, 2, 2)
    first = nightly.nightly_web_warehouse_run(spark, base, day, target=root).collect()
    tables = nightly.read_release(spark, root, day)
    same(tables["users_cumulated"], web_activity.users_cumulated_step(spark, base, day))
    same(tables["hosts_cumulated"], web_activity.host_cumulated(spark, base, day))
    same(tables["users_growth_accounting"], web_activity.growth_accounting_step(spark, base, day))
    same(tables["host_activity_reduced"], host_activity_reduced(spark, base, D(2023, 2, 1), day))
    devices = web_activity.user_devices_cumulated(spark, base, day)
    flat = ["user_id", F.explode("device_activity_datelist").alias("browser", "days")]
    same(tables["user_devices_cumulated"].select(*flat), devices.select(*flat))
    assert sorted(nightly.nightly_web_warehouse_run(spark, base, day, target=root).collect()) == sorted(first)


def test_a_bad_key_in_one_table_publishes_none(spark, base, monkeypatch):
    root, day = new_dir(), D(2023, 1, 5)
    hits, devices = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("web_events", "devices"))
    nightly.load_web_day(spark, hits, devices, root, day)
    before = {name: sorted(t.inputFiles()) for name, t in nightly.read_release(spark, root, day).items()}

    step = nightly.next_state

    def repeat_a_host(*args):
        tables = step(*args)
        return tables | {"hosts_cumulated": tables["hosts_cumulated"].unionByName(tables["hosts_cumulated"].limit(1))}
    monkeypatch.setattr(nightly, "next_state", repeat_a_host)
    with pytest.raises(nightly.FailedCheck, match="hosts_cumulated"):
        nightly.load_web_day(spark, hits, devices, root, day)
    assert {name: sorted(t.inputFiles()) for name, t in nightly.read_release(spark, root, day).items()} == before


def test_outcomes_count_from_each_units_own_first_day(spark):
    cells = spark.createDataFrame([(1, "x"), (2, "x"), (3, "x"), (4, "y")], "u int, variant string")
    day = [dt.datetime(2023, 1, n) for n in range(1, 32)]
    events = spark.createDataFrame([(1, day[0], "a"), (1, day[2], "buy"), (1, day[2], "buy"),  # buys on its day 2
                                    (2, day[9], "a"), (2, day[10], "buy"),  # too early for the late window
                                    (3, day[4], "buy"),  # silent after its first day
                                    (4, day[28], "buy"), (None, day[0], "buy")], "u int, t timestamp_ntz, url string")  # unit 4 isn't through yet
    got = outcomes_by_window(cells, events, "u", "t", {"early": (0, 0, F.col("url") == "buy"), "late": (2, 5, F.col("url") == "buy")}, D(2023, 1, 31))
    assert [tuple(r) for r in got.collect()] == [("x", 3, 1, pytest.approx(1 / 3), 1, pytest.approx(1 / 3))]
