"""Jobs that change stored tables afterwards (late seasons, erased users), and reports checked by hand."""

import datetime as dt
import os
import tempfile
from collections import Counter

from oracle import diff, rows_of_spark

from cumulus.operators.analytics import visit_moves
from cumulus.operators.checks import daily_metrics, flag_breaks
from cumulus.plans.erasure import erase_users
from cumulus.plans.matches import match_explorer, match_monthly_dashboard
from cumulus.plans.players import LAST_SEASON, SCD_COLUMNS, SNAPSHOT_DDL, players_scd, players_snapshots, restate_players
from cumulus.plans.reduced_facts import monthly_site_hits_backfill, monthly_site_hits_step
from cumulus.sources.sinks import backfill_snapshot_table, create_table, overwrite_table, read_period, write_sorted, write_version

FACTS = ("player_name string, season int, height string, college string, country string, draft_year string, "
         "draft_round string, draft_number string, pts float, ast float, reb float, weight int")


def same(a, b):
    problem = diff(rows_of_spark(a), rows_of_spark(b.select(*a.columns)))
    assert problem is None, problem


def new_dir():
    return tempfile.mkdtemp(prefix="changes-")


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_late_season_restates_only_its_players_and_later_snapshots(spark):
    def row(name, season, pts):
        return name, season, "6-1", None, "x", None, None, None, float(pts), 1.0, 1.0, 80

    late = [row("gap", 2010, 25), row("only", 2010, 3), row("same", 2010, 12)]
    on_time = [row("gap", 2009, 5), row("gap", 2011, 5), row("same", 2009, 12), row("other", 2008, 22), row("other", 2020, 1)]
    facts, before = spark.createDataFrame(on_time + late, FACTS), spark.createDataFrame(on_time, FACTS)
    snapshots, history = new_dir() + "/players", new_dir() + "/scd"
    table = backfill_snapshot_table(spark, players_snapshots(before, LAST_SEASON), snapshots, SNAPSHOT_DDL, "current_season", "player_name", prefix="players")
    write_version(spark, players_scd(spark.table(table), LAST_SEASON).select(*SCD_COLUMNS), history)
    early = {f: t for f, t in files(snapshots).items() if int(f.split("current_season=")[1][:4]) < 2010}

    restated = restate_players(spark, facts, snapshots, history, 2010)
    same(restated.drop("is_restated"), players_scd(players_snapshots(facts, LAST_SEASON), LAST_SEASON))
    same(spark.table(table), players_snapshots(facts, LAST_SEASON))
    assert early and early.items() <= files(snapshots).items()
    changed = {(r.player_name, r.start_season): r.is_restated for r in restated.collect()}
    assert changed == {("gap", 2009): False, ("gap", 2010): True, ("gap", 2011): False, ("gap", 2012): False, ("only", 2010): True,
                       ("only", 2011): True, ("same", 2009): True, ("same", 2011): True, ("other", 2008): False,
                       ("other", 2009): False, ("other", 2020): False, ("other", 2021): False}
    again = restate_players(spark, facts, snapshots, history, 2010)
    assert not again.where("is_restated").count()
    same(again.drop("is_restated"), restated.drop("is_restated"))


def test_erased_users_are_gone_from_every_date(spark):
    day = [dt.date(2023, 1, n) for n in range(1, 5)]
    rows = [(1, "a", day[0]), (1, "a", day[0]), (2, "b", day[1]), (1, "c", day[1]), (None, "d", day[1]), (2, "e", day[2]), (None, "f", day[3]), (1, "g", day[3])]
    table, path = f"erase_{os.urandom(4).hex()}", new_dir()
    create_table(spark, table, "user_id bigint, url string, date date", path, ["date"], bucket_by="user_id", buckets=4)
    overwrite_table(spark, spark.createDataFrame(rows, "user_id bigint, url string, date date"), table)
    untouched = {f: t for f, t in files(path).items() if "date=2023-01-03" in f}
    users = spark.createDataFrame([(1,), (1,), (9,)], "user_id bigint")
    report = erase_users(spark, {"hits": (table, "date")}, users)
    assert sorted(map(tuple, report.collect())) == [("hits", day[0], 2, 0), ("hits", day[1], 1, 2), ("hits", day[2], 0, 1), ("hits", day[3], 1, 1)]
    assert sorted(r.url for r in spark.table(table).collect()) == ["b", "d", "e", "f"]
    assert untouched and untouched.items() <= files(path).items() and not any("date=2023-01-01" in f for f in files(path))
    assert not erase_users(spark, {"hits": (table, "date")}, users).where("num_erased > 0").count()


def test_monthly_snapshots_in_one_pass_equal_the_daily_job(spark):
    at = dt.datetime
    hits = [(1, at(2023, 1, 30, 5)), (1, at(2023, 1, 30, 6)), (1, at(2023, 2, 2)), (2, at(2023, 2, 3, 23)), (None, at(2023, 2, 1)), (3, at(2023, 2, 5))]
    base = new_dir()
    df = spark.createDataFrame(hits, "user_id bigint, event_time timestamp_ntz")
    df.write.parquet(f"{base}/web_events.parquet")
    table = monthly_site_hits_backfill(spark, df, new_dir() + "/monthly", dt.date(2023, 1, 1), dt.date(2023, 2, 4))
    for day in (dt.date(2023, 1, 31), dt.date(2023, 2, 2), dt.date(2023, 2, 4)):
        same(monthly_site_hits_step(spark, base, day), read_period(spark, table, "date_partition", day))
    assert not spark.table(table).where("user_id = 3").count()


def plain_moves(hits, minutes=5):
    moves, visits = Counter(), {}
    for user, at, page in sorted(set(hits)):
        visits.setdefault(user, []).append((at, page))
    for rows in visits.values():
        last = None
        for at, page in rows:
            if last and at - last[0] <= dt.timedelta(minutes=minutes):
                moves[last[1], page] += 1
            else:
                moves[None, page] += 1
                if last:
                    moves[last[1], None] += 1
            last = at, page
        moves[last[1], None] += 1
    return moves


def test_moves_equal_a_plain_walk_across_hours_and_pauses(spark):
    start = dt.datetime(2023, 1, 1, 9, 50)
    minutes = [0, 0, 4, 9, 10, 10, 15, 21, 75, 130, 134, 139, 145, 1000]
    hits = [(u, start + dt.timedelta(minutes=m * u), "abc"[(m + u) % 3]) for u in (1, 2, 3) for m in minutes] + [(1, start, "z"), (4, start, "a")]
    df = spark.createDataFrame(hits, "u int, t timestamp_ntz, page string").distinct()
    got = Counter((r.from_page, r.to_page) for r in visit_moves(df, ["u"], "t", "page", "5 MINUTES").collect())
    assert got == plain_moves(hits)


def test_load_metrics_fill_idle_days_and_flag_breaks(spark):
    days = [1, 2, 4, 4, 5, 5, 5]
    df = spark.createDataFrame([(dt.datetime(2023, 1, d, 3), None if d == 2 else "x") for d in days], "t timestamp_ntz, c string")
    got = {(r.event_date.day, r.metric): (r.metric_value, r.expected, r.is_alert)
           for r in flag_breaks(daily_metrics(df, "t", ["c"]), days=2, tolerance=0.5).collect()}
    assert [got[d, "rows"] for d in range(1, 6)] == [(1, None, False), (1, None, False), (0, 1.0, True), (2, 0.5, True), (3, 1.0, True)]
    assert [got[d, "nulls.c"][0] for d in range(1, 6)] == [0, 1, 0, 0, 0]
    assert [got[d, "distinct.c"][0] for d in range(1, 6)] == [1, 0, 0, 1, 1]
    assert daily_metrics(df.where("false"), "t", ["c"]).count() == 0


def test_load_metrics_do_not_depend_on_how_many_rows_a_task_counts(spark):
    rows = [(dt.datetime(2023, 1, 1 + n % 3, n % 24), n % 7 or None, f"v{n % 5}") for n in range(60)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, a int, b string")
    got = {(r.event_date.day, r.metric): r.metric_value for r in daily_metrics(df, "t", ["t", "a", "b"], rows_per_task=7).collect()}
    for day in (1, 2, 3):
        of_day = [r for r in rows if r[0].day == day]
        assert got[day, "rows"] == len(of_day)
        for i, name in enumerate("tab"):
            assert got[day, f"nulls.{name}"] == sum(r[i] is None for r in of_day)
            assert got[day, f"distinct.{name}"] == len({r[i] for r in of_day} - {None})


def test_a_large_cluster_value_is_sorted_in_several_files_of_one_folder(spark):
    rows = [("big" if n % 4 else ["small", None, "other"][n % 3], n * 7919 % 1000, n) for n in range(2000)] + [("big", 5, 1)] * 3
    path = tempfile.mkdtemp(prefix="sorted-")
    write_sorted(spark.createDataFrame(rows, "host string, t int, n int"), path, ["host"], ["host", "t"], rows_per_task=200)
    stored = spark.read.parquet(path).selectExpr("host", "t", "n", "_metadata.file_path AS file").toPandas().astype({"host": object})
    stored["host"] = stored.host.where(stored.host.notna(), None)
    assert Counter(zip(stored.host, stored.t, stored.n)) == Counter(rows)
    files = {}
    for r in stored.itertuples():
        files.setdefault(r.file, []).append((r.host or "", r.t))
    assert all(found == sorted(found) for found in files.values())
    assert max(len(found) for found in files.values()) < 600
    homes = {(host, os.path.dirname(file)) for file, found in files.items() for host, _ in found}
    assert len(homes) == 4 and sum(any(host == "big" for host, _ in found) for found in files.values()) > 3


MATCHES = "match_id string, mapid string, playlist_id string, game_mode string, match_duration string, completion_date timestamp_ntz"


def small_matches(spark):
    day = dt.datetime
    return spark.createDataFrame([("m1", "x", "p", "slayer", "00:10:00.0000000", day(2016, 1, 5)), ("m2", None, "p", None, "00:20:30.0000000", day(2016, 1, 9)),
                                  ("m3", "x", "q", "slayer", "00:30:00.0000000", day(2016, 2, 1)), ("m4", "x", "p", "slayer", "00:10:00.0000000", None)], MATCHES)


DETAILS = [("m1", "ann ", 3), ("m1", "bob", None), ("m2", "ann", 2), ("m3", "cy", 1), ("m4", "dee", 9)]


def test_explorer_counts_players_once_in_every_view(spark):
    details = spark.createDataFrame(DETAILS, "match_id string, player_gamertag string, player_total_kills int")
    awards = spark.createDataFrame([("m1", 2), ("m1", 5), ("m4", 1)], "match_id string, count int")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in match_explorer(small_matches(spark), details, awards).collect()}
    every = "(overall)"
    assert got[every, every, every, every] == (3, 3, 6, 7)
    assert got["2016-01", every, "p", every] == (2, 2, 5, 7)
    assert got[every, "unknown", every, "unknown"] == (1, 1, 2, 0)
    assert got[every, "slayer", every, "x"] == (2, 3, 4, 7)
    assert ("2016-02", "unknown", every, every) not in got


def test_monthly_dashboard_by_hand(spark):
    base = new_dir()
    small_matches(spark).write.parquet(f"{base}/matches.parquet")
    spark.createDataFrame(DETAILS, "match_id string, player_gamertag string, player_total_kills int").write.parquet(f"{base}/match_details.parquet")
    report = match_monthly_dashboard(spark, base, table=f"dashboard_{os.urandom(4).hex()}")
    got = {(r.month_start.month, r.game_mode): (r.num_matches, r.avg_minutes, r.active_players, r.new_players) for r in report.collect()}
    assert got == {(1, "slayer"): (1, 10.0, 2, 2), (1, "unknown"): (1, 20.5, 1, 1), (1, "(overall)"): (2, 15.25, 2, 2),
                   (2, "slayer"): (1, 30.0, 1, 1), (2, "(overall)"): (1, 30.0, 1, 1)}
