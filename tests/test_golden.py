"""Hand-worked cases: small rows built here, including odd ones (NULLs,
repeats, boundaries), against expected values worked out by hand."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from cumulus.functions.bits import activity_metrics, datelist_to_bits
from cumulus.functions.classify import scoring_class
from cumulus.operators.activity import datelist_snapshot
from cumulus.operators.analytics import dimension_rollup, funnel_conversion
from cumulus.operators.arrays import hit_array_step, sum_positions, upsert_day_arrays
from cumulus.operators.dimensions import latest_to_first_ratio, scd2_backfill, scd2_incremental
from cumulus.operators.growth import growth_backfill
from cumulus.plans.graph import team_vertex_rows

D = dt.date
T = dt.datetime


def test_history_splits_at_null_states_and_keeps_keys_apart(spark):
    rows = spark.createDataFrame(
        [("mast", 10, None, True), ("mast", 11, None, True), ("mast", 12, "high", True), ("mast", 13, "high", False),
         ("mast", 14, None, True), ("keel", 12, "high", False), ("keel", 13, "high", False)],
        "part string, week int, grade string, used boolean")
    out = scd2_backfill(rows, ["part"], "week", ["grade", "used"], "from_week", "to_week", "as_of", 14)
    got = {(r.part, r.from_week, r.to_week, r.grade, r.used, r.as_of) for r in out.collect()}
    assert got == {("mast", 10, 11, None, True, 14), ("mast", 12, 12, "high", True, 14), ("mast", 13, 13, "high", False, 14),
                   ("mast", 14, 14, None, True, 14), ("keel", 12, 13, "high", False, 14)}


def test_scd_runs_with_nulls_and_gaps_and_incremental_law(spark):
    rows = spark.createDataFrame(
        [("p", 1, "A"), ("p", 2, "A"), ("p", 3, None), ("p", 4, None), ("p", 5, "A")],
        "k string, period int, v string")
    full = scd2_backfill(rows, ["k"], "period", ["v"], "s", "e", "cur", 5)
    got = sorted((r.s, r.e, r.v) for r in full.collect())
    assert got == [(1, 2, "A"), (3, 4, None), (5, 5, "A")]
    before = scd2_backfill(rows.where("period <= 4"), ["k"], "period", ["v"], "s", "e", "cur", 4)
    step = scd2_incremental(before, rows.where("period = 5").select("k", "v"), ["k"], 5, ["v"],
                            "s", "e", "cur")
    assert sorted(map(tuple, step.select("k", "s", "e", "v", "cur").collect())) == \
        sorted(map(tuple, full.select("k", "s", "e", "v", "cur").collect()))


def test_scoring_tiers_are_strict_and_null_is_bad(spark):
    df = spark.createDataFrame([(20.1,), (20.0,), (15.0,), (10.0,), (None,)], "pts double")
    assert [r[0] for r in df.select(scoring_class(F.col("pts"))).collect()] == \
        ["star", "good", "average", "bad", "bad"]


def test_ratio_with_zero_first_value(spark):
    df = spark.createDataFrame([("x", [Row(pts=0.0), Row(pts=12.0)])], "k string, h array<struct<pts:double>>")
    assert latest_to_first_ratio(df, ["k"], "h", "pts", "r").first().r == 12.0


def test_bitmap_edges_and_metrics(spark):
    as_of = D(2023, 3, 31)
    days = [as_of - dt.timedelta(days=k) for k in (0, 7, 31, 32)]
    df = spark.createDataFrame([(days,)], "d array<date>")
    bits = df.select(datelist_to_bits(F.col("d"), as_of).alias("b"))
    assert bits.first().b == 0x81000001
    m = bits.select(*[c.alias(n) for n, c in activity_metrics(F.col("b")).items()]).first()
    assert (m.l32, m.l7, m.is_weekly_active, m.is_active_previous_week, m.is_monthly_active) == \
        (3, 1, True, True, True)


def test_hit_array_step_pads_with_null_and_keeps_first_seen(spark):
    hits = spark.createDataFrame([(1, T(2023, 2, 3, 10)), (1, T(2023, 2, 3, 11))],
                                 "user_id bigint, event_time timestamp_ntz")
    day3 = hit_array_step(None, hits, ["user_id"], "event_time", D(2023, 2, 3))
    day4 = hit_array_step(day3, hits, ["user_id"], "event_time", D(2023, 2, 4)).first()
    assert day4.hit_array == [None, None, 2, None]
    assert day4.first_found_date == D(2023, 2, 3)


def test_upsert_writes_positions_and_reload_is_idempotent(spark):
    values3 = spark.createDataFrame([(1, 2)], "user_id bigint, v bigint")
    none = spark.createDataFrame([], "user_id bigint, v bigint")
    t = upsert_day_arrays(None, values3, ["user_id"], D(2023, 2, 3), {"a": "v"}, "bigint")
    t = upsert_day_arrays(t, none, ["user_id"], D(2023, 2, 4), {"a": "v"}, "bigint")
    t = upsert_day_arrays(t, none, ["user_id"], D(2023, 2, 4), {"a": "v"}, "bigint")
    assert t.first().a == [0, 0, 2, 0]


def test_position_totals_skip_null_elements_and_short_arrays(spark):
    df = spark.createDataFrame([("north", [7, None, 2, 9]), ("north", [1]), ("north", None), ("south", [None, None])],
                               "site string, counts array<bigint>")
    out = sum_positions(df, ["site"], "counts", {"opening": 1, "third": 3, "ninth": 9})
    assert {tuple(r) for r in out.collect()} == {("north", 8, 2, 0), ("south", 0, 0, 0)}


def test_late_new_key_gets_every_loaded_day(spark):
    def load(table, rows, day):
        return upsert_day_arrays(table, spark.createDataFrame(rows, "user_id bigint, v bigint"), ["user_id"], D(2023, 5, day), {"a": "v"}, "bigint")
    table = load(load(None, [(1, 4)], 2), [(1, 6)], 5)
    table = load(table, [(1, 3), (8, 2)], 2)  # the second of May again, now with another user
    assert {r.user_id: r.a for r in table.collect()} == {1: [0, 3, 0, 0, 6], 8: [0, 2, 0, 0, 0]}


def test_growth_states_of_a_single_active_day(spark):
    hits = spark.createDataFrame([(1, T(2023, 1, 1, 9)), (None, T(2023, 1, 2, 9))],
                                 "user_id bigint, event_time timestamp_ntz")
    rows = growth_backfill(hits, ["user_id"], "event_time", D(2023, 1, 1), D(2023, 1, 10)).orderBy("date")
    daily = [r.daily_active_state for r in rows.collect()]
    weekly = [r.weekly_active_state for r in rows.collect()]
    assert daily == ["New", "Churned"] + ["Stale"] * 8
    assert weekly == ["New"] + ["Retained"] * 7 + ["Churned", "Stale"]


def test_funnel_counts_and_exits(spark):
    hits = spark.createDataFrame(
        [(1, T(2023, 1, 1, 9), "/a"), (1, T(2023, 1, 1, 10), "/signup"), (1, T(2023, 1, 1, 11), "/a"),
         (1, T(2023, 1, 1, 11), "/a")],  # the last row repeats: hits are distinct
        "user_id bigint, event_time timestamp_ntz, url string")
    out = {r.url: r for r in funnel_conversion(hits, "user_id", "event_time", "url", "/signup", 0).collect()}
    assert (out["/a"].num_hits, out["/a"].conversion_rate) == (1, 1.0)
    out = {r.url: r for r in funnel_conversion(hits, "user_id", "event_time", "url", "/signup", 0,
                                               include_exits=True).collect()}
    assert (out["/a"].num_hits, out["/a"].conversion_rate) == (2, 0.5)


def test_rollup_labels_null_as_unknown(spark):
    df = spark.createDataFrame([(None, "x", 1), ("os", "x", 2)], "os_type string, device_type string, n int")
    out = dimension_rollup(df, ["os_type", "device_type"], [["os_type"], ["device_type"]],
                           {"hits": F.sum("n")})
    got = {(r.aggregation_level, r.os_type, r.device_type, r.hits) for r in out.collect()}
    assert got == {("os_type", "unknown", "(overall)", 1), ("os_type", "os", "(overall)", 2),
                   ("device_type", "(overall)", "x", 3)}


def test_team_vertex_takes_the_usual_nickname_and_breaks_ties_by_name(spark):
    def team(key, nickname, arena):
        return (key, "L", 1950, 2020, "T%d" % key, nickname, 1948, "Port", arena, None)
    rows = [team(4, "Gulls", "Dock"), team(4, "Terns", "Dock"), team(4, "Terns", "Dock"), team(9, "Owls", "Barn"), team(9, "Larks", "Barn")]
    teams = spark.createDataFrame(rows, "team_id bigint, league_id string, min_year int, max_year int, abbreviation string, "
                                        "nickname string, yearfounded int, city string, arena string, arenacapacity int")
    assert {v.identifier: v.properties["nickname"] for v in team_vertex_rows(teams).collect()} == {"4": "Terns", "9": "Larks"}


def test_snapshot_ignores_null_keys_and_repeats(spark):
    hits = spark.createDataFrame(
        [(1, T(2023, 1, 2, 1)), (1, T(2023, 1, 2, 1)), (None, T(2023, 1, 3, 1)), (1, T(2023, 1, 1, 5))],
        "user_id bigint, event_time timestamp_ntz")
    snap = datelist_snapshot(hits, ["user_id"], "event_time", D(2023, 1, 1), D(2023, 1, 3)).collect()
    assert [(r.user_id, r.dates_active) for r in snap] == [(1, [D(2023, 1, 1), D(2023, 1, 2)])]
