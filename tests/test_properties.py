"""Randomised checks of operators against plain-Python versions on small
made-up inputs (few examples each: every example runs Spark jobs)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cumulus.functions.bits import datelist_to_bits
from cumulus.operators.analytics import best_stretch, longest_streak
from cumulus.operators.dimensions import scd2_backfill, scd2_incremental

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
AS_OF = dt.date(2023, 3, 31)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=40), max_size=12))
def test_bitmap_equals_sum_of_powers(spark, offsets):
    days = [AS_OF - dt.timedelta(days=k) for k in offsets]
    got = spark.createDataFrame([(days,)], "d array<date>").select(
        datelist_to_bits(F.col("d"), AS_OF).alias("b")).first().b
    assert got == sum(1 << (31 - k) for k in set(offsets) if k < 32)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=20)), min_size=1, max_size=15))
def test_longest_streak_equals_scan(spark, points):
    rows = [("p", i, float(p) if p is not None else None) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "k string, i int, pts double")
    got = longest_streak(df, ["k"], ["i"], F.col("pts") > 10, "n").first().n
    chunked = longest_streak(df, ["k"], ["i"], F.col("pts") > 10, "n", chunk=F.floor(F.col("i") / 3)).first().n
    best = run = 0
    for p in points:
        run = run + 1 if p is not None and p > 10 else 0
        best = max(best, run)
    assert got == chunked == best


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=1), min_size=1, max_size=20), st.integers(min_value=1, max_value=6))
def test_best_stretch_equals_scan(spark, wins, n):
    df = spark.createDataFrame([("t", i, w) for i, w in enumerate(wins)], "k string, i int, w bigint")
    got = best_stretch(df, ["k"], ["i"], "w", n, "m").first().m
    chunked = best_stretch(df, ["k"], ["i"], "w", n, "m", chunk=F.floor(F.col("i") / 4)).first().m
    assert got == chunked == max(sum(wins[max(0, j - n + 1): j + 1]) for j in range(len(wins)))


@SETTINGS
@given(st.lists(st.sampled_from(["a", "b", None]), min_size=2, max_size=8))
def test_incremental_history_equals_backfill(spark, values):
    rows = [("e", i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, p int, v string")
    last = len(values)
    full = scd2_backfill(df, ["k"], "p", ["v"], "s", "e", "c", last)
    before = scd2_backfill(df.where(F.col("p") < last), ["k"], "p", ["v"], "s", "e", "c", last - 1)
    step = scd2_incremental(before, df.where(F.col("p") == last).select("k", "v"), ["k"], last, ["v"], "s", "e", "c")
    key = lambda r: (r.s, r.e, r.v or "")
    assert sorted(step.collect(), key=key) == sorted(full.select(*step.columns).collect(), key=key)
    runs = []
    for i, v in enumerate(values, start=1):
        if runs and runs[-1][2] == v:
            runs[-1][1] = i
        else:
            runs.append([i, i, v])
    assert sorted((r.s, r.e, r.v or "") for r in full.collect()) == sorted((s, e, v or "") for s, e, v in runs)
