"""Cumulative user and host activity jobs over the web hit log.

The daily pipeline: hits -> daily activity fact -> cumulative date lists
(users, hosts, users per browser) -> 32-day bitmaps -> activity metrics, and
growth accounting -> retention.  Snapshot tables are partitioned by their
as-of day and written with dynamic partition overwrite, so a rerun of a day
replaces that day only.  The tables the daily steps read back (users
cumulated, growth accounting) are also bucketed on user_id, so each step
joins yesterday's snapshot without shuffling it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.bits import activity_metrics, datelist_to_bits
from cumulus.operators.activity import (
    active_days,
    daily_activity,
    date_spine,
    datelist_backfill,
    datelist_map_snapshot,
    datelist_map_step,
    datelist_snapshot,
    datelist_step,
    pair_active_days,
)
from cumulus.operators.growth import activity_by_first_day, daily_state_counts, growth_backfill, growth_step, retention_curve
from cumulus.session import new_run_dir
from cumulus.sources.sinks import (
    backfill_snapshot_table,
    bucket_of,
    list_partition_values,
    open_snapshot_table,
    overwrite_table,
    partition_exists,
    period_exists,
    read_period,
    split_buckets,
    write_partitions,
)
from cumulus.sources.tables import read_partition, read_table

PERIOD_START = dt.date(2023, 1, 1)
PERIOD_END = dt.date(2023, 3, 31)
USER = ["user_id"]
ONE_DAY = dt.timedelta(days=1)

USERS_CUMULATED_COLUMNS = ["user_id", "date", "dates_active"]
USERS_CUMULATED_DDL = "user_id bigint, dates_active array<date>, date date"
GROWTH_DDL = ("user_id bigint, first_active_date date, last_active_date date, daily_active_state string, "
              "weekly_active_state string, dates_active array<date>, date date")
GROWTH_COLUMNS = ["user_id", "date", "first_active_date", "last_active_date",
                  "daily_active_state", "weekly_active_state", "dates_active"]


def _hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_events")


def user_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per user and calendar day: the fact every cumulative job starts from."""
    return daily_activity(_hits(spark, base_dir), USER, "event_time")


# ---------------------------------------------------------------- users_cumulated

def users_cumulated_day(spark: SparkSession, hits: DataFrame, target: str, day: dt.date,
                        start: dt.date = PERIOD_START, buckets: int | None = None) -> None:
    """Daily job: read the D-1 snapshot of the table at ``target`` and write
    partition D.

    The table is partitioned by day and bucketed on user_id, so the join
    reads yesterday's buckets in place.  On the first day of the chain there
    is no previous snapshot; when D-1 is missing (a table that starts
    mid-period) it is seeded with the one-pass snapshot, which equals the
    chain of steps up to D-1.
    """
    table = open_snapshot_table(spark, target, USERS_CUMULATED_DDL, "date", "user_id", buckets,
                                prefix="users_cumulated")
    prev = None
    if day > start:
        yesterday = day - ONE_DAY
        if not period_exists(spark, table, "date", yesterday):
            overwrite_table(spark, datelist_snapshot(hits, USER, "event_time", start, yesterday), table)
        if period_exists(spark, table, "date", yesterday):  # absent when nobody was active yet
            prev = read_period(spark, table, "date", yesterday)
    today = active_days(hits, USER, "event_time", day, day)
    overwrite_table(spark, datelist_step(prev, today, USER, day), table)


def users_cumulated_step(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2023, 1, 31),
                         start: dt.date = PERIOD_START, target: str | None = None) -> DataFrame:
    """Advance the cumulative users table to ``day`` and return that snapshot."""
    target = target or new_run_dir(spark, "users_cumulated")
    users_cumulated_day(spark, _hits(spark, base_dir), target, day, start)
    return read_partition(spark, target, "date", day).select(*USERS_CUMULATED_COLUMNS)


def users_cumulated_backfill(spark: SparkSession, base_dir: str, start: dt.date = PERIOD_START,
                             end: dt.date = PERIOD_END, target: str | None = None, buckets: int | None = None) -> DataFrame:
    """All daily snapshots of the period in one plan, one partition per date."""
    target = target or new_run_dir(spark, "users_cumulated")
    snaps = datelist_backfill(_hits(spark, base_dir), USER, "event_time", start, end)
    table = backfill_snapshot_table(spark, snaps, target, USERS_CUMULATED_DDL, "date", "user_id", buckets, prefix="users_cumulated")
    return spark.table(table).where(F.col("date").between(start, end)).select(*USERS_CUMULATED_COLUMNS)


def users_cumulated_replay(spark: SparkSession, base_dir: str, start: dt.date = PERIOD_START,
                           end: dt.date = PERIOD_END, target: str | None = None,
                           stop_after: dt.date | None = None, buckets: int | None = None) -> DataFrame:
    """Run the daily step for every day in order, each reading the stored
    snapshot of the day before.

    The snapshot table is partitioned by day and hash-bucketed on user_id: each day's full outer join reads the previous
    day's buckets in place and shuffles only that day's active users, and the
    new day is written back in the same buckets.  Each run stages the
    distinct active (user, day) pairs of the days it has to process in a folder
    of its own, partitioned by day.  Resumes after the last day already written
    in ``target``, also with a later ``end``; ``stop_after`` ends the run early.
    """
    target = target or new_run_dir(spark, "users_cumulated_replay")
    staged = f"{target}/_active_days/{uuid.uuid4().hex}"
    snapshots = f"{target}/users_cumulated"
    table = open_snapshot_table(spark, snapshots, USERS_CUMULATED_DDL, "date", "user_id",
                                buckets, prefix="users_cumulated")
    last = min(end, stop_after) if stop_after else end
    done = [dt.date.fromisoformat(v) for v in list_partition_values(spark, snapshots, "date")]
    day = max(done) + ONE_DAY if done else start
    if day <= last:
        write_partitions(active_days(_hits(spark, base_dir), USER, "event_time", day, last), staged, ["day"], 1)
    staged_days = set(list_partition_values(spark, staged, "day"))
    while day <= last:
        # an empty snapshot (nobody active yet) writes no partition folder
        yesterday = day - ONE_DAY
        prev = (read_period(spark, table, "date", yesterday)
                if day > start and partition_exists(spark, snapshots, "date", yesterday) else None)
        if day.isoformat() in staged_days:
            today = read_partition(spark, staged, "day", day, "user_id bigint, day date").select(*USER)
        else:
            today = spark.createDataFrame([], "user_id bigint")
        overwrite_table(spark, datelist_step(prev, today, USER, day), table)
        day += ONE_DAY
    return read_period(spark, table, "date", last).select(*USERS_CUMULATED_COLUMNS)


def users_cumulated_bucket_growth(spark: SparkSession, base_dir: str, day: dt.date = PERIOD_END, start: dt.date = PERIOD_START,
                                  buckets: int = 16, target: str | None = None) -> DataFrame:
    """Double the buckets of the cumulative users table before loading ``day``; returns that
    day's snapshot with each user's bucket before and after."""
    target = target or new_run_dir(spark, "users_cumulated")
    old, new, hits = f"{target}/buckets={buckets}", f"{target}/buckets={2 * buckets}", _hits(spark, base_dir)
    table = open_snapshot_table(spark, old, USERS_CUMULATED_DDL, "date", "user_id", buckets, prefix="users_cumulated")
    if not period_exists(spark, table, "date", day - ONE_DAY):
        overwrite_table(spark, datelist_snapshot(hits, USER, "event_time", start, day - ONE_DAY), table)
    split_buckets(spark, old, new, USERS_CUMULATED_DDL, "date", day - ONE_DAY, "user_id", prefix="users_cumulated")
    users_cumulated_day(spark, hits, new, day, start)
    return read_partition(spark, new, "date", day).select(
        *USERS_CUMULATED_COLUMNS, bucket_of("user_id", buckets).alias("old_bucket"), bucket_of("user_id", 2 * buckets).alias("bucket"))


# ---------------------------------------------------------------- bitmaps and metrics

def _users_snapshot(spark: SparkSession, base_dir: str, day: dt.date) -> DataFrame:
    return datelist_snapshot(_hits(spark, base_dir), USER, "event_time", PERIOD_START, day)


def datelist_bits(snapshot: DataFrame, day: dt.date) -> DataFrame:
    return snapshot.select("user_id", F.lit(day).alias("date"),
                           datelist_to_bits(F.col("dates_active"), day).alias("datelist_int"))


def bits_to_metrics(bits: DataFrame) -> DataFrame:
    metrics = activity_metrics(F.col("datelist_int"))
    return bits.select("user_id", *[c.alias(n) for n, c in metrics.items()])


def user_datelist_bits(spark: SparkSession, base_dir: str,
                       day: dt.date = PERIOD_END) -> DataFrame:
    """32-day activity bitmap per user as of ``day`` (no shuffle beyond the snapshot)."""
    return datelist_bits(_users_snapshot(spark, base_dir, day), day)


def user_activity_metrics(spark: SparkSession, base_dir: str,
                          day: dt.date = PERIOD_END) -> DataFrame:
    """Monthly / weekly / previous-week activity of each user from its bitmap."""
    return bits_to_metrics(user_datelist_bits(spark, base_dir, day))


def daily_user_activity_run(spark: SparkSession, base_dir: str, day: dt.date = PERIOD_END,
                            start: dt.date = PERIOD_START, target: str | None = None) -> DataFrame:
    """The daily entry point: users_cumulated for D, then the bitmap table and
    the metrics table, each written as partition D and read back."""
    target = target or new_run_dir(spark, "daily_user_activity")
    users, bits_path, metrics_path = (f"{target}/users_cumulated", f"{target}/user_datelist_int",
                                      f"{target}/user_activity_metrics")
    users_cumulated_day(spark, _hits(spark, base_dir), users, day, start)
    bits = datelist_bits(read_partition(spark, users, "date", day), day)
    write_partitions(bits, bits_path, ["date"])
    metrics = bits_to_metrics(read_partition(spark, bits_path, "date", day)).withColumn("date", F.lit(day))
    write_partitions(metrics, metrics_path, ["date"])
    return read_partition(spark, metrics_path, "date", day).drop("date")


# ---------------------------------------------------------------- browsers and hosts

def _browser_days(spark: SparkSession, base_dir: str, start: dt.date, day: dt.date) -> DataFrame:
    return pair_active_days(_hits(spark, base_dir), read_table(spark, base_dir, "devices"),
                            "device_id", "device_id", USER, "browser_type", "event_time", start, day)


def user_devices_cumulated(spark: SparkSession, base_dir: str, day: dt.date = PERIOD_END,
                           start: dt.date = PERIOD_START, target: str | None = None) -> DataFrame:
    """Per user, browser type -> distinct active dates, written as partition D."""
    target = target or new_run_dir(spark, "user_devices_cumulated")
    snap = datelist_map_snapshot(_browser_days(spark, base_dir, start, day), USER,
                                 "browser_type", day, "device_activity_datelist")
    write_partitions(snap, target, ["date"])
    return read_partition(spark, target, "date", day).select(
        "user_id", "date", "device_activity_datelist")


def user_device_bits(spark: SparkSession, base_dir: str, day: dt.date = PERIOD_END,
                     start: dt.date = PERIOD_START) -> DataFrame:
    """Per user, browser type -> 32-day activity bitmap as of ``day``."""
    snap = datelist_map_snapshot(_browser_days(spark, base_dir, start, day), USER,
                                 "browser_type", day, "device_activity_datelist")
    return snap.select("user_id", F.transform_values(
        "device_activity_datelist", lambda k, v: datelist_to_bits(v, day)).alias("datelist_int"))


def host_cumulated(spark: SparkSession, base_dir: str, day: dt.date = PERIOD_END,
                   start: dt.date = PERIOD_START, target: str | None = None) -> DataFrame:
    """Per host (as stored), the distinct dates with any hit, written as partition D."""
    target = target or new_run_dir(spark, "host_cumulated")
    snap = datelist_snapshot(_hits(spark, base_dir), ["host"], "event_time", start, day,
                             list_col="host_activity_datelist")
    write_partitions(snap, target, ["date"])
    return read_partition(spark, target, "date", day).select("host", "date", "host_activity_datelist")


def _previous(spark: SparkSession, target: str, day: dt.date, start: dt.date, seed: DataFrame) -> DataFrame | None:
    """The stored snapshot of the day before, written from ``seed`` where the table does not hold it yet."""
    if day <= start:
        return None
    if not partition_exists(spark, target, "date", day - ONE_DAY):
        write_partitions(seed, target, ["date"])
    return read_partition(spark, target, "date", day - ONE_DAY) if partition_exists(spark, target, "date", day - ONE_DAY) else None


def host_cumulated_step(spark: SparkSession, base_dir: str, day: dt.date = PERIOD_END,
                        start: dt.date = PERIOD_START, target: str | None = None) -> DataFrame:
    """Daily job for hosts' activity dates: yesterday's stored lists plus the hits of ``day``."""
    target, hits = target or new_run_dir(spark, "host_cumulated"), _hits(spark, base_dir)
    seed = datelist_snapshot(hits, ["host"], "event_time", start, day - ONE_DAY, list_col="host_activity_datelist")
    today = active_days(hits, ["host"], "event_time", day, day)
    write_partitions(datelist_step(_previous(spark, target, day, start, seed), today, ["host"], day, "host_activity_datelist"),
                     target, ["date"])
    return read_partition(spark, target, "date", day).select("host", "date", "host_activity_datelist")


def user_devices_cumulated_step(spark: SparkSession, base_dir: str, day: dt.date = PERIOD_END,
                                start: dt.date = PERIOD_START, target: str | None = None) -> DataFrame:
    """Daily job for users' browser dates: yesterday's stored map plus the hits of ``day``."""
    target = target or new_run_dir(spark, "user_devices_cumulated")
    seed = datelist_map_snapshot(_browser_days(spark, base_dir, start, day - ONE_DAY), USER, "browser_type",
                                 day - ONE_DAY, "device_activity_datelist")
    today = _browser_days(spark, base_dir, day, day)
    write_partitions(datelist_map_step(_previous(spark, target, day, start, seed), today, USER, "browser_type", day,
                                       "device_activity_datelist"), target, ["date"])
    return read_partition(spark, target, "date", day).select("user_id", "date", "device_activity_datelist")


# ---------------------------------------------------------------- growth accounting

def growth_accounting_day(spark: SparkSession, hits: DataFrame, target: str, day: dt.date,
                          start: dt.date = PERIOD_START, buckets: int | None = None) -> None:
    """Daily job: read the D-1 state of the table at ``target`` (partitioned by
    day, bucketed on user_id) and write partition D, seeding D-1 in one pass
    when the table starts mid-period."""
    table = open_snapshot_table(spark, target, GROWTH_DDL, "date", "user_id", buckets, prefix="users_growth")
    prev = None
    if day > start:
        yesterday = day - ONE_DAY
        if not period_exists(spark, table, "date", yesterday):
            overwrite_table(spark, growth_backfill(hits, USER, "event_time", start, yesterday,
                                                   emit=[yesterday]), table)
        if period_exists(spark, table, "date", yesterday):  # absent when nobody was active yet
            prev = read_period(spark, table, "date", yesterday)
    today = active_days(hits, USER, "event_time", day, day)
    overwrite_table(spark, growth_step(prev, today, USER, day), table)


def growth_accounting_step(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2023, 2, 15),
                           start: dt.date = PERIOD_START, target: str | None = None) -> DataFrame:
    """Advance the growth-accounting table to ``day`` and return that day's states."""
    target = target or new_run_dir(spark, "users_growth_accounting")
    growth_accounting_day(spark, _hits(spark, base_dir), target, day, start)
    return read_partition(spark, target, "date", day).select(*GROWTH_COLUMNS)


def growth_accounting_backfill(spark: SparkSession, base_dir: str, start: dt.date = PERIOD_START,
                               end: dt.date = PERIOD_END, target: str | None = None, buckets: int | None = None) -> DataFrame:
    """Every user's daily and weekly state for every day, one partition per date."""
    target = target or new_run_dir(spark, "users_growth_accounting")
    states = growth_backfill(_hits(spark, base_dir), USER, "event_time", start, end)
    table = backfill_snapshot_table(spark, states, target, GROWTH_DDL, "date", "user_id", buckets, prefix="users_growth")
    return spark.table(table).where(F.col("date").between(start, end)).select(*GROWTH_COLUMNS)


def retention_curve_job(spark: SparkSession, base_dir: str, start: dt.date = PERIOD_START,
                        end: dt.date = PERIOD_END) -> DataFrame:
    """Share of users active n days after first activity."""
    activity = activity_by_first_day(_hits(spark, base_dir), USER, "event_time", start, end)
    return retention_curve(activity, end).select(
        F.col("days_since_first_active").cast("int"), "num_users", "pct_active")


def user_date_spine(spark: SparkSession, base_dir: str, end: dt.date = PERIOD_END) -> DataFrame:
    """Each user with every day from first activity to ``end``, flagged and counted."""
    return date_spine(_hits(spark, base_dir), USER, "event_time", end)


def retention_by_cohort(spark: SparkSession, base_dir: str, start: dt.date = PERIOD_START,
                        end: dt.date = PERIOD_END) -> DataFrame:
    """The J-curve per weekly cohort of first activity (cohort = Monday of the
    week of the first active day)."""
    activity = activity_by_first_day(_hits(spark, base_dir), USER, "event_time", start, end)
    cohort = F.date_trunc("week", F.col("first_active_date")).cast("date").alias("cohort_week")
    return retention_curve(activity, end, by=[cohort]).select(
        "cohort_week", F.col("days_since_first_active").cast("int"), "num_users", "pct_active")


def growth_state_counts(spark: SparkSession, base_dir: str, start: dt.date = PERIOD_START,
                        end: dt.date = PERIOD_END) -> DataFrame:
    """The growth-accounting chart: users per day in each daily lifecycle state
    (New, Retained, Resurrected, Churned, Stale)."""
    return daily_state_counts(_hits(spark, base_dir), USER, "event_time", start, end)
