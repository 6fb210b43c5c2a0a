"""The nightly run over the cumulative web tables.

One run loads one day into five tables, each from its stored state of the day
before, checks them and publishes them together.  Readers never see the users of
today beside the hosts of yesterday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.activity import active_days, datelist_map_snapshot, datelist_map_step, datelist_snapshot, datelist_step, pair_active_days
from cumulus.operators.arrays import month_start, upsert_day_arrays
from cumulus.operators.checks import check_primary_key
from cumulus.operators.growth import growth_backfill, growth_step
from cumulus.plans.reduced_facts import HOST_REDUCED_SCHEMA, host_daily_values, host_month_arrays
from cumulus.plans.web_activity import GROWTH_DDL, PERIOD_END, PERIOD_START, USER, USERS_CUMULATED_DDL
from cumulus.session import new_run_dir
from cumulus.sources.releases import new_release, publish, released
from cumulus.sources.sinks import read_latest_version, write_version
from cumulus.sources.tables import read_table

ONE_DAY = dt.timedelta(days=1)
HOST_DATES = "host_activity_datelist"
DEVICE_DATES = "device_activity_datelist"
#: Per table its columns, its key and the column it is bucketed on.
TABLES = {
    "users_cumulated": (USERS_CUMULATED_DDL, ["user_id"], "user_id"),
    "user_devices_cumulated": (f"user_id bigint, date date, {DEVICE_DATES} map<string,array<date>>", ["user_id"], "user_id"),
    "hosts_cumulated": (f"host string, date date, {HOST_DATES} array<date>", ["host"], "host"),
    "users_growth_accounting": (GROWTH_DDL, ["user_id"], "user_id"),
    "host_activity_reduced": (HOST_REDUCED_SCHEMA, ["host", "month_start"], "host"),
}


class FailedCheck(RuntimeError):
    """A new table has NULL or repeated keys; nothing was published."""


def active_on(day: dt.date) -> dict[str, Column]:
    """Per table the rows whose user or host was active on ``day``."""
    return {
        "users_cumulated": F.array_contains("dates_active", F.lit(day)),
        "user_devices_cumulated": F.exists(F.map_values(DEVICE_DATES), lambda dates: F.array_contains(dates, F.lit(day))),
        "hosts_cumulated": F.array_contains(HOST_DATES, F.lit(day)),
        "users_growth_accounting": F.col("last_active_date") == F.lit(day),
        "host_activity_reduced": F.element_at("hit_array", day.day) > 0,
    }


def first_state(hits: DataFrame, devices: DataFrame, start: dt.date, day: dt.date) -> dict[str, DataFrame]:
    """The five tables as of ``day``, each in one pass over the history."""
    browsers = pair_active_days(hits, devices, "device_id", "device_id", USER, "browser_type", "event_time", start, day)
    return {
        "users_cumulated": datelist_snapshot(hits, USER, "event_time", start, day),
        "user_devices_cumulated": datelist_map_snapshot(browsers, USER, "browser_type", day, DEVICE_DATES),
        "hosts_cumulated": datelist_snapshot(hits, ["host"], "event_time", start, day, HOST_DATES),
        "users_growth_accounting": growth_backfill(hits, USER, "event_time", start, day, emit=[day]),
        "host_activity_reduced": host_month_arrays(hits, max(start, month_start(day)), day),
    }


def next_state(before: dict[str, DataFrame | None], hits: DataFrame, devices: DataFrame, day: dt.date) -> dict[str, DataFrame]:
    """The five tables as of ``day``, from those of the day before and the hits of ``day`` alone."""
    users, hosts = active_days(hits, USER, "event_time", day, day), active_days(hits, ["host"], "event_time", day, day)
    browsers = pair_active_days(hits, devices, "device_id", "device_id", USER, "browser_type", "event_time", day, day)
    month = before["host_activity_reduced"] if day != month_start(day) else None
    return {
        "users_cumulated": datelist_step(before["users_cumulated"], users, USER, day),
        "user_devices_cumulated": datelist_map_step(before["user_devices_cumulated"], browsers, USER, "browser_type", day, DEVICE_DATES),
        "hosts_cumulated": datelist_step(before["hosts_cumulated"], hosts, ["host"], day, HOST_DATES),
        "users_growth_accounting": growth_step(before["users_growth_accounting"], users, USER, day),
        "host_activity_reduced": upsert_day_arrays(month, host_daily_values(hits, day, day), ["host"], day,
                                                   {"hit_array": "hits", "unique_visitors": "visitors"}, "bigint", full_month=True),
    }


def _release(spark: SparkSession, root: str, day: dt.date, tables: dict[str, DataFrame], buckets: int | None) -> None:
    folder = new_release(root, day)
    for name, (schema, _, bucket_key) in TABLES.items():
        table = tables[name].select(*spark.createDataFrame([], schema).columns)
        write_version(spark, table, f"{folder}/{name}", bucket_by=bucket_key, buckets=buckets)
    bad = None
    for name, (schema, keys, bucket_key) in TABLES.items():
        found = check_primary_key(read_latest_version(spark, f"{folder}/{name}", schema, bucket_key), keys, name)
        bad = found if bad is None else bad.unionByName(found)
    if examples := bad.limit(5).collect():
        raise FailedCheck("; ".join(f"{r.table_name}: key '{r.key_text}' on {r.n_rows} rows" for r in examples))
    publish(spark, root, day, folder)


def read_release(spark: SparkSession, root: str, day: dt.date) -> dict[str, DataFrame | None]:
    """The published tables as of ``day``; None for each if there are none."""
    folder = released(spark, root, day)
    return {name: read_latest_version(spark, f"{folder}/{name}", schema, bucket_key) if folder else None
            for name, (schema, _, bucket_key) in TABLES.items()}


def load_web_day(spark: SparkSession, hits: DataFrame, devices: DataFrame, root: str, day: dt.date, start: dt.date = PERIOD_START,
                 buckets: int | None = None) -> None:
    """Load ``day`` into the five tables under ``root`` and publish them together.

    The tables of the day before are read as published; where there are none yet,
    they are built from the history since ``start`` first.  A second run of a day
    publishes new tables for that day only.  Raises ``FailedCheck`` without
    publishing if a key is NULL or repeated.
    """
    if day > start and released(spark, root, day - ONE_DAY) is None:
        _release(spark, root, day - ONE_DAY, first_state(hits, devices, start, day - ONE_DAY), buckets)
    before = read_release(spark, root, day - ONE_DAY) if day > start else dict.fromkeys(TABLES)
    _release(spark, root, day, next_state(before, hits, devices, day), buckets)


def nightly_web_warehouse_run(spark: SparkSession, base_dir: str, day: dt.date = PERIOD_END, start: dt.date = PERIOD_START,
                              target: str | None = None) -> DataFrame:
    """Load ``day`` into all cumulative web tables; one row per table with its size and how much of it was active."""
    root = target or new_run_dir(spark, "web_warehouse")
    load_web_day(spark, read_table(spark, base_dir, "web_events"), read_table(spark, base_dir, "devices"), root, day, start)
    report, active = None, active_on(day)
    for name, table in read_release(spark, root, day).items():
        row = table.agg(F.lit(name).alias("table_name"), F.lit(day).alias("date"), F.count(F.lit(1)).alias("num_rows"),
                        F.count_if(active[name]).alias("num_active"))
        report = row if report is None else report.unionByName(row)
    return report
