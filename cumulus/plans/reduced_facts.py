"""Reduced fact tables: month-to-date arrays of daily activity per user or host.

* ``monthly_user_site_hits`` -- a daily snapshot of each user's month-to-date
  hits (NULL on idle days) and first day seen, partitioned by snapshot day.
* ``array_metrics`` -- named month-to-date metric arrays per user, upserted
  one day at a time, zero on idle days.
* ``host_activity_reduced`` -- per host and month, arrays of daily hits and
  daily distinct visitors over the whole month.

Upserted tables are stored per month as numbered versions; each load reads
the month's latest version and writes the next one, so a load never
overwrites the data it reads and other months are never rewritten.  Versions
are bucketed on the row key, so a load shuffles only the day's values.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.activity import drop_null_keys, in_period
from cumulus.operators.arrays import (
    hit_array_backfill,
    hit_array_snapshot,
    hit_array_step,
    month_arrays,
    month_end,
    month_start,
    positional_sums,
    sum_positions,
    upsert_day_arrays,
)
from cumulus.operators.checks import check_array_lengths
from cumulus.session import new_run_dir
from cumulus.sources.sinks import (
    backfill_snapshot_table,
    drop_replaced_versions,
    files_per_partition,
    latest_note,
    list_partition_values,
    open_snapshot_table,
    overwrite_table,
    partition_exists,
    period_exists,
    read_latest_version,
    read_period,
    write_partitions,
    write_version,
)
from cumulus.sources.tables import read_partition, read_table

USER = ["user_id"]
ONE_DAY = dt.timedelta(days=1)
MONTHLY_HITS_COLUMNS = ["user_id", "month_start", "hit_array", "first_found_date", "date_partition"]
MONTHLY_HITS_DDL = ("user_id bigint, month_start date, hit_array array<bigint>, first_found_date date, "
                    "date_partition date")
SITE_HITS = "site_hits"
METRIC_SCHEMA = "user_id bigint, month_start date, metric_name string, metric_array array<float>"
HOST_REDUCED_SCHEMA = "host string, month_start date, hit_array array<bigint>, unique_visitors array<bigint>"


def _hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_events")



def monthly_site_hits_day(spark: SparkSession, hits: DataFrame, target: str, day: dt.date,
                          buckets: int | None = None) -> None:
    """Daily job: read the D-1 snapshot (none on a month's first day) of the
    table at ``target`` -- partitioned by day, bucketed on user_id -- and
    write partition D.  A missing D-1 within the month is seeded in one pass."""
    table = open_snapshot_table(spark, target, MONTHLY_HITS_DDL, "date_partition", "user_id", buckets,
                                prefix="monthly_user_site_hits")
    prev = None
    if day != month_start(day):
        yesterday = day - ONE_DAY
        if not period_exists(spark, table, "date_partition", yesterday):
            overwrite_table(spark, hit_array_snapshot(hits, USER, "event_time", yesterday), table)
        if period_exists(spark, table, "date_partition", yesterday):
            prev = read_period(spark, table, "date_partition", yesterday)
    overwrite_table(spark, hit_array_step(prev, hits, USER, "event_time", day), table)


def monthly_site_hits_step(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2023, 2, 10),
                           target: str | None = None) -> DataFrame:
    """The month-to-date hit arrays as of ``day``, stored as that day's partition."""
    target = target or new_run_dir(spark, "monthly_user_site_hits")
    monthly_site_hits_day(spark, _hits(spark, base_dir), target, day)
    return read_partition(spark, target, "date_partition", day).select(*MONTHLY_HITS_COLUMNS)


def monthly_site_hits_backfill(spark: SparkSession, hits: DataFrame, target: str, first: dt.date, last: dt.date,
                               buckets: int | None = None) -> str:
    """Every daily snapshot from ``first``, the first of a month, to ``last`` in one pass; returns the table name."""
    return backfill_snapshot_table(spark, hit_array_backfill(hits, USER, "event_time", first, last), target, MONTHLY_HITS_DDL,
                                   "date_partition", "user_id", buckets, prefix="monthly_user_site_hits")


def monthly_site_hits_first_days(spark: SparkSession, base_dir: str,
                                 day: dt.date = dt.date(2023, 2, 10),
                                 target: str | None = None) -> DataFrame:
    """Hits on the first three days of the month from one snapshot partition,
    written over the output table."""
    target = target or new_run_dir(spark, "monthly_site_hits_first_days")
    snapshots = f"{target}/monthly_user_site_hits"
    write_partitions(hit_array_snapshot(_hits(spark, base_dir), USER, "event_time", day),
                     snapshots, ["date_partition"])
    partition = read_partition(spark, snapshots, "date_partition", day)
    totals = sum_positions(partition, ["month_start"], "hit_array",
                           {"num_hits_first_day": 1, "num_hits_second_day": 2, "num_hits_third_day": 3})
    totals.write.mode("overwrite").parquet(f"{target}/first_days")
    return spark.read.parquet(f"{target}/first_days")


def device_hits_positional_sum(spark: SparkSession, base_dir: str,
                               day: dt.date = dt.date(2023, 2, 10)) -> DataFrame:
    """Total hits per day of the month from the month-to-date arrays."""
    snapshot = hit_array_snapshot(_hits(spark, base_dir), USER, "event_time", day)
    return positional_sums(snapshot, [], "hit_array", "month_start", "day", "total_hits")


# ---------------------------------------------------------------- upserted monthly arrays

def _month_dir(target: str, day: dt.date) -> str:
    return f"{target}/month={month_start(day).isoformat()}"


def read_monthly_table(spark: SparkSession, target: str) -> DataFrame | None:
    """The latest version of every month of an upserted monthly table."""
    out = None
    for month in list_partition_values(spark, target, "month"):
        latest = read_latest_version(spark, f"{target}/month={month}")
        if latest is not None:
            out = latest if out is None else out.unionByName(latest)
    return out


def _staged_day(spark: SparkSession, staged: str, day: dt.date, schema: str) -> DataFrame:
    """The staged values of one day (none when the day had no rows)."""
    if partition_exists(spark, staged, "day", day):
        return read_partition(spark, staged, "day", day, f"{schema}, day date").drop("day")
    return spark.createDataFrame([], schema)


def user_daily_values(hits: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows per known user and day."""
    return (drop_null_keys(hits.where(in_period(F.col("event_time"), first, last)), USER)
            .groupBy(*USER, F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("value")))


def load_metric_day(spark: SparkSession, day_values: DataFrame, target: str, day: dt.date,
                    metric: str = SITE_HITS, buckets: int | None = None) -> str:
    """Upsert one day of a named per-user metric (user_id, value) into its month; returns the new version's path."""
    month = _month_dir(target, day)
    current = read_latest_version(spark, month, METRIC_SCHEMA, bucket_by="user_id", buckets=buckets)
    merged = upsert_day_arrays(current, day_values, USER, day, {"metric_array": "value"}, "float",
                               match={"metric_name": metric})
    if current is not None:
        others = current.where(F.col("metric_name") != F.lit(metric))
        merged = others.unionByName(merged.select(*current.columns))
    return write_version(spark, merged.select("user_id", "month_start", "metric_name", "metric_array"), month,
                         bucket_by="user_id", buckets=buckets)


ARRAY_METRIC_LOADS = ([dt.date(2023, 1, d) for d in range(1, 13)] + [dt.date(2023, 1, 5)]
                      + [dt.date(2023, 1, d) for d in range(13, 21)]
                      + [dt.date(2023, 1, 12), dt.date(2023, 1, 20)])


def array_metrics_upsert(spark: SparkSession, base_dir: str, loads: list[dt.date] | None = None,
                         target: str | None = None, buckets: int | None = None) -> DataFrame:
    """Load days one by one (some again) into the site_hits metric arrays.

    The hit log is scanned once: daily counts are staged by day, and every
    load reads one of them.
    """
    target = target or new_run_dir(spark, "array_metrics")
    days = loads or ARRAY_METRIC_LOADS
    staged = f"{target}/_daily/{uuid.uuid4().hex}"
    write_partitions(user_daily_values(_hits(spark, base_dir), min(days), max(days)), staged, ["day"],
                     files_per_partition(spark, len(set(days))))
    written: dict[dt.date, list[str]] = {}
    for day in days:
        versions = written.setdefault(month_start(day), [])
        values = _staged_day(spark, staged, day, "user_id bigint, value bigint")
        versions.append(load_metric_day(spark, values, target, day, buckets=buckets))
        drop_replaced_versions(spark, versions)
    return read_monthly_table(spark, target)


def metric_arrays(hits: DataFrame, first: dt.date, last: dt.date, metric: str = SITE_HITS) -> DataFrame:
    """The table that loading every day from ``first`` to ``last`` produces, in one pass."""
    arrays = month_arrays(hits, USER, "event_time", first, last,
                          {"metric_array": F.count(F.lit(1))}, F.lit(0), element_type="float")
    return arrays.select("user_id", F.lit(first).alias("month_start"),
                         F.lit(metric).alias("metric_name"), "metric_array")


def stored_metric_arrays(spark: SparkSession, base_dir: str, target: str | None, last: dt.date) -> DataFrame:
    """The upserted metric table at ``target``; without one, a new table filled in one pass up to ``last``."""
    if target is None:
        target = new_run_dir(spark, "array_metrics")
        write_version(spark, metric_arrays(_hits(spark, base_dir), month_start(last), last), _month_dir(target, last), bucket_by="user_id")
    return read_monthly_table(spark, target)


def array_metrics_daily(spark: SparkSession, base_dir: str, last: dt.date = dt.date(2023, 1, 20),
                        target: str | None = None) -> DataFrame:
    """Per metric and calendar day, the sum over users of that day's position in the stored arrays."""
    return positional_sums(stored_metric_arrays(spark, base_dir, target, last), ["metric_name"], "metric_array", "month_start",
                           "metric_date", "total", out_type="double")


def array_metric_lengths(spark: SparkSession, base_dir: str, last: dt.date = dt.date(2023, 1, 20),
                         target: str | None = None) -> DataFrame:
    """Histogram of stored metric array lengths per metric; more than one length means misaligned days."""
    return check_array_lengths(stored_metric_arrays(spark, base_dir, target, last), ["metric_name"], "metric_array")


# ---------------------------------------------------------------- host activity

HOST_PERIOD = (dt.date(2023, 1, 1), dt.date(2023, 3, 31))


def host_daily_values(hits: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows and distinct non-NULL users per host and day (one pass)."""
    return (hits.where(in_period(F.col("event_time"), first, last))
            .groupBy("host", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("visitors")))


def host_month_arrays(hits: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The month of ``last`` as loading every day from ``first`` to ``last`` leaves it, in one pass."""
    days = F.sequence(F.lit(month_start(last)), F.lit(month_end(last)))
    per_host = host_daily_values(hits, first, last).groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("day", F.struct("hits", "visitors")))).alias("_days"))

    def daily(field: str) -> Column:
        return F.transform(days, lambda d: F.coalesce(F.try_element_at("_days", d)[field], F.lit(0)).cast("bigint"))

    return per_host.select("host", F.lit(month_start(last)).alias("month_start"), daily("hits").alias("hit_array"),
                           daily("visitors").alias("unique_visitors"))


def host_activity_reduced(spark: SparkSession, base_dir: str, first: dt.date = HOST_PERIOD[0],
                          last: dt.date = HOST_PERIOD[1], target: str | None = None) -> DataFrame:
    """Load the host reduced fact day by day with the positional upsert.

    Each version notes the last day loaded into it.  A run on a table that has
    versions goes on with the day after the latest complete one, so a stopped run
    loses at most the day it was loading.  The daily (host, day) aggregates of the
    days to load are staged once, partitioned by day; each month is stored as
    versions under its own folder.
    """
    target = target or new_run_dir(spark, "host_activity_reduced")
    day = max([first, *(loaded + ONE_DAY for loaded in _last_loaded(spark, f"{target}/table"))])
    staged = f"{target}/_daily/{uuid.uuid4().hex}"
    if day <= last:
        write_partitions(host_daily_values(_hits(spark, base_dir), day, last), staged, ["day"])
    written: dict[dt.date, list[str]] = {}
    while day <= last:
        values = _staged_day(spark, staged, day, "host string, hits bigint, visitors bigint")
        versions = written.setdefault(month_start(day), [])
        versions.append(load_host_day(spark, values, f"{target}/table", day))
        drop_replaced_versions(spark, versions)
        day += ONE_DAY
    return read_monthly_table(spark, f"{target}/table")


def load_host_day(spark: SparkSession, values: DataFrame, target: str, day: dt.date) -> str:
    """Put one day's (host, hits, visitors) into its month; returns the new version's path.  A day loaded again replaces itself."""
    month = _month_dir(target, day)
    current = read_latest_version(spark, month, HOST_REDUCED_SCHEMA, bucket_by="host")
    merged = upsert_day_arrays(current, values, ["host"], day, {"hit_array": "hits", "unique_visitors": "visitors"}, "bigint", full_month=True)
    loaded = max(day.isoformat(), (latest_note(spark, month) or {}).get("loaded", ""))
    return write_version(spark, merged.select("host", "month_start", "hit_array", "unique_visitors"), month, bucket_by="host",
                         note={"loaded": loaded})


def _last_loaded(spark: SparkSession, target: str) -> list[dt.date]:
    """The last day loaded into each stored month."""
    notes = [latest_note(spark, f"{target}/month={month}") for month in list_partition_values(spark, target, "month")]
    return [dt.date.fromisoformat(note["loaded"]) for note in notes if note]


def host_activity_replay_resume(spark: SparkSession, base_dir: str, stop_after: dt.date = dt.date(2023, 2, 14),
                                target: str | None = None) -> DataFrame:
    """The host reduced fact loaded by two runs: the first stops within a month, the second goes on from its last version."""
    target = target or new_run_dir(spark, "host_activity_reduced")
    host_activity_reduced(spark, base_dir, last=stop_after, target=target)
    return host_activity_reduced(spark, base_dir, target=target)
