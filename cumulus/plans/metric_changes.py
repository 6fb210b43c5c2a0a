"""Monthly metric arrays stored as a base and daily changes, merged when read.

A load stores one day's values and nothing else.  Readers lay the changes over
the base; from time to time ``compact_month`` turns both into a new base.  A base
notes which version of which day it holds.  A day loaded again is a newer version
than the noted one, so it replaces its old values, and an interrupted compaction
leaves the old base with all its changes readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.arrays import month_start
from cumulus.plans.reduced_facts import SITE_HITS, user_daily_values
from cumulus.session import new_run_dir
from cumulus.sources.sinks import latest_note, latest_version, list_partition_values, read_latest_version, write_partitions, write_version
from cumulus.sources.tables import read_partition, read_table

BASE_SCHEMA = "user_id bigint, metric_array array<float>"
CHANGE_SCHEMA = "user_id bigint, value float, day date, v int"
ONE_DAY = dt.timedelta(days=1)


def store_day(spark: SparkSession, values: DataFrame, month: str, day: dt.date) -> None:
    """Add one day's (user_id, value) rows to the month at ``month``."""
    write_version(spark, values.select("user_id", F.col("value").cast("float").alias("value")), f"{month}/changes/day={day}")


def _loaded(spark: SparkSession, month: str) -> dict[str, int]:
    """The latest complete version of every day loaded into the month."""
    found = {day: latest_version(spark, f"{month}/changes/day={day}") for day in list_partition_values(spark, f"{month}/changes", "day")}
    return {day: version for day, version in found.items() if version is not None}


def read_month(spark: SparkSession, month: str, buckets: int | None = None) -> DataFrame | None:
    """(user_id, metric_array): an element for each day up to the last one loaded, 0 without a value.

    The base is bucketed on the user, so only the changes since are shuffled.
    Users without any value other than 0 have no row.
    """
    loaded = _loaded(spark, month)
    if not loaded:
        return None
    held = latest_note(spark, f"{month}/base") or {}
    changed = [day for day, version in loaded.items() if held.get(day) != version]
    base = read_latest_version(spark, f"{month}/base", BASE_SCHEMA, "user_id", buckets)
    if base is None:
        base = spark.createDataFrame([], BASE_SCHEMA)
    if changed:
        paths = [f"{month}/changes/day={day}/v={loaded[day]}" for day in changed]
        per_user = (spark.read.schema(CHANGE_SCHEMA).option("basePath", f"{month}/changes").parquet(*paths)
                    .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "value"))).alias("_changes")))
        base = base.join(per_user, "user_id", "full")
    else:
        base = base.withColumn("_changes", F.lit(None).cast("map<date,float>"))
    last = dt.date.fromisoformat(max(loaded))
    days = F.sequence(F.lit(month_start(last)), F.lit(last))
    new_days = F.array(*[F.lit(day).cast("date") for day in changed]).cast("array<date>")
    arrays = base.select("user_id", F.transform(days, lambda d, i: F.coalesce(
        F.when(F.array_contains(new_days, d), F.try_element_at("_changes", d)).otherwise(F.try_element_at("metric_array", i + 1)),
        F.lit(0)).cast("float")).alias("metric_array"))
    return arrays.where(F.exists("metric_array", lambda x: x != 0))


def compact_month(spark: SparkSession, month: str, buckets: int | None = None) -> None:
    """Store what readers see as the month's next base."""
    loaded, table = _loaded(spark, month), read_month(spark, month, buckets)
    if table is not None:
        write_version(spark, table, f"{month}/base", bucket_by="user_id", buckets=buckets, note=loaded)


def read_metric(spark: SparkSession, target: str, metric: str = SITE_HITS) -> DataFrame:
    """All stored months as (user_id, month_start, metric_name, metric_array)."""
    out = spark.createDataFrame([], "user_id bigint, month_start date, metric_name string, metric_array array<float>")
    for first in list_partition_values(spark, target, "month"):
        table = read_month(spark, f"{target}/month={first}")
        if table is not None:
            out = out.unionByName(table.select("user_id", F.lit(first).cast("date").alias("month_start"), F.lit(metric).alias("metric_name"), "metric_array"))
    return out


def array_metrics_compaction(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2023, 3, 31),
                             compact_every: int = 10, target: str | None = None) -> DataFrame:
    """Load site hits day by day, compact each month every ``compact_every`` days, and return what readers see."""
    target = target or new_run_dir(spark, "metric_changes")
    staged = f"{target}/_daily/{uuid.uuid4().hex}"
    write_partitions(user_daily_values(read_table(spark, base_dir, "web_events"), first, last), staged, ["day"], 1)
    with_hits, day = set(list_partition_values(spark, staged, "day")), first
    while day <= last:
        month = f"{target}/month={month_start(day)}"
        values = (read_partition(spark, staged, "day", day, "user_id bigint, value bigint, day date") if day.isoformat() in with_hits
                  else spark.createDataFrame([], "user_id bigint, value bigint"))
        store_day(spark, values, month, day)
        if day.day % compact_every == 0:
            compact_month(spark, month)
        day += ONE_DAY
    return read_metric(spark, target)
