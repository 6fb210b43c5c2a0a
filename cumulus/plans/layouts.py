"""Physical layouts of the hit log: date-partitioned, host-clustered and
sorted copies, and the file statistics to compare them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.session import new_run_dir
from cumulus.sources.sinks import file_stats, write_partitions, write_sorted
from cumulus.sources.tables import read_table, table_path

WEB_EVENT_COLUMNS = ["url", "referrer", "user_id", "device_id", "host", "event_time"]


def write_events_by_date(events: DataFrame, target: str,
                         dates: Sequence[dt.date] | None = None, files_per_date: int = 4) -> None:
    """Store hits partitioned by event date.

    With ``dates`` only those days are (re)written; every other date folder
    stays untouched (dynamic partition overwrite).  Rows are dealt by date
    and a hash first, so a date has at most ``files_per_date`` files however many
    tasks read the log, and day-bounded readers prune to their folders.
    """
    df = events.withColumn("event_date", F.to_date("event_time"))
    if dates is not None:
        df = df.where(F.col("event_date").isin(list(dates)))
    write_partitions(df, target, ["event_date"], files_per_date)


def events_date_partitioned_write(spark: SparkSession, base_dir: str,
                                  target: str | None = None) -> DataFrame:
    """The hit log stored one folder per event date, read back."""
    target = target or new_run_dir(spark, "web_events_by_date")
    write_events_by_date(read_table(spark, base_dir, "web_events"), target)
    return spark.read.parquet(target).select(*WEB_EVENT_COLUMNS, "event_date")


def events_sorted_write(spark: SparkSession, base_dir: str, target: str | None = None,
                        partitions: int | None = None) -> DataFrame:
    """The hit log clustered by host and sorted by host and time within files."""
    target = target or new_run_dir(spark, "web_events_sorted")
    write_sorted(read_table(spark, base_dir, "web_events"), target, ["host"], ["host", "event_time"],
                 partitions=partitions)
    return spark.read.parquet(target).select(*WEB_EVENT_COLUMNS)


def table_file_stats(spark: SparkSession, base_dir: str, table: str = "web_events") -> DataFrame:
    """Bytes, files and rows of a stored table (metadata columns only)."""
    return file_stats(spark, table_path(base_dir, table))
