"""Daily traffic from a hit log whose messages arrive late and more than once.

A load takes the messages that arrived on one day, but counts each on the day of
its event.  Two tables make that repeatable:

* ``arrivals`` -- one slim row a message, under its arrival day and then its event
  day.  A load replaces its arrival day's folder and touches no other.
* ``traffic`` -- hits per event day and host.  A load rewrites exactly the event
  days that it brought messages for, from all their arrivals so far.

Messages are equal if their text is.  Equal texts have the same event day, so
redelivered ones meet there whichever loads brought them, and the hit counts for
the earliest.  Messages without a usable event time are kept with their text in
``quarantine``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.activity import in_period
from cumulus.session import new_run_dir
from cumulus.sources.sinks import list_partition_values, write_partitions
from cumulus.sources.tables import table_path
from cumulus.streaming.decode import parse_messages, read_raw_hits

TRAFFIC_COLUMNS = ["event_date", "host", "num_hits", "late_hits", "last_load_date"]
ARRIVAL_SCHEMA = "hit binary, host string, rejected string, load_date date, event_date date"
NO_EVENT_DATE = "__HIVE_DEFAULT_PARTITION__"


def load_arrival_day(spark: SparkSession, raw: DataFrame, target: str, day: dt.date) -> list[dt.date]:
    """Load the messages that arrived on ``day``; returns the event days whose traffic was rewritten.

    Loading a day again gives the same tables, also after a load that stopped
    half-way.  A repeated load may bring more messages of its day, not fewer.
    """
    parsed = parse_messages(raw.where(in_period(F.col("received_at"), day, day)))
    event_date = F.to_date("event_timestamp")
    arrived = parsed.select(F.unhex(F.sha2("value", 256)).alias("hit"), "host", F.when(event_date.isNull(), F.col("value")).alias("rejected"),
                            event_date.alias("event_date"))
    # Few files for the odd late hit, several for the day itself.
    folder = f"{target}/arrivals/load_date={day}"
    arrived.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_date").parquet(folder)
    touched = [v for v in list_partition_values(spark, folder, "event_date") if v != NO_EVENT_DATE]
    if touched:
        arrivals = (spark.read.schema(ARRIVAL_SCHEMA).option("basePath", f"{target}/arrivals")
                    .parquet(*[f"{target}/arrivals/load_date=*/event_date={v}" for v in touched]))
        write_partitions(count_hits(arrivals).hint("rebalance", "event_date"), f"{target}/traffic", ["event_date"])
    return [dt.date.fromisoformat(v) for v in touched]


def count_hits(arrivals: DataFrame) -> DataFrame:
    """Traffic per event day and host from (hit, host, load_date, event_date) rows; equal hits count once, for the earliest load."""
    hits = arrivals.groupBy("event_date", "hit").agg(F.min("load_date").alias("load_date"), F.first("host").alias("host"))
    return hits.groupBy("event_date", "host").agg(
        F.count(F.lit(1)).alias("num_hits"), F.count_if(F.col("load_date") > F.col("event_date")).alias("late_hits"),
        F.max("load_date").alias("last_load_date"))


def quarantined_messages(spark: SparkSession, target: str) -> DataFrame:
    """(load_date, value) of the messages that could not be counted."""
    return (spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{target}/arrivals").where("event_date IS NULL")
            .select("load_date", F.col("rejected").alias("value")))


def daily_hits_late_restatement(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the whole log by arrival day, one day after another, and return the daily traffic."""
    target = target or new_run_dir(spark, "hit_traffic")
    raw = read_raw_hits(spark, table_path(base_dir, "raw_hits"))
    first, last = raw.agg(F.min("received_at"), F.max("received_at")).first()
    for n in range((last.date() - first.date()).days + 1 if first else 0):
        load_arrival_day(spark, raw, target, first.date() + dt.timedelta(days=n))
    if not list_partition_values(spark, f"{target}/traffic", "event_date"):
        return spark.createDataFrame([], "event_date date, host string, num_hits bigint, late_hits bigint, last_load_date date")
    return spark.read.parquet(f"{target}/traffic").select(*TRAFFIC_COLUMNS)
