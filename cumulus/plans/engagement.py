"""Engagement reports over the hit log: rolling active users, the channels that bring signups and users' ways through a site."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.classify import referrer_channel
from cumulus.operators.activity import active_days
from cumulus.operators.analytics import share_of, visit_moves
from cumulus.sources.tables import read_table

PERIOD = (dt.date(2023, 1, 1), dt.date(2023, 3, 31))
WINDOWS = {"dau": 1, "wau": 7, "mau": 32}
SIGNUP_URL = "/signup"


def rolling_active_users(spark: SparkSession, base_dir: str, start: dt.date = PERIOD[0], end: dt.date = PERIOD[1]) -> DataFrame:
    """Distinct users of the last 1, 7 and 32 days, per day and host; host NULL stands for all hosts.

    An active day counts from that day until the window or the user's next
    active day ends it, so every active day adds one entry and one exit to the
    daily totals, and no user is repeated for each day of a window.
    """
    per_host = active_days(read_table(spark, base_dir, "web_events").where("user_id IS NOT NULL"), ["host", "user_id"], "event_time", start, end)
    days = per_host.unionByName(per_host.select(F.lit(None).cast("string").alias("host"), "user_id", "day").distinct())
    following = F.lead("day").over(Window.partitionBy("host", "user_id").orderBy("day"))
    changes = days.withColumn("next", following).select("host", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col("day").alias("date"), F.lit(1).alias("change")) for name in WINDOWS], *[
        F.struct(F.lit(name).alias("name"), F.least(F.date_add("day", size), "next").alias("date"), F.lit(-1).alias("change"))
        for name, size in WINDOWS.items()])).alias("c")).select("host", "c.*")
    daily = changes.groupBy("host", "date").agg(*[F.sum(F.when(F.col("name") == n, F.col("change")).otherwise(0)).alias(n) for n in WINDOWS])
    spine = (daily.select("host").distinct().withColumn("date", F.explode(F.sequence(F.lit(start), F.lit(end))))
             .select("host", "date", *[F.lit(0).cast("long").alias(n) for n in WINDOWS]))
    so_far = Window.partitionBy("host").orderBy("date")
    totals = spine.unionByName(daily).groupBy("host", "date").agg(*[F.sum(n).alias(n) for n in WINDOWS])
    return (totals.select("date", "host", *[F.sum(n).over(so_far).alias(n) for n in WINDOWS]).where(F.col("date") <= end)
            .withColumn("stickiness", F.try_divide(F.col("dau").cast("double"), F.col("mau"))))


def signup_channel_attribution(spark: SparkSession, base_dir: str, signup_url: str = SIGNUP_URL) -> DataFrame:
    """Signups per channel of the first and of the last outside referrer up to each user's signup."""
    hits = read_table(spark, base_dir, "web_events").where("user_id IS NOT NULL")
    signups = hits.where(F.col("url") == signup_url).groupBy("user_id").agg(F.min("event_time").alias("signed_up"))
    touches = (hits.where("referrer IS NOT NULL").select("user_id", "event_time", "referrer", referrer_channel(F.col("referrer")).alias("channel"))
               .where("channel <> 'On Site'").join(signups, "user_id").where("event_time <= signed_up")
               .groupBy("user_id", "event_time").agg(F.min(F.struct("referrer", "channel")).alias("touch")))
    ends = touches.groupBy("user_id").agg(F.min(F.struct("event_time", "touch")).alias("first"), F.max(F.struct("event_time", "touch")).alias("last"))
    channels = signups.join(ends, "user_id", "left").select(F.explode(F.array(
        F.struct(F.coalesce("first.touch.channel", F.lit("Direct")).alias("channel"), F.lit(1).alias("first"), F.lit(0).alias("last")),
        F.struct(F.coalesce("last.touch.channel", F.lit("Direct")).alias("channel"), F.lit(0).alias("first"), F.lit(1).alias("last")))).alias("t"))
    return channels.groupBy("t.channel").agg(F.sum("t.first").alias("first_touch_signups"), F.sum("t.last").alias("last_touch_signups"))


def visit_page_flows(spark: SparkSession, base_dir: str, gap: str = "5 MINUTES") -> DataFrame:
    """Moves between pages within visits, per host; NULL stands for the outside, before a visit and after it."""
    hits = (read_table(spark, base_dir, "web_events").where("user_id IS NOT NULL")
            .select("user_id", "host", "event_time", F.substring_index("url", "?", 1).alias("page")).distinct())
    step = ["host", "from_page", "to_page"]
    per_user = visit_moves(hits, ["user_id", "host"], "event_time", "page", gap).groupBy(*step, "user_id").agg(F.count("*").alias("moves"))
    return (per_user.groupBy(*step).agg(F.sum("moves").alias("num_moves"), F.count("*").alias("num_users"))
            .withColumn("share", share_of("num_moves", ["host", "from_page"])))
