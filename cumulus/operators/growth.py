"""Growth accounting: daily and weekly lifecycle states per user, and retention.

States, with g = days from the latest earlier active day to the day D:

    active on D:  no earlier activity -> New (both)
                  daily:  g = 1 Retained, else Resurrected
                  weekly: g <= 7 Retained, else Resurrected
    idle on D:    daily:  g = 1 Churned, else Stale
                  weekly: g <= 7 Retained, g = 8 Churned, else Stale
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.activity import active_days, empty_dates

ACTIVE_DAILY_STATES = ("New", "Retained", "Resurrected")


def _states(active: Column, prev_last: Column, day: Column) -> tuple[Column, Column]:
    g = F.datediff(day, prev_last)
    daily = (F.when(active & prev_last.isNull(), F.lit("New"))
              .when(active & (g == 1), F.lit("Retained"))
              .when(active, F.lit("Resurrected"))
              .when(g == 1, F.lit("Churned"))
              .otherwise(F.lit("Stale")))
    weekly = (F.when(active & prev_last.isNull(), F.lit("New"))
               .when(active & (g <= 7), F.lit("Retained"))
               .when(active, F.lit("Resurrected"))
               .when(g <= 7, F.lit("Retained"))
               .when(g == 8, F.lit("Churned"))
               .otherwise(F.lit("Stale")))
    return daily, weekly


def growth_backfill(events: DataFrame, keys: Sequence[str], ts: str, start: dt.date,
                    end: dt.date, emit: Sequence[dt.date] | None = None) -> DataFrame:
    """Lifecycle state of every user on every day from its first activity to ``end``.

    One aggregation on the user key gathers the user's distinct active days
    (at most one per calendar day); every daily row is then derived from that
    array, so the plan has a single shuffle whatever the number of days.
    """
    days = active_days(events, keys, ts, start, end)
    per_key = days.groupBy(*keys).agg(F.array_sort(F.collect_list("day")).alias("_days"))
    spine = per_key.select(*keys, "_days",
                           F.explode(F.sequence(F.element_at("_days", 1), F.lit(end))).alias("date"))
    if emit is not None:
        spine = spine.where(F.col("date").isin(list(emit)))
    so_far = F.filter("_days", lambda d: d <= F.col("date"))
    staged = spine.select(*keys, "date", so_far.alias("dates_active"),
                          F.element_at("_days", 1).alias("first_active_date"))
    last = F.element_at("dates_active", -1)
    active = last == F.col("date")
    prev_last = F.when(active, F.try_element_at("dates_active", F.lit(-2))).otherwise(last)
    daily, weekly = _states(active, prev_last, F.col("date"))
    return staged.select(*keys, "date", "first_active_date", last.alias("last_active_date"),
                         daily.alias("daily_active_state"), weekly.alias("weekly_active_state"),
                         "dates_active")


def growth_step(prev: DataFrame | None, active_today: DataFrame, keys: Sequence[str],
                day: dt.date) -> DataFrame:
    """Advance the growth-accounting table from the state of D-1 to D.

    ``active_today`` holds the keys active on D.  Every known user keeps a
    row each day; users active for the first time on D join as New.
    """
    today = active_today.select(*keys).distinct().withColumn("_active", F.lit(True))
    cols = ["first_active_date", "last_active_date", "dates_active"]
    if prev is None:
        merged = today
        for c in cols:
            merged = merged.withColumn(c, F.lit(None).cast("array<date>" if c == "dates_active" else "date"))
    else:
        merged = prev.select(*keys, *cols).join(today, list(keys), "full")
    d = F.lit(day)
    active = F.coalesce(F.col("_active"), F.lit(False))
    daily, weekly = _states(active, F.col("last_active_date"), d)
    return merged.select(
        *keys, d.alias("date"),
        F.coalesce(F.col("first_active_date"), d).alias("first_active_date"),
        F.when(active, d).otherwise(F.col("last_active_date")).alias("last_active_date"),
        daily.alias("daily_active_state"), weekly.alias("weekly_active_state"),
        F.concat(F.coalesce(F.col("dates_active"), empty_dates()),
                 F.when(active, F.array(d)).otherwise(empty_dates())).alias("dates_active"))


def activity_by_first_day(events: DataFrame, keys: Sequence[str], ts: str, start: dt.date, end: dt.date) -> DataFrame:
    """(first_active_date, date, users): how many users of each first day were
    active on ``date``.  At most one row per pair of days."""
    per_key = (active_days(events, keys, ts, start, end).groupBy(*keys)
               .agg(F.min("day").alias("first_active_date"), F.collect_list("day").alias("_days")))
    return (per_key.select("first_active_date", F.explode("_days").alias("date"))
            .groupBy("first_active_date", "date").agg(F.count(F.lit(1)).alias("users")))


def retention_curve(activity: DataFrame, end: dt.date, by: Sequence[Column] = ()) -> DataFrame:
    """Users and active share by days since first activity (the J-curve), from
    ``activity_by_first_day``; ``by`` may group the first days."""
    none = F.lit(0).cast("bigint")
    active = F.array(F.struct("date", none.alias("size"), F.col("users").alias("active")))
    # The users of a first day count on every day from then on, active or not.
    due = F.transform(F.sequence("first_active_date", F.lit(end)),
                      lambda d: F.struct(d.alias("date"), F.col("users").alias("size"), none.alias("active")))
    rows = activity.select("first_active_date", F.inline(
        F.when(F.col("date") == F.col("first_active_date"), F.concat(active, due)).otherwise(active)))
    return (rows.groupBy(*by, F.datediff("date", "first_active_date").alias("days_since_first_active"))
            .agg(F.sum("size").alias("num_users"), (F.sum("active") / F.sum("size")).alias("pct_active")))


def daily_state_counts(events: DataFrame, keys: Sequence[str], ts: str, start: dt.date, end: dt.date) -> DataFrame:
    """Users per day in each daily lifecycle state, where there are any.

    Only active days and the days after them are counted; users known by a
    day and in no other state on it are Stale.
    """
    per_key = active_days(events, keys, ts, start, end).groupBy(*keys).agg(F.array_sort(F.collect_list("day")).alias("_days"))
    days = F.col("_days")

    def active(d, i):
        gap = F.datediff(d, F.get(days, i - 1))
        return F.struct(d.alias("date"), F.when(i == 0, "New").when(gap == 1, "Retained").otherwise("Resurrected").alias("state"))

    last_of_run = F.filter(days, lambda d, i: (d < F.lit(end)) & (F.coalesce(F.datediff(F.get(days, i + 1), d), F.lit(2)) > 1))
    churned = F.transform(last_of_run, lambda d: F.struct(F.date_add(d, 1).alias("date"), F.lit("Churned").alias("state")))
    counts = per_key.select(F.inline(F.concat(F.transform(days, active), churned))).groupBy("date", "state").agg(F.count(F.lit(1)).alias("n"))
    every_day = events.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"),
                                                    F.lit("Stale").alias("state"), F.lit(0).cast("bigint").alias("n"))
    others = (*ACTIVE_DAILY_STATES, "Churned")
    per_day = counts.unionByName(every_day).groupBy("date").agg(
        *[F.sum(F.when(F.col("state") == s, F.col("n")).otherwise(0)).alias(s) for s in others])
    # One row a day, so this window is small.
    known = F.sum("New").over(Window.orderBy("date"))
    per_day = per_day.withColumn("Stale", known - sum(F.col(s) for s in others))
    return per_day.select("date", F.inline(F.array(*[
        F.struct(F.lit(s).alias("daily_active_state"), F.col(s).alias("num_users")) for s in (*others, "Stale")]))).where("num_users > 0")
