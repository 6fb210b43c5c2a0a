"""Reduced facts: one row per entity and month with an array of daily values,
position i holding day i of the month.

Arrays are built from a per-entity map of daily values (bounded by the days
of one month), and daily loads write the day's position instead of
appending, so reloading a day is idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.operators.activity import drop_null_keys, in_period


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_end(day: dt.date) -> dt.date:
    nxt = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def _daily_values(events: DataFrame, keys: Sequence[str], ts: str, first: dt.date, last: dt.date,
                  values: dict[str, Column], drop_nulls: bool) -> DataFrame:
    src = events.where(in_period(F.col(ts), first, last))
    if drop_nulls:
        src = drop_null_keys(src, keys)
    return src.groupBy(*keys, F.to_date(F.col(ts)).alias("_d")).agg(
        *[v.alias(n) for n, v in values.items()])


def _lookup(values: Column, filler: Column, element_type: str):
    return lambda d: F.coalesce(F.try_element_at(values, d), filler).cast(element_type)


def _put(old: Column, new_value: Column, pos: int, zero: Column):
    return lambda i: F.when(i == pos, new_value).otherwise(F.coalesce(F.try_element_at(old, i), zero))


def month_arrays(events: DataFrame, keys: Sequence[str], ts: str, first: dt.date, last: dt.date,
                 values: dict[str, Column], idle: Column | None, element_type: str = "bigint",
                 drop_nulls: bool = True) -> DataFrame:
    """Arrays of daily aggregates for days ``first``..``last`` of one month.

    ``values`` maps output array names to aggregate expressions; ``idle`` is
    the element for days without rows (NULL or 0).  Also returns the first
    day with rows as ``_first_day``.
    """
    daily = _daily_values(events, keys, ts, first, last, values, drop_nulls)
    per_key = daily.groupBy(*keys).agg(
        F.min("_d").alias("_first_day"),
        *[F.map_from_entries(F.collect_list(F.struct("_d", n))).alias(f"_m_{n}") for n in values])
    days = F.sequence(F.lit(first), F.lit(last))
    filler = F.lit(None) if idle is None else idle
    return per_key.select(
        *keys, "_first_day",
        *[F.transform(days, _lookup(F.col(f"_m_{n}"), filler, element_type)).alias(n) for n in values])


def hit_array_snapshot(events: DataFrame, keys: Sequence[str], ts: str, day: dt.date) -> DataFrame:
    """Month-to-date daily hits (NULL on idle days) and first day seen, as of ``day``."""
    first = month_start(day)
    arrays = month_arrays(events, keys, ts, first, day, {"hit_array": F.count(F.lit(1))}, None)
    return arrays.select(*keys, F.lit(first).alias("month_start"), "hit_array",
                         F.col("_first_day").alias("first_found_date"), F.lit(day).alias("date_partition"))


def hit_array_backfill(events: DataFrame, keys: Sequence[str], ts: str, first: dt.date, last: dt.date) -> DataFrame:
    """``hit_array_snapshot`` of every day from ``first``, the first of a month, to ``last``, in one pass."""
    month = F.trunc("_d", "month").cast("date")
    per_month = (_daily_values(events, keys, ts, first, last, {"_n": F.count(F.lit(1))}, True)
                 .groupBy(*keys, month.alias("month_start"))
                 .agg(F.min("_d").alias("first_found_date"), F.map_from_entries(F.collect_list(F.struct("_d", "_n"))).alias("_days")))
    end = F.least(F.last_day("month_start"), F.lit(last))
    daily = per_month.withColumn("date_partition", F.explode(F.sequence("first_found_date", end)))
    hits = F.transform(F.sequence("month_start", "date_partition"), lambda d: F.try_element_at("_days", d))
    return daily.select(*keys, "month_start", hits.alias("hit_array"), "first_found_date", "date_partition")


def hit_array_step(prev: DataFrame | None, events: DataFrame, keys: Sequence[str], ts: str,
                   day: dt.date) -> DataFrame:
    """Advance the month-to-date hit arrays from the snapshot of D-1 to D.

    On the first day of a month the previous snapshot is ignored, so arrays
    and first-seen dates restart.
    """
    first = month_start(day)
    today = _daily_values(events, keys, ts, day, day, {"_n": F.count(F.lit(1))}, True).drop("_d")
    offset = (day - first).days
    if prev is None or day == first:
        merged = (today.withColumn("hit_array", F.lit(None).cast("array<bigint>"))
                       .withColumn("first_found_date", F.lit(None).cast("date")))
    else:
        merged = prev.select(*keys, "hit_array", "first_found_date").join(today, list(keys), "full")
    padding = F.array_repeat(F.lit(None).cast("bigint"), offset)
    return merged.select(
        *keys, F.lit(first).alias("month_start"),
        F.concat(F.coalesce(F.col("hit_array"), padding), F.array(F.col("_n").cast("bigint"))).alias("hit_array"),
        F.least(F.col("first_found_date"), F.when(F.col("_n").isNotNull(), F.lit(day))).alias("first_found_date"),
        F.lit(day).alias("date_partition"))


def upsert_day_arrays(table: DataFrame | None, day_values: DataFrame, keys: Sequence[str],
                      day: dt.date, arrays: dict[str, str], element_type: str,
                      full_month: bool = False, match: dict[str, str] | None = None) -> DataFrame:
    """Insert or update one day's position in monthly arrays.

    ``day_values`` holds ``keys`` and one value column per array (see
    ``arrays``: array column -> value column).  Rows of ``day``'s month that
    match ``match`` (e.g. a metric name) are merged with a full outer join:
    new keys are inserted with zeros before the day, existing keys get the
    day's position replaced (0 when idle), never appended twice.  Arrays span
    the days loaded so far, or the whole month with ``full_month``.
    Returns the month's rows only.
    """
    first = month_start(day)
    pos = (day - first).days + 1
    match = match or {}
    cur = day_values.select(*keys, *[F.col(v).alias(f"_v_{a}") for a, v in arrays.items()])
    pos_last = pos
    if table is None:
        merged = cur
        for a in arrays:
            merged = merged.withColumn(a, F.lit(None).cast(f"array<{element_type}>"))
    else:
        cond = F.col("month_start") == F.lit(first)
        for k, v in match.items():
            cond = cond & (F.col(k) == F.lit(v))
        month = table.where(cond)
        # A key first seen on a reloaded earlier day still gets an element for every day loaded.
        loaded = month.agg(*[F.max(F.size(a)) for a in arrays]).first()
        pos_last = max([pos, *(n for n in loaded if n)])
        merged = month.select(*keys, *arrays).join(cur, list(keys), "full")
    zero = F.lit(0).cast(element_type)
    out = []
    for a in arrays:
        old = F.coalesce(F.col(a), F.array().cast(f"array<{element_type}>"))
        length = F.lit((month_end(day) - first).days + 1) if full_month else F.lit(pos_last)
        new_value = F.coalesce(F.col(f"_v_{a}").cast(element_type), zero)
        out.append(F.transform(F.sequence(F.lit(1), length), _put(old, new_value, pos, zero)).alias(a))
    return merged.select(*keys, F.lit(first).alias("month_start"),
                         *[F.lit(v).alias(k) for k, v in match.items()], *out)


def positional_sums(df: DataFrame, keys: Sequence[str], array: str, start_col: str,
                    date_col: str, out: str, out_type: str = "bigint") -> DataFrame:
    """Sum arrays by position (missing or NULL elements count 0) and date each
    position as ``start_col + position``."""
    exploded = df.select(*keys, start_col, F.posexplode(array).alias("_pos", "_v"))
    return (exploded.groupBy(*keys, F.date_add(F.col(start_col), F.col("_pos")).alias(date_col))
                    .agg(F.coalesce(F.sum(F.coalesce("_v", F.lit(0))), F.lit(0)).cast(out_type).alias(out)))


def sum_positions(df: DataFrame, keys: Sequence[str], array: str,
                  positions: dict[str, int]) -> DataFrame:
    """Totals of chosen 1-based positions per group; missing counts 0."""
    return df.groupBy(*keys).agg(*[
        F.sum(F.coalesce(F.try_element_at(F.col(array), F.lit(p)), F.lit(0))).cast("bigint").alias(n)
        for n, p in positions.items()])
