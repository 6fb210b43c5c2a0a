"""Daily activity facts and cumulative date lists.

Every cumulative table has two forms:

* a *step* that takes the previous period's snapshot and one period of facts
  and produces the next snapshot (the daily job), and
* a *snapshot/backfill* that computes any period directly from the facts in
  one plan, for first loads and for re-deriving history.

The backfill never loops the step inside one lineage: it groups each entity's
distinct active days once (a bounded array: at most one element per calendar
day) and derives every period from that array with array functions, so the
only shuffle is one aggregation on the entity key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def empty_dates() -> Column:
    """A typed empty array of dates."""
    return F.array().cast("array<date>")


def _lit_date(value: dt.date | Column) -> Column:
    return F.lit(value) if isinstance(value, dt.date) else value


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key columns are all present."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def daily_activity(events: DataFrame, keys: Sequence[str], ts: str,
                   date_col: str = "activity_date", count_col: str = "hits",
                   drop_nulls: bool = True) -> DataFrame:
    """Rows per entity and calendar day of ``ts`` (map-side combined, so hot
    entities are reduced before the shuffle)."""
    src = drop_null_keys(events, keys) if drop_nulls else events
    return (src.groupBy(*[F.col(k) for k in keys], F.to_date(F.col(ts)).alias(date_col))
               .agg(F.count(F.lit(1)).alias(count_col)))


def in_period(ts: Column, start: dt.date | None, end: dt.date | None) -> Column:
    """Predicate on a timestamp for calendar days start..end (inclusive).

    Expressed as a range on the raw column so Parquet min/max statistics
    (and date partitions) prune the scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(dt.datetime.combine(start, dt.time())))
    if end is not None:
        cond = cond & (ts < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
    return cond


def active_days(events: DataFrame, keys: Sequence[str], ts: str,
                start: dt.date | None = None, end: dt.date | None = None,
                drop_nulls: bool = True, day_col: str = "day") -> DataFrame:
    """Distinct (keys, day) pairs with at least one row in start..end."""
    src = events.where(in_period(F.col(ts), start, end))
    if drop_nulls:
        src = drop_null_keys(src, keys)
    return src.select(*keys, F.to_date(F.col(ts)).alias(day_col)).distinct()


def datelist_snapshot(events: DataFrame, keys: Sequence[str], ts: str,
                      start: dt.date, as_of: dt.date, list_col: str = "dates_active",
                      date_col: str = "date", drop_nulls: bool = True) -> DataFrame:
    """One row per entity active in start..as_of with its distinct active
    dates, oldest first (the snapshot a chain of daily steps reaches)."""
    days = active_days(events, keys, ts, start, as_of, drop_nulls)
    return (days.groupBy(*keys)
                .agg(F.array_sort(F.collect_list("day")).alias(list_col))
                .select(*keys, F.lit(as_of).alias(date_col), list_col))


def datelist_step(prev: DataFrame | None, active_today: DataFrame, keys: Sequence[str],
                  day: dt.date, list_col: str = "dates_active",
                  date_col: str = "date") -> DataFrame:
    """Advance a cumulative date-list snapshot by one day.

    ``active_today`` holds the keys active on ``day`` (see ``active_days``).
    Entities active on ``day`` get it appended; the others are carried
    unchanged.  ``prev`` is the snapshot of the day before (None on the first
    day of the chain).
    """
    today = active_today.select(*keys).distinct().withColumn("_active", F.lit(True))
    if prev is None:
        merged = today.withColumn(list_col, empty_dates())
    else:
        merged = prev.select(*keys, list_col).join(today, list(keys), "full")
    return merged.select(
        *keys,
        F.lit(day).alias(date_col),
        F.concat(F.coalesce(F.col(list_col), empty_dates()),
                 F.when(F.col("_active"), F.array(F.lit(day))).otherwise(empty_dates())
                 ).alias(list_col))


def datelist_backfill(events: DataFrame, keys: Sequence[str], ts: str, start: dt.date,
                      end: dt.date, list_col: str = "dates_active", date_col: str = "date",
                      emit: Sequence[dt.date] | None = None,
                      drop_nulls: bool = True) -> DataFrame:
    """Every daily snapshot from each entity's first active day to ``end``.

    ``emit`` limits the output to the listed days (the history arrays make a
    full backfill quadratic in the number of days, so callers that need only
    some snapshots should say so).
    """
    days = active_days(events, keys, ts, start, end, drop_nulls)
    per_key = days.groupBy(*keys).agg(F.array_sort(F.collect_list("day")).alias("_days"))
    spine = per_key.select(*keys, "_days", F.explode(
        F.sequence(F.element_at("_days", 1), F.lit(end))).alias(date_col))
    if emit is not None:
        spine = spine.where(F.col(date_col).isin(list(emit)))
    return spine.select(*keys, date_col,
                        F.filter("_days", lambda d: d <= F.col(date_col)).alias(list_col))


def pair_active_days(events: DataFrame, dims: DataFrame, fact_key: str, dim_key: str,
                     keys: Sequence[str], dim_col: str, ts: str, start: dt.date,
                     end: dt.date) -> DataFrame:
    """Distinct (keys, dim value, day) for facts joined to a dimension attribute.

    Facts are reduced to distinct (keys, dim_key, day) before the join, so a
    hot device or user adds at most one row per day to the shuffle.
    """
    facts = drop_null_keys(events.where(in_period(F.col(ts), start, end)), [*keys, fact_key])
    facts = facts.select(*keys, fact_key, F.to_date(F.col(ts)).alias("day")).distinct()
    attrs = dims.where(F.col(dim_key).isNotNull() & F.col(dim_col).isNotNull()) \
                .select(F.col(dim_key).alias(fact_key), dim_col).distinct()
    return facts.join(attrs, fact_key).select(*keys, dim_col, "day").distinct()


def datelist_map_snapshot(pairs: DataFrame, keys: Sequence[str], dim_col: str, as_of: dt.date,
                          map_col: str, date_col: str = "date") -> DataFrame:
    """Per entity, a map from dimension value to its distinct active dates
    (oldest first), from distinct (keys, dim value, day) rows."""
    per_value = (pairs.where(F.col("day") <= F.lit(as_of))
                 .groupBy(*keys, dim_col)
                 .agg(F.array_sort(F.collect_list("day")).alias("_days")))
    return (per_value.groupBy(*keys)
            .agg(F.map_from_entries(F.collect_list(F.struct(dim_col, "_days"))).alias(map_col))
            .select(*keys, F.lit(as_of).alias(date_col), map_col))


def datelist_map_step(prev: DataFrame | None, pairs: DataFrame, keys: Sequence[str],
                      dim_col: str, day: dt.date, map_col: str,
                      date_col: str = "date") -> DataFrame:
    """Advance a per-dimension date-list map by one day: append ``day`` to the
    list of every dimension value active today, creating entries as needed."""
    today = (pairs.where(F.col("day") == F.lit(day))
             .groupBy(*keys)
             .agg(F.map_from_entries(F.collect_list(
                 F.struct(dim_col, F.array(F.lit(day))))).alias("_today")))
    empty_map = F.create_map().cast(f"map<string,array<date>>")
    if prev is None:
        merged = today.withColumn(map_col, empty_map)
    else:
        merged = prev.select(*keys, map_col).join(today, list(keys), "full")
    combined = F.map_zip_with(
        F.coalesce(F.col(map_col), empty_map), F.coalesce(F.col("_today"), empty_map),
        lambda k, old, new: F.concat(F.coalesce(old, empty_dates()), F.coalesce(new, empty_dates())))
    return merged.select(*keys, F.lit(day).alias(date_col), combined.alias(map_col))


def date_spine(events: DataFrame, keys: Sequence[str], ts: str, end: dt.date,
               day_col: str = "day") -> DataFrame:
    """Each entity paired with every day from its first activity through ``end``,
    with an activity flag and the day's row count (0 when idle).

    The per-entity map of daily counts is bounded by the number of calendar
    days, and the spine is generated per entity with no join.
    """
    daily = daily_activity(events, keys, ts, date_col="_d", count_col="_n")
    per_key = daily.groupBy(*keys).agg(
        F.min("_d").alias("_first"),
        F.map_from_entries(F.collect_list(F.struct("_d", "_n"))).alias("_counts"))
    spine = per_key.where(F.col("_first") <= F.lit(end)).select(
        *keys, "_counts",
        F.explode(F.sequence(F.col("_first"), F.lit(end))).alias(day_col))
    hits = F.coalesce(F.try_element_at(F.col("_counts"), F.col(day_col)), F.lit(0).cast("bigint"))
    return spine.select(*keys, day_col, (hits > 0).alias("is_active"), hits.alias("hits"))
