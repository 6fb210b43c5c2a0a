"""Cumulative dimensions and type-2 slowly changing history.

A cumulative dimension keeps, per entity and period, all history so far in an
array of structs.  The step form merges the previous snapshot with one period
of facts (full outer join); the backfill form gathers each entity's periods
once (bounded by the number of periods) and derives every snapshot with
array functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _first_not_null(history: Column, field: str) -> Column:
    return F.try_element_at(F.filter(history, lambda x: x[field].isNotNull()), F.lit(1))[field]


def backfill_dimension(facts: DataFrame, key: str, period: str, end: int,
                       static: Sequence[str], history: Sequence[str], measure: str,
                       classify: Callable[[Column], Column], *, history_col: str,
                       class_col: str, current_col: str, since_col: str,
                       emit: Sequence[int] | None = None) -> DataFrame:
    """Every period's snapshot from each entity's first period to ``end``.

    Static attributes are the earliest non-NULL value so far; ``history``
    fields (with the period first) form the struct array; the class comes from
    ``measure`` of the latest period so far; periods since last active is 0
    when active.
    """
    fields = [period, *[h for h in history if h != period], *static]
    rows = facts.where(F.col(period) <= F.lit(end)).select(key, F.struct(*fields).alias("_r"))
    per_key = rows.groupBy(key).agg(F.array_sort(F.collect_list("_r")).alias("_h"))
    spine = per_key.select(key, "_h", F.explode(
        F.sequence(F.element_at("_h", 1)[period], F.lit(end))).alias(current_col))
    if emit is not None:
        spine = spine.where(F.col(current_col).isin(list(emit)))
    so_far = spine.select(key, current_col,
                          F.filter("_h", lambda x: x[period] <= F.col(current_col)).alias("_s"))
    latest = F.element_at("_s", -1)
    hist_fields = [period, *[h for h in history if h != period]]
    return so_far.select(
        key,
        *[_first_not_null(F.col("_s"), s).alias(s) for s in static],
        F.transform("_s", lambda x: F.struct(*[x[h].alias(h) for h in hist_fields])).alias(history_col),
        classify(latest[measure]).alias(class_col),
        (F.col(current_col) - latest[period]).cast("int").alias(since_col),
        (latest[period] == F.col(current_col)).alias("is_active"),
        F.col(current_col).cast("int").alias(current_col))


def cumulate_dimension(prev: DataFrame | None, facts: DataFrame, key: str, period: str,
                       value: int, static: Sequence[str], history: Sequence[str],
                       measure: str, classify: Callable[[Column], Column], *,
                       history_col: str, history_type: str, class_col: str,
                       current_col: str, since_col: str) -> DataFrame:
    """Next snapshot from the previous one and the facts of period ``value``.

    Active entities get this period appended and are reclassified; the others
    are carried with periods-since-active increased by one.
    """
    hist_fields = [period, *[h for h in history if h != period]]
    cur = facts.where(F.col(period) == F.lit(value)).select(
        key, *[F.col(s).alias(f"_c_{s}") for s in static],
        F.struct(*[F.col(h) for h in hist_fields]).alias("_c_row"),
        F.col(measure).alias("_c_measure"))
    empty = F.array().cast(history_type)
    if prev is None:
        merged = cur
        for s in static:
            merged = merged.withColumn(s, F.lit(None).cast("string"))
        merged = (merged.withColumn(history_col, F.lit(None).cast(history_type))
                        .withColumn(class_col, F.lit(None).cast("string"))
                        .withColumn(since_col, F.lit(None).cast("int")))
    else:
        merged = prev.select(key, *static, history_col, class_col, since_col).join(cur, key, "full")
    active = F.col("_c_row").isNotNull()
    return merged.select(
        key,
        *[F.coalesce(F.col(s), F.col(f"_c_{s}")).alias(s) for s in static],
        F.concat(F.coalesce(F.col(history_col), empty),
                 F.when(active, F.array(F.col("_c_row"))).otherwise(empty)).alias(history_col),
        F.when(active, classify(F.col("_c_measure"))).otherwise(F.col(class_col)).alias(class_col),
        F.when(active, F.lit(0)).otherwise(F.col(since_col) + 1).cast("int").alias(since_col),
        active.alias("is_active"),
        F.lit(value).cast("int").alias(current_col))


def unnest_history(snapshot: DataFrame, keys: Sequence[str], history_col: str) -> DataFrame:
    """One row per element of the history array, fields as columns."""
    return snapshot.select(*keys, F.inline(history_col))


def latest_to_first_ratio(snapshot: DataFrame, keys: Sequence[str], history_col: str,
                          field: str, out: str) -> DataFrame:
    """Last element's ``field`` over the first's; a zero first value divides by 1.

    Reads only the array of each row: no shuffle.
    """
    first = F.element_at(history_col, 1)[field].cast("double")
    last = F.element_at(history_col, -1)[field].cast("double")
    divisor = F.when(first == 0, F.lit(1.0)).otherwise(first)
    return snapshot.select(*keys, (last / divisor).alias(out))


def scd2_backfill(snapshots: DataFrame, keys: Sequence[str], period: str,
                  tracked: Sequence[str], start_col: str, end_col: str,
                  current_col: str, current_value: int) -> DataFrame:
    """Collapse consecutive periods with equal tracked values (NULL equal to
    NULL) into one row per run with inclusive start and end periods.

    The window is partitioned by entity, so each task sorts only that
    entity's periods.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    state = F.struct(*[F.col(t) for t in tracked])
    changed = F.when(F.lag(state).over(w).eqNullSafe(state), 0).otherwise(1)
    runs = snapshots.select(*keys, period, *tracked, changed.alias("_chg"))
    runs = runs.withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy(*keys, "_run", *tracked)
                .agg(F.min(period).cast("int").alias(start_col),
                     F.max(period).cast("int").alias(end_col))
                .select(*keys, *tracked, start_col, end_col,
                        F.lit(current_value).cast("int").alias(current_col)))


def scd2_incremental(history: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                     value: int, tracked: Sequence[str], start_col: str, end_col: str,
                     current_col: str) -> DataFrame:
    """Advance type-2 history by one period.

    The entity's open row is its row with the latest end.  Closed rows are
    kept; an unchanged open row is extended to ``value``; a changed one stays
    and a new row opens at ``value``; new entities get one row; entities
    missing from the snapshot keep their rows.  One join, one pass.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(end_col).desc())
    ranked = history.select(*keys, *tracked, start_col, end_col,
                            F.row_number().over(w).alias("_rn"))
    closed = ranked.where(F.col("_rn") > 1).select(*keys, *tracked, start_col, end_col)
    open_rows = ranked.where(F.col("_rn") == 1).select(
        *keys, F.struct(*tracked, start_col, end_col).alias("_open"))
    snap = snapshot.select(*keys, F.struct(*tracked).alias("_new"))
    joined = open_rows.join(snap, list(keys), "full")
    same = F.struct(*[F.col("_open")[t].alias(t) for t in tracked]).eqNullSafe(F.col("_new"))
    has_open, has_new = F.col("_open").isNotNull(), F.col("_new").isNotNull()
    kept = F.when(has_open, F.struct(
        *[F.col("_open")[t].alias(t) for t in tracked],
        F.col("_open")[start_col].alias(start_col),
        F.when(has_new & same, F.lit(value)).otherwise(F.col("_open")[end_col]).cast("int").alias(end_col)))
    opened = F.when(has_new & (~has_open | ~same), F.struct(
        *[F.col("_new")[t].alias(t) for t in tracked],
        F.lit(value).cast("int").alias(start_col), F.lit(value).cast("int").alias(end_col)))
    advanced = joined.select(*keys, F.inline(F.filter(F.array(kept, opened), lambda x: x.isNotNull())))
    return (closed.unionByName(advanced)
                  .withColumn(current_col, F.lit(value).cast("int")))


def lifecycle_states(facts: DataFrame, key: str, period: str, end: int,
                     state_col: str = "state") -> DataFrame:
    """New / Continued Playing / Returned from Retirement / Retired / Stayed
    Retired for every period from the entity's first to ``end``."""
    per_key = (facts.where(F.col(period) <= F.lit(end))
               .groupBy(key).agg(F.array_sort(F.collect_set(F.col(period).cast("int"))).alias("_p")))
    spine = per_key.select(key, "_p", F.explode(
        F.sequence(F.element_at("_p", 1), F.lit(end))).alias(period))
    now = F.array_contains("_p", F.col(period))
    before = F.array_contains("_p", F.col(period) - 1)
    state = (F.when(F.col(period) == F.element_at("_p", 1), F.lit("New"))
              .when(now & before, F.lit("Continued Playing"))
              .when(now, F.lit("Returned from Retirement"))
              .when(before, F.lit("Retired"))
              .otherwise(F.lit("Stayed Retired")))
    return spine.select(key, F.col(period).cast("int").alias(period), state.alias(state_col))
