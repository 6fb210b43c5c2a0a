"""Analytical patterns: funnels, multi-level rollups, rolling windows, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def funnel_conversion(events: DataFrame, user: str, ts: str, step: str, target: str,
                      min_hits: int = 100, include_exits: bool = False) -> DataFrame:
    """Per step value (e.g. page), the share of its hits followed later the same
    day by a ``target`` hit of the same user.

    Hits are distinct (user, ts, step).  Within a user-day, a hit counts when
    it is not the day's last hit (unless ``include_exits``) and converts when
    a target hit comes strictly later.  The per-user-day bounds are an
    aggregate joined back on (user, day) -- no quadratic self join, and a hot
    user-day is split by adaptive skew handling rather than sorted in one task.
    """
    hits = (events.where(F.col(user).isNotNull())
                  .select(user, ts, step).distinct()
                  .withColumn("_day", F.to_date(ts)))
    bounds = hits.groupBy(user, "_day").agg(
        F.max(ts).alias("_last"),
        F.max(F.when(F.col(step) == F.lit(target), F.col(ts))).alias("_target"))
    joined = hits.join(bounds, [user, "_day"])
    if not include_exits:
        joined = joined.where(F.col(ts) < F.col("_last"))
    out = joined.groupBy(step).agg(
        F.count(F.lit(1)).alias("num_hits"),
        F.count_if(F.col(ts) < F.col("_target")).alias("num_converted"))
    out = out.withColumn("conversion_rate", F.col("num_converted") / F.col("num_hits"))
    return out.where((F.col("num_hits") > min_hits) & (F.col("conversion_rate") > 0))


def dimension_rollup(df: DataFrame, dims: Sequence[str], sets: Sequence[Sequence[str]],
                     measures: dict[str, Column], level_col: str = "aggregation_level",
                     unknown: str = "unknown", overall: str = "(overall)",
                     labels: dict[tuple[str, ...], str] | None = None) -> DataFrame:
    """Several groupings in one pass (grouping sets), dashboard style.

    NULL dimension values become ``unknown`` before grouping; a dimension
    rolled up in a set shows ``overall``; ``level_col`` names the grouped
    columns joined by '__' (or the label given in ``labels``).
    """
    filled = df.select(*[F.coalesce(F.col(d).cast("string"), F.lit(unknown)).alias(d) for d in dims],
                       *[c for c in df.columns if c not in dims])
    grouped = filled.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(d) for d in dims])
    out = grouped.agg(*[m.alias(n) for n, m in measures.items()],
                      *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    level = None
    for s in sets:
        cond = None
        for d in dims:
            c = F.col(f"_g_{d}") == (0 if d in s else 1)
            cond = c if cond is None else cond & c
        name = (labels or {}).get(tuple(s), "__".join(d for d in dims if d in s))
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return out.select(level.alias(level_col),
                      *[F.when(F.col(f"_g_{d}") == 1, F.lit(overall)).otherwise(F.col(d)).alias(d)
                        for d in dims],
                      *measures.keys())


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition in ``order`` (ties must be broken
    by ``order``).  Spark plans a partial top-k before the shuffle."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_one(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row in ``order``: each task keeps its best row, then one merge."""
    return df.orderBy(*order).limit(1)


def calendar_sums(df: DataFrame, keys: Sequence[str], day: str, value: str,
                  frames: dict[str, tuple[int, int]]) -> DataFrame:
    """Sums of ``value`` over calendar-day frames relative to each row's day
    (days without rows add nothing; an empty frame sums to 0)."""
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(day)))
    return df.select("*", *[F.coalesce(F.sum(value).over(w.rangeBetween(lo, hi)), F.lit(0))
                           .cast("bigint").alias(name) for name, (lo, hi) in frames.items()])


def row_frame_sums(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   frames: dict[str, tuple[int, int]]) -> DataFrame:
    """Sums of ``value`` over row frames (offsets in rows; NULL when empty)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.select("*", *[F.sum(value).over(w.rowsBetween(lo, hi)).alias(name)
                           for name, (lo, hi) in frames.items()])


def share_of(value: str, keys: Sequence[Column | str]) -> Column:
    """``value`` over its total within ``keys`` (a whole-partition window)."""
    return F.col(value) / F.sum(value).over(Window.partitionBy(*keys))


def _chunk_offsets(chunks: DataFrame, keys: Sequence[str], sums: dict[str, str]) -> DataFrame:
    """Per (keys, chunk): totals of the chunks before it, in chunk order.  One
    row per chunk, so the window sorts chunks, not rows."""
    before = Window.partitionBy(*keys).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.select(*keys, "_c", *chunks.columns[len(keys) + 1:],
                         *[F.coalesce(F.sum(col).over(before), F.lit(0)).alias(out)
                           for out, col in sums.items()])


def best_stretch(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 n: int, out: str, chunk: Column | None = None) -> DataFrame:
    """Per key, the largest sum of ``value`` over ``n`` consecutive rows in
    ``order`` (shorter stretches at the start count).

    With ``chunk`` (an expression that grows with ``order``, e.g. the month)
    no key is sorted in one task: rows get a global position from per-chunk
    row numbers plus the sizes of earlier chunks, prefix sums likewise, and
    each stretch is prefix[i] - prefix[i - n], joined on (key, position).
    Without it, one window per key.
    """
    val = F.coalesce(F.col(value), F.lit(0))
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - n, 0)
        sums = df.select(*keys, F.sum(val).over(w).alias("_s"))
        return sums.groupBy(*keys).agg(F.max("_s").alias(out))
    rows = df.select(*keys, *order, val.alias("_v"), chunk.alias("_c"))
    local_w = Window.partitionBy(*keys, "_c").orderBy(*order)
    local = rows.select(*keys, "_c", F.row_number().over(local_w).alias("_rn"),
                        F.sum("_v").over(local_w.rowsBetween(Window.unboundedPreceding, 0)).alias("_ps"))
    chunks = rows.groupBy(*keys, "_c").agg(F.count(F.lit(1)).alias("_cnt"), F.sum("_v").alias("_tot"))
    offsets = _chunk_offsets(chunks, keys, {"_roff": "_cnt", "_soff": "_tot"})
    prefix = local.join(offsets.select(*keys, "_c", "_roff", "_soff"), [*keys, "_c"]).select(
        *keys, (F.col("_roff") + F.col("_rn")).alias("_i"), (F.col("_soff") + F.col("_ps")).alias("_p"))
    earlier = prefix.select(*keys, (F.col("_i") + n).alias("_i"), F.col("_p").alias("_p0"))
    stretch = prefix.join(earlier, [*keys, "_i"], "left").select(
        *keys, (F.col("_p") - F.coalesce("_p0", F.lit(0))).alias("_s"))
    return stretch.groupBy(*keys).agg(F.max("_s").alias(out))


def longest_streak(df: DataFrame, keys: Sequence[str], order: Sequence[str], passes: Column,
                   out: str, chunk: Column | None = None) -> DataFrame:
    """Per key, the longest run of consecutive rows (in ``order``) for which
    ``passes`` holds; NULL ends a run, and keys without a passing row get 0.

    A row's streak is its position minus the position of the last failing
    row at or before it.  With ``chunk`` (an expression that grows with
    ``order``) positions and last failures are computed per chunk and carried
    across chunks through a one-row-per-chunk table, so no key is sorted in
    one task; without it, one window per key.
    """
    ok = F.coalesce(passes, F.lit(False))
    rows = df.select(*keys, *order, ok.alias("_ok"),
                     (chunk if chunk is not None else F.lit(0)).alias("_c"))
    local_w = Window.partitionBy(*keys, "_c").orderBy(*order)
    running = local_w.rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select(*keys, "_c", "_ok", F.row_number().over(local_w).alias("_rn"), *order)
    local = local.withColumn("_lf", F.max(F.when(~F.col("_ok"), F.col("_rn"))).over(running)).drop(*order)
    chunks = local.groupBy(*keys, "_c").agg(
        F.count(F.lit(1)).alias("_cnt"), F.max(F.when(~F.col("_ok"), F.col("_rn"))).alias("_clf"))
    offsets = _chunk_offsets(chunks, keys, {"_roff": "_cnt"})
    before = Window.partitionBy(*keys).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.withColumn("_prev_fail", F.max(F.col("_roff") + F.col("_clf")).over(before))
    glob = local.join(offsets.select(*keys, "_c", "_roff", "_prev_fail"), [*keys, "_c"])
    last_fail = F.coalesce(F.col("_roff") + F.col("_lf"), F.col("_prev_fail"), F.lit(0))
    streak = glob.select(*keys, (F.col("_roff") + F.col("_rn") - last_fail).alias("_len"))
    return streak.groupBy(*keys).agg(F.max("_len").cast("int").alias(out))


def visit_moves(hits: DataFrame, keys: Sequence[str], ts: str, page: str, gap: str) -> DataFrame:
    """(keys, from_page, to_page) for every step of a visit, with NULL before its first and after its last page.

    ``hits`` are distinct rows in order of time, then page; a pause longer than
    ``gap`` ends a visit.  Neighbours are found within each hour, and across
    hours from one row an hour, so no key is sorted in one task.
    """
    hit = F.struct(F.col(ts).alias("t"), F.col(page).alias("page"))
    rows = hits.select(*keys, F.date_trunc("hour", ts).alias("_hour"), hit.alias("_hit"))
    in_hour = Window.partitionBy(*keys, "_hour").orderBy("_hit")
    pairs = rows.select(*keys, F.col("_hit").alias("a"), F.lead("_hit").over(in_hour).alias("b")).where("b IS NOT NULL")
    hours = rows.groupBy(*keys, "_hour").agg(F.min("_hit").alias("first"), F.max("_hit").alias("last"))
    by_hour = Window.partitionBy(*keys).orderBy("_hour")
    ends = hours.select(*keys, "first", "last", F.lead("first").over(by_hour).alias("next"), F.lag("last").over(by_hour).alias("previous"))
    between = ends.select(*keys, F.col("last").alias("a"), F.col("next").alias("b"))
    starts = ends.where("previous IS NULL").select(*keys, F.col("previous").alias("a"), F.col("first").alias("b"))
    move = F.struct(F.col("a.page").alias("from_page"), F.col("b.page").alias("to_page"))
    nothing = F.lit(None).cast("string")
    leave = F.when(F.col("a").isNotNull(), F.struct(F.col("a.page").alias("from_page"), nothing.alias("to_page")))
    enter = F.when(F.col("b").isNotNull(), F.struct(nothing.alias("from_page"), F.col("b.page").alias("to_page")))
    same_visit = F.col("b.t") <= F.col("a.t") + F.expr(f"INTERVAL {gap}")
    return (pairs.unionByName(between).unionByName(starts)
            .select(*keys, F.inline(F.when(same_visit, F.array(move)).otherwise(F.array_compact(F.array(leave, enter))))))
