"""Relational building blocks that carry logic beyond a single Spark call."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def series(spark: SparkSession, start: int | dt.date, stop: int | dt.date, step: int = 1,
           name: str = "value") -> DataFrame:
    """Inclusive integer or date series as a one-column DataFrame (dates step in days)."""
    if isinstance(start, dt.date):
        days = spark.range(0, (stop - start).days + 1, step)
        return days.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))
    return spark.range(start, stop + 1, step).select(F.col("id").alias(name))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs of the named columns by a label or value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order_by``, which must break all ties.

    Spark plans this as a per-key top-1 (partial before the shuffle).
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def running_collect(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """History so far (NULLs skipped) as an array on each row; the frame is
    partitioned by entity, so each array is bounded by one entity's rows."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.collect_list(value).over(w))


def upsert(target: DataFrame | None, updates: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str]) -> DataFrame:
    """Insert new keys; for existing keys replace ``update_cols`` with the
    update's values and keep every other column.  One full outer join; the
    caller writes the result as a new version."""
    if target is None:
        return updates
    keep = [c for c in target.columns if c not in keys]
    upd = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in updates.columns if c not in keys],
                         F.lit(True).alias("_u"))
    joined = target.join(upd, list(keys), "full")
    cols = []
    for c in keep:
        if c in update_cols:
            cols.append(F.when(F.col("_u"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        elif f"_u_{c}" in joined.columns:
            cols.append(F.coalesce(F.col(c), F.col(f"_u_{c}")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*keys, *cols)


def sql_transform(spark: SparkSession, query: str, frames: dict[str, DataFrame],
                  params: dict[str, object] | None = None) -> DataFrame:
    """Run Spark SQL text over named DataFrames (``{name}`` in the text) with
    bound ``:name`` parameters; nothing is spliced into the text."""
    return spark.sql(query, args=params or {}, **frames)
