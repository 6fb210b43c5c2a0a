"""Data checks that return the violating rows (Parquet enforces no keys or
domains, so these run before loading or publishing), and daily measures of a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_text(keys: Sequence[str]) -> Column:
    """Key values as text joined by '|', NULL as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def check_primary_key(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key values that occur on more than one row or have a NULL part."""
    has_null = None
    for k in keys:
        c = F.col(k).isNull()
        has_null = c if has_null is None else has_null | c
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counted.where((F.col("n_rows") > 1) | has_null)
                   .select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_text"),
                           "n_rows", has_null.alias("has_null")))


def check_domain(df: DataFrame, column: str, allowed: Sequence, table_name: str,
                 null_allowed: bool = True) -> DataFrame:
    """Values of ``column`` outside ``allowed`` (compared exactly), with counts;
    NULL is reported when not allowed."""
    value = F.col(column)
    bad = ~value.isin(list(allowed))
    bad = (bad & value.isNotNull()) if null_allowed else (value.isNull() | bad)
    return (df.where(bad).groupBy(value.cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                      "value", "n_rows"))


def check_schema(df: DataFrame, required: Sequence[str],
                 patterns: dict[str, str]) -> DataFrame:
    """One row per column in table order: NULL count, required flag, values
    that fail their pattern (after trimming), and whether the column passes.

    All counts come from a single aggregation pass.
    """
    aggs = []
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if c in patterns:
            ok = F.trim(F.col(c).cast("string")).rlike(patterns[c])
            aggs.append(F.count_if(F.col(c).isNotNull() & ~ok).alias(f"f_{c}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"f_{c}"))
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
                              F.lit(c in required).alias("required"),
                              F.col(f"n_{c}").alias("null_count"),
                              F.col(f"f_{c}").cast("bigint").alias("failed_casts"))
                     for i, c in enumerate(df.columns)])
    out = counts.select(F.inline(rows))
    ok = ((~F.col("required")) | (F.col("null_count") == 0)) & (F.col("failed_casts") == 0)
    return out.select("ordinal", "column_name", "required", "null_count", "failed_casts", ok.alias("ok"))


def check_array_lengths(df: DataFrame, keys: Sequence[str], array: str) -> DataFrame:
    """Histogram of array lengths per key group (misaligned days show up as a
    second length)."""
    return (df.groupBy(*keys, F.size(array).cast("int").alias("array_length"))
              .agg(F.count(F.lit(1)).alias("n_rows")))


def daily_metrics(df: DataFrame, ts: str, columns: Sequence[str], rows_per_task: int = 200_000) -> DataFrame:
    """(event_date, metric, metric_value) for every calendar day of ``df``: its rows, and NULLs and distinct values of each column.

    Days without rows have 0.  Values are counted among about ``rows_per_task``
    rows first and then brought together by value, so neither a busy day nor a
    large table makes a task hold more of them.
    """
    tasks = -(-df.count() // rows_per_task) or 1
    day, value = F.to_date(ts).alias("event_date"), [f"_{c}" for c in columns]
    types = {c: df.schema[c].dataType for c in columns}
    cells = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).isNull().alias("_is_null"),
                               *[(F.col(c) if c == other else F.lit(None).cast(types[other])).alias(f"_{other}") for other in columns])
                      for c in columns])
    group = F.pmod(F.xxhash64(*columns), F.lit(16 * tasks)).alias("_group")
    found = df.select(day, group, *columns).repartition(tasks, "_group").select("event_date", "_group", F.inline(cells))
    key = ["event_date", "_column", "_is_null", *value]
    values = (found.groupBy("_group", *key).agg(F.count(F.lit(1)).alias("_rows")).repartition(tasks, *key)
              .groupBy(*key).agg(F.sum("_rows").alias("_rows")))
    per_column = values.groupBy("event_date", "_column").agg(
        F.sum("_rows").alias("rows"), F.sum(F.when(F.col("_is_null"), F.col("_rows")).otherwise(0)).alias("nulls"),
        F.count_if(~F.col("_is_null")).alias("distinct"))
    # Every column has seen all rows; the first one tells how many.
    measured = per_column.select("event_date", F.inline(F.array(*[
        F.struct(name.alias("metric"), F.coalesce(number, F.lit(0)).alias("metric_value")) for name, number in [
            (F.when(F.col("_column") == columns[0], "rows"), F.col("rows")),
            (F.concat(F.lit("nulls."), "_column"), F.col("nulls")),
            (F.concat(F.lit("distinct."), "_column"), F.col("distinct"))]])))
    ends = df.agg(F.to_date(F.min(ts)).alias("first"), F.to_date(F.max(ts)).alias("last"))
    days = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("event_date"))
    names = F.explode(F.array(*[F.lit(name) for name in ["rows", *[f"{kind}.{c}" for kind in ("nulls", "distinct") for c in columns]]])).alias("metric")
    return (days.select("event_date", names).join(measured, ["event_date", "metric"], "left")
            .select("event_date", "metric", F.coalesce("metric_value", F.lit(0)).alias("metric_value")))


def flag_breaks(metrics: DataFrame, days: int, tolerance: float) -> DataFrame:
    """Adds the mean of the ``days`` days before, and whether a value is off by more than ``tolerance`` of it.

    ``metrics`` has a row for every day; the first ``days`` have no mean and raise no alert.
    """
    before = Window.partitionBy("metric").orderBy("event_date").rowsBetween(-days, -1)
    mean = F.when(F.count("*").over(before) == days, F.avg("metric_value").over(before))
    off = F.abs(F.col("metric_value") - F.col("expected")) > tolerance * F.col("expected")
    return metrics.withColumn("expected", mean).withColumn("is_alert", F.coalesce(off, F.lit(False)))
