"""Experiment assignment and analysis as Spark jobs.

Assignment hashes the unit id with the experiment name, so a unit's cell is
stable across runs and independent of what else is in the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Cell = tuple[str, float, dict[str, str]]


def unit_hash(experiment: str, unit: Column) -> Column:
    """u in [0, 1): the first 8 hex digits of md5('<experiment>:<unit>') over 2^32."""
    digest = F.md5(F.concat(F.lit(f"{experiment}:"), unit.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(2 ** 32)


def assign_variants(units: DataFrame, unit: str, experiment: str, cells: Sequence[Cell],
                    variant_col: str = "variant") -> DataFrame:
    """Weighted, stable cell per unit, with that cell's parameters as columns."""
    total = float(sum(w for _, w, _ in cells))
    u = unit_hash(experiment, F.col(unit))
    variant, bound = None, 0.0
    for name, weight, _ in cells[:-1]:
        bound += weight / total
        cond = u < F.lit(bound)
        variant = F.when(cond, F.lit(name)) if variant is None else variant.when(cond, F.lit(name))
    last = F.lit(cells[-1][0])
    variant = last if variant is None else variant.otherwise(last)
    staged = units.select(unit, F.lit(experiment).alias("experiment"), variant.alias(variant_col))
    params = sorted({k for _, _, p in cells for k in p})
    cols = []
    for key in params:
        expr = None
        for name, _, p in cells:
            if key in p:
                cond = F.col(variant_col) == F.lit(name)
                expr = F.when(cond, F.lit(p[key])) if expr is None else expr.when(cond, F.lit(p[key]))
        cols.append(expr.alias(key))
    return staged.select("*", *cols)


def unit_metrics(assignments: DataFrame, events: DataFrame, unit: str, converts: Column,
                 variant_col: str = "variant") -> DataFrame:
    """Per unit: its cell, row count and conversion flag; silent units count 0."""
    per_unit = events.where(F.col(unit).isNotNull()).groupBy(unit).agg(
        F.count(F.lit(1)).alias("hits"), F.max(converts.cast("int")).alias("converted"))
    return (assignments.select(unit, variant_col).join(per_unit, unit, "left")
            .select(unit, variant_col,
                    F.coalesce("hits", F.lit(0)).alias("hits"),
                    F.coalesce("converted", F.lit(0)).alias("converted")))


def outcomes_by_window(assignments: DataFrame, events: DataFrame, unit: str, ts: str, windows: dict[str, tuple[int, int, Column]],
                       last_day: dt.date, variant_col: str = "variant") -> DataFrame:
    """Per cell: its units, and for each outcome how many units had it and their share.

    ``windows`` maps an outcome to (first day, last day, condition on an event);
    days count from the unit's own first event, which is day 0.  Units whose
    longest window ends after ``last_day`` are left out: they could still reach an
    outcome, and counting them would favour early ones.  Units without an event in
    a window count as units without its outcome.
    """
    days = events.where(F.col(unit).isNotNull()).groupBy(unit, F.to_date(ts).alias("_day")).agg(
        *[F.max(cond.cast("int")).alias(f"_{name}") for name, (_, _, cond) in windows.items()])
    first = days.groupBy(unit).agg(F.min("_day").alias("_first"))
    over = F.date_add("_first", max(end for _, end, _ in windows.values())) <= F.lit(last_day)
    day = F.datediff("_day", "_first")
    per_unit = days.join(first.where(over), unit).groupBy(unit).agg(
        *[F.coalesce(F.max(F.when(day.between(start, end), F.col(f"_{name}"))), F.lit(0)).alias(name)
          for name, (start, end, _) in windows.items()])
    rates = [c for name in windows for c in (F.sum(name).cast("bigint").alias(name), F.avg(name).alias(f"{name}_rate"))]
    return assignments.select(unit, variant_col).join(per_unit, unit).groupBy(variant_col).agg(F.count(F.lit(1)).alias("units"), *rates)


def experiment_metrics(units: DataFrame, variant_col: str = "variant") -> DataFrame:
    """Per cell: units, converters, conversion rate, mean and sample variance of hits."""
    return units.groupBy(variant_col).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("converted").cast("bigint").alias("converters"),
        (F.sum("converted") / F.count(F.lit(1))).cast("double").alias("conversion_rate"),
        F.avg("hits").cast("double").alias("hits_per_unit"),
        F.var_samp("hits").cast("double").alias("hits_var"))


def experiment_lift(metrics: DataFrame, control: str = "control",
                    variant_col: str = "variant") -> DataFrame:
    """Each treatment against the control: lifts, a two-proportion z statistic
    for conversion and a Welch t statistic for hits per unit.

    The metrics table has one row per cell, so the control row is attached
    with a window over that small table.
    """
    whole = Window.partitionBy()
    ctl = {c: F.max(F.when(F.col(variant_col) == control, F.col(c))).over(whole)
           for c in ["units", "converters", "conversion_rate", "hits_per_unit", "hits_var"]}
    n_t, n_c = F.col("units").cast("double"), ctl["units"].cast("double")
    r_t, r_c = F.col("conversion_rate"), ctl["conversion_rate"]
    pooled = F.try_divide(F.col("converters") + ctl["converters"], n_t + n_c)
    z_den = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), n_t) + F.try_divide(F.lit(1.0), n_c)))
    t_den = F.sqrt(F.try_divide(F.col("hits_var"), n_t) + F.try_divide(ctl["hits_var"], n_c))
    out = metrics.select(
        variant_col,
        (F.try_divide(r_t, r_c) - 1).alias("conversion_lift"),
        F.try_divide(r_t - r_c, F.when(z_den != 0, z_den)).alias("z_conversion"),
        (F.try_divide(F.col("hits_per_unit"), ctl["hits_per_unit"]) - 1).alias("hits_lift"),
        F.try_divide(F.col("hits_per_unit") - ctl["hits_per_unit"], F.when(t_den != 0, t_den)).alias("t_hits"))
    return out.where(F.col(variant_col) != control)
