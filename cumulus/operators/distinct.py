"""Distinct counting: exact where small, sketch-based where large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, out: str,
                    rsd: float = 0.01, exact_below: int = 100, margin: float = 2.0) -> DataFrame:
    """Distinct ``value`` per group: a HyperLogLog++ estimate (relative standard
    deviation ``rsd``), replaced by the exact count for small groups.

    Groups whose estimate is under ``exact_below * margin`` are counted
    exactly in a second, semi-joined pass; small groups have few distinct
    values, and repeated rows collapse in the map-side aggregation, so that
    pass stays cheap while every group under ``exact_below`` is exact.
    """
    base = df.where(F.col(value).isNotNull())
    approx = base.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_approx"))
    small = approx.where(F.col("_approx") < F.lit(exact_below * margin)).select(*keys)
    exact = (base.join(small, list(keys), "left_semi")
                 .groupBy(*keys).agg(F.count_distinct(value).alias("_exact")))
    return (approx.join(exact, list(keys), "left")
                  .select(*keys, F.coalesce("_exact", "_approx").cast("double").alias(out)))
