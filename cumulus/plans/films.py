"""Cumulative actor dimension and its type-2 history.

The actors snapshot keeps every film so far, the quality class from the mean
rating of the latest year with films, and whether the actor has a film in the
current year.  It is partitioned by year and bucketed on ``actorid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.classify import quality_class
from cumulus.operators.dimensions import scd2_backfill, scd2_incremental
from cumulus.session import new_run_dir
from cumulus.sources.sinks import (
    open_snapshot_table,
    overwrite_table,
    period_exists,
    read_latest_version,
    read_period,
    write_version,
)
from cumulus.sources.tables import read_table

LAST_YEAR = 2022
FILMS_TYPE = "array<struct<film:string,votes:int,rating:float,filmid:string>>"
SNAPSHOT_COLUMNS = ["actorid", "actor", "films", "quality_class", "is_active", "current_year"]
SNAPSHOT_DDL = ("actorid string, actor string, films " + FILMS_TYPE + ", quality_class string, "
                "is_active boolean, current_year int")
SCD_COLUMNS = ["actorid", "quality_class", "is_active", "start_year", "end_year", "current_year"]


def _films(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "actor_films")


def _film_struct(x) -> F.Column:
    return F.struct(x["film"].alias("film"), x["votes"].alias("votes"),
                    x["rating"].alias("rating"), x["filmid"].alias("filmid"))


def actors_snapshot(films: DataFrame, year: int) -> DataFrame:
    """The actors snapshot as of ``year`` computed directly from the films."""
    per_actor = (films.where(F.col("year") <= year)
                 .groupBy("actorid")
                 .agg(F.min("actor").alias("actor"), F.max("year").alias("_last"),
                      F.array_sort(F.collect_list(F.struct("year", "filmid", "film", "votes", "rating")))
                       .alias("_f")))
    latest = F.filter("_f", lambda x: x["year"] == F.col("_last"))
    mean = F.aggregate(latest, F.lit(0.0), lambda acc, x: acc + x["rating"].cast("double")) / F.size(latest)
    return per_actor.select(
        "actorid", "actor", F.transform("_f", _film_struct).alias("films"),
        quality_class(mean).alias("quality_class"),
        (F.col("_last") == year).alias("is_active"),
        F.lit(year).cast("int").alias("current_year"))


def actors_step(prev: DataFrame | None, films: DataFrame, year: int) -> DataFrame:
    """Next year's snapshot from the previous one and that year's films."""
    cur = (films.where(F.col("year") == year).groupBy("actorid")
           .agg(F.min("actor").alias("_actor"),
                F.array_sort(F.collect_list(F.struct("filmid", "film", "votes", "rating"))).alias("_f"),
                F.avg(F.col("rating").cast("double")).alias("_mean")))
    empty = F.array().cast(FILMS_TYPE)
    if prev is None:
        merged = (cur.withColumn("actor", F.lit(None).cast("string"))
                     .withColumn("films", F.lit(None).cast(FILMS_TYPE))
                     .withColumn("quality_class", F.lit(None).cast("string")))
    else:
        merged = prev.select("actorid", "actor", "films", "quality_class").join(cur, "actorid", "full")
    active = F.col("_f").isNotNull()
    return merged.select(
        "actorid",
        F.least("actor", "_actor").alias("actor"),
        F.concat(F.coalesce("films", empty),
                 F.coalesce(F.transform("_f", _film_struct), empty)).alias("films"),
        F.when(active, quality_class(F.col("_mean"))).otherwise(F.col("quality_class")).alias("quality_class"),
        active.alias("is_active"),
        F.lit(year).cast("int").alias("current_year"))


def actors_year_snapshot(spark: SparkSession, base_dir: str, year: int = 2000,
                         target: str | None = None) -> DataFrame:
    """Yearly job: read the previous year's partition of the actors table
    (partitioned by year, bucketed on actorid) and write ``year``'s partition."""
    target = target or new_run_dir(spark, "actors")
    films = _films(spark, base_dir)
    table = open_snapshot_table(spark, target, SNAPSHOT_DDL, "current_year", "actorid", prefix="actors")
    if not period_exists(spark, table, "current_year", year - 1):
        overwrite_table(spark, actors_snapshot(films, year - 1), table)
    prev = (read_period(spark, table, "current_year", year - 1)
            if period_exists(spark, table, "current_year", year - 1) else None)
    overwrite_table(spark, actors_step(prev, films, year), table)
    return read_period(spark, table, "current_year", year).select(*SNAPSHOT_COLUMNS)


def actor_yearly_states(films: DataFrame, end: int) -> DataFrame:
    """(actorid, year, quality_class, is_active) for every year from the actor's
    first film year to ``end``: mean ratings per year are gathered once per
    actor (bounded by the number of years) and each year looks up the latest
    year with films."""
    per_year = films.where(F.col("year") <= F.lit(end)).groupBy("actorid", "year").agg(F.avg(F.col("rating").cast("double")).alias("_mean"))
    per_actor = per_year.groupBy("actorid").agg(
        F.array_sort(F.collect_list(F.struct("year", "_mean"))).alias("_y"))
    spine = per_actor.select("actorid", "_y", F.explode(
        F.sequence(F.element_at("_y", 1)["year"], F.lit(end))).alias("current_year"))
    latest = F.element_at(F.filter("_y", lambda x: x["year"] <= F.col("current_year")), -1)
    return spine.select("actorid", F.col("current_year").cast("int"),
                        quality_class(latest["_mean"]).alias("quality_class"),
                        (latest["year"] == F.col("current_year")).alias("is_active"))


def actors_history_scd(spark: SparkSession, base_dir: str, end: int = LAST_YEAR,
                       target: str | None = None) -> DataFrame:
    """Type-2 history of quality class and activity, written as a table."""
    target = target or new_run_dir(spark, "actors_history_scd")
    states = actor_yearly_states(_films(spark, base_dir), end)
    history = scd2_backfill(states, ["actorid"], "current_year", ["quality_class", "is_active"],
                            "start_year", "end_year", "current_year", end).select(*SCD_COLUMNS)
    history.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def actors_history_incremental(spark: SparkSession, base_dir: str, year: int = 2022, target: str | None = None) -> DataFrame:
    """Yearly job: advance the last stored version of the actors' history by ``year``'s snapshot.

    A table without a version yet is started with the one-pass history up to
    the year before.
    """
    target, films = target or new_run_dir(spark, "actors_history"), _films(spark, base_dir)
    tracked, names = ["quality_class", "is_active"], ("start_year", "end_year", "current_year")
    if read_latest_version(spark, target) is None:
        before = actor_yearly_states(films, year - 1)
        write_version(spark, scd2_backfill(before, ["actorid"], "current_year", tracked, *names, year - 1).select(*SCD_COLUMNS), target)
    snapshot = actors_snapshot(films, year).select("actorid", *tracked)
    advanced = scd2_incremental(read_latest_version(spark, target), snapshot, ["actorid"], year, tracked, *names)
    write_version(spark, advanced.select(*SCD_COLUMNS), target)
    return read_latest_version(spark, target)
