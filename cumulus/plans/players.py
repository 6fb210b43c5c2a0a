"""Cumulative player dimension, its type-2 history and season reports.

``players`` holds one row per player and season with every season so far in
an array; it is partitioned by ``current_season`` and bucketed on
``player_name`` so the seasonal merge reads last season in place.
``players_scd`` collapses the yearly snapshots into runs of unchanged scoring
class and activity; its incremental form writes each season as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.classify import scoring_class
from cumulus.operators.analytics import top_k
from cumulus.operators.dimensions import (
    backfill_dimension,
    cumulate_dimension,
    latest_to_first_ratio,
    lifecycle_states,
    scd2_backfill,
    scd2_incremental,
    unnest_history,
)
from cumulus.session import new_run_dir
from cumulus.sources.sinks import (
    backfill_snapshot_table,
    open_snapshot_table,
    overwrite_table,
    period_exists,
    read_latest_version,
    read_period,
    write_version,
)
from cumulus.sources.tables import read_partition, read_table

FIRST_SEASON = 1996
LAST_SEASON = 2022
STATIC = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
HISTORY = ["season", "pts", "ast", "reb", "weight"]
SEASONS_TYPE = "array<struct<season:int,pts:float,ast:float,reb:float,weight:int>>"
SNAPSHOT_COLUMNS = ["player_name", *STATIC, "seasons", "scoring_class",
                    "years_since_last_active", "is_active", "current_season"]
SNAPSHOT_DDL = ("player_name string, height string, college string, country string, draft_year string, "
                "draft_round string, draft_number string, seasons " + SEASONS_TYPE + ", scoring_class string, "
                "years_since_last_active int, is_active boolean, current_season int")
SCD_COLUMNS = ["player_name", "scoring_class", "is_active", "start_season", "end_season",
               "current_season"]
TRACKED = ["scoring_class", "is_active"]
SCD_SCHEMA = ("player_name string, scoring_class string, is_active boolean, start_season int, "
              "end_season int, current_season int")


def _seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "player_seasons")


def players_snapshots(facts: DataFrame, end: int, emit: list[int] | None = None) -> DataFrame:
    """Every season's players snapshot up to ``end`` in one plan."""
    return backfill_dimension(
        facts, "player_name", "season", end, STATIC, HISTORY, "pts", scoring_class,
        history_col="seasons", class_col="scoring_class", current_col="current_season",
        since_col="years_since_last_active", emit=emit).select(*SNAPSHOT_COLUMNS)


def players_step(prev: DataFrame | None, facts: DataFrame, season: int) -> DataFrame:
    """Next season's snapshot from the previous one and that season's rows."""
    return cumulate_dimension(
        prev, facts, "player_name", "season", season, STATIC, HISTORY, "pts", scoring_class,
        history_col="seasons", history_type=SEASONS_TYPE, class_col="scoring_class",
        current_col="current_season", since_col="years_since_last_active").select(*SNAPSHOT_COLUMNS)


def players_season_job(spark: SparkSession, facts: DataFrame, target: str, season: int,
                       first: int = FIRST_SEASON, buckets: int | None = None) -> str:
    """Seasonal job: read the previous season's partition of the players table
    at ``target`` and write season ``season``; returns the table name.

    The table is partitioned by season and bucketed on player_name, so the
    merge reads last season in place.  A missing previous partition (a table
    started mid-history) is seeded with the one-pass backfill, which equals
    the chain of steps.
    """
    table = open_snapshot_table(spark, target, SNAPSHOT_DDL, "current_season", "player_name", buckets,
                                prefix="players")
    prev = None
    if season > first:
        if not period_exists(spark, table, "current_season", season - 1):
            overwrite_table(spark, players_snapshots(facts, season - 1, emit=[season - 1]), table)
        if period_exists(spark, table, "current_season", season - 1):
            prev = read_period(spark, table, "current_season", season - 1)
    overwrite_table(spark, players_step(prev, facts, season), table)
    return table


def players_season_snapshot(spark: SparkSession, base_dir: str, season: int = 2010,
                            target: str | None = None) -> DataFrame:
    """The players snapshot for ``season``, stored as that season's partition."""
    target = target or new_run_dir(spark, "players")
    players_season_job(spark, _seasons(spark, base_dir), target, season)
    return read_partition(spark, target, "current_season", season).select(*SNAPSHOT_COLUMNS)


def players_backfill(spark: SparkSession, base_dir: str, end: int = LAST_SEASON,
                     target: str | None = None, buckets: int | None = None) -> DataFrame:
    """Every season's snapshot in one pass, one partition per season."""
    target = target or new_run_dir(spark, "players")
    table = backfill_snapshot_table(spark, players_snapshots(_seasons(spark, base_dir), end), target, SNAPSHOT_DDL,
                                    "current_season", "player_name", buckets, prefix="players")
    return spark.table(table).where(F.col("current_season") <= end).select(*SNAPSHOT_COLUMNS)


def players_scd(snapshots: DataFrame, current: int) -> DataFrame:
    return scd2_backfill(snapshots, ["player_name"], "current_season", TRACKED,
                         "start_season", "end_season", "current_season", current).select(*SCD_COLUMNS)


def players_scd_backfill(spark: SparkSession, base_dir: str, end: int = LAST_SEASON,
                         target: str | None = None) -> DataFrame:
    """Type-2 history of scoring class and activity, overwriting the table."""
    target = target or new_run_dir(spark, "players_scd")
    history = players_scd(players_snapshots(_seasons(spark, base_dir), end), end)
    history.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def players_scd_incremental(spark: SparkSession, base_dir: str, season: int = LAST_SEASON,
                            target: str | None = None) -> DataFrame:
    """Advance the history through ``season - 1`` by one season.

    The history is read from the table's latest version and the result is
    written as a new version, never over the version being read.
    """
    target = target or new_run_dir(spark, "players_scd")
    facts = _seasons(spark, base_dir)
    base = write_version(spark, players_scd(players_snapshots(facts, season - 1), season - 1), target)
    snapshot = players_snapshots(facts, season, emit=[season])
    advanced = scd2_incremental(spark.read.parquet(base), snapshot, ["player_name"], season,
                                TRACKED, "start_season", "end_season", "current_season")
    return spark.read.parquet(write_version(spark, advanced.select(*SCD_COLUMNS), target))


def _latest_snapshot(spark: SparkSession, base_dir: str, season: int) -> DataFrame:
    return players_snapshots(_seasons(spark, base_dir), season, emit=[season])


def players_history_unnest(spark: SparkSession, base_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """The latest snapshot back to one row per player and season played."""
    return unnest_history(_latest_snapshot(spark, base_dir, season), ["player_name"], "seasons")


def player_improvement_ratio(spark: SparkSession, base_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Points of the latest season played over points of the first."""
    return latest_to_first_ratio(_latest_snapshot(spark, base_dir, season), ["player_name"],
                                 "seasons", "pts", "improvement")


def player_lifecycle_states(spark: SparkSession, base_dir: str, end: int = LAST_SEASON) -> DataFrame:
    """New / Continued Playing / Returned from Retirement / Retired / Stayed Retired."""
    return lifecycle_states(_seasons(spark, base_dir), "player_name", "season", end)


def season_top_scorers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best points-per-game players of each season."""
    rows = _seasons(spark, base_dir).where(F.col("pts").isNotNull()).select("season", "player_name", "pts")
    ranked = top_k(rows, ["season"], [F.col("pts").desc(), F.col("player_name").asc()], k)
    return ranked.select("season", F.col("rank").cast("int"), "player_name", "pts")


def players_scd_replay(spark: SparkSession, base_dir: str, first: int = FIRST_SEASON,
                       last: int = LAST_SEASON, target: str | None = None) -> DataFrame:
    """The seasonal pipeline run season by season: each season writes its
    players partition from the previous one, then advances the type-2
    history from the history's latest stored version.  Returns the final
    history, which equals the one-pass ``players_scd_backfill``."""
    target = target or new_run_dir(spark, "players_pipeline")
    snapshots, history_root = f"{target}/players", f"{target}/players_scd"
    facts = _seasons(spark, base_dir)
    for season in range(first, last + 1):
        table = players_season_job(spark, facts, snapshots, season, first)
        snapshot = read_period(spark, table, "current_season", season)
        history = read_latest_version(spark, history_root, SCD_SCHEMA)
        if history is None:
            advanced = players_scd(snapshot, season)
        else:
            advanced = scd2_incremental(history, snapshot, ["player_name"], season, TRACKED,
                                        "start_season", "end_season", "current_season")
        write_version(spark, advanced.select(*SCD_COLUMNS), history_root)
    return read_latest_version(spark, history_root, SCD_SCHEMA)


def restate_players(spark: SparkSession, facts: DataFrame, snapshots: str, history_root: str, season: int,
                    last: int = LAST_SEASON) -> DataFrame:
    """Bring the stored snapshots and type-2 history up to date after ``season`` was delivered late.

    ``facts`` holds all seasons, the late one included.  The snapshots from that
    season to ``last`` are written anew; earlier ones stay.  The history of players
    in the late season is rebuilt from their snapshots and stored with all other
    rows as the next version.  Returns that version; ``is_restated`` marks the rows
    that the version before does not have.  Loading the season again gives equal tables.
    """
    before = read_latest_version(spark, history_root, SCD_SCHEMA)
    table = backfill_snapshot_table(spark, players_snapshots(facts, last, emit=list(range(season, last + 1))), snapshots, SNAPSHOT_DDL,
                                    "current_season", "player_name", prefix="players")
    late = facts.where(F.col("season") == season).select("player_name").distinct()
    rebuilt = players_scd(spark.table(table).where(F.col("current_season") <= last).join(late, "player_name", "left_semi"), last)
    history = before.join(late, "player_name", "left_anti").unionByName(rebuilt)
    after = spark.read.schema(SCD_SCHEMA).parquet(write_version(spark, history.select(*SCD_COLUMNS), history_root))
    run = [c for c in SCD_COLUMNS if c != "current_season"]
    return (after.join(before.select(*run, F.lit(False).alias("is_restated")), run, "left")
            .select(*SCD_COLUMNS, F.coalesce("is_restated", F.lit(True)).alias("is_restated")))


def points_by_class_in_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-score points per season and the scoring class each player held in that season.

    The type-2 history has a few rows a player and at most one for a season,
    so the join on name and season range neither drops nor doubles a box score.
    """
    history = (players_scd(players_snapshots(_seasons(spark, base_dir), LAST_SEASON), LAST_SEASON)
               .select("player_name", "scoring_class", "start_season", "end_season"))
    seasons = read_table(spark, base_dir, "games").select("game_id", "season").distinct()
    scores = (read_table(spark, base_dir, "game_details").distinct().where(F.col("pts").isNotNull())
              .select("game_id", "player_id", "player_name", "pts").join(seasons, "game_id"))
    in_force = ((scores["player_name"] == history["player_name"])
                & F.col("season").between(F.col("start_season"), F.col("end_season")))
    return (scores.join(history, in_force, "left").groupBy("season", "scoring_class")
            .agg(F.count_distinct("player_id").alias("num_players"), F.count("*").alias("appearances"),
                 F.sum("pts").cast("double").alias("total_points"))
            .withColumn("points_per_game", F.col("total_points") / F.col("appearances")))
