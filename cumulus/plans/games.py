"""Basketball league jobs: box-score clean-up, team and player reports.

Raw tables repeat rows; every job here first collapses exact repeats (the
games table is keyed by game_id and the box scores by (game_id, player_id),
and rows sharing a key are copies, so a key-based de-duplication suffices).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.text import minutes_to_seconds
from cumulus.operators.analytics import best_stretch, longest_streak
from cumulus.session import new_run_dir
from cumulus.sources.tables import read_table

GAME_DETAIL_KEY = ["game_id", "player_id"]


def games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct games (one row per game_id)."""
    return read_table(spark, base_dir, "games").dropDuplicates(["game_id"])


def played_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct games with a result."""
    return games(spark, base_dir).where(F.col("home_team_wins").isNotNull())


def box_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct box-score rows (one row per game and player)."""
    return read_table(spark, base_dir, "game_details").dropDuplicates(GAME_DETAIL_KEY)


def team_games(played: DataFrame) -> DataFrame:
    """Each played game twice: once per side, with the side's result and points."""
    home = played.select("game_id", "game_date_est", "season",
                         F.col("home_team_id").alias("team_id"),
                         (F.col("home_team_wins") == 1).alias("won"),
                         F.col("pts_home").alias("points_for"), F.col("pts_away").alias("points_against"))
    away = played.select("game_id", "game_date_est", "season",
                         F.col("visitor_team_id").alias("team_id"),
                         (F.col("home_team_wins") == 0).alias("won"),
                         F.col("pts_away").alias("points_for"), F.col("pts_home").alias("points_against"))
    return home.unionByName(away)


def game_details_dedupe(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Box scores with repeated rows removed, written as the clean fact table."""
    target = target or new_run_dir(spark, "game_details")
    box_scores(spark, base_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def game_details_grain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-score keys that repeat or hold NULL, with row and distinct-row counts."""
    raw = read_table(spark, base_dir, "game_details")
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*GAME_DETAIL_KEY).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    null_key = F.col("game_id").isNull() | F.col("player_id").isNull()
    return per_key.where((F.col("n_rows") > 1) | null_key)


def _scores_with_games(spark: SparkSession, base_dir: str) -> DataFrame:
    played = played_games(spark, base_dir).select(
        "game_id", "season", "home_team_id", "visitor_team_id", "home_team_wins", "game_date_est")
    return box_scores(spark, base_dir).join(played, "game_id")


def game_stats_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points by (player, team) and (player, season), wins by team, in one Expand."""
    rows = _scores_with_games(spark, base_dir)
    won = (((F.col("team_id") == F.col("home_team_id")) & (F.col("home_team_wins") == 1))
           | ((F.col("team_id") == F.col("visitor_team_id")) & (F.col("home_team_wins") == 0)))
    grouped = rows.groupingSets(
        [[F.col("player_id"), F.col("team_id")], [F.col("player_id"), F.col("season")], [F.col("team_id")]],
        F.col("player_id"), F.col("team_id"), F.col("season"))
    out = grouped.agg(F.sum(F.coalesce(F.col("pts"), F.lit(0.0))).alias("_pts"),
                      F.count_distinct(F.when(won, F.col("game_id"))).alias("_wins"),
                      F.grouping_id().alias("_gid"))
    # grouping_id bits, high to low: player_id, team_id, season (1 = rolled up)
    level = (F.when(F.col("_gid") == 1, F.lit("player__team"))
              .when(F.col("_gid") == 2, F.lit("player__season"))
              .otherwise(F.lit("team")))
    team_level = F.col("_gid") == 5
    return out.select(level.alias("aggregation_level"), "player_id", "team_id",
                      F.col("season").cast("int"),
                      F.when(~team_level, F.col("_pts")).cast("double").alias("total_points"),
                      F.when(team_level, F.col("_wins")).cast("bigint").alias("games_won"))


def team_best_stretch(spark: SparkSession, base_dir: str, n: int = 90) -> DataFrame:
    """Most wins of each team over any ``n`` consecutive games (shorter at the
    start).  Positions are computed per team-month, so a team with a large
    share of the games is not sorted in one task."""
    tg = team_games(played_games(spark, base_dir)).withColumn("_won", F.col("won").cast("bigint"))
    return best_stretch(tg, ["team_id"], ["game_date_est", "game_id"], "_won", n, "max_wins_90",
                        chunk=F.trunc("game_date_est", "month"))


def player_longest_scoring_streak(spark: SparkSession, base_dir: str, threshold: float = 10) -> DataFrame:
    """Longest run of consecutive games with more than ``threshold`` points,
    computed per player-month and carried across months."""
    rows = box_scores(spark, base_dir).join(
        games(spark, base_dir).select("game_id", "game_date_est"), "game_id")
    return longest_streak(rows, ["player_id"], ["game_date_est", "game_id"],
                          F.col("pts") > F.lit(threshold), "longest_streak",
                          chunk=F.trunc("game_date_est", "month"))


def player_minutes_played(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes played per player and season from the box-score minutes text."""
    rows = box_scores(spark, base_dir).join(games(spark, base_dir).select("game_id", "season"), "game_id")
    secs = rows.select("player_id", "season", minutes_to_seconds(F.col("min")).alias("_s"))
    out = secs.groupBy("player_id", "season").agg(
        F.count("_s").alias("games_played"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("seconds_played"))
    return out.select("player_id", "season", "games_played", "seconds_played",
                      F.when(F.col("games_played") > 0,
                             F.col("seconds_played") / F.lit(60.0) / F.col("games_played"))
                       .cast("double").alias("minutes_per_game"))


def team_season_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins, losses and points for and against per team and season."""
    tg = team_games(played_games(spark, base_dir))
    return tg.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("won").alias("wins"),
        F.count_if(~F.col("won")).alias("losses"),
        F.sum("points_for").cast("double").alias("points_for"),
        F.sum("points_against").cast("double").alias("points_against"))


def grouping_set_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaders of each grouping level: the player with the most points for one
    team, the player with the most points in one season, and the team with
    the most wins (ties to the smallest ids)."""
    stats = game_stats_grouping_sets(spark, base_dir)
    measure = F.coalesce(F.col("total_points"), F.col("games_won").cast("double"))
    w = Window.partitionBy("aggregation_level").orderBy(
        measure.desc(), F.col("player_id").asc_nulls_last(), F.col("team_id").asc_nulls_last(),
        F.col("season").asc_nulls_last())
    return (stats.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
                 .select("aggregation_level", "player_id", "team_id", "season", "total_points", "games_won"))
