"""Property graph of the league: team, player and game vertices; plays_in,
plays_on, shares_team and plays_against edges.

The vertices table is partitioned by ``type`` and the edges table by
``edge_type``, so refreshing one kind rewrites only its partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.props import prop_json, prop_map, whole_text
from cumulus.operators.analytics import top_k
from cumulus.operators.checks import check_domain, check_primary_key
from cumulus.operators.graph import (
    EDGE_COLUMNS,
    EDGE_KEY,
    VERTEX_COLUMNS,
    VERTEX_KEY,
    build_edges,
    build_vertices,
    cooccurrence_pairs,
    link_distances,
)
from cumulus.plans.games import box_scores, games, played_games
from cumulus.session import new_run_dir
from cumulus.sources.sinks import latest_version, publish_version, write_partitions
from cumulus.sources.tables import read_partition, read_table

VERTEX_TYPES = ["team", "player", "game"]
EDGE_TYPES = ["plays_in", "plays_on", "shares_team", "plays_against"]
TEAM_ATTRS = ["abbreviation", "nickname", "city", "arena", "yearfounded"]


def team_vertex_rows(teams: DataFrame) -> DataFrame:
    """One vertex per team from its most frequent complete row (ties: smallest
    nickname, then arena, then the remaining attributes)."""
    counts = teams.groupBy(*teams.columns).agg(F.count(F.lit(1)).alias("_n"))
    rest = [c for c in teams.columns if c not in ("team_id", "nickname", "arena")]
    chosen = top_k(counts, ["team_id"],
                   [F.col("_n").desc(), F.col("nickname").asc(), F.col("arena").asc(),
                    *[F.col(c).asc() for c in rest]], 1)
    props = prop_map(abbreviation=F.col("abbreviation"), nickname=F.col("nickname"),
                     city=F.col("city"), arena=F.col("arena"), year_founded=F.col("yearfounded"))
    return build_vertices(chosen, F.col("team_id"), "team", props)


def team_vertices(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Team vertices, overwriting only the team partition of the vertices table."""
    target = target or new_run_dir(spark, "vertices")
    write_partitions(team_vertex_rows(read_table(spark, base_dir, "teams")), target, ["type"])
    return read_partition(spark, target, "type", "team").select(*VERTEX_COLUMNS)


def player_vertex_rows(scores: DataFrame) -> DataFrame:
    """``scores`` holds one row per (game, player), so counting rows counts
    distinct games without a distinct aggregation."""
    per_player = scores.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("number_of_games"),
        F.sum(F.coalesce(F.col("pts"), F.lit(0.0))).alias("total_points"))
    props = prop_map(player_name=F.col("player_name"), number_of_games=F.col("number_of_games"),
                     total_points=whole_text(F.col("total_points")))
    return build_vertices(per_player, F.col("player_id"), "player", props)


def player_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player vertices with name, games played and total points."""
    return player_vertex_rows(box_scores(spark, base_dir))


def game_vertex_rows(played: DataFrame) -> DataFrame:
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    props = prop_map(pts_home=whole_text(F.col("pts_home")), pts_away=whole_text(F.col("pts_away")),
                     winning_team=winner)
    return build_vertices(played, F.col("game_id"), "game", props)


def game_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices of played games with both scores and the winner."""
    return game_vertex_rows(played_games(spark, base_dir))


def _plays_in_props(json: bool):
    fields = dict(start_position=F.col("start_position"),
                  pts=(F.col("pts") if json else whole_text(F.col("pts"))),
                  team_id=F.col("team_id"), team_abbreviation=F.col("team_abbreviation"))
    return prop_json(**fields) if json else prop_map(**fields)


def player_game_edge_rows(scores: DataFrame, json: bool = False) -> DataFrame:
    return build_edges(scores, F.col("player_id"), "player", F.col("game_id"), "game", "plays_in",
                       _plays_in_props(json))


def player_game_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """plays_in edges: player to game with position, points and team."""
    return player_game_edge_rows(box_scores(spark, base_dir))


def player_game_edges_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """plays_in edges with the properties as JSON text."""
    return player_game_edge_rows(box_scores(spark, base_dir), json=True)


def player_team_edge_rows(scores: DataFrame, all_games: DataFrame) -> DataFrame:
    """``scores`` holds one row per (game, player) and ``all_games`` one row
    per game, so counting rows counts distinct games."""
    rows = scores.join(all_games.select("game_id", "season"), "game_id")
    per_pair = rows.groupBy("player_id", "team_id").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"))
    props = prop_map(num_games=F.col("num_games"), first_season=F.col("first_season"),
                     last_season=F.col("last_season"))
    return build_edges(per_pair, F.col("player_id"), "player", F.col("team_id"), "team", "plays_on", props)


def player_team_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """plays_on edges: player to team with games together and first and last season."""
    return player_team_edge_rows(box_scores(spark, base_dir), games(spark, base_dir))


def player_player_edge_rows(scores: DataFrame) -> DataFrame:
    pairs = cooccurrence_pairs(scores.select("game_id", "player_id", "team_id", "pts"),
                               "game_id", "player_id", "team_id", "pts")
    edge_type = F.when(F.col("relation") == "same", F.lit("shares_team")).otherwise(F.lit("plays_against"))
    props = prop_map(num_games=F.col("num_groups"), subject_points=whole_text(F.col("subject_measure")),
                     object_points=whole_text(F.col("object_measure")))
    return build_edges(pairs, F.col("subject"), "player", F.col("object"), "player", edge_type, props)


def player_player_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """shares_team / plays_against edges between players of the same game."""
    return player_player_edge_rows(box_scores(spark, base_dir))


def graph_violations(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Primary-key and domain violations of a vertices and an edges table."""
    return (check_primary_key(vertices, VERTEX_KEY, "vertices")
            .select("table_name", "key_text")
            .unionByName(check_primary_key(edges, EDGE_KEY, "edges").select("table_name", "key_text"))
            .unionByName(check_domain(vertices, "type", VERTEX_TYPES, "vertices")
                         .select("table_name", F.col("value").alias("key_text")))
            .unionByName(check_domain(edges, "edge_type", EDGE_TYPES, "edges")
                         .select("table_name", F.col("value").alias("key_text"))))


def graph_build(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Refresh the whole graph: stage both tables, verify keys and domains on the
    staged files, then publish them as the next version of the graph.

    Nothing is published when a check fails, and the checks read the staged
    files rather than recomputing the graph.
    """
    target = target or new_run_dir(spark, "graph")
    scores, all_games = box_scores(spark, base_dir), games(spark, base_dir)
    played = all_games.where(F.col("home_team_wins").isNotNull())
    vertices = (team_vertex_rows(read_table(spark, base_dir, "teams"))
                .unionByName(player_vertex_rows(scores))
                .unionByName(game_vertex_rows(played)))
    edges = (player_game_edge_rows(scores)
             .unionByName(player_team_edge_rows(scores, all_games))
             .unionByName(player_player_edge_rows(scores)))
    staging = f"{target}/_staging-{uuid.uuid4().hex}"
    write_partitions(vertices, f"{staging}/vertices", ["type"])
    write_partitions(edges, f"{staging}/edges", ["edge_type"])
    staged_v = spark.read.parquet(f"{staging}/vertices")
    staged_e = spark.read.parquet(f"{staging}/edges")
    problems = graph_violations(staged_v, staged_e).limit(10).collect()
    if problems:
        raise ValueError(f"graph not published, checks failed: {problems}")
    published = publish_version(spark, staging, target)
    return spark.read.parquet(f"{published}/vertices").select(*VERTEX_COLUMNS)


def graph_edges(spark: SparkSession, graph_root: str) -> DataFrame:
    """The latest edges table of a graph built by ``graph_build``."""
    return spark.read.parquet(f"{graph_root}/v={latest_version(spark, graph_root)}/edges").select(*EDGE_COLUMNS)


def player_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teammate links between every player and the one with the most games (NULL where none lead there)."""
    scores = read_table(spark, base_dir, "game_details").select("player_id", "game_id", "team_id")
    games_played = scores.groupBy("player_id").agg(F.count_distinct("game_id").alias("games"))
    start = games_played.orderBy(F.desc("games"), "player_id").limit(1)
    links = link_distances(scores, "player_id", ["game_id", "team_id"], start, new_run_dir(spark, "player_separation"))
    return scores.select("player_id").distinct().join(links, "player_id", "left").select("player_id", "links")
