"""Online-match telemetry: bucketed match tables, leaderboards and layouts.

Matches, player appearances and medal awards all key on ``match_id``.  They
are written hash-bucketed on it with the same bucket count, so joins and
per-match aggregations read co-located buckets instead of shuffling.
"""

from __future__ import annotations

import uuid
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.operators.analytics import dimension_rollup, top_one
from cumulus.session import new_run_dir
from cumulus.sources.sinks import file_stats, save_as_table, write_bucketed, write_sorted
from cumulus.sources.tables import read_table

BUCKETS = 16
JOINED_COLUMNS = ["match_id", "player_gamertag", "mapid", "playlist_id", "player_total_kills",
                  "player_total_deaths", "medals"]


def _distinct(spark: SparkSession, base_dir: str, name: str, buckets: int | None = None) -> DataFrame:
    """Distinct rows of a raw table; with ``buckets`` the de-duplication reuses
    the hash partitioning on match_id that the bucketed write needs."""
    df = read_table(spark, base_dir, name)
    if buckets:
        df = df.repartition(buckets, "match_id")
    return df.distinct()


def _trim_tag(df: DataFrame) -> DataFrame:
    return df.withColumn("player_gamertag", F.trim("player_gamertag"))


def medals_per_player(awards: DataFrame) -> DataFrame:
    """Medals summed per (match, trimmed gamertag); grouping keys include
    match_id, so bucketed awards aggregate without a shuffle."""
    return (_trim_tag(awards).groupBy("match_id", "player_gamertag")
            .agg(F.sum("count").cast("bigint").alias("medals")))


def join_player_rows(matches: DataFrame, details: DataFrame, medals: DataFrame) -> DataFrame:
    """Player appearances with their match's map and playlist and their medals."""
    rows = (_trim_tag(details)
            .join(matches.select("match_id", "mapid", "playlist_id"), "match_id")
            .join(medals, ["match_id", "player_gamertag"], "left"))
    return rows.select("match_id", "player_gamertag", "mapid", "playlist_id", "player_total_kills",
                       "player_total_deaths", F.coalesce("medals", F.lit(0).cast("bigint")).alias("medals"))


def player_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined player rows without bucketed storage (plain shuffled joins)."""
    return join_player_rows(_distinct(spark, base_dir, "matches"),
                            _distinct(spark, base_dir, "match_details"),
                            medals_per_player(_distinct(spark, base_dir, "medal_awards")))


def match_bucketed_tables(spark: SparkSession, base_dir: str, target: str | None = None,
                          buckets: int = BUCKETS) -> DataFrame:
    """Write the three match tables bucketed on match_id and join them.

    Each table is de-duplicated on a ``buckets``-way hash partitioning of
    match_id and written as one file per bucket.  The join of the bucketed
    tables is hinted as a sort-merge join (no broadcast) and needs no
    exchange because both sides are already bucketed on the join key.
    """
    target = target or new_run_dir(spark, "match_tables")
    suffix = uuid.uuid4().hex[:12]
    tables = {}
    for name in ["matches", "match_details", "medal_awards"]:
        table = f"{name}_bucketed_{suffix}"
        write_bucketed(_distinct(spark, base_dir, name, buckets), table, f"{target}/{name}",
                       "match_id", buckets)
        tables[name] = spark.table(table)
    # Medals of a match as a gamertag -> medals map (bounded by the players of
    # one match); grouping and both joins are on match_id only, so every step
    # reads co-located buckets and the plan has no exchange.
    medals = (medals_per_player(tables["medal_awards"]).groupBy("match_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("player_gamertag", "medals"))).alias("_medals")))
    rows = (_trim_tag(tables["match_details"])
            .join(tables["matches"].select("match_id", "mapid", "playlist_id").hint("merge"), "match_id")
            .join(medals.hint("merge"), "match_id", "left"))
    medal_count = F.try_element_at(F.col("_medals"), F.col("player_gamertag"))
    return rows.select("match_id", "player_gamertag", "mapid", "playlist_id", "player_total_kills",
                       "player_total_deaths", F.coalesce(medal_count, F.lit(0).cast("bigint")).alias("medals"))


def player_best_kill_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gamertag with the highest mean kills per match."""
    details = _trim_tag(_distinct(spark, base_dir, "match_details")).where(
        F.col("player_total_kills").isNotNull())
    per_player = details.groupBy("player_gamertag").agg(
        F.avg("player_total_kills").cast("double").alias("avg_kills"),
        F.count(F.lit(1)).alias("num_matches"))
    return top_one(per_player, [F.col("avg_kills").desc(), F.col("player_gamertag").asc()])


def most_played_playlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """The playlist with the most distinct matches."""
    per = (read_table(spark, base_dir, "matches").groupBy("playlist_id")
           .agg(F.count_distinct("match_id").alias("num_matches")))
    return top_one(per, [F.col("num_matches").desc(), F.col("playlist_id").asc()])


def most_played_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The map with the most distinct matches."""
    per = (read_table(spark, base_dir, "matches").where(F.col("mapid").isNotNull())
           .groupBy("mapid").agg(F.count_distinct("match_id").alias("num_matches")))
    return top_one(per, [F.col("num_matches").desc(), F.col("mapid").asc()])


def medal_top_map(spark: SparkSession, base_dir: str, medal_id: int | None = None) -> DataFrame:
    """The map where a medal is earned most often (by default the most awarded medal).

    The chosen medal is a one-row frame, so joining it is a broadcast of a
    proven size; awards are summed per match before the join to matches.
    """
    awards = _distinct(spark, base_dir, "medal_awards")
    if medal_id is None:
        totals = awards.groupBy("medal_id").agg(F.sum("count").alias("_total"))
        medal = top_one(totals, [F.col("_total").desc(), F.col("medal_id").asc()]).select("medal_id")
    else:
        medal = spark.range(1).select(F.lit(medal_id).cast("bigint").alias("medal_id"))
    per_match = (awards.join(F.broadcast(medal), "medal_id")
                 .groupBy("medal_id", "match_id").agg(F.sum("count").alias("_count")))
    maps = _distinct(spark, base_dir, "matches").where(F.col("mapid").isNotNull()).select("match_id", "mapid")
    per_map = (per_match.join(maps, "match_id").groupBy("medal_id", "mapid")
               .agg(F.sum("_count").cast("bigint").alias("medal_count")))
    return top_one(per_map, [F.col("medal_count").desc(), F.col("mapid").asc()])


def map_playlist_rollup(rows: DataFrame) -> DataFrame:
    return rows.groupBy("mapid", "playlist_id").agg(
        F.count_distinct("match_id").alias("num_matches"),
        F.count(F.lit(1)).alias("appearances"),
        F.coalesce(F.sum("player_total_kills"), F.lit(0)).cast("bigint").alias("total_kills"),
        F.coalesce(F.sum("medals"), F.lit(0)).cast("bigint").alias("total_medals"))


def match_map_playlist_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches, appearances, kills and medals per map and playlist."""
    return map_playlist_rollup(player_rows(spark, base_dir))


LAYOUTS = {
    "unsorted": [],
    "by_match": ["match_id"],
    "by_playlist": ["playlist_id"],
    "by_map": ["mapid"],
    "by_playlist_map": ["playlist_id", "mapid"],
    "by_map_playlist": ["mapid", "playlist_id"],
}


def compare_layouts(spark: SparkSession, df: DataFrame, root: str,
                    layouts: dict[str, list[str]], partitions: int = 4,
                    cluster_by: str = "match_id") -> DataFrame:
    """Write ``df`` once per within-file sort order (same clustering each time)
    and rank the layouts by stored bytes, smallest first."""
    stats = None
    for name, sort_by in layouts.items():
        path = f"{root}/{name}"
        write_sorted(df, path, [cluster_by], sort_by, partitions=partitions)
        one = file_stats(spark, path).select(
            F.lit(name).alias("layout"), F.lit(",".join(sort_by)).alias("sort_columns"),
            "total_bytes", "num_files", "num_rows")
        stats = one if stats is None else stats.unionByName(one)
    # one row per layout: ranking over the whole (tiny) table is safe
    return stats.withColumn("size_rank", F.rank().over(Window.orderBy("total_bytes")))


def sorted_layout_comparison(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store the joined player rows under several sort orders and rank by size.

    Low-cardinality leading sort columns (playlist, map) make long runs that
    run-length and dictionary encoding compress best.
    """
    target = target or new_run_dir(spark, "layout_comparison")
    return compare_layouts(spark, player_rows(spark, base_dir), target, LAYOUTS)


def match_monthly_dashboard(spark: SparkSession, base_dir: str, target: str | None = None,
                            table: str = "match_dashboard") -> DataFrame:
    """Matches, mean length, active and new players per month and game mode, saved as a dashboard table."""
    parts = [F.split("match_duration", ":")[i].cast("double") for i in range(3)]
    done = (read_table(spark, base_dir, "matches").where("completion_date IS NOT NULL")
            .select("match_id", F.trunc("completion_date", "month").alias("month_start"), (parts[0] * 60 + parts[1] + parts[2] / 60).alias("minutes"),
                    F.explode(F.array(F.coalesce("game_mode", F.lit("unknown")), F.lit("(overall)"))).alias("game_mode")).distinct())
    key = ["month_start", "game_mode"]
    lengths = done.groupBy(*key).agg(F.count_distinct("match_id").alias("num_matches"), F.avg("minutes").alias("avg_minutes"))
    players = (_trim_tag(read_table(spark, base_dir, "match_details")).select("match_id", "player_gamertag").distinct()
               .join(done, "match_id").select(*key, "player_gamertag").distinct())
    active = players.groupBy(*key).agg(F.count("*").alias("active_players"))
    new = (players.groupBy("game_mode", "player_gamertag").agg(F.min("month_start").alias("month_start"))
           .groupBy(*key).agg(F.count("*").alias("new_players")))
    none = F.lit(0).cast("bigint")
    report = (lengths.join(active, key, "left").join(new, key, "left")
              .withColumns({c: F.coalesce(c, none) for c in ("active_players", "new_players")}))
    save_as_table(report, table, target or new_run_dir(spark, "match_dashboard"))
    return spark.table(table)


MATCH_FILTERS = ["month", "game_mode", "playlist_id", "mapid"]


def match_explorer(matches: DataFrame, details: DataFrame, awards: DataFrame) -> DataFrame:
    """Matches, players, kills and medals for every combination of set and open filters.

    A match lies in one cell of the filters, so matches, kills and medals are
    summed per cell first and only the cells are rolled up.  Players recur across
    cells; they are counted from distinct (cell, player) pairs.
    """
    done = (matches.where("completion_date IS NOT NULL")
            .select("match_id", F.date_format("completion_date", "yyyy-MM").alias("month"),
                    *[F.coalesce(c, F.lit("unknown")).alias(c) for c in MATCH_FILTERS[1:]]).distinct())
    kills = details.groupBy("match_id").agg(F.sum("player_total_kills").alias("kills"))
    medals = awards.groupBy("match_id").agg(F.sum("count").alias("medals"))
    cells = (done.join(kills, "match_id", "left").join(medals, "match_id", "left").groupBy(*MATCH_FILTERS)
             .agg(F.count("*").alias("matches"), F.sum("kills").alias("kills"), F.sum("medals").alias("medals")))
    players = (_trim_tag(details).select("match_id", "player_gamertag").distinct().join(done, "match_id")
               .select(*MATCH_FILTERS, "player_gamertag").distinct())
    views = [c for n in range(len(MATCH_FILTERS) + 1) for c in combinations(MATCH_FILTERS, n)]
    none = F.lit(0).cast("bigint")
    totals = dimension_rollup(cells, MATCH_FILTERS, views, {
        "num_matches": F.sum("matches"), "total_kills": F.coalesce(F.sum("kills"), none), "total_medals": F.coalesce(F.sum("medals"), none)})
    active = dimension_rollup(players, MATCH_FILTERS, views, {"num_players": F.count_distinct("player_gamertag")})
    return (totals.join(active.drop("aggregation_level"), MATCH_FILTERS, "left")
            .select(*MATCH_FILTERS, "num_matches", F.coalesce("num_players", none).alias("num_players"), "total_kills", "total_medals"))


def match_explorer_dashboard(spark: SparkSession, base_dir: str, target: str | None = None,
                             table: str = "match_explorer") -> DataFrame:
    """Figures for every combination of month, game mode, playlist and map, saved as a dashboard table."""
    report = match_explorer(*[_distinct(spark, base_dir, name) for name in ("matches", "match_details", "medal_awards")])
    save_as_table(report, table, target or new_run_dir(spark, "match_explorer"))
    return spark.table(table)
