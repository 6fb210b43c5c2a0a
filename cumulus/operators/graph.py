"""Property-graph rows: typed vertices and edges with property bags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERTEX_COLUMNS = ["identifier", "type", "properties"]
EDGE_COLUMNS = ["subject_identifier", "subject_type", "object_identifier", "object_type",
                "edge_type", "properties"]
VERTEX_KEY = ["identifier", "type"]
EDGE_KEY = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]


def build_vertices(df: DataFrame, identifier: Column, vertex_type: str,
                   properties: Column) -> DataFrame:
    """(identifier as text, type, properties) rows; one input row per vertex."""
    return df.select(identifier.cast("string").alias("identifier"),
                     F.lit(vertex_type).alias("type"), properties.alias("properties"))


def build_edges(df: DataFrame, subject: Column, subject_type: str, obj: Column,
                object_type: str, edge_type: Column | str, properties: Column) -> DataFrame:
    """Typed edge rows; one input row per edge."""
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(subject.cast("string").alias("subject_identifier"),
                     F.lit(subject_type).alias("subject_type"),
                     obj.cast("string").alias("object_identifier"),
                     F.lit(object_type).alias("object_type"),
                     et.alias("edge_type"), properties.alias("properties"))


def cooccurrence_pairs(df: DataFrame, group: str, member: str, side: str,
                       measure: str) -> DataFrame:
    """For members that share a group: one row per (larger member, smaller
    member, relation) with the number of shared groups and each member's
    measure summed over them.

    ``df`` must hold one row per (group, member).  The self join is an
    equi-join on the group with ``a.member > b.member``, so each unordered
    pair appears once per shared group; the work is bounded by the pairs the
    result needs, and the pair counts are combined map-side before the
    shuffle on the pair key.
    """
    a = df.select(F.col(group).alias("_g"), F.col(member).alias("_a"), F.col(side).alias("_sa"),
                  F.coalesce(F.col(measure), F.lit(0)).alias("_ma"))
    b = df.select(F.col(group).alias("_g"), F.col(member).alias("_b"), F.col(side).alias("_sb"),
                  F.coalesce(F.col(measure), F.lit(0)).alias("_mb"))
    pairs = a.join(b, "_g").where(F.col("_a") > F.col("_b"))
    relation = F.when(F.col("_sa").eqNullSafe(F.col("_sb")), F.lit("same")).otherwise(F.lit("opposed"))
    # one row per (group, member) in, so each (pair, group) occurs once:
    # a plain count is the number of shared groups, with no distinct pass
    return (pairs.groupBy("_a", "_b", relation.alias("relation"))
                 .agg(F.count(F.lit(1)).alias("num_groups"),
                      F.sum("_ma").alias("subject_measure"), F.sum("_mb").alias("object_measure"))
                 .withColumnsRenamed({"_a": "subject", "_b": "object"}))


def link_distances(memberships: DataFrame, member: str, group: Sequence[str], start: DataFrame, folder: str) -> DataFrame:
    """(member, links): the fewest links from any member of ``start`` to every member that can be reached.

    Members of the same group are linked.  The walk is breadth-first and goes
    through the groups: the newest members lead to groups not seen before, and
    these to members not seen before.  Each membership is thus joined at most
    twice in the whole walk, and a group of n members never becomes n * n links.
    Every level is a table of its own under ``folder``, so a lost executor costs
    one level.
    """
    spark = memberships.sparkSession
    memberships.select(member, *group).dropna().distinct().write.parquet(f"{folder}/memberships")
    edges = spark.read.parquet(f"{folder}/memberships")
    start.select(member, F.lit(0).alias("links")).distinct().write.parquet(f"{folder}/members/level=0")
    level, groups_seen = 0, None
    while True:
        newest = spark.read.parquet(f"{folder}/members/level={level}")
        if newest.isEmpty():
            break
        reached = edges.join(newest, member, "left_semi").select(*group).distinct()
        if groups_seen:
            reached = reached.join(spark.read.parquet(*groups_seen), list(group), "left_anti")
        groups_seen = [*(groups_seen or []), f"{folder}/groups/level={level}"]
        reached.write.parquet(groups_seen[-1])
        seen = spark.read.parquet(*[f"{folder}/members/level={n}" for n in range(level + 1)])
        level += 1
        (edges.join(spark.read.parquet(groups_seen[-1]), list(group), "left_semi").select(member).distinct()
         .join(seen, member, "left_anti").select(member, F.lit(level).alias("links")).write.parquet(f"{folder}/members/level={level}"))
    return spark.read.parquet(*[f"{folder}/members/level={n}" for n in range(level + 1)])
