"""Data checks over the raw tables: keys, domains and declared schemas before a load, and each day's volume after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.operators.checks import check_domain, check_primary_key, check_schema, daily_metrics, flag_breaks
from cumulus.session import new_run_dir
from cumulus.sources.sinks import write_partitions
from cumulus.sources.tables import read_table

PRIMARY_KEYS = {
    "player_seasons": ["player_name", "season"],
    "games": ["game_id"],
    "actor_films": ["actorid", "filmid"],
    "matches": ["match_id"],
    "teams": ["team_id"],
}

# (table, column, allowed values, NULL allowed)
DOMAINS = [
    ("game_details", "start_position", ["F", "C", "G"], True),
    ("games", "home_team_wins", [0, 1], True),
    ("match_details", "did_win", [0, 1], False),
    ("match_details", "team_id", [0, 1], False),
]

PLAYER_SEASONS_REQUIRED = ["player_name", "season"]
# Text columns that must convert: decimal integers, and feet-inches heights.
PLAYER_SEASONS_PATTERNS = {
    "draft_year": r"^[+-]?[0-9]+$",
    "draft_round": r"^[+-]?[0-9]+$",
    "draft_number": r"^[+-]?[0-9]+$",
    "height": r"^[0-9]+-[0-9]+$",
}


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate or NULL primary keys of every keyed raw table, in one result."""
    out = None
    for table, keys in PRIMARY_KEYS.items():
        found = check_primary_key(read_table(spark, base_dir, table), keys, table)
        out = found if out is None else out.unionByName(found)
    return out


def check_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside the allowed sets of enumerated columns."""
    out = None
    for table, column, allowed, null_ok in DOMAINS:
        found = check_domain(read_table(spark, base_dir, table), column, allowed, table, null_ok)
        out = found if out is None else out.unionByName(found)
    return out


def check_player_seasons_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of player_seasons: NULLs, required, failed conversions, verdict."""
    checked = check_schema(read_table(spark, base_dir, "player_seasons"),
                           PLAYER_SEASONS_REQUIRED, PLAYER_SEASONS_PATTERNS)
    return checked.drop("ordinal")


MONITORED_COLUMNS = ["url", "referrer", "user_id", "device_id", "host", "event_time"]
MONITOR_SCHEMA = "metric string, metric_value bigint, expected double, is_alert boolean, event_date date"


def web_events_load_monitor(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Rows, NULLs and distinct values of each day's hits, flagged where they break with the week before.

    The result joins the history of checks at ``target``; days checked before are replaced.
    """
    target = target or new_run_dir(spark, "load_monitor")
    measured = flag_breaks(daily_metrics(read_table(spark, base_dir, "web_events"), "event_time", MONITORED_COLUMNS), days=7, tolerance=0.5)
    write_partitions(measured, target, ["event_date"], files_per_partition=1)
    return spark.read.schema(MONITOR_SCHEMA).parquet(target).select("event_date", "metric", "metric_value", "expected", "is_alert")
