"""Compare a Spark job's rows with its expected-result SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

RAW_TABLES = ["web_events", "devices", "raw_hits", "ip_ranges", "player_seasons", "teams",
              "games", "game_details", "actor_films", "matches", "match_details", "medal_awards"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def norm(value):
    if isinstance(value, Row):
        return norm(value.asDict(recursive=False))
    if isinstance(value, dict):
        return tuple(sorted((str(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.7g}")
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def diff(actual: list[tuple], expected: list[tuple], limit: int = 5) -> str | None:
    """None when both are the same multiset, else a short description."""
    a = sorted(actual, key=repr)
    e = sorted(expected, key=repr)
    if a == e:
        return None
    missing = [r for r in e if r not in set(a)][:limit]
    extra = [r for r in a if r not in set(e)][:limit]
    return (f"{len(actual)} rows vs {len(expected)} expected\n"
            f"missing: {missing}\nextra: {extra}")
