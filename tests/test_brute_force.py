"""Jobs whose result SQL cannot state exactly, checked against brute-force
versions, round trips or their stated error bounds."""

import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cumulus.functions.udfs import browser_family
from cumulus.plans import graph, hit_stream, layouts, matches, web_analytics
from cumulus.plans.hit_stream import decoded_batch
from cumulus.streaming.jobs import sessions, window_counts
from oracle import data_dir, duck

SCALE = "odd" if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")) else "sf0.001"


@pytest.fixture(scope="module")
def base():
    return data_dir(SCALE)


def test_window_counts_never_exceed_exact_and_miss_only_the_tail(spark, base):
    got = hit_stream.stream_host_window_counts(spark, base, target=tempfile.mkdtemp(prefix="w-"))
    exact = window_counts(decoded_batch(spark, base), ["host"]).withColumnRenamed("num_hits", "exact")
    joined = exact.join(got, ["window_start", "window_end", "host"], "left")
    assert joined.where(F.col("num_hits") > F.col("exact")).count() == 0
    final_mark = decoded_batch(spark, base).agg(F.max("event_timestamp")).first()[0]
    missing = joined.where(F.col("num_hits").isNull()).agg(F.min("window_end")).first()[0]
    assert missing is None or missing > final_mark - pd.Timedelta(seconds=15)


def test_sessions_match_batch_sessions_before_the_final_watermark(spark, base):
    got = hit_stream.stream_ip_sessions(spark, base, target=tempfile.mkdtemp(prefix="s-"))
    decoded = decoded_batch(spark, base).where(F.col("ip").isNotNull())
    exact = sessions(decoded, ["ip", "host"], lateness=None)
    assert got.subtract(exact).count() == 0
    final_mark = decoded.agg(F.max("event_timestamp")).first()[0] - pd.Timedelta(seconds=15)
    assert exact.subtract(got).where(F.col("session_end") <= F.lit(final_mark)).count() == 0


def test_lag_quantiles_are_within_one_percent_of_rank(spark, base):
    got = {r.host: r for r in hit_stream.stream_arrival_lag_quantiles(spark, base).collect()}
    rows = decoded_batch(spark, base, keep_received=True).where(F.col("event_timestamp").isNotNull())
    pdf = rows.select("host", "received_at", "event_timestamp").toPandas()
    pdf["lag"] = (pdf.received_at - pdf.event_timestamp).dt.total_seconds()
    for host, lags in pdf.groupby("host")["lag"]:
        ordered = lags.sort_values().to_list()
        n = len(ordered)
        assert got[host].n == n
        for q, value in ((0.5, got[host].p50), (0.95, got[host].p95), (0.99, got[host].p99)):
            ranks = [i for i, v in enumerate(ordered) if abs(v - value) < 1e-6]
            assert ranks and min(abs(r + 1 - q * n) for r in ranks) <= 0.01 * n + 1


def test_approximate_visitors_error_bounds(spark, base):
    got = {(r.host, r.visit_date): r.visitors for r in web_analytics.host_daily_visitors_approx(spark, base).collect()}
    exact = duck(base).execute(
        "SELECT host, CAST(event_time AS DATE), COUNT(DISTINCT user_id) FROM web_events "
        "WHERE user_id IS NOT NULL GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for host, day, n in exact:
        est = got[(host, day)]
        assert est == n if n < 100 else abs(est - n) <= 0.06 * n


def test_json_edges_carry_the_map_properties(spark, base):
    as_map = {(r.subject_identifier, r.object_identifier): r.properties
              for r in graph.player_game_edges(spark, base).collect()}
    for r in graph.player_game_edges_json(spark, base).collect():
        props = json.loads(r.properties)
        m = as_map[(r.subject_identifier, r.object_identifier)]
        assert set(props) == {"start_position", "pts", "team_id", "team_abbreviation"}
        assert props["start_position"] == m["start_position"]
        assert (props["pts"] is None and m["pts"] is None) or int(props["pts"]) == int(m["pts"])
        assert str(props["team_id"]) == m["team_id"]


def test_published_messages_round_trip_the_processed_events(spark, base):
    processed = hit_stream.stream_enrich_geolocate(spark, base, target=tempfile.mkdtemp(prefix="p-"))
    published = hit_stream.stream_json_publish(spark, base, target=tempfile.mkdtemp(prefix="j-"))
    msgs = [json.loads(r.value) for r in published.collect()]
    assert len(msgs) == processed.count()
    assert all(set(m) == {"ip", "event_timestamp", "referrer", "host", "url", "geodata"} for m in msgs)
    want = sorted((r.ip or "", r.url or "", r.geodata) for r in processed.collect())
    assert sorted((m["ip"] or "", m["url"] or "", m["geodata"]) for m in msgs) == want


def test_user_function_equals_plain_pandas(spark, base):
    rows = hit_stream.user_function_enrich(spark, base).toPandas()
    assert rows.same_by_sql.fillna(True).all()
    expected = browser_family(rows.user_agent)
    assert rows.browser_family.fillna("<null>").equals(expected.fillna("<null>"))


def test_user_sql_equals_the_dataframe_api(spark, base):
    got = web_analytics.user_sql_transform(spark, base)
    hits = spark.read.parquet(f"{base}/web_events.parquet")
    api = (hits.groupBy(F.lower(F.trim("host")).alias("host"), F.to_date("event_time").alias("day"))
           .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("users")))
    assert got.exceptAll(api).count() == 0 and api.exceptAll(got).count() == 0


def test_file_stats_match_the_file_system(spark, base):
    stats = layouts.table_file_stats(spark, base).first()
    path = os.path.join(base, "web_events.parquet")
    assert stats.total_bytes == os.path.getsize(path) and stats.num_files == 1
    assert stats.num_rows == spark.read.parquet(path).count()


def test_layouts_hold_the_same_rows_and_rank_by_size(spark, base):
    root = tempfile.mkdtemp(prefix="layouts-")
    ranked = matches.sorted_layout_comparison(spark, base, target=root).collect()
    rows = {r.num_rows for r in ranked}
    assert len(rows) == 1 and rows.pop() == matches.player_rows(spark, base).count()
    by_size = sorted(ranked, key=lambda r: r.total_bytes)
    assert [r.size_rank for r in by_size] == sorted(r.size_rank for r in ranked)


def test_sorted_write_keeps_rows_and_orders_each_file(spark, base):
    out = layouts.events_sorted_write(spark, base, target=tempfile.mkdtemp(prefix="sorted-"))
    raw = spark.read.parquet(f"{base}/web_events.parquet")
    assert out.exceptAll(raw).count() == 0 and raw.exceptAll(out).count() == 0
    files = out.select("host", "event_time", F.col("_metadata.file_path").alias("f")).toPandas()
    for _, part in files.groupby("f", sort=False):
        keys = list(zip(part.host, part.event_time))
        assert keys == sorted(keys)
    assert files.groupby("host").f.nunique().max() == 1
