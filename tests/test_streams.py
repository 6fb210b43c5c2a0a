"""Stream jobs on small hand-built feeds: window edges, late rows across
micro-batches, session gaps, decoding and geolocation edge cases.  All rows
here are made up for the tests."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cumulus.operators.ranges import ip_range_lookup, location_json
from cumulus.streaming.decode import RAW_HIT_SCHEMA, decode_hits, hit_file_stream, parse_messages, quarantined
from cumulus.streaming.jobs import (
    batch_keyed_writer,
    read_sink,
    run_to_completion,
    watermark_drops,
    sessions,
    window_counts,
)

T = dt.datetime


def _msg(i, ts, host="h", ip="1.2.3.4"):
    value = ('{"url": "/", "referrer": null, "user_agent": "ua", "host": "%s", "ip": "%s", '
             '"headers": "{}", "event_time": "%s"}' % (host, ip, ts))
    return (0, i, T(2023, 1, 1), value)


def _feed(spark, batches):
    folder = tempfile.mkdtemp(prefix="feed-")
    for rows in batches:
        spark.createDataFrame(rows, RAW_HIT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_decode_quarantines_bad_messages_and_parses_exact_times(spark):
    raw = spark.createDataFrame(
        [_msg(1, "2023-01-01T00:00:01.500Z"), _msg(2, "2023-01-01T00:00:01Z"), _msg(3, "not-a-time"),
         (0, 4, T(2023, 1, 1), '{"url": "/tru'), (0, 5, T(2023, 1, 1), '[1, 2]')], RAW_HIT_SCHEMA)
    parsed = parse_messages(raw)
    good = {r.msg_offset: r.event_timestamp for r in decode_hits(raw).collect()}
    assert good == {1: T(2023, 1, 1, 0, 0, 1, 500000), 2: None, 3: None}
    assert sorted(r.msg_offset for r in quarantined(parsed).collect()) == [4, 5]


def test_only_one_valid_json_object_is_a_message(spark):
    # Deliberately malformed messages, made up for the test.
    values = ['{"url": "/ok"}', '  {"url": "/ok"} ', '{"url": "/a"} trailing', '{"url": "/a"}{"url": "/b"}', '{"url": "/a"},{"url": "/b"}',
              "{'url': '/a'}", '{"url": NaN}', '5', 'null', '', None]
    raw = spark.createDataFrame([(0, i, T(2023, 1, 1), v) for i, v in enumerate(values)], RAW_HIT_SCHEMA)
    parsed = parse_messages(raw)
    assert [r.url for r in decode_hits(raw).collect()] == ["/ok", "/ok"]
    assert quarantined(parsed).count() == len(values) - 2


def test_second_sixty_is_no_time(spark):
    raw = spark.createDataFrame([_msg(1, "2023-01-01T00:00:60.000Z"), _msg(2, "2023-01-01T00:00:59.999Z")], RAW_HIT_SCHEMA)
    assert {r.msg_offset: r.event_timestamp for r in decode_hits(raw).collect()} == {1: None, 2: T(2023, 1, 1, 0, 0, 59, 999000)}


def test_hits_per_host_and_referrer_match_a_plain_count(spark):
    rows = [("a", "r", 1), ("a", "r", 4), ("a", None, 2), ("a", "q", 2), ("b", "r", 5)]
    hits = spark.createDataFrame([(h, r, T(2023, 1, 1, 0, m)) for h, r, m in rows], "host string, referrer string, event_timestamp timestamp_ntz")
    got = {(r.window_start.minute, r.host, r.referrer): r.num_hits for r in window_counts(hits, ["host", "referrer"]).collect()}
    assert got == {(0, "a", "r"): 2, (0, "a", None): 1, (0, "a", "q"): 1, (5, "b", "r"): 1}


def test_window_edges_and_late_rows_across_batches(spark):
    # one message per micro-batch: 00:01, 00:10, 00:11, then a late 00:02
    times = ["2023-01-01T00:01:00.000Z", "2023-01-01T00:10:00.000Z", "2023-01-01T00:11:00.000Z",
             "2023-01-01T00:02:00.000Z"]
    folder = _feed(spark, [[_msg(i, t)] for i, t in enumerate(times)])
    out = tempfile.mkdtemp(prefix="sink-")
    counts = window_counts(decode_hits(hit_file_stream(spark, folder, 1)), ["host"])
    progress = run_to_completion(counts, f"{out}/cp", sink=batch_keyed_writer(f"{out}/sink"))
    got = {r.window_start: r.num_hits for r in read_sink(spark, f"{out}/sink", ["window_start", "num_hits"]).collect()}
    assert got[T(2023, 1, 1, 0, 0)] == 1  # the late 00:02 row was dropped
    drops = watermark_drops(progress)
    assert [(batch, dropped) for batch, _, _, dropped in drops if dropped] == [(3, 1)]
    assert sum(rows for _, _, rows, _ in drops) == 4


def test_state_has_its_own_number_of_partitions(spark):
    folder = _feed(spark, [[_msg(0, "2023-01-01T00:01:00.000Z")]])
    out = tempfile.mkdtemp(prefix="sink-")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    counts = window_counts(decode_hits(hit_file_stream(spark, folder)), ["host"])
    progress = run_to_completion(counts, f"{out}/cp", sink=batch_keyed_writer(f"{out}/sink"), state_partitions=int(before) + 1)
    assert {s.numShufflePartitions for p in progress for s in p.stateOperators} == {int(before) + 1}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_window_boundary_is_half_open(spark):
    raw = spark.createDataFrame([_msg(1, "2023-01-01T00:04:59.999Z"), _msg(2, "2023-01-01T00:05:00.000Z")],
                                RAW_HIT_SCHEMA)
    counts = window_counts(decode_hits(raw), ["host"]).collect()
    assert sorted((r.window_start.minute, r.num_hits) for r in counts) == [(0, 1), (5, 1)]


def test_sessions_keep_exact_gap_and_split_beyond(spark):
    raw = spark.createDataFrame([_msg(1, "2023-01-01T00:00:00.000Z"), _msg(2, "2023-01-01T00:05:00.000Z"),
                                 _msg(3, "2023-01-01T00:10:01.000Z")], RAW_HIT_SCHEMA)
    got = sorted((r.session_start, r.session_end, r.num_events)
                 for r in sessions(decode_hits(raw), ["ip", "host"], lateness=None).collect())
    assert got == [(T(2023, 1, 1, 0, 0), T(2023, 1, 1, 0, 10), 2),
                   (T(2023, 1, 1, 0, 10, 1), T(2023, 1, 1, 0, 15, 1), 1)]


def test_streamed_sessions_equal_batch_ones(spark):
    from cumulus.plans.hit_stream import stream_ip_sessions
    times = ["2023-01-01T00:00:00.000Z", "2023-01-01T00:04:00.000Z", "2023-01-01T00:03:00.000Z", "2023-01-01T00:30:00.000Z", "2023-01-01T02:00:00.000Z"]
    folder = _feed(spark, [[_msg(i, t) for i, t in enumerate(times[:3])], [_msg(3, times[3])], [_msg(4, times[4])]])
    got = stream_ip_sessions(spark, "", target=tempfile.mkdtemp(prefix="s-"), source=hit_file_stream(spark, folder, 1))
    assert sorted((r.session_start, r.session_end, r.num_events) for r in got.collect()) == [
        (T(2023, 1, 1), T(2023, 1, 1, 0, 9), 3), (T(2023, 1, 1, 0, 30), T(2023, 1, 1, 0, 35), 1)]


def test_geolocation_of_unknown_ipv6_and_missing_region(spark):
    ranges = spark.createDataFrame([(16909056, 16909311, "AA", None, ""), (16909312, 16909567, "BB", "R", "C")],
                                   "ip_from bigint, ip_to bigint, country_code string, region_name string, city_name string")
    ips = spark.createDataFrame([("1.2.3.4",), ("9.9.9.9",), ("::1",), (None,), ("1.2.4.0",), ("1.2.3.999",)], "ip string")
    out = ip_range_lookup(ips, "ip", ranges, attrs=["country_code", "region_name", "city_name"])
    got = {r.ip: r.g for r in out.select("ip", location_json(F.col("country_code"), F.col("region_name"),
                                                              F.col("city_name")).alias("g")).collect()}
    assert got["1.2.3.4"] == '{"country":"AA","state":"","city":""}'
    assert got["1.2.4.0"] == '{"country":"BB","state":"R","city":"C"}'
    assert got["9.9.9.9"] == got["::1"] == got[None] == got["1.2.3.999"] == "{}"


def test_split_sessions_equal_direct_sessions(spark):
    from cumulus.streaming.jobs import split_sessions
    # made-up events: one key active across bucket edges, another with a gap
    times = ["2023-01-01T00:58:00.000Z", "2023-01-01T01:01:00.000Z", "2023-01-01T01:05:59.000Z",
             "2023-01-01T01:59:30.000Z", "2023-01-01T02:03:00.000Z", "2023-01-01T02:20:00.000Z"]
    rows = [_msg(i, t) for i, t in enumerate(times)] + [_msg(10, "2023-01-01T00:59:00.000Z", ip="5.6.7.8")]
    decoded = decode_hits(spark.createDataFrame(rows, RAW_HIT_SCHEMA))
    direct = sessions(decoded, ["ip", "host"], lateness=None)
    split = split_sessions(decoded, ["ip", "host"], bucket_seconds=3600)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, direct.select(*split.columns).collect()))
    assert split.count() == 4
