"""Jobs over the raw hit stream: decode and quarantine, IP geolocation,
windowed counts, sessions, publishing, and the batch reports that tune them.

Streaming jobs read the stored topic dump ``raw_hits`` through the file
stream source, or any raw message stream passed as ``source`` (a Kafka topic
through ``hit_kafka_stream``, a landing folder through ``hit_file_stream``); they keep
their checkpoints and sinks under a fresh run folder of the shared workspace,
and return what their sink received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.udfs import browser_family, register_function
from cumulus.operators.ranges import ip_range_lookup, location_json, range_blocks
from cumulus.session import new_run_dir
from cumulus.sources.tables import read_table, table_path
from cumulus.streaming.decode import (
    DECODED_COLUMNS,
    decode_hits,
    hit_file_stream,
    read_raw_hits,
)
from cumulus.streaming.jobs import (
    PROCESSED_COLUMNS,
    batch_keyed_writer,
    ingest_writer,
    processed_events,
    publish_messages,
    read_sink,
    run_to_completion,
    session_stats,
    sessions,
    split_sessions,
    window_counts,
)

LOCATION = ["country_code", "region_name", "city_name"]
#: Makes each task merge the events of a session before they are shuffled.
MERGE_SESSIONS_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
DECODED_SCHEMA = ("topic_partition int, msg_offset bigint, url string, referrer string, user_agent string, "
                  "host string, ip string, headers string, event_time string, event_timestamp timestamp_ntz")
WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, host string, num_hits bigint"


def _raw_path(base_dir: str) -> str:
    return table_path(base_dir, "raw_hits")


def _ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ip_ranges")


def _stored_blocks(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """The location lookup table, written once per job so that micro-batches only read it."""
    path = f"{target}/ip_blocks"
    range_blocks(_ranges(spark, base_dir), LOCATION).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raw_hits_decode(spark: SparkSession, base_dir: str, target: str | None = None,
                    source: DataFrame | None = None) -> DataFrame:
    """Stream the topic dump (or ``source``, e.g. ``hit_kafka_stream``), decode
    each message, quarantine undecodable ones."""
    target = target or new_run_dir(spark, "raw_hits_decode")
    stream = source if source is not None else hit_file_stream(spark, _raw_path(base_dir))
    run_to_completion(stream, f"{target}/_checkpoint",
                      sink=ingest_writer(f"{target}/decoded", f"{target}/quarantine"))
    return read_sink(spark, f"{target}/decoded", DECODED_COLUMNS, DECODED_SCHEMA)


def stream_enrich_geolocate(spark: SparkSession, base_dir: str, target: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """The ingest job: decode, add location JSON, append processed events
    (from the topic dump or a raw message stream ``source``)."""
    target = target or new_run_dir(spark, "processed_events")
    blocks = _stored_blocks(spark, base_dir, target)
    stream = source if source is not None else hit_file_stream(spark, _raw_path(base_dir))
    run_to_completion(stream, f"{target}/_checkpoint",
                      sink=ingest_writer(f"{target}/processed_events", f"{target}/quarantine",
                                         transform=lambda good: processed_events(good, blocks)))
    return read_sink(spark, f"{target}/processed_events", PROCESSED_COLUMNS)


def _decoded_stream(spark: SparkSession, base_dir: str, source: DataFrame | None = None) -> DataFrame:
    raw = source if source is not None else hit_file_stream(spark, _raw_path(base_dir))
    return decode_hits(raw)


def stream_host_window_counts(spark: SparkSession, base_dir: str, target: str | None = None,
                              source: DataFrame | None = None) -> DataFrame:
    """Hits per host in 5-minute event-time windows, 15 s lateness, closed windows appended."""
    target = target or new_run_dir(spark, "host_window_counts")
    counts = window_counts(_decoded_stream(spark, base_dir, source), ["host"])
    run_to_completion(counts, f"{target}/_checkpoint", sink=batch_keyed_writer(f"{target}/sink"))
    return read_sink(spark, f"{target}/sink", ["window_start", "window_end", "host", "num_hits"], WINDOW_SCHEMA)


def stream_host_referrer_window_counts(spark: SparkSession, base_dir: str,
                                       target: str | None = None,
                                       source: DataFrame | None = None) -> DataFrame:
    """Hits per host and referrer in 5-minute windows, with its own checkpoint."""
    target = target or new_run_dir(spark, "host_referrer_window_counts")
    counts = window_counts(_decoded_stream(spark, base_dir, source), ["host", "referrer"])
    run_to_completion(counts, f"{target}/_checkpoint", sink=batch_keyed_writer(f"{target}/sink"))
    return read_sink(spark, f"{target}/sink", ["window_start", "window_end", "host", "referrer", "num_hits"],
                     WINDOW_SCHEMA.replace("host string,", "host string, referrer string,"))


def stream_ip_sessions(spark: SparkSession, base_dir: str, target: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Sessions per IP and host with a 5-minute inactivity gap, closed ones appended."""
    target = target or new_run_dir(spark, "ip_sessions")
    decoded = _decoded_stream(spark, base_dir, source).where(F.col("ip").isNotNull())
    before = spark.conf.get(MERGE_SESSIONS_EARLY)
    spark.conf.set(MERGE_SESSIONS_EARLY, "true")
    try:
        run_to_completion(sessions(decoded, ["ip", "host"]), f"{target}/_checkpoint",
                          sink=batch_keyed_writer(f"{target}/sink"))
    finally:
        spark.conf.set(MERGE_SESSIONS_EARLY, before)
    return read_sink(spark, f"{target}/sink", ["ip", "host", "session_start", "session_end", "num_events"],
                     "ip string, host string, session_start timestamp_ntz, session_end timestamp_ntz, "
                     "num_events bigint")


def session_stats_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean events per session by host (batch, nothing dropped as late); the
    sessions are built in two phases so the scanner IP is not one task."""
    decoded = decode_hits(read_raw_hits(spark, _raw_path(base_dir))).where(F.col("ip").isNotNull())
    return session_stats(split_sessions(decoded, ["ip", "host"]), "host")


def stream_json_publish(spark: SparkSession, base_dir: str, target: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Processed events published as JSON messages to a folder (exactly-once file sink)."""
    target = target or new_run_dir(spark, "published_events")
    blocks = _stored_blocks(spark, base_dir, target)
    messages = publish_messages(processed_events(_decoded_stream(spark, base_dir, source), blocks))
    run_to_completion(messages, f"{target}/_checkpoint", fmt="text", path=f"{target}/messages")
    return spark.read.text(f"{target}/messages")


def decoded_batch(spark: SparkSession, base_dir: str, keep_received: bool = False) -> DataFrame:
    """Decodable messages of the stored dump, read as a batch."""
    return decode_hits(read_raw_hits(spark, _raw_path(base_dir)), keep_received)


def ip_geolocate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country, region and city of every distinct client IP."""
    ips = decoded_batch(spark, base_dir).where(F.col("ip").isNotNull()).select("ip").distinct()
    located = ip_range_lookup(ips, "ip", _ranges(spark, base_dir), LOCATION)
    matched = F.col("country_code").isNotNull()
    return located.select(
        "ip", F.col("country_code").alias("country"),
        F.when(matched, F.coalesce("region_name", F.lit(""))).alias("state"),
        F.col("city_name").alias("city"),
        location_json(F.col("country_code"), F.col("region_name"), F.col("city_name")).alias("geodata"))


def stream_arrival_lag_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate arrival-lag percentiles per host (rank error 1/accuracy)."""
    rows = decoded_batch(spark, base_dir, keep_received=True).where(F.col("event_timestamp").isNotNull())
    lag = (F.unix_micros(F.col("received_at").cast("timestamp"))
           - F.unix_micros(F.col("event_timestamp").cast("timestamp"))) / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("host", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------- user functions

def user_function_enrich(spark: SparkSession, base_dir: str, name: str = "browser_family") -> DataFrame:
    """Apply a user's scalar function to the decoded user agents, through the
    DataFrame API and by name from SQL in the same plan."""
    udf = register_function(spark, name, browser_family)
    decoded = decoded_batch(spark, base_dir)
    with_api = decoded.select("topic_partition", "msg_offset", "user_agent",
                              udf(F.col("user_agent")).alias("browser_family"))
    return with_api.selectExpr("*", f"{name}(user_agent) = browser_family AS same_by_sql")
