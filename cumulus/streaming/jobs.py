"""Streaming jobs over the hit stream and their sinks.

Every job has its own checkpoint folder, so it resumes from saved offsets and
state after a stop.  Sinks written through ``foreachBatch`` store each
micro-batch under its batch id with dynamic partition overwrite: a batch
replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from cumulus.operators.ranges import block_lookup, location_json
from cumulus.streaming.decode import decoded_hits, parse_messages, quarantined

WINDOW = "5 minutes"
LATENESS = "15 seconds"
SESSION_GAP = "5 minutes"
PROCESSED_COLUMNS = ["topic_partition", "msg_offset", "ip", "event_timestamp", "referrer", "host",
                     "url", "geodata"]


def batch_keyed_writer(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch under ``batch_id=N``
    (a replayed batch overwrites its own folder only)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id", *partition_by).parquet(path))
    return write


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch to a database
    table with its ``batch_id``.  Delivery is at least once: a batch replayed
    after a failure is appended again under the same ``batch_id``, so readers
    take distinct rows of a batch, and the table must not forbid repeats.  Needs the database's JDBC driver on the classpath."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .write.mode("append").jdbc(url, table, properties=properties))
    return write


def start_query(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
                fmt: str | None = None, path: str | None = None, output_mode: str = "append",
                available_now: bool = True, name: str | None = None,
                options: dict[str, str] | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a checkpointed query; ``available_now`` processes what has arrived
    and stops, otherwise it triggers micro-batches back to back.  ``options`` go
    to the sink, such as a topic's name and servers.

    Every micro-batch loads and saves each partition of the state, even an empty
    one.  ``state_partitions`` sets their number for a new checkpoint (default:
    the session's shuffle partitions); an old one keeps its own."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt).options(**(options or {}))
        writer = writer.option("path", path) if path else writer
    if state_partitions is None:
        return writer.start()
    # A query keeps the settings that its session had when it started.
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", state_partitions)
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def run_to_completion(df: DataFrame, checkpoint: str, **kwargs) -> list[StreamingQueryProgress]:
    """Process what has arrived; returns the reports of the latest micro-batches
    (as many as ``spark.sql.streaming.numRecentProgressUpdates`` keeps)."""
    query = start_query(df, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    return query.recentProgress


def run_batches(df: DataFrame, checkpoint: str, batches: int, timeout_s: float = 600, **kwargs) -> None:
    """Run until ``batches`` micro-batches with data have completed, then stop
    (the next start resumes from the checkpoint).  A failed query and one that
    is not through after ``timeout_s`` raise."""
    query = start_query(df, checkpoint, available_now=False, **kwargs)
    deadline = time.time() + timeout_s
    try:
        while sum(p.get("numInputRows", 0) > 0 for p in query.recentProgress) < batches:
            if query.exception() is not None:
                raise query.exception()
            if time.time() > deadline:
                raise TimeoutError(f"fewer than {batches} micro-batches after {timeout_s} s")
            time.sleep(0.2)
    finally:
        query.stop()


# ---------------------------------------------------------------- transforms

def require_utc(spark: SparkSession) -> None:
    """Event times are stored without a zone and read as UTC; windows, watermarks
    and lags convert them through the session zone, which must therefore be UTC."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone in ("Z", "+00:00", "+00", "-00:00"):
        return
    try:
        tz = ZoneInfo(zone)
        offsets = {tz.utcoffset(dt.datetime(2023, m, 1)) for m in (1, 7)}
    except (ZoneInfoNotFoundError, ValueError):
        offsets = {None}
    if offsets != {dt.timedelta(0)}:
        raise ValueError(f"event-time jobs need spark.sql.session.timeZone=UTC, not {zone}")


def event_time(df: DataFrame, column: str = "event_timestamp") -> Column:
    """Event time as a zoned timestamp for watermarking (exact in a UTC session)."""
    require_utc(df.sparkSession)
    return F.col(column).cast("timestamp")


def window_counts(decoded: DataFrame, keys: Sequence[str], size: str = WINDOW,
                  lateness: str = LATENESS) -> DataFrame:
    """Rows per epoch-aligned tumbling window and keys, with a watermark of the
    latest event time minus ``lateness``; in append mode a window is emitted
    once the watermark passes its end."""
    timed = (decoded.where(F.col("event_timestamp").isNotNull())
             .withColumn("_et", event_time(decoded)).withWatermark("_et", lateness))
    counts = timed.groupBy(F.window("_et", size).alias("_w"), *keys).agg(F.count(F.lit(1)).alias("num_hits"))
    return counts.select(F.col("_w.start").cast("timestamp_ntz").alias("window_start"),
                         F.col("_w.end").cast("timestamp_ntz").alias("window_end"), *keys, "num_hits")


def sessions(decoded: DataFrame, keys: Sequence[str], gap: str = SESSION_GAP,
             lateness: str | None = LATENESS) -> DataFrame:
    """Sessions per key: events at most ``gap`` apart share a session, which
    ends ``gap`` after its last event."""
    timed = decoded.where(F.col("event_timestamp").isNotNull()).withColumn("_et", event_time(decoded))
    if lateness:
        timed = timed.withWatermark("_et", lateness)
    grouped = timed.groupBy(F.session_window("_et", gap).alias("_s"), *keys)
    return grouped.agg(F.count(F.lit(1)).alias("num_events")).select(
        *keys, F.col("_s.start").cast("timestamp_ntz").alias("session_start"),
        F.col("_s.end").cast("timestamp_ntz").alias("session_end"), "num_events")


def split_sessions(decoded: DataFrame, keys: Sequence[str], gap: str = SESSION_GAP,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Batch sessions (same rule as ``sessions``) computed in two phases so a
    hot key is not sessionized in one task.

    Phase one sessionizes each key within fixed time buckets, so a key's
    events spread over as many tasks as it has buckets.  Phase two merges
    consecutive partial sessions of a key when one starts before the
    previous one ends (its first event is within ``gap`` of the previous
    last event); it sorts partial sessions, not events -- for a continuously
    active key about one per bucket.
    """
    require_utc(decoded.sparkSession)
    timed = decoded.where(F.col("event_timestamp").isNotNull()).withColumn("_et", event_time(decoded))
    bucket = F.floor(F.unix_micros("_et") / F.lit(bucket_seconds * 1_000_000)).alias("_b")
    partial = (timed.groupBy(F.session_window("_et", gap).alias("_s"), *keys, bucket)
               .agg(F.count(F.lit(1)).alias("_n"))
               .select(*keys, F.col("_s.start").alias("_start"), F.col("_s.end").alias("_end"), "_n"))
    order = Window.partitionBy(*keys).orderBy("_start", "_end")
    reach = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = partial.withColumn("_new", F.when(F.col("_start") <= reach, 0).otherwise(1))
    numbered = starts.withColumn("_sid", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*keys, "_sid").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("num_events"))
    return merged.select(*keys, F.col("_start").cast("timestamp_ntz").alias("session_start"),
                         F.col("_end").cast("timestamp_ntz").alias("session_end"), "num_events")


def session_stats(sessions_df: DataFrame, by: str) -> DataFrame:
    """Sessions and mean events per session per ``by`` value, plus an all-values
    row where ``by`` is NULL."""
    return sessions_df.rollup(by).agg(F.count(F.lit(1)).alias("num_sessions"),
                                      F.avg("num_events").cast("double").alias("avg_events"))


def geolocate(decoded: DataFrame, blocks: DataFrame) -> DataFrame:
    """Decoded hits with location attributes (from a ``range_blocks`` table) and the ``geodata`` JSON."""
    located = block_lookup(decoded, "ip", blocks)
    return located.withColumn("geodata", location_json(F.col("country_code"), F.col("region_name"),
                                                       F.col("city_name")))


def processed_events(decoded: DataFrame, blocks: DataFrame) -> DataFrame:
    """The processed-event rows of the ingest job."""
    return geolocate(decoded, blocks).select(*PROCESSED_COLUMNS)


def publish_messages(processed: DataFrame) -> DataFrame:
    """JSON messages (``value``) of processed events; NULLs kept as JSON null,
    the event time as ISO-8601 UTC text."""
    ts = F.date_format(F.col("event_timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    body = F.struct(F.col("ip"), ts.alias("event_timestamp"), F.col("referrer"), F.col("host"),
                    F.col("url"), F.col("geodata"))
    return processed.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


# ---------------------------------------------------------------- ingest with quarantine

def ingest_writer(decoded_path: str, quarantine_path: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: decode a micro-batch of raw messages once, write
    decodable rows (optionally transformed) and quarantine the rest, both
    keyed by batch id."""
    good_sink = batch_keyed_writer(decoded_path)
    bad_sink = batch_keyed_writer(quarantine_path)

    def write(raw_batch: DataFrame, batch_id: int) -> None:
        # two sinks read the same micro-batch: decode it once (the cache holds
        # one micro-batch and is released before the next one)
        parsed = parse_messages(raw_batch).persist()
        try:
            good = decoded_hits(parsed)
            good_sink(transform(good) if transform else good, batch_id)
            bad_sink(quarantined(parsed), batch_id)
        finally:
            parsed.unpersist()
    return write


def read_sink(spark: SparkSession, path: str, columns: Sequence[str], schema: str | None = None) -> DataFrame:
    """Everything a batch-keyed sink received (empty when it received nothing)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.parquet(path).select(*columns)


# ---------------------------------------------------------------- late data

def watermark_drops(progress: Sequence[StreamingQueryProgress]) -> list[tuple[int, str | None, int, int]]:
    """(batch id, watermark, rows read, rows dropped as late) of each reported micro-batch.

    The figures are the query's own.  A windowed count combines rows before it
    checks them, so several late rows of one window and key can count as one.
    """
    return [(p.batchId, p.eventTime.get("watermark"), p.numInputRows, sum(s.numRowsDroppedByWatermark for s in p.stateOperators))
            for p in progress]
