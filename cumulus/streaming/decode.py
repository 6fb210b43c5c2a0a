"""Decoding of raw hit messages (batch or streaming DataFrames alike).

A message is ``(topic_partition, msg_offset, received_at, value)`` where
``value`` is a JSON object.  Undecodable values are kept aside with their
partition and offset (quarantine) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cumulus.functions.text import parse_iso_utc_millis

RAW_HIT_SCHEMA = StructType([StructField("topic_partition", IntegerType()),
                             StructField("msg_offset", LongType()),
                             StructField("received_at", TimestampNTZType()),
                             StructField("value", StringType())])
HIT_FIELDS = ["url", "referrer", "user_agent", "host", "ip", "headers", "event_time"]
MESSAGE_SCHEMA = ArrayType(StructType([StructField(f, StringType()) for f in HIT_FIELDS]))
DECODED_COLUMNS = ["topic_partition", "msg_offset", *HIT_FIELDS, "event_timestamp"]


def parse_messages(raw: DataFrame) -> DataFrame:
    """Raw messages with their JSON decoded; ``_valid`` marks decodable ones.

    The value is read as the only element of an array: text after the object,
    a second object, single quotes and NaN all break the array, where a lone
    object would be accepted up to its closing brace.  The parsed array is the
    one element of an explode, which later filters do not pass, so each message
    is parsed once whatever is asked of its fields.
    """
    found = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), MESSAGE_SCHEMA,
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    once = raw.select("topic_partition", "msg_offset", "received_at", "value", F.explode(F.array(found)).alias("_found"))
    single = F.when((F.size("_found") == 1) & F.ltrim("value").startswith("{"), F.try_element_at("_found", F.lit(1)))
    parsed = once.select("topic_partition", "msg_offset", "received_at", "value", single.alias("_m"))
    return parsed.select(
        "topic_partition", "msg_offset", "received_at", "value",
        *[F.col("_m")[f].alias(f) for f in HIT_FIELDS],
        parse_iso_utc_millis(F.col("_m")["event_time"]).alias("event_timestamp"),
        F.col("_m").isNotNull().alias("_valid"))


def decoded_hits(parsed: DataFrame, keep_received: bool = False) -> DataFrame:
    """Decodable messages: partition, offset, the seven fields and the parsed time."""
    cols = DECODED_COLUMNS + (["received_at"] if keep_received else [])
    return parsed.where("_valid").select(*cols)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Undecodable messages with partition, offset and the raw value."""
    return parsed.where(~F.col("_valid")).select("topic_partition", "msg_offset", "received_at", "value")


def decode_hits(raw: DataFrame, keep_received: bool = False) -> DataFrame:
    return decoded_hits(parse_messages(raw), keep_received)


def read_raw_hits(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a stored topic dump."""
    return spark.read.schema(RAW_HIT_SCHEMA).parquet(path)


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source reads folders or globs; a single stored file is
    turned into a glob that matches only itself."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def hit_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw hit messages landed as Parquet files, read as a stream (files are
    taken in arrival order)."""
    reader = spark.readStream.schema(RAW_HIT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def hit_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Raw hit messages from a Kafka topic, in the same shape as the file feed
    (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value").cast("string").alias("value"))
