"""Writers for snapshots, versioned tables and physical layouts.

Snapshots are written by path with dynamic partition overwrite, so rerunning
a period replaces exactly that period's folder and nothing else.  Tables that
a job both reads and rewrites (upserts, type-2 history) are written as a new
version folder instead of over the version being read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def files_per_partition(spark: SparkSession, partitions: int) -> int:
    """Files per table partition so that writing ``partitions`` partitions
    keeps about ``spark.sql.shuffle.partitions`` writer tasks busy."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, -(-tasks // max(1, partitions)))


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                     files_per_partition: int | None = None) -> None:
    """Write ``df`` into ``path`` partitioned by ``partition_cols``.

    Only the partitions present in ``df`` are replaced (dynamic overwrite by
    path); every other partition of the table stays as it is.  With
    ``files_per_partition`` the rows are first clustered on the partition
    columns plus a deterministic hash bucket, so each table partition gets
    that many files instead of one file per writer task -- and no partition
    is funnelled through a single task.
    """
    if files_per_partition:
        bucket = F.pmod(F.hash(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        df = df.repartition(*[F.col(c) for c in partition_cols], bucket)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def _version_dirs(spark: SparkSession, root: str, complete_only: bool = True) -> list[int]:
    """Version numbers under ``root``; complete ones carry a ``_SUCCESS`` marker."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(conf)
    if not fs.exists(jpath):
        return []
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("v=")):
            continue
        if complete_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        versions.append(int(name[2:]))
    return sorted(versions)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version under ``root`` (None when empty)."""
    versions = _version_dirs(spark, root)
    return versions[-1] if versions else None


def next_version_path(spark: SparkSession, root: str) -> str:
    """A version number never used before, also skipping versions a failed
    run left incomplete (those are never read)."""
    used = _version_dirs(spark, root, complete_only=False)
    return f"{root.rstrip('/')}/v={used[-1] + 1 if used else 0}"


def write_version(spark: SparkSession, df: DataFrame, root: str,
                  partition_cols: Sequence[str] = (), bucket_by: str | None = None,
                  buckets: int | None = None, note: dict | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root`` and return its path.

    A version is complete once its ``_SUCCESS`` marker exists, so readers never
    see a half-written version and the version being read is never touched.
    With ``bucket_by`` the version is a catalog table bucketed on that key
    (the same bucket count for every version of ``root``), so the next load
    joins it on the key without shuffling it.  ``note`` says what the version
    holds, such as the days loaded into it; it is stored first, so a complete
    version always has its note.
    """
    path = next_version_path(spark, root)
    if note is not None:
        _write_text(spark, _note_path(path), json.dumps(note))
    if bucket_by:
        buckets = _table_buckets(spark, root, buckets)
        (df.write.mode("errorifexists").format("parquet").option("path", path)
           .bucketBy(buckets, bucket_by).saveAsTable(_version_table(path)))
        return path
    writer = df.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return path


def _note_path(version_path: str) -> str:
    root, version = version_path.rsplit("/", 1)
    return f"{root}/_note-{version}.json"


def latest_note(spark: SparkSession, root: str) -> dict | None:
    """The note of the newest complete version under ``root`` (None without a version or a note)."""
    version = latest_version(spark, root)
    text = None if version is None else _read_text(spark, _note_path(f"{root.rstrip('/')}/v={version}"))
    return None if text is None else json.loads(text)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, location = fs_path(spark, path)
    out = fs.create(location, True)
    try:
        out.writeBytes(text)
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, location = fs_path(spark, path)
    if not fs.exists(location):
        return None
    stream = fs.open(location)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def drop_replaced_versions(spark: SparkSession, written: list[str], keep: int = 2) -> None:
    """Delete all but the last ``keep`` versions of ``written``, with their catalog tables.

    ``written`` lists, oldest first, what ``write_version`` returned to the
    calling run; versions of other runs are never touched.
    """
    while len(written) > keep:
        path = written.pop(0)
        spark.sql(f"DROP TABLE IF EXISTS {_version_table(path)}")
        fs, location = fs_path(spark, path)
        fs.delete(location, True)
        fs.delete(fs_path(spark, _note_path(path))[1], False)


def _version_table(path: str) -> str:
    return f"version_{hashlib.sha1(path.encode()).hexdigest()[:16]}"


def read_latest_version(spark: SparkSession, root: str, schema: StructType | str | None = None,
                        bucket_by: str | None = None, buckets: int | None = None) -> DataFrame | None:
    """The newest complete version under ``root`` (None when there is none).

    Versions written with ``bucket_by`` are read through their catalog table
    (registered again from storage in a new session; ``schema`` must then be
    a DDL string), so joins on the key keep the bucketed layout.
    """
    version = latest_version(spark, root)
    if version is None:
        return None
    path = f"{root.rstrip('/')}/v={version}"
    if bucket_by:
        name = _version_table(path)
        if not spark.catalog.tableExists(name):
            create_table(spark, name, schema, path, bucket_by=bucket_by,
                         buckets=_table_buckets(spark, root, buckets))
        return spark.table(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int = 16,
                   sort: bool = True) -> None:
    """Save ``df`` as an external catalog table hash-bucketed on ``key``.

    Tables bucketed on the same key with the same bucket count join and group
    on that key without a shuffle.
    """
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    writer = writer.bucketBy(buckets, key)
    if sort:
        writer = writer.sortBy(key)
    writer.saveAsTable(table)


def write_sorted(df: DataFrame, path: str, cluster_by: Sequence[str],
                 sort_by: Sequence[str], partitions: int | None = None,
                 max_records_per_file: int | None = None, rows_per_task: int = 1_000_000) -> None:
    """Cluster rows by ``cluster_by`` and sort inside each file by ``sort_by``.

    All rows of one cluster value stay in one partition of the table, and the
    local sort makes runs of equal values that compress well and give tight
    min/max statistics for pruning.  A partition is the file of one task as
    long as no task gets more than ``rows_per_task`` rows.  Larger tables have a
    folder for each hash of the cluster value, and a value with more rows than
    that is spread over several files of its folder, each a range of ``sort_by``.
    """
    cols = [F.col(c) for c in cluster_by]
    tasks = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*[c.alias(f"_of_{name}") for c, name in zip(cols, cluster_by)]).agg(F.count(F.lit(1)).alias("_rows"))
    total, largest = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0)), F.coalesce(F.max("_rows"), F.lit(0))).first()
    if largest <= rows_per_task and total <= rows_per_task * tasks:
        clustered = df.repartition(partitions, *cols) if partitions else df.repartition(*cols)
        writer = (clustered.sortWithinPartitions(*sort_by) if sort_by else clustered).write
    else:
        large = counts.where(F.col("_rows") > rows_per_task)
        same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in cluster_by]
        spread = [F.when(F.col("_rows").isNotNull(), c) for c in [*map(F.col, sort_by), F.xxhash64(*df.columns)]]
        dealt = (df.withColumn("cluster_hash", F.pmod(F.hash(*cols), F.lit(tasks))).join(F.broadcast(large), same, "left")
                 .repartitionByRange(max(tasks, -(-total // rows_per_task)), "cluster_hash", *cols, *spread))
        writer = dealt.select(*df.columns, "cluster_hash").sortWithinPartitions("cluster_hash", *sort_by).write.partitionBy("cluster_hash")
    writer = writer.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Total bytes, file count and row count of the Parquet table at ``path``.

    Reads only the file metadata columns, so the scan touches no data pages
    beyond the row counts.
    """
    files = (spark.read.parquet(path)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("file_size"))
             .groupBy("file_path")
             .agg(F.first("file_size").alias("file_size"), F.count(F.lit(1)).alias("rows")))
    return files.agg(
        F.lit(path).alias("table_path"),
        F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("num_rows"))


def fs_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as that system takes it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` that have a partition folder under ``path`` (sorted text)."""
    fs, jpath = fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    prefix = f"{column}="
    return sorted(s.getPath().getName()[len(prefix):] for s in fs.listStatus(jpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def partition_exists(spark: SparkSession, path: str, column: str, value) -> bool:
    return str(value) in list_partition_values(spark, path, column)


def rename_path(spark: SparkSession, source: str, destination: str) -> None:
    """Publish a staged folder under its final name (one metadata operation on
    HDFS-like stores)."""
    fs, src = fs_path(spark, source)
    _, dst = fs_path(spark, destination)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {source} as {destination}")


def create_table(spark: SparkSession, name: str, schema: str, path: str,
                 partition_by: Sequence[str] = (), replace: bool = False,
                 bucket_by: str | None = None, buckets: int | None = None) -> None:
    """Create a typed external Parquet table at ``path`` (its database first),
    optionally hash-bucketed, and register partitions already on storage;
    ``replace`` drops an existing definition (the files stay)."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    clustered = f" CLUSTERED BY ({bucket_by}) INTO {buckets} BUCKETS" if bucket_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{parts}{clustered} "
              f"LOCATION '{path}'")
    fs, location = fs_path(spark, path)
    if partition_by and fs.exists(location):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def save_as_table(df: DataFrame, name: str, path: str) -> None:
    """Materialise a query as an external catalog table at ``path``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def overwrite_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace a catalog table's contents, columns taken in table order.

    For partitioned tables only the partitions present in ``df`` are
    replaced: insertInto honours only the session-level overwrite mode, so
    it is set for the duration of the call.
    """
    columns = spark.table(name).columns
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def publish_version(spark: SparkSession, staging: str, root: str) -> str:
    """Make a staged folder the next version under ``root`` and return its path.
    Readers see it once its ``_SUCCESS`` marker exists; earlier versions stay."""
    path = next_version_path(spark, root)
    rename_path(spark, staging, path)
    fs, _ = fs_path(spark, path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"), False).close()
    return path


def write_time_partitioned(df: DataFrame, path: str, ts: str, grain: str = "day",
                           column: str | None = None, files_per_period: int = 4) -> None:
    """Partition by the day, month or year of ``ts`` (a derived column), so
    period-bounded readers prune to their folders."""
    column = column or f"event_{grain}"
    derived = {"day": F.to_date(F.col(ts)), "month": F.trunc(F.col(ts), "month"),
               "year": F.year(F.col(ts))}[grain]
    write_partitions(df.withColumn(column, derived), path, [column], files_per_period)


def open_snapshot_table(spark: SparkSession, path: str, schema: str, period_col: str,
                        key: str, buckets: int | None = None, prefix: str = "snapshot") -> str:
    """Register (or re-register after a restart) a snapshot table at ``path``:
    partitioned by ``period_col`` and hash-bucketed on ``key``.

    Daily jobs join the previous period's snapshot with new facts on ``key``;
    with the snapshot bucketed on it, that join reads the snapshot's buckets
    in place and shuffles only the new facts, as long as the table has no
    fewer buckets than the session has shuffle partitions.  ``buckets`` counts
    only when the table is created; size it for the table's full growth.
    The table name is derived from the path, so every session finds the same
    table.  Returns the table name.
    """
    buckets = _table_buckets(spark, path, buckets)
    name = f"{prefix}_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    create_table(spark, name, schema, path, partition_by=[period_col], bucket_by=key, buckets=buckets)
    return name


def backfill_snapshot_table(spark: SparkSession, df: DataFrame, path: str, schema: str, period_col: str,
                            key: str, buckets: int | None = None, prefix: str = "snapshot") -> str:
    """Write many periods of the snapshot table at ``path`` in one pass.

    The table is the one that ``open_snapshot_table`` gives to the daily step,
    so a step can follow a backfill.  Rows are dealt by period and bucket
    first: every period gets one file a bucket.  Returns the table name.
    """
    table = open_snapshot_table(spark, path, schema, period_col, key, buckets, prefix)
    bucket = bucket_of(key, _table_buckets(spark, path, buckets))
    overwrite_table(spark, df.repartition(F.col(period_col), bucket), table)
    return table


def _table_buckets(spark: SparkSession, path: str, requested: int | None) -> int:
    """The bucket count of the table at ``path``: fixed when the table is
    first opened (as many as the session has shuffle partitions, unless the job
    names another count) and kept in a hidden ``_buckets`` file beside its data, so a
    later session with other shuffle settings reads the files correctly."""
    marker = f"{path}/_buckets"
    if stored := _read_text(spark, marker):
        return int(stored.strip())
    buckets = requested or int(spark.conf.get("spark.sql.shuffle.partitions"))
    _write_text(spark, marker, str(buckets))
    return buckets


def split_buckets(spark: SparkSession, path: str, new_path: str, schema: str, period_col: str, period, key: str,
                  prefix: str = "snapshot") -> str:
    """Copy one period of the snapshot table at ``path`` to a new table with twice the buckets.

    A row's bucket is its key's hash modulo the bucket count, so each bucket
    falls into exactly two and no row is shuffled: a task writes what it reads.  The table at
    ``path`` stays as it is, for readers and for the periods before.
    Returns the new table's name; later periods are added to it.
    """
    old = open_snapshot_table(spark, path, schema, period_col, key, prefix=prefix)
    new = open_snapshot_table(spark, new_path, schema, period_col, key, 2 * _table_buckets(spark, path, None), prefix)
    overwrite_table(spark, read_period(spark, old, period_col, period), new)
    return new


def bucket_of(key: str, buckets: int) -> Column:
    """Number of the bucket that holds a key in tables with this many buckets."""
    return F.pmod(F.hash(key), F.lit(buckets))


def read_period(spark: SparkSession, table: str, period_col: str, value) -> DataFrame:
    """One period of a snapshot table (partition pruning through the catalog)."""
    return spark.table(table).where(F.col(period_col) == F.lit(value))


def period_exists(spark: SparkSession, table: str, period_col: str, value) -> bool:
    """Whether the table has a partition for ``value`` (catalog metadata only)."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return f"{period_col}={value}" in {r[0] for r in rows}
