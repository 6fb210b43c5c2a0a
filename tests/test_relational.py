"""Relational helpers and table writers on small rows built here."""

import datetime as dt
import tempfile
import uuid

from pyspark.sql import functions as F

from cumulus.operators.relational import dedupe, fill_defaults, running_collect, series, sql_transform, upsert
from cumulus.sources.sinks import (
    create_table,
    file_stats,
    overwrite_table,
    read_latest_version,
    write_partitions,
    write_time_partitioned,
    write_version,
)
from cumulus.sources.tables import read_partition


def test_series_of_ints_and_dates(spark):
    assert [r.value for r in series(spark, 1, 4).collect()] == [1, 2, 3, 4]
    days = [r.value for r in series(spark, dt.date(2023, 2, 27), dt.date(2023, 3, 1)).collect()]
    assert days == [dt.date(2023, 2, 27), dt.date(2023, 2, 28), dt.date(2023, 3, 1)]


def test_fill_defaults_and_dedupe(spark):
    df = spark.createDataFrame([(1, None, 2), (1, "x", 1), (2, None, 5)], "k int, v string, o int")
    filled = fill_defaults(df, {"v": "unknown"})
    top = {r.k: r.v for r in dedupe(filled, ["k"], [F.col("o").asc()]).collect()}
    assert top == {1: "x", 2: "unknown"}


def test_upsert_inserts_and_replaces(spark):
    target = spark.createDataFrame([(1, "a", "keep"), (2, "b", "keep")], "k int, v string, w string")
    updates = spark.createDataFrame([(2, "B", None), (3, "C", "new")], "k int, v string, w string")
    got = {tuple(r) for r in upsert(target, updates, ["k"], ["v"]).collect()}
    assert got == {(1, "a", "keep"), (2, "B", "keep"), (3, "C", "new")}


def test_sql_transform_binds_parameters(spark):
    df = spark.createDataFrame([(1,), (5,)], "n int")
    out = sql_transform(spark, "SELECT n FROM {t} WHERE n > :low", {"t": df}, {"low": 2})
    assert [r.n for r in out.collect()] == [5]


def test_rerunning_one_partition_leaves_the_others(spark):
    path = tempfile.mkdtemp(prefix="parts-")
    df = spark.createDataFrame([(1, dt.date(2023, 1, 1)), (2, dt.date(2023, 1, 2))], "v int, d date")
    write_partitions(df, path, ["d"], files_per_partition=2)
    write_partitions(spark.createDataFrame([(9, dt.date(2023, 1, 2))], "v int, d date"), path, ["d"])
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 9]
    assert [r.v for r in read_partition(spark, path, "d", dt.date(2023, 1, 1)).collect()] == [1]


def test_versions_never_overwrite_the_version_read(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    write_version(spark, spark.createDataFrame([(1,)], "v int"), root)
    current = read_latest_version(spark, root)
    write_version(spark, current.withColumn("v", F.col("v") + 1), root)
    assert read_latest_version(spark, root).first().v == 2
    assert spark.read.parquet(f"{root}/v=0").first().v == 1


def test_catalog_table_overwrite_by_partition(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    path = tempfile.mkdtemp(prefix="table-")
    create_table(spark, name, "v int, d date", path, partition_by=["d"])
    overwrite_table(spark, spark.createDataFrame([(1, dt.date(2023, 1, 1)), (2, dt.date(2023, 1, 2))],
                                                 "v int, d date"), name)
    overwrite_table(spark, spark.createDataFrame([(3, dt.date(2023, 1, 2))], "v int, d date"), name)
    assert sorted(r.v for r in spark.table(name).collect()) == [1, 3]


def test_time_partitioned_write_and_file_stats(spark):
    path = tempfile.mkdtemp(prefix="monthly-")
    df = spark.createDataFrame([(1, dt.datetime(2023, 1, 5)), (2, dt.datetime(2023, 2, 5))],
                               "v int, ts timestamp_ntz")
    write_time_partitioned(df, path, "ts", "month")
    stats = file_stats(spark, path).first()
    assert stats.num_rows == 2 and stats.num_files == 2 and stats.total_bytes > 0


def test_snapshot_table_keeps_its_bucket_count(spark):
    from cumulus.sources.sinks import open_snapshot_table

    path = tempfile.mkdtemp(prefix="snap-") + "/t"
    name = open_snapshot_table(spark, path, "k bigint, v string, d date", "d", "k", buckets=3)
    again = open_snapshot_table(spark, path, "k bigint, v string, d date", "d", "k", buckets=7)
    assert name == again
    info = {str(r[0]).strip(): str(r[1]).strip() for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert info["Num Buckets"] == "3"


def test_history_so_far_skips_nulls_and_stays_with_its_key(spark):
    rows = [("a", 3, "z"), ("a", 1, "x"), ("a", 2, None), ("b", 1, "q")]
    got = running_collect(spark.createDataFrame(rows, "k string, n int, v string"), ["k"], "n", "v", "seen").collect()
    assert {(r.k, r.n): r.seen for r in got} == {("a", 1): ["x"], ("a", 2): ["x"], ("a", 3): ["x", "z"], ("b", 1): ["q"]}
