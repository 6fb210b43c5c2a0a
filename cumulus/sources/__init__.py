"""Readers and writers: warehouse tables, CSV lookup files, partitioned snapshots,
versioned tables and physical layouts."""

from cumulus.sources.tables import read_csv, read_partition, read_table, table_path
from cumulus.sources.sinks import (
    file_stats,
    latest_version,
    list_partition_values,
    partition_exists,
    next_version_path,
    read_latest_version,
    write_bucketed,
    write_partitions,
    write_sorted,
    write_version,
)

__all__ = [
    "file_stats", "latest_version", "list_partition_values", "partition_exists", "next_version_path", "read_csv", "read_latest_version",
    "read_partition", "read_table", "table_path", "write_bucketed", "write_partitions",
    "write_sorted", "write_version",
]
