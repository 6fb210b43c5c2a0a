"""Several tables published together.

A run writes all its tables into one folder of its own, where no reader looks.
``publish`` then adds one small file that names the folder.  Creating that file
is a single step on the store, so readers see either all tables of a run or none,
and a run that fails a check or stops half-way changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from cumulus.sources.sinks import fs_path

_RELEASES = "_releases"


def new_release(root: str, period: object) -> str:
    """A folder for the tables of one run of ``period``, not visible to readers yet."""
    return f"{root}/{period}/run-{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, period: object, folder: str) -> None:
    """Make the tables in ``folder`` the ones that readers of ``period`` get; other periods stay as they are."""
    fs, releases = fs_path(spark, f"{root}/{_RELEASES}/{period}")
    number = len(fs.listStatus(releases)) if fs.exists(releases) else 0
    _, entry = fs_path(spark, f"{root}/{_RELEASES}/{period}/{number:06d}.{folder.rsplit('/', 1)[1]}")
    fs.create(entry, False).close()


def released(spark: SparkSession, root: str, period: object) -> str | None:
    """The folder with the latest published tables of ``period`` (None if there are none)."""
    fs, releases = fs_path(spark, f"{root}/{_RELEASES}/{period}")
    if not fs.exists(releases):
        return None
    last = max(status.getPath().getName() for status in fs.listStatus(releases))
    return f"{root}/{period}/{last.split('.', 1)[1]}"
