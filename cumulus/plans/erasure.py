"""Erase users from every stored date of several tables.

Daily snapshots carry each user forward, so one forgotten date would bring an
erased user back with the next load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.sources.sinks import overwrite_table

REPORT_SCHEMA = "table_name string, date date, num_erased bigint, num_rows bigint"


class UsersLeft(RuntimeError):
    """Rows of erased users are still stored."""


def erase_users(spark: SparkSession, tables: dict[str, tuple[str, str]], users: DataFrame) -> DataFrame:
    """Delete all rows of ``users`` (user_id) from the catalog tables; returns rows erased and left per table and date.

    ``tables`` maps a name for the report to a catalog table and the date column
    that it is partitioned by.  Only dates that hold one of the users are written
    anew; rows without a user_id stay.  A run that stopped half-way is simply run
    again.  Raises ``UsersLeft`` if a row was missed.
    """
    report = []
    for name, (table, date) in tables.items():
        rows = spark.table(table)
        counts = (rows.join(users.distinct().withColumn("_erase", F.lit(True)), "user_id", "left")
                  .groupBy(date).agg(F.count("_erase").alias("erased"), F.count_if(F.col("_erase").isNull()).alias("left")).collect())
        report += [(name, r[date], r.erased, r.left) for r in counts]
        kept = [r[date] for r in counts if r.erased and r.left]
        if kept:
            overwrite_table(spark, rows.where(F.col(date).isin(kept)).join(users, "user_id", "left_anti").hint("rebalance", date), table)
        # Overwriting by what is left does not reach a date on which nobody is.
        nobody = spark.createDataFrame([], rows.drop(date).schema)
        for day in [r[date] for r in counts if r.erased and not r.left]:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({date} = DATE'{day}') SELECT * FROM {{nobody}}", nobody=nobody)
        if spark.table(table).join(users, "user_id", "left_semi").limit(1).count():
            raise UsersLeft(f"{name} still holds rows of erased users")
    return spark.createDataFrame(report, REPORT_SCHEMA)
