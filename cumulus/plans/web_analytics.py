"""Product-analytics jobs over the web hit log: funnels, dashboards, traffic
channels, page and host reports, device enrichment and experiments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.classify import referrer_channel
from cumulus.functions.text import normalize_host, url_path
from cumulus.operators.analytics import (
    calendar_sums,
    dimension_rollup,
    funnel_conversion,
    row_frame_sums,
    share_of,
    top_k,
)
from cumulus.operators.distinct import approx_distinct
from cumulus.operators.experiments import (
    assign_variants,
    experiment_lift,
    experiment_metrics,
    outcomes_by_window,
    unit_metrics,
)
from cumulus.session import new_run_dir
from cumulus.sources.sinks import save_as_table
from cumulus.sources.tables import read_table

WEB_EVENT_COLUMNS = ["url", "referrer", "user_id", "device_id", "host", "event_time"]
SIGNUP_URL = "/signup"
CHECKOUT_URL = "/checkout/complete"
DEVICE_DIMS = ["os_type", "device_type", "browser_type"]


def _hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_events")


def _devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "devices")


def funnel_conversion_job(spark: SparkSession, base_dir: str, target: str = SIGNUP_URL,
                          min_hits: int = 100) -> DataFrame:
    """Per url, the share of its hits followed the same day by a signup hit."""
    return funnel_conversion(_hits(spark, base_dir), "user_id", "event_time", "url", target,
                             min_hits=min_hits)


def device_dimension_rollup(spark: SparkSession, base_dir: str,
                            target: str | None = None, table: str = "device_dashboard") -> DataFrame:
    """Hits by operating system, device and browser at four grouping levels.

    Hits are counted per device first, so the join to the device attributes
    carries one row per device (a hot device is collapsed map-side), and the
    four levels come from one Expand over the joined rows.
    """
    per_device = (_hits(spark, base_dir).where(F.col("device_id").isNotNull())
                  .groupBy("device_id").agg(F.count(F.lit(1)).alias("_hits")))
    attrs = _devices(spark, base_dir).select("device_id", *DEVICE_DIMS).distinct()
    joined = per_device.join(attrs, "device_id")
    sets = [DEVICE_DIMS, ["os_type"], ["device_type"], ["browser_type"]]
    rollup = dimension_rollup(joined, DEVICE_DIMS, sets,
                              {"number_of_hits": F.sum("_hits").cast("bigint")})
    target = target or new_run_dir(spark, "device_dashboard")
    save_as_table(rollup, table, target)
    return spark.table(table)


def _channel_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    known = _devices(spark, base_dir).select("device_id").where(F.col("device_id").isNotNull())
    return (_hits(spark, base_dir).where(F.col("referrer").isNotNull())
            .join(known.distinct(), "device_id", "left_semi")
            .select(referrer_channel(F.col("referrer")).alias("channel"), "url",
                    F.to_date("event_time").alias("event_date")))


def referrer_traffic_trends(spark: SparkSession, base_dir: str, min_total: int = 500) -> DataFrame:
    """Daily hits per channel and url with row-based rolling weekly sums and
    shares of month and of total; windows are partitioned by (channel, url)."""
    daily = (_channel_hits(spark, base_dir).groupBy("channel", "url", "event_date")
             .agg(F.count(F.lit(1)).alias("count")))
    rolled = row_frame_sums(daily, ["channel", "url"], "event_date", "count",
                            {"weekly_rolling": (-6, 0), "previous_week": (-13, -6)})
    total = F.sum("count").over(Window.partitionBy("channel", "url"))
    out = rolled.select(
        "channel", "url", "event_date", "count",
        F.col("weekly_rolling").cast("bigint"), F.col("previous_week").cast("bigint"),
        share_of("count", ["channel", "url", F.trunc("event_date", "month")]).cast("double").alias("pct_of_month"),
        (F.col("count") / total).cast("double").alias("pct_of_total"),
        total.alias("_total"))
    return out.where(F.col("_total") > min_total).drop("_total")


def referrer_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct referrer with its channel and hit count."""
    return (_hits(spark, base_dir).where(F.col("referrer").isNotNull())
            .groupBy("referrer").agg(F.count(F.lit(1)).alias("hits"))
            .select("referrer", referrer_channel(F.col("referrer")).alias("channel"), "hits"))


def page_hits_by_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits and distinct users per normalised host and url path."""
    return (_hits(spark, base_dir)
            .select(normalize_host(F.col("host")).alias("host"), url_path(F.col("url")).alias("path"),
                    "user_id")
            .groupBy("host", "path")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("users")))


def _host_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_hits(spark, base_dir).groupBy("host", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_if(F.col("referrer").isNull()).alias("direct_hits")))


def host_daily_rolling_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily hits per host with trailing 7-calendar-day and prior-week sums."""
    daily = _host_days(spark, base_dir).select("host", "day", "hits")
    return calendar_sums(daily, ["host"], "day", "hits",
                         {"week_hits": (-6, 0), "prior_week_hits": (-13, -7)})


def top_pages_per_host(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-hit urls of each host (ties by url)."""
    counts = _hits(spark, base_dir).groupBy("host", "url").agg(F.count(F.lit(1)).alias("hits"))
    ranked = top_k(counts, ["host"], [F.col("hits").desc(), F.col("url").asc()], k)
    return ranked.select("host", "rank", "url", "hits")


def host_direct_traffic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of each host's hits without a referrer."""
    return _host_days(spark, base_dir).select(
        "host", "day", "hits", "direct_hits",
        (F.col("direct_hits") / F.col("hits")).cast("double").alias("direct_share"))


def host_daily_visitors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct daily visitors per host from a HyperLogLog++ sketch (2% standard
    error), exact for small days."""
    hits = _hits(spark, base_dir).select("host", F.to_date("event_time").alias("visit_date"), "user_id")
    return approx_distinct(hits, ["host", "visit_date"], "user_id", "visitors")


def web_events_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows collapsed, with their number of copies."""
    return (_hits(spark, base_dir).groupBy(*WEB_EVENT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n_copies")))


def web_events_global_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole log in one total order (range-partitioned sort)."""
    order = ["event_time", "host", "url", "user_id", "device_id", "referrer"]
    return _hits(spark, base_dir).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def events_device_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits with device attributes, a default referrer and upper-cased browsers."""
    hits = _hits(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    attrs = (_devices(spark, base_dir).where(F.col("device_id").isNotNull())
             .select("device_id", "browser_type", "os_type", "device_type").distinct())
    return hits.join(attrs, "device_id", "left").select(
        "user_id", "device_id", "host", "url", "event_time",
        F.coalesce(F.col("referrer"), F.lit("unknown")).alias("referrer"),
        F.upper("browser_type").alias("browser_type"), "os_type", "device_type")


def user_device_rollups(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Per user: hits, busiest device, device list and distinct hosts.

    One (user, device) aggregate is written once and read by both the per-user
    and the per-device summaries (written beside it).  Hosts are counted from
    distinct (user, host) pairs, so a user with very many devices gathers no
    list of hosts.
    """
    target = target or new_run_dir(spark, "user_device_rollups")
    pair = (_hits(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
            .groupBy("user_id", "device_id")
            .agg(F.count(F.lit(1)).alias("hits")))
    pair.write.mode("overwrite").parquet(f"{target}/user_device_hits")
    stored = spark.read.parquet(f"{target}/user_device_hits")
    (stored.groupBy("device_id")
           .agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("users"))
           .write.mode("overwrite").parquet(f"{target}/device_summary"))
    per_user = stored.groupBy("user_id").agg(
        F.sum("hits").alias("total_hits"), F.max("hits").alias("max_device_hits"),
        F.sort_array(F.collect_list("device_id")).alias("devices"))
    hosts = (_hits(spark, base_dir).where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
             .groupBy("user_id").agg(F.count_distinct("host").alias("distinct_hosts")))
    per_user = per_user.join(hosts, "user_id")
    per_user.write.mode("overwrite").parquet(f"{target}/user_summary")
    return spark.read.parquet(f"{target}/user_summary")


def user_sql_transform(spark: SparkSession, base_dir: str,
                       query: str | None = None, params: dict | None = None) -> DataFrame:
    """Run a user's Spark SQL text with named parameters over named tables.

    Tables are passed as DataFrames and referenced as ``{name}`` in the text;
    parameters are bound as ``:name`` markers, never spliced into the text.
    The default query reports daily hits and visitors of one host.
    """
    query = query or (
        "SELECT lower(trim(host)) AS host, to_date(event_time) AS day, "
        "count(*) AS hits, count(DISTINCT user_id) AS users "
        "FROM {events} WHERE to_date(event_time) BETWEEN :first_day AND :last_day "
        "GROUP BY 1, 2")
    params = params or {"first_day": dt.date(2023, 1, 1), "last_day": dt.date(2023, 3, 31)}
    return spark.sql(query, args=params, events=_hits(spark, base_dir))


# ---------------------------------------------------------------- experiments

SIGNUP_EXPERIMENT = "signup_button"
SIGNUP_CELLS = [("control", 0.5, {"button_color": "blue"}),
                ("treatment", 0.5, {"button_color": "green"})]


def experiment_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stable 50/50 cell of every user for the signup button experiment."""
    units = _hits(spark, base_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return assign_variants(units, "user_id", SIGNUP_EXPERIMENT, SIGNUP_CELLS).select(
        "user_id", "experiment", "variant", "button_color")


def _unit_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    assignments = experiment_assignment(spark, base_dir)
    return unit_metrics(assignments, _hits(spark, base_dir), "user_id",
                        F.col("url") == F.lit(SIGNUP_URL))


def experiment_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, converters, conversion rate and hits per unit for each cell."""
    return experiment_metrics(_unit_metrics(spark, base_dir))


def experiment_lift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment against control: lifts with z and Welch t statistics."""
    return experiment_lift(experiment_metrics(_unit_metrics(spark, base_dir)))


def experiment_leading_lagging(spark: SparkSession, base_dir: str, last_day: dt.date = dt.date(2023, 3, 31)) -> DataFrame:
    """Each cell on an early outcome (signup in the first week) and on later ones (still active, or buying, in the four weeks after)."""
    found = outcomes_by_window(
        experiment_assignment(spark, base_dir), _hits(spark, base_dir), "user_id", "event_time",
        {"signup": (0, 6, F.col("url") == SIGNUP_URL), "retained": (7, 34, F.lit(True)), "buyer": (7, 34, F.col("url") == CHECKOUT_URL)}, last_day)
    return found.select("variant", "units", F.col("signup").alias("signups"), "signup_rate", "retained", "retained_rate",
                        F.col("buyer").alias("buyers"), "buyer_rate")
