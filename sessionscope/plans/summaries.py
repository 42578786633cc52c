"""Small daily summaries that answer questions about any range of dates.

Distinct logins and percentiles can't be added up, but their sketches can be
merged.  A day's summary of each server is stored once; a range of dates then
reads a few kilobytes per server and day instead of the telemetry.  Only the
dates on which a late or repeated snapshot was taken are summarised again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from ..functions import fold
from ..operators import user_sessions
from ..sources import Telemetry
from ..sources.writers import read_by_date, replace_dates, with_snapshot_date

LOGIN_BITS = 14  # standard error of distinct logins: 0.8%
CPU_ITEMS = 800  # error of a percentile's rank: 0.4%
SUMMARY = StructType().add("instance_id", StringType()).add("requests", LongType()).add("logins", BinaryType()).add("cpu", BinaryType())


def daily_summaries(t: Telemetry) -> DataFrame:
    """``instance_id, snapshot_date`` with the number of requests and sketches of logins and request CPU."""
    day = ["instance_id", "snapshot_date"]
    logins = with_snapshot_date(user_sessions(t.table("sessions", "is_user_process", "login_name"))).groupBy(*day).agg(F.hll_sketch_agg(fold("login_name"), LOGIN_BITS).alias("logins"))
    requests = with_snapshot_date(t.table("requests", "cpu_time")).groupBy(*day).agg(
        F.count("*").alias("requests"), F.kll_sketch_agg_bigint("cpu_time", CPU_ITEMS).alias("cpu")
    )
    days = with_snapshot_date(t.snapshots()).select(*day).distinct()
    return days.join(requests, day, "left").join(logins, day, "left").fillna(0, ["requests"])


def renew_summaries(t: Telemetry, batch: DataFrame, path: str) -> None:
    """Summarise the dates of the snapshots in ``batch`` anew, with all snapshots of ``t`` taken then."""
    dates = t.with_manifest(batch).manifest_dates()
    if dates:
        touched = t.spark.createDataFrame([(day,) for day in dates], "snapshot_date date")
        known = with_snapshot_date(t.snapshots()).join(touched, "snapshot_date", "left_semi").drop("snapshot_date")
        replace_dates(daily_summaries(t.on_dates(dates).with_manifest(known)), path, touched)


def _merged() -> list[Column]:
    return [F.sum("requests").alias("requests"), F.hll_union_agg("logins").alias("logins"), F.kll_merge_agg_bigint("cpu").alias("cpu")]


def _answers() -> list[Column | str]:
    percentiles = [
        F.when(F.col("requests") > 0, F.kll_sketch_get_quantile_bigint("cpu", F.lit(share))).alias(f"p{share * 100:.0f}_cpu_ms") for share in (0.5, 0.95, 0.99)
    ]
    return ["requests", F.coalesce(F.hll_sketch_estimate("logins"), F.lit(0)).alias("distinct_logins"), *percentiles]


def with_fleet(summaries: DataFrame, by: str) -> DataFrame:
    """The summaries and, with a NULL instance, those of the whole fleet for each ``by``."""
    fleet = summaries.groupBy(by).agg(*_merged()).withColumn("instance_id", F.lit(None).cast("string"))
    return summaries.unionByName(fleet)


def between(spark: SparkSession, path: str, first: date, last: date) -> DataFrame:
    """Requests, distinct logins and CPU percentiles from ``first`` to ``last``, per server and for the fleet."""
    days = read_by_date(spark, path, SUMMARY).where(F.col("snapshot_date").between(first, last))
    found = days.groupBy("instance_id").agg(*_merged()).withColumn("last_date", F.lit(last))
    return with_fleet(found, "last_date").select("instance_id", "last_date", *_answers())


def rolling(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """The same for every range of so many dates, named by its last, on which the server has a snapshot."""
    daily = with_fleet(read_by_date(spark, path, SUMMARY), "snapshot_date")
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = daily.withColumn("_later", later).withColumn("last_date", F.date_add("snapshot_date", F.col("_later")))
    found = spread.groupBy("instance_id", "last_date").agg(*_merged(), F.min("_later").alias("_nearest")).where("_nearest = 0")
    return found.select("instance_id", "last_date", *_answers())
