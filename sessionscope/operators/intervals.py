"""Joins and counts along time that never pair up rows.

Both work on pieces of time (an hour, a day) that are handled apart from each
other.  What is still open or valid at the beginning of a piece is worked out
beforehand on one small row per group and piece, so a group with a huge history
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import hour_start, snapshot_date

_HOUR = "interval 1 hour"


def peak_by_hour(intervals: DataFrame, by: str, start: str, end: str) -> DataFrame:
    """``by, hour, peak, peak_ts, total``: the most intervals open at one moment of each hour.

    Intervals include both ends.  There is a row for each hour in which at least
    one is open; ``peak_ts`` is the earliest moment of the hour at which ``peak``
    are, and ``total`` counts those open at any moment of it.
    """
    spans = intervals.select(by, F.col(start).alias("_start"), F.col(end).alias("_end"))
    moments = spans.select(by, F.explode(F.array(F.struct(F.col("_start").alias("ts"), F.lit(1).alias("opened")), F.struct(F.col("_end").alias("ts"), F.lit(0).alias("opened")))).alias("_m"))
    moments = moments.groupBy(by, "_m.ts").agg(F.sum("_m.opened").alias("opened"), F.sum(1 - F.col("_m.opened")).alias("closed"))
    moments = moments.withColumn("hour", hour_start("ts"))

    # Open in an hour: all that began up to its end, less those that ended before it.
    hours = moments.groupBy(by, "hour").agg(F.sum("opened").alias("_opened"), F.sum("closed").alias("_closed"))
    order = Window.partitionBy(by).orderBy("hour")
    upto = F.sum("_opened").over(order) - F.coalesce(F.sum("_closed").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.withColumn("total", upto).withColumn("_left", F.col("total") - F.col("_closed"))
    # Hours without a start or an end lie between two that have one.
    last_quiet = F.when(F.col("_left") > 0, F.lead("hour").over(order) - F.expr(_HOUR))
    quiet = hours.select(by, "hour", "_left", last_quiet.alias("_until")).where(F.col("_until") > F.col("hour"))
    quiet = quiet.select(by, F.explode(F.sequence(F.col("hour") + F.expr(_HOUR), "_until", F.expr(_HOUR))).alias("hour"), F.col("_left").alias("total"))
    hours = hours.select(by, "hour", "total", (F.col("total") - F.col("_opened")).alias("_carried")).unionByName(quiet.withColumn("_carried", F.col("total")))

    # The number open rises only at a start, so the peak is at one or at the beginning of the hour.
    events = moments.select(by, "hour", "ts", "opened", "closed", F.lit(None).cast("bigint").alias("total")).unionByName(
        hours.select(by, "hour", F.col("hour").alias("ts"), F.col("_carried").alias("opened"), F.lit(0).alias("closed"), "total")
    )
    within = Window.partitionBy(by, "hour").orderBy("ts")
    # All rows of one moment are peers: they count together, and what closes then is still open.
    still_open = F.sum("opened").over(within) - F.sum("closed").over(within) + F.sum("closed").over(Window.partitionBy(by, "hour", "ts"))
    events = events.withColumn("_open", still_open)
    return events.groupBy(by, "hour").agg(
        F.max("_open").alias("peak"),
        F.min_by("ts", F.struct(-F.col("_open"), "ts")).alias("peak_ts"),
        F.max("total").alias("total"),
    )


def with_latest(rows: DataFrame, states: DataFrame, by: str, at: str, state_ts: str) -> DataFrame:
    """Add ``state_ts``: the time of the newest of ``states`` at or before ``at``; NULL if there is none.

    ``rows`` may not have a column of that name.
    """
    states = states.select(by, F.col(state_ts).alias("_ts")).distinct().withColumn("_day", snapshot_date("_ts"))
    rows = rows.withColumns({"_ts": F.col(at), "_day": snapshot_date(at)})

    # What is valid when a day begins: the newest state of the days before.
    days = states.groupBy(by, "_day").agg(F.max("_ts").alias("_last")).unionByName(rows.select(by, "_day").distinct().withColumn("_last", F.lit(None).cast("timestamp_ntz")))
    days = days.groupBy(by, "_day").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy(by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(by, "_day", F.max("_last").over(earlier).alias(state_ts)).where(F.col(state_ts).isNotNull())

    marks = states.withColumn(state_ts, F.col("_ts")).unionByName(carried.withColumn("_ts", F.col("_day").cast("timestamp_ntz")))
    every = rows.withColumn("_row", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    upto = Window.partitionBy(by, "_day").orderBy("_ts")
    return every.withColumn(state_ts, F.max(state_ts).over(upto)).where("_row").drop("_ts", "_day", "_row")
