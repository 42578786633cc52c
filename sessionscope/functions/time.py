"""Time arithmetic on zone-less (TIMESTAMP_NTZ) columns.

All telemetry times are UTC wall-clock values without a zone.  These helpers
never pass through the session time zone: they work on the interval between a
value and the epoch, so results are the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 (the fraction is dropped)."""
    delta = as_col(ts) - F.expr(_EPOCH_NTZ)
    return delta.cast("interval second").cast("bigint")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01."""
    delta = as_col(ts) - F.expr(_EPOCH_NTZ)
    return (delta.cast("interval second").cast("decimal(24,6)") * 1_000_000).cast("bigint")


def elapsed_seconds(since: Column | str, until: Column | str = "snapshot_ts") -> Column:
    """Second boundaries crossed from ``since`` to ``until``.

    59.9 s to 00.1 s of the next minute counts as one second, the way a
    server's ``DATEDIFF(second, ...)`` counts, not as a truncated difference.
    """
    return epoch_seconds(until) - epoch_seconds(since)


def micros_between(since: Column | str, until: Column | str) -> Column:
    """Exact microseconds from ``since`` to ``until``."""
    return epoch_micros(until) - epoch_micros(since)


def duration_text(seconds: Column | str) -> Column:
    """``'<h> hour(s), <m>min, <s> sec'`` for a number of seconds.

    Division truncates toward zero, hours never roll into days and nothing is
    padded, so -61 gives ``'0 hour(s), -1min, -1 sec'``.
    """
    n = as_col(seconds)
    return F.concat(
        F.call_function("div", n, F.lit(3600)).cast("string"),
        F.lit(" hour(s), "),
        F.call_function("div", n % 3600, F.lit(60)).cast("string"),
        F.lit("min, "),
        (n % 60).cast("string"),
        F.lit(" sec"),
    )


def short_duration_text(seconds: Column | str) -> Column:
    """``'<m>min, <s> sec '`` with the hours dropped and a trailing space.

    The compatibility form of the sleeping-session duration, which wraps every
    hour.
    """
    n = as_col(seconds)
    return F.concat(
        F.call_function("div", n % 3600, F.lit(60)).cast("string"),
        F.lit("min, "),
        (n % 60).cast("string"),
        F.lit(" sec "),
    )


def add_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """``ts`` plus a whole number of seconds, staying zone-less."""
    return as_col(ts) + F.make_dt_interval(secs=as_col(seconds).cast("decimal(18,6)"))


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, as TIMESTAMP_NTZ.

    ``date_trunc`` would return a zoned timestamp; building the value from its
    fields keeps it zone-less.
    """
    t = as_col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def snapshot_date(ts: Column | str = "snapshot_ts") -> Column:
    """The calendar date of a zone-less timestamp."""
    return F.to_date(as_col(ts))
