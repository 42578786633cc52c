"""The four activity reports and their single entry point.

* ``active_requests``: every request in flight, with its session, waits,
  running statement, plan, memory grant, temp space and progress.
* ``idle_transactions``: user sessions holding a transaction open while
  running nothing.
* ``connection_counts``: connections per login and program.
* ``sleeping_sessions``: connections of sleeping user sessions with the text
  of the last batch they ran.

Every report works per snapshot (``instance_id, snapshot_ts``) over however
many snapshots the manifest lists: all of history, the newest per instance,
or one micro-batch of a stream.  Fact joins go first and share the session
key, so they reuse one hash partitioning; small catalogs follow and wide text
and plan lookups come last, so the widest columns cross the fewest shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    add_seconds,
    duration_text,
    elapsed_seconds,
    fold,
    memory_gb,
    short_duration_text,
    statement_from_utf16,
)
from ..operators import (
    SessionFilter,
    add_batch_details,
    add_db_name,
    add_page_address,
    add_page_type,
    add_query_plan,
    add_sql_text,
    exclude_collector,
    filter_sleeping,
    rank_within,
    session_temp_space_mb,
    user_sessions,
)
from ..sources import K, KS, Telemetry, with_snapshot_context

INFO_CHOICES = ("IDLE", "COUNT", "SLEEPING")
ORDER_CHOICES = ("CPU", "DURATION")

ACTIVE_COLUMNS = [
    "instance_id",
    "snapshot_ts",
    "session_id",
    "request_id",
    "host_name",
    "login_name",
    "db_name",
    "status",
    "command",
    "running_time",
    "cpu_time",
    "blk_by",
    "open_tran_count",
    "wait_type",
    "wait_resource",
    "page_type_desc",
    "object_name",
    "program_name",
    "query_plan",
    "sql_text",
    "sql_handle",
    "requested_memory_kb",
    "granted_memory_kb",
    "ideal_memory_kb",
    "query_cost",
    "user_obj_in_tempdb_MB",
    "internal_obj_in_tempdb_MB",
    "start_time",
    "percent_complete",
    "est_time_to_go",
    "est_completion_time",
    "running_seconds",
]

IDLE_COLUMNS = [
    "instance_id",
    "snapshot_ts",
    "session_id",
    "host_name",
    "login_name",
    "db_name",
    "program_name",
    "status",
    "memory_usage_gb",
    "running_time",
    "open_transaction_count",
    "running_seconds",
]

COUNT_COLUMNS = [
    "instance_id",
    "snapshot_ts",
    "login_name",
    "program_name",
    "connections_count",
    "count_rank",
]

SLEEPING_COLUMNS = [
    "instance_id",
    "snapshot_ts",
    "session_id",
    "connection_id",
    "host_name",
    "login_name",
    "program_name",
    "db_name",
    "status",
    "open_transaction_count",
    "running_time",
    "most_recent_sql_handle",
    "running_seconds",
]


def _select_sessions(df: DataFrame, filter: str | None) -> DataFrame:
    """Default: user sessions except the collector.  A filter replaces both."""
    if filter is None:
        return exclude_collector(user_sessions(df))
    return df.where(SessionFilter.parse(filter).condition())


def _join_sessions(facts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join raw fact rows to raw session rows, then drop re-delivered rows.

    Copies on either side only produce identical joined rows, so one
    ``distinct`` after the join equals de-duplicating both inputs first.  The
    join already hash-partitions on the session key, which is part of the
    grouping key, so the de-duplication needs no shuffle of its own.
    """
    return facts.join(sessions, KS, "inner").distinct()


REQUEST_ID = KS + ["request_id"]


def _request_core(t: Telemetry) -> DataFrame:
    """Requests joined to their session, temp space and snapshot.

    Both session-key joins run back to back on one hash partitioning; only
    then does the snapshot join (on the coarser snapshot key) reshuffle.
    Inner joins, so orphan requests and unlisted snapshots drop out.
    """
    sessions = t.raw("sessions").select(*KS, "host_name", "login_name", "program_name", "is_user_process")
    temp = session_temp_space_mb(t.distinct("session_space"), t.distinct("task_space"))
    core = _join_sessions(t.raw("requests"), sessions).join(temp, KS, "left")
    return with_snapshot_context(core, t.snapshots())


def requests_in_flight(t: Telemetry, filter: str | None = None) -> DataFrame:
    """The requests that the active-request report shows, before names and texts are looked up."""
    df = _select_sessions(_request_core(t), filter)
    return df.withColumn("running_seconds", elapsed_seconds("start_time", "snapshot_ts"))


def active_requests(
    t: Telemetry,
    filter: str | None = None,
    order_by: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """One row per request in flight, per snapshot.

    ``filter`` is a session id (all digits) or a login; it replaces the
    default "user sessions except the collector" selection.  ``order_by``
    ``'CPU'`` adds ``cpu_rank`` (highest CPU first) and ``'DURATION'`` adds
    ``duration_rank`` (longest running first, by seconds; by the formatted
    text when ``compat`` is set).  Ranks restart in every snapshot and break
    ties by session and request id.
    """
    df = requests_in_flight(t, filter)
    df = df.withColumn("running_time", duration_text("running_seconds"))
    # Rank before the lookups: they are left joins on one row per key, so
    # they keep every row, and the ranking's passes then carry no texts or
    # plans.
    df, rank_col = _ranked(df, order_by, compat, ("session_id", "request_id"), "cpu_time")
    df = add_db_name(df, t.distinct("db_catalog"))
    df = add_page_type(add_page_address(df), t.distinct("page_catalog"), REQUEST_ID)
    df = add_batch_details(df, t.raw("sql_texts"), t.distinct("object_catalog"), REQUEST_ID)
    # Cut the statement here, so that whole batches don't cross the shuffle of the plan lookup.
    df = df.withColumn("sql_text", statement_from_utf16("batch_utf16"))
    df = add_query_plan(df, t.raw("query_plans"), REQUEST_ID)
    # Formed again from the start time, so that the lookups' shuffles don't carry them.
    running_seconds = elapsed_seconds("start_time", "snapshot_ts")
    seconds_left = F.call_function("div", F.col("estimated_completion_time"), F.lit(1000))
    return df.select(
        "instance_id",
        "snapshot_ts",
        "session_id",
        "request_id",
        "host_name",
        "login_name",
        "db_name",
        "status",
        "command",
        duration_text(running_seconds).alias("running_time"),
        "cpu_time",
        F.col("blocking_session_id").alias("blk_by"),
        F.col("open_transaction_count").alias("open_tran_count"),
        "wait_type",
        "wait_resource",
        "page_type_desc",
        "object_name",
        "program_name",
        "query_plan",
        "sql_text",
        "sql_handle",
        "requested_memory_kb",
        "granted_memory_kb",
        "ideal_memory_kb",
        "query_cost",
        "user_obj_in_tempdb_MB",
        "internal_obj_in_tempdb_MB",
        "start_time",
        "percent_complete",
        duration_text(seconds_left).alias("est_time_to_go"),
        add_seconds("snapshot_ts", seconds_left).alias("est_completion_time"),
        running_seconds.alias("running_seconds"),
        *rank_col,
    )


def _ranked(
    rows: DataFrame,
    order_by: str | None,
    compat: bool,
    ids: tuple[str, str],
    cpu_col: str | None,
) -> tuple[DataFrame, list[str]]:
    """Add the rank ``order_by`` asks for; returns the rows and the rank column, if any.

    Needs ``running_seconds`` and ``running_time`` for ``'DURATION'``.
    """
    if order_by is None:
        return rows, []
    order = order_by.upper()
    tie_break = [F.col(c).asc() for c in ids]
    if order == "CPU" and cpu_col is not None:
        return rank_within(rows, K, [F.col(cpu_col).desc(), *tie_break], "cpu_rank"), ["cpu_rank"]
    if order == "DURATION":
        key: Column = F.col("running_time") if compat else F.col("running_seconds")
        return rank_within(rows, K, [key.desc(), *tie_break], "duration_rank"), ["duration_rank"]
    return rows, []


def idle_transactions(t: Telemetry, also: Iterable[str] = ()) -> DataFrame:
    """User sessions with at least one transaction row and no request.

    Both tests are per snapshot.  Several transactions still give one row
    (a semi join), and membership ignores the session's own transaction
    counter and status.  The collector is not excluded.
    ``running_time`` is the time since login.  ``also`` names further columns
    of ``sessions`` to keep.
    """
    sessions = user_sessions(t.raw("sessions"))
    sessions = sessions.join(t.raw("session_transactions").select(*KS), KS, "left_semi")
    # Copies are dropped after the joins, which have brought them together already.
    sessions = sessions.join(t.raw("requests").select(*KS), KS, "left_anti").distinct()
    sessions = sessions.join(t.snapshots().select(*K), K, "left_semi")
    df = add_db_name(sessions, t.distinct("db_catalog"))
    df = df.withColumn("running_seconds", elapsed_seconds("login_time", "snapshot_ts"))
    return df.select(
        "instance_id",
        "snapshot_ts",
        "session_id",
        "host_name",
        "login_name",
        "db_name",
        "program_name",
        "status",
        memory_gb("memory_usage").alias("memory_usage_gb"),
        duration_text("running_seconds").alias("running_time"),
        "open_transaction_count",
        "running_seconds",
        *also,
    )


def connection_counts(t: Telemetry, filter: str | None = None) -> DataFrame:
    """Connections per login and program in each snapshot, largest first.

    Groups on the folded login and program (case and trailing spaces do not
    split a group; a NULL program is its own group) and labels each group
    with its smallest original spelling.  Counts connections, so a session
    with two connections counts twice.  A session-id filter has no effect;
    a login filter replaces the default user and collector selection.
    ``count_rank`` orders groups by count, then folded login and program.
    """
    sessions = t.raw("sessions").select(*KS, "login_name", "program_name", "is_user_process")
    df = _join_sessions(t.raw("connections").select(*KS, "connection_id"), sessions)
    df = with_snapshot_context(df, t.snapshots())
    if filter is not None and SessionFilter.parse(filter).kind == "login":
        df = df.where(SessionFilter.parse(filter).condition())
    else:
        df = exclude_collector(user_sessions(df))
    # One shuffle by time and server serves the groups, their ranks and a write by date; the
    # tasks that join and drop copies then needn't sort the rows by group as well.
    df = df.select(*K, "login_name", "program_name").repartitionByRange("snapshot_ts", "instance_id")
    groups = df.groupBy(*K, fold("login_name").alias("_login"), fold("program_name").alias("_program")).agg(
        F.min("login_name").alias("login_name"),
        F.min("program_name").alias("program_name"),
        F.count(F.lit(1)).alias("connections_count"),
    )
    # Groups per snapshot are bounded by the distinct logins and programs,
    # not by the row count, so a plain window suffices after the aggregate.
    w = Window.partitionBy(*K).orderBy(
        F.col("connections_count").desc(), F.col("_login").asc(), F.col("_program").asc_nulls_first()
    )
    return groups.withColumn("count_rank", F.row_number().over(w).cast("bigint")).select(*COUNT_COLUMNS)


def sleeping_sessions(
    t: Telemetry,
    filter: str | None = None,
    order_by: str | None = None,
    compat: bool = False,
    with_text: bool = True,
) -> DataFrame:
    """Every connection of a sleeping user session, with its last batch text.

    ``most_recent_sql_handle`` holds the whole text of the connection's last
    batch (not the handle).  ``running_time`` is the time since the
    connection was made; with ``compat`` it is the minute-only form that
    wraps every hour.  A filter replaces only the collector exclusion: the
    user and sleeping tests always apply.  ``order_by='DURATION'`` adds
    ``duration_rank``.  ``with_text=False`` skips the batch-text lookup
    (the column is NULL) for callers that only count connections.
    """
    sessions = t.raw("sessions").drop("memory_usage", "login_time")
    df = _join_sessions(t.raw("connections"), sessions)
    df = with_snapshot_context(df, t.snapshots())
    df = filter_sleeping(user_sessions(df))
    if filter is None:
        df = exclude_collector(df)
    else:
        df = df.where(SessionFilter.parse(filter).condition())
    running_seconds = elapsed_seconds("connect_time", "snapshot_ts")
    running_time = short_duration_text(running_seconds) if compat else duration_text(running_seconds)
    df = df.withColumns({"running_seconds": running_seconds, "running_time": running_time})
    df, rank_col = _ranked(df, order_by, compat, ("session_id", "connection_id"), None)
    df = add_db_name(df, t.distinct("db_catalog"))
    if with_text:
        df = add_sql_text(df, t.raw("sql_texts"), handle_col="most_recent_sql_handle", row_id=["connection_id"])
    else:
        df = df.withColumn("text", F.lit(None).cast("string"))
    return df.select(
        "instance_id",
        "snapshot_ts",
        "session_id",
        "connection_id",
        "host_name",
        "login_name",
        "program_name",
        "db_name",
        "status",
        "open_transaction_count",
        # Formed again, so that the text lookup's shuffle doesn't carry them.
        running_time.alias("running_time"),
        F.col("text").alias("most_recent_sql_handle"),
        running_seconds.alias("running_seconds"),
        *rank_col,
    )


def activity(
    t: Telemetry,
    filter: str | None = None,
    info: str | None = None,
    order_by: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Single entry point: pick a report by ``info`` and apply the arguments.

    ``info`` is None (active requests), ``'IDLE'``, ``'COUNT'`` or
    ``'SLEEPING'``; ``order_by`` is None, ``'CPU'`` or ``'DURATION'``; both
    ignore case.  Any other value raises ``ValueError`` before a job starts,
    even where the chosen report would ignore it.  The idle report ignores
    the filter and the order; the count report ignores the order and a
    session-id filter; the sleeping report ignores ``'CPU'``.
    """
    if info is not None and info.upper() not in INFO_CHOICES:
        raise ValueError(f"info must be one of {INFO_CHOICES} or None, not {info!r}")
    if order_by is not None and order_by.upper() not in ORDER_CHOICES:
        raise ValueError(f"order_by must be one of {ORDER_CHOICES} or None, not {order_by!r}")
    mode = info.upper() if info is not None else None
    if mode is None:
        return active_requests(t, filter, order_by, compat)
    if mode == "IDLE":
        return idle_transactions(t)
    if mode == "COUNT":
        return connection_counts(t, filter)
    return sleeping_sessions(t, filter, order_by, compat)
