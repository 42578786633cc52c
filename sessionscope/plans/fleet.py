"""Fleet-wide analyses over the whole collected history.

Aggregates are written so that Spark combines rows on each executor before
any shuffle: a hot instance, login or SQL handle collapses to one partial
row per task instead of one task holding all of its rows.  Where a wide
lookup (batch text, catalog) is needed, requests are first reduced to one
row per lookup key, so the join sees each key once and cannot skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    add_seconds,
    elapsed_seconds,
    fingerprint,
    fold,
    hour_start,
    memory_gb,
    snapshot_date,
    statement_text,
)
from ..operators import (
    add_db_name,
    add_object_name,
    add_page_address,
    add_sql_text,
    exclude_collector,
    filter_sleeping,
    session_temp_space_mb,
    sql_text_lookup,
    top_k_within,
    user_sessions,
)
from ..sources import K, KS, Telemetry, with_snapshot_context
from .reports import idle_transactions, sleeping_sessions


def _listed(t: Telemetry, name: str) -> DataFrame:
    """Distinct rows of a fact table whose snapshot is in the manifest."""
    return t.table(name)


def _user_connections(t: Telemetry) -> DataFrame:
    sessions = user_sessions(_listed(t, "sessions")).select(*KS, "login_name", "program_name")
    return _listed(t, "connections").select(*KS, "connection_id").join(sessions, KS, "inner")


def distinct_logins(t: Telemetry, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct folded logins of user sessions per instance and day.

    HyperLogLog++ sketches merge across executors, so memory per group stays
    constant however many sessions an instance has.
    """
    sessions = user_sessions(t.raw("sessions"))
    return sessions.groupBy("instance_id", snapshot_date().alias("snapshot_date")).agg(
        F.approx_count_distinct(fold("login_name"), rsd).alias("distinct_logins")
    )


def cpu_time_percentiles(t: Telemetry, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of request CPU per instance and day.

    The rank error is at most the group size divided by ``accuracy``.
    """
    q = F.percentile_approx("cpu_time", [0.5, 0.95, 0.99], accuracy)
    return (
        t.distinct("requests")
        .groupBy("instance_id", snapshot_date().alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
        .select(
            "instance_id",
            "snapshot_date",
            "requests",
            F.col("_q")[0].alias("p50_cpu_ms"),
            F.col("_q")[1].alias("p95_cpu_ms"),
            F.col("_q")[2].alias("p99_cpu_ms"),
        )
    )


def heavy_hitter_handles(t: Telemetry, support: float = 0.01) -> DataFrame:
    """SQL handles behind more than ``support`` of an instance's requests.

    Counts are exact: one aggregate per (instance, handle), combined on each
    executor first, so even a dominant handle costs one partial row per task.
    """
    req = t.distinct("requests").where(F.col("sql_handle").isNotNull())
    counts = req.groupBy("instance_id", "sql_handle").agg(F.count(F.lit(1)).alias("est_requests"))
    totals = req.groupBy("instance_id").agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.join(totals, "instance_id")
        .where(F.col("est_requests") > F.col("_total") * F.lit(support))
        .select("instance_id", "sql_handle", "est_requests")
    )


def login_fleet_footprint(t: Telemetry) -> DataFrame:
    """Per login: instances it connects to, total and peak connections per snapshot."""
    conns = _user_connections(t).withColumn("_login", fold("login_name"))
    per_snapshot = conns.groupBy(*K, "_login").agg(
        F.count(F.lit(1)).alias("_n"), F.min("login_name").alias("_name")
    )
    return per_snapshot.groupBy("_login").agg(
        F.min("_name").alias("login_name"),
        F.countDistinct("instance_id").alias("instances"),
        F.sum("_n").alias("total_connections"),
        F.max("_n").alias("peak_connections"),
    ).drop("_login")


def program_mix(t: Telemetry) -> DataFrame:
    """Share of user sessions per client program on each instance."""
    sessions = user_sessions(_listed(t, "sessions"))
    groups = sessions.groupBy("instance_id", fold("program_name").alias("_program")).agg(
        F.min("program_name").alias("program_name"), F.count(F.lit(1)).alias("sessions")
    )
    per_instance = Window.partitionBy("instance_id")
    share = F.col("sessions").cast("double") / F.sum("sessions").over(per_instance).cast("double")
    return groups.select("instance_id", "program_name", "sessions", share.alias("share"))


def database_activity(t: Telemetry) -> DataFrame:
    """Requests, CPU and waiting requests per instance and database."""
    agg = t.distinct("requests").groupBy("instance_id", "database_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("cpu_time").alias("total_cpu_ms"),
        F.count("wait_type").alias("waiting"),
    )
    df = add_db_name(agg, t.distinct("db_catalog"))
    return df.select("instance_id", "database_id", "db_name", "requests", "total_cpu_ms", "waiting")


def _requests_per_handle(t: Telemetry, extra: list[str] | None = None) -> DataFrame:
    keys = ["instance_id", "sql_handle", *(extra or [])]
    return (
        t.distinct("requests")
        .where(F.col("sql_handle").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("cpu_time").alias("total_cpu_ms"))
    )


def object_hotspots(t: Telemetry) -> DataFrame:
    """Stored modules most often running, with their CPU, per instance."""
    per_handle = add_sql_text(_requests_per_handle(t), t.raw("sql_texts"))
    named = add_object_name(per_handle, t.distinct("object_catalog")).where(F.col("object_name").isNotNull())
    return named.groupBy("instance_id", "object_name").agg(
        F.sum("requests").alias("requests"), F.sum("total_cpu_ms").alias("total_cpu_ms")
    )


def query_fingerprint_cpu(t: Telemetry) -> DataFrame:
    """CPU per normalised statement across the fleet.

    Requests are first reduced to one row per (handle, statement offsets), so
    the slicing and regular expressions run once per distinct statement, not
    once per request.
    """
    offsets = ["statement_start_offset", "statement_end_offset"]
    # The statements are few bytes but cost regular-expression CPU, which
    # byte-sized adaptive partitions cannot see: spread them over every core.
    statements = _requests_per_handle(t, offsets).repartition(t.spark.sparkContext.defaultParallelism)
    per_statement = add_sql_text(statements, t.raw("sql_texts"))
    printed = per_statement.withColumn("_statement", statement_text("text")).where(
        F.col("_statement").isNotNull()
    )
    printed = printed.withColumn("fingerprint", fingerprint("_statement"))
    return printed.groupBy("fingerprint").agg(
        F.sum("requests").alias("requests"),
        F.countDistinct("instance_id").alias("instances"),
        F.sum("total_cpu_ms").alias("total_cpu_ms"),
    )


def page_wait_hotspots(t: Telemetry) -> DataFrame:
    """Pages most waited on per instance, with the type last reported for them.

    The type comes from the newest snapshot of version 15 or later that names
    the page; older servers cannot report page types.
    """
    page = ["db_id", "file_id", "page_id"]
    waits = (
        add_page_address(t.distinct("requests"))
        .where(~((F.col("db_id") == 0) & (F.col("file_id") == 0) & (F.col("page_id") == 0)))
        .groupBy("instance_id", *page)
        .agg(F.count(F.lit(1)).alias("waits"))
    )
    versions = t.raw("snapshots").where(F.col("major_version") >= 15).select(*K)
    types = (
        t.distinct("page_catalog")
        .join(versions, K, "left_semi")
        .groupBy("instance_id", *page)
        .agg(F.max(F.struct("snapshot_ts", "page_type_desc")).alias("_last"))
        .select("instance_id", *page, F.col("_last.page_type_desc").alias("page_type_desc"))
    )
    return waits.join(types, ["instance_id", *page], "left").select(
        "instance_id", *page, "waits", "page_type_desc"
    )


def temp_space_trend(t: Telemetry) -> DataFrame:
    """Net temp space in use per instance and snapshot, as a time series."""
    mb = session_temp_space_mb(t.distinct("session_space"), t.distinct("task_space"))
    return mb.groupBy(*K).agg(
        F.sum("user_obj_in_tempdb_MB").alias("user_mb"),
        F.sum("internal_obj_in_tempdb_MB").alias("internal_mb"),
        F.count("user_obj_in_tempdb_MB").alias("sessions_counted"),
    )


def host_inventory(t: Telemetry) -> DataFrame:
    """Client hosts per login with first and last sighting and instance count."""
    sessions = user_sessions(_listed(t, "sessions")).where(F.col("host_name").isNotNull())
    return sessions.groupBy(fold("login_name").alias("_login"), "host_name").agg(
        F.min("login_name").alias("login_name"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.countDistinct("instance_id").alias("instances"),
    ).select("login_name", "host_name", "first_seen", "last_seen", "instances")


def lock_wait_resources(t: Telemetry) -> DataFrame:
    """Resources most contended by lock waits per instance."""
    locks = t.distinct("requests").where(F.col("wait_type").startswith("LCK_"))
    return locks.groupBy("instance_id", "wait_resource").agg(
        F.count(F.lit(1)).alias("lock_waits"),
        F.countDistinct("snapshot_ts").alias("snapshots"),
        F.countDistinct("snapshot_ts", "session_id").alias("blocked_sessions"),
    )


def open_transaction_mismatch(t: Telemetry) -> DataFrame:
    """Sessions whose open-transaction counter disagrees with their transaction rows."""
    rows = t.distinct("session_transactions").groupBy(*KS).agg(F.count(F.lit(1)).alias("_rows"))
    df = _listed(t, "sessions").join(rows, KS, "left")
    n = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    return df.where(F.col("open_transaction_count").cast("bigint") != n).select(
        *KS, F.col("open_transaction_count").alias("counter"), n.alias("transaction_rows")
    )


def memory_top_sessions(t: Telemetry, k: int = 10) -> DataFrame:
    """The ``k`` session rows with the most memory on each instance."""
    sessions = _listed(t, "sessions").select(*KS, "login_name", "memory_usage")
    order = [F.col("memory_usage").desc(), F.col("snapshot_ts").asc(), F.col("session_id").asc()]
    top = top_k_within(sessions, ["instance_id"], order, k, "mem_rank")
    return top.select(
        "instance_id",
        F.col("mem_rank").cast("int").alias("mem_rank"),
        "snapshot_ts",
        "session_id",
        "login_name",
        memory_gb("memory_usage").alias("memory_usage_gb"),
    )


def maintenance_progress(t: Telemetry) -> DataFrame:
    """Long commands that report progress: latest percent and expected finish.

    A command run is (instance, session, start time, command).  The latest
    row is taken with a struct maximum, so no window has to hold a run.
    """
    running = t.distinct("requests").where(F.col("percent_complete") > 0)
    run = ["instance_id", "session_id", "start_time", "command"]
    last = F.max(F.struct("snapshot_ts", "percent_complete", "estimated_completion_time"))
    agg = running.groupBy(*run).agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.max("percent_complete").alias("max_percent"),
        last.alias("_last"),
    )
    secs = F.call_function("div", F.col("_last.estimated_completion_time"), F.lit(1000))
    return agg.select(
        *run, "first_seen", "last_seen", "max_percent", add_seconds("_last.snapshot_ts", secs).alias("est_finish")
    )


def connection_count_anomalies(t: Telemetry, threshold: float = 3.0) -> DataFrame:
    """Snapshots whose user connection total is far from the instance's usual level.

    Flags |n - mean| > ``threshold`` population standard deviations; a
    snapshot with no user connections counts as 0.
    """
    counts = _user_connections(t).groupBy(*K).agg(F.count(F.lit(1)).alias("_n"))
    per_snapshot = t.snapshots().select(*K).join(counts, K, "left").withColumn(
        "connections", F.coalesce("_n", F.lit(0)).cast("bigint")
    )
    stats = per_snapshot.groupBy("instance_id").agg(
        F.avg("connections").alias("_mean"), F.stddev_pop("connections").alias("_sd")
    )
    df = per_snapshot.join(stats, "instance_id")
    z = (F.col("connections") - F.col("_mean")) / F.col("_sd")
    return df.where(
        (F.col("_sd") > 0) & (F.abs(F.col("connections") - F.col("_mean")) > F.lit(threshold) * F.col("_sd"))
    ).select(*K, "connections", z.alias("z"))


def request_status_mix(t: Telemetry) -> DataFrame:
    """Requests per status and command for each instance and day."""
    b = F.col("blocking_session_id")
    return t.distinct("requests").groupBy(
        "instance_id", snapshot_date().alias("snapshot_date"), "status", "command"
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(b.isNotNull() & (b != 0), F.lit(1))).alias("blocked"),
    )


def sleeping_with_open_transactions(t: Telemetry) -> DataFrame:
    """Sleeping user sessions that still report open transactions."""
    df = with_snapshot_context(t.distinct("sessions"), t.snapshots())
    df = exclude_collector(filter_sleeping(user_sessions(df))).where(F.col("open_transaction_count") > 0)
    return df.select(
        *KS, "login_name", "open_transaction_count", elapsed_seconds("login_time").alias("idle_seconds")
    )


def login_activity_daily(t: Telemetry) -> DataFrame:
    """Daily sessions, requests, CPU and waits per login across the fleet.

    Requests are reduced to one row per session first, so the join to
    sessions is one-to-one on the session key.
    """
    per_session = t.distinct("requests", "cpu_time", "wait_type").groupBy(*KS).agg(
        F.count(F.lit(1)).alias("_requests"),
        F.sum("cpu_time").alias("_cpu"),
        F.count("wait_type").alias("_waiting"),
    )
    sessions = user_sessions(t.table("sessions", "is_user_process", "login_name")).select(*KS, "login_name")
    df = sessions.join(per_session, KS, "left")
    return df.groupBy(fold("login_name").alias("_login"), snapshot_date().alias("snapshot_date")).agg(
        F.min("login_name").alias("login_name"),
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("_requests"), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.sum("_cpu"), F.lit(0)).cast("bigint").alias("total_cpu_ms"),
        F.coalesce(F.sum("_waiting"), F.lit(0)).cast("bigint").alias("waiting_requests"),
    ).select("login_name", "snapshot_date", "sessions", "requests", "total_cpu_ms", "waiting_requests")


def blocked_time_by_login(t: Telemetry) -> DataFrame:
    """Blocked requests and their running seconds per login and instance."""
    b = F.col("blocking_session_id")
    blocked = _listed(t, "requests").where(b.isNotNull() & (b != 0)).select(*KS, "start_time")
    df = blocked.join(_listed(t, "sessions").select(*KS, "login_name"), KS, "inner")
    return df.groupBy("instance_id", fold("login_name").alias("_login")).agg(
        F.min("login_name").alias("login_name"),
        F.count(F.lit(1)).alias("blocked_requests"),
        F.sum(elapsed_seconds("start_time")).alias("blocked_seconds"),
    ).select("instance_id", "login_name", "blocked_requests", "blocked_seconds")


def wait_type_profile(t: Telemetry) -> DataFrame:
    """Share of waiting requests by wait type per instance and day."""
    waiting = t.distinct("requests").where(F.col("wait_type").isNotNull())
    groups = waiting.groupBy("instance_id", snapshot_date().alias("snapshot_date"), "wait_type").agg(
        F.count(F.lit(1)).alias("waiting_requests")
    )
    day = Window.partitionBy("instance_id", "snapshot_date")
    share = F.col("waiting_requests").cast("double") / F.sum("waiting_requests").over(day).cast("double")
    return groups.withColumn("share", share)


def top_cpu_statements(t: Telemetry, k: int = 10) -> DataFrame:
    """The ``k`` SQL batches per instance that used the most request CPU."""
    per_handle = _requests_per_handle(t).withColumnRenamed("requests", "samples")
    order = [F.col("total_cpu_ms").desc(), F.col("sql_handle").asc()]
    top = top_k_within(per_handle, ["instance_id"], order, k, "cpu_rank")
    texts = sql_text_lookup(t.raw("sql_texts")).select("instance_id", "sql_handle", "text")
    return top.join(texts, ["instance_id", "sql_handle"], "left").select(
        "instance_id",
        F.col("cpu_rank").cast("int").alias("cpu_rank"),
        "sql_handle",
        "total_cpu_ms",
        "samples",
        "text",
    )


def long_running_requests(t: Telemetry, threshold_seconds: int = 3600) -> DataFrame:
    """Requests of user sessions running longer than the threshold at snapshot time."""
    sessions = user_sessions(_listed(t, "sessions")).select(*KS, "login_name")
    df = _listed(t, "requests").join(sessions, KS, "inner")
    df = df.withColumn("running_seconds", elapsed_seconds("start_time"))
    return df.where(F.col("running_seconds") > threshold_seconds).select(
        *KS, "request_id", "login_name", "command", "running_seconds"
    )


def connection_count_trend(t: Telemetry) -> DataFrame:
    """Hourly connections per login and instance, for capacity planning."""
    conns = _user_connections(t).withColumn("_login", fold("login_name"))
    per_snapshot = conns.groupBy(*K, "_login").agg(
        F.count(F.lit(1)).alias("_n"), F.min("login_name").alias("_name")
    )
    hourly = per_snapshot.groupBy("instance_id", hour_start("snapshot_ts").alias("hour"), "_login").agg(
        F.min("_name").alias("login_name"),
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("_n").alias("_total"),
        F.max("_n").alias("max_connections"),
    )
    return hourly.select(
        "instance_id",
        "hour",
        "login_name",
        "snapshots",
        (F.col("_total").cast("double") / F.col("snapshots").cast("double")).alias("avg_connections"),
        "max_connections",
    )


def tempdb_top_consumers(t: Telemetry, k: int = 5) -> DataFrame:
    """The ``k`` sessions per snapshot using the most net user-object temp space."""
    mb = session_temp_space_mb(t.distinct("session_space"), t.distinct("task_space")).where(
        F.col("user_obj_in_tempdb_MB").isNotNull()
    )
    order = [F.col("user_obj_in_tempdb_MB").desc(), F.col("session_id").asc()]
    top = top_k_within(mb, K, order, k, "temp_rank")
    logins = t.distinct("sessions").select(*KS, "login_name")
    return top.join(logins, KS, "left").select(
        *K,
        F.col("temp_rank").cast("int").alias("temp_rank"),
        "session_id",
        "login_name",
        "user_obj_in_tempdb_MB",
        "internal_obj_in_tempdb_MB",
    )


def memory_grant_pressure(t: Telemetry) -> DataFrame:
    """Query memory asked for, granted and still waited on, per snapshot."""
    grants = t.distinct("requests").where(F.col("requested_memory_kb").isNotNull())
    return grants.groupBy(*K).agg(
        F.count(F.lit(1)).alias("grants"),
        F.count(F.when(F.col("granted_memory_kb").isNull(), F.lit(1))).alias("waiting_grants"),
        F.sum("requested_memory_kb").alias("requested_kb"),
        F.sum(F.coalesce("granted_memory_kb", F.lit(0))).alias("granted_kb"),
        F.sum("ideal_memory_kb").alias("ideal_kb"),
    )


AGE_BUCKETS = ("<1m", "1m-1h", "1h-1d", ">=1d")


def sleeping_session_age_buckets(t: Telemetry) -> DataFrame:
    """Histogram of how long sleeping user connections have been connected."""
    s = F.col("running_seconds")
    bucket = (
        F.when(s < 60, AGE_BUCKETS[0])
        .when(s < 3600, AGE_BUCKETS[1])
        .when(s < 86400, AGE_BUCKETS[2])
        .otherwise(AGE_BUCKETS[3])
    )
    rows = sleeping_sessions(t, with_text=False).select("instance_id", bucket.alias("bucket"))
    return rows.groupBy("instance_id", "bucket").agg(F.count(F.lit(1)).alias("connections"))


def tempdb_usage_by_login(t: Telemetry) -> DataFrame:
    """Net temp space that each folded login holds on one server, per day.

    A snapshot shows what is in use at that moment, so figures are summed over
    the login's sessions of a snapshot first; a day then has their peak and
    average, however often snapshots are taken.  Sessions without a figure are
    skipped.
    """
    mb = session_temp_space_mb(t.distinct("session_space"), t.distinct("task_space")).where(
        F.col("user_obj_in_tempdb_MB").isNotNull()
    )
    sessions = user_sessions(_listed(t, "sessions")).select(*KS, "login_name")
    held = mb.join(sessions, KS, "inner").groupBy(fold("login_name").alias("_login"), *K).agg(
        F.min("login_name").alias("login_name"),
        F.sum("user_obj_in_tempdb_MB").alias("user_mb"),
        F.sum("internal_obj_in_tempdb_MB").alias("internal_mb"),
    )
    return held.groupBy("_login", "instance_id", snapshot_date().alias("snapshot_date")).agg(
        F.min("login_name").alias("login_name"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("user_mb").alias("peak_user_mb"),
        F.avg("user_mb").alias("average_user_mb"),
        F.max("internal_mb").alias("peak_internal_mb"),
    ).drop("_login")


def grant_waits_by_login(t: Telemetry) -> DataFrame:
    """Requests still waiting for a memory grant, per instance and folded login.

    A request waits when it asked for memory and was granted none yet.
    Reports how many waited, in how many snapshots, and how much they asked for.
    """
    waiting = _listed(t, "requests").where(
        F.col("requested_memory_kb").isNotNull() & F.col("granted_memory_kb").isNull()
    )
    sessions = _listed(t, "sessions").select(*KS, "login_name")
    df = waiting.select(*KS, "requested_memory_kb").join(sessions, KS, "inner")
    return df.groupBy("instance_id", fold("login_name").alias("_login")).agg(
        F.min("login_name").alias("login_name"),
        F.count(F.lit(1)).alias("waiting_requests"),
        F.countDistinct("snapshot_ts").alias("snapshots"),
        F.sum("requested_memory_kb").alias("requested_kb"),
    ).select("instance_id", "login_name", "waiting_requests", "snapshots", "requested_kb")


def idle_transaction_age_buckets(t: Telemetry) -> DataFrame:
    """Histogram of how long idle-in-transaction sessions have been logged in, per instance."""
    s = F.col("running_seconds")
    bucket = (
        F.when(s < 60, AGE_BUCKETS[0])
        .when(s < 3600, AGE_BUCKETS[1])
        .when(s < 86400, AGE_BUCKETS[2])
        .otherwise(AGE_BUCKETS[3])
    )
    rows = idle_transactions(t).select("instance_id", bucket.alias("bucket"))
    return rows.groupBy("instance_id", "bucket").agg(F.count(F.lit(1)).alias("sessions"))
