"""Ready-to-run jobs: each takes a Spark session and the telemetry root folder.

These are the entry points a scheduler calls.  Each builds a
:class:`~sessionscope.sources.Telemetry` bundle over ``root`` and returns the
result DataFrame; jobs that store data (ingestion, archives, history, streams)
take the folder to keep it in as ``out_dir``, where a later run updates what an
earlier one stored, and return what they stored.  Without one they write to a
fresh folder in the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from .plans import columns, concurrency, fleet, history, load, maintenance, quality, reports, summaries, usage
from .session import new_run_dir
from .sources import Telemetry, latest_snapshots
from .streaming.idle_changes import read_idle_changes, track_idle_changes
from .streaming.snapshot_stream import read_stream_output, stream_report

# The login used by the single-login examples of the reports.
EXAMPLE_LOGIN = "SVC_ORDERS "
EXAMPLE_COUNT_LOGIN = "svc_orders"
EXAMPLE_SLEEPING_LOGIN = "Svc_Orders "
EXAMPLE_FILTERS = ["53", "Svc_Orders"]


def _t(spark: SparkSession, root: str) -> Telemetry:
    return Telemetry(spark, root)


def _current(t: Telemetry) -> Telemetry:
    return t.with_manifest(latest_snapshots(t.snapshots())).within_manifest()


# Reports -------------------------------------------------------------------


def activity(
    spark: SparkSession,
    root: str,
    filter: str | None = None,
    info: str | None = None,
    order_by: str | None = None,
) -> DataFrame:
    """Any of the four reports, with the caller's own filter and order (see :func:`reports.activity`)."""
    return reports.activity(_t(spark, root), filter, info, order_by)


def sleeping_sessions_of_login(spark: SparkSession, root: str, login: str = EXAMPLE_SLEEPING_LOGIN) -> DataFrame:
    """Sleeping sessions of one login, longest connected first."""
    return activity(spark, root, filter=login, info="Sleeping", order_by="duration")


def active_requests(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_requests(_t(spark, root))


def active_requests_by_cpu(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_requests(_t(spark, root), order_by="CPU")


def active_requests_by_duration(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_requests(_t(spark, root), order_by="DURATION")


def active_requests_for_login(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_requests(_t(spark, root), filter=EXAMPLE_LOGIN)


def current_active_requests(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_requests(_current(_t(spark, root)))


def idle_transactions(spark: SparkSession, root: str) -> DataFrame:
    return reports.idle_transactions(_t(spark, root))


def connection_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.connection_counts(_t(spark, root))


def connection_counts_for_login(spark: SparkSession, root: str) -> DataFrame:
    return reports.connection_counts(_t(spark, root), filter=EXAMPLE_COUNT_LOGIN)


def current_connection_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.connection_counts(_current(_t(spark, root)))


def sleeping_sessions(spark: SparkSession, root: str) -> DataFrame:
    return reports.sleeping_sessions(_t(spark, root))


def sleeping_sessions_by_duration(spark: SparkSession, root: str) -> DataFrame:
    return reports.sleeping_sessions(_t(spark, root), order_by="DURATION")


def sleeping_sessions_compat(spark: SparkSession, root: str) -> DataFrame:
    df = reports.sleeping_sessions(_t(spark, root), order_by="DURATION", compat=True)
    return df.select(
        "instance_id",
        "snapshot_ts",
        "session_id",
        "connection_id",
        "login_name",
        "running_time",
        "running_seconds",
        "duration_rank",
    )


# Per-row building blocks ------------------------------------------------------


def statement_text(spark: SparkSession, root: str) -> DataFrame:
    return columns.request_statements(_t(spark, root))


def duration_text(spark: SparkSession, root: str) -> DataFrame:
    return columns.request_durations(_t(spark, root))


def request_completion_estimates(spark: SparkSession, root: str) -> DataFrame:
    return columns.request_completion_estimates(_t(spark, root))


def page_wait_lookup(spark: SparkSession, root: str) -> DataFrame:
    return columns.page_wait_lookup(_t(spark, root))


def request_object_names(spark: SparkSession, root: str) -> DataFrame:
    return columns.request_object_names(_t(spark, root))


def session_memory_gb(spark: SparkSession, root: str) -> DataFrame:
    return columns.session_memory(_t(spark, root))


def sql_text_dedup(spark: SparkSession, root: str) -> DataFrame:
    return columns.sql_text_dedup(_t(spark, root))


def query_plan_dedup(spark: SparkSession, root: str) -> DataFrame:
    return columns.query_plan_dedup(_t(spark, root))


def session_task_space_totals(spark: SparkSession, root: str) -> DataFrame:
    return columns.session_task_space(_t(spark, root))


def session_temp_space_mb(spark: SparkSession, root: str) -> DataFrame:
    return columns.session_temp_space(_t(spark, root))


def snapshot_context(spark: SparkSession, root: str) -> DataFrame:
    return columns.snapshot_context(_t(spark, root))


def user_sessions_without_collector(spark: SparkSession, root: str) -> DataFrame:
    return columns.user_sessions_without_collector(_t(spark, root))


def sessions_by_filter(spark: SparkSession, root: str) -> DataFrame:
    return columns.sessions_by_filter(_t(spark, root), EXAMPLE_FILTERS)


# Fleet analyses ----------------------------------------------------------------


def distinct_logins_approx(spark: SparkSession, root: str) -> DataFrame:
    return fleet.distinct_logins(_t(spark, root))


def cpu_time_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return fleet.cpu_time_percentiles(_t(spark, root))


def heavy_hitter_handles_approx(spark: SparkSession, root: str) -> DataFrame:
    return fleet.heavy_hitter_handles(_t(spark, root))


def login_fleet_footprint(spark: SparkSession, root: str) -> DataFrame:
    return fleet.login_fleet_footprint(_t(spark, root))


def program_mix_by_instance(spark: SparkSession, root: str) -> DataFrame:
    return fleet.program_mix(_t(spark, root))


def database_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return fleet.database_activity(_t(spark, root))


def object_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return fleet.object_hotspots(_t(spark, root))


def query_fingerprint_cpu(spark: SparkSession, root: str) -> DataFrame:
    return fleet.query_fingerprint_cpu(_t(spark, root))


def page_wait_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return fleet.page_wait_hotspots(_t(spark, root))


def temp_space_trend(spark: SparkSession, root: str) -> DataFrame:
    return fleet.temp_space_trend(_t(spark, root))


def host_inventory(spark: SparkSession, root: str) -> DataFrame:
    return fleet.host_inventory(_t(spark, root))


def lock_wait_resources(spark: SparkSession, root: str) -> DataFrame:
    return fleet.lock_wait_resources(_t(spark, root))


def open_transaction_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return fleet.open_transaction_mismatch(_t(spark, root))


def memory_top_sessions(spark: SparkSession, root: str) -> DataFrame:
    return fleet.memory_top_sessions(_t(spark, root))


def maintenance_progress(spark: SparkSession, root: str) -> DataFrame:
    return fleet.maintenance_progress(_t(spark, root))


def connection_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return fleet.connection_count_anomalies(_t(spark, root))


def request_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return fleet.request_status_mix(_t(spark, root))


def sleeping_with_open_transactions(spark: SparkSession, root: str) -> DataFrame:
    return fleet.sleeping_with_open_transactions(_t(spark, root))


def login_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return fleet.login_activity_daily(_t(spark, root))


def blocked_time_by_login(spark: SparkSession, root: str) -> DataFrame:
    return fleet.blocked_time_by_login(_t(spark, root))


def wait_type_profile(spark: SparkSession, root: str) -> DataFrame:
    return fleet.wait_type_profile(_t(spark, root))


def top_cpu_statements(spark: SparkSession, root: str) -> DataFrame:
    return fleet.top_cpu_statements(_t(spark, root))


def long_running_requests(spark: SparkSession, root: str) -> DataFrame:
    return fleet.long_running_requests(_t(spark, root))


def connection_count_trend(spark: SparkSession, root: str) -> DataFrame:
    return fleet.connection_count_trend(_t(spark, root))


def tempdb_top_consumers(spark: SparkSession, root: str) -> DataFrame:
    return fleet.tempdb_top_consumers(_t(spark, root))


def memory_grant_pressure(spark: SparkSession, root: str) -> DataFrame:
    return fleet.memory_grant_pressure(_t(spark, root))


def sleeping_session_age_buckets(spark: SparkSession, root: str) -> DataFrame:
    return fleet.sleeping_session_age_buckets(_t(spark, root))


# History -----------------------------------------------------------------------


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_snapshot(_t(spark, root))


def version_fleet_mix(spark: SparkSession, root: str) -> DataFrame:
    return history.version_fleet_mix(_t(spark, root))


def late_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return history.late_snapshots(_t(spark, root))


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_gaps(_t(spark, root))


def session_churn(spark: SparkSession, root: str) -> DataFrame:
    return history.session_churn(_t(spark, root))


def session_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return history.session_lifetimes(_t(spark, root))


def session_memory_growth(spark: SparkSession, root: str) -> DataFrame:
    return history.session_memory_growth(_t(spark, root))


def persistent_idle_transactions(spark: SparkSession, root: str) -> DataFrame:
    return history.persistent_idle_transactions(_t(spark, root))


def blocking_chains(spark: SparkSession, root: str) -> DataFrame:
    return history.blocking_chain_report(_t(spark, root))


def head_blockers(spark: SparkSession, root: str) -> DataFrame:
    return history.head_blocker_report(_t(spark, root))


def blocking_duration_by_head(spark: SparkSession, root: str) -> DataFrame:
    return history.blocking_duration_by_head(_t(spark, root))


def idle_head_blockers(spark: SparkSession, root: str) -> DataFrame:
    return history.idle_head_blockers(_t(spark, root))


def recurring_head_blockers(spark: SparkSession, root: str) -> DataFrame:
    return history.recurring_head_blockers(_t(spark, root))


# Data quality ------------------------------------------------------------------


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows(_t(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(_t(spark, root))


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_completeness(_t(spark, root))


def handle_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.handle_coverage(_t(spark, root))


def unknown_databases(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_databases(_t(spark, root))


# Stored outputs ------------------------------------------------------------------


def ingest_telemetry(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return maintenance.ingest_telemetry(_t(spark, root), out_dir or new_run_dir(spark, "ingest"))


def archive_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return maintenance.archive_reports(_t(spark, root), out_dir or new_run_dir(spark, "archive"))


def merge_session_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return maintenance.merge_session_history(_t(spark, root), out_dir or new_run_dir(spark, "history"))


def refresh_telemetry_store(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Take the delivered telemetry into a lasting store and renew its reports; see :mod:`.sources.store`."""
    return maintenance.refresh_by_landing(_t(spark, root), out_dir or new_run_dir(spark, "store"))


def date_range_summaries(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct logins and CPU percentiles of every seven days, from stored daily summaries."""
    path = out_dir or new_run_dir(spark, "summaries")
    t = _t(spark, root)
    summaries.renew_summaries(t, t.snapshots(), path)
    return summaries.rolling(spark, path)


# Streams -------------------------------------------------------------------------


def _streamed(spark: SparkSession, root: str, build, purpose: str, out_dir: str | None) -> DataFrame:
    run = out_dir or new_run_dir(spark, purpose)
    out = f"{run}/out"
    stream_report(spark, root, build, out, f"{run}/checkpoint")
    try:
        return read_stream_output(spark, out)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        # No snapshot has landed yet: an empty report with the right columns.
        t = Telemetry(spark, root)
        return build(t.with_manifest(t.snapshots().limit(0)))


def stream_active_requests(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _streamed(spark, root, reports.active_requests, "stream-active", out_dir)


def stream_connection_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _streamed(spark, root, reports.connection_counts, "stream-count", out_dir)


def _idle_stream_view(t: Telemetry) -> DataFrame:
    return reports.idle_transactions(t).select(
        "instance_id",
        "snapshot_ts",
        "session_id",
        "login_name",
        "db_name",
        "memory_usage_gb",
        "running_time",
        "running_seconds",
    )


def stream_idle_transactions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _streamed(spark, root, _idle_stream_view, "stream-idle", out_dir)


def stream_blocking_alerts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _streamed(spark, root, history.blocking_alerts, "stream-blocking", out_dir)

def stream_idle_transaction_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    run = out_dir or new_run_dir(spark, "stream-idle-changes")
    track_idle_changes(spark, root, f"{run}/out", f"{run}/checkpoint")
    return read_idle_changes(spark, f"{run}/out")


# Further analyses ----------------------------------------------------------------


def tempdb_usage_by_login(spark: SparkSession, root: str) -> DataFrame:
    return fleet.tempdb_usage_by_login(_t(spark, root))


def grant_waits_by_login(spark: SparkSession, root: str) -> DataFrame:
    return fleet.grant_waits_by_login(_t(spark, root))


def idle_transaction_age_buckets(spark: SparkSession, root: str) -> DataFrame:
    return fleet.idle_transaction_age_buckets(_t(spark, root))


# Where load comes from -------------------------------------------------------


def request_cpu_deltas(spark: SparkSession, root: str) -> DataFrame:
    return load.request_cpu_deltas(_t(spark, root))


def statement_cpu_regressions(spark: SparkSession, root: str) -> DataFrame:
    return load.statement_cpu_regressions(_t(spark, root))


def blocking_between_logins(spark: SparkSession, root: str) -> DataFrame:
    return load.blocking_between_logins(_t(spark, root))


def fleet_load_overview(spark: SparkSession, root: str) -> DataFrame:
    return load.fleet_load_overview(_t(spark, root))


def plan_operator_load(spark: SparkSession, root: str) -> DataFrame:
    return load.plan_operator_load(_t(spark, root))


def peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return concurrency.peak_concurrency(_t(spark, root))


def readings_with_server_state(spark: SparkSession, root: str) -> DataFrame:
    return concurrency.readings_with_server_state(_t(spark, root))


def blocking_cycles(spark: SparkSession, root: str) -> DataFrame:
    return concurrency.blocking_cycles(_t(spark, root))


def plan_changes(spark: SparkSession, root: str) -> DataFrame:
    return load.plan_changes(_t(spark, root))


def hourly_cpu_by_login(spark: SparkSession, root: str) -> DataFrame:
    return usage.hourly_cpu_by_login(_t(spark, root))


def unusual_load_now(spark: SparkSession, root: str) -> DataFrame:
    return usage.unusual_load_now(_t(spark, root))


def table_load(spark: SparkSession, root: str) -> DataFrame:
    return usage.table_load(_t(spark, root))
