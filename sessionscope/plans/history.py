"""Analyses across consecutive snapshots of each instance.

Snapshots are numbered per instance (``ordinal``) with the skew-safe ranking
operator, so "previous snapshot" becomes an equi-join on ``ordinal - 1``
instead of a window over an instance's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import elapsed_seconds, fold, memory_gb, micros_between
from ..operators import (
    blocking_chains,
    consecutive_runs,
    head_blockers,
    rank_within,
    snapshot_ordinals,
    user_sessions,
)
from ..sources import K, KS, Telemetry, latest_snapshots
from .reports import idle_transactions

IDENTITY = ["instance_id", "session_id", "login_time"]


def latest_snapshot(t: Telemetry) -> DataFrame:
    """The newest snapshot of each instance: the fleet's notion of now."""
    return latest_snapshots(t.snapshots()).select(
        "instance_id", "snapshot_ts", "collector_session_id", "major_version", "landed_at"
    )


def version_fleet_mix(t: Telemetry) -> DataFrame:
    """Instances per server major version, as of each instance's newest snapshot."""
    return (
        latest_snapshots(t.snapshots())
        .groupBy("major_version")
        .agg(F.count(F.lit(1)).alias("instances"))
        .withColumn("page_type_supported", F.col("major_version") >= 15)
    )


def late_snapshots(t: Telemetry, threshold_seconds: int = 3600) -> DataFrame:
    """Snapshots that landed more than the threshold after they were taken."""
    lateness = micros_between("snapshot_ts", "landed_at")
    return (
        t.snapshots()
        .where(lateness > F.lit(threshold_seconds * 1_000_000))
        .select(*K, "landed_at", F.call_function("div", lateness, F.lit(1_000_000)).alias("lateness_seconds"))
    )


def snapshot_gaps(t: Telemetry) -> DataFrame:
    """Collection gaps longer than twice the instance's median interval.

    The median is the lower middle of the sorted intervals, found by exact
    skew-safe ranking rather than by buffering an instance's intervals.
    Instances with fewer than three snapshots give no rows.
    """
    ordered = snapshot_ordinals(t.snapshots())
    nxt = ordered.select(
        "instance_id",
        (F.col("ordinal") - 1).alias("ordinal"),
        F.col("snapshot_ts").alias("gap_end"),
    )
    pairs = ordered.withColumnRenamed("snapshot_ts", "gap_start").join(nxt, ["instance_id", "ordinal"])
    pairs = pairs.withColumn("interval_us", micros_between("gap_start", "gap_end"))
    ranked = rank_within(
        pairs.select("instance_id", "ordinal", "interval_us"),
        ["instance_id"],
        [F.col("interval_us").asc(), F.col("ordinal").asc()],
        "_pos",
    )
    sizes = pairs.groupBy("instance_id").agg(F.count(F.lit(1)).alias("_n"))
    medians = (
        ranked.join(sizes, "instance_id")
        .where((F.col("_n") >= 2) & (F.col("_pos") == F.ceil(F.col("_n") / 2)))
        .select("instance_id", F.col("interval_us").alias("_median"))
    )
    return (
        pairs.join(medians, "instance_id")
        .where(F.col("interval_us") > 2 * F.col("_median"))
        .select(
            "instance_id",
            "gap_start",
            "gap_end",
            F.call_function("div", F.col("interval_us"), F.lit(1_000_000)).alias("gap_seconds"),
        )
    )


def _user_identities(t: Telemetry) -> DataFrame:
    return user_sessions(t.table("sessions", "is_user_process", "login_time", "login_name")).select(*KS, "login_time", "login_name")


def session_churn(t: Telemetry) -> DataFrame:
    """New and vanished user sessions per snapshot versus the instance's previous one.

    A session is identified by (session_id, login_time), so a reused id with
    a new login counts as both gone and new.
    """
    ordinals = snapshot_ordinals(t.snapshots())
    # Each session speaks for its own snapshot and for the one after it; both meet in one aggregate.
    own, following = (F.struct((F.col("ordinal") + later).alias("ordinal"), F.lit(not later).alias("now")) for later in (0, 1))
    seen = _user_identities(t).join(ordinals, K).select("instance_id", "session_id", "login_time", F.inline(F.array(own, following)))
    both = seen.groupBy("instance_id", "ordinal", "session_id", "login_time").agg(F.max("now").alias("_now"), F.min("now").alias("_only_now"))
    counts = both.groupBy("instance_id", "ordinal").agg(
        F.count_if("_now").alias("user_sessions"),
        F.count_if("_only_now").alias("new_sessions"),
        F.count_if(~F.col("_now")).alias("gone_sessions"),
    )
    out = ordinals.join(counts, ["instance_id", "ordinal"], "left")
    return out.select(
        *K,
        F.coalesce("user_sessions", F.lit(0)).alias("user_sessions"),
        F.coalesce("new_sessions", F.lit(0)).alias("new_sessions"),
        F.coalesce("gone_sessions", F.lit(0)).alias("gone_sessions"),
    )


def session_lifetimes(t: Telemetry) -> DataFrame:
    """First and last sighting and snapshot count of every user session identity."""
    rows = _user_identities(t)
    return rows.groupBy(*IDENTITY).agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max(F.struct("snapshot_ts", "login_name")).alias("_last"),
        F.countDistinct("snapshot_ts").alias("snapshots"),
    ).select(
        *IDENTITY,
        "first_seen",
        F.col("_last.snapshot_ts").alias("last_seen"),
        "snapshots",
        fold("_last.login_name").alias("login_name"),
    )


def session_memory_growth(t: Telemetry) -> DataFrame:
    """User session identities whose memory grew from their first to their last sighting.

    A long-lived session whose memory keeps rising points at a leak or a
    runaway batch.  Memory is compared at the identity's first and last
    snapshot (the smaller value if a snapshot holds two rows of it at the
    first, the larger at the last); identities seen once are left out.
    Struct extremes keep this one aggregate, combined on each executor, so
    a session seen in every snapshot never needs a window.
    """
    rows = user_sessions(t.table("sessions")).select(*KS, "login_time", "login_name", "memory_usage")
    spans = rows.groupBy(*IDENTITY).agg(
        F.min(F.struct("snapshot_ts", "memory_usage")).alias("_first"),
        F.max(F.struct("snapshot_ts", "memory_usage")).alias("_last"),
        F.max(F.struct("snapshot_ts", "login_name")).alias("_name"),
        F.max("memory_usage").alias("_peak"),
        F.countDistinct("snapshot_ts").alias("snapshots"),
    )
    first, last = F.col("_first.memory_usage"), F.col("_last.memory_usage")
    return spans.where((F.col("snapshots") >= 2) & (last > first)).select(
        *IDENTITY,
        fold("_name.login_name").alias("login_name"),
        F.col("_first.snapshot_ts").alias("first_seen"),
        F.col("_last.snapshot_ts").alias("last_seen"),
        "snapshots",
        memory_gb(first).alias("first_memory_gb"),
        memory_gb(last).alias("last_memory_gb"),
        memory_gb("_peak").alias("peak_memory_gb"),
        memory_gb(last - first).alias("growth_gb"),
    )


def _runs(rows: DataFrame, ordinals: DataFrame, value_aggs: list) -> DataFrame:
    """Maximal runs (two or more consecutive snapshots) per identity."""
    labelled = consecutive_runs(rows.join(ordinals, K), IDENTITY)
    runs = labelled.groupBy(*IDENTITY, "run_start").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        *value_aggs,
    )
    return runs.where(F.col("snapshots") >= 2)


def persistent_idle_transactions(t: Telemetry) -> DataFrame:
    """Sessions idle inside a transaction over two or more consecutive snapshots."""
    idle = idle_transactions(t).select(*KS, "login_name")
    sessions = t.table("sessions", "login_time")
    rows = idle.join(sessions, KS)
    runs = _runs(rows, snapshot_ordinals(t.snapshots()), [F.max(F.struct("snapshot_ts", "login_name")).alias("_last")])
    return runs.select(
        *IDENTITY,
        "first_seen",
        "last_seen",
        "snapshots",
        elapsed_seconds("first_seen", "last_seen").alias("held_seconds"),
        F.col("_last.login_name").alias("login_name"),
    )


def blocking_chain_report(t: Telemetry) -> DataFrame:
    """Head blocker and depth of every blocked session, per snapshot."""
    return blocking_chains(t.distinct("requests"))


def head_blocker_report(t: Telemetry) -> DataFrame:
    """Sessions heading blocking chains, with how many sessions they hold up."""
    return head_blockers(blocking_chains(t.distinct("requests")))


def blocking_duration_by_head(t: Telemetry) -> DataFrame:
    """How long the requests blocked by each head blocker have been running, per snapshot.

    Counted are the requests that name a blocker, of every session whose chain
    ends at the head.  Their running time is an upper bound of their wait: the
    tables don't say when a request became blocked.  A start after the snapshot (clock skew) counts
    as zero.  ``head_login_name`` is the smallest login of the head's session
    row, NULL when the head has no session row in the snapshot.
    """
    requests = t.distinct("requests")
    chains = blocking_chains(requests).select(*KS, "head_session_id")
    b = F.col("blocking_session_id")
    waiting = requests.where(b.isNotNull() & (b != 0) & (b != F.col("session_id"))).select(
        *KS, F.greatest(elapsed_seconds("start_time"), F.lit(0)).alias("_running")
    )
    # Aggregated per (snapshot, head) first: a head holding up a huge share
    # of requests collapses map-side, and only the small result meets sessions.
    per_head = waiting.join(chains, KS).groupBy(*K, "head_session_id").agg(
        F.countDistinct("session_id").alias("blocked_sessions"),
        F.count(F.lit(1)).alias("blocked_requests"),
        F.sum("_running").alias("total_running_seconds"),
        F.max("_running").alias("max_running_seconds"),
    )
    logins = t.raw("sessions").select(*K, F.col("session_id").alias("head_session_id"), "login_name")
    named = per_head.join(logins, [*K, "head_session_id"], "left")
    return named.groupBy(*per_head.columns).agg(F.min("login_name").alias("head_login_name")).select(
        *K,
        "head_session_id",
        "head_login_name",
        "blocked_sessions",
        "blocked_requests",
        "total_running_seconds",
        "max_running_seconds",
    )


def idle_head_blockers(t: Telemetry) -> DataFrame:
    """Head blockers that are idle inside a transaction, per snapshot.

    Such a session runs no request, so the sessions it holds up wait on
    locks its open transaction still keeps: usually an application that
    did not commit.  Heads come from the blocking chains and idleness from
    the idle-transaction report, so both keep their own rules; the join on
    the session key keeps only heads of listed snapshots.
    ``seconds_since_login`` is the idle report's running time.
    """
    heads = head_blockers(blocking_chains(t.distinct("requests"))).withColumnRenamed("head_session_id", "session_id")
    idle = idle_transactions(t).select(
        *KS, "login_name", "host_name", "program_name", "db_name", "open_transaction_count", "running_seconds"
    )
    return heads.join(idle, KS).select(
        *K,
        F.col("session_id").alias("head_session_id"),
        "login_name",
        "host_name",
        "program_name",
        "db_name",
        "blocked_sessions",
        "max_depth",
        "open_transaction_count",
        F.col("running_seconds").alias("seconds_since_login"),
    )


def recurring_head_blockers(t: Telemetry) -> DataFrame:
    """Head blockers that stay at the head over consecutive snapshots.

    A head is identified by its session row's login time, so a reused session
    id does not join two different sessions' runs.
    """
    heads = head_blockers(blocking_chains(t.table("requests"))).withColumnRenamed("head_session_id", "session_id")
    rows = heads.join(t.table("sessions").select(*KS, "login_time"), KS)
    runs = _runs(rows, snapshot_ordinals(t.snapshots()), [F.max("blocked_sessions").alias("max_blocked")])
    return runs.select(*IDENTITY, "first_seen", "last_seen", "snapshots", "max_blocked")


def blocking_alerts(t: Telemetry, threshold: int = 5) -> DataFrame:
    """Snapshots where one head blocker holds up ``threshold`` or more sessions."""
    heads = head_blockers(blocking_chains(t.table("requests")))
    return heads.where(F.col("blocked_sessions") >= threshold)
