"""Blocking chains: who ultimately holds up whom, within each snapshot.

A session is blocked by another when one of its requests names it in
``blocking_session_id``.  Following those links reaches the head blocker, the
first session that is not itself blocked.  The walk is pointer jumping: each
round replaces every session's pointer with its pointer's pointer and adds
the two path lengths, so a chain of length L resolves in about log2(L)
rounds of one join each, instead of L rounds.

Sessions on a cycle, or leading into one, never reach a head; after enough
rounds their path length exceeds the number of blocked sessions in the
snapshot, which proves the cycle, and they are left out.  Each round's state
is checkpointed so the plan stays short and a lost executor only repeats the
current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources import K


def blocking_edges(requests: DataFrame) -> DataFrame:
    """One row per blocked session: ``K, session_id, blocker``.

    A session blocked through several requests follows the smallest blocker.
    0, NULL and the session itself are not blockers.
    """
    b = F.col("blocking_session_id")
    return (
        requests.where(b.isNotNull() & (b != 0) & (b != F.col("session_id")))
        .groupBy(*K, "session_id")
        .agg(F.min(b).alias("blocker"))
    )


def blocking_chains(requests: DataFrame) -> DataFrame:
    """Head blocker and chain depth of every blocked session that has a head.

    Columns: ``K, session_id, direct_blocker, head_session_id, depth``; depth
    is 1 when the head blocks the session directly.

    Sessions whose pointer already names a head are set aside after each
    round, so later rounds join only unresolved sessions; the many sessions
    waiting on one popular head never meet in a join again.
    """
    spark = requests.sparkSession
    work_dir(spark)
    edges = blocking_edges(requests)
    blocked = edges.select(*K, F.col("session_id").alias("cur"), F.lit(True).alias("_blocked"))
    sizes = edges.groupBy(*K).agg(F.count(F.lit(1)).alias("_limit"))
    start = edges.join(sizes, K).select(
        *K,
        "session_id",
        F.col("blocker").alias("direct_blocker"),
        F.col("blocker").alias("cur"),
        F.lit(1).alias("depth"),
        "_limit",
    )
    # A session whose pointer names an unblocked session has found its head.
    start = start.join(blocked, K + ["cur"], "left").withColumn("_done", F.col("_blocked").isNull()).drop("_blocked")
    state = start.checkpoint(eager=True)
    columns = [*K, "session_id", "direct_blocker", "cur", "depth", "_limit", "_done"]
    while True:  # path lengths double each round and end at the number of blocked sessions
        pending = state.where(~F.col("_done") & (F.col("depth") <= F.col("_limit")))
        if pending.isEmpty():
            break
        # Every blocked session's current pointer, resolved or not.
        step = state.select(
            *K,
            F.col("session_id").alias("cur"),
            F.col("cur").alias("_next"),
            F.col("depth").alias("_more"),
            F.col("_done").alias("_next_done"),
        )
        moved = pending.join(step, K + ["cur"], "inner").select(
            *K,
            "session_id",
            "direct_blocker",
            F.col("_next").alias("cur"),
            (F.col("depth") + F.col("_more")).alias("depth"),
            "_limit",
            F.col("_next_done").alias("_done"),
        )
        kept = state.join(pending.select(*K, "session_id"), K + ["session_id"], "left_anti")
        state = kept.select(*columns).unionByName(moved.select(*columns)).checkpoint(eager=True)
    # Sessions still unresolved sit on a cycle or lead into one: no head.
    return state.where(F.col("_done")).select(
        *K,
        "session_id",
        "direct_blocker",
        F.col("cur").alias("head_session_id"),
        F.col("depth").cast("int").alias("depth"),
    )


def head_blockers(chains: DataFrame) -> DataFrame:
    """Per snapshot and head: how many sessions it holds up and the deepest chain."""
    return chains.groupBy(*K, "head_session_id").agg(
        F.countDistinct("session_id").alias("blocked_sessions"),
        F.max("depth").cast("int").alias("max_depth"),
    )
