"""Ordinals of snapshots and runs over consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import rank_within


def snapshot_ordinals(manifest: DataFrame) -> DataFrame:
    """``instance_id, snapshot_ts, ordinal``: 1 for an instance's first snapshot.

    Consecutive snapshots of an instance have consecutive ordinals.  The
    ranking is skew-safe, so an instance with a huge history is split.
    """
    base = manifest.select("instance_id", "snapshot_ts")
    return rank_within(base, ["instance_id"], [F.col("snapshot_ts").asc()], "ordinal")


def consecutive_runs(df: DataFrame, identity: list[str], ordinal: str = "ordinal") -> DataFrame:
    """Label maximal runs of consecutive ordinals per identity.

    Adds ``run_start``: the first ordinal of the run each row belongs to
    (gaps-and-islands: ordinal minus its position within the identity is
    constant along a run).  Each identity appears at most once per ordinal.
    """
    w = Window.partitionBy(*identity).orderBy(ordinal)
    island = F.col(ordinal) - F.row_number().over(w)
    run = Window.partitionBy(*identity, "_island")
    return (
        df.withColumn("_island", island)
        .withColumn("run_start", F.min(ordinal).over(run))
        .drop("_island")
    )
