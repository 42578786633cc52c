"""Temp-space accounting per session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import pages_to_mb
from ..sources import KS


def task_space_totals(task_space: DataFrame) -> DataFrame:
    """The four temp page counters summed over all tasks of each session.

    One aggregate with four sums, so ``task_space`` is scanned and shuffled
    once; sessions without task rows are absent.
    """
    return task_space.groupBy(*KS).agg(
        F.sum("user_objects_alloc_page_count").alias("user_alloc"),
        F.sum("user_objects_dealloc_page_count").alias("user_dealloc"),
        F.sum("internal_objects_alloc_page_count").alias("internal_alloc"),
        F.sum("internal_objects_dealloc_page_count").alias("internal_dealloc"),
    )


def session_temp_space_mb(session_space: DataFrame, task_space: DataFrame) -> DataFrame:
    """Net temp space per session in whole MB, for user and internal objects.

    net pages = (session + task allocated) - (session + task freed), then
    8 KB pages to MB truncating toward zero.  Negative values are kept.  A
    session with no task rows gets NULL, not its session-only figure, because
    the task sums are NULL and NULL propagates.
    """
    totals = task_space_totals(task_space)
    joined = session_space.join(totals, KS, "left")
    user = (F.col("user_objects_alloc_page_count") + F.col("user_alloc")) - (
        F.col("user_objects_dealloc_page_count") + F.col("user_dealloc")
    )
    internal = (F.col("internal_objects_alloc_page_count") + F.col("internal_alloc")) - (
        F.col("internal_objects_dealloc_page_count") + F.col("internal_dealloc")
    )
    return joined.select(
        *KS,
        pages_to_mb(user).alias("user_obj_in_tempdb_MB"),
        pages_to_mb(internal).alias("internal_obj_in_tempdb_MB"),
    )
