"""Intermediate tables in the shared work folder.

An operator that uses a result several times, or runs in rounds, writes it
once as Parquet and reads it back.  That cuts the lineage: a lost executor
costs the tasks it was running, not the steps before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_run_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read from there."""
    folder = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
