"""Typed reads of the telemetry tables and their cleaned views.

A :class:`Telemetry` bundle knows where each table lives and hands out
DataFrames.  Nothing is read until a report runs an action, so building a
bundle is free and Catalyst prunes every column a report does not use.

Two views exist per fact table:

* ``raw(name)`` is the file as delivered, read with the declared schema.
* ``table(name)`` drops exact re-deliveries and keeps only rows whose snapshot
  is listed in the manifest.  The collector writes the manifest row last, so a
  snapshot whose files are still landing is invisible until it is complete.

The manifest itself can be replaced (``with_manifest``): passing the newest
snapshot per instance gives "current" reports, passing one micro-batch of a
stream gives the reports of just those snapshots.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions import snapshot_date
from .schemas import FACT_TABLES, K, REDELIVERED, ROW_KEYS, SCHEMAS

DEFAULT_LAYOUT = "{root}/{name}.parquet"
SELF_DESCRIBING = {"parquet", "orc"}  # formats that store their column names


class Telemetry:
    """Lazily read telemetry tables under one root folder.

    ``layout`` maps a table name to its path; the default expects one Parquet
    file (or folder) per table, ``<root>/<name>.parquet``.  ``fmt`` is any
    Spark file format.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = DEFAULT_LAYOUT, fmt: str = "parquet") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.fmt = fmt
        self._manifest: DataFrame | None = None
        self._dates: list[date] | None = None

    def path(self, name: str) -> str:
        return self.layout.format(root=self.root, name=name)

    def raw(self, name: str) -> DataFrame:
        """The table as delivered, read with its declared schema.

        On chosen dates (see :meth:`on_dates`), tables keyed by snapshot keep
        only the rows of snapshots taken then.  Spark reads a column that a file
        lacks as NULL; :meth:`check_columns` finds such files.
        """
        df = self.spark.read.schema(SCHEMAS[name]).format(self.fmt).load(self.path(name))
        if self._dates is not None and "snapshot_ts" in SCHEMAS[name].fieldNames():
            df = df.where(taken_on(self._dates))
        return df

    def check_columns(self, names: Iterable[str] = SCHEMAS) -> None:
        """Raise ``ValueError`` if a table's files lack a declared column.

        Jobs that take in new files call this once; it reads one file's footer per table.
        """
        for name in names if self.fmt in SELF_DESCRIBING else ():
            try:
                stored = self.spark.read.format(self.fmt).load(self.path(name)).columns
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                continue  # a folder without files yet
            missing = {c.lower() for c in SCHEMAS[name].fieldNames()} - {c.lower() for c in stored}
            if missing:
                raise ValueError(f"table {name} at {self.path(name)} lacks the columns {sorted(missing)}")

    def with_manifest(self, manifest: DataFrame) -> "Telemetry":
        """The same tables seen through another manifest (a subset of snapshots)."""
        seen = copy.copy(self)
        seen._manifest = manifest
        return seen

    def on_dates(self, dates: Iterable[date]) -> "Telemetry":
        """The same tables, reading only snapshots taken on these dates.

        The bound is a plain column filter, so it reaches the file scan: stored
        tables open only the folders of these dates, and other Parquet files skip
        row groups whose ``snapshot_ts`` lies outside them.
        """
        seen = copy.copy(self)
        seen._dates = sorted(set(dates))
        return seen

    def manifest_dates(self) -> list[date]:
        """The dates on which the manifest's snapshots were taken: one value a day, however many snapshots."""
        found = self.snapshots().select(snapshot_date("snapshot_ts").alias("d")).where("d is not null").distinct().collect()
        return sorted(r.d for r in found)

    def within_manifest(self) -> "Telemetry":
        """The tables bounded to the dates of the manifest, for manifests that are a small part of the history.

        Days in between are skipped too, so a server whose last snapshot is years old doesn't widen the scan.
        """
        return self.on_dates(self.manifest_dates())

    def snapshots(self) -> DataFrame:
        """The manifest: one row per complete snapshot."""
        if self._manifest is not None:
            return self._manifest
        return self.raw("snapshots")

    def distinct(self, name: str, *columns: str) -> DataFrame:
        """The table with exact re-deliveries dropped, whatever its snapshot.

        Only tables that can hold re-deliveries pay for a de-duplication.
        Rows with equal keys are copies, so one row per key is kept.  With
        ``columns`` the result has only the keys and these, which lets Spark
        drop copies by hash instead of sorting; without, columns that the caller
        doesn't use still drop out of the shuffle and the file scan.
        """
        keys = ROW_KEYS.get(name, [])
        df = self.raw(name)
        if columns:
            df = df.select(*dict.fromkeys([*keys, *columns]))
        if name not in REDELIVERED:
            return df
        if columns or not keys:
            return df.distinct()
        others = [F.first(c).alias(c) for c in df.columns if c not in keys]
        return df.groupBy(*keys).agg(*others).select(*df.columns)

    def table(self, name: str, *columns: str) -> DataFrame:
        """Distinct rows of a fact table whose snapshot is in the manifest; ``columns`` as in :meth:`distinct`."""
        df = self.distinct(name, *columns)
        if name in FACT_TABLES or name == "page_catalog":
            df = in_manifest(df, self.snapshots())
        return df


def taken_on(dates: list[date], ts: str = "snapshot_ts") -> Column:
    """Whether ``ts`` lies on one of these ascending dates; neighbouring dates make one range."""
    ranges: list[list[date]] = []
    for day in dates:
        if ranges and day <= ranges[-1][1]:
            ranges[-1][1] = day + timedelta(days=1)
        else:
            ranges.append([day, day + timedelta(days=1)])
    at = lambda day: F.lit(day.isoformat()).cast("timestamp_ntz")
    parts = [(F.col(ts) >= at(first)) & (F.col(ts) < at(end)) for first, end in ranges]
    return reduce(Column.__or__, parts) if parts else F.lit(False)


def in_manifest(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keep rows whose snapshot key appears in ``manifest`` (an ``EXISTS``)."""
    return df.join(manifest.select(*K), K, "left_semi")


def with_snapshot_context(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach each row's snapshot facts: collector session and server version.

    An inner join, so it also hides rows of snapshots not in the manifest.
    """
    ctx = manifest.select(*K, "collector_session_id", "major_version")
    return df.join(ctx, K, "inner")


def latest_snapshots(manifest: DataFrame) -> DataFrame:
    """The newest snapshot of each instance, judged by ``snapshot_ts``.

    Written as an aggregate of a struct rather than a ranking window, so each
    executor reduces its rows before the shuffle and an instance with a huge
    number of snapshots never lands in one task.
    """
    cols = [c for c in manifest.columns if c != "instance_id"]
    newest = F.max(F.struct("snapshot_ts", *[c for c in cols if c != "snapshot_ts"]))
    return (
        manifest.groupBy("instance_id")
        .agg(newest.alias("_newest"))
        .select("instance_id", *[F.col(f"_newest.{c}").alias(c) for c in cols])
    )
