"""Reports produced continuously, one micro-batch for the snapshots that landed since the last.

The manifest is the stream: the collector writes a snapshot's manifest row
last, so when a manifest file appears, every fact row of its snapshots has
already landed.  Each micro-batch re-reads the fact tables on the dates
of its snapshots (a filter the Parquet scan applies to row-group statistics),
restricts them to the batch's snapshots and runs an ordinary batch report, written to its own
``batch_id=N`` folder with overwrite semantics.  Progress lives in the
checkpoint folder: after a stop or a lost driver the query resumes at the
first uncommitted batch, and a batch replayed after a failure overwrites its
own folder, so every snapshot's rows appear exactly once.  A snapshot that
lands hours late is simply a later batch; no watermark or state is needed.

A stream that starts on a long history, or comes back after a stop, takes all
that has landed as one batch.  Snapshots of one day can be spread over many
manifest files, so a batch per file would read and shuffle the same days again
for each of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources import SCHEMAS, Telemetry

ReportBuilder = Callable[[Telemetry], DataFrame]


def follow_manifest(
    spark: SparkSession,
    root: str,
    run_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    manifest_path: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Call ``run_batch`` with the snapshots of the manifest files that landed since the last batch.

    ``files_per_batch`` limits how many files one batch takes; every batch reads
    the days of its snapshots anew, so a small limit makes a long backlog slow.
    With ``available_now`` the query processes everything that has landed and
    stops; otherwise it keeps running and the caller owns the returned
    ``StreamingQuery``.
    """
    # A glob, so the source accepts a single manifest file as well as a
    # folder that manifest files keep landing in.
    source = manifest_path or Telemetry(spark, root).path("snapshots") + "*"
    reader = spark.readStream.schema(SCHEMAS["snapshots"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    manifest = reader.parquet(source)
    writer = manifest.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_report(spark: SparkSession, root: str, build: ReportBuilder, out_dir: str, checkpoint_dir: str, **options):
    """Start a streaming report over the manifest; ``options`` are those of :func:`follow_manifest`.

    ``build`` turns a :class:`Telemetry` bundle (restricted to the batch's
    snapshots) into the report.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # Fact tables are read only on the dates of the batch's snapshots,
        # so a batch costs what it holds, not the whole history.
        t = Telemetry(batch.sparkSession, root).with_manifest(batch).within_manifest()
        report = build(t)
        report.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return follow_manifest(spark, root, run_batch, checkpoint_dir, **options)


def read_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows a streaming report has written, without the batch column."""
    return spark.read.parquet(out_dir).drop("batch_id")
