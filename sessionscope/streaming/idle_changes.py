"""When sessions become idle inside a transaction and when that ends, told as snapshots land.

Each snapshot is compared with the one before it on the same server.  A snapshot
that lands late comes between two that were compared already, so the batch that
brings it compares its successor anew; readers take each snapshot's changes from
the newest batch that compared it.  What a batch has to remember is which
snapshots have landed: idle sessions are read again for the few snapshots at
hand, so nothing grows with the number of sessions and no snapshot is too late.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import elapsed_seconds
from ..plans.reports import idle_transactions
from ..sources import K, KS, Telemetry
from .snapshot_stream import follow_manifest

SESSION = ["instance_id", "session_id", "login_time"]
SNAPSHOTS = "instance_id string, snapshot_ts timestamp_ntz"
CHANGES = f"{SNAPSHOTS}, session_id int, login_time timestamp_ntz, change string, login_name string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    schema += ", batch_id bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def idle_changes(t: Telemetry, compared: DataFrame) -> DataFrame:
    """Sessions idle in only one of two snapshots; ``compared`` has K and ``previous_ts``, NULL for a server's first."""
    before = compared.where("previous_ts is not null").select("instance_id", F.col("previous_ts").alias("snapshot_ts"))
    now = t.with_manifest(compared.select(*K).union(before).distinct()).within_manifest()
    idle = idle_transactions(now, also=["login_time"]).select(*KS, "login_time", "login_name")
    # A snapshot's idle sessions count as begun in it and as ended in the one after it.
    began = compared.select(*K, F.col("snapshot_ts").alias("_at"), F.lit("began").alias("change"))
    ended = compared.select("instance_id", "previous_ts", "snapshot_ts", F.lit("ended"))
    both = idle.join(began.union(ended), K).withColumn("snapshot_ts", F.col("_at")).groupBy(*SESSION, "snapshot_ts")
    once = both.agg(F.count("*").alias("_n"), F.first("change").alias("change"), F.first("login_name").alias("login_name")).where("_n = 1")
    return once.select(*K, "session_id", "login_time", "change", "login_name")


def track_idle_changes(spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str, **options):
    """Follow the manifest and store changes in ``out_dir``; ``options`` are those of :func:`follow_manifest`.

    A batch that is repeated after a failure overwrites what it had stored.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.select(*K).distinct()
        landed.write.mode("overwrite").parquet(f"{out_dir}/landed/batch_id={batch_id}")
        known = _stored(spark, f"{out_dir}/landed", SNAPSHOTS).where(F.col("batch_id") <= batch_id)
        known = known.join(landed.select("instance_id").distinct(), "instance_id", "left_semi")
        known = known.groupBy(*K).agg(F.max(F.col("batch_id") == batch_id).alias("_new"))
        order = Window.partitionBy("instance_id").orderBy("snapshot_ts")
        known = known.withColumn("previous_ts", F.lag("snapshot_ts").over(order)).withColumn("_after_new", F.lag("_new").over(order))
        known.where("_new or _after_new").select(*K, "previous_ts").write.mode("overwrite").parquet(f"{out_dir}/compared/batch_id={batch_id}")
        compared = spark.read.schema(f"{SNAPSHOTS}, previous_ts timestamp_ntz").parquet(f"{out_dir}/compared/batch_id={batch_id}")
        idle_changes(Telemetry(spark, root), compared).write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")

    return follow_manifest(spark, root, run_batch, checkpoint_dir, **options)


def read_idle_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """All changes as they stand now, with ``held_seconds`` from a session's last 'began' to its 'ended'."""
    newest = _stored(spark, f"{out_dir}/compared", SNAPSHOTS).groupBy(*K).agg(F.max("batch_id").alias("batch_id"))
    changes = _stored(spark, f"{out_dir}/changes", CHANGES).join(newest, [*K, "batch_id"], "left_semi")
    began = F.max(F.when(F.col("change") == "began", F.col("snapshot_ts"))).over(Window.partitionBy(*SESSION).orderBy("snapshot_ts"))
    held = F.when(F.col("change") == "ended", elapsed_seconds(began, "snapshot_ts"))
    return changes.select(*SESSION, "snapshot_ts", "change", "login_name", held.alias("held_seconds"))
