"""Exact ranking and top-k within groups that may be heavily skewed.

A ranking window partitioned by a group key sends the whole group to one
task; if one snapshot or one instance holds a third of all rows, that task
sorts a third of the data alone.  The operators here split hot groups.

``rank_within`` range-partitions on the full sort key (group, then order), so
one group spreads over as many partitions as its size needs.  Each row gets a
position inside its partition; a small table of per-(group, partition) counts
turns that into the position inside the group.  The tagged rows are
checkpointed once so both uses of them see identical partitions, even after a
lost executor forces a recomputation.

``top_k_within`` keeps the best ``k`` rows of each group in two passes: first
within (group, hash bucket), which splits a hot group over many tasks, then
within the group over at most ``k`` x buckets candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def rank_within(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``by`` group.

    ``order`` must be a total order inside a group (end it with unique
    columns) so the position is the same on every run.
    """
    spark = df.sparkSession
    work_dir(spark)
    keys = [F.col(c).asc() for c in by] + order
    # Without an explicit count the range exchange starts from the session's
    # shuffle partitions and adaptive execution may merge neighbouring small
    # ranges; a merged partition is still one contiguous key range, so the
    # offsets below stay exact.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    tagged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", _PART_SHIFT))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(*by, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = tagged.join(offsets.drop("_n"), [*by, "_part"], "inner")
    position = F.col("_rid") - F.col("_first") + F.col("_before") + 1
    return ranked.withColumn(name, position.cast("bigint")).drop("_rid", "_part", "_first", "_before")


def top_k_within(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    k: int,
    name: str,
    buckets: int | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order``, ranked 1..k.

    Exact: every row of the final top ``k`` is within the top ``k`` of its own
    bucket.  ``order`` must be total inside a group.
    """
    n_buckets = buckets or _partitions(df, None)
    order_cols = [c for c in df.columns if c not in by]
    bucket = F.pmod(F.xxhash64(*order_cols), F.lit(n_buckets))
    first = Window.partitionBy(*by, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    final = Window.partitionBy(*by).orderBy(*order)
    return candidates.withColumn(name, F.row_number().over(final)).where(F.col(name) <= k)
