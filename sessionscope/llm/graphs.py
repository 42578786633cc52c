"""Connected components, and pairs of rows within groups of any size.

``components`` works in rounds on a shrinking star-shaped edge table, each
round written to the shared folder.  ``with_units`` cuts large groups into
blocks so that every pair of a group's rows meets in one unit, and no unit
holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) for every end of the (a, b) edges; a component bears its smallest id.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.
    """

    def step(links: DataFrame, larger: bool) -> DataFrame:
        if larger:
            links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
        met = links.join(least, "a")
        met = met.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")) if larger else met.select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("_least").alias("b")), F.struct("a", F.col("_least").alias("b")))).alias("_e")
        ).select("_e.*")
        return met.where("a <> b").distinct()

    mark = lambda links: links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = staged(ordered, "components")
    before, now = None, mark(links)
    while now != before:  # ends: labels only ever fall
        links = staged(step(step(links, True), False), "components")
        before, now = now, mark(links)
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return stars.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())


def with_units(rows: DataFrame, key: str, id_col: str, block_rows: int) -> DataFrame:
    """Add the unit (``key``, lo, hi) in which rows meet, and ``own``, the block of the row.

    A group of up to ``block_rows`` rows is one unit.  A larger one is dealt
    into blocks, and there is a unit for each pair of blocks.  Rows that are alone
    in their group meet nobody and are left out.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    met = rows.join(sizes.select(key, F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks")), key)
    met = met.withColumn("own", F.when(F.col("_blocks") > 1, F.pmod(F.xxhash64(id_col), F.col("_blocks"))).otherwise(0).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    met = met.withColumn("_other", other).drop("_blocks")
    return met.withColumns({"lo": F.least("own", "_other"), "hi": F.greatest("own", "_other")}).drop("_other")


def by_unit(rows: DataFrame, key: str, work: Callable[[pa.Table], pa.Table | None], schema: str, together: int = 0) -> DataFrame:
    """Hand the rows of each unit to ``work``, one unit in memory at a time.

    With ``together``, small units are handed over together, up to about so many rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None

        def done() -> Iterator[pa.RecordBatch]:
            if held and (made := work(pa.Table.from_batches(held))) is not None:
                yield from made.to_batches()
            held.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            unit = np.array([batch[name].to_numpy(zero_copy_only=False) for name in (key, "lo", "hi")])
            cuts = [0, *(np.flatnonzero((np.diff(unit, axis=1) != 0).any(axis=0)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if tuple(unit[:, start]) != last:
                    if sum(part.num_rows for part in held) >= together:
                        yield from done()
                    last = tuple(unit[:, start])
                held.append(batch.slice(start, end - start))
        yield from done()

    dealt = rows.repartition(key, "lo", "hi").sortWithinPartitions(key, "lo", "hi")
    return dealt.mapInArrow(run, schema)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect rows 0 to n-1 as all links would: ``linked`` says which of some rows a row links to."""
    ends: tuple[list[int], list[int]] = ([], [])
    rest = np.arange(n)
    while len(rest):
        front, rest = [int(rest[0])], rest[1:]
        while front and len(rest):
            row = front.pop()
            hit = linked(row, rest)
            found, rest = rest[hit].tolist(), rest[~hit]
            ends[0].extend([row] * len(found))
            ends[1].extend(found)
            front += found
    return ends
