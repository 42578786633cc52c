"""Near copies among embeddings, by binary codes from iterative quantisation.

A rotation is learned on a bounded sample so that the signs of the rotated
vector halve the data as evenly as they can.  Several rotations give codes of
several words; each word is cut into chunks, and every chunk is the key of a
Hamming table.  Vectors that meet in a table and differ in few bits are
candidates; only those are looked at again with their original components.

Equal vectors count as one class with a weight, so copies make no pairs.  A
pair is counted in the first table in which it meets.  Tables with many rows
under one key are worked off in blocks, all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graphs import by_unit, components, spanning_links, with_units
from .staging import staged

CHUNK_BITS = 16


def learn_rotations(sample: np.ndarray, words: int, rounds: int = 30, seed: int = 0) -> np.ndarray:
    """Rotations (dimension x bits) that fit the sample's signs; an empty sample gives random ones.

    ``words`` of them for codes of 64 bits, and more for the shorter codes of short
    vectors, so that every vector gets about as many Hamming tables.
    """
    rng = np.random.default_rng(seed)
    size = sample.shape[1]
    bits = -(-min(64, max(size, CHUNK_BITS)) // CHUNK_BITS) * CHUNK_BITS
    made = []
    for _ in range(-(-words * 64 // bits)):
        turn = np.linalg.qr(rng.standard_normal((max(size, bits), max(size, bits))))[0][:size, :bits]
        for _ in range(rounds if len(sample) > bits and size >= bits else 0):
            u, _, v = np.linalg.svd(np.sign(sample @ turn).T @ sample, full_matrices=False)
            turn = (u @ v).T
        made.append(turn)
    return np.stack(made)


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def _rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    found = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    found /= np.abs(found).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _coded(vector: Column, rotations: np.ndarray) -> Column:
    weights = (1 << np.arange(CHUNK_BITS)).astype(np.int64)

    @F.arrow_udf("array<int>")
    def codes(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        signs = np.concatenate([_rows(vectors) @ turn > 0 for turn in rotations], axis=1)
        chunks = signs.reshape(len(vectors), -1, CHUNK_BITS) @ weights
        return pa.array(list(chunks.astype(np.int32)), pa.list_(pa.int32()))

    return codes(vector)


def _first_meeting(codes: np.ndarray, table: int, row: int, others: np.ndarray) -> np.ndarray:
    return ~(codes[others, :table] == codes[row, :table]).any(axis=1)


def _codes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(codes with zeros at the end of shorter ones, their lengths)."""
    lists = rows["codes"].combine_chunks()
    lengths = pa.compute.list_value_length(lists).to_numpy()
    codes = np.zeros((len(lengths), lengths.max(initial=0)), np.int32)
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return codes, lengths


def _candidates(most_bits: float):
    """Ids of rows that have another row of their unit within the Hamming radius."""

    def work(rows: pa.Table) -> pa.Table | None:
        unit = np.array([rows[name].to_numpy() for name in ("key", "lo", "hi")])
        unit = np.append(0, np.cumsum((np.diff(unit, axis=1) != 0).any(axis=0)))
        (codes, lengths), near = _codes(rows), np.zeros(rows.num_rows, bool)
        radius = most_bits * lengths * CHUNK_BITS  # rows of one unit have codes of one length
        for shift in range(1, rows.num_rows):  # all pairs of a unit, those at equal distance together
            at = np.flatnonzero(unit[shift:] == unit[:-shift])
            if not len(at):
                break
            close = at[np.bitwise_count(codes[at] ^ codes[at + shift]).sum(axis=1) <= radius[at]]
            near[close] = near[close + shift] = True
        return pa.table({"id": rows["id"].to_numpy()[near]}) if near.any() else None

    return work


def _ranked(threshold: float):
    """Per row of a unit: links first met here, counted with weights; and links that connect them."""

    def work(rows: pa.Table) -> pa.Table | None:
        if rows.num_rows < 2:
            return None
        codes, _ = _codes(rows)
        ids, copies, own = (rows[name].to_numpy() for name in ("id", "copies", "own"))
        table, across = int(rows["chunk"][0].as_py()), rows["lo"][0].as_py() != rows["hi"][0].as_py()
        vectors = _rows(rows["vector"])
        alike = np.zeros((len(ids), len(ids)), bool)
        counts = np.zeros(len(ids), np.int64)
        for row in range(len(ids)):
            alike[row] = vectors @ vectors[row] >= threshold
            alike[row, row] = False
            if across:
                alike[row] &= own != own[row]
            hit = np.flatnonzero(alike[row])
            counts[row] = copies[hit[_first_meeting(codes, table, row, hit)]].sum()
        a, b = spanning_links(len(ids), lambda row, others: alike[row, others])
        linked = np.flatnonzero(counts)
        made = {
            "id": np.concatenate([ids[linked], ids[a]]),
            "n_links": np.concatenate([counts[linked], np.zeros(len(a), np.int64)]),
            "other": np.concatenate([ids[linked], ids[b]]),
        }
        return pa.table(made) if len(made["id"]) else None

    return work


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    rotations: int = 4,
    sample_rows: int = 20_000,
    block_rows: int = 2000,
) -> DataFrame:
    """vec_id, n_links, component_id and kept, one row per vector.

    Links pairs with a cosine of at least ``threshold``.  Vectors that are
    null, zero, or hold null or non-finite components link with nothing, and
    vectors link only with others of their length.  The rotations are learned
    on at most about ``sample_rows`` vectors; every vector is indexed.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    classes = rows.where(_usable(F.col("vector"))).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = staged(classes.withColumn("size", F.size("vector")), "vectors")
    found = None
    for size, n in [(r["size"], r["count"]) for r in classes.groupBy("size").count().collect()]:  # one row per vector length
        own = classes.where(F.col("size") == size)
        sample = own.where(F.pmod(F.xxhash64("id"), F.lit(n)) < sample_rows).select("vector").limit(2 * sample_rows)
        fitted = learn_rotations(_rows(sample.toArrow()["vector"]), rotations)
        part = own.withColumn("codes", _coded(F.col("vector"), fitted))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = classes.withColumn("codes", F.array().cast("array<int>"))
    coded = staged(found, "vector-codes")

    def tables(rows: DataFrame) -> DataFrame:
        met = rows.select("*", F.posexplode("codes").alias("chunk", "_code"))
        return with_units(met.withColumn("key", F.xxhash64("size", "chunk", "_code")).drop("_code"), "key", "id", block_rows)

    # At the threshold a bit differs with probability angle / pi; the radius allows half as many again.
    radius = 1.5 * float(np.arccos(threshold)) / np.pi + 0.05
    likely = by_unit(tables(coded.select("id", "size", "codes")), "key", _candidates(radius), "id bigint", together=20_000).distinct()
    pairs = by_unit(tables(coded.join(likely, "id", "left_semi")), "key", _ranked(threshold), "id bigint, n_links bigint, other bigint")
    pairs = staged(pairs, "vector-links")

    linked = pairs.groupBy("id").agg(F.sum("n_links").alias("_links"))
    joined = components(pairs.select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = classes.join(linked, "id", "left").join(joined, "id", "left")
    named = named.select(
        "vector", (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    # Vectors without a direction match no class.
    result = rows.join(named, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
