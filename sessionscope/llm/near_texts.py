"""Near copies of texts: an exact similarity join on sets of word shingles.

Two documents link when 100 * |A and B| >= percent * |A or B|, so more than a
quarter of a set (at 75) can't be missing from its partner.  Four reductions
follow from that; none loses a link:

1. Documents with equal sets count as one class.
2. Shingles are compared on a fixed third of the hash space.  A text with too
   many shingles of its own there links to nothing, so only the other texts are
   shuffled.
3. Of these, rare shingles come first.  The first ones, the prefix, must
   share a shingle with any partner's prefix.  Classes with the same prefix and
   size form a group, and only one member of each posts the prefix.
4. Groups that share a prefix shingle and lie near enough in size are chained,
   not paired, and each chain's members are expanded and verified on their
   sets, in units of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graphs import by_unit, components, spanning_links, with_units
from .shingles import HASH_BITS, mix, shingle_sets, slices
from .staging import staged

SAMPLED = (1 << HASH_BITS) // 3
PART_SHINGLES = 1 << 21  # sampled shingles compared at once
FILTER_BITS = 1 << 27  # most bits of the filter that texts pass before they are shuffled


def _prints(sizes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 63-bit fingerprints of each set; equal sets have equal ones."""
    sets = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.append(True, sets[1:] != sets[:-1])) if len(sets) else []
    made = []
    for salt in (1, 2):
        out = np.zeros(len(sizes), np.uint64)
        if len(sets):
            out[sets[starts]] = np.add.reduceat(mix(hashes.astype(np.uint64) + np.uint64(salt << 60)), starts)
        made.append((out >> np.uint64(1)).astype(np.int64))
    return made[0], made[1]


def shingled(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """doc_id, n_shingles and two fingerprints of the shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch[1]):
                sizes, hashes = shingle_sets(part, width)
                columns = [batch[0].slice(start, len(part)), *map(pa.array, (sizes, *_prints(sizes, hashes)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "print", "print2"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_shingles bigint, print bigint, print2 bigint")


def _packed_samples(texts: DataFrame, width: int, percent: int, parts: int) -> DataFrame:
    """The sampled shingles of each slice of texts, one row per part of the hash space.

    ``shingles`` has the low 32 bits of each hash and ``places`` the text in the
    slice that has it, -1 if several have it.  One more row per slice has each text's
    fingerprint and how many shingles of its own it may have and still link.
    """
    edges = np.arange(parts + 1) * (SAMPLED // parts + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch["text"]):
                sizes, hashes = shingle_sets(part, width)
                prints, firsts = np.unique(_prints(sizes, hashes)[0], return_index=True)
                place = np.full(len(sizes), -1)
                place[firsts] = np.arange(len(firsts))
                place = np.repeat(place, sizes)
                kept = (hashes < SAMPLED) & (place >= 0)
                hashes, place = hashes[kept], place[kept]
                order = np.argsort(hashes)
                hashes, place = hashes[order], place[order]
                first = np.ones(len(hashes), bool)
                first[1:] = hashes[1:] != hashes[:-1]
                place[:-1][~first[1:]] = -1  # of equal hashes all but the last, so the first at least
                hashes, place = hashes[first], place[first]
                cuts = np.append(np.searchsorted(hashes, edges), len(hashes)).astype(np.int32)
                slice_id = int(_prints(np.array([len(prints)]), prints)[0][0])
                n = sizes[firsts]
                columns = [
                    pa.array([*range(parts), slice_id % parts], pa.int32()),
                    pa.array([slice_id] * (parts + 1), pa.int64()),
                    pa.ListArray.from_arrays(cuts, pa.array(hashes.astype(np.uint32).view(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(place.astype(np.int16))),
                    pa.array([None] * parts + [prints], pa.list_(pa.int64())),
                    pa.array([None] * parts + [n - -(-percent * n // 100)], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "slice", "shingles", "places", "prints", "spare"])

    schema = "part int, slice bigint, shingles array<int>, places array<smallint>, prints array<bigint>, spare array<bigint>"
    return texts.mapInArrow(run, schema)


def _own_places(rows: pa.Table) -> pa.Table:
    """For one part of the hash space: the places whose shingle no other text has."""
    rows = rows.combine_chunks()
    shingles, places = (pa.concat_arrays(rows[name].chunks) for name in ("shingles", "places"))
    lengths = pa.compute.list_value_length(places).to_numpy()
    shingles, places = shingles.flatten().to_numpy(), places.flatten().to_numpy()
    order = np.argsort(shingles)
    again = shingles[order[1:]] == shingles[order[:-1]]
    own = places >= 0
    own[order[1:][again]] = own[order[:-1][again]] = False
    upto = np.append(0, np.cumsum(own))[np.append(0, np.cumsum(lengths))]
    found = pa.ListArray.from_arrays(upto.astype(np.int32), pa.array(places[own]))
    return pa.table({"slice": rows["slice"], "places": found, "prints": rows["prints"], "spare": rows["spare"]})


def _lonely_prints(rows: pa.Table) -> pa.Table | None:
    """For one slice: the fingerprints of texts with more shingles of their own than a link allows."""
    named = rows.filter(pa.compute.is_valid(rows["prints"])).slice(0, 1)
    if not named.num_rows:
        return None
    prints, spare = (named[name].combine_chunks().flatten().to_numpy() for name in ("prints", "spare"))
    places = np.concatenate([part.flatten().to_numpy() for part in rows["places"].chunks])
    return pa.table({"print": prints[np.bincount(places, minlength=len(prints)) > spare]})


def _lonely(texts: DataFrame, width: int, percent: int, n_shingles: int) -> DataFrame:
    """Fingerprints of sets that link to no other, by the sampled third of their shingles."""
    parts = n_shingles // 3 // PART_SHINGLES + 1
    alone = {"lo": F.lit(0), "hi": F.lit(0)}
    packed = _packed_samples(texts, width, percent, parts).withColumns(alone)
    own = by_unit(packed, "part", _own_places, "slice bigint, places array<smallint>, prints array<bigint>, spare array<bigint>")
    return by_unit(own.withColumns(alone), "slice", _lonely_prints, "print bigint")


def _passing(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose ``owner`` is in ``wanted``.

    Most others are dropped by a bitmap of bounded size before the join, so they are not shuffled.
    """
    bits = min(FILTER_BITS, 1 << (16 * wanted.count() + 1).bit_length())
    slot = F.pmod(F.xxhash64("owner"), F.lit(bits))
    bucket, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marked = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = texts.join(F.broadcast(marked), bucket == F.col("_bucket"))
    met = met.where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*texts.columns)
    return met.join(wanted.distinct(), "owner")  # Spark would move a semi-join before the bitmap


def _shingle_rows(docs: DataFrame, width: int) -> DataFrame:
    """(owner, n, shingle) for each shingle of (owner, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                sizes, hashes = shingle_sets(part, width)
                owner = np.repeat(batch["owner"].slice(start, len(part)).to_numpy(), sizes)
                n = np.repeat(sizes, sizes).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(n), pa.array(hashes)], ["owner", "n", "shingle"])

    return docs.mapInArrow(run, "owner bigint, n int, shingle bigint")


def _prefixes(percent: int):
    """Per class: its shared shingles, and those of them that lie in its prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            owner = table["owner"].to_numpy()
            cut = int(np.searchsorted(owner, owner[-1])) if len(owner) else 0  # the last class may go on
            held = table.slice(cut)
            if cut:
                yield from made(table.slice(0, cut))
        if held is not None and held.num_rows:
            yield from made(held)

    def made(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        owner, n, shingle, count = (rows[name].to_numpy() for name in ("owner", "n", "shingle", "count"))
        order = np.lexsort((shingle, count, owner))
        once = np.ones(len(order), bool)  # a row that comes twice brings each shingle twice
        once[1:] = (np.diff(owner[order]) != 0) | (np.diff(shingle[order]) != 0)
        order = order[once]
        owner, n, shingle = owner[order], n[order], shingle[order]
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(starts, len(owner)))
        n = n[starts].astype(np.int64)
        own = n - sizes  # shingles that no other class has come first of all
        length = np.minimum(sizes, n - -(-percent * n // 100) + 1 - own)
        found = np.flatnonzero(length > 0)
        parts = [shingle[starts[i] : starts[i] + sizes[i]] for i in found]
        columns = [
            pa.array(owner[starts[found]]),
            pa.array(n[found]),
            pa.array([part[: length[i]] for i, part in zip(found, parts)], pa.list_(pa.int64())),
            pa.array([part.tobytes() for part in parts], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["owner", "n", "prefix", "shared"])

    return run


def _verified(percent: int):
    def work(rows: pa.Table) -> pa.Table | None:
        if rows.num_rows < 2:
            return None
        owner, n = rows["owner"].to_numpy(), rows["n"].to_numpy()
        sets = [np.frombuffer(x.as_py(), np.int64) for x in rows["shared"]]
        lengths = np.array([len(x) for x in sets])
        starts = np.cumsum(lengths) - lengths
        names, codes = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(names), np.int64)

        def linked(row: int, others: np.ndarray) -> np.ndarray:
            own = codes[starts[row] : starts[row] + lengths[row]]
            marked[own] = 1
            sizes = lengths[others]
            upto = np.cumsum(sizes)
            at = np.arange(upto[-1]) + np.repeat(starts[others] - upto + sizes, sizes)
            both = np.add.reduceat(marked[codes[at]], upto - sizes)
            marked[own] = 0
            return 100 * both >= percent * (n[row] + n[others] - both)

        a, b = spanning_links(len(owner), linked)
        return pa.table({"a": owner[a], "b": owner[b]}) if a else None

    return work


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 75,
    block_rows: int = 4000,
) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that links lead to, of every document.

    A text shorter than ``width`` words is one shingle.  Null and blank texts
    have no shingles and link with nothing, not even with each other.
    """
    sets = staged(shingled(docs, id_col, text_col, width), "near-sets")
    same = ["n_shingles", "print", "print2"]
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("owner"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("owner"), F.col(text_col).cast("string").alias("text"))

    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    lonely = _lonely(texts.select("text"), width, percent, total)
    likely = staged(classes.join(lonely, "print", "left_anti").select("owner"), "near-likely")

    rows = _shingle_rows(_passing(texts, likely), width)
    shared = rows.withColumn("count", F.count("*").over(Window.partitionBy("shingle"))).where("count > 1")
    shared = shared.repartition("owner").sortWithinPartitions("owner")
    kept = staged(shared.mapInArrow(_prefixes(percent), "owner bigint, n bigint, prefix array<bigint>, shared binary"), "near-prefixes")

    groups = kept.groupBy("n", "prefix").agg(F.min("owner").alias("group"))
    # Sizes within the threshold lie in the same or the next step of this scale.
    step = F.floor(F.log(F.col("n")) / float(np.log(100 / percent)) + 1e-9)
    posted = groups.select("group", step.alias("step"), F.explode("prefix").alias("shingle"))
    posted = posted.withColumn("step", F.explode(F.array("step", F.col("step") + 1)))
    first = posted.groupBy("shingle", "step").agg(F.min("group").alias("b"), F.max("group").alias("_last")).where("b < _last")
    chained = posted.join(first, ["shingle", "step"]).select(F.col("group").alias("a"), "b")
    chains = components(chained)
    members = kept.join(groups, ["n", "prefix"]).join(chains.withColumnRenamed("id", "group"), "group", "left")
    members = members.select(F.coalesce("component_id", "group").alias("chain"), "owner", "n", "shared")
    units = with_units(members, "chain", "owner", block_rows)
    links = by_unit(units, "chain", _verified(percent), "a bigint, b bigint")

    found = components(links).withColumnRenamed("id", "owner")
    named = classes.join(found, "owner", "left").select(*same, F.coalesce("component_id", "owner").alias("component_id"))
    return sets.join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The document of smallest id from each component of near copies; all columns stay."""
    kept = near_copies(docs, id_col, text_col, **options).where("doc_id = component_id")
    return docs.join(kept.select(F.col("doc_id").alias(id_col)), id_col, "left_semi")
