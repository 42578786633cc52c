"""Exact copies of texts, found by Grace hash tables that compare whole contents.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space; null counts as empty.

Every task first reduces its own rows to one per distinct text, so a text that
fills a third of the corpus travels at most once per task.  The distinct texts
are then dealt by hash and reduced again.  In both steps a task keeps distinct
texts in an open-addressing table; when they outgrow ``table_bytes`` they and
the rest of the rows go to spill files by further bits of their hash, and each
file is treated the same way.  Spill files are unnamed temporary files of the
task: a lost executor loses nothing but the tasks it was running.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FANOUT_BITS = 4

Group = tuple[bytes, int, int]  # content, smallest id, rows


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    runs = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"  # all but single spaces
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


class ContentTable:
    """Open addressing with linear probing; an entry matches only if its whole content does."""

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.groups: list[list] = []
        self.bytes = 0

    def _slot(self, key: int, content: bytes | None) -> int:
        at = key & (len(self.slots) - 1)
        while (entry := self.slots[at]) >= 0:
            if content is not None and self.hashes[entry] == key and self.groups[entry][0] == content:
                break
            at = (at + 1) & (len(self.slots) - 1)
        return at

    def add(self, key: int, content: bytes, smallest: int, rows: int) -> None:
        at = self._slot(key, content)
        if self.slots[at] >= 0:
            group = self.groups[self.slots[at]]
            group[1] = min(group[1], smallest)
            group[2] += rows
            return
        self.slots[at] = len(self.groups)
        self.hashes.append(key)
        self.groups.append([content, smallest, rows])
        self.bytes += len(content) + 200
        if 2 * len(self.groups) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for entry, key in enumerate(self.hashes):
                self.slots[self._slot(key, None)] = entry


def grouped(rows: Iterable[Group], table_bytes: int, level: int = 0) -> Iterator[Group]:
    """Merge rows of equal content, spilling to files whenever a table outgrows its memory."""
    table, files = ContentTable(), []
    seed = level // 8  # a 64-bit hash serves eight levels with bits to spare for the table

    def spill(key: int, group: Iterable) -> None:
        pickle.dump(tuple(group), files[key >> (60 - FANOUT_BITS * (level % 8)) & (1 << FANOUT_BITS) - 1], 5)

    for row in rows:
        key = xxhash.xxh3_64_intdigest(row[0], seed)
        if files:
            spill(key, row)
            continue
        table.add(key, *row)
        if table.bytes > table_bytes and len(table.groups) > 1:
            files = [tempfile.TemporaryFile() for _ in range(1 << FANOUT_BITS)]
            for key, group in zip(table.hashes, table.groups):
                spill(key, group)
            table = ContentTable()
    yield from map(tuple, table.groups)
    while files:
        with files.pop() as file:
            file.seek(0)
            yield from grouped(_stored(file), table_bytes, level + 1)


def _stored(file) -> Iterator[Group]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _merge(table_bytes: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        content, smallest, sizes, held = [], [], [], 0
        for group in grouped(rows, table_bytes):
            content.append(group[0])
            smallest.append(group[1])
            sizes.append(group[2])
            held += len(group[0])
            if held > 4_000_000:
                yield _batch(content, smallest, sizes)
                content, smallest, sizes, held = [], [], [], 0
        if content:
            yield _batch(content, smallest, sizes)

    return merge


def _batch(content: list, smallest: list, sizes: list) -> pa.RecordBatch:
    columns = [pa.array(content, pa.binary()), pa.array(smallest, pa.int64()), pa.array(sizes, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["content", "keep_id", "group_size"])


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = 64 << 20) -> DataFrame:
    """One row per distinct text: content (binary), keep_id (smallest id), group_size."""
    schema = "content binary, keep_id bigint, group_size bigint"
    rows = docs.select(
        normalised(F.col(text_col)).cast("binary").alias("content"),
        F.col(id_col).cast("bigint").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
    )
    own = rows.mapInArrow(_merge(table_bytes), schema)
    return own.repartition(F.xxhash64("content")).mapInArrow(_merge(table_bytes), schema)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = 64 << 20) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the smallest id is kept.  Null and empty texts
    are equal.  Ids must be unique; an empty table gives an empty result.
    """
    groups = distinct_texts(docs, id_col, text_col, table_bytes).select(
        F.unhex(F.sha2("content", 256)).alias("_digest"), "keep_id", "group_size"
    )
    members = docs.select(
        F.col(id_col).alias("doc_id"), F.unhex(F.sha2(normalised(F.col(text_col)).cast("binary"), 256)).alias("_digest")
    )
    return members.join(groups, "_digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose text no document with a smaller id has; all columns stay."""
    kept = distinct_texts(docs, id_col, text_col).select(F.col("keep_id").alias(id_col))
    return docs.join(kept, id_col, "left_semi")
