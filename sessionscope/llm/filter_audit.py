"""What each of several text filters removes, and how that depends on their order.

Two of the filters look at a text's words.  Their figures come from a sparse
document-term matrix: every shard holds some documents in compressed rows, and a
dictionary of all words gives each word of the corpus one code, so that shards
can be compared and added up.  A row's sum is the length of the document in
words, and its number of entries is how many different words there are.

Filters are named by letters.  Each document's failures are a short text of
such letters, and documents with the same failures behave alike in every order,
so they are counted once before the orders are played through.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

# A: too few words, B: too repetitive, C: too many capitals, D: odd characters, E: copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT = 50  # percent of the words
MOST_CAPITALS = 3  # percent of the characters
ODD_CHARACTERS = r"[#$%&*|]"
SHARD_BYTES = 8_000_000


def _shards(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First and last row of runs of about ``SHARD_BYTES``; a longer text has a shard of its own."""
    ends = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SHARD_BYTES, side="right")))
        yield start, end
        start = end


def _compressed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shard per run of texts."""
    for batch in batches:
        for start, end in _shards(batch["text"]):
            split = pa.compute.ascii_split_whitespace(batch["text"].slice(start, end - start).cast(pa.large_string()).fill_null(""))
            owner, words = pa.compute.list_parent_indices(split), split.flatten()
            whole = pa.compute.not_equal(words, "")  # white space at either end leaves an empty piece
            words = words.filter(whole).dictionary_encode()
            codes = np.array([xxhash.xxh3_64_intdigest(word) for word in words.dictionary.to_pylist()], np.uint64).view(np.int64)
            width = max(len(codes), 1)
            cells, times = np.unique(owner.filter(whole).to_numpy() * width + words.indices.to_numpy(), return_counts=True)
            row_ends = np.searchsorted(cells, np.arange(end - start + 1) * width)
            lists = {
                "rows": batch["row"].slice(start, end - start),
                "row_ends": pa.array(row_ends.astype(np.int32)),
                "places": pa.array((cells % width).astype(np.int32)),
                "times": pa.array(times.astype(np.int32)),
                "words": words.dictionary.cast(pa.string()),
                "codes": pa.array(codes),
            }
            columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists.values()]
            yield pa.RecordBatch.from_arrays(columns, list(lists))


def term_matrix(docs: DataFrame, row: Column, text: Column) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of a corpus, written to the shared folder: (dictionary, shards).

    ``dictionary`` has the columns word and code.  A shard has the arrays ``rows``
    (the value of ``row`` for each document), ``row_ends`` (where each document
    begins and ends in the next two), ``places`` and ``times``, and ``codes``, the codes
    of its words, in which ``places`` count from 0.  Words are runs of
    anything but ASCII white space; null texts have none.

    A code is the word's 64-bit hash, so every shard knows it without asking the
    others.  Should two words share one, they are still two entries of a row.
    """
    texts = docs.select(row.alias("row"), text.alias("text"))
    arrays = "row_ends array<int>, places array<int>, times array<int>, words array<string>, codes array<bigint>"
    shards = staged(texts.mapInArrow(_compressed_rows, f"rows array<{texts.schema['row'].dataType.simpleString()}>, {arrays}"), "matrix-shards")
    used = shards.select(F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("codes").alias("code"))))
    return staged(used.distinct(), "matrix-dictionary"), shards.drop("words")


def word_figures(shards: DataFrame) -> DataFrame:
    """row, n_words and n_distinct of every document of a matrix: row sums and numbers of entries."""

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, row_ends, times in zip(batch["rows"], batch["row_ends"], batch["times"]):
                ends = row_ends.values.to_numpy()
                upto = np.concatenate([[0], np.cumsum(times.values.to_numpy(), dtype=np.int64)])
                yield pa.RecordBatch.from_arrays([rows.values, pa.array(np.diff(upto[ends])), pa.array(np.diff(ends).astype(np.int64))], ["row", "n_words", "n_distinct"])

    kind = shards.schema["rows"].dataType.elementType.simpleString()
    return shards.select("rows", "row_ends", "times").mapInArrow(figures, f"row {kind}, n_words bigint, n_distinct bigint")


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """doc_id, part and fails (the letters of the filters that a document fails), one row per document.

    Null texts count as empty and null parts as the empty string.  Of equal texts
    all but those with the smallest id fail E; a document without an id never does.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = lambda test, letter: F.when(test, letter).otherwise("")
    row = F.struct(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.sha2(text.cast("binary"), 256).alias("digest"),
        F.concat(failed(100 * capitals > MOST_CAPITALS * F.length(text), "C"), failed(text.rlike(ODD_CHARACTERS), "D")).alias("signs"),
    )
    _, shards = term_matrix(docs, row, text)
    facts = staged(word_figures(shards).select("row.*", "n_words", "n_distinct"), "audit-facts")
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    facts = facts.join(first, ["doc_id", "digest"], "left")
    few = failed(F.col("n_words") < LEAST_WORDS, "A")
    repetitive = failed(100 * F.col("n_distinct") < LEAST_DISTINCT * F.col("n_words"), "B")
    copy = failed(F.col("_first").isNull() & F.col("doc_id").isNotNull(), "E")
    return facts.select("doc_id", "part", F.concat(few, repetitive, "signs", copy).alias("fails"))


def play_orders(counts: DataFrame, measures: dict[str, str], filters: str = FILTERS) -> DataFrame:
    """Apply the filters in every order to documents counted by part and ``fails``.

    ``counts`` has a column ``documents`` and those that ``measures`` names by the
    result they give: how many of these documents a step removes.  Returns a row
    for each part, order and step, zeros included.
    """
    orders = F.array(*(F.lit("".join(order)) for order in permutations(filters)))
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    steps = steps.withColumn("_filter", F.expr("substring(filter_order, step, 1)")).withColumn("_before", F.expr("substring(filter_order, 1, step - 1)"))
    fails = F.contains("fails", "_filter")
    gone = F.expr("translate(_before, fails, '') <> _before")
    total = lambda test, of="documents": F.sum(F.when(test, F.col(of)).otherwise(0))
    played = steps.groupBy("part", "filter_order", "step", "_filter").agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(F.col("fails") == F.col("_filter")).alias("unique_fails"),
        *(total(~gone & fails, of).alias(name) for name, of in measures.items()),
    )
    every_order = F.sum("removed").over(Window.partitionBy("part", "_filter"))
    return played.withColumn("shapley", every_order).drop("_filter")


def filter_audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """How many documents of each part every filter keeps and removes, for all orders and steps.

    ``redundant`` documents fail the step's filter but were removed before,
    ``unique_fails`` fail no other one, ``good_lost`` and ``toxic_lost`` are those
    removed that ``labels`` (doc_id, quality, toxic) marks, and ``shapley`` adds up
    what the filter removes over all orders.  A document with several labels is
    good or toxic if one says so.  An empty table gives no rows.
    """
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic"))
    found = failures(docs, id_col, text_col, part_col).join(marked, "doc_id", "left")
    counts = found.groupBy("part", "fails").agg(F.count("*").alias("documents"), F.count_if("_good").alias("good"), F.count_if("_toxic").alias("toxic"))
    return play_orders(counts, {"good_lost": "good", "toxic_lost": "toxic"})
