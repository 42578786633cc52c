"""Exact top-k search of a corpus for many queries, one term at a time.

Documents are scored by a saturating term frequency, damped for long texts,
times the rarity of each term (all in whole numbers, so results are the same
on every machine).  The corpus is read once: each document keeps how often it
holds the terms that any query asks for.

Scoring takes blocks of documents.  For each query it goes through the terms
from rare to common and adds to one accumulator per document.  What the terms
ahead can still add is known, so once that is less than the k-th best partial
score no document without an accumulator can come among the best: from there
on, the long lists of common terms only update the accumulators that exist.
Every task hands over its k best per query, and the best of these are the result.

Queries are taken in blocks of about ``block_terms`` terms, the only data that
every task receives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shingles import slices, words_of
from .staging import staged

LENGTH_SHARE = 75  # percent of the damping that depends on a document's length
BLOCK_POSTINGS = 2_000_000

# Terms are runs of digits, letters A to Z and anything beyond ASCII.
_APART = np.ones(256, bool)
_APART[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, term, times): the hashed terms of each query with their repeats."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                found = words_of(part, _APART)
                owner = pa.array(np.repeat(np.arange(start, start + len(part)), found.counts))
                yield pa.RecordBatch.from_arrays([batch["item_id"].take(owner), pa.array(found.hashes.view(np.int64))], ["item_id", "term"])

    texts = queries.select(F.col(id_col).alias("item_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["item_id"].dataType.simpleString()
    return texts.mapInArrow(terms, f"item_id {kind}, term bigint").groupBy("item_id", "term").agg(F.count("*").alias("times"))


def term_counts(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_terms (all terms with repeats), and the places in ``vocabulary`` and repeats of those it holds."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for start, part in slices(batch["text"]):
                found = words_of(part, _APART)
                hashes = found.hashes.view(np.int64)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                cells = np.repeat(np.arange(len(part)), found.counts) * len(known) + place
                cells, times = np.unique(cells[known[place] == hashes], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(len(part) + 1) * len(known)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (cells % len(known), times)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(part)), pa.array(found.counts), *lists], ["doc_id", "n_terms", "terms", "times"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id bigint, n_terms bigint, terms array<int>, times array<int>")


@dataclass
class Query:
    """A query's terms from rare to common, with weight times repeats, and its best documents so far."""

    terms: np.ndarray
    factors: np.ndarray
    scores: np.ndarray
    docs: np.ndarray


class Postings:
    """A block of documents by term: which rows hold it, and what it is worth in each."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, worth: np.ndarray, n_terms: int):
        order = np.argsort(terms, kind="stable")  # rows stay in order within a term
        self.rows, self.worth = rows[order], worth[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        held = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(n_terms, np.int64)
        if len(held):
            self.most[held] = np.maximum.reduceat(self.worth, self.starts[held])

    def scores(self, query: Query, n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of the documents that kept an accumulator; the block's k best are among them."""
        held = self.most[query.terms] > 0
        terms, factors = query.terms[held], query.factors[held]
        # What a document without an accumulator can reach from each term on.
        ahead = np.cumsum((factors * self.most[terms])[::-1])[::-1]
        total = np.zeros(n_docs, np.int64)
        least = query.scores[-1] if len(query.scores) == k else 0
        kept = None
        for i, term in enumerate(terms):
            rows = self.rows[self.starts[term] : self.starts[term + 1]]
            worth = self.worth[self.starts[term] : self.starts[term + 1]]
            if kept is None and ahead[i] < max(least, ahead[0] - ahead[i]):
                created = np.flatnonzero(total)
                if ahead[i] >= least and len(created) >= k:
                    least = max(least, np.partition(total[created], -k)[-k])
                if ahead[i] < least:
                    kept = created
            if kept is None:
                total[rows] += factors[i] * worth
            else:
                at = np.minimum(np.searchsorted(rows, kept), len(rows) - 1)
                hit = rows[at] == kept
                total[kept[hit]] += factors[i] * worth[at[hit]]
        kept = np.flatnonzero(total) if kept is None else kept
        return kept, total[kept]


def _best(scores: np.ndarray, docs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        likely = scores >= np.partition(scores, -k)[-k]
        scores, docs = scores[likely], docs[likely]
    order = np.lexsort([docs, -scores])[:k]
    return scores[order], docs[order]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Documents in blocks of about ``BLOCK_POSTINGS`` postings, so that neither memory nor the number of blocks runs away."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pa.compute.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + BLOCK_POSTINGS - size, side="right")))
            held.append(batch.slice(start, end - start))
            size += int(ends[end - 1] - before)
            start = end
            if size >= BLOCK_POSTINGS or start < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search_block(docs: DataFrame, asked: pa.Table, kind: str, id_col: str, text_col: str, k: int) -> DataFrame:
    """The best documents of every task for one block of queries, whose ids are of type ``kind``."""
    spark = docs.sparkSession
    vocabulary, places = np.unique(asked["term"].to_numpy(), return_inverse=True)
    counts = staged(term_counts(docs, vocabulary, id_col, text_col), "search-counts")
    n_docs, total = counts.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    per_term = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()  # a row per term asked for
    holding[per_term["term"].to_numpy()] = per_term["n"].to_numpy()
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)

    items = asked["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    number, times = items.indices.to_numpy(), asked["times"].to_numpy()
    order = np.lexsort([places, -weights[places], number])
    cuts = np.searchsorted(number[order], np.arange(len(items.dictionary) + 1))
    queries = [(places[part], (weights[places] * times)[part]) for part in (order[a:b] for a, b in zip(cuts, cuts[1:]))]
    shared = spark.sparkContext.broadcast((items.dictionary, queries))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, asked_for = shared.value
        none = np.zeros(0, np.int64)
        held = [Query(terms, factors, none, none) for terms, factors in asked_for]
        for block in _blocks(batches):
            ids, length = block["doc_id"].to_numpy(), block["n_terms"].to_numpy()
            lists = block["terms"].combine_chunks()
            rows = np.repeat(np.arange(len(ids)), pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))
            often = block["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            damping = 100 - LENGTH_SHARE + LENGTH_SHARE * length * n_docs // max(total, 1)
            worth = 1_000_000_000 * often // (1000 * often + 8 * damping[rows])
            postings = Postings(rows, lists.flatten().to_numpy(), worth, len(vocabulary))
            for query in held:
                found, scores = postings.scores(query, len(ids), k)
                query.scores, query.docs = _best(np.concatenate([query.scores, scores]), np.concatenate([query.docs, ids[found]]), k)
        number = np.repeat(np.arange(len(held)), [len(q.scores) for q in held])
        columns = [pa.array(np.concatenate([none, *(getattr(q, part) for q in held)])) for part in ("docs", "scores")]
        yield pa.RecordBatch.from_arrays([names.take(pa.array(number)), *columns], ["item_id", "doc_id", "score"])

    return counts.where("doc_id is not null and size(terms) > 0").mapInArrow(best, f"item_id {kind}, doc_id bigint, score bigint")


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    block_terms: int = 1_000_000,
) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of each query's ``k`` best documents with a score above 0.

    Equal scores rank by doc_id.  Null and empty texts have no terms: such
    documents are never found and such queries find nothing.  Documents without
    an id count in the statistics but aren't ranked.  Query rows that share an
    id, null included, are one query with the terms of all.
    """
    asked = staged(query_terms(queries, query_id_col, query_text_col), "search-queries")
    kind = asked.schema["item_id"].dataType.simpleString()
    blocks = 1 + asked.count() // block_terms
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            found = found.unionByName(_search_block(docs, part, kind, id_col, text_col, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
