"""Toxic texts, by a learned lexicon that also catches misspelled terms.

Labelled texts give the lexicon: words, and beginnings of words for languages
that build many forms, which occur almost only in toxic texts.  Its terms form
a trie.  Every word of a text runs through the Levenshtein automata of all
terms at once: a state holds the trie nodes that can still be reached and the
edits spent, so most words end after a few letters.

A term counts by its context window: less in quotation marks or next to words
that report speech, more when it addresses somebody.  A logistic model over
these sums gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .near_texts import without_near_copies
from .quality import fit_linear
from .staging import staged

STEM = "*"  # ends a term that stands for all words with that beginning
WINDOW = 6
REPORTING = frozenset("said says called quote quoted word term slur insult wrote".split())
ADDRESSING = frozenset("you your you're du ihr tu vous eres sois".split())
QUOTES = '"“”„«»‘’'

_PIECES = re.compile(rf"[^\W\d_]+(?:[0-9@$!][^\W\d_]+)*|[{QUOTES}]")


class State:
    """Trie nodes that the letters so far can have led to, with the edits spent, and the states that follow."""

    __slots__ = ("nodes", "after", "settled", "value")

    def __init__(self, nodes: frozenset, settled: float | None, value: float):
        self.nodes = nodes
        self.after: dict[str, State] = {}
        self.settled = settled  # what the word counts whatever follows, if that is known
        self.value = value  # what it counts if it ends here


class Lexicon:
    """A trie of terms, searched with a few spelling errors."""

    def __init__(self, terms: tuple[str, ...]):
        self.below: list[dict[str, int]] = [{}]
        self.errors: list[int] = [-1]  # allowed where a term ends, else -1
        self.most: list[int] = [0]  # allowed by any term that goes through the node
        self.stems: set[int] = set()
        for term in terms:
            node, size = 0, len(term)
            allowed = 0 if term.endswith(STEM) or size < 5 else 1 if size < 9 else 2
            self.most[0] = max(self.most[0], allowed)
            for letter in term.rstrip(STEM):
                if letter not in self.below[node]:
                    self.below[node][letter] = len(self.below)
                    self.below.append({})
                    self.errors.append(-1)
                    self.most.append(0)
                node = self.below[node][letter]
                self.most[node] = max(self.most[node], allowed)
            if term.endswith(STEM):
                self.stems.add(node)
            else:
                self.errors[node] = allowed
        self.known: dict[str, float] = {}
        self._forget()

    def _forget(self) -> None:
        """Begin anew with the states, which are worked out as words need them."""
        self.states: dict[frozenset, State] = {}
        self.held = 0  # nodes in all states
        self.start = self._state(self._closed({0: 0}))

    def _state(self, nodes: frozenset) -> State:
        if nodes not in self.states:
            stem = any(spent == 0 and node in self.stems for node, spent in nodes)
            spent = [cost for node, cost in nodes if cost <= self.errors[node]]
            self.states[nodes] = State(nodes, 1.0 if stem else None if nodes else 0.0, 1.0 / (1 + min(spent)) if spent else 0.0)
            self.held += len(nodes) + 1
        return self.states[nodes]

    def _closed(self, state: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out letters of a term."""
        work = list(state.items())
        while work:
            node, spent = work.pop()
            for child in self.below[node].values() if spent < 2 else ():
                if spent < self.most[child] and state.get(child, 3) > spent + 1:
                    state[child] = spent + 1
                    work.append((child, spent + 1))
        return frozenset(state.items())

    def _move(self, state: frozenset, letter: str) -> frozenset:
        reached: dict[int, int] = {}
        for node, spent in state:
            for own, child in self.below[node].items():
                cost = spent + (own != letter)
                if cost <= self.most[child] and cost < reached.get(child, 3):
                    reached[child] = cost
            if spent < self.most[node] and spent + 1 < reached.get(node, 3):
                reached[node] = spent + 1
        return self._closed(reached)

    def match(self, word: str) -> float:
        """1 for a term, less for a misspelled one, 0 for other words."""
        if word not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = self._match(word)
        return self.known[word]

    def _match(self, word: str) -> float:
        if self.held > 1_000_000:
            self._forget()
        state = self.start
        for letter in word:
            if letter not in state.after:
                state.after[letter] = self._state(self._move(state.nodes, letter))
            state = state.after[letter]
            if state.settled is not None:
                return state.settled
        return state.value

    def measures(self, text: str) -> tuple[float, ...]:
        """Sums over the terms of a text: abuse, quoted, misspelled; the densest window; abuse per word."""
        pieces = _PIECES.findall(text.lower())
        if not any(map(self.match, set(pieces))):
            return (0.0,) * 5
        abuse = quoted = misspelled = densest = 0.0
        recent: list[tuple[int, float]] = []
        for at, piece in enumerate(pieces):
            if not (found := self.match(piece)):
                continue
            before, after = pieces[max(0, at - WINDOW) : at], pieces[at + 1 : at + 1 + WINDOW]
            if any(c in QUOTES for c in before) and any(c in QUOTES for c in after) or not REPORTING.isdisjoint(before):
                quoted += found
                continue
            if found < 1:
                misspelled += found
            weight = found * (1 if ADDRESSING.isdisjoint(before + after) else 1.5)
            abuse += weight
            recent = [(i, w) for i, w in recent if at - i <= 4 * WINDOW] + [(at, weight)]
            densest = max(densest, sum(w for _, w in recent))
        return abuse, quoted, misspelled, densest, abuse / len(pieces)


@lru_cache(2)
def _lexicon(terms: tuple[str, ...]) -> Lexicon:
    return Lexicon(terms)


def learn_terms(labelled: DataFrame, least_texts: int = 4) -> tuple[str, ...]:
    """Words and beginnings of words that mark toxic texts, from rows (doc_id, text, toxic).

    A term occurs in almost no other texts, and in so many toxic ones that
    among all terms less than one would do so by chance, ``least_texts`` at
    least.  That number hardly depends on the table's size, so a language with
    few of the texts has terms too.  Near copies count as one text.
    """
    labelled = staged(without_near_copies(labelled), "toxicity-distinct")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    begin = lambda size: F.transform(F.filter("words", lambda w: F.length(w) > size), lambda w: F.concat(F.substring(w, 1, size), F.lit(STEM)))
    terms = F.array_distinct(F.concat("words", *map(begin, (4, 5, 6))))
    rows = labelled.select("toxic", words.alias("words")).select("toxic", F.explode(terms).alias("term"))
    counts = rows.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    counts = staged(counts.where(F.col("n") >= least_texts), "toxicity-terms")
    share = labelled.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return ()
    least = max(least_texts, math.log(counts.count() + 1) / -math.log(share))
    found = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= 0.9 * F.col("n")))
    return tuple(r["term"] for r in found.orderBy(F.desc("toxic"), "term").collect())


def _measured(text: Column, terms: tuple[str, ...]) -> Column:
    @F.arrow_udf("array<float>")
    def measures(texts: pa.Array) -> pa.Array:
        lexicon = _lexicon(terms)
        return pa.array([lexicon.measures(x.as_py() or "") for x in texts], pa.list_(pa.float32()))

    return measures(text)


def _features(measures: np.ndarray) -> np.ndarray:
    return np.log1p(measures * np.array([1, 1, 1, 1, 100])).astype(np.float32)


def fit_toxicity(labelled: DataFrame) -> tuple[tuple[str, ...], np.ndarray]:
    """(terms, weights) learned from rows (doc_id, text, toxic 0 or 1) that fit on the driver as five numbers each."""
    terms = learn_terms(labelled)
    rows = labelled.select(_measured(F.col("text"), terms).alias("m"), F.col("toxic").cast("double").alias("toxic")).toArrow()
    measures = rows["m"].combine_chunks().flatten().to_numpy().reshape(-1, 5) if rows.num_rows else np.zeros((0, 5))
    return terms, fit_linear(_features(measures), rows["toxic"].to_numpy(), rounds=2000, rate=1.0)


def toxic_score(text: Column, model: tuple[tuple[str, ...], np.ndarray]) -> Column:
    """Probability that a text is toxic; null counts as empty."""
    terms, weights = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        lexicon = _lexicon(terms)
        measures = np.array([lexicon.measures(x.as_py() or "") for x in texts]).reshape(-1, 5)
        return pa.array(1 / (1 + np.exp(-(_features(measures) @ weights[:-1] + weights[-1]).astype(float))))

    return score(text)


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    threshold: float = 0.3,
    sample_rows: int = 20_000,
) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on), one row per document.

    ``held_out`` is a condition on doc_id; labels of such rows are never
    learned from.  At most about ``sample_rows`` labelled rows are.  Labels
    that are null are ignored; without any labels every score is even.
    """
    known = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, sample_rows / max(known.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    labelled = docs.where(drawn & ~held_out).select("doc_id", "text").join(known.where(drawn), "doc_id")
    model = fit_toxicity(staged(labelled.select("doc_id", "text", "toxic"), "toxicity-labelled"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxic_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
