"""Text quality from weak labels.

Seven simple labellers vote on every text: fit, unfit or no opinion.  They
overlap and err, so expectation-maximisation estimates how often each votes
what for fit and unfit texts, from the counts of all vote patterns among the
distinct texts of the corpus.  That gives each pattern a probability of being unfit.  These
probabilities train a linear scorer on hashed features of the words, their
shapes and their repetition, which also judges texts on which no labeller has
an opinion.  It learns from the opening words of each text as well, and so how
little a short text shows.  Text that isn't made of words, such as encoded data
or lines of marks, is told by its characters.  No hand-made labels are used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shingles import mix, slices, words_of

N_FEATURES = 1024
PATTERNS = 3**7
LEAST_WORDS = 25  # shorter texts show too little for the labellers
OPENING_WORDS = 24
LONGEST_WORD = 40  # bytes; longer runs of ASCII characters are data

# Votes: (measure, fit up to, unfit from), where unfit is the higher side.
LABELLERS = (
    ("marks", 0.08, 0.15),  # share of characters that are neither letters, digits nor spaces
    ("capitals", 0.15, 0.5),  # share of letters A to Z among letters of either case
    ("repeated", 0.03, 0.2),  # share of words equal to the word before
    ("recurring", 0.06, 0.2),  # share of words equal to the one before the last
    ("bare", 0.1, 0.2),  # share of words without any letter or digit
    ("marked", 0.25, 0.6),  # share of words that end in a mark
    ("same_length", 0.35, 0.6),  # share of words as long as the word before
)


def _classes() -> np.ndarray:
    """Kind of each byte: 0 mark, 1 a to z or part of a letter beyond ASCII, 2 A to Z, 3 digit."""
    kinds = np.zeros(256, np.int64)
    kinds[97:123] = kinds[128:] = 1
    kinds[65:91] = 2
    kinds[48:58] = 3
    return kinds


_KIND = _classes()


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def wordless(texts: pa.Array) -> np.ndarray:
    """Share of each text's characters, in bytes, that are marks or belong to ASCII runs too long for a word."""
    words = words_of(texts)
    raw, after = words.raw, np.append(words.raw[1:], np.uint8(0))
    mark = _KIND[raw] == 0
    # Beyond ASCII, marks and symbols are U+0080 to U+00BF, of two bytes, and U+2000 to U+2BFF, of three.
    two, three = np.flatnonzero(raw == 0xC2), np.flatnonzero((raw == 0xE2) & (after < 0xB0))
    mark[np.concatenate([two, two + 1, three, three + 1, three + 2])] = True
    at = np.repeat(np.arange(len(words.lengths)), words.lengths)
    count = lambda chosen: np.bincount(at[chosen], minlength=len(words.lengths))
    data = (words.lengths > LONGEST_WORD) & (count(raw >= 128) == 0)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    total = lambda row: np.bincount(owner, weights=row, minlength=len(texts))
    return total(np.where(data, words.lengths, count(mark))) / (total(words.lengths) + 2)  # one mark alone shows little


def measures_and_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(labellers' measures per text, words per text, hashed features per text)."""
    words = words_of(texts)
    n, owner = words.counts, np.repeat(np.arange(len(texts)), words.counts)
    kind, at = _KIND[words.raw], np.repeat(np.arange(len(words.lengths)), words.lengths)
    per_word = np.stack([np.bincount(at[kind == k], minlength=len(words.lengths)) for k in range(4)]) if len(at) else np.zeros((4, 0), int)
    ends = words.raw[np.cumsum(words.lengths) - 1] if len(at) else words.raw

    # A word's shape: its kinds of characters, runs as one, and marks as they are.
    sign = np.where(kind == 0, words.raw, kind)
    turns = np.append(True, (sign[1:] != sign[:-1]) | (at[1:] != at[:-1])) if len(at) else np.zeros(0, bool)
    place = np.cumsum(turns) - 1
    place = place - np.repeat(place[np.cumsum(words.lengths) - words.lengths], words.lengths) if len(at) else place
    parts = mix(sign[turns].astype(np.uint64) + (np.minimum(place[turns], 6).astype(np.uint64) << np.uint64(8)) + np.uint64(1))
    shape = np.add.reduceat(parts, np.flatnonzero(np.diff(at[turns], prepend=-1))) if len(at) else np.zeros(0, np.uint64)

    def alike(values: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words equal the one ``apart`` words before in the same text, and how many of each text do."""
        found = np.flatnonzero((values[apart:] == values[:-apart]) & (owner[apart:] == owner[:-apart])) + apart
        return found, np.bincount(owner[found], minlength=len(n))

    again, repeated = alike(words.hashes, 1)
    total = lambda row: np.bincount(owner, weights=row, minlength=len(n))
    letters, digits, marks = total(per_word[1] + per_word[2]), total(per_word[3]), total(per_word[0])
    measures = np.stack(
        [
            _share(marks, letters + digits + marks),
            _share(total(per_word[2]), letters),
            _share(repeated, n - 1),
            _share(alike(words.hashes, 2)[1], n - 2),
            _share(total(per_word[1:].sum(axis=0) == 0), n),
            _share(total(_KIND[ends] == 0), n),
            _share(alike(words.lengths, 1)[1], n - 1),
        ],
        axis=1,
    )
    keys = [words.hashes, shape, mix(shape[again] + np.uint64(7))]
    owners = [owner, owner, owner[again]]
    cells = np.concatenate([o * N_FEATURES + (mix(k + np.uint64(i)) % np.uint64(N_FEATURES)).astype(np.int64) for i, (k, o) in enumerate(zip(keys, owners))])
    features = np.bincount(cells, minlength=len(n) * N_FEATURES).reshape(len(n), N_FEATURES).astype(np.float32)
    return measures, n, features / np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1)


def votes(measures: np.ndarray, n_words: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """One number per text for what the labellers say: base-3 digits 0 fit, 1 no opinion, 2 unfit.

    Short texts show too little for any opinion.
    """
    fit = measures <= np.array([x[1] for x in LABELLERS])
    unfit = measures >= np.array([x[2] for x in LABELLERS])
    digits = np.where((n_words < least_words)[:, None], 1, np.where(unfit, 2, np.where(fit, 0, 1)))
    return digits @ 3 ** np.arange(len(LABELLERS))


def unfit_chances(counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """For each vote pattern the probability of an unfit text, from how often patterns occur."""
    digits = np.arange(PATTERNS)[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    # Each labeller knows one fault, so at first a single vote for unfit outweighs the others.
    chance = np.where((digits == 2).any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        weights = np.stack([counts * (1 - chance), counts * chance])
        share = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        rates = np.stack([[(weights * (digits[:, j] == v)).sum(axis=1) + 0.1 for v in range(3)] for j in range(len(LABELLERS))])
        rates /= rates.sum(axis=1, keepdims=True)
        likely = np.log(share) + sum(np.log(rates[j])[digits[:, j]] for j in range(len(LABELLERS)))
        chance = 1 / (1 + np.exp(np.clip(likely[:, 0] - likely[:, 1], -50, 50)))
    return np.where((digits == 1).all(axis=1), 0.0, chance)  # without any opinion a text counts as fit


def fit_linear(features: np.ndarray, chances: np.ndarray, rounds: int = 300, rate: float = 20.0, decay: float = 1e-5) -> np.ndarray:
    """Weights, the constant last, of a logistic scorer for probabilistic labels."""
    weights = np.zeros(features.shape[1] + 1, np.float32)
    for _ in range(rounds if len(features) else 0):
        off = (1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1]))) - chances).astype(np.float32)
        weights[:-1] -= rate * (off @ features / len(off) + decay * weights[:-1])
        weights[-1] -= rate / 10 * off.mean()
    return weights


def opening(text: str) -> str:
    """The first words of a text, 1 to ``OPENING_WORDS`` of them depending on its length."""
    n = 1 + len(text) % OPENING_WORDS
    return " ".join(text.split(None, n)[:n])


def fit_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = 10_000) -> np.ndarray:
    """Train the scorer: vote patterns over all distinct texts, the linear part on about ``sample_rows`` of them.

    Copies count once.  Texts of under ``LEAST_WORDS`` words, null ones among them, don't count.
    """
    enough = F.col("text").rlike(rf"^\s*+(?:\S++\s++){{{LEAST_WORDS - 1}}}\S")
    text = docs.select(F.col(text_col).cast("string").alias("text")).where(enough)
    text = text.select(F.xxhash64("text").alias("key"), "text")

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                measures, n, _ = measures_and_features(part)
                yield pa.RecordBatch.from_arrays([batch["key"].slice(start, len(part)), pa.array(votes(measures, n))], ["key", "pattern"])

    counts = np.zeros(PATTERNS)
    found = text.mapInArrow(patterns, "key bigint, pattern bigint").distinct()
    for pattern, n in found.groupBy("pattern").agg(F.count("*")).collect():  # at most 3^7 rows
        counts[pattern] = n
    chances = unfit_chances(counts)
    share = min(1.0, sample_rows / max(counts.sum(), 1))
    sample = text.where(F.pmod("key", F.lit(1 << 40)) < share * (1 << 40)).dropDuplicates(["key"]).select("text")

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch[0]):
                measures, n, features = measures_and_features(part)
                openings = measures_and_features(pa.array(map(opening, part.to_pylist()), pa.string()))[2]
                for found in (features, openings):
                    rows = [pa.array(votes(measures, n)), pa.array([x.tobytes() for x in found.astype(np.float16)], pa.binary())]
                    yield pa.RecordBatch.from_arrays(rows, ["pattern", "features"])

    rows = sample.mapInArrow(examples, "pattern bigint, features binary").toArrow()
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float16).reshape(-1, N_FEATURES)
    # Examples without any feature are fit, so that a text has to show something to be rejected.
    blank = np.zeros(1 + len(features) // 20)
    features = np.concatenate([features.astype(np.float32), np.zeros((len(blank), N_FEATURES), np.float32)])
    return fit_linear(features, np.concatenate([chances[rows["pattern"].to_numpy()], blank]))


def unfit_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is unfit for training; 0 for one without words.

    The share that isn't made of words counts by its cube, so that a long key
    or address in a short text doesn't reject it.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for _, part in slices(texts):
            _, n, features = measures_and_features(part)
            learned = 1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1]).astype(float)))
            found.append(np.where(n > 0, np.maximum(learned, wordless(part) ** 3), 0.0))
        return pa.array(np.concatenate(found))

    return score(text.cast("string"))


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5, sample_rows: int = 10_000) -> DataFrame:
    """doc_id, score (0 fit to 1 unfit) and kept, one row per document."""
    score = unfit_score(F.col(text_col), fit_quality(docs, text_col, sample_rows))
    return docs.select(F.col(id_col).alias("doc_id"), score.alias("score")).withColumn("kept", F.col("score") < threshold)


def fit_documents(docs: DataFrame, text_col: str = "text", threshold: float = 0.5, sample_rows: int = 10_000) -> DataFrame:
    """The documents that the scorer finds fit; all columns stay."""
    return docs.where(unfit_score(F.col(text_col), fit_quality(docs, text_col, sample_rows)) < threshold)
