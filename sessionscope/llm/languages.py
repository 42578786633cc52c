"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed runs of two to four bytes within its words,
weighted by how rare each run is among all labelled texts.  The vectors of each
language are clustered, since one language can hold quite different kinds of
text, and a text belongs to the language of the centroid with the greatest
cosine.  A text that lies further from its centroid than nearly all examples of
its length did is rejected: it is probably in none of the learned languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shingles import mix, slices

N_FEATURES = 4096
UNKNOWN = "und"
LEAST_SPREAD = 0.03  # of cosines, where examples are few
LENGTHS = 16  # classes of length: 1 byte, 2 to 3, 4 to 7 and so on

_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


def run_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(damped counts of hashed runs per text, letters per text in bytes); case doesn't matter."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pa.compute.binary_join_element_wise(space, pa.compute.utf8_lower(texts.cast(pa.large_string()).fill_null("")), space, nothing)
    ends = np.cumsum(pa.compute.binary_length(texts).to_numpy())
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[: ends[-1]]
    letter = _LETTER[raw]
    # A word with one space on each side; other spaces and marks are left out.
    beside = np.zeros(len(raw), bool)
    beside[1:] = letter[:-1]
    used = np.flatnonzero(letter | beside | np.append(letter[1:], False))
    owner = np.searchsorted(ends, used, side="right")
    code = np.where(letter[used], raw[used], 32).astype(np.uint64)
    cells = []
    run = code
    for width in (2, 3, 4):
        run = run[:-1] << np.uint64(8) | code[width - 1 :]
        whole = (owner[width - 1 :] == owner[: len(run)]) & (used[width - 1 :] - used[: len(run)] == width - 1)
        # A space within a run would join two words.
        for inner in range(1, width - 1):
            whole &= code[inner : inner + len(run)] != 32
        cells.append(owner[: len(run)][whole] * N_FEATURES + (mix(run[whole]) % np.uint64(N_FEATURES)).astype(np.int64))
    counts = np.bincount(np.concatenate(cells), minlength=len(texts) * N_FEATURES).reshape(len(texts), N_FEATURES)
    return np.log1p(counts).astype(np.float32), np.bincount(owner[letter[used]], minlength=len(texts))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def clustered(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors by cosine; each starts at the vector furthest from those before."""
    centres = unit(vectors.mean(axis=0, keepdims=True))
    chosen = [int(np.argmax(vectors @ centres[0]))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centres = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = unit(np.stack([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)]))
    return centres


@dataclass
class LanguageModel:
    """Languages by centroid, the centroids, each feature's weight, and the least cosine by language and length."""

    languages: np.ndarray
    centres: np.ndarray
    weights: np.ndarray
    floors: np.ndarray


def _length_class(letters: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(letters, 1)).astype(int), LENGTHS - 1)


def opening(text: str) -> str:
    """The beginning of a text, 8 to 255 characters depending on its length."""
    return text[: 2 ** (3 + len(text) % 5) + len(text) % 128]


def fit_languages(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", sample_rows: int = 1000, centroids: int = 4, tolerance: float = 4.0
) -> LanguageModel:
    """Learn from the rows that have a language and a text.

    Feature weights come from all of them.  The centroids of a language come from
    about ``sample_rows`` of its distinct texts and their openings.  The least
    cosine it accepts lies ``tolerance`` standard deviations below the mean of the
    examples of a length.
    """
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    known = known.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("key", F.xxhash64("text"))

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(N_FEATURES, np.int64), 0
        for batch in batches:
            for _, part in slices(batch["text"]):
                total += (run_counts(part)[0] > 0).sum(axis=0)
                n += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(N_FEATURES + 1)), pa.array(np.append(total, n))], ["feature", "n"])

    found = known.select("text").mapInArrow(holding, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n"))
    n = np.zeros(N_FEATURES + 1)
    for feature, texts in found.collect():  # a row per feature
        n[feature] = texts
    weights = np.log((1 + n[-1]) / (1 + n[:-1])).astype(np.float32) + np.float32(0.1)

    # A row per language; the sample is taken while reading, so no other text leaves its task.
    sizes = known.select("lang", "key").distinct().groupBy("lang").agg(F.count("*")).collect()
    if not sizes:
        return LanguageModel(np.zeros(0, object), np.zeros((0, N_FEATURES), np.float32), weights, np.zeros((0, LENGTHS)))
    distinct_texts = F.create_map(*(F.lit(value) for row in sizes for value in row))[F.col("lang")]
    sample = known.where(F.pmod("key", F.lit(1 << 30)) * distinct_texts < sample_rows * (1 << 30)).dropDuplicates(["lang", "key"])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                for texts in (part, pa.array(map(opening, part.to_pylist()), pa.string())):
                    counts, letters = run_counts(texts)
                    vectors = pa.array([x.tobytes() for x in unit(counts * weights).astype(np.float16)], pa.binary())
                    yield pa.RecordBatch.from_arrays([batch["lang"].slice(start, len(part)), vectors, pa.array(letters)], ["lang", "vector", "letters"])

    def centres(rows: pa.Table) -> pa.Table:
        rows = rows.filter(pa.compute.greater(rows["letters"], 0))
        vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float16).reshape(-1, N_FEATURES).astype(np.float32)
        order = np.lexsort(vectors[:, :8].T)  # the same centroids whatever order the rows come in
        vectors, size = vectors[order], _length_class(rows["letters"].to_numpy()[order])
        made = clustered(vectors, centroids)
        near = (vectors @ made.T).max(axis=1)
        groups = [near[size == i].astype(float) for i in range(LENGTHS)]
        floors = [float(x.mean() - tolerance * max(x.std(), LEAST_SPREAD)) if len(x) else 0.0 for x in groups]
        names = [rows["lang"][0].as_py()] * len(made)
        return pa.table({"lang": names, "centre": [x.tobytes() for x in made], "floors": [floors] * len(made)})

    vectors = sample.select("lang", "text").mapInArrow(examples, "lang string, vector binary, letters bigint")
    # A few centroids for each language.
    rows = vectors.groupBy("lang").applyInArrow(centres, "lang string, centre binary, floors array<double>").collect()
    rows.sort(key=lambda r: (r.lang, r.centre))
    return LanguageModel(
        np.array([r.lang for r in rows], object),
        np.frombuffer(b"".join(r.centre for r in rows), np.float32).reshape(-1, N_FEATURES),
        weights,
        np.array([r.floors for r in rows]).reshape(-1, LENGTHS),
    )


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of lang, score (cosine to the nearest centroid, 0 to 1) and accepted.

    Null texts, texts without a letter, and any text if nothing was learned,
    have lang ``und``, score 0 and accepted false.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        m = shared.value
        names, scores, accepted = [], [np.zeros(0)], [np.zeros(0, bool)]
        for _, part in slices(texts):
            counts, letters = run_counts(part)
            near = unit(counts * m.weights) @ m.centres.T
            best = near.argmax(axis=1)
            score = near[np.arange(len(part)), best].clip(0, 1).astype(float)
            names += m.languages[best].tolist()
            scores.append(score)
            accepted.append(score >= m.floors[best, _length_class(letters)])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(accepted))], ["lang", "score", "accepted"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not len(model.languages):
        return unknown
    return F.when(text.rlike(r"\p{L}"), nearest(text.cast("string"))).otherwise(unknown)


def languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", **options) -> DataFrame:
    """doc_id, lang, score and accepted, one row per document; learned from the rows that ``learn_from`` selects."""
    model = fit_languages(docs.where(learn_from), lang_col, text_col, **options)
    return docs.select(F.col(id_col).alias("doc_id"), language(F.col(text_col), model).alias("_found")).select("doc_id", "_found.*")
