"""Ranked search, languages and the filter audit on made-up rows, against plain versions."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import functions as F

import sessionscope.llm
from sessionscope.llm import queries as corpus
from sessionscope.llm import ranked_search as search
from sessionscope.llm.filter_audit import failures, filter_audit, term_matrix
from sessionscope.llm.languages import languages
from sessionscope.llm.ranked_search import ranked_search


def plain_search(docs, queries, k):
    """Every document scored for every query."""

    def terms(text):
        return Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    held = {i: found for i, text in docs if (found := terms(text))}
    n, total = len(held), sum(sum(x.values()) for x in held.values())
    holding = Counter(t for x in held.values() for t in x)
    rows = set()
    for item, text in queries:
        scores = []
        for i, found in held.items():
            damping = 25 + 75 * sum(found.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))  # noqa: B023, E731
            score = sum(often * weight(t) * (10**9 * found[t] // (1000 * found[t] + 8 * damping)) for t, often in terms(text).items() if t in found)
            scores.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score}
    return rows


def test_search_equals_scoring_every_document(spark, docs, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "été", "Ärger-x", "K9"]
    text = lambda most: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(most)))
    rows = [(i, text(80)) for i in range(400)]
    rows += [(i + 400, rows[i][1]) for i in range(30)] + [(1000, None), (1001, ""), (1002, "... !"), (1003, "w1 " * 30_000)]
    asked = [(f"q{i}", text(12)) for i in range(25)] + [("none", None), ("unknown", "zzz"), ("marks", "?!"), (None, "w3 W3 w40")]
    queries = spark.createDataFrame(asked, "item_id string, text string")
    want = plain_search(rows, asked, 5)
    assert {tuple(r) for r in ranked_search(docs(rows), queries, k=5).collect()} == want
    monkeypatch.setattr(search, "BLOCK_POSTINGS", 300)  # many blocks of documents, and of queries
    assert {tuple(r) for r in ranked_search(docs(rows).coalesce(1), queries, k=5, block_terms=40).collect()} == want
    assert ranked_search(docs([]), queries).count() == 0
    assert ranked_search(docs(rows), queries.limit(0)).count() == 0
    without_id = docs([*rows, (None, "w1 w2 w3")])
    assert ranked_search(without_id, queries).where("doc_id is null").count() == 0


def test_common_terms_only_update_documents_that_can_win():
    rng = np.random.default_rng(1)
    rows = np.concatenate([np.arange(20), np.arange(10_000)])
    terms = np.repeat([0, 1], [20, 10_000])
    worth = rng.integers(100, 200, len(rows))
    query = search.Query(np.array([0, 1]), np.array([1000, 1]), np.zeros(0, np.int64), np.zeros(0, np.int64))
    found, scores = search.Postings(rows, terms, worth, 2).scores(query, 10_000, 10)
    assert found.tolist() == list(range(20))
    assert scores.tolist() == (1000 * worth[:20] + worth[20:40]).tolist()


def test_languages_of_texts_held_out(docs):
    rng = random.Random(8)
    # Made-up languages: each has syllables of its own, and one has two kinds of text.
    kinds = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["schu", "ung", "ein", "ver"], "cc": ["ção", "ñu", "és", "lha"]}
    other = ["zyx", "qwo", "vuv", "jij"]

    def text(syllables, n):
        return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n)).capitalize() + "."

    rows = [(i, text(kinds[lang], rng.randrange(3, 60)), lang) for i, lang in enumerate(rng.choices(list(kinds), k=600))]
    rows += [(i, text(other, 30), "aa") for i in range(600, 660)]
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 + 3!", None), (1003, "KALO", None), (1004, "ver " * 200_000, None)]
    found = {r.doc_id: r for r in languages(docs(rows + odd), F.expr("doc_id % 3 != 1"), lang_col="source").collect()}
    assert len(found) == len(rows + odd)
    held_out = [(i, lang) for i, _, lang in rows if i % 3 == 1]
    assert sum(found[i].lang == lang for i, lang in held_out) >= 0.99 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang for i in range(1000, 1005)] == ["und", "und", "und", "aa", "bb"]
    assert sum(found[i].accepted for i, _ in held_out) >= 0.95 * len(held_out)


def test_texts_in_no_learned_language_are_rejected(docs):
    rng = random.Random(8)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(50))
    rows = [(i, text("abcdefg"), "x") for i in range(100)] + [(i, text("нопрст"), None) for i in range(100, 110)]
    found = languages(docs(rows), F.lit(True), lang_col="source")
    assert {r.doc_id for r in found.where("not accepted").collect()} == set(range(100, 110))
    nothing = languages(docs(rows[100:]), F.lit(True), lang_col="source").collect()
    assert {tuple(r)[1:] for r in nothing} == {("und", 0.0, False)}
    assert languages(docs([]), F.lit(True), lang_col="source").count() == 0


def test_matrix_gives_back_the_words(docs):
    rows = [(1, " b a\tb "), (2, None), (3, "c a c c A"), (4, "\xa0 é")]
    dictionary, shards = term_matrix(docs(rows), F.col("doc_id"), F.col("text"))
    word = {r.code: r.word for r in dictionary.collect()}
    assert sorted(word.values()) == sorted(["a", "b", "c", "A", "\xa0", "é"])
    found = {}
    for shard in shards.collect():
        for i, row in enumerate(shard.rows):
            part = slice(shard.row_ends[i], shard.row_ends[i + 1])
            found[row] = {word[shard.codes[place]]: n for place, n in zip(shard.places[part], shard.times[part])}
    assert found == {1: {"a": 1, "b": 2}, 2: {}, 3: {"a": 1, "c": 3, "A": 1}, 4: {"\xa0": 1, "é": 1}}


def test_failures_of_single_documents(docs):
    fine = " ".join(f"w{i}" for i in range(200))
    rows = [
        (1, fine, "x"), (2, fine, "y"), (3, fine + "!", None), (4, " ".join(["w", "v"] * 100), "x"), (5, None, "x"), (6, "", "x"),
        (7, fine + " #", ""), (8, fine + " " + "AB" * 20, "x"), (None, fine, "x"),
    ]
    found = {(r.doc_id, r.part): r.fails for r in failures(docs(rows), part_col="source").collect()}
    assert found == {
        (1, "x"): "", (2, "y"): "E", (3, ""): "", (4, "x"): "B", (5, "x"): "A", (6, "x"): "AE", (7, ""): "D", (8, "x"): "C", (None, "x"): "",
    }


def test_audit_equals_sql(spark, docs, data_root):
    path = f"{data_root}/odd"
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS FROM '{path}/{name}.parquet'")
    with open(os.path.join(os.path.dirname(sessionscope.llm.__file__), "filter_interactions.sql"), encoding="utf-8") as f:
        want = con.execute(f.read()).fetchall()
    assert sorted(map(tuple, corpus.filter_interactions(spark, path).collect())) == sorted(want)
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    assert filter_audit(docs([]), labels, part_col="source").count() == 0
