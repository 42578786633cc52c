"""Exact and near copies against brute force, on small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

from sessionscope.llm import near_texts
from sessionscope.llm.exact_copies import exact_copies, grouped, without_copies
from sessionscope.llm.graphs import components
from sessionscope.llm.near_texts import near_copies, without_near_copies

ODD = [None, "", " ", "\t\n", "one", "One", "one  two", "one\ttwo ", "a b", "x" * 50_000]


def test_exact_copies_match_brute_force(docs):
    texts = [*ODD, *["same text"] * 20, "same \n text", "same text "]
    rows = list(enumerate(texts, 5))
    clean = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in rows}
    members = defaultdict(list)
    for i, text in clean.items():
        members[text].append(i)
    found = {r.doc_id: r for r in exact_copies(docs(rows)).collect()}
    assert found.keys() == clean.keys()
    for i, text in clean.items():
        own = members[text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert found[i][1:] == (min(own), len(own), i == min(own), digest)
    kept = without_copies(docs(rows))
    assert kept.columns == ["doc_id", "text", "source", "size"]
    assert {r.doc_id for r in kept.collect()} == {min(own) for own in members.values()}


def test_small_tables_spill_and_still_group_exactly():
    rng = random.Random(1)
    rows = [(b"text %d" % rng.randrange(300) * 20, i, 1) for i in range(3000)]
    expected = defaultdict(list)
    for content, i, _ in rows:
        expected[content].append(i)
    found = sorted(grouped(rows, table_bytes=2000))
    assert found == sorted((content, min(own), len(own)) for content, own in expected.items())


def test_components_of_paths_and_hubs(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    hub = [(500, i) for i in range(501, 560)]
    edges = spark.createDataFrame([*path, *hub, (7, 7), (9, 8), (8, 9)], "a bigint, b bigint")
    found = {r.id: r.component_id for r in components(edges).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 500 for i in range(500, 560)}, 8: 8, 9: 8}


def brute_near(rows, width=5, percent=75):
    sets = {}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        runs = [tuple(words[j : j + width]) for j in range(len(words) - width + 1)] or [tuple(words)]
        sets[i] = {run for run in runs if run}
    name = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and name[a] > name[b]:
                    name[a], changed = name[b], True
    return {i: (len(sets[i]), name[i]) for i in sets}


def test_near_copies_match_brute_force(docs):
    rng = random.Random(3)
    word = lambda: rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(9))
    texts = list(ODD)
    shared = [word() for _ in range(30)]  # a passage in many otherwise different texts
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(6, 90))]
        texts.append(" ".join(base + shared))
        for _ in range(rng.randrange(6)):
            edited = list(base + shared)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = word()
            texts.append(" ".join(edited))
    texts += [texts[-1].upper(), texts[-1], " ".join(shared)]
    rows = list(enumerate(texts, 1))
    expected = brute_near(rows)
    for block_rows in (4000, 5):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs(rows), block_rows=block_rows).collect()}
        assert found == expected
    kept = {r.doc_id for r in without_near_copies(docs(rows)).collect()}
    assert kept == {i for i, (_, name) in expected.items() if name == i}


def test_no_documents(docs):
    assert exact_copies(docs([])).count() == 0
    assert near_copies(docs([])).count() == 0


def test_near_copies_are_found_across_slices_and_parts(docs, monkeypatch):
    monkeypatch.setattr(near_texts, "PART_SHINGLES", 100)
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(40)]  # made-up words
    texts += [f"{text} end" for text in texts[:10]] + texts[5:15] + [" ".join(text.split()[:50]) for text in texts[20:25]]
    rows = list(enumerate(texts, 1))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs(rows)).collect()} == brute_near(rows)


def test_rows_that_come_twice_make_no_links(docs):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(380)]  # made-up words, 60 of them in all texts
    rows = [(i, " ".join(words[:60] + words[20 + 40 * i : 60 + 40 * i])) for i in range(1, 9)]
    found = near_copies(docs(rows + rows[:5])).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == sorted((i, i) for i, _ in rows + rows[:5])


def shuffled_rows(plan):
    """Rows that an executed plan has written to shuffles."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().length()))


def test_texts_without_a_likely_copy_are_not_shuffled(spark, docs):
    texts = docs([(i, f"text {i}") for i in range(2000)]).selectExpr("doc_id AS owner", "text")
    wanted = spark.range(0, 2000, 100).toDF("owner")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a list too large to broadcast
    try:
        found = near_texts._passing(texts, wanted)
        assert sorted(r.owner for r in found.collect()) == list(range(0, 2000, 100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert 20 <= shuffled_rows(found._jdf.queryExecution().executedPlan()) < 400
