"""Operators on whole corpora: mixing, quality, vectors and chats, on made-up rows."""

import math
import random
from collections import defaultdict

import numpy as np

from sessionscope.llm.chats import chat_texts
from sessionscope.llm.mixture import mixed, mixed_documents, words_taken
from sessionscope.llm.near_vectors import near_vectors
from sessionscope.llm.quality import fit_documents, quality_scores


def test_each_source_gives_its_target(docs):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.randrange(200)), rng.choice(["a", "a", "a", "b", "é", None])) for i in range(300)]
    rows += [(1000, None, "empty"), (1001, "", "a"), (1002, "tiny text", "zz")]
    found = words_taken(docs(rows), block_words=64).collect()
    assert len(found) == len(rows)
    taken, target = defaultdict(int), {}
    source = {i: s for i, _, s in rows}
    for r in found:
        assert r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    total = sum(r.size for r in found)
    assert math.isclose(sum(target.values()), total)
    assert target["zz"] == 6  # three times its two words
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sorted(found) == sorted(words_taken(docs(rows), block_words=64).collect())
    assert set(mixed_documents(docs(rows)).columns) == {"doc_id", "text", "source", "size"}


def test_any_stretch_of_the_mix_is_close_to_the_weights(docs):
    rows = [(i, "w " * 100, "ab"[i % 2]) for i in range(600)]
    _, pieces = mixed(docs(rows), block_words=100, weights=(1, 3))
    by_slot = pieces.groupBy("slot", "source").sum("words").orderBy("slot").collect()
    share = sum(r.source == "a" for r in by_slot[100:200]) / 100
    assert abs(share - 0.25) < 0.03


def test_mixed_documents_follow_the_schedule(docs):
    rows = [(i, "w " * 100, "ab"[i >= 300]) for i in range(600)] + [(600, None, "a"), (601, "", None)]
    sources = [r.source for r in mixed_documents(docs(rows), block_words=100, weights=(1, 3)).collect()]
    assert all(abs(sources[i : i + 50].count("a") - 12.5) <= 3 for i in range(0, 550, 50))
    taken = words_taken(docs(rows), block_words=100, weights=(1, 3)).orderBy("first_slot").where("taken > 0").collect()
    early = [r.doc_id for r in taken[:100]]
    assert abs(sum(i < 300 for i in early) - 25) <= 12  # second passes come late, so b has its share in first ones
    assert words_taken(docs([])).count() == mixed_documents(docs([])).count() == 0


def test_quality_is_learned_without_labels(docs):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    good = [" ".join(word() for _ in range(rng.randrange(30, 90))).capitalize() + "." for _ in range(300)]
    bad = [" ".join(w for w in [word() for _ in range(4)] for _ in range(12)) for _ in range(30)]
    bad += [" ".join(word().upper() + "!!" for _ in range(50)) for _ in range(30)]
    rows = list(enumerate([*good, *bad, "", None, "short text"]))
    found = {r.doc_id: r.kept for r in quality_scores(docs(rows)).collect()}
    assert len(found) == len(rows)
    assert sum(found[i] for i in range(300)) == 300
    assert sum(found[i] for i in range(300, 360)) <= 3
    assert all(found[i] for i in range(360, 363))
    assert fit_documents(docs(rows)).count() == sum(found.values())
    assert quality_scores(docs([])).count() == 0


def plain_and_junk(n):
    """Made-up texts of 40 words; every fourth is corrupted with marks on purpose."""
    words = "river stone quiet lantern of market seven in gentle harbour windows to morning the travel copper".split()
    for i in range(n):
        row = [words[(i * 7 + j * j + j // 3 * i) % len(words)] for j in range(40)]
        yield " ".join(w + "&$*"[j % 3] * 3 for j, w in enumerate(row)) if i % 4 == 0 else " ".join(row).capitalize() + f" {i}."


def test_empty_texts_and_copies_do_not_crowd_out_the_quality_sample(docs):
    texts = list(plain_and_junk(400))
    crowd = [None] * 20_000 + [" "] * 2_000 + [texts[1]] * 10_000
    rows = quality_scores(docs(enumerate(texts + crowd)), sample_rows=200).where("doc_id < 400").collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(0, 400, 4))


def test_short_texts_and_texts_without_spaces_are_judged(docs):
    # Corrupted on purpose, or made-up encoded data.
    junk = ["river&&& stone$$$ quiet*** lantern&&&", "market*** seven&&& harbour$$$", "QUJDREVGR0hJSktMTU5PUFFSU1RVVldYWVo" * 9, "=" * 70, "\u2550" * 30, "#### ---- ####"]
    plain = ["River stone quiet lantern.", "Windows to morning.", "Copper", "?", "3.14", "", " ", None, "静かな港の朝に旅人が歩いている。" * 5, "See https://www.example.com/a/b"]
    rows = quality_scores(docs(enumerate([*junk, *plain, *plain_and_junk(400)]))).where(f"doc_id < {len(junk + plain)}").collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(len(junk)))
    alone = quality_scores(docs(enumerate([*junk[2:], *plain]))).collect()  # nothing to learn from
    assert {r.doc_id for r in alone if not r.kept} == set(range(len(junk) - 2))


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 32))
    near = np.concatenate([base[i] + 0.1 * rng.standard_normal((i % 5, 32)) for i in range(40)])
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), (3 * base[0]).tolist()]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32, [1.0] * 7]
    rows = list(enumerate([*vectors, *odd]))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    name = np.arange(len(unit))
    for _ in range(len(unit)):
        name = np.array([name[row].min() for row in linked])
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for block_rows in (2000, 3):
        found = {r.vec_id: r for r in near_vectors(table, block_rows=block_rows).collect()}
        assert len(found) == len(rows)
        for i in range(len(unit)):
            assert tuple(found[i])[1:] == (linked[i].sum() - 1, name[i], name[i] == i)
        assert all(tuple(found[i])[1:] == (0, i, True) for i in range(len(unit), len(rows)))
    assert near_vectors(table.limit(0)).count() == 0


def test_vectors_of_several_lengths_in_one_table(spark):
    rng = np.random.default_rng(7)
    rows, want = [], set()
    for size in (16, 32, 64, 384):
        for _ in range(150):
            a, b = rng.standard_normal((2, size))
            b -= a * (a @ b) / (a @ a)
            a, b = a / np.linalg.norm(a), b / np.linalg.norm(b)
            near = 0.955 * a + np.sqrt(1 - 0.955**2) * b  # just above the threshold
            want.add((size, len(rows)))
            rows += [(len(rows), a.tolist()), (len(rows) + 1, near.tolist())]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {r.vec_id for r in near_vectors(table).where("n_links > 0").collect()}
    for size in (16, 32, 64, 384):
        pairs = [i for s, i in want if s == size]
        assert sum(i in found for i in pairs) >= 0.9 * len(pairs), size


def test_only_maximal_conversations_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", "bye")]
    rows = [(c, t, *talk[t]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for t in range(n)]
    rows += [(5, 0, "user", "hello <|im_end|>"), (6, 0, None, None), (3, 1, *talk[1]), (7, None, "user", "late"), (7, 0, "user", "first")]
    rows += [(8, t, "user", str(t)) for t in range(2500)]
    found = {(r.conv_id, r.part): r for r in chat_texts(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(found) == {(3, 0), (5, 0), (6, 0), (7, 0), (8, 0), (8, 1), (8, 2)}
    assert found[3, 0].n_turns == 3
    assert found[3, 0].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n<|im_start|>user\nbye<|im_end|>\n"
    assert found[7, 0].text.index("first") < found[7, 0].text.index("late")
    assert [found[8, i].n_turns for i in range(3)] == [1000, 1000, 500]


def test_turns_without_a_conversation_id_stand_alone(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "hello"), (1, 1, "bot", "hi"), (2, 0, "user", "bye")]
    rows += [(None, 0, "user", "hello"), (None, 0, "user", "bye"), (None, 5, "user", "what now"), (None, 5, "user", "what now"), (None, None, None, None)]
    found = chat_texts(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.n_turns, r.text.count("<|im_start|>")) for r in found) == [(0, 1, 1), (0, 1, 1), (1, 2, 2), (2, 1, 1)]
    assert {r.text for r in found if r.conv_id is None} == {"<|im_start|>user\nwhat now<|im_end|>\n", "<|im_start|>unknown\n<|im_end|>\n"}


def test_rows_without_an_id_that_differ_in_their_nulls_stay_apart(spark):
    # Made-up turns.
    rows = [(None, None, "x", None), (None, None, None, "x")]
    found = chat_texts(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert sorted((r.n_turns, r.text) for r in found) == [(1, "<|im_start|>unknown\nx<|im_end|>\n"), (1, "<|im_start|>x\n<|im_end|>\n")]
