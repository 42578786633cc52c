"""Ranking, top-k and blocking chains against brute-force Python versions."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionscope.operators import blocking_chains, head_blockers, rank_within, top_k_within


def test_rank_within_with_a_hot_group(spark):
    rnd = random.Random(7)
    # One group holds most rows, a few are tiny, and values tie often.
    rows = [("hot", rnd.randint(0, 20), i) for i in range(3000)]
    rows += [(f"g{i % 5}", rnd.randint(0, 3), 10000 + i) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {(r.g, r.id): r.rank for r in rank_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "rank", 16).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == expected


def test_rank_within_when_adaptive_execution_merges_ranges(spark):
    rnd = random.Random(17)
    rows = [("hot", rnd.randint(0, 9), i) for i in range(2000)]
    rows += [(f"g{i % 7}", rnd.randint(0, 2), 5000 + i) for i in range(70)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    try:
        ranked = rank_within(df, ["g"], [F.col("v").asc(), F.col("id").desc()], "rank")
        got = {(r.g, r.id): r.rank for r in ranked.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], -r[2]))
        expected.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == expected


def test_top_k_within(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = sorted((r.g, r.k, r.id) for r in top_k_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 5, "k", 8).collect())
    expected = []
    for g in "abc":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:5]
        expected += [(g, i + 1, r[2]) for i, r in enumerate(ordered)]
    assert got == sorted(expected)


def brute_chains(edges):
    """edges: {session: blocker}; returns {session: (head, depth)} for sessions with a head."""
    out = {}
    for s in edges:
        seen, cur, depth = {s}, edges[s], 1
        while cur in edges:
            if cur in seen:
                break
            seen.add(cur)
            cur, depth = edges[cur], depth + 1
        else:
            out[s] = (cur, depth)
    return out


def test_blocking_chains_with_trees_chains_and_cycles(spark):
    import datetime as dt

    snap = dt.datetime(2024, 1, 1)
    blockers = {}
    # A long chain 100 <- 101 <- ... <- 140, a wide tree under 200, a cycle 300<->301 with a tail, a self block.
    for s in range(101, 141):
        blockers[s] = s - 1
    for s in range(201, 260):
        blockers[s] = 200 if s < 210 else 201 + (s % 9)
    blockers.update({300: 301, 301: 300, 302: 300, 400: 400})
    rows = [("a", snap, s, 0, b) for s, b in blockers.items()]
    # A second request naming a larger blocker must be ignored in favour of the smallest.
    rows.append(("a", snap, 150, 1, 999))
    rows.append(("a", snap, 150, 0, 140))
    rows.append(("a", snap, 500, 0, 0))
    df = spark.createDataFrame(rows, "instance_id string, snapshot_ts timestamp_ntz, session_id int, request_id int, blocking_session_id int")
    chains = blocking_chains(df)
    got = {r.session_id: (r.head_session_id, r.depth) for r in chains.collect()}
    model = {s: b for s, b in blockers.items() if s != b}
    model[150] = 140
    assert got == brute_chains(model)
    heads = {r.head_session_id: (r.blocked_sessions, r.max_depth) for r in head_blockers(chains).collect()}
    assert heads[100] == (41, 41)
    assert 300 not in heads and 400 not in heads


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 3)), min_size=0, max_size=60))
def test_rank_within_matches_sorting_for_any_input(spark, values):
    rows = [(g, v, i) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    ranked = rank_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "rank", 5)
    got = {(r.g, r.id): r.rank for r in ranked.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({(g, r[2]): i + 1 for i, r in enumerate(ordered)})
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 3)), min_size=0, max_size=60),
    st.integers(1, 25),
)
def test_top_k_within_matches_sorting_for_any_input(spark, values, k):
    rows = [(g, v, i) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = sorted((r.g, r.k, r.id) for r in top_k_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()], k, "k", 3).collect())
    expected = []
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:k]
        expected += [(g, i + 1, r[2]) for i, r in enumerate(ordered)]
    assert got == sorted(expected)
