"""Approximate and regex-based jobs against exact or brute-force answers."""

import math
import os
import re
from collections import Counter, defaultdict

import duckdb

from sessionscope import jobs


def test_distinct_logins_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in duckdb.sql(
            f"SELECT instance_id, CAST(snapshot_ts AS DATE), count(DISTINCT lower(rtrim(login_name))) "
            f"FROM read_parquet('{folder}/sessions.parquet') WHERE is_user_process GROUP BY ALL"
        ).fetchall()
    )
    got = {(r.instance_id, r.snapshot_date): r.distinct_logins for r in jobs.distinct_logins_approx(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_cpu_percentiles_within_one_percent_of_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    groups = defaultdict(list)
    for inst, day, cpu in duckdb.sql(
        f"SELECT instance_id, CAST(snapshot_ts AS DATE), cpu_time FROM (SELECT DISTINCT * FROM read_parquet('{folder}/requests.parquet'))"
    ).fetchall():
        groups[(inst, day)].append(cpu)
    for r in jobs.cpu_time_percentiles_approx(spark, folder).collect():
        values = sorted(groups[(r.instance_id, r.snapshot_date)])
        n = len(values)
        assert r.requests == n
        for q, got in ((0.5, r.p50_cpu_ms), (0.95, r.p95_cpu_ms), (0.99, r.p99_cpu_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def python_fingerprint(statement):
    s = re.sub(r"'(?:[^']|'')*'", "?", statement)
    s = re.sub(r"(?<![A-Za-z0-9_@#$.])[0-9]+(?:\.[0-9]+)?(?![A-Za-z0-9_])", "?", s)
    s = re.sub(r"\s+", " ", s)
    return s.strip().lower()


def test_fingerprints_match_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    statements = jobs.statement_text(spark, folder).join(
        jobs.duration_text(spark, folder), ["instance_id", "snapshot_ts", "session_id", "request_id"]
    )
    requests = {(r.instance_id, r.snapshot_ts, r.session_id, r.request_id): r.cpu_time
                for r in spark.read.parquet(f"{folder}/requests.parquet").distinct().collect()}
    expected = Counter()
    cpu = Counter()
    for r in statements.collect():
        if r.sql_text is None:
            continue
        fp = python_fingerprint(r.sql_text)
        expected[fp] += 1
        cpu[fp] += requests[(r.instance_id, r.snapshot_ts, r.session_id, r.request_id)]
    got = {r.fingerprint: (r.requests, r.total_cpu_ms) for r in jobs.query_fingerprint_cpu(spark, folder).collect()}
    assert got == {fp: (n, cpu[fp]) for fp, n in expected.items()}


def test_fingerprint_rules(spark):
    from sessionscope.functions import fingerprint

    # Made-up statements for the test.
    rows = [("SELECT  a1 FROM t2 WHERE x = 'it''s' AND y = 42.5",), ("  Exec  P 7 ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(fingerprint("s")).collect()]
    assert got == ["select a1 from t2 where x = ? and y = ?", "exec p ?"]


def test_fingerprint_of_long_and_tricky_literals(spark):
    from sessionscope.functions import fingerprint

    # Made-up statements for the test: a literal longer than any stack-bound
    # recursion allows, escaped quotes at the edges, an empty literal, two
    # adjacent literals and an unterminated one.
    rows = [
        "select '" + "x" * 200000 + "' from t",
        "where a = '''' and b = 'x''' and c = ''",
        "values ('a''b''c', 'd')",
        "select 'open'' quote, 1 from t",
        "x = 'it''s''' || 'ok' 7",
    ]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(fingerprint("s")).collect()]
    assert got == [python_fingerprint(r) for r in rows]
    assert got[0] == "select ? from t"
