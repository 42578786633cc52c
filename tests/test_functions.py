"""Column functions against hand-computed values and a Python model."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionscope.functions import (
    add_seconds,
    duration_text,
    elapsed_seconds,
    fold,
    page_address_part,
    short_duration_text,
    statement_text,
)
from sessionscope.operators import SessionFilter, session_temp_space_mb
from sessionscope.sources import SCHEMAS


def one(spark, expr, schema, *rows):
    df = spark.createDataFrame(list(rows), schema)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize(
    "n, text",
    [
        (0, "0 hour(s), 0min, 0 sec"),
        (3599, "0 hour(s), 59min, 59 sec"),
        (90061, "25 hour(s), 1min, 1 sec"),
        (-61, "0 hour(s), -1min, -1 sec"),
        (None, None),
    ],
)
def test_duration_text(spark, n, text):
    assert one(spark, duration_text("n"), "n bigint", (n,)) == [text]


def test_short_duration_text_drops_hours(spark):
    assert one(spark, short_duration_text("n"), "n bigint", (7507,)) == ["5min, 7 sec "]


def test_elapsed_seconds_counts_boundaries(spark):
    a = dt.datetime(2024, 1, 1, 0, 0, 59, 900000)
    b = dt.datetime(2024, 1, 1, 0, 1, 0, 100000)
    assert one(spark, elapsed_seconds("a", "b"), "a timestamp_ntz, b timestamp_ntz", (a, b)) == [1]


def test_elapsed_seconds_inside_a_daylight_saving_gap(spark):
    # 02:30 on this day does not exist in the session zone; zone-less math must not care.
    a = dt.datetime(2026, 3, 8, 2, 30, 0)
    b = dt.datetime(2026, 3, 8, 3, 30, 0)
    assert one(spark, elapsed_seconds("a", "b"), "a timestamp_ntz, b timestamp_ntz", (a, b)) == [3600]


def test_completion_estimate(spark):
    snap = dt.datetime(2024, 1, 1, 12, 0, 0, 100000)
    secs = F.call_function("div", F.col("ms"), F.lit(1000))
    df = spark.createDataFrame([(snap, 3725999)], "s timestamp_ntz, ms bigint")
    row = df.select(duration_text(secs), add_seconds("s", secs)).first()
    assert row[0] == "1 hour(s), 2min, 5 sec"
    assert row[1] == dt.datetime(2024, 1, 1, 13, 2, 5, 100000)


def python_statement(text, start, end):
    """Slow model of statement slicing on UTF-16LE bytes."""
    if text is None or start is None or end is None:
        return None
    b = text.encode("utf-16-le")
    lo = int(start / 2) * 2 if start >= 0 else -((-start) // 2) * 2
    hi = len(b) if end == -1 else (int(end / 2) * 2 if end >= 0 else -((-end) // 2) * 2) + 2
    if lo < 0 or hi < lo:
        return None
    for pos in (lo, hi):
        if pos + 1 < len(b) and 0xDC <= b[pos + 1] <= 0xDF:
            return None
    return b[lo:hi].decode("utf-16-le")


CASES = [
    ("SELECT 1;SELECT 2;", 0, 16, "SELECT 1;"),
    ("SELECT 1;SELECT 2;", 18, -1, "SELECT 2;"),
    ("SELECT 1;SELECT 2;", 0, -1, "SELECT 1;SELECT 2;"),
    ("😀;SELECT 2", 6, -1, "SELECT 2"),
    (None, 0, -1, None),
    ("SELECT 1", None, -1, None),
    ("SELECT 1;SELECT 2;", 18, 4, None),
    ("😀;SELECT 2", 2, -1, None),
    ("😀;SELECT 2", 0, 0, None),
]


@pytest.mark.parametrize("text, start, end, expected", CASES)
def test_statement_text_cases(spark, text, start, end, expected):
    got = one(spark, statement_text("t", "s", "e"), "t string, s int, e int", (text, start, end))
    assert got == [expected]
    assert python_statement(text, start, end) == expected


@settings(max_examples=40, deadline=None)
@given(
    text=st.text(alphabet=st.sampled_from(list("ab ;\n") + ["é", "検", "😀", "𝄞"]), max_size=12),
    start=st.integers(-3, 30),
    end=st.integers(-2, 30),
)
def test_statement_text_matches_model(spark, text, start, end):
    got = one(spark, statement_text("t", "s", "e"), "t string, s int, e int", (text, start, end))
    assert got == [python_statement(text, start, end)]


def test_page_address(spark):
    rows = [("5:1:77",), ("garbled",), (None,), ("1:x:3",)]
    df = spark.createDataFrame(rows, "r string")
    got = [tuple(r) for r in df.select(*[page_address_part("r", i) for i in (1, 2, 3)]).collect()]
    assert got == [(5, 1, 77), (0, 0, 0), (0, 0, 0), (1, 0, 3)]


def test_fold(spark):
    assert one(spark, fold("x"), "x string", ("SVC_Orders  ",), (" a ",)) == ["svc_orders", " a"]


@pytest.mark.parametrize(
    "text, kind, sid",
    [("53", "session", 53), ("", "session", 0), ("99999999999", "session", None), ("-1", "login", None),
     (" 5", "login", None), ("alice", "login", None)],
)
def test_filter_parsing(text, kind, sid):
    f = SessionFilter.parse(text)
    assert (f.kind, f.session_id) == (kind, sid)


def _space(spark, session_rows, task_rows):
    key = ("a", dt.datetime(2024, 1, 1), 7)
    ss = spark.createDataFrame([key + r for r in session_rows], SCHEMAS["session_space"])
    ts = spark.createDataFrame([key + (i,) + r for i, r in enumerate(task_rows)], SCHEMAS["task_space"])
    return [tuple(r)[3:] for r in session_temp_space_mb(ss, ts).collect()]


def test_temp_space_mb(spark):
    assert _space(spark, [(300, 100, 0, 0)], [(100, 20, 0, 0), (50, 10, 0, 0)]) == [(2, 0)]
    assert _space(spark, [(300, 100, 0, 0)], []) == [(None, None)]
    assert _space(spark, [(0, 200, 0, 0)], [(0, 0, 0, 0)]) == [(-1, 0)]
