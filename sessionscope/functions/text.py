"""String functions: case folding, statement slicing, fingerprints.

All are built from native Spark expressions so they run inside whole-stage
code generation; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col


def fold(x: Column | str) -> Column:
    """Compare form of a name: trailing spaces dropped, then lower-cased.

    Matches the usual case- and trailing-space-insensitive collation of the
    monitored servers, so ``'SVC_ORDERS '`` and ``'svc_orders'`` are one login.
    Leading spaces still count.
    """
    return F.lower(F.rtrim(as_col(x)))


def _high_byte_is_low_surrogate(b: Column, pos: Column) -> Column:
    # In UTF-16LE the second byte of a code unit holds its high bits; a low
    # surrogate (U+DC00..U+DFFF) has a high byte in 0xDC..0xDF.
    byte = F.substring(b, pos, 1)
    return (F.length(byte) == 1) & (F.hex(byte) >= F.lit("DC")) & (F.hex(byte) <= F.lit("DF"))


def utf16(text: Column | str) -> Column:
    """The UTF-16LE bytes of a text, the form statement offsets refer to."""
    return F.encode(as_col(text), "UTF-16LE")


def statement_from_utf16(
    batch_utf16: Column | str,
    start_offset: Column | str = "statement_start_offset",
    end_offset: Column | str = "statement_end_offset",
) -> Column:
    """Cut a statement out of a batch already encoded as UTF-16LE bytes.

    Encoding once per batch and slicing per request keeps the per-row work
    proportional to the statement, not to the whole batch.
    """
    b = as_col(batch_utf16)
    start = as_col(start_offset)
    end = as_col(end_offset)
    lo = F.call_function("div", start, F.lit(2)) * 2
    hi = F.when(end == -1, F.octet_length(b)).otherwise(F.call_function("div", end, F.lit(2)) * 2 + 2)
    splits_pair = _high_byte_is_low_surrogate(b, lo + 2) | _high_byte_is_low_surrogate(b, hi + 2)
    sliced = F.decode(F.substring(b, lo + 1, F.greatest(hi - lo, F.lit(0))), "UTF-16LE")
    return (
        F.when(b.isNull() | start.isNull() | end.isNull(), F.lit(None).cast("string"))
        .when((lo < 0) | (hi < lo) | splits_pair, F.lit(None).cast("string"))
        .otherwise(sliced)
    )


def statement_text(
    text: Column | str,
    start_offset: Column | str = "statement_start_offset",
    end_offset: Column | str = "statement_end_offset",
) -> Column:
    """Cut the running statement out of its batch text.

    Offsets are 0-based byte positions into the UTF-16LE form of the batch,
    two bytes per code unit (four for a character outside the BMP).  The end
    offset is inclusive and -1 means "to the end".  The result is NULL for a
    NULL input, a negative start, an end before the start, or a cut that
    would split a surrogate pair; slicing bytes instead of characters keeps
    positions right after emoji and other non-BMP characters.
    """
    return statement_from_utf16(utf16(text), start_offset, end_offset)


# A quoted string literal, with '' as an escaped quote inside it.  Written
# as runs of non-quote characters between escaped quotes: the plainer
# '(?:[^']|'')*' matches the same text but recurses once per character in
# the JVM's regex engine, so one long literal overflows the task's stack.
STRING_LITERAL = r"'[^']*(?:''[^']*)*'"
# A number that is not part of an identifier such as t1 or col_2.
STANDALONE_NUMBER = r"(?<![A-Za-z0-9_@#$.])[0-9]+(?:\.[0-9]+)?(?![A-Za-z0-9_])"


def fingerprint(statement: Column | str) -> Column:
    """Normalise a statement so that runs differing only in literals group.

    Quoted strings and standalone numbers become ``?``, runs of white space
    become one space, and the result is trimmed and lower-cased.
    """
    s = F.regexp_replace(as_col(statement), STRING_LITERAL, "?")
    s = F.regexp_replace(s, STANDALONE_NUMBER, "?")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.lower(F.trim(s))
