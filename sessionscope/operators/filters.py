"""Row filters shared by the reports."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fold

_INT_MAX = 2**31 - 1
_ALL_DIGITS = re.compile(r"[0-9]*")


def user_sessions(df: DataFrame) -> DataFrame:
    """Drop system sessions."""
    return df.where(F.col("is_user_process"))


def exclude_collector(df: DataFrame) -> DataFrame:
    """Drop the collector's own session.

    Needs ``collector_session_id`` from the snapshot.  A NULL collector
    excludes nobody, which a plain ``!=`` would get wrong by dropping every
    row.
    """
    return df.where(~F.col("session_id").eqNullSafe(F.col("collector_session_id")))


def filter_sleeping(df: DataFrame) -> DataFrame:
    """Keep sessions whose status is ``sleeping`` in any case."""
    return df.where(fold("status") == F.lit("sleeping"))


@dataclass(frozen=True)
class SessionFilter:
    """A filter text, read as a session id when it has only digits.

    ``kind`` is ``"session"`` or ``"login"``.  An empty text is session 0; a
    number beyond the INT range names no session (``session_id`` is None).
    """

    text: str
    kind: str
    session_id: int | None = None

    @classmethod
    def parse(cls, text: str) -> "SessionFilter":
        if _ALL_DIGITS.fullmatch(text):
            number = int(text) if text else 0
            return cls(text, "session", number if number <= _INT_MAX else None)
        return cls(text, "login")

    def condition(self):
        if self.kind == "session":
            if self.session_id is None:
                return F.lit(False)
            return F.col("session_id") == F.lit(self.session_id)
        return fold("login_name") == fold(F.lit(self.text))


def filter_session_or_login(df: DataFrame, text: str) -> DataFrame:
    """Keep one session id (all-digit text) or one login (any other text).

    Logins match without regard to case or trailing spaces; there are no
    wildcards.  Values are bound as literals, never spliced into SQL text.
    """
    return df.where(SessionFilter.parse(text).condition())


def filter_login(df: DataFrame, name: str) -> DataFrame:
    """Keep one login, compared without case and trailing spaces."""
    return df.where(fold("login_name") == fold(F.lit(name)))
