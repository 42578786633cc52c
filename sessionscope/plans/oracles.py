"""Independent SQL statements of what the queries return.

Each ``sql/<name>.sql`` file is a DuckDB query over views named after the
telemetry tables.  They are written from the query definitions, not from
the Spark plans (correlated subqueries and ``EXISTS`` where the jobs use
joins), so agreement between the two is real evidence.
"""

from __future__ import annotations

import re
from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its SQL text, for every query that has one."""
    folder = resources.files(__package__) / "sql"
    out: dict[str, str] = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8").rstrip() + "\n"
    # A statement builds on another one by its name in braces.
    named = re.compile("{(\\w+)}")
    while any(map(named.search, out.values())):
        out = {name: named.sub(lambda m: out[m[1]], text) for name, text in out.items()}
    return out
