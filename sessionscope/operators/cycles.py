"""Sessions that wait for each other in a circle.

Following waits from a session of a cycle leads back to it.  Cycles that share a
session are one (a strongly connected component), so no session is in two.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import K


def waits(requests: DataFrame) -> DataFrame:
    """``K, session_id, blocker``: every session that each session waits for."""
    blocker = F.col("blocking_session_id")
    waiting = requests.where(blocker.isNotNull() & (blocker != 0) & (blocker != F.col("session_id")))
    return waiting.select(*K, "session_id", blocker.alias("blocker")).distinct()


def cycles_of(links: dict[int, list[int]]) -> list[list[int]]:
    """Sets of two or more nodes that all reach each other, by one walk along the links and one against them."""
    finished, seen = [], set()
    for root in links:
        path = [] if root in seen else [(root, iter(links[root]))]
        seen.add(root)
        while path:
            for node in path[-1][1]:
                if node not in seen:
                    seen.add(node)
                    path.append((node, iter(links.get(node, ()))))
                    break
            else:
                finished.append(path.pop()[0])
    against = reversed_links(links)
    found, taken = [], set()
    for root in reversed(finished):  # whoever finished last reaches all that reach it
        members = reach([root], against, taken)
        taken |= members
        if len(members) > 1:
            found.append(sorted(members))
    return found


def reversed_links(links: dict[int, list[int]]) -> dict[int, list[int]]:
    against: dict[int, list[int]] = {}
    for node, ends in links.items():
        for end in ends:
            against.setdefault(end, []).append(node)
    return against


def reach(roots: Iterable[int], links: dict[int, list[int]], closed: set[int]) -> set[int]:
    """The roots that aren't closed and all that can be reached from them without passing closed nodes."""
    found = set(roots) - closed
    front = list(found)
    while front:
        for node in links.get(front.pop(), ()):
            if node not in found and node not in closed:
                found.add(node)
                front.append(node)
    return found


def blocking_cycles(requests: DataFrame) -> DataFrame:
    """``K, first_session_id, session_ids, held_up_sessions``: a row for each cycle of each snapshot.

    ``held_up_sessions`` are those outside the cycle that wait for it, directly or
    through others.  The waits of one snapshot are handled together: they are at
    most those of the requests that one server had in flight at one moment.
    Snapshots in which no blocked session blocks another are left out before.
    """
    edges = waits(requests)
    blocked = edges.select(*K, F.col("session_id").alias("blocker"))
    linked = edges.join(blocked, [*K, "blocker"], "left_semi").select(*K).distinct()
    edges = edges.join(linked, K, "left_semi")

    def found(rows: pa.Table) -> pa.Table:
        links: dict[int, list[int]] = {}
        for session, blocker in zip(rows["session_id"].to_pylist(), rows["blocker"].to_pylist()):
            links.setdefault(session, []).append(blocker)
        cycles, against = cycles_of(links), reversed_links(links)
        held = [len(reach(cycle, against, set())) - len(cycle) for cycle in cycles]
        n = len(cycles)
        return pa.table({
            "instance_id": rows["instance_id"][:1].take(pa.array([0] * n, pa.int64())),
            "snapshot_ts": rows["snapshot_ts"][:1].take(pa.array([0] * n, pa.int64())),
            "first_session_id": pa.array([cycle[0] for cycle in cycles], pa.int32()),
            "session_ids": pa.array(cycles, pa.list_(pa.int32())),
            "held_up_sessions": pa.array(held, pa.int64()),
        })

    schema = "instance_id string, snapshot_ts timestamp_ntz, first_session_id int, session_ids array<int>, held_up_sessions bigint"
    return edges.groupBy(*K).applyInArrow(found, schema)
