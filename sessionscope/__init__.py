"""Spark-native reports on database session telemetry.

Snapshots of sessions, requests, connections and resource counters collected
from a fleet of database servers are turned into per-snapshot reports: what is
running and what it waits for, who idles inside a transaction, how many
connections each login holds, and what sleeping sessions last ran, plus fleet
analyses over the full history.
"""

from .plans.reports import (
    active_requests,
    activity,
    connection_counts,
    idle_transactions,
    sleeping_sessions,
)
from .sources import Telemetry

__all__ = [
    "Telemetry",
    "active_requests",
    "activity",
    "connection_counts",
    "idle_transactions",
    "sleeping_sessions",
]
