"""Reading telemetry tables and writing report tables."""

from .schemas import FACT_TABLES, K, KS, REDELIVERED, ROW_KEYS, SCHEMAS
from .telemetry import Telemetry, in_manifest, latest_snapshots, with_snapshot_context

__all__ = [
    "FACT_TABLES",
    "K",
    "REDELIVERED",
    "KS",
    "ROW_KEYS",
    "SCHEMAS",
    "Telemetry",
    "in_manifest",
    "latest_snapshots",
    "with_snapshot_context",
]
