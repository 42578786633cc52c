"""Column expressions shared by the reports; all native Spark functions."""

from .text import fingerprint, fold, statement_from_utf16, statement_text, utf16
from .time import (
    add_seconds,
    duration_text,
    elapsed_seconds,
    epoch_micros,
    epoch_seconds,
    hour_start,
    micros_between,
    short_duration_text,
    snapshot_date,
)
from .units import PAGES_PER_GB, memory_gb, page_address_part, pages_to_mb

__all__ = [
    "PAGES_PER_GB",
    "add_seconds",
    "duration_text",
    "elapsed_seconds",
    "epoch_micros",
    "epoch_seconds",
    "fingerprint",
    "fold",
    "hour_start",
    "memory_gb",
    "micros_between",
    "page_address_part",
    "pages_to_mb",
    "short_duration_text",
    "snapshot_date",
    "statement_from_utf16",
    "statement_text",
    "utf16",
]
