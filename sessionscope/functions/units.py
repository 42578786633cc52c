"""Unit conversions and small parsers used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col

# 8 KB pages per gigabyte: 128 pages per MB times 1024 MB.
PAGES_PER_GB = 131072


def memory_gb(pages: Column | str = "memory_usage") -> Column:
    """Memory in 8 KB pages as gigabytes (131072 pages = 1.0)."""
    return as_col(pages).cast("double") / F.lit(float(PAGES_PER_GB))


def pages_to_mb(pages: Column | str) -> Column:
    """8 KB pages to whole megabytes, truncating toward zero (-1.5 MB is -1)."""
    return F.call_function("div", as_col(pages) * 8, F.lit(1024))


def page_address_part(resource: Column | str, n: int) -> Column:
    """Part ``n`` (1-3) of a ``db:file:page`` wait address as an integer.

    A missing or non-numeric part gives 0, so ``'garbled'`` and NULL both
    parse as page (0, 0, 0).
    """
    part = F.split_part(as_col(resource), F.lit(":"), F.lit(n))
    return F.coalesce(part.try_cast("int"), F.lit(0))
