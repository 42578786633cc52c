"""Declared schemas of the telemetry tables.

Every table is read with one of these schemas instead of relying on schema
inference, so a file that drifts from its declared layout fails loudly at read time
rather than producing silently different reports.

``K`` is the snapshot key shared by all fact tables: one collected snapshot of
one server instance.  ``KS`` adds the session id.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

K = ["instance_id", "snapshot_ts"]
KS = K + ["session_id"]


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_KEY = (("instance_id", StringType()), ("snapshot_ts", TimestampNTZType()))
_SPACE = (
    ("user_objects_alloc_page_count", LongType()),
    ("user_objects_dealloc_page_count", LongType()),
    ("internal_objects_alloc_page_count", LongType()),
    ("internal_objects_dealloc_page_count", LongType()),
)

SCHEMAS: dict[str, StructType] = {
    "snapshots": _struct(
        *_KEY,
        ("collector_session_id", IntegerType()),
        ("major_version", IntegerType()),
        ("landed_at", TimestampNTZType()),
    ),
    "sessions": _struct(
        *_KEY,
        ("session_id", IntegerType()),
        ("host_name", StringType()),
        ("login_name", StringType()),
        ("program_name", StringType()),
        ("database_id", IntegerType()),
        ("status", StringType()),
        ("is_user_process", BooleanType()),
        ("login_time", TimestampNTZType()),
        ("memory_usage", LongType()),
        ("open_transaction_count", IntegerType()),
    ),
    "requests": _struct(
        *_KEY,
        ("session_id", IntegerType()),
        ("request_id", IntegerType()),
        ("database_id", IntegerType()),
        ("status", StringType()),
        ("command", StringType()),
        ("start_time", TimestampNTZType()),
        ("cpu_time", LongType()),
        ("blocking_session_id", IntegerType()),
        ("open_transaction_count", IntegerType()),
        ("wait_type", StringType()),
        ("wait_resource", StringType()),
        ("sql_handle", BinaryType()),
        ("plan_handle", BinaryType()),
        ("statement_start_offset", IntegerType()),
        ("statement_end_offset", IntegerType()),
        ("percent_complete", FloatType()),
        ("estimated_completion_time", LongType()),
        ("page_resource", StringType()),
        ("requested_memory_kb", LongType()),
        ("granted_memory_kb", LongType()),
        ("ideal_memory_kb", LongType()),
        ("query_cost", DoubleType()),
    ),
    "request_samples": _struct(
        ("instance_id", StringType()),
        ("sample_ts", TimestampNTZType()),
        ("session_key", LongType()),
        ("request_id", LongType()),
        ("start_time", TimestampNTZType()),
        ("login_name", StringType()),
        ("command", StringType()),
        ("cpu_time", LongType()),
    ),
    "connections": _struct(
        *_KEY,
        ("connection_id", LongType()),
        ("session_id", IntegerType()),
        ("connect_time", TimestampNTZType()),
        ("most_recent_sql_handle", BinaryType()),
    ),
    "session_space": _struct(*_KEY, ("session_id", IntegerType()), *_SPACE),
    "task_space": _struct(*_KEY, ("session_id", IntegerType()), ("task_id", IntegerType()), *_SPACE),
    "session_transactions": _struct(
        *_KEY, ("session_id", IntegerType()), ("transaction_id", LongType())
    ),
    "sql_texts": _struct(
        ("instance_id", StringType()),
        ("sql_handle", BinaryType()),
        ("text", StringType()),
        ("dbid", IntegerType()),
        ("objectid", IntegerType()),
    ),
    "query_plans": _struct(
        ("instance_id", StringType()),
        ("plan_handle", BinaryType()),
        ("query_plan", StringType()),
    ),
    "db_catalog": _struct(
        ("instance_id", StringType()),
        ("database_id", IntegerType()),
        ("db_name", StringType()),
    ),
    "object_catalog": _struct(
        ("instance_id", StringType()),
        ("dbid", IntegerType()),
        ("objectid", IntegerType()),
        ("schema_name", StringType()),
        ("object_name", StringType()),
    ),
    "page_catalog": _struct(
        *_KEY,
        ("db_id", IntegerType()),
        ("file_id", IntegerType()),
        ("page_id", IntegerType()),
        ("page_type_desc", StringType()),
    ),
}

# Columns that identify a row.  Two rows that agree on these columns are
# re-deliveries of the same row, so de-duplicating on them is the same as
# de-duplicating on every column, and it leaves the data hash-partitioned on
# a key that later joins can reuse.
ROW_KEYS: dict[str, list[str]] = {
    "snapshots": K,
    "sessions": KS,
    "requests": KS + ["request_id"],
    "connections": ["connection_id"],
    "session_space": KS,
    "task_space": KS + ["task_id"],
    "session_transactions": ["transaction_id"],
    "db_catalog": ["instance_id", "database_id"],
    "object_catalog": ["instance_id", "dbid", "objectid"],
    "page_catalog": K + ["db_id", "file_id", "page_id"],
}

# Tables that may hold exact re-deliveries of a row.  Every other table is
# delivered without repeated rows, so reading it needs no de-duplication.
REDELIVERED = {"sessions", "requests", "connections", "sql_texts", "query_plans"}

# Tables whose rows belong to one snapshot.
FACT_TABLES = [
    "sessions",
    "requests",
    "connections",
    "session_space",
    "task_space",
    "session_transactions",
]
