"""Reusable DataFrame operators: filters, lookups, ranking, graphs, runs."""

from .blocking import blocking_chains, blocking_edges, head_blockers
from .filters import (
    SessionFilter,
    exclude_collector,
    filter_login,
    filter_session_or_login,
    filter_sleeping,
    user_sessions,
)
from .lookups import (
    add_batch_details,
    batch_details_lookup,
    add_batch_utf16,
    add_db_name,
    add_object_name,
    add_page_address,
    add_page_type,
    add_query_plan,
    add_sql_text,
    db_name_lookup,
    left_lookup,
    object_name_lookup,
    page_type_lookup,
    query_plan_lookup,
    sql_text_lookup,
)
from .ranking import rank_within, top_k_within
from .runs import consecutive_runs, snapshot_ordinals
from .space import session_temp_space_mb, task_space_totals

__all__ = [
    "add_batch_details",
    "batch_details_lookup",
    "add_batch_utf16",
    "SessionFilter",
    "add_db_name",
    "add_object_name",
    "add_page_address",
    "add_page_type",
    "add_query_plan",
    "add_sql_text",
    "blocking_chains",
    "blocking_edges",
    "consecutive_runs",
    "db_name_lookup",
    "exclude_collector",
    "filter_login",
    "filter_session_or_login",
    "filter_sleeping",
    "head_blockers",
    "left_lookup",
    "object_name_lookup",
    "page_type_lookup",
    "query_plan_lookup",
    "rank_within",
    "session_temp_space_mb",
    "snapshot_ordinals",
    "sql_text_lookup",
    "task_space_totals",
    "top_k_within",
    "user_sessions",
]
