"""Lookups from handles and ids to names, texts, plans and page types.

Each lookup table is reduced to exactly one row per key before it is joined,
so a handle collected twice can never multiply report rows.  SQL texts can
repeat a handle with different text, so they are reduced with an aggregate of
a struct (``max``), which picks the same row on every run.  Plans repeat a
handle only as exact copies, so ``distinct`` suffices.  The catalogs are
delivered with one row per key and are used as they are.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import page_address_part, utf16
from ..sources import K


def left_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    row_id: list[str] | None = None,
    unmatched: Column | None = None,
) -> DataFrame:
    """Left join ``lookup`` (one row per key) onto ``df``, safe against hot misses.

    Rows whose keys are NULL (or that ``unmatched`` marks) can never find a
    partner, yet a shuffle join would hash all of them to the same
    partition: requests without a handle, ad hoc batches without an object
    id, requests not waiting on a page.  Given ``row_id`` columns, such rows
    get a per-row ``_spread`` join key that scatters them over all
    partitions, while matchable rows and the lookup use 0.  The lookup's 0
    is written as an expression of its key that Catalyst cannot fold, so the
    column stays a hash key instead of becoming a join filter.
    """
    if row_id is None:
        return df.join(lookup, keys, "left")
    cannot = reduce(operator.or_, [F.col(k).isNull() for k in keys])
    if unmatched is not None:
        cannot = cannot | unmatched
    left = df.withColumn("_spread", F.when(cannot, F.xxhash64(*row_id)).otherwise(F.lit(0).cast("long")))
    anchor = F.xxhash64(keys[-1])
    right = lookup.withColumn("_spread", anchor - anchor)
    return left.join(right, keys + ["_spread"], "left").drop("_spread")


def _greatest_per_key(df: DataFrame, keys: list[str], ordered: list[str]) -> DataFrame:
    best = F.max(F.struct(*ordered)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in ordered])


def sql_text_lookup(sql_texts: DataFrame) -> DataFrame:
    """One text row per (instance_id, sql_handle).

    A repeated handle keeps its greatest text in code-point order, then the
    greatest dbid, then the greatest objectid; NULL sorts lowest.
    """
    return _greatest_per_key(sql_texts, ["instance_id", "sql_handle"], ["text", "dbid", "objectid"])


def query_plan_lookup(query_plans: DataFrame) -> DataFrame:
    """One plan per (instance_id, plan_handle); repeated handles are exact copies."""
    return query_plans.select("instance_id", "plan_handle", "query_plan").distinct()


def db_name_lookup(db_catalog: DataFrame) -> DataFrame:
    """One database name per (instance_id, database_id)."""
    return db_catalog.select("instance_id", "database_id", "db_name")


def object_name_lookup(object_catalog: DataFrame) -> DataFrame:
    """``schema.object`` per (instance_id, dbid, objectid).

    NULL when either part is NULL: ``concat`` propagates NULL, whereas
    ``concat_ws`` would silently drop the missing part.
    """
    return object_catalog.select(
        "instance_id",
        "dbid",
        "objectid",
        F.concat(F.col("schema_name"), F.lit("."), F.col("object_name")).alias("qualified_name"),
    )


def page_type_lookup(page_catalog: DataFrame) -> DataFrame:
    """One page type per snapshot and page address."""
    return page_catalog.select(*K, "db_id", "file_id", "page_id", "page_type_desc")


def add_db_name(df: DataFrame, db_catalog: DataFrame, id_col: str = "database_id") -> DataFrame:
    """Add ``db_name`` for ``id_col`` in the row's instance; NULL if unknown."""
    names = db_name_lookup(db_catalog).withColumnRenamed("database_id", id_col)
    return df.join(names, ["instance_id", id_col], "left")


def add_page_address(df: DataFrame) -> DataFrame:
    """Parse ``page_resource`` (``db:file:page``) into three integers, 0 when missing."""
    return df.withColumns(
        {
            "db_id": page_address_part("page_resource", 1),
            "file_id": page_address_part("page_resource", 2),
            "page_id": page_address_part("page_resource", 3),
        }
    )


def add_page_type(df: DataFrame, page_catalog: DataFrame, row_id: list[str] | None = None) -> DataFrame:
    """Add ``page_type_desc`` of the waited-on page.

    Needs the page address columns and ``major_version``.  Servers before
    version 15 cannot name page types, so the column is NULL there.  Address
    (0, 0, 0) stands for "no page" (database and file ids start at 1); with
    ``row_id`` those rows, most requests, skip the lookup spread over all
    partitions.
    """
    no_page = (F.col("db_id") == 0) & (F.col("file_id") == 0) & (F.col("page_id") == 0)
    keys = K + ["db_id", "file_id", "page_id"]
    joined = left_lookup(df, page_type_lookup(page_catalog), keys, row_id, no_page)
    return joined.withColumn(
        "page_type_desc",
        F.when(F.col("major_version") >= 15, F.col("page_type_desc")),
    )


def add_sql_text(
    df: DataFrame, sql_texts: DataFrame, handle_col: str = "sql_handle", row_id: list[str] | None = None
) -> DataFrame:
    """Add ``text``, ``dbid`` and ``objectid`` of the batch behind ``handle_col``."""
    texts = sql_text_lookup(sql_texts).withColumnRenamed("sql_handle", handle_col)
    return left_lookup(df, texts, ["instance_id", handle_col], row_id)


def add_batch_utf16(
    df: DataFrame, sql_texts: DataFrame, handle_col: str = "sql_handle", row_id: list[str] | None = None
) -> DataFrame:
    """Add ``batch_utf16`` (the batch as UTF-16LE bytes), ``dbid`` and ``objectid``.

    The encoding runs on the lookup side, once per handle, rather than once
    per request; requests then slice their statement out of the bytes.
    """
    texts = sql_text_lookup(sql_texts).select(
        "instance_id",
        F.col("sql_handle").alias(handle_col),
        utf16("text").alias("batch_utf16"),
        "dbid",
        "objectid",
    )
    return left_lookup(df, texts, ["instance_id", handle_col], row_id)


def batch_details_lookup(sql_texts: DataFrame, object_catalog: DataFrame) -> DataFrame:
    """Per (instance_id, sql_handle): the batch as UTF-16LE bytes and its module name.

    The module name depends only on the handle, so it is resolved here, on
    the small lookup side, and requests need a single join for both.
    """
    texts = sql_text_lookup(sql_texts).select(
        "instance_id", "sql_handle", utf16("text").alias("batch_utf16"), "dbid", "objectid"
    )
    names = object_name_lookup(object_catalog).withColumnRenamed("qualified_name", "object_name")
    return texts.join(names, ["instance_id", "dbid", "objectid"], "left").select(
        "instance_id", "sql_handle", "batch_utf16", "object_name"
    )


def add_batch_details(
    df: DataFrame, sql_texts: DataFrame, object_catalog: DataFrame, row_id: list[str] | None = None
) -> DataFrame:
    """Add ``batch_utf16`` and ``object_name`` for the row's ``sql_handle``."""
    details = batch_details_lookup(sql_texts, object_catalog)
    return left_lookup(df, details, ["instance_id", "sql_handle"], row_id)


def add_object_name(df: DataFrame, object_catalog: DataFrame, row_id: list[str] | None = None) -> DataFrame:
    """Add ``object_name`` (schema.object) using the SQL text's dbid and objectid.

    The request's own database is deliberately not used: a module lives in
    the database its batch was compiled in.
    """
    names = object_name_lookup(object_catalog).withColumnRenamed("qualified_name", "object_name")
    return left_lookup(df, names, ["instance_id", "dbid", "objectid"], row_id)


def add_query_plan(df: DataFrame, query_plans: DataFrame, row_id: list[str] | None = None) -> DataFrame:
    """Add ``query_plan`` for the row's ``plan_handle``; NULL on a miss."""
    return left_lookup(df, query_plan_lookup(query_plans), ["instance_id", "plan_handle"], row_id)
