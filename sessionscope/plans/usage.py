"""Who and what uses a server: CPU by login and hour, what is unusual right now, load by table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import fold, hour_start, micros_between
from ..operators import add_db_name
from ..operators.lookups import batch_details_lookup
from ..sources import K, Telemetry, latest_snapshots
from .load import request_cpu_deltas
from .reports import requests_in_flight

_HOUR = "interval 1 hour"


def hourly_cpu_by_login(t: Telemetry) -> DataFrame:
    """CPU that each login used on each server per clock hour, and how many requests it had running.

    What a request used between two readings is spread evenly over the time
    between them; its first reading counts from its start.  If the clocks
    disagree about the start, all of it counts at the moment of the reading.
    """
    used = request_cpu_deltas(t).withColumn("_from", F.coalesce("previous_ts", F.least("start_time", "sample_ts")))
    length = micros_between("_from", "sample_ts")
    hours = F.sequence(hour_start("_from"), hour_start("sample_ts"), F.expr(_HOUR))
    parts = used.withColumn("_length", length).withColumn("hour", F.explode(hours))
    # A stretch that ends on the full hour has no part in the hour that begins there.
    parts = parts.where((F.col("_length") == 0) | (F.col("hour") < F.col("sample_ts")))
    inside = micros_between(F.greatest("_from", "hour"), F.least("sample_ts", F.col("hour") + F.expr(_HOUR)))
    share = F.when(F.col("_length") == 0, F.lit(1.0)).otherwise(inside / F.col("_length"))
    # By request first: readings already lie together by request, so this needs no shuffle and leaves few rows for the next.
    group = ["instance_id", "hour", "login_name"]
    parts = parts.withColumn("login_name", fold("login_name")).withColumn("_cpu", F.col("cpu_used_ms") * share)
    by_request = parts.groupBy(*group, "session_key", "request_id", "start_time").agg(F.sum("_cpu").alias("_cpu"))
    return by_request.groupBy(*group).agg(F.sum("_cpu").alias("cpu_used_ms"), F.count("*").alias("requests"))


def unusual_load_now(t: Telemetry) -> DataFrame:
    """How many requests each login, program, database, command, wait and module has now, and how many it usually has.

    Now is a server's newest snapshot; usual is the mean over all its earlier
    ones, those without requests included, and NULL if there are none.  What
    used to run and is missing now has a row too.
    """
    snapshots = t.snapshots().select(*K).distinct()
    newest = latest_snapshots(snapshots).withColumnRenamed("snapshot_ts", "_newest")
    earlier = snapshots.groupBy("instance_id").agg((F.count("*") - 1).alias("_earlier"))
    servers = newest.join(earlier, "instance_id")

    # Counted before names are looked up, so that the lookups meet one row per combination.
    own = [fold("login_name").alias("login_name"), fold("program_name").alias("program_name"), "command", "wait_type"]
    requests = requests_in_flight(t).join(newest, "instance_id")
    is_now = F.col("snapshot_ts") == F.col("_newest")
    counted = requests.groupBy("instance_id", *own, "database_id", "sql_handle").agg(F.count_if(is_now).alias("_now"), F.count_if(~is_now).alias("_before"))
    modules = batch_details_lookup(t.raw("sql_texts"), t.distinct("object_catalog")).select("instance_id", "sql_handle", "object_name")
    named = add_db_name(counted, t.distinct("db_catalog")).join(modules, ["instance_id", "sql_handle"], "left")

    dimensions = ["login_name", "program_name", "db_name", "command", "wait_type", "object_name"]
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    found = named.select("instance_id", "_now", "_before", F.inline(values))
    found = found.groupBy("instance_id", "dimension", "value").agg(F.sum("_now").alias("requests_now"), F.sum("_before").alias("_before"))
    usual = F.when(F.col("_earlier") > 0, F.col("_before") / F.col("_earlier"))
    found = found.join(servers, "instance_id").withColumn("usual_requests", usual)
    return found.select(
        "instance_id", "dimension", "value", "requests_now", "usual_requests", (F.col("requests_now") - F.col("usual_requests")).alias("excess")
    )


_COMMENT_OR_LITERAL = r"--[^\n]*+|(?s:/\*.*?\*/)|'[^']*+'"
_PART = r"""(?:\[[^\]]++\]|"[^"]++"|[\p{L}_][\p{L}\p{N}_$#@]*+)"""
_NAME = rf"{_PART}(?:\s*+\.{{1,2}}\s*+{_PART})*+"
_WORD_START = r"(?i)(?<![\p{L}\p{N}_@#$.])"
_TOP = r"(?:\s++top\s*+\([^)]*+\))?+"
_DELETE_FROM = rf"{_WORD_START}delete{_TOP}\s++from\b"
_WRITTEN = (
    rf"{_WORD_START}(?:(?:insert|merge){_TOP}(?:\s++into)?+|(?:update|delete){_TOP}|truncate\s++table|into)\s++"
    rf"(?!(?:as|default|of|output|set|statistics|values|when)\b)({_NAME})"
)
_READ = rf"{_WORD_START}(?:from|join)\s++({_NAME})(?!\s*+\()"  # a name before a bracket is a function
_COMMON_TABLE = rf"(?i)(?:\bwith|,|\))\s*+({_NAME})\s*+(?:\([^()]*+\)\s*+)?+as\s*+\("


def table_accesses(batch: str) -> Column:
    """The tables that a SQL batch names, as a set of ``struct<table_name, access>`` with access ``read`` or ``write``.

    Names are lower-cased, without quotation, and keep the schema they are
    written with.  Comments, string literals, functions, variables, temporary
    tables and the batch's own common table expressions don't count.  An update
    or deletion through an alias counts under the alias.
    """
    code = F.regexp_replace(F.regexp_replace(batch, _COMMENT_OR_LITERAL, " "), _DELETE_FROM, "delete")
    plain = lambda name: F.lower(F.regexp_replace(name, r'[\[\]"\s]', ""))
    names = lambda pattern: F.transform(F.regexp_extract_all(code, F.lit(pattern), F.lit(1)), plain)
    tables = lambda pattern, access: F.transform(
        F.array_except(names(pattern), names(_COMMON_TABLE)), lambda name: F.struct(name.alias("table_name"), F.lit(access).alias("access"))
    )
    return F.concat(tables(_READ, "read"), tables(_WRITTEN, "write"))


def table_load(t: Telemetry) -> DataFrame:
    """Tables that each server's SQL batches read and write, with the requests and CPU that ran through those batches.

    A request's CPU counter is cumulative, so a request seen in several
    snapshots counts once, with its highest reading.  It counts whole for each
    table of its batch.  Each batch is looked at once, however often it ran.
    """
    request = ["instance_id", "database_id", "sql_handle", "session_id", "request_id", "start_time"]
    requests = t.table("requests").where("sql_handle is not null").groupBy(*request).agg(F.max("cpu_time").alias("_cpu"))
    used = requests.groupBy("instance_id", "database_id", "sql_handle").agg(F.count("*").alias("_requests"), F.sum("_cpu").alias("_cpu"))
    texts = t.raw("sql_texts").groupBy("instance_id", "sql_handle").agg(F.max("text").alias("_text"))
    tables = texts.select("instance_id", "sql_handle", F.inline(table_accesses("_text")))
    return used.join(tables, ["instance_id", "sql_handle"]).groupBy("instance_id", "database_id", "table_name", "access").agg(
        F.count("*").alias("batches"), F.sum("_requests").alias("requests"), F.sum("_cpu").alias("total_cpu_ms")
    )
