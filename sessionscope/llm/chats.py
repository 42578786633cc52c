"""Logged conversations as training texts.

A chat service logs the whole conversation at every turn, so most logged
conversations are the beginning of a longer one.  Each turn gets a hash of all
turns up to it.  A conversation whose last hash appears inside another one is
a snapshot of it and goes; of equal conversations the smallest id stays.  The
rest is rendered.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_TURNS = 1000  # turns handled, and rendered, together


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add place (from 0) and two hashes of all turns up to each one.

    A turn's hashes depend on its place; joined by exclusive or, they stand for
    the sequence.  Conversations are worked off in stretches of turns, whose
    sizes and hashes are then carried over, so a long one isn't a single task.
    """
    stretch = F.floor(F.coalesce("turn", F.lit(2**62)) / CHUNK_TURNS)
    turns = turns.withColumn("_stretch", stretch)
    # Repeated rows count once; different rows of one turn follow each other by role and text.
    turns = turns.dropDuplicates(["conv_id", "turn", "role", "text"])
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("conv_id", "_stretch").agg(F.count("*").alias("_n"))
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    order = Window.partitionBy("conv_id", "_stretch").orderBy("turn", "role", "text")
    placed = turns.join(sizes, ["conv_id", "_stretch"]).withColumn("place", F.row_number().over(order) - 1 + F.col("_before"))
    own = {f"_h{i}": F.xxhash64(F.lit(i), "place", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))) for i in (1, 2)}
    placed = placed.withColumns(own)
    sums = placed.groupBy("conv_id", "_stretch").agg(*(F.bit_xor(f"_h{i}").alias(f"_x{i}") for i in (1, 2)))
    sums = sums.withColumns({f"_x{i}": F.coalesce(F.bit_xor(f"_x{i}").over(earlier), F.lit(0)) for i in (1, 2)})
    upto = Window.partitionBy("conv_id", "_stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.join(sums, ["conv_id", "_stretch"])
    hashes = {f"hash{i}": F.bit_xor(f"_h{i}").over(upto).bitwiseXOR(F.col(f"_x{i}")) for i in (1, 2)}
    return joined.withColumns(hashes).drop("_stretch", "_before", "_h1", "_h2", "_x1", "_x2")


def maximal(turns: DataFrame) -> DataFrame:
    """The turns, with place, of conversations that no other one begins with or equals."""
    hashed = prefix_hashes(turns)
    last = hashed.groupBy("conv_id").agg(F.max_by(F.struct("place", "hash1", "hash2"), "place").alias("_end"))
    key = ["place", "hash1", "hash2"]
    ends = last.select("conv_id", "_end.*").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    lengths = last.select("conv_id", F.col("_end.place").alias("_last"))
    inner = hashed.select("conv_id", *key).join(lengths, "conv_id").where("place < _last").select(*key).distinct()
    kept = ends.join(inner, key, "left_anti").select("conv_id")
    return hashed.join(kept, "conv_id", "left_semi")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn between its markers; markers inside the text are broken up, so no text can open a turn."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    name = F.regexp_replace(F.coalesce(role, F.lit("unknown")), r"[^A-Za-z0-9_-]", "_")
    return F.concat(F.lit("<|im_start|>"), name, F.lit("\n"), plain, F.lit("<|im_end|>\n"))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """conv_id, part, n_turns and text of each maximal conversation in (conv_id, turn, role, text).

    Conversations of more than ``CHUNK_TURNS`` turns go on in further parts.
    Null roles are named unknown, null texts are empty, and rows without a
    turn number come last.  A row without a conversation id is a conversation of
    one turn, whose conv_id stays null.  An empty table gives an empty result.
    """
    columns = ("turn", "role", "text")
    # The hash passes over nulls, so it also gets where they are.
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)))
    # Of equal conversations one with an id stays, as false comes before true.
    key = F.struct(F.col("conv_id").isNull().alias("none"), F.col("conv_id").alias("id"), alone.alias("alone"))
    turns = maximal(conversations.select(key.alias("conv_id"), "turn", "role", "text"))
    rows = turns.select("conv_id", F.floor(F.col("place") / CHUNK_TURNS).alias("part"), "place", rendered_turn(F.col("role"), F.col("text")).alias("_turn"))
    parts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", "_turn"))).alias("_turns"))
    return parts.select(F.col("conv_id.id").alias("conv_id"), "part", "n_turns", F.array_join(F.col("_turns._turn"), "").alias("text"))
