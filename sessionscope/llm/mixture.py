"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots, each one block of ``block_words`` words from
one source.  Slot t draws the golden-ratio point frac(t / phi); cumulative
weights over [0, 1) map the point to a source, so any stretch of the mix holds
the sources close to their weights.  A source's documents are shuffled and laid
end to end, once per pass, and cut into blocks; its k-th slot takes its k-th
block.  Slots beyond a source's target are left out and the few that are
missing follow at the end, so each source gives exactly its target.

Targets are shares of all words by weight, at most ``most_passes`` times what a
source holds; the excess goes to the others by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

PERIOD = 1 << 31
GOLDEN = 1327217885  # PERIOD / phi, odd, so every point of the grid comes once per period
CHUNK_SLOTS = 1 << 16
RANGE_ROWS = 20_000


def n_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none in null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """source, source_size, n_docs and target, one row per source.

    Sources in order of code point, null last, weigh ``weights`` in turn.  The
    level at which targets settle follows from the sources in order of the
    level that fills them: a source is full if the level of all later ones
    would overfill it.  Windows here span one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    everything, order = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    totals = totals.withColumn("_room", F.lit(float(most_passes)) * F.col("source_size"))
    by_level = Window.orderBy((F.col("_room") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    upto = by_level.rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("_room").over(upto) - F.col("_room")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")
    level = (F.sum("source_size").over(everything) - before) / weight_left
    totals = totals.withColumn("_level", level).withColumn("_full", F.col("_level") * F.col("weight") >= F.col("_room"))
    # The first source that isn't full has the level of all that follow it.
    settled = F.min(F.when(~F.col("_full"), F.struct(F.col("_room") / F.col("weight"), F.col("_level")))).over(everything)
    target = F.when(F.col("_full"), F.col("_room")).otherwise(settled["_level"] * F.col("weight"))
    return totals.withColumn("target", target).select("source", "source_size", "n_docs", "target")


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """slot, source and block: which block of which source each slot of the mix takes."""
    spark = targets.sparkSession
    quota = F.ceil(F.round("target") / block_words)
    everything = Window.partitionBy()
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    shares = targets.select("source", quota.cast("bigint").alias("quota")).where("quota > 0")
    shares = shares.withColumn("_to", F.sum("quota").over(upto)).withColumn("_all", F.sum("quota").over(everything))
    total, n_sources = shares.agg(F.coalesce(F.max("_all"), F.lit(0)), F.count("*")).first()
    # Both sides meet in equal cells of [0, 1); a source lies in each cell that it touches.
    cells = 8 * n_sources + 1
    low, high = (F.col("_to") - F.col("quota")) * (PERIOD / max(total, 1)), F.col("_to") * (PERIOD / max(total, 1))
    spans = shares.select("source", "quota", F.floor(low).alias("_low"), F.when(F.col("_to") == F.col("_all"), F.lit(PERIOD)).otherwise(F.floor(high)).alias("_high"))
    cell = lambda point: F.floor(point * cells / PERIOD)
    spans = spans.withColumn("_cell", F.explode(F.sequence(cell(F.col("_low")), cell(F.col("_high")))))
    slots = spark.range(total).select(F.col("id").alias("slot"), ((F.col("id") % PERIOD) * GOLDEN % PERIOD).alias("_point"))
    slots = slots.withColumn("_cell", cell(F.col("_point"))).join(spans, "_cell")
    slots = slots.where("_point >= _low and _point < _high").withColumn("_chunk", F.floor(F.col("slot") / CHUNK_SLOTS))
    # Ranks by chunks of slots, so that a large source isn't ranked by one task.
    chunks = slots.groupBy("source", "_chunk").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.withColumn("_before", F.sum("_n").over(earlier) - F.col("_n"))
    place = F.row_number().over(Window.partitionBy("source", "_chunk").orderBy("slot"))
    offsets = chunks.select(F.col("source").alias("_s"), F.col("_chunk").alias("_c"), "_before")
    ranked = slots.withColumn("_place", place).join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_chunk") == F.col("_c")))
    ranked = ranked.withColumn("block", F.col("_before") + F.col("_place") - 1).where("block < quota")
    drawn = chunks.groupBy("source").agg(F.sum("_n").alias("_drawn")).withColumnRenamed("source", "_s")
    missing = shares.join(drawn, F.col("source").eqNullSafe(F.col("_s")), "left").where("quota > coalesce(_drawn, 0)")
    missing = missing.select("source", F.explode(F.sequence(F.coalesce("_drawn", F.lit(0)), F.col("quota") - 1)).alias("block"))
    late = F.lit(total) + F.col("block") * n_sources
    return ranked.select("slot", "source", "block").unionByName(missing.select(late.alias("slot"), "source", "block"))


def mixed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    most_passes: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """(the documents with size, source_size and target; the pieces that make up the mix).

    A piece is ``words`` words of document ``doc_id`` from word ``first_word``
    on, in pass ``pass`` over its source, at ``slot`` of the mix.  Documents
    without words are in no piece.  Equal runs give equal mixes.
    """
    sizes = staged(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size")), "mixture-sizes"
    )
    targets = staged(source_targets(sizes, weights, most_passes), "mixture-targets")
    own = targets.withColumnRenamed("source", "_s")
    sized = sizes.join(own, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")

    # The shuffled order of a source: hash ranges, summed apart, and hashes within them.
    mark = F.xxhash64("doc_id", F.lit(seed))
    ranges = F.pmod(mark, F.ceil(F.col("n_docs") / RANGE_ROWS).cast("bigint"))
    laid = sized.where("size > 0").withColumn("_mark", mark).withColumn("_range", ranges)
    sums = laid.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.select(F.col("source").alias("_s"), F.col("_range").alias("_r"), (F.sum("_sum").over(earlier) - F.col("_sum")).alias("_before"))
    within = Window.partitionBy("source", "_range").orderBy("_mark", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    laid = laid.withColumn("_at", F.sum("size").over(within) - F.col("size"))
    laid = laid.join(sums, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    laid = laid.withColumn("_at", F.col("_at") + F.col("_before")).withColumn("_end", F.round("target").cast("bigint"))

    passes = F.sequence(F.lit(0), F.floor((F.col("_end") - F.col("_at") - 1) / F.col("source_size")).cast("int"))
    laid = laid.where("_at < _end").withColumn("pass", F.explode(passes))
    laid = laid.withColumn("_from", F.col("_at") + F.col("pass") * F.col("source_size"))
    laid = laid.withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("_end")))
    blocks = F.sequence(F.floor(F.col("_from") / block_words), F.floor((F.col("_to") - 1) / block_words))
    laid = laid.withColumn("block", F.explode(blocks))
    start = F.greatest(F.col("_from"), F.col("block") * block_words)
    end = F.least(F.col("_to"), (F.col("block") + 1) * block_words)
    pieces = laid.select("source", "block", "doc_id", "pass", (start - F.col("_from")).alias("first_word"), (end - start).alias("words"))
    slots = schedule(targets, block_words).withColumnsRenamed({"source": "_s", "block": "_b"})
    taken = pieces.join(slots, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b")))
    return sized, taken.select("slot", "source", "doc_id", "pass", "first_word", "words")


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """doc_id, size, source_size, target, taken (words the mix takes, repeats counted) and first_slot.

    ``first_slot`` is where the mix first takes words of the document, null if
    it takes none.  Null and empty texts have size 0 and are never taken; no
    documents give no rows.
    """
    sized, pieces = mixed(docs, **options)
    taken = pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    found = sized.join(taken, "doc_id", "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "first_slot")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents in the order of the mix, a row for each pass that takes any of their words; all columns stay.

    Written out, each file is one stretch of the mix, so it holds the sources
    close to their weights and can be trained on as it is.
    """
    _, pieces = mixed(docs, id_col=id_col, **options)
    turns = pieces.groupBy(F.col("doc_id").alias("_id"), "pass").agg(F.struct(F.min("slot"), F.min("first_word")).alias("_turn"))
    return docs.join(turns, docs[id_col] == F.col("_id")).orderBy("_turn", "_id").select(*[docs[c] for c in docs.columns])
