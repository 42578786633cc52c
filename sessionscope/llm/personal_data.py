"""Personal data in texts, with the words that would give it away.

Addresses and numbers are found by pattern.  A word can disclose them as well:
if several documents hold both a rare word and the same address, and hardly
any others hold the word, whoever reads the word knows the address.  How much
a word reveals is its pointwise mutual information with the value, as a share
of the value's own information; both come from counts over the whole corpus.
Words above the threshold are reported, and removed, wherever they stand, also
in documents that don't state the value.

All steps are DataFrame functions.  A match is marked in the text by a control
character, so that splitting gives matches and gaps in turn; running sums of
their lengths are the offsets.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

KINDS = ("email", "ip", "card", "phone", "term")
MARK, OTHER = "\x01", "\x02"
BANDS = 12
CONTEXT = 64  # characters on either side of a value that tell whether it stands in a copy of the same passage

# A match begins where a run of its characters does, or right after the match before: the same
# matches as without that condition, but without trying each character of long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without a match of these can't have one of the longer patterns.
HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}

# What a text with a valid value matches; a card number has at least 12 digits.
STATED = PATTERNS | {"card": r"[0-9](?:[\x20-]?[0-9]){11}"}

# Words that can be terms are the first group; those inside an email address are part of the value.
WORDS = PATTERNS["email"] + r"|(\p{L}{4,}+)"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right counts double."""
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    n = F.length(_digits(value))
    parts = F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    card = F.when(n.between(12, 19), _luhn(_digits(value))).otherwise(False)
    return F.when(kind == "ip", parts).when(kind == "card", card).when(kind == "phone", n.between(9, 15)).otherwise(True)


def can_state_a_value(text_col: str) -> Column:
    """False for texts that surely hold no address or number: most of them, so they needn't be shuffled to meet the values."""
    text = F.col(text_col)
    return reduce(or_, (text.rlike(HINTS[kind]) & text.rlike(pattern) for kind, pattern in STATED.items()))


def found_values(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, kind, start, end, value, and the text before and after, of all addresses and numbers."""
    plain = F.translate(F.col(text_col), MARK, OTHER)
    cut = lambda kind: F.when(
        F.col(text_col).rlike(HINTS[kind]), F.split(F.regexp_replace(plain, PATTERNS[kind], f"{MARK}$0{MARK}"), MARK)
    )
    cuts = F.array(*(F.struct(F.lit(kind).alias("kind"), cut(kind).alias("pieces")) for kind in PATTERNS))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.explode(cuts).alias("_cut")).where(F.size("_cut.pieces") > 1)
    rows = rows.select("doc_id", "_cut.kind", F.posexplode("_cut.pieces").alias("_at", "_piece"))
    match = F.col("_at") % 2 == 1
    rows = rows.select(
        "doc_id",
        "kind",
        "_at",
        F.length("_piece").alias("_length"),
        F.when(match, F.col("_piece")).alias("value"),
        F.when(~match, F.substring("_piece", 1, CONTEXT)).alias("_head"),
        F.when(~match, F.right(F.col("_piece"), F.lit(CONTEXT))).alias("_tail"),
    )
    order = Window.partitionBy("doc_id", "kind").orderBy("_at")
    end = F.sum("_length").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    rows = rows.withColumns({"end": end, "before": F.lag("_tail").over(order), "after": F.lead("_head").over(order)})
    rows = rows.where(F.col("value").isNotNull() & _valid(F.col("kind"), F.col("value")))
    return rows.select("doc_id", "kind", (F.col("end") - F.col("_length")).alias("start"), "end", "value", "before", "after")


def _words(docs: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    """(doc_id, others, term): the distinct words of each document."""
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.col(text_col), F.lit(WORDS), F.lit(1)), F.lower))
    return docs.select(F.col(id_col).alias("doc_id"), *others, F.explode(words).alias("term")).where("term != ''")


def _first_of_copies(holders: DataFrame, docs: DataFrame) -> DataFrame:
    """Holders (value, doc_id, context) with ``first``: whether no smaller doc_id with the value looks like a near copy.

    Near copies agree in one of ``BANDS`` groups of four minima over their
    hashed runs of five words: almost surely if three quarters of these are the
    same, hardly ever if a fifth is.
    """
    words = F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " ")
    docs = docs.join(holders.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", words.alias("_w"))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_w") - 4, F.lit(1))), lambda i: F.xxhash64(F.slice("_w", i, F.lit(5))))
    docs = docs.select("doc_id", runs.alias("_runs"))
    least = lambda seed: F.array_min(F.transform("_runs", lambda h: F.xxhash64(h, F.lit(seed))))
    bands = F.array(*(F.xxhash64(F.lit(b), *(least(4 * b + i) for i in range(4))) for b in range(BANDS)))
    rows = holders.join(docs.select("doc_id", F.explode(bands).alias("_band")), "doc_id")
    first = rows.groupBy("value", "_band").agg(F.min("doc_id").alias("_first"))
    rows = rows.join(first, ["value", "_band"]).groupBy("value", "doc_id")
    return rows.agg(F.first("context").alias("context"), F.first("n_value").alias("n_value"), F.bool_and(F.col("doc_id") == F.col("_first")).alias("first"))


def disclosing_terms(
    docs: DataFrame, values: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, least_contexts: int = 3
) -> DataFrame:
    """(value, term): words that reveal a value by at least ``threshold`` of its information.

    Only words that share documents with the value in ``least_contexts``
    different contexts count, those of near copies as one, so copies of one
    text reveal nothing.
    """
    holders = values.groupBy("value", "doc_id").agg(F.min(F.xxhash64("before", "after")).alias("context"))
    spread = holders.groupBy("value").agg(F.count("*").alias("n_value"), F.count_distinct("context").alias("_contexts"))
    holders = holders.join(spread.where(F.col("_contexts") >= least_contexts).drop("_contexts"), "value")
    stating = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(can_state_a_value("text"))
    holders = staged(_first_of_copies(holders, stating), "personal-holders")
    n_docs = docs.count() + 1
    own = F.log(n_docs / F.least("n_value", F.lit(max(n_docs - 1, 1))))
    # A word shares at most all documents of the value; more common ones can't reach the threshold.
    most = F.log("n_value") + (1 - threshold) * own + 1e-9
    # What shares documents with a value is counted before its frequency in the corpus is looked up: few pairs are left by then.
    held = holders.groupBy("doc_id").agg(F.collect_list(F.struct("value", "n_value", "first", "context")).alias("_values"))
    near = _words(stating.join(held, "doc_id"), "doc_id", "text", "_values").select("term", F.inline("_values"))
    pairs = near.groupBy("value", "term").agg(
        F.first("n_value").alias("n_value"), F.count("*").alias("n_both"), F.count_distinct(F.when(F.col("first"), F.col("context"))).alias("_contexts")
    )
    pairs = pairs.where(F.col("_contexts") >= least_contexts)
    words = _words(docs, id_col, text_col).groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") >= least_contexts)
    shared = own + F.log(F.col("n_both") / F.col("n_term"))
    return pairs.join(words, "term").where((F.log("n_term") <= most) & (shared >= threshold * own)).select("value", "term")


def occurrences(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, start and end of every place where one of the terms stands."""
    holders = _words(docs, id_col, text_col).join(terms, "term", "left_semi").select(F.col("doc_id").alias(id_col)).distinct()
    pieces = F.split(F.regexp_replace(F.translate(F.col(text_col), MARK, OTHER), WORDS, f"{MARK}$0{MARK}"), MARK)
    rows = docs.join(holders, id_col, "left_semi").select(F.col(id_col).alias("doc_id"), F.posexplode(pieces).alias("_at", "_piece"))
    end = F.sum(F.length("_piece")).over(Window.partitionBy("doc_id").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    rows = rows.withColumn("end", end).where("_at % 2 = 1").withColumn("term", F.lower("_piece")).join(terms, "term", "left_semi")
    return rows.select("doc_id", (F.col("end") - F.length("_piece")).alias("start"), "end")


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, least_contexts: int = 3) -> DataFrame:
    """doc_id and spans, an array of (start, rank, end, kind) in order, of documents that have any.

    Offsets count characters and ``end`` is exclusive.  ``rank`` is the place
    of the kind in ``KINDS``; kind ``term`` marks disclosing words.
    """
    values = staged(found_values(docs, id_col, text_col), "personal-values")
    terms = staged(disclosing_terms(docs, values, id_col, text_col, threshold, least_contexts).select("term").distinct(), "personal-terms")
    every = values.select("doc_id", "kind", "start", "end")
    if not terms.isEmpty():
        every = every.unionByName(occurrences(docs, terms, id_col, text_col).withColumn("kind", F.lit("term")))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    return every.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets; words that disclose it go.

    Of spans that overlap, the replacement covers all and names the first.
    """
    spans = personal_spans(docs, id_col, text_col, **options).select(F.col("doc_id").alias(id_col), F.explode("spans").alias("_s")).select(id_col, "_s.*")
    order = Window.partitionBy(id_col).orderBy("start", "rank")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_part", (F.col("start") >= F.coalesce(reach, F.lit(0))).cast("int")).withColumn("_part", F.sum("_part").over(order))
    merged = spans.groupBy(id_col, "_part").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", F.struct("start", "rank")).alias("kind"))
    merged = merged.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("_spans"))
    text, all_spans = F.col(text_col), F.col("_spans")

    def piece(span: Column, i: Column) -> Column:
        last = F.when(i > 0, F.get(all_spans, i - 1)["end"]).otherwise(0)
        name = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.concat(F.substring(text, last + 1, span["start"] - last), name)

    rest = F.substring(text, F.element_at(all_spans, -1)["end"] + 1, F.length(text))
    clean = F.when(all_spans.isNull(), text).otherwise(F.concat(F.array_join(F.transform(all_spans, piece), ""), rest))
    return docs.join(merged, id_col, "left").withColumn(text_col, clean).select(docs.columns)
