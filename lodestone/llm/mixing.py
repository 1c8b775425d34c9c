"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each filled with a block of words from one source. Slot n takes
the point frac(n * golden ratio), and the source whose share of the unit interval holds the point.
Such points are spread evenly over any stretch of slots, so every stretch of the mix comes close
to the target weights, which independent random draws do only over long stretches.

A source's documents are shuffled by a hash, laid end to end and cut into blocks of equal length.
The k-th slot of a source takes its k-th block; after the last block the source starts over.

Positions (of a slot among its source's, of a document in its source) are running sums in two
steps: sums of chunks first, then within a chunk. So no task holds a whole source, however large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.tables import WORD, read_table, stored

SPACE = r"[\x20\x09-\x0D]"
BLOCK_WORDS = 256
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
CELLS = 1024  # parts of the unit interval by which slots find their source
SLOTS_PER_CHUNK = 1 << 16
GOLDEN = 0.6180339887498949
GOLDEN_STEP = 2**20 * GOLDEN % 1  # counts slots by the million, which keeps their points exact


def targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """Adds `target` to (source, source_size): the words that the mix should take from each.

    Sources in code-point order, null last, weigh as `weights` says, repeating. They share
    `share` times all words; a source gives at most `most` times its size, and what is over goes
    to the others by weight. All sources short of that bound then have the same target per
    unit of weight, so it is enough to find this level."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("level", (total - before) / rest)
        .withColumn("target", F.least("cap", F.max("level").over(Window.partitionBy()) * F.col("weight")))
        .drop("weight", "cap", "level")
    )


def _running_start(rows: DataFrame, chunk: str, order: Sequence[Column], size: Column) -> DataFrame:
    """Adds `start`: the sum of `size` over the earlier rows of the same source, in the order of
    `chunk` and then `order`."""
    sized = rows.withColumn("_size", size)
    earlier = Window.partitionBy("_source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        sized.groupBy(F.col("source").alias("_source"), F.col(chunk).alias("_chunk")).agg(F.sum("_size").alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    )
    chunks = stored(chunks.select("_source", "_chunk", "_before"), "chunk-starts")
    within = Window.partitionBy("source", chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sized.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0)))
        .join(chunks, F.col("source").eqNullSafe(F.col("_source")) & (F.col(chunk) == F.col("_chunk")))
        .withColumn("start", F.col("_before") + F.col("_within"))
        .drop("_size", "_within", "_source", "_chunk", "_before", "_sum")
    )


def schedule(spark: SparkSession, sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(slot, source, pass, block, words) for `sources` (source, source_size, target).

    The schedule alone comes within a few blocks of each target. A source's slots beyond its
    target stay empty, missing ones follow at the end, and its last slot takes part of a block."""
    passes = F.floor(F.col("quota") / F.col("source_size"))
    sources = stored(
        sources.where("source_size > 0 AND target > 0")
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("slots", passes * F.col("blocks") + F.ceil((F.col("quota") - passes * F.col("source_size")) / block_words))
        .withColumn("upper", F.sum("target").over(Window.orderBy(F.asc_nulls_last("source"))) / F.sum("target").over(Window.partitionBy()))
        .withColumn("lower", F.coalesce(F.lag("upper").over(Window.orderBy(F.asc_nulls_last("source"))), F.lit(0.0))),
        "mix-sources",
    )
    count = sources.agg(F.sum("slots")).first()[0] or 0
    cells = sources.select(
        "source", "lower", "upper",
        F.explode(F.sequence(F.floor(F.col("lower") * CELLS), F.floor(F.col("upper") * CELLS))).alias("cell"),
    )
    point = F.pmod(F.shiftright("slot", 20) * F.lit(GOLDEN_STEP) + F.col("slot").bitwiseAND((1 << 20) - 1) * F.lit(GOLDEN), F.lit(1.0))
    drawn = (
        spark.range(count).withColumnRenamed("id", "slot").withColumn("point", point)
        .withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell").where("point >= lower AND point < upper")
        .select("slot", "source", F.floor(F.col("slot") / SLOTS_PER_CHUNK).alias("chunk"))
    )
    ranked = stored(_running_start(drawn, "chunk", [F.col("slot")], F.lit(1)).select("slot", "source", F.col("start").alias("rank")), "mix-slots")
    used = ranked.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("_used"))
    missing = (
        sources.join(used, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("_used", F.coalesce("_used", F.lit(0))).where("_used < slots")
        .select((F.lit(count) + F.col("_used")).alias("slot"), "source", F.explode(F.sequence("_used", F.col("slots") - 1)).alias("rank"))
    )
    facts = sources.select(F.col("source").alias("_source"), "source_size", "quota", "blocks", "slots")
    at = F.col("pass") * F.col("source_size") + F.col("block") * block_words
    length = F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words, F.col("quota") - at)
    return (
        ranked.unionByName(missing).join(facts, F.col("source").eqNullSafe(F.col("_source"))).where("rank < slots")
        .withColumn("pass", F.floor(F.col("rank") / F.col("blocks"))).withColumn("block", F.col("rank") % F.col("blocks"))
        .withColumn("words", length)
        .select("slot", "source", "pass", "block", "words")
    )


def sized_rows(docs: DataFrame) -> DataFrame:
    """(row, doc_id, source, size): `size` is the number of words, 0 for a null text."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size"))


def mix(rows: DataFrame, block_words: int = BLOCK_WORDS, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_PASSES) -> tuple[DataFrame, DataFrame]:
    """The mix of `rows` (row, doc_id, source, size; written to a table already).

    Returns the sources (source, source_size, target) and the filled slots, one row for each
    piece of a document: slot, row, pass, from_word (0-based), words. In the order of (slot,
    from_word) the pieces are the mix."""
    sources = stored(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "mix-targets")
    slots = schedule(rows.sparkSession, sources, block_words)
    shuffled = rows.where("size > 0").withColumn("hash", F.xxhash64("doc_id", "size")).withColumn("chunk", F.shiftright("hash", 52))
    laid = _running_start(shuffled, "chunk", [F.col("hash"), F.col("doc_id"), F.col("row")], F.col("size"))
    end = F.col("start") + F.col("size")
    pieces = laid.select(
        F.col("source").alias("_source"), "row", "start", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("_block"),
    )
    low = F.greatest("start", F.col("block") * block_words)
    high = F.least("end", F.col("block") * block_words + F.col("words"))
    filled = slots.join(pieces, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    return sources, filled.where(high > low).select("slot", "row", "pass", (low - F.col("start")).alias("from_word"), (high - low).alias("words"))


def mixed_amounts(docs: DataFrame) -> DataFrame:
    """How much of each document the mix takes.

    One row per row of `docs` (doc_id, text, source; other columns are ignored): doc_id, size in
    words, source_size, target (the words wanted from its source) and taken (the words that the
    mix takes of it, repeats counted; at most twice its size). Null is a source of its own and
    comes last. A text without words has size and taken 0. An empty table gives no rows."""
    rows = stored(sized_rows(docs), "mix-rows")
    sources, filled = mix(rows)
    taken = stored(filled.groupBy("row").agg(F.sum("words").alias("taken")), "mix-taken")
    facts = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return rows.join(taken, "row", "left").join(facts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents, with the columns of `docs`: a document that the mix takes twice comes
    twice, one that it takes in part keeps only those words and the white space after each, and one
    that it doesn't take is gone."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "mix-documents")
    size = F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long")
    _, filled = mix(stored(rows.select("row", "doc.doc_id", "doc.source", size.alias("size")), "mix-rows"))
    taken = filled.groupBy("row", "pass").agg(F.min("from_word").alias("start"), F.sum("words").alias("words"))
    taken = stored(taken.drop("pass"), "mix-taken")
    words = F.regexp_extract_all("doc.text", F.lit(rf"(?:^{SPACE}+)?{WORD}{SPACE}*"), F.lit(0))  # with the white space around them
    part = F.array_join(F.slice(words, (F.col("start") + 1).cast("int"), F.col("words").cast("int")), "")
    text = F.when(F.col("words") == size, F.col("doc.text")).otherwise(part)
    return rows.join(taken, "row").withColumn("doc", F.col("doc").withField("text", text)).select("doc.*")


def mixed_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    """`mixed_amounts` over the whole `documents` table."""
    return mixed_amounts(read_table(spark, root, "documents"))
