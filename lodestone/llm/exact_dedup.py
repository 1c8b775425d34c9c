"""Exact duplicate texts, found by naming blocks.

Every text is cut into blocks of a fixed number of characters. The distinct blocks are sorted
and numbered, so that a block's name is an integer and two blocks share a name only if they
are equal. Then neighbouring names are paired, the distinct pairs are numbered in turn, and so
on until one name is left for each text. Equal names mean equal texts: the names stand for the
texts themselves, not for a digest that could collide.

The text is shuffled once, to number the blocks. A block finds its name by a 64-bit key;
blocks that differ but share a key are told apart by their text. Every later step moves
integers only, and the number of steps grows with the logarithm of the longest text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.tables import lower_ascii, read_table, stored

BLOCK_CHARS = 8192


def normalised(text: Column) -> Column:
    """The form in which texts are compared: A to Z in lower case, null as the empty text."""
    return lower_ascii(F.coalesce(text, F.lit("")))


def _blocks(text: Column, block_chars: int) -> Column:
    """The text's blocks in order; the empty text is one empty block."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(cut)


def _numbered(values: DataFrame) -> DataFrame:
    """Distinct rows in sorted order within each partition, each with an integer name."""
    order = values.columns
    return values.distinct().sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(texts: DataFrame, block_chars: int) -> tuple[DataFrame, DataFrame]:
    """Names of all distinct blocks by (key, place among the blocks of that key), and the texts
    of those few blocks whose key another block has too."""
    blocks = texts.select(F.explode(_blocks(F.col("text"), block_chars)).alias("block"))
    names = stored(
        blocks.select(F.xxhash64("block").alias("key"), "block")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("block")).alias("same_key"))
        .select("key", F.size("same_key").alias("n"), F.posexplode("same_key").alias("place", "block"))
        .sortWithinPartitions("block")
        .select(
            "key", "place", F.monotonically_increasing_id().alias("name"),
            F.when(F.col("n") > 1, F.col("block")).alias("block"),
        ),
        "block-names",
    )
    shared = stored(names.where(F.col("block").isNotNull()).select("key", "place", "block"), "shared-keys")
    return names.select("key", "place", "name"), shared


def identities(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): `row` (a number of its own), doc_id,
    text_sha256, and `identity`, equal for two rows exactly if their normalised texts are."""
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    names, shared = _name_blocks(texts, block_chars)
    rows = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.sha2("text", 256).alias("text_sha256"), _blocks(F.col("text"), block_chars).alias("blocks"),
    )
    placed = (
        rows.select("row", "doc_id", "text_sha256", F.size("blocks").alias("width"), F.posexplode("blocks").alias("pos", "block"))
        .withColumn("key", F.xxhash64("block"))
        .join(shared, ["key", "block"], "left")
        .select(
            "row", "pos", "width", "key", F.coalesce("place", F.lit(0)).alias("place"),
            *[F.when(F.col("pos") == 0, F.col(c)).alias(c) for c in ("doc_id", "text_sha256")],
        )
    )
    placed = stored(placed, "text-blocks")
    level = stored(placed.join(names, ["key", "place"]).select("row", "pos", "width", "name"), "named-blocks")
    done, step = [], 0
    while True:
        done.append(level.where(F.col("width") == 1).select("row", F.struct(F.lit(step).alias("step"), "name").alias("identity")))
        level = level.where(F.col("width") > 1)
        if level.isEmpty():
            break
        level, step = _name_pairs(level), step + 1
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return placed.where(F.col("pos") == 0).select("row", "doc_id", "text_sha256").join(found, "row")


def _name_pairs(level: DataFrame) -> DataFrame:
    """Halves the names of every text: neighbours 0 and 1, 2 and 3, ... get one name. A last
    name without a neighbour is paired with -1, which names nothing."""
    pairs = stored(
        level.groupBy("row", F.shiftright("pos", 1).alias("pos"), F.shiftright(F.col("width") + 1, 1).alias("width")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        ),
        "name-pairs",
    )
    names = stored(_numbered(pairs.select("left", "right")), "pair-names")
    return stored(pairs.join(names, ["left", "right"]).select("row", "pos", "width", "name"), "named-pairs")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Which rows of `docs` (doc_id, text; other columns are ignored) repeat another's text.

    One row per row of `docs`: doc_id, keep_id (the doc_id of the row that stays), group_size,
    kept, text_sha256 (of the normalised text in UTF-8). Of equal texts the row with the
    largest doc_id stays; a null doc_id is smaller than any other, and of rows that repeat the
    doc_id as well, one stays. A null text equals the empty one. An empty table gives no rows.
    """
    named = stored(identities(docs, block_chars), "text-identities")
    groups = stored(
        named.groupBy("identity").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")),
        "text-groups",
    )
    return named.join(groups, "identity").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `exact_duplicates` keeps, with all their columns."""
    kept = stored(exact_duplicates(docs).where("kept").select(F.struct("doc_id", "text_sha256").alias("key")), "kept-texts")
    sha = F.sha2(normalised(F.col("text")), 256).alias("text_sha256")
    keyed = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", sha).alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """`exact_duplicates` over the whole `documents` table."""
    return exact_duplicates(read_table(spark, root, "documents"))
