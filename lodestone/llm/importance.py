"""Drawing the documents that look most like a target set of texts, by importance resampling.

Texts are bags of hashed word n-grams. How much more frequent a bucket of n-grams is in the target
than in the corpus is its gain; the mean gain of a document's n-grams is its weight. Adding Gumbel
noise to the weights and taking the highest sums draws without replacement in proportion to them.

N-grams repeat a lot, so each batch gives every distinct one a slot of an open-addressed table. The
keys are 64-bit hashes, checked against the bytes. A slot has the n-gram's bucket and its count in the
batch; an occurrence only has the number of its slot, by which it finds its gain.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodestone.llm.tables import LOWER_BYTES, read_table, stored, text_parts
from lodestone.operators.ranking import global_positions

BUCKETS = 10_000
LONGEST_GRAM = 1  # words
LEAST_WORDS = 20  # shorter documents are never drawn
PERCENT = 10  # of the documents that are long enough
SEED = 2024
SCALE = 1000  # gains and noise are whole thousandths

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass
class Interned:
    """`slots` has the slot of each occurrence, in order; the other two have a value for each slot."""

    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def intern(grams: list[bytes], buckets: int = BUCKETS) -> Interned:
    """Gives equal n-grams one slot. All occurrences look for theirs at once: those that meet another
    n-gram go on to the next slot, and of several that meet an empty one, one takes it."""
    size = 1 << (2 * len(grams)).bit_length()  # at most half full
    keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(grams))
    texts = np.fromiter(grams, object, len(grams))
    holder = np.full(size, -1)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    seeking = np.arange(len(grams))
    while len(seeking):
        at = slots[seeking]
        free = holder[at] < 0
        holder[at[free]] = seeking[free]
        met = holder[at]
        same = keys[met] == keys[seeking]
        same[same] = texts[met[same]] == texts[seeking[same]]
        seeking = seeking[~same]
        slots[seeking] = (slots[seeking] + 1) % size
    used = np.flatnonzero(holder >= 0)
    bucket = np.zeros(size, np.int64)
    bucket[used] = np.fromiter(map(zlib.crc32, texts[holder[used]]), np.int64, len(used)) % buckets
    return Interned(slots, bucket, np.bincount(slots, minlength=size))


def grams_of(text: bytes, longest: int = LONGEST_GRAM) -> tuple[int, list[bytes]]:
    """The number of words of a UTF-8 text, and all runs of 1 to `longest` of its words."""
    words = _WORD.findall(text.translate(LOWER_BYTES))
    grams = list(words)
    for n in range(2, longest + 1):
        grams += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return len(words), grams


def _texts(part: pa.RecordBatch) -> Iterator[bytes]:
    return (t.as_py() or b"" for t in part.column("text"))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_GRAM) -> np.ndarray:
    """How many n-grams of the column `text` fall into each bucket. Every task sends one number a
    bucket at most, and so does Spark to its driver."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for part in text_parts(batches):
            table = intern(list(chain.from_iterable(grams_of(t, longest)[1] for t in _texts(part))), buckets)
            np.add.at(found, table.buckets, table.counts)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["bucket", "count"])

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(scan, "bucket bigint, count bigint")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("count").alias("count")).collect():
        total[row["bucket"]] = row["count"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded
    down; one n-gram is added to every bucket."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus, target)], np.int64)


def weights(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_GRAM) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row: the mean gain of the text's n-grams, rounded
    down; 0 without any."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            found = [grams_of(t, longest) for t in _texts(part)]
            sizes = np.array([len(grams) for _, grams in found], np.int64)
            table = intern(list(chain.from_iterable(grams for _, grams in found)), len(gains))
            so_far = np.concatenate([[0], np.cumsum(gains[table.buckets][table.slots])])
            ends = np.cumsum(sizes)
            mean = (so_far[ends] - so_far[ends - sizes]) // np.maximum(sizes, 1)
            columns = [part.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array(sizes), pa.array(mean)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint"
    )


def gumbel(key: Column, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise, rounded down, that depends on `key` and `seed` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS, longest: int = LONGEST_GRAM, seed: int = SEED,
) -> DataFrame:
    """Draws `percent` of the documents that have `least_words` words, likelier ones the more they look
    like the texts of `target` (text).

    One row per row of `docs` (doc_id, text; other columns are ignored): doc_id, n_features, weight,
    score (weight and noise) and rank, the place among the drawn ones, which is null for the others.
    Equal scores go by doc_id, null last. Null texts have no words. Reruns draw the same documents, and
    repeated rows have equal scores. An empty `docs` gives no rows; an empty `target` makes every
    weight depend on how rare a document's n-grams are."""
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = weights(docs, gains, longest).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    scored = stored(scored, "importance-scores")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features")]
    placed = global_positions(scored.where(long_enough), order)
    ranked = placed.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    others = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(others.select(*columns))


def resample_job(spark: SparkSession, root: str) -> DataFrame:
    """`resample` over the whole `documents` table towards the texts of `benchmark`."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
