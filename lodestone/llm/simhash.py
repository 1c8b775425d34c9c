"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A text's fingerprint has 64 bits; texts that share most word shingles differ in few bits. To find
all fingerprints within a few bits of each other without comparing every pair, the fingerprints
are partitioned by their Hamming distance to vantage points: those within the median distance go
to one side, the others to the other. By the triangle inequality a fingerprint can only have a
neighbour on a side if its own distance is within `max_bits` of that side's bound.

The upper levels of the tree, built from a bounded sample, cut the fingerprints into shards. Each
fingerprint lives in one shard and also visits the later shards that its bounds overlap, so every
pair meets in one task. Inside a shard the tree goes on in numpy. The sample only balances the
shards; every link is found whatever the vantage points are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.components import components
from lodestone.llm.tables import read_table, sampled, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARD_SIZE = 8192  # fingerprints that live in one shard, about
SAMPLE_SIZE = 16384  # fingerprints, about, from which the vantage points are chosen
LEAF_SIZE = 256  # fingerprints compared one by one at the tree's leaves
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: each bit is that of most shingles' XXH64."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) for each row of `docs`; a null text has the fingerprint of an empty one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")]
            simhash = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), simhash], ["doc_id", "simhash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(scan, f"doc_id {kind}, simhash bigint")


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).astype(np.int16)


def close_pairs(points: np.ndarray, queries: np.ndarray, max_bits: int, leaf: int = LEAF_SIZE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in points, in queries) of all pairs that differ in at most `max_bits` bits."""
    todo = [(np.arange(len(points)), np.arange(len(queries)))]
    while todo:
        p, q = todo.pop()
        if not len(p) or not len(q):
            continue
        vantage = points[p[0]]
        near = _distance(points[p], vantage)
        bound = int(np.median(near))
        inside = near <= bound
        if len(p) <= leaf or inside.all():
            step = max(1, 2**20 // len(p))
            for at in range(0, len(q), step):
                part = q[at : at + step]
                i, j = np.nonzero(np.bitwise_count(points[p][:, None] ^ queries[part][None, :]) <= max_bits)
                if len(i):
                    yield p[i], part[j]
            continue
        far = _distance(queries[q], vantage)
        todo.append((p[inside], q[far <= bound + max_bits]))
        todo.append((p[~inside], q[far > bound - max_bits]))


def _merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Gives linked positions the smallest label of their group."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels = up


def _shard_links(prints: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links within one shard, at most one for each fingerprint: to the smallest of its group.
    A group of n fingerprints gives n - 1 links, not a link for every pair."""
    values = np.sort(prints["simhash"].to_numpy())
    home = np.sort(prints.loc[prints["home"], "simhash"].to_numpy())
    at_home = np.searchsorted(values, home)
    labels = np.arange(len(values))
    for p, q in close_pairs(home.view(np.uint64), values.view(np.uint64), max_bits):
        labels = _merged(labels, at_home[p], q)
    linked = labels != np.arange(len(values))
    return pd.DataFrame({"a": values[linked], "b": values[labels[linked]]})


def _vantage_tree(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """(vantage point, bound) of each inner node, in heap order: children of i at 2i+1, 2i+2."""
    groups, nodes = [sample], []
    for _ in range(2**depth - 1):
        here = groups.pop(0)
        vantage = here[0] if len(here) else np.uint64(0)
        near = _distance(here, vantage)
        bound = int(np.median(near)) if len(here) else 32
        nodes.append((int(vantage), bound))
        groups += [here[near <= bound], here[near > bound]]
    return nodes


def _visits(values: np.ndarray, nodes: list[tuple[int, int]], max_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, values, whether they live there) for every shard that the values' bounds overlap.
    Of the shards besides its own, a value visits only later ones: the other value of a pair
    visits for the rest."""
    todo = [(0, values, np.ones(len(values), bool), np.zeros(len(values), bool))]
    while todo:
        node, here, home, later = todo.pop()
        keep = home | later
        here, home, later = here[keep], home[keep], later[keep]
        if node >= len(nodes):
            yield node - len(nodes), here, home
            continue
        vantage, bound = nodes[node]
        near = _distance(here.view(np.uint64), np.uint64(vantage))
        inside = near <= bound
        todo.append((2 * node + 1, here, home & inside, later & (near <= bound + max_bits)))
        todo.append((2 * node + 2, here, home & ~inside, (later & (near > bound - max_bits)) | (home & inside & (near > bound - max_bits))))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column simhash) that join exactly those groups
    which pairs of at most `max_bits` differing bits join."""
    count = prints.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / shard_size))))
    sample = sampled(prints.select("simhash"), "simhash", SAMPLE_SIZE).toPandas()["simhash"].to_numpy(np.int64)
    nodes = _vantage_tree(np.sort(sample).view(np.uint64), depth)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, values, home in _visits(batch.column("simhash").to_numpy(), nodes, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), shard)), pa.array(values), pa.array(home)], ["shard", "simhash", "home"]
                )

    sent = prints.select("simhash").mapInArrow(visit, "shard bigint, simhash bigint, home boolean")
    return sent.groupBy("shard").applyInPandas(lambda shard: _shard_links(shard, max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of near-equal texts of `docs` (doc_id, text; other columns are ignored).

    One row per row of `docs`: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that a chain of fingerprints reaches whose neighbours differ in at most
    `max_bits` bits. Texts without words, null ones too, have the fingerprint 0. A null doc_id
    is ignored as a component_id unless the group has no other. An empty table gives no rows.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    stars = components(near_links(prints, max_bits))
    rooted = prints.join(stars, prints["simhash"] == stars["a"], "left").select(
        "simhash", "first_id", F.coalesce("b", "simhash").alias("root")
    )
    rooted = stored(rooted, "rooted-fingerprints")
    first = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    known = stored(rooted.join(first, "root").select("simhash", "component_id"), "fingerprint-components")
    return rows.join(known, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each group of near duplicates, with all its columns: that with the
    smallest doc_id, null before any other. Rows are told apart by doc_id and text, so different
    texts that share a doc_id are judged one by one."""
    # Nullable as a written column is: both sides of the join then have one type and need no cast.
    text_key = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key")
    keyed = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", text_key).alias("key"))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text"))
    heads = stored(groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key")).distinct(), "group-heads")
    return keyed.join(heads, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """`near_duplicates` over the whole `documents` table: shingles of three words, three bits."""
    return near_duplicates(read_table(spark, root, "documents"))
