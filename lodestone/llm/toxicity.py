"""Toxicity scores from a factorization machine over hashed terms.

The score of a text is a weight for each of its terms plus, for each pair of them, the product of
two short vectors. The pairs let an insult weigh more next to the mention of a group than either
does alone, which weights for single terms can't express. The sum over all pairs takes time in
proportion to the number of terms, not of pairs.

Terms are words without ASCII punctuation, known by a 32-bit hash. The model keeps the terms that
several training texts have, so other terms of a text, however many, don't touch its score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.tables import read_table, sampled

TRAINING_ROWS = 20_000  # labelled texts, about, that a model learns from at most
MIN_TEXTS, MIN_SHARE = 3, 0.001  # a term is kept if so many training texts have it, and this share of them
FACTORS = 4
EPOCHS = 6
SPARSITY = 0.002  # pulls every weight to 0, which leaves chance associations without any
THRESHOLD = 0.7

# A to Z in lower case; ASCII punctuation and control characters become spaces.
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def hashed_terms(text: bytes) -> np.ndarray:
    """The sorted hashes of a UTF-8 text's distinct terms."""
    words = set(text.translate(_CLEAN).split())
    return np.unique(np.fromiter(map(zlib.crc32, words), np.uint32, len(words)))


@dataclass
class FactorizationMachine:
    """`terms` is sorted; row i of the other arrays belongs to term i."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of those of a text's terms that the model knows."""
        if not len(self.terms):
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return at[self.terms[at] == hashes]

    def score(self, text: bytes) -> float:
        """The probability, from 0 to 1, that the text is toxic."""
        at = self.known(hashed_terms(text))
        vectors = self.factors[at]
        pairs = 0.5 * float((vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum())
        return float(_sigmoid(self.bias + float(self.weights[at].sum()) + pairs))


def _sigmoid(x: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fits the machine to hashed terms and 0/1 labels by AdaGrad on the log loss. Both labels weigh
    the same in total, however rare one is."""
    terms, counts = np.unique(np.concatenate([*texts, np.zeros(0, np.uint32)]), return_counts=True)
    least = max(MIN_TEXTS, MIN_SHARE * len(texts))
    terms, counts = terms[counts >= least], counts[counts >= least]
    weigh = np.where(labels == 1, len(labels) / (2 * max(labels.sum(), 1)), len(labels) / (2 * max((1 - labels).sum(), 1)))
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(terms, np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), FACTORS)), 0.0)
    if not len(terms):
        return model
    rows = [model.known(t) for t in texts]
    seen = [np.full(len(terms), 1e-2), np.full((len(terms), FACTORS), 1e-2)]
    bias_seen = 1e-2
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
            used, at = np.unique(np.concatenate([rows[i] for i in batch]), return_inverse=True)
            owner = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            x = np.zeros((len(batch), len(used)))
            x[owner, at] = 1
            weights, factors = model.weights[used], model.factors[used]
            sums = x @ factors
            logit = model.bias + x @ weights + 0.5 * (sums**2 - x @ factors**2).sum(1)
            error = weigh[batch] * (_sigmoid(logit) - labels[batch]) / len(batch)
            slopes = (
                x.T @ error,
                x.T @ (error[:, None] * sums) - factors * (x.T @ error)[:, None],
            )
            for value, slope, past, rate in zip((model.weights, model.factors), slopes, seen, (0.5, 0.05), strict=True):
                past[used] += slope**2
                speed = rate / np.sqrt(past[used])
                moved = value[used] - speed * slope
                value[used] = np.sign(moved) * np.maximum(np.abs(moved) - speed * SPARSITY, 0)
            bias_seen += float(error.sum()) ** 2
            model.bias -= 0.1 * float(error.sum()) / bias_seen**0.5
    return model


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Learns from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) marks 0 or 1.

    About `training_rows` labelled texts at most, chosen by a hash of doc_id, are used. Only their
    term hashes reach the driver."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = sampled(known, "doc_id", training_rows).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed_terms(t.as_py() or b"").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary()), batch.column("toxic")], ["doc_id", "terms", "toxic"])

    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id")
        .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
        .mapInArrow(hashes, "doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", terms binary, toxic int").toPandas()
        .sort_values("doc_id", kind="stable")
    )
    return train([np.frombuffer(t, np.uint32) for t in rows["terms"]], rows["toxic"].to_numpy(np.float64))


def scores(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Adds `score` to `docs`: how likely the whole text is toxic, from 0 to 1. A null text counts
    as empty and scores the model's bias. The other columns pass through and are never read; one
    named `score` is replaced."""
    docs = docs.drop("score")
    schema = docs.withColumn("score", F.lit(0.0)).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score((t.as_py() or "").encode()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(scan, schema)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below `threshold`, by a model learned from `labels`. All
    columns pass through unchanged, whatever their names."""
    model = fit(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [model.score((t.as_py() or "").encode()) < threshold for t in batch.column("text")]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Scores every row of `docs` (doc_id, text) by a model that never saw a third of them.

    Returns doc_id, held_out, score and predicted (1 from `threshold` on). Rows are held out from
    learning if the CRC-32 of their doc_id as text leaves 1 when divided by 3; a null doc_id isn't
    held out and has no label. Without any labels every text scores alike. An empty table gives
    no rows."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(docs, labels.where(~held_out))
    return scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def score_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """`score_documents` over the whole `documents` table, learning from `labels`."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
