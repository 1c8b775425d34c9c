"""The companies whose latest financial report looks most like a given company's.

Companies are not all compared with each other. Several trees cut the space of profiles at random into
small cells, and only companies that share a cell in some tree are compared. A near neighbour lies beyond
a cut in one tree or another, hardly ever in all of them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import finite
from lodestone.operators.ranking import latest_per_key
from lodestone.schemas import FINANCIAL_MEASURES
from lodestone.session import pinned
from lodestone.sources.tables import scan_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

PEERS = 5
TREES = 16
CELL = 64  # companies in a cell, about
LEAST = 8  # in each cell, so that everyone finds enough peers
FITTED = 20_000  # companies, at most about, whose profiles shape the trees


@dataclass
class Cut:
    """Points whose product with `direction` is at most `bound` go to `low`, others to `high`; each is
    another cut or the number of a cell."""

    direction: np.ndarray
    bound: float
    low: Cut | int
    high: Cut | int


def grow(points: np.ndarray, rng: np.random.Generator, cell: int = CELL, least: int = LEAST) -> Cut | int:
    """A tree of cuts, each halfway through the points along the line through two of them. Of several
    such lines, that along which the points are spread most is taken."""
    numbers = iter(range(len(points) + 1))

    def split(here: np.ndarray) -> Cut | int:
        if len(here) > cell:
            ends = points[rng.choice(here, (8, 2))]
            lines = ends[:, 0] - ends[:, 1]
            lines /= np.maximum(np.linalg.norm(lines, axis=1, keepdims=True), 1e-300)
            along = points[here] @ lines.T
            best = int(along.var(0).argmax())
            bound = float(np.median(along[:, best]))
            low = along[:, best] <= bound
            if min(low.sum(), (~low).sum()) >= least:
                return Cut(lines[best], bound, split(here[low]), split(here[~low]))
        return next(numbers)

    return split(np.arange(len(points)))


def cells(tree: Cut | int, points: np.ndarray) -> np.ndarray:
    """The cell of each point."""
    found = np.zeros(len(points), np.int64)
    todo = [(tree, np.arange(len(points)))]
    while todo:
        node, here = todo.pop()
        if isinstance(node, int):
            found[here] = node
            continue
        low = points[here] @ node.direction <= node.bound
        todo += [(node.low, here[low]), (node.high, here[~low])]
    return found


def nearest(codes: np.ndarray, points: np.ndarray, peers: int = PEERS) -> pd.DataFrame:
    """The nearest `peers` of each point among the others, ties by code; all within one cell."""
    order = np.argsort(codes)
    codes, points = codes[order], points[order]
    found = []
    step = max(1, 2**20 // len(codes))  # keeps the table of distances small in a large cell
    for start in range(0, len(codes), step):
        here = np.arange(start, min(start + step, len(codes)))
        distance = np.sqrt(((points[here, None] - points[None]) ** 2).sum(2))
        distance[np.arange(len(here)), here] = np.inf
        first = np.argsort(distance, axis=1, kind="stable")[:, : min(peers, len(codes) - 1)]
        found.append(pd.DataFrame({
            "asx_code": np.repeat(codes[here], first.shape[1]), "peer_code": codes[first].ravel(),
            "distance": np.take_along_axis(distance, first, 1).ravel(),
        }))
    return pd.concat(found)


def profiles(reports: DataFrame) -> DataFrame:
    """(asx_code, profile) of each company's latest dated report: the sign and magnitude of its twelve
    measures, where null, NaN and infinity count as 0."""
    dated = reports.where(F.col("ann_date").isNotNull()).select("asx_code", "ann_date", "id", *FINANCIAL_MEASURES)
    latest = latest_per_key(dated, "asx_code", ["ann_date", "id"])
    values = [F.coalesce(finite(m), F.lit(0.0)) for m in FINANCIAL_MEASURES]
    return latest.select("asx_code", F.array(*[F.signum(v) * F.log10(1 + F.abs(v)) for v in values]).alias("profile"))


def similar_companies(reports: DataFrame, peers: int = PEERS, trees: int = TREES, seed: int = 1) -> DataFrame:
    """The `peers` most similar other companies of each company: asx_code, rank, peer_code, distance.

    Distances are exact. With the default number of trees about one peer in a hundred is not among the
    true nearest but somewhat farther away."""
    known = pinned(profiles(reports))
    share = min(1.0, FITTED / max(known.count(), 1))
    fitted = known.where(F.pmod(F.xxhash64("asx_code"), F.lit(2**20)) < int(share * 2**20)).orderBy("asx_code").select("profile").toPandas()
    points = np.array(fitted["profile"].tolist(), float).reshape(len(fitted), len(FINANCIAL_MEASURES))
    rng = np.random.default_rng(seed)
    forest = [grow(points, rng) for _ in range(trees)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = np.array(batch["profile"].tolist(), float)
                for number, tree in enumerate(forest):
                    yield batch.assign(tree=number, cell=cells(tree, at))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        return nearest(cell["asx_code"].to_numpy(), np.array(cell["profile"].tolist(), float), peers)

    placed = known.mapInPandas(place, "asx_code string, profile array<double>, tree int, cell bigint")
    close = placed.groupBy("tree", "cell").applyInPandas(compare, "asx_code string, peer_code string, distance double")
    best = close.groupBy("asx_code").agg(F.slice(F.array_sort(F.collect_set(F.struct("distance", "peer_code"))), 1, peers).alias("best"))
    ranked = best.select("asx_code", F.posexplode("best").alias("place", "peer"))
    return ranked.select("asx_code", (F.col("place") + 1).alias("rank"), "peer.peer_code", "peer.distance")


def similar_companies_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_companies(scan_table(spark, root, "financials"))
