"""An upsert table kept as a log of micro-batch changes.

Parquet has no MERGE, so each micro-batch writes the rows it changed to its own folder,
named by batch id. A batch replayed after a failure overwrites its own folder, so replays
never add rows twice. Readers resolve the current table from the latest compacted base and
the batches written after it; `compact` folds everything so far into a new base, so reads
stay bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_changes(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Writes one micro-batch's changed rows; idempotent for a replayed batch id."""
    batch.write.mode("overwrite").parquet(f"{table_dir}/changes/batch={batch_id:012d}")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_changes(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest base plus every change written after it, or None before the first batch.
    Only the newest base folder and the later batch folders are read (partition pruning)."""
    bases = _read(spark, f"{table_dir}/base")
    changes = _read(spark, f"{table_dir}/changes")
    if bases is None:
        return None if changes is None else changes.drop("batch")
    upto = bases.agg(F.max("upto")).first()[0]
    base = bases.where(F.col("upto") == upto).drop("upto")
    if changes is None:
        return base
    later = changes.where(F.col("batch") > upto).drop("batch")
    return base.unionByName(later)


def compact(spark: SparkSession, table_dir: str, resolve: Callable[[DataFrame], DataFrame]) -> None:
    """Folds the latest base and all later changes into a new base, labelled with the last
    batch it covers. `resolve` must be the reader's own resolution, so resolving a base again
    gives the same rows."""
    changes = _read(spark, f"{table_dir}/changes")
    current = read_changes(spark, table_dir)
    if changes is None or current is None:
        return
    last = changes.agg(F.max("batch")).first()[0]
    resolve(current).write.mode("overwrite").parquet(f"{table_dir}/base/upto={last:012d}")


def read_current(spark: SparkSession, table_dir: str, keys: Sequence[str], version: str) -> DataFrame | None:
    """The latest row per key (largest `version`), or None before the first batch. Keys
    compare nulls as equal, as grouping does."""
    changes = read_changes(spark, table_dir)
    if changes is None:
        return None
    return latest_by(changes, keys, version)


def latest_by(changes: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    rest = [c for c in changes.columns if c not in keys and c != version]
    latest = changes.groupBy(*keys).agg(F.max(F.struct(version, *rest)).alias("_v"))
    return latest.select(*keys, *[f"_v.{c}" for c in [version, *rest]])
