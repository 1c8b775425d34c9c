"""Keyed table maintenance: append, update, delete and snapshot sync. Every operation
returns new DataFrames to be written to a new snapshot; nothing is changed in place."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.operators.ranking import global_positions


class RejectedChanges(ValueError):
    """A change list that must not be applied at all."""


@dataclass(frozen=True)
class Applied:
    """The table after the changes, the changes that matched no row, and whether the whole
    list was rejected (then the table is unchanged and every change is reported)."""

    table: DataFrame
    unmatched: DataFrame
    rejected: bool = False


def with_new_ids(batch: DataFrame, existing: DataFrame, position: str, key: str = "id") -> DataFrame:
    """Gives batch rows ids max(existing id) + 1, + 2, ... in `position` order."""
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("_top")).scalar()
    placed = global_positions(batch, [F.col(position)], name="_place")
    return placed.withColumn(key, (top + F.col("_place") + 1).cast("long")).drop("_place")


def append_rows(table: DataFrame, batch: DataFrame, position: str, key: str = "id") -> DataFrame:
    """The table plus the batch rows under fresh increasing ids (batch order by `position`)."""
    added = with_new_ids(batch, table, position, key).drop(position)
    return table.unionByName(added.select(*table.columns))


def repeats_keys(changes: DataFrame, keys: Sequence[str]) -> bool:
    """Whether two changes share a key; such a list is rejected as a whole."""
    return not changes.groupBy(*keys).count().where(F.col("count") > 1).isEmpty()


def update_rows(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str], strict: bool = False
) -> Applied:
    """Matched rows take the changed `columns`; nothing is inserted. Changes with a null key
    are skipped and changes matching no row are returned as `unmatched`. A list that repeats
    a key is rejected: the table is returned unchanged with every change reported, or, with
    `strict`, `RejectedChanges` is raised."""
    keyed = changes.dropna(subset=list(keys))
    if repeats_keys(keyed, keys):
        if strict:
            raise RejectedChanges(f"change list repeats keys {list(keys)}")
        return Applied(table, keyed, rejected=True)
    renamed = keyed.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    joined = table.join(renamed, list(keys), "left")
    updated = joined.select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in table.columns
        ]
    )
    unmatched = keyed.join(table.select(*keys).distinct(), list(keys), "left_anti")
    return Applied(updated, unmatched)


def delete_rows(table: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """The table without rows whose key is listed; keys already gone are not an error."""
    return table.join(keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def sync_snapshot(stored: DataFrame, edited: DataFrame, position: str, key: str = "id") -> DataFrame:
    """Saves an edited list against the stored one. Stored rows missing from the edited list
    are deleted; edited rows with a stored key are updates (even if unchanged); edited rows
    without a key are inserts under ids max(stored id) + 1, ... in edited order. Every row's
    `order` becomes its 0-based place in the edited list. Adds `action`."""
    stored_keys = stored.select(key).distinct()
    updates = edited.where(F.col(key).isNotNull()).join(stored_keys, key, "left_semi").withColumn(
        "action", F.lit("update")
    )
    inserts = with_new_ids(edited.where(F.col(key).isNull()).drop(key), stored, position, key).withColumn(
        "action", F.lit("insert")
    )
    merged = updates.unionByName(inserts.select(*updates.columns))
    placed = global_positions(merged, [F.col(position)], name="_place")
    return placed.withColumn("order", F.col("_place").cast("int")).drop("_place", position)


def renumber_positions(cards: DataFrame, order: str = "order", key: str = "id") -> DataFrame:
    """Rewrites `order` as 0..n-1 in display order (order, then key)."""
    placed = global_positions(cards, [F.col(order), F.col(key)], name="_place")
    return placed.withColumn(order, F.col("_place").cast("int")).drop("_place")
