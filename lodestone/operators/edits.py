"""Partial edits of keyed rows: each edit changes only the fields that it sends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Edited:
    """The table after the edits, the refused edits with their reasons, and the edits whose key
    the table doesn't have."""

    table: DataFrame
    rejected: DataFrame
    unknown: DataFrame


def apply_edits(
    table: DataFrame, edits: DataFrame, key: str, fields: Sequence[str], checks: Mapping[str, Column], row_key: str = "id"
) -> Edited:
    """Applies `edits` (edit_id, `key`, fields) to the rows of `table` by `row_key`.

    A null field was not sent. An edit that meets any of `checks` (reason: condition) is refused
    as a whole. Per row and field the accepted edit with the largest edit_id that sent the field
    wins, and `edit_count` counts the row's accepted edits. The winner is an aggregate, so a row
    that is edited very often is reduced before the shuffle."""
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(reason)) for reason, bad in checks.items()]))
    judged = edits.withColumn("reasons", reasons)
    accepted = judged.where(F.size("reasons") == 0)
    newest = [
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("edit_id"))).alias(f"_new_{f}") for f in fields
    ]
    changes = accepted.groupBy(F.col(key).alias(row_key)).agg(*newest, F.count(F.lit(1)).alias("edit_count"))
    merged = table.join(changes, row_key, "left").select(
        *[F.coalesce(f"_new_{c}", c).alias(c) if c in fields else F.col(c) for c in table.columns],
        F.coalesce("edit_count", F.lit(0)).cast("long").alias("edit_count"),
    )
    unknown = edits.join(table.select(F.col(row_key).alias(key)), key, "left_anti")
    return Edited(merged, judged.where(F.size("reasons") > 0), unknown)
