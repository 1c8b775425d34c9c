"""First and latest rows per key, top-k, positions and pages.

Per-key choices are aggregates (`min`/`max` of a struct led by the ordering column), not
windows partitioned by the key: aggregates combine map-side, so a company holding a third
of all rows never lands whole in one task.

Global positions (pages, renumbering, order statistics) use range partitions: rows are
range-partitioned on the sort key, each range is counted, the handful of range counts give
running offsets, and rows are sorted and numbered where their range already lies, so they are
moved once. No step sees the whole table in one task. Spark draws the bounds of ranges from a sample, anew for every plan that needs them,
so the ranges are written once, and both the counts and the numbers are taken from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import col_of
from lodestone.session import pinned


def first_per_key(df: DataFrame, key: str, order: str = "id", latest: bool = False) -> DataFrame:
    """Each key's row with the lowest `order` (or highest, with `latest`), even if its
    measures are null. Ties on `order` go to the larger remaining columns for `latest`."""
    rest = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(F.col(order), *[F.col(c) for c in rest]).alias("_row")
    agg = F.max(packed) if latest else F.min(packed)
    return df.groupBy(key).agg(agg.alias("_row")).select(key, *[f"_row.{c}" for c in [order] + rest])


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Each key's row with the largest `order` tuple (e.g. time, then id)."""
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return df.groupBy(key).agg(F.max(packed).alias("_row")).select(
        key, *[f"_row.{c}" for c in list(order) + rest]
    )


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds 1-based ranks. Only call on a frame already cut to k rows."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The k first rows by `order` with their rank. Plans as a take-ordered top-k:
    each partition keeps k rows, so only k rows per partition are shuffled."""
    return with_rank(df.orderBy(*order).limit(k), order)


def top_groups(
    df: DataFrame,
    key: str | Column,
    measures: dict[str, Column],
    rank_by: str,
    k: int,
    key_name: str | None = None,
    tie: str = "first_id",
) -> DataFrame:
    """Groups by `key`, sums `measures`, and keeps the k largest by `rank_by`, ties by the
    group's smallest id. Partial sums run before the shuffle."""
    key_col = col_of(key)
    name = key_name or (key if isinstance(key, str) else "key")
    grouped = df.groupBy(key_col.alias(name)).agg(
        *[F.sum(m).alias(n) for n, m in measures.items()],
        F.min("id").alias("first_id"),
    )
    order = [F.desc(rank_by), F.asc(tie)]
    return top_rows(grouped, order, k).select("rank", name, *measures.keys())


def top_movers(grouped: DataFrame, change: str, k: int, tie: str = "first_id") -> DataFrame:
    """The k groups with the largest absolute change; the signed change is kept."""
    return top_rows(grouped, [F.desc(F.abs(F.col(change))), F.asc(tie)], k)


# Pages that end by this place are taken from the top of the order.
EARLY_PLACES = 10_000


def range_bucket_count(df: DataFrame) -> int:
    """Ranges for range partitioning: the session's shuffle partition count, which a cluster
    sizes to its data so that one partition fits a task. Asking the plan for its input split
    count instead would make adaptive execution run the upstream stages early."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_buckets(
    df: DataFrame, order: Sequence[Column | str], buckets: int | None = None, numbered: bool = False, in_ranges: bool = False
) -> DataFrame:
    """`df` with `_bucket`, the number of the range of `order` that holds the row, kept in a
    written copy: reading it twice gives the same ranges twice. With `numbered`, the rows of a
    range are sorted, and `_row` counts them without gaps from a start of the range's own. With
    `in_ranges`, the partitions of `df` are such ranges already."""
    ranged = df if in_ranges else df.repartitionByRange(buckets or range_bucket_count(df), *order)
    if numbered:
        ranged = ranged.sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    return pinned(ranged.withColumn("_bucket", F.spark_partition_id()))


def global_positions(
    df: DataFrame, order: Sequence[Column], name: str = "place", buckets: int | None = None, in_ranges: bool = False
) -> DataFrame:
    """Adds the 0-based place of every row in `order` (which must be a total order).

    Rows are range-partitioned on `order` and numbered within their range; range sizes give
    running offsets (one row per range, so the offset table is as small as the partition count).
    Only pass `in_ranges` if every step since `repartitionByRange` left the rows where they were.
    """
    ranged = range_buckets(df, order, buckets, numbered=True, in_ranges=in_ranges)
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_start"))
    before = F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    offsets = sizes.select("_bucket", (before - F.col("_start")).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, F.col("_offset") + F.col("_row"))
        .drop("_bucket", "_row", "_offset")
    )


def page(df: DataFrame, number: int, size: int = 10, order: Sequence[Column] | None = None) -> DataFrame:
    """Rows at 0-based places (number-1)*size to number*size-1 in ascending `order` (which must
    tell all rows apart), with `place`, `total_rows` and `total_pages` on every row.

    Early pages are a take-ordered top-k. For later ones only the order columns are ranged and
    numbered, and the page's few keys then fetch their rows."""
    order = list(order) if order is not None else [F.col("id")]
    lo, hi = (number - 1) * size, number * size
    if hi <= EARLY_PLACES:
        first = df.orderBy(*order).limit(hi)
        rows = first.withColumn("place", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long")).where(F.col("place") >= lo)
    else:
        names = [f"_key{i}" for i in range(len(order))]
        keys = global_positions(df.select(*[c.alias(n) for c, n in zip(order, names)]), [F.col(n) for n in names])
        wanted = keys.where((F.col("place") >= lo) & (F.col("place") < hi))
        same = [c.eqNullSafe(F.col(n)) for c, n in zip(order, names)]
        rows = df.join(F.broadcast(wanted), same).drop(*names)
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    return rows.withColumn("total_rows", total).withColumn("total_pages", F.ceil(F.col("total_rows") / F.lit(size)).cast("long"))


def page_count(df: DataFrame, size: int = 10) -> DataFrame:
    """Total rows and `ceil(total/size)` pages, as one row."""
    return df.agg(F.count(F.lit(1)).alias("total_rows")).withColumn(
        "total_pages", F.ceil(F.col("total_rows") / F.lit(size)).cast("long")
    )


def sorted_listing(df: DataFrame, cols: Sequence[str], key: str = "id") -> DataFrame:
    """Ascending listing by `cols` (text sorts as text), ties by `key`."""
    return df.orderBy(*[F.asc(c) for c in cols], F.asc(key))
