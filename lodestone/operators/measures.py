"""Aggregate measures: counts, distinct counts, totals, the three kinds of mean, medians,
grouped totals and monthly totals. Every aggregate is combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import col_of, positive, present, z


def count_if(cond: Column) -> Column:
    return F.count_if(cond)


def _null_seen(c: Column) -> Column:
    """1 if any row has a null, else 0; 0 on no rows."""
    return F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0)).cast("long")


def distinct_count(c: str | Column, mode: str = "all") -> Column:
    """Exact distinct count. `all`: null counts as one value and '' as another;
    `present`: null and '' are skipped."""
    c = col_of(c)
    if mode == "present":
        return F.count_distinct(F.when(present(c), c))
    return F.count_distinct(c) + _null_seen(c)


def approx_distinct_count(c: str | Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation `rsd`; null is one value."""
    c = col_of(c)
    return (F.approx_count_distinct(c, rsd) + _null_seen(c)).cast("long")


def zero_fill_mean(c: str | Column) -> Column:
    """Sum with null and NaN as 0, divided by all rows; 0 on no rows."""
    return F.coalesce(F.avg(z(c)), F.lit(0.0))


def positive_mean(c: str | Column) -> Column:
    """Mean of values above 0; 0 when there are none."""
    c = col_of(c)
    return F.coalesce(F.avg(F.when(positive(c), c)), F.lit(0.0))


def skip_null_mean(c: str | Column) -> Column:
    """SQL AVG over non-null values; 0 when there are none."""
    return F.coalesce(F.avg(col_of(c)), F.lit(0.0))


def total(c: str | Column) -> Column:
    return F.coalesce(F.sum(z(c)), F.lit(0.0))


def monthly_totals(df: DataFrame, date_col: str, value_col: str, value_name: str = "amount") -> DataFrame:
    """Sum per calendar month, labelled like `January 2023`; rows without a date are skipped,
    months without rows do not appear."""
    month = F.trunc(F.col(date_col), "month")
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(month.alias("month"))
        .agg(total(value_col).alias(value_name))
        .select("month", F.date_format("month", "MMMM yyyy").alias("label"), value_name)
    )


def exact_median(df: DataFrame, c: str | Column, buckets: int | None = None) -> DataFrame:
    """The exact median of the values above 0 (mean of the middle pair; 0 if none), as a
    one-row frame with column `median`.

    Scales without holding every value in one task: values are first collapsed to
    (value, count) pairs, those pairs are range-partitioned, each range is counted, and
    only the one or two ranges holding the middle places are sorted.
    """
    from lodestone.operators.ranking import range_buckets

    c = col_of(c)
    counts = df.where(positive(c)).groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
    ranged = range_buckets(counts, ["v"], buckets)
    sizes = ranged.groupBy("_bucket").agg(F.sum("cnt").alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = sizes.select(
        "_bucket",
        "_size",
        (F.sum("_size").over(running) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_n"),
    )
    # 1-based places of the middle pair (the same place twice for an odd count).
    offsets = offsets.withColumn("_k1", F.floor((F.col("_n") + 1) / 2)).withColumn(
        "_k2", F.floor(F.col("_n") / 2) + 1
    )
    holding = offsets.where(
        ((F.col("_offset") < F.col("_k1")) & (F.col("_offset") + F.col("_size") >= F.col("_k1")))
        | ((F.col("_offset") < F.col("_k2")) & (F.col("_offset") + F.col("_size") >= F.col("_k2")))
    )
    cum = F.sum("cnt").over(
        Window.partitionBy("_bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = (
        ranged.join(F.broadcast(holding), "_bucket")
        .withColumn("_hi", F.col("_offset") + cum)
        .withColumn("_lo", F.col("_hi") - F.col("cnt") + 1)
    )

    def at(k: str) -> Column:
        return F.max(F.when((F.col("_lo") <= F.col(k)) & (F.col("_hi") >= F.col(k)), F.col("v")))

    picked = placed.agg(at("_k1").alias("m1"), at("_k2").alias("m2"))
    return picked.select(F.coalesce((F.col("m1") + F.col("m2")) / 2, F.lit(0.0)).alias("median"))


def approx_median(c: str | Column, accuracy: int = 10_000) -> Column:
    """Approximate median of values above 0 (a value from the data; 0 if none).
    With the default accuracy its place is within n/10000 of the middle."""
    c = col_of(c)
    return F.coalesce(F.percentile_approx(F.when(positive(c), c), 0.5, accuracy), F.lit(0.0))


def count_rows(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """All rows, or those meeting `condition`, as a one-row frame with `count`."""
    agg = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return df.agg(agg.alias("count"))


def totals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Zero-filled sums of the columns, as one row."""
    return df.agg(*[total(c).alias(c) for c in cols])


def means(df: DataFrame, cols: Sequence[str], mode: str = "zero_fill") -> DataFrame:
    """One row of means: `zero_fill` divides by all rows, `positive` averages values above 0,
    `skip_null` is SQL AVG; each is 0 on no input."""
    fn = {"zero_fill": zero_fill_mean, "positive": positive_mean, "skip_null": skip_null_mean}[mode]
    return df.agg(*[fn(c).alias(c) for c in cols])


def _keyed(df: DataFrame, key: str, missing: str) -> tuple[DataFrame, Column]:
    from lodestone.functions.columns import unknown_if_missing

    if missing == "unknown":
        return df, unknown_if_missing(key).alias(key)
    if missing == "drop":
        return df.where(present(key)), F.col(key)
    return df, F.col(key)


def grouped_totals(df: DataFrame, key: str, cols: Sequence[str], missing: str = "keep") -> DataFrame:
    """Zero-filled sums per key with the group's smallest id (its first-seen place). A
    missing key becomes `Unknown`, is dropped, or is kept as a group, by `missing`."""
    rows, k = _keyed(df, key, missing)
    return rows.groupBy(k).agg(*[total(c).alias(c) for c in cols], F.min("id").alias("first_id"))


def grouped_means(df: DataFrame, key: str, cols: Sequence[str], missing: str = "unknown") -> DataFrame:
    """Unweighted mean per key of per-row values (null and NaN as 0): a mean of ratios, not
    a ratio of sums; with the group's smallest id."""
    rows, k = _keyed(df, key, missing)
    return rows.groupBy(k).agg(*[zero_fill_mean(c).alias(c) for c in cols], F.min("id").alias("first_id"))
