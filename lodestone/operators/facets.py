"""Facet options: the distinct values of value facets and round-number buckets of range facets.
Options always come from the unfiltered table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.functions.columns import present

MAX_BUCKETS = 1000


def _as_text(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c.cast("string")


def facet_values(df: DataFrame, columns: Sequence[str], order: str = "id") -> DataFrame:
    """Per facet column, each distinct present value as text with the smallest id holding it
    (its first-seen place). Null and '' are not options; case and spaces make new options.

    The columns are unpivoted and grouped once; partial aggregation collapses repeated
    values inside each task, so a hot value costs one row per task in the shuffle.
    """
    long = df.select(
        F.col(order).alias("first_id"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("facet"), _as_text(df, c).alias("value")) for c in columns])
        ).alias("_fv"),
    ).select("_fv.facet", "_fv.value", "first_id")
    return long.where(present("value")).groupBy("facet", "value").agg(F.min("first_id").alias("first_id"))


def _bound_label(x: Column) -> Column:
    """K/M/B label of one bucket bound (used when the top of the range is at least 100)."""
    xd = x.cast("double")
    billions = F.regexp_replace(F.format_string("%.2f", F.round(xd / 1e9, 2)), r"\.00$", "")
    millions = F.regexp_replace(
        F.regexp_replace(F.format_string("%.2f", F.round(xd / 1e6, 2)), "0+$", ""), r"\.$", ""
    )
    thousands = F.round(xd / 1e3, 0).cast("long").cast("string")
    return (
        F.when(xd >= 1e9, F.concat(billions, F.lit("B")))
        .when(xd >= 1e6, F.concat(millions, F.lit("M")))
        .when(xd >= 1e3, F.concat(thousands, F.lit("K")))
        .otherwise(x.cast("string"))
    )


def facet_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round-number range options per column: (facet, lo, hi, label).

    One aggregation pass finds every column's min and max; the buckets are then generated
    from those two numbers, so the work does not depend on the table size after the scan.
    Null and NaN are ignored; a column without values has no buckets. Above 1,000 buckets
    the step grows by the smallest power of ten that fits.
    """
    aggs = []
    for c in columns:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    bounds = df.agg(*aggs)
    per_facet = bounds.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("facet"),
                        F.col(f"{c}__min").alias("vmin"),
                        F.col(f"{c}__max").alias("vmax"),
                    )
                    for c in columns
                ]
            )
        ).alias("_f")
    ).select("_f.*")
    per_facet = per_facet.where(F.col("vmin").isNotNull())
    L = F.floor("vmin").cast("long")
    H = F.ceil("vmax").cast("long")
    p = per_facet.select("facet", L.alias("L"), H.alias("H"))
    m = F.pow(F.lit(10.0), F.floor(F.log10(F.col("H").cast("double"))))

    def at_least_one(x: Column) -> Column:
        return F.greatest(F.lit(1), F.round(x, 0).cast("long"))

    base = at_least_one(m / 10)
    span = (F.col("H") - F.col("L")).cast("double")
    step = (
        F.when(F.col("H") < 100, F.lit(1).cast("long"))
        .when(span / base > 20, at_least_one(m / 5))
        .when(span / base < 5, at_least_one(m / 20))
        .otherwise(base)
    )
    p = p.withColumn("step0", step)
    # Smallest power of ten (scaling the step) that gives at most MAX_BUCKETS buckets.
    p = p.withColumn(
        "scale",
        F.expr(
            f"""
            filter(
              transform(sequence(0, 18), e -> named_struct(
                'f', cast(pow(10, e) AS BIGINT),
                'n', CASE WHEN floor(L / (step0 * pow(10, e))) * step0 * pow(10, e) < H
                          THEN ceil((H - floor(L / (step0 * pow(10, e))) * step0 * pow(10, e))
                                    / (step0 * pow(10, e)))
                          ELSE 0 END)),
              s -> s.n <= {MAX_BUCKETS})[0].f
            """
        ),
    )
    p = p.withColumn("step", F.col("step0") * F.col("scale"))
    p = p.withColumn("start", (F.floor(F.col("L") / F.col("step")) * F.col("step")).cast("long"))
    p = p.withColumn(
        "n",
        F.when(
            F.col("start") < F.col("H"),
            F.ceil((F.col("H") - F.col("start")) / F.col("step")).cast("long"),
        ).otherwise(F.lit(0).cast("long")),
    )
    b = p.where(F.col("n") > 0).select(
        "facet",
        "H",
        "start",
        "step",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("i"),
    )
    b = b.select(
        "facet",
        "H",
        (F.col("start") + F.col("i") * F.col("step")).alias("lo"),
        (F.col("start") + (F.col("i") + 1) * F.col("step")).alias("hi"),
    )
    label = F.when(
        F.col("H") < 100,
        F.concat(F.col("lo").cast("string"), F.lit(" to "), F.col("hi").cast("string")),
    ).otherwise(F.concat(_bound_label(F.col("lo")), F.lit(" to "), _bound_label(F.col("hi"))))
    return b.select("facet", "lo", "hi", label.alias("label"))
