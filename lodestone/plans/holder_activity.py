"""Holder activity per company for any span of months, from small stored summaries.

Trades are read once. Per company and month the summary keeps their number, a sketch of the distinct
holders and a sketch of how trade values are spread. Sketches merge, so a span of any length is answered
from its months' summaries without reading a trade again. Their size doesn't grow with the trades.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.session import fresh_output_dir
from lodestone.sources.tables import scan_distinct

HOLDER_BITS = 13  # 8,192 registers: distinct counts are off by 0.9% on average
VALUE_DETAIL = 800  # the place of an estimated median is off by about 0.4% of all values
DEFAULT_SPAN = (date(2022, 7, 1), date(2024, 6, 1))


def monthly_summaries(trades: DataFrame) -> DataFrame:
    """(asx_code, month, trades, holders, values) of all trades with a date; the last two are sketches.

    `values` is null if no trade of the month has a value. Sketches combine before the shuffle, so a
    company with a large share of all trades is no bottleneck."""
    value = F.when(~F.isnan("value"), F.col("value"))
    return (
        trades.where(F.col("ann_date").isNotNull())
        .groupBy("asx_code", F.trunc("ann_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.hll_sketch_agg("entity", HOLDER_BITS).alias("holders"),
            F.when(F.count(value) > 0, F.kll_sketch_agg_double(value, VALUE_DETAIL)).alias("values"),
        )
    )


def estimate_activity(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Per company with a trade from month `first` to month `last`: the exact number of trades, about
    how many holders made them, and about what the median trade is worth (null without any value)."""
    months = summaries.where(F.col("month").between(F.lit(first), F.lit(last)))
    merged = months.groupBy("asx_code").agg(
        F.sum("trades").alias("trades"),
        F.hll_sketch_estimate(F.hll_union_agg("holders")).alias("holders"),
        F.kll_merge_agg_double("values", VALUE_DETAIL).alias("values"),
        F.count("values").alias("valued"),
    )
    middle = F.when(F.col("valued") > 0, F.kll_sketch_get_quantile_double("values", F.lit(0.5)))
    return merged.select("asx_code", "trades", "holders", middle.alias("typical_value"))


def estimate_holder_activity_job(spark: SparkSession, root: str, span: tuple[date, date] = DEFAULT_SPAN) -> DataFrame:
    """Stores the summaries of all trades and answers `span` (first and last month) from them."""
    path = fresh_output_dir(spark, "holder_activity")
    monthly_summaries(scan_distinct(spark, root, "shareholders")).write.parquet(path)
    return estimate_activity(spark.read.parquet(path), *span)
