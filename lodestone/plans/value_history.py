"""The market value of all companies over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.sources.tables import scan_table


def market_value_history(snapshots: DataFrame) -> DataFrame:
    """One row for every month (UTC) from the first valuation to the last: how many companies have been
    valued so far and the sum of their latest valuations at its end.

    Valuations arrive unevenly, so each company's last one of a month also stands for the following
    months until its next. Snapshots are first reduced to one row per company and month; after that,
    rows number at most companies times months. Rows without a company, time or value don't count;
    copies and order make no difference."""
    month = F.trunc("changed", "month")
    valued = snapshots.where("asx_code IS NOT NULL AND changed IS NOT NULL AND market_cap IS NOT NULL AND NOT isnan(market_cap)")
    last = valued.groupBy("asx_code", month.alias("month")).agg(F.max_by("market_cap", F.struct("changed", "id")).alias("market_cap"))
    end = valued.agg(F.trunc(F.max("changed"), "month").alias("end"))
    following = F.lead("month").over(Window.partitionBy("asx_code").orderBy("month"))
    until = F.coalesce(F.add_months("following", -1), "end")
    return (
        last.withColumn("following", following).crossJoin(F.broadcast(end))  # one row
        .select("asx_code", "market_cap", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .groupBy("month").agg(F.count(F.lit(1)).alias("companies"), F.sum("market_cap").alias("market_cap"))
    )


def market_value_history_job(spark: SparkSession, root: str) -> DataFrame:
    return market_value_history(scan_table(spark, root, "market_data"))


# DuckDB reference SQL: every month looks up each company's latest valuation anew.
MARKET_VALUE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT asx_code, id, changed AT TIME ZONE 'UTC' AS seen, market_cap FROM market_data
           WHERE asx_code IS NOT NULL AND changed IS NOT NULL AND market_cap IS NOT NULL AND NOT isnan(market_cap)),
m AS (SELECT unnest(generate_series(date_trunc('month', min(seen)), date_trunc('month', max(seen)), INTERVAL 1 MONTH)) AS month FROM v),
l AS (SELECT m.month, v.asx_code, arg_max(v.market_cap, {'seen': v.seen, 'id': v.id}) AS market_cap
      FROM m JOIN v ON v.seen < m.month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT month::DATE AS month, count(*) AS companies, sum(market_cap) AS market_cap FROM l GROUP BY month
"""
