"""Market trends dashboard: per-row price and volume changes, KPIs, movers and the server's
market statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import unknown_if_missing, z
from lodestone.operators.filters import Selection
from lodestone.operators.measures import skip_null_mean
from lodestone.operators.ranking import top_movers
from lodestone.plans.dashboard import Dashboard
from lodestone.plans.publish import publish_dashboard
from lodestone.sources.tables import scan_table

# The selection the scheduled job publishes: penny stocks priced 1 to 5.
DEFAULT_SELECTION: Selection = {"new_price": [(1, 5)]}

# Trading days behind the weekly, monthly and yearly volume multiples.
WEEK_DAYS, MONTH_DAYS, YEAR_DAYS = 5, 20, 252
# Assumed previous traded value, as a share of the current one, when none is recorded.
PREVIOUS_VOLUME_SHARE = 0.9


def price_change_pct(new_price: Column, previous_price: Column) -> Column:
    """(new - previous) / previous * 100 with a null new price as 0; 0 when the previous
    price is null, 0 or NaN, so no infinities appear."""
    prev = F.nanvl(previous_price, F.lit(None).cast("double"))
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise((z(new_price) - prev) / prev * 100)


def volume_change_pct(trade_value: Column, previous_trade_value: Column) -> Column:
    """Change of traded value against the recorded previous value, or against 0.9 of the
    current one when none is recorded; 0 unless the previous value is positive."""
    current = z(trade_value)
    recorded = F.nanvl(previous_trade_value, F.lit(None).cast("double"))
    previous = F.when(recorded.isNull() | (recorded == 0), current * PREVIOUS_VOLUME_SHARE).otherwise(recorded)
    return F.when(previous > 0, (current - previous) / previous * 100).otherwise(F.lit(0.0))


def with_changes(trends: DataFrame) -> DataFrame:
    """Adds `price_change_pct` and `volume_change_pct` to every row."""
    prev_volume = (
        F.col("previous_trade_value") if "previous_trade_value" in trends.columns else F.lit(None).cast("double")
    )
    return trends.withColumn(
        "price_change_pct", price_change_pct(F.col("new_price"), F.col("previous_price"))
    ).withColumn("volume_change_pct", volume_change_pct(F.col("trade_value"), prev_volume))


def trend_changes(trends: DataFrame) -> DataFrame:
    return with_changes(trends).select("id", "asx_code", "price_change_pct", "volume_change_pct")


def trend_kpis(trends: DataFrame) -> DataFrame:
    t = with_changes(trends)
    avg_trade = F.coalesce(F.avg(z("trade_value")), F.lit(0.0))
    kpis = t.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.avg("price_change_pct"), F.lit(0.0)).alias("avg_price_change"),
        F.coalesce(F.avg(z("week_price_change")), F.lit(0.0)).alias("avg_week_change"),
        F.coalesce(F.avg(z("month_price_change")), F.lit(0.0)).alias("avg_month_change"),
        F.coalesce(F.avg(z("year_price_change")), F.lit(0.0)).alias("avg_year_change"),
        avg_trade.alias("avg_trade_value"),
    )
    return (
        kpis.withColumn("week_volume", F.col("avg_trade_value") * WEEK_DAYS)
        .withColumn("month_volume", F.col("avg_trade_value") * MONTH_DAYS)
        .withColumn("year_volume", F.col("avg_trade_value") * YEAR_DAYS)
    )


def _movers(trends: DataFrame, change: str, change_name: str, level: Column, level_name: str, k: int) -> DataFrame:
    grouped = (
        with_changes(trends)
        .groupBy(unknown_if_missing("asx_code").alias("asx_code"))
        .agg(
            # Rounded before ranking so near-equal means are settled by id, not float noise.
            F.round(F.avg(change), 6).alias(change_name),
            F.avg(level).alias(level_name),
            F.min("id").alias("first_id"),
        )
    )
    return top_movers(grouped, change_name, k).select("rank", "asx_code", change_name, level_name)


def trend_price_movers(trends: DataFrame, k: int = 10) -> DataFrame:
    return _movers(trends, "price_change_pct", "avg_price_change", z("new_price"), "avg_price", k)


def trend_volume_movers(trends: DataFrame, k: int = 10) -> DataFrame:
    return _movers(trends, "volume_change_pct", "avg_volume_change", z("trade_value"), "avg_trade_value", k)


def market_statistics(trends: DataFrame) -> DataFrame:
    """Distinct companies and null-skipping means of the stored week, month and year changes."""
    return trends.agg(
        F.count_distinct("asx_code").alias("asx_code_count"),
        skip_null_mean("week_price_change").alias("avg_week_price_change"),
        skip_null_mean("month_price_change").alias("avg_month_price_change"),
        skip_null_mean("year_price_change").alias("avg_year_price_change"),
    )


DASHBOARD = Dashboard(
    name="market_trends",
    table="market_trends",
    value_facets=["asx_code"],
    range_facets=["market_cap", "trade_value", "total_shares", "new_price", "previous_price"],
    columns=[
        ("asx_code", "asx_code", "text"),
        ("id", "id", "raw"),
        ("market_cap", "market_cap", "money0"),
        ("trade_value", "trade_value", "money0"),
        ("total_shares", "total_shares", "money0"),
        ("new_price", "new_price", "money0"),
        ("previous_price", "previous_price", "money0"),
        ("week_price_change", "week_price_change", "number"),
        ("month_price_change", "month_price_change", "number"),
        ("year_price_change", "year_price_change", "number"),
    ],
    kpis=trend_kpis,
    charts={"price_movers": trend_price_movers, "volume_movers": trend_volume_movers},
)


def trend_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return trend_changes(scan_table(spark, root, "market_trends"))


def trend_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return trend_kpis(scan_table(spark, root, "market_trends"))


def trend_price_movers_job(spark: SparkSession, root: str) -> DataFrame:
    return trend_price_movers(scan_table(spark, root, "market_trends"))


def trend_volume_movers_job(spark: SparkSession, root: str) -> DataFrame:
    return trend_volume_movers(scan_table(spark, root, "market_trends"))


def market_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    return market_statistics(scan_table(spark, root, "market_trends"))


def market_trends_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_dashboard(spark, root, DASHBOARD, DEFAULT_SELECTION)


# DuckDB reference SQL over the tables registered as views under their own names.
TREND_CHANGES_SQL = """
WITH t AS (
  SELECT id, asx_code,
         coalesce(CASE WHEN isnan(new_price) THEN NULL ELSE new_price END, 0) AS new_p,
         CASE WHEN isnan(previous_price) THEN NULL ELSE previous_price END AS prev_p,
         coalesce(CASE WHEN isnan(trade_value) THEN NULL ELSE trade_value END, 0) AS cur,
         CASE WHEN isnan(previous_trade_value) THEN NULL ELSE previous_trade_value END AS prev_v
  FROM market_trends),
p AS (SELECT *, CASE WHEN prev_v IS NULL OR prev_v = 0 THEN cur * 0.9 ELSE prev_v END AS prev_volume FROM t)
SELECT id, asx_code,
       CASE WHEN prev_p IS NULL OR prev_p = 0 THEN 0 ELSE (new_p - prev_p) / prev_p * 100 END AS price_change_pct,
       CASE WHEN prev_volume > 0 THEN (cur - prev_volume) / prev_volume * 100 ELSE 0 END AS volume_change_pct
FROM p
"""

TREND_KPIS_SQL = f"""
WITH c AS ({TREND_CHANGES_SQL}),
j AS (SELECT t.*, c.price_change_pct FROM market_trends t JOIN c USING (id)),
k AS (
  SELECT count(*) AS row_count,
         coalesce(avg(price_change_pct), 0) AS avg_price_change,
         coalesce(avg(coalesce(CASE WHEN isnan(week_price_change) THEN NULL ELSE week_price_change END, 0)), 0) AS avg_week_change,
         coalesce(avg(coalesce(CASE WHEN isnan(month_price_change) THEN NULL ELSE month_price_change END, 0)), 0) AS avg_month_change,
         coalesce(avg(coalesce(CASE WHEN isnan(year_price_change) THEN NULL ELSE year_price_change END, 0)), 0) AS avg_year_change,
         coalesce(avg(coalesce(CASE WHEN isnan(trade_value) THEN NULL ELSE trade_value END, 0)), 0) AS avg_trade_value
  FROM j)
SELECT *, avg_trade_value * 5 AS week_volume, avg_trade_value * 20 AS month_volume,
       avg_trade_value * 252 AS year_volume
FROM k
"""

TREND_PRICE_MOVERS_SQL = f"""
WITH c AS ({TREND_CHANGES_SQL}),
g AS (
  SELECT CASE WHEN t.asx_code IS NULL OR t.asx_code = '' THEN 'Unknown' ELSE t.asx_code END AS asx_code,
         round(avg(c.price_change_pct), 6) AS avg_price_change,
         avg(coalesce(CASE WHEN isnan(t.new_price) THEN NULL ELSE t.new_price END, 0)) AS avg_price, min(t.id) AS first_id
  FROM market_trends t JOIN c USING (id) GROUP BY 1)
SELECT row_number() OVER (ORDER BY abs(avg_price_change) DESC, first_id) AS rank,
       asx_code, avg_price_change, avg_price
FROM g ORDER BY rank LIMIT 10
"""

TREND_VOLUME_MOVERS_SQL = f"""
WITH c AS ({TREND_CHANGES_SQL}),
g AS (
  SELECT CASE WHEN t.asx_code IS NULL OR t.asx_code = '' THEN 'Unknown' ELSE t.asx_code END AS asx_code,
         round(avg(c.volume_change_pct), 6) AS avg_volume_change,
         avg(coalesce(CASE WHEN isnan(t.trade_value) THEN NULL ELSE t.trade_value END, 0)) AS avg_trade_value, min(t.id) AS first_id
  FROM market_trends t JOIN c USING (id) GROUP BY 1)
SELECT row_number() OVER (ORDER BY abs(avg_volume_change) DESC, first_id) AS rank,
       asx_code, avg_volume_change, avg_trade_value
FROM g ORDER BY rank LIMIT 10
"""

MARKET_STATISTICS_SQL = """
SELECT count(DISTINCT asx_code) AS asx_code_count,
       coalesce(avg(week_price_change), 0) AS avg_week_price_change,
       coalesce(avg(month_price_change), 0) AS avg_month_price_change,
       coalesce(avg(year_price_change), 0) AS avg_year_price_change
FROM market_trends
"""
