"""Interest in each commodity against the activity and money behind it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import present, strip_space, z
from lodestone.sources.tables import scan_distinct, scan_table

MEASURES = {"accounts": "bigint", "activities": "bigint", "companies": "bigint", "raised": "double", "traded": "double"}


def _names(names: Column) -> Column:
    """One row per commodity of a row's list; names differ neither by case nor by outer space."""
    plain = F.transform(names, lambda name: F.lower(strip_space(name)))
    return F.explode(F.array_distinct(F.filter(plain, present))).alias("commodity")


def commodity_overview(accounts: DataFrame, projects: DataFrame, raises: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per commodity that any of the tables names: accounts interested in it, drilling
    activities and the companies behind them, capital raised and value traded by holders.

    An amount counts in full for each commodity of its row. Every table is summed up by commodity
    before the four meet, so only a row per commodity of each is combined."""
    # Distinct companies: a row per commodity and company first, so a common commodity is no hot key.
    drilled = projects.select(_names(F.array("commodity")), "asx_code").groupBy("commodity", "asx_code").agg(F.count(F.lit(1)).alias("n"))
    parts = [
        accounts.select(_names(F.col("commodities"))).groupBy("commodity").agg(F.count(F.lit(1)).alias("accounts")),
        drilled.groupBy("commodity").agg(F.sum("n").alias("activities"), F.count("asx_code").alias("companies")),
        raises.select(_names(F.col("priority_commodities.commodities")), z("amount").alias("v")).groupBy("commodity").agg(F.sum("v").alias("raised")),
        trades.select(_names(F.split("project_commodities", ",")), z("value").alias("v")).groupBy("commodity").agg(F.sum("v").alias("traded")),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    return together.groupBy("commodity").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in MEASURES.items()]
    )


def commodity_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return commodity_overview(
        scan_table(spark, root, "signups"), scan_table(spark, root, "projects"),
        scan_table(spark, root, "capital_raises"), scan_distinct(spark, root, "shareholders"),
    )


COMMODITY_OVERVIEW_SQL = """
WITH named AS (
    SELECT 'account' AS kind, [lower(trim(x)) FOR x IN commodities] AS names, NULL AS asx_code, 0 AS v FROM signups
    UNION ALL SELECT 'project', [lower(trim(commodity))], asx_code, 0 FROM projects
    UNION ALL SELECT 'raise', [lower(trim(x)) FOR x IN priority_commodities.commodities], NULL, amount FROM capital_raises
    UNION ALL SELECT 'trade', [lower(trim(x)) FOR x IN string_split(project_commodities, ',')], NULL, value
    FROM (SELECT DISTINCT * FROM shareholders)
), each AS (
    SELECT kind, unnest(list_distinct(names)) AS commodity, asx_code, CASE WHEN v IS NULL OR isnan(v) THEN 0 ELSE v END AS v
    FROM named
)
SELECT commodity, count(*) FILTER (WHERE kind = 'account') AS accounts, count(*) FILTER (WHERE kind = 'project') AS activities,
       count(DISTINCT asx_code) AS companies, coalesce(sum(v) FILTER (WHERE kind = 'raise'), 0) AS raised,
       coalesce(sum(v) FILTER (WHERE kind = 'trade'), 0) AS traded
FROM each WHERE commodity <> '' GROUP BY 1
"""
