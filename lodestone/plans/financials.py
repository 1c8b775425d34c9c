"""Financials dashboard: quarterly cash-flow reports, spend per period and first balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import z
from lodestone.operators.filters import Selection
from lodestone.operators.measures import distinct_count, total
from lodestone.operators.ranking import first_per_key, top_rows
from lodestone.plans.dashboard import Dashboard
from lodestone.plans.publish import publish_dashboard
from lodestone.schemas import FINANCIAL_MEASURES
from lodestone.sources.tables import scan_table

# The selection the scheduled job publishes: 2024 first-quarter reports (two spellings)
# with a balance of 1M to 100M.
DEFAULT_SELECTION: Selection = {"period": ["2024Q1", "Q1 2024"], "bank_balance": [(1000000, 100000000)]}

PERIOD_SPEND = ["admin_costs", "staff_costs", "development_production_spend", "exploration_spend", "other_costs"]


def financial_kpis(reports: DataFrame) -> DataFrame:
    """Companies reporting, spend totals, and average project spend per report
    (development spend is not part of it)."""
    project_spend = (
        z("exploration_spend") + z("other_costs") + z("staff_costs") + z("admin_costs") + z("net_cash_invest")
    )
    return reports.agg(
        distinct_count("asx_code", "all").alias("asx_count"),
        total("exploration_spend").alias("exploration_total"),
        total("other_costs").alias("other_total"),
        F.coalesce(F.sum(z("staff_costs") + z("admin_costs")), F.lit(0.0)).alias("staff_admin_total"),
        F.coalesce(F.avg(project_spend), F.lit(0.0)).alias("avg_project_spend"),
    )


def financial_exploration_by_period(reports: DataFrame) -> DataFrame:
    """Exploration spend per period label exactly as written; display order is the label as text."""
    return reports.groupBy("period").agg(total("exploration_spend").alias("exploration_spend"))


def financial_spend_by_period(reports: DataFrame) -> DataFrame:
    return reports.groupBy("period").agg(*[total(c).alias(c) for c in PERIOD_SPEND])


def financial_top_bank_balances(reports: DataFrame, k: int = 10) -> DataFrame:
    """Companies ranked by the balance of their first report (null or NaN there is 0)."""
    first = first_per_key(reports.select("asx_code", "id", "bank_balance"), "asx_code")
    first = first.withColumn("bank_balance", z("bank_balance"))
    return top_rows(first, [F.desc("bank_balance"), F.asc("id")], k).select("rank", "asx_code", "id", "bank_balance")


DASHBOARD = Dashboard(
    name="financials",
    table="financials",
    value_facets=["asx_code", "ann_date", "period"],
    range_facets=FINANCIAL_MEASURES,
    columns=[("id", "id", "raw"), ("ann_date", "ann_date", "date"), ("asx_code", "asx_code", "text"),
             ("period", "period", "text")]
    + [(m, m, "money0") for m in FINANCIAL_MEASURES],
    kpis=financial_kpis,
    charts={
        "exploration_by_period": financial_exploration_by_period,
        "spend_by_period": financial_spend_by_period,
        "top_bank_balances": financial_top_bank_balances,
    },
)


def financial_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return financial_kpis(scan_table(spark, root, "financials"))


def financial_exploration_by_period_job(spark: SparkSession, root: str) -> DataFrame:
    return financial_exploration_by_period(scan_table(spark, root, "financials"))


def financial_spend_by_period_job(spark: SparkSession, root: str) -> DataFrame:
    return financial_spend_by_period(scan_table(spark, root, "financials"))


def financial_top_bank_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return financial_top_bank_balances(scan_table(spark, root, "financials"))


def financials_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_dashboard(spark, root, DASHBOARD, DEFAULT_SELECTION)


# DuckDB reference SQL over the tables registered as views under their own names.
FINANCIAL_KPIS_SQL = """
WITH z AS (
  SELECT asx_code,
         coalesce(CASE WHEN isnan(exploration_spend) THEN NULL ELSE exploration_spend END, 0) AS e,
         coalesce(CASE WHEN isnan(other_costs) THEN NULL ELSE other_costs END, 0) AS o,
         coalesce(CASE WHEN isnan(staff_costs) THEN NULL ELSE staff_costs END, 0) AS s,
         coalesce(CASE WHEN isnan(admin_costs) THEN NULL ELSE admin_costs END, 0) AS a,
         coalesce(CASE WHEN isnan(net_cash_invest) THEN NULL ELSE net_cash_invest END, 0) AS n
  FROM financials)
SELECT count(DISTINCT asx_code) + max(CASE WHEN asx_code IS NULL THEN 1 ELSE 0 END) AS asx_count,
       coalesce(sum(e), 0) AS exploration_total, coalesce(sum(o), 0) AS other_total,
       coalesce(sum(s + a), 0) AS staff_admin_total, coalesce(avg(e + o + s + a + n), 0) AS avg_project_spend
FROM z
"""

FINANCIAL_EXPLORATION_BY_PERIOD_SQL = """
SELECT period, sum(coalesce(CASE WHEN isnan(exploration_spend) THEN NULL ELSE exploration_spend END, 0)) AS exploration_spend
FROM financials GROUP BY period
"""

FINANCIAL_SPEND_BY_PERIOD_SQL = """
SELECT period,
       sum(coalesce(CASE WHEN isnan(admin_costs) THEN NULL ELSE admin_costs END, 0)) AS admin_costs,
       sum(coalesce(CASE WHEN isnan(staff_costs) THEN NULL ELSE staff_costs END, 0)) AS staff_costs,
       sum(coalesce(CASE WHEN isnan(development_production_spend) THEN NULL ELSE development_production_spend END, 0)) AS development_production_spend,
       sum(coalesce(CASE WHEN isnan(exploration_spend) THEN NULL ELSE exploration_spend END, 0)) AS exploration_spend,
       sum(coalesce(CASE WHEN isnan(other_costs) THEN NULL ELSE other_costs END, 0)) AS other_costs
FROM financials GROUP BY period
"""

FINANCIAL_TOP_BANK_BALANCES_SQL = """
WITH f AS (SELECT asx_code, id, coalesce(CASE WHEN isnan(bank_balance) THEN NULL ELSE bank_balance END, 0) AS bank_balance,
                  row_number() OVER (PARTITION BY asx_code ORDER BY id) AS k
           FROM financials)
SELECT row_number() OVER (ORDER BY bank_balance DESC, id) AS rank, asx_code, id, bank_balance
FROM f WHERE k = 1 ORDER BY rank LIMIT 10
"""

CLEAN_MEASURES_SQL = """
SELECT id,
""" + ",\n".join(
    f"       CASE WHEN isnan({m}) OR isinf({m}) THEN NULL ELSE {m} END AS {m}" for m in FINANCIAL_MEASURES
) + "\nFROM financials\n"
