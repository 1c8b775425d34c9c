"""Company details dashboard over the company roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import present, z
from lodestone.operators.facets import facet_ranges
from lodestone.operators.joins import company_details
from lodestone.operators.measures import distinct_count
from lodestone.operators.ranking import latest_per_key, top_rows
from lodestone.operators.filters import Selection
from lodestone.plans.dashboard import Dashboard
from lodestone.plans.publish import publish_dashboard
from lodestone.session import fresh_output_dir
from lodestone.sources.tables import distinct_rows, scan_table

# The selection the scheduled job publishes.
DEFAULT_SELECTION: Selection = {"priority_commodity": ["Gold", "Lithium"], "bank_balance": [(1000000, 50000000)]}


def build_company_details(spark: SparkSession, root: str) -> DataFrame:
    """The company roll-up from `companies`, `capital_raises`, `shareholders` and `projects`."""
    return company_details(
        scan_table(spark, root, "companies"),
        scan_table(spark, root, "capital_raises"),
        scan_table(spark, root, "shareholders"),
        scan_table(spark, root, "projects"),
    )


def company_kpis(details: DataFrame) -> DataFrame:
    return details.agg(
        distinct_count("asx_code", "all").alias("asx_count"),
        distinct_count("company_name", "all").alias("name_count"),
        distinct_count("project_area", "present").alias("area_count"),
    )


def company_top_bank_balances(details: DataFrame, k: int = 10) -> DataFrame:
    """Largest first-raise balances; null and 0 are left out, negatives stay."""
    rows = details.where(F.col("bank_balance").isNotNull() & (F.col("bank_balance") != 0))
    return top_rows(rows, [F.desc("bank_balance"), F.asc("asx_code")], k).select("rank", "asx_code", "bank_balance")


def _value_by(details: DataFrame, key: str, k: int) -> DataFrame:
    grouped = (
        details.where(present(key))
        .groupBy(key)
        .agg(F.sum(z("value")).alias("value"), F.min("asx_code").alias("first_code"))
    )
    return top_rows(grouped, [F.desc("value"), F.asc("first_code")], k).select("rank", key, "value")


def company_value_by_area(details: DataFrame, k: int = 5) -> DataFrame:
    return _value_by(details, "project_area", k)


def company_value_by_commodity(details: DataFrame, k: int = 5) -> DataFrame:
    return _value_by(details, "priority_commodity", k)


DASHBOARD = Dashboard(
    name="company_details",
    table="company_details",
    value_facets=["asx_code", "company_name", "priority_commodity", "project_area"],
    range_facets=["bank_balance", "value"],
    columns=[
        ("asx_code", "asx_code", "raw"),
        ("company_name", "company_name", "text"),
        ("bank_balance", "bank_balance", "money2"),
        ("value", "value", "money2"),
        ("priority_commodity", "priority_commodity", "text"),
        ("project_area", "project_area", "text"),
    ],
    kpis=company_kpis,
    charts={
        "top_bank_balances": company_top_bank_balances,
        "value_by_area": company_value_by_area,
        "value_by_commodity": company_value_by_commodity,
    },
    key="asx_code",
    source=build_company_details,
    cache_rows=True,
)


def build_company_details_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the company_details table to a new snapshot folder and returns it as written."""
    path = fresh_output_dir(spark, "company_details")
    build_company_details(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def company_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return company_kpis(build_company_details(spark, root))


def company_top_bank_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return company_top_bank_balances(build_company_details(spark, root))


def company_value_by_area_job(spark: SparkSession, root: str) -> DataFrame:
    return company_value_by_area(build_company_details(spark, root))


def company_value_by_commodity_job(spark: SparkSession, root: str) -> DataFrame:
    return company_value_by_commodity(build_company_details(spark, root))


def company_details_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_dashboard(spark, root, DASHBOARD, DEFAULT_SELECTION)


# DuckDB reference SQL over the tables registered as views under their own names.
BUILD_COMPANY_DETAILS_SQL = """
WITH r AS (SELECT asx_code, bank_balance, row_number() OVER (PARTITION BY asx_code ORDER BY id) AS k FROM capital_raises),
     s AS (SELECT asx_code, value, project_area, row_number() OVER (PARTITION BY asx_code ORDER BY id) AS k FROM shareholders),
     p AS (SELECT asx_code, commodity, row_number() OVER (PARTITION BY asx_code ORDER BY id) AS k FROM projects)
SELECT c.asx_code, c.company_name, r.bank_balance, s.value, p.commodity AS priority_commodity, s.project_area
FROM companies c
LEFT JOIN r ON r.asx_code = c.asx_code AND r.k = 1
LEFT JOIN s ON s.asx_code = c.asx_code AND s.k = 1
LEFT JOIN p ON p.asx_code = c.asx_code AND p.k = 1
"""

COMPANY_KPIS_SQL = f"""
WITH d AS ({BUILD_COMPANY_DETAILS_SQL})
SELECT count(DISTINCT asx_code) + max(CASE WHEN asx_code IS NULL THEN 1 ELSE 0 END) AS asx_count,
       count(DISTINCT company_name) + max(CASE WHEN company_name IS NULL THEN 1 ELSE 0 END) AS name_count,
       count(DISTINCT nullif(project_area, '')) AS area_count
FROM d
"""

COMPANY_TOP_BANK_BALANCES_SQL = f"""
WITH d AS ({BUILD_COMPANY_DETAILS_SQL})
SELECT row_number() OVER (ORDER BY bank_balance DESC, asx_code) AS rank, asx_code, bank_balance
FROM d WHERE bank_balance IS NOT NULL AND bank_balance <> 0
ORDER BY rank LIMIT 10
"""

COMPANY_VALUE_BY_AREA_SQL = f"""
WITH d AS ({BUILD_COMPANY_DETAILS_SQL}),
g AS (SELECT project_area, sum(coalesce(CASE WHEN isnan(value) THEN NULL ELSE value END, 0)) AS value, min(asx_code) AS first_code
      FROM d WHERE project_area IS NOT NULL AND project_area <> '' GROUP BY 1)
SELECT row_number() OVER (ORDER BY value DESC, first_code) AS rank, project_area, value
FROM g ORDER BY rank LIMIT 5
"""

COMPANY_VALUE_BY_COMMODITY_SQL = f"""
WITH d AS ({BUILD_COMPANY_DETAILS_SQL}),
g AS (SELECT priority_commodity, sum(coalesce(CASE WHEN isnan(value) THEN NULL ELSE value END, 0)) AS value,
             min(asx_code) AS first_code
      FROM d WHERE priority_commodity IS NOT NULL AND priority_commodity <> '' GROUP BY 1)
SELECT row_number() OVER (ORDER BY value DESC, first_code) AS rank, priority_commodity, value
FROM g ORDER BY rank LIMIT 5
"""


def company_profile(
    companies: DataFrame,
    market_data: DataFrame,
    financials: DataFrame,
    capital_raises: DataFrame,
    directors: DataFrame,
    shareholders: DataFrame,
) -> DataFrame:
    """One row per company across its child tables: its latest valuation snapshot (by its
    own time, ties by id), its latest financial report (by announcement date, ties by id;
    reports without a date count as oldest), capital raised, board seats and pay, and holder
    trade value. Every child is reduced to one row per company by map-side combined
    aggregates before the joins, so hot companies cost no more than others."""
    latest_snapshot = latest_per_key(
        market_data.select("asx_code", "changed", "id", "market_cap", "enterprise_value"),
        "asx_code",
        ["changed", "id"],
    ).select(
        "asx_code",
        F.col("changed").alias("valued_at"),
        "market_cap",
        "enterprise_value",
    )
    latest_report = latest_per_key(
        financials.select("asx_code", "ann_date", "id", "period", "bank_balance"), "asx_code", ["ann_date", "id"]
    ).select("asx_code", F.col("period").alias("latest_period"), F.col("bank_balance").alias("reported_bank_balance"))
    raised = capital_raises.groupBy("asx_code").agg(
        F.count(F.lit(1)).alias("raise_count"), F.sum(z("amount")).alias("total_raised")
    )
    board = directors.groupBy("asx_code").agg(
        F.count(F.lit(1)).alias("board_seats"), F.sum(z("total_remuneration")).alias("board_pay")
    )
    holders = distinct_rows(shareholders.select("asx_code", "id", "value"), "shareholders").groupBy("asx_code").agg(
        F.count(F.lit(1)).alias("holder_trades"), F.sum(z("value")).alias("holder_value")
    )
    profile = companies.select("asx_code", "company_name")
    for part in (latest_snapshot, latest_report, raised, board, holders):
        profile = profile.join(part, "asx_code", "left")
    zeros = ["raise_count", "total_raised", "board_seats", "board_pay", "holder_trades", "holder_value"]
    return profile.select(
        "asx_code",
        "company_name",
        "valued_at",
        "market_cap",
        "enterprise_value",
        "latest_period",
        "reported_bank_balance",
        *[F.coalesce(F.col(c), F.lit(0).cast(profile.schema[c].dataType)).alias(c) for c in zeros],
    )


def company_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return company_profile(
        scan_table(spark, root, "companies"),
        scan_table(spark, root, "market_data"),
        scan_table(spark, root, "financials"),
        scan_table(spark, root, "capital_raises"),
        scan_table(spark, root, "directors"),
        scan_table(spark, root, "shareholders"),
    )


COMPANY_PROFILE_SQL = """
WITH snap AS (
  SELECT asx_code, changed AS valued_at, market_cap, enterprise_value,
         row_number() OVER (PARTITION BY asx_code ORDER BY changed DESC, id DESC) AS k FROM market_data),
rep AS (
  SELECT asx_code, period AS latest_period, bank_balance AS reported_bank_balance,
         row_number() OVER (PARTITION BY asx_code ORDER BY ann_date DESC NULLS LAST, id DESC) AS k FROM financials),
raised AS (
  SELECT asx_code, count(*) AS raise_count,
         sum(coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, 0)) AS total_raised
  FROM capital_raises GROUP BY 1),
board AS (
  SELECT asx_code, count(*) AS board_seats,
         sum(coalesce(CASE WHEN isnan(total_remuneration) THEN NULL ELSE total_remuneration END, 0)) AS board_pay
  FROM directors GROUP BY 1),
holders AS (
  SELECT asx_code, count(*) AS holder_trades,
         sum(coalesce(CASE WHEN isnan(value) THEN NULL ELSE value END, 0)) AS holder_value
  FROM (SELECT DISTINCT asx_code, id, value FROM shareholders) GROUP BY 1)
SELECT c.asx_code, c.company_name, s.valued_at, s.market_cap, s.enterprise_value, r.latest_period,
       r.reported_bank_balance,
       coalesce(raised.raise_count, 0) AS raise_count, coalesce(raised.total_raised, 0) AS total_raised,
       coalesce(board.board_seats, 0) AS board_seats, coalesce(board.board_pay, 0) AS board_pay,
       coalesce(holders.holder_trades, 0) AS holder_trades, coalesce(holders.holder_value, 0) AS holder_value
FROM companies c
LEFT JOIN snap s ON s.asx_code = c.asx_code AND s.k = 1
LEFT JOIN rep r ON r.asx_code = c.asx_code AND r.k = 1
LEFT JOIN raised ON raised.asx_code = c.asx_code
LEFT JOIN board ON board.asx_code = c.asx_code
LEFT JOIN holders ON holders.asx_code = c.asx_code
"""


def company_facet_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    """Range options of the company roll-up's bank balance and value."""
    return facet_ranges(build_company_details(spark, root), ["bank_balance", "value"])
