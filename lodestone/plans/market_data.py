"""Market data dashboard: valuation snapshots, first and latest snapshot per company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import iso_timestamp, z
from lodestone.operators.facets import facet_values
from lodestone.operators.filters import Selection
from lodestone.operators.measures import distinct_count, zero_fill_mean
from lodestone.operators.ranking import first_per_key, latest_per_key, top_rows
from lodestone.plans.dashboard import Dashboard
from lodestone.plans.publish import publish_dashboard
from lodestone.sources.tables import scan_distinct, scan_table

# The selection the scheduled job publishes: two market-cap bands.
DEFAULT_SELECTION: Selection = {"market_cap": [(100000000, 500000000), (1000000000, 2000000000)]}

MEASURES = ["market_cap", "debt", "bank_balance", "enterprise_value", "ev_resource_per_ounce_ton"]


def market_data_kpis(snapshots: DataFrame) -> DataFrame:
    """Companies covered and zero-filled means of bank balance and market cap."""
    return snapshots.agg(
        distinct_count("asx_code", "all").alias("asx_count"),
        zero_fill_mean("bank_balance").alias("avg_bank_balance"),
        zero_fill_mean("market_cap").alias("avg_market_cap"),
    )


def _top_first_snapshot(snapshots: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """Each company's first delivered snapshot (lowest id), ranked by `measure` (null as 0)."""
    first = first_per_key(snapshots.select("asx_code", "id", measure), "asx_code")
    first = first.withColumn(measure, z(measure))
    return top_rows(first, [F.desc(measure), F.asc("id")], k).select("rank", "asx_code", "id", measure)


def market_data_top_debt(snapshots: DataFrame, k: int = 10) -> DataFrame:
    return _top_first_snapshot(snapshots, "debt", k)


def market_data_top_market_cap(snapshots: DataFrame, k: int = 10) -> DataFrame:
    return _top_first_snapshot(snapshots, "market_cap", k)


def market_data_top_bank_balance(snapshots: DataFrame, k: int = 10) -> DataFrame:
    return _top_first_snapshot(snapshots, "bank_balance", k)


def latest_market_data_per_company(snapshots: DataFrame) -> DataFrame:
    """Each company's snapshot with the largest `changed` (ties by larger id), by its own time
    rather than arrival order. Copies collapse because a max ignores repeats."""
    latest = latest_per_key(snapshots, "asx_code", ["changed", "id"])
    return latest.select("asx_code", "id", "changed", *MEASURES)


DASHBOARD = Dashboard(
    name="market_data",
    table="market_data",
    value_facets=["asx_code", "changed"],
    range_facets=MEASURES,
    columns=[
        ("id", "id", "raw"),
        ("asx_code", "asx_code", "text"),
        ("changed", "changed", "timestamp"),
        ("market_cap", "market_cap", "money0"),
        ("debt", "debt", "money0"),
        ("bank_balance", "bank_balance", "money0"),
        ("enterprise_value", "enterprise_value", "money0"),
        ("ev_resource_per_ounce_ton", "ev_resource_per_ounce_ton", "number"),
    ],
    kpis=market_data_kpis,
    charts={
        "top_debt": market_data_top_debt,
        "top_market_cap": market_data_top_market_cap,
        "top_bank_balance": market_data_top_bank_balance,
    },
)


def market_data_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return market_data_kpis(scan_distinct(spark, root, "market_data"))


def market_data_top_debt_job(spark: SparkSession, root: str) -> DataFrame:
    return market_data_top_debt(scan_table(spark, root, "market_data"))


def market_data_top_market_cap_job(spark: SparkSession, root: str) -> DataFrame:
    return market_data_top_market_cap(scan_table(spark, root, "market_data"))


def market_data_top_bank_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return market_data_top_bank_balance(scan_table(spark, root, "market_data"))


def latest_market_data_per_company_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_market_data_per_company(scan_table(spark, root, "market_data"))


def market_data_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_dashboard(spark, root, DASHBOARD, DEFAULT_SELECTION)


# DuckDB reference SQL over the tables registered as views under their own names.
MARKET_DATA_KPIS_SQL = """
WITH m AS (SELECT DISTINCT * FROM market_data)
SELECT count(DISTINCT asx_code) + max(CASE WHEN asx_code IS NULL THEN 1 ELSE 0 END) AS asx_count,
       coalesce(avg(coalesce(CASE WHEN isnan(bank_balance) THEN NULL ELSE bank_balance END, 0)), 0) AS avg_bank_balance,
       coalesce(avg(coalesce(CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END, 0)), 0) AS avg_market_cap
FROM m
"""


def _first_snapshot_sql(measure: str) -> str:
    return f"""
WITH f AS (SELECT asx_code, id, coalesce(CASE WHEN isnan({measure}) THEN NULL ELSE {measure} END, 0) AS {measure},
                  row_number() OVER (PARTITION BY asx_code ORDER BY id) AS k
           FROM market_data)
SELECT row_number() OVER (ORDER BY {measure} DESC, id) AS rank, asx_code, id, {measure}
FROM f WHERE k = 1 ORDER BY rank LIMIT 10
"""


MARKET_DATA_TOP_DEBT_SQL = _first_snapshot_sql("debt")
MARKET_DATA_TOP_MARKET_CAP_SQL = _first_snapshot_sql("market_cap")
MARKET_DATA_TOP_BANK_BALANCE_SQL = _first_snapshot_sql("bank_balance")

LATEST_MARKET_DATA_PER_COMPANY_SQL = """
WITH m AS (SELECT DISTINCT * FROM market_data),
r AS (SELECT *, row_number() OVER (PARTITION BY asx_code ORDER BY changed DESC, id DESC) AS k FROM m)
SELECT asx_code, id, changed, market_cap, debt, bank_balance, enterprise_value, ev_resource_per_ounce_ton
FROM r WHERE k = 1
"""


def market_data_facet_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Options of the value facets in first-seen order, over all snapshots."""
    rows = scan_table(spark, root, "market_data")
    return facet_values(rows.withColumn("changed", iso_timestamp("changed")), ["asx_code", "changed"])
