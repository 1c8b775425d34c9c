"""Shareholders dashboard: holder trades, their KPIs, top-five charts, facet options and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import present, strip_space, z
from lodestone.operators.facets import facet_values
from lodestone.operators.filters import Selection
from lodestone.operators.measures import approx_distinct_count, distinct_count
from lodestone.operators.ranking import page, range_bucket_count, top_groups
from lodestone.plans.dashboard import Dashboard
from lodestone.plans.publish import publish_dashboard
from lodestone.session import fresh_output_dir
from lodestone.sources.csv_export import csv_pages, csv_records
from lodestone.sources.tables import distinct_rows, scan_distinct, scan_table

# The selection the scheduled job publishes: buys worth 1M to 5M.
DEFAULT_SELECTION: Selection = {"transaction_type": ["Buy"], "value": [(1000000, 5000000)]}

VALUE_FACETS = ["asx_code", "ann_date", "entity", "project_commodities", "project_area", "transaction_type"]
# Relative standard deviation of the approximate distinct counts: a 5% error bound is 3.3
# standard errors, so it holds in about 99.9% of runs, with sketches half the size of 1%.
APPROX_DISTINCT_RSD = 0.015


def shareholder_kpis(trades: DataFrame) -> DataFrame:
    """Distinct companies, entities and areas; null counts as one value and '' as another.
    Repeated rows cannot change a distinct count, so no de-duplication is needed."""
    return trades.agg(
        distinct_count("asx_code", "all").alias("asx_count"),
        distinct_count("entity", "all").alias("entity_count"),
        distinct_count("project_area", "all").alias("area_count"),
    )


def approx_shareholder_kpis(trades: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """The same counts from HyperLogLog++ sketches, which merge map-side and keep a fixed
    size however many trades there are."""
    return trades.agg(
        approx_distinct_count("asx_code", rsd).alias("asx_count"),
        approx_distinct_count("entity", rsd).alias("entity_count"),
        approx_distinct_count("project_area", rsd).alias("area_count"),
    )


def shareholder_top_entities(trades: DataFrame, k: int = 5) -> DataFrame:
    """Entities by summed value, buys and sells alike; null and '' are groups of their own."""
    return top_groups(trades, "entity", {"value": z("value")}, "value", k)


def shareholder_top_companies(trades: DataFrame, k: int = 5) -> DataFrame:
    return top_groups(trades, "asx_code", {"value": z("value")}, "value", k)


def shareholder_top_commodities(trades: DataFrame, k: int = 5) -> DataFrame:
    """Project commodity labels, taken whole (not split), by summed value."""
    return top_groups(trades.where(present("project_commodities")), "project_commodities", {"value": z("value")},
                      "value", k)


def shareholder_facet_values(trades: DataFrame) -> DataFrame:
    return facet_values(trades, VALUE_FACETS)


def page_rows(trades: DataFrame, number: int, size: int = 10) -> DataFrame:
    """One page of the (de-duplicated) trades in id order, with totals on every row."""
    return page(trades.select("id"), number, size, order=[F.col("id")]).select(
        "place", "id", "total_rows", "total_pages"
    )


DASHBOARD = Dashboard(
    name="shareholders",
    table="shareholders",
    value_facets=VALUE_FACETS,
    range_facets=["value"],
    columns=[
        ("id", "id", "raw"),
        ("asx_code", "asx_code", "text"),
        ("ann_date", "ann_date", "date"),
        ("entity", "entity", "text"),
        ("value", "value", "money0"),
        ("project_commodities", "project_commodities", "text"),
        ("project_area", "project_area", "text"),
        ("transaction_type", "transaction_type", "text"),
    ],
    kpis=shareholder_kpis,
    charts={
        "top_entities": shareholder_top_entities,
        "top_companies": shareholder_top_companies,
        "top_commodities": shareholder_top_commodities,
    },
)


def shareholder_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return shareholder_kpis(scan_table(spark, root, "shareholders"))


def approx_shareholder_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_shareholder_kpis(scan_table(spark, root, "shareholders"))


def shareholder_top_entities_job(spark: SparkSession, root: str) -> DataFrame:
    return shareholder_top_entities(scan_distinct(spark, root, "shareholders"))


def shareholder_top_companies_job(spark: SparkSession, root: str) -> DataFrame:
    return shareholder_top_companies(scan_distinct(spark, root, "shareholders"))


def shareholder_top_commodities_job(spark: SparkSession, root: str) -> DataFrame:
    return shareholder_top_commodities(scan_distinct(spark, root, "shareholders"))


def facet_values_job(spark: SparkSession, root: str) -> DataFrame:
    return shareholder_facet_values(scan_table(spark, root, "shareholders"))


def page_rows_job(spark: SparkSession, root: str, number: int = 1) -> DataFrame:
    return page_rows(scan_distinct(spark, root, "shareholders"), number)


def shareholders_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_dashboard(spark, root, DASHBOARD, DEFAULT_SELECTION)


# DuckDB reference SQL over the tables registered as views under their own names.
SHAREHOLDER_KPIS_SQL = """
SELECT count(DISTINCT asx_code) + max(CASE WHEN asx_code IS NULL THEN 1 ELSE 0 END) AS asx_count,
       count(DISTINCT entity) + max(CASE WHEN entity IS NULL THEN 1 ELSE 0 END) AS entity_count,
       count(DISTINCT project_area) + max(CASE WHEN project_area IS NULL THEN 1 ELSE 0 END) AS area_count
FROM shareholders
"""


def _top_holder_groups_sql(key: str, where: str = "TRUE") -> str:
    return f"""
WITH s AS (SELECT DISTINCT * FROM shareholders),
g AS (SELECT {key}, sum(coalesce(CASE WHEN isnan(value) THEN NULL ELSE value END, 0)) AS value, min(id) AS first_id
      FROM s WHERE {where} GROUP BY 1)
SELECT row_number() OVER (ORDER BY value DESC, first_id) AS rank, {key}, value
FROM g ORDER BY rank LIMIT 5
"""


SHAREHOLDER_TOP_ENTITIES_SQL = _top_holder_groups_sql("entity")
SHAREHOLDER_TOP_COMPANIES_SQL = _top_holder_groups_sql("asx_code")
SHAREHOLDER_TOP_COMMODITIES_SQL = _top_holder_groups_sql(
    "project_commodities", "project_commodities IS NOT NULL AND project_commodities <> ''"
)

FACET_VALUES_SQL = """
WITH long AS (
  SELECT 'asx_code' AS facet, asx_code AS value, id FROM shareholders
  UNION ALL SELECT 'ann_date', strftime(ann_date, '%Y-%m-%d'), id FROM shareholders
  UNION ALL SELECT 'entity', entity, id FROM shareholders
  UNION ALL SELECT 'project_commodities', project_commodities, id FROM shareholders
  UNION ALL SELECT 'project_area', project_area, id FROM shareholders
  UNION ALL SELECT 'transaction_type', transaction_type, id FROM shareholders)
SELECT facet, value, min(id) AS first_id FROM long
WHERE value IS NOT NULL AND value <> ''
GROUP BY 1, 2
"""

PAGE_ROWS_FIRST_PAGE_SQL = """
WITH d AS (SELECT DISTINCT id FROM shareholders),
n AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS place, count(*) OVER () AS total_rows FROM d)
SELECT place, id, total_rows, ceil(total_rows / 10.0)::BIGINT AS total_pages
FROM n WHERE place < 10
"""


def trade_side(transaction_type: str = "transaction_type"):
    """`buy`, `sell` or `other` from the free-text trade type, ignoring case and surrounding
    spaces."""
    t = F.lower(F.trim(F.col(transaction_type)))
    return F.when(t == "buy", F.lit("buy")).when(t == "sell", F.lit("sell")).otherwise(F.lit("other"))


def shareholder_monthly_flows(trades: DataFrame) -> DataFrame:
    """Per company and calendar month of the announcement date: value bought, value sold,
    net flow (bought minus sold) and trade count. Trade types are read ignoring case and
    surrounding spaces; trades without a date are skipped. Aggregates combine map-side, so a
    company holding a large share of trades is spread over many tasks before the shuffle."""
    side = trade_side()
    v = z("value")
    return (
        trades.where(F.col("ann_date").isNotNull())
        .groupBy("asx_code", F.trunc("ann_date", "month").alias("month"))
        .agg(
            F.sum(F.when(side == "buy", v).otherwise(0.0)).alias("bought"),
            F.sum(F.when(side == "sell", v).otherwise(0.0)).alias("sold"),
            F.count(F.lit(1)).alias("trades"),
        )
        .withColumn("net_flow", F.col("bought") - F.col("sold"))
        .select("asx_code", "month", "bought", "sold", "net_flow", "trades")
    )


def shareholder_monthly_flows_job(spark: SparkSession, root: str) -> DataFrame:
    return shareholder_monthly_flows(
        distinct_rows(
            scan_table(spark, root, "shareholders").select("id", "asx_code", "ann_date", "value", "transaction_type"),
            "shareholders",
        )
    )


SHAREHOLDER_MONTHLY_FLOWS_SQL = """
WITH s AS (SELECT DISTINCT id, asx_code, ann_date, value, transaction_type FROM shareholders),
t AS (SELECT asx_code, date_trunc('month', ann_date)::DATE AS month, lower(trim(transaction_type)) AS side,
             coalesce(CASE WHEN isnan(value) THEN NULL ELSE value END, 0) AS v
      FROM s WHERE ann_date IS NOT NULL)
SELECT asx_code, month,
       sum(CASE WHEN side = 'buy' THEN v ELSE 0 END) AS bought,
       sum(CASE WHEN side = 'sell' THEN v ELSE 0 END) AS sold,
       sum(CASE WHEN side = 'buy' THEN v ELSE 0 END) - sum(CASE WHEN side = 'sell' THEN v ELSE 0 END) AS net_flow,
       count(*) AS trades
FROM t GROUP BY 1, 2
"""


def holder_net_positions(trades: DataFrame) -> DataFrame:
    """Value bought, sold and net per company and holder, whose name is read ignoring case and
    outer white space; trades that are neither a purchase nor a sale don't count."""
    holder = F.lower(strip_space("entity"))
    side = F.lower(strip_space("transaction_type"))
    value = z("value")
    return (
        trades.select("asx_code", holder.alias("holder"), side.alias("side"), value.alias("value"), "ann_date")
        .where(F.col("side").isin("buy", "sell") & (F.col("holder") != ""))
        .groupBy("asx_code", "holder")
        .agg(
            F.sum(F.when(F.col("side") == "buy", F.col("value")).otherwise(0.0)).alias("bought"),
            F.sum(F.when(F.col("side") == "sell", F.col("value")).otherwise(0.0)).alias("sold"),
            F.count(F.lit(1)).alias("trades"), F.max("ann_date").alias("last_date"),
        )
        .select("asx_code", "holder", "bought", "sold", (F.col("bought") - F.col("sold")).alias("net"), "trades", "last_date")
    )


def holder_net_positions_job(spark: SparkSession, root: str) -> DataFrame:
    return holder_net_positions(scan_distinct(spark, root, "shareholders"))


CSV_HEADER = ["ASX Code", "Ann Type", "Entity", "Value", "Project Commodity", "Project Area", "Transaction Type"]


def table_in_ranges(trades: DataFrame) -> DataFrame:
    """The whole detail table in partitions that are ranges of id. Copies of a trade share its id and so
    its range, where they are dropped without another shuffle."""
    return DASHBOARD.view(trades.repartitionByRange(range_bucket_count(trades), "id")).table()


def csv_rows(trades: DataFrame) -> DataFrame:
    """The whole detail table as CSV records in id order, the header first."""
    table = table_in_ranges(trades)
    return csv_records(table, "id", [c for c in table.columns if c != "id"], CSV_HEADER, in_ranges=True)


def csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    """The records of the detail table; also written as text."""
    out = fresh_output_dir(spark, "shareholders_csv")
    csv_rows(scan_table(spark, root, "shareholders")).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    records.orderBy("record_no").select("record").write.text(f"{out}/csv")
    return records


def csv_page_downloads_job(spark: SparkSession, root: str) -> DataFrame:
    """The CSV file that each ten-row page of the detail table offers for download."""
    return csv_pages(csv_rows(scan_table(spark, root, "shareholders")), CSV_HEADER)
