"""Capital raises dashboard: KPIs, monthly totals, top raisers, range facets and the
formatted detail table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import positive, present, strip_space, unknown_if_missing, z
from lodestone.operators.facets import facet_ranges
from lodestone.operators.filters import Selection, filter_facets
from lodestone.operators.measures import monthly_totals, total
from lodestone.operators.ranking import top_groups
from lodestone.plans.dashboard import Dashboard
from lodestone.plans.publish import publish_dashboard
from lodestone.sources.tables import scan_table

RANGE_FACETS = ["bank_balance", "amount", "price"]

# The placement size band the headline ranking looks at.
PLACEMENT_SELECTION: Selection = {"raise_type": ["Placement"], "amount": [(100000, 300000)]}


def raise_kpis(raises: DataFrame) -> DataFrame:
    """Row count, zero-filled mean and total of amount, and count of positive amounts."""
    return raises.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.avg(z("amount")), F.lit(0.0)).alias("avg_amount"),
        total("amount").alias("total_amount"),
        F.count_if(positive("amount")).alias("positive_count"),
    )


def raise_monthly(raises: DataFrame) -> DataFrame:
    return monthly_totals(raises, "date", "amount", "amount")


def raise_top_companies(raises: DataFrame, k: int = 10) -> DataFrame:
    """The k companies with the largest summed amount; a missing code is `Unknown`."""
    return top_groups(raises, unknown_if_missing("asx_code"), {"amount": z("amount")}, "amount", k, "asx_code")


def top_placement_raisers(raises: DataFrame, k: int = 10) -> DataFrame:
    """Companies that raised the most through placements of 100,000 to 300,000."""
    return raise_top_companies(filter_facets(raises, PLACEMENT_SELECTION), k)


def capital_raised_breakdown(raises: DataFrame) -> DataFrame:
    """Number of raises and capital raised by offer type, commodity and month, with every subtotal and
    the grand total, from one pass over the raises: a column is null where the row covers all its values.

    Types and commodities are read ignoring case and outer white space; a missing one, or a missing
    month, is `unknown`. A raise counts in full under each of its commodities, but once where a row covers
    all commodities. Without any raise there is still a grand total, of zeros."""
    def named(text: Column) -> Column:
        return F.lower(strip_space(text))

    names = F.array_distinct(F.filter(F.transform("priority_commodities.commodities", named), present))
    names = F.when(F.size(names) > 0, names).otherwise(F.array(F.lit("unknown")))
    parts = raises.select(
        F.when(present(named(F.col("raise_type"))), named(F.col("raise_type"))).otherwise("unknown").alias("raise_type"),
        F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("unknown")).alias("month"),
        z("amount").alias("value"),
        F.posexplode(names).alias("place", "commodity"),
    )
    first, over_all = F.col("place") == 0, F.grouping("commodity") == 1
    cubed = parts.cube("raise_type", "commodity", "month").agg(
        F.when(over_all, F.count_if(first)).otherwise(F.count(F.lit(1))).alias("raises"),
        F.when(over_all, F.sum(F.when(first, F.col("value")).otherwise(0.0))).otherwise(F.sum("value")).alias("amount"),
    )
    nothing = raises.sparkSession.range(1).select(
        *[F.lit(None).cast("string").alias(c) for c in ("raise_type", "commodity", "month")], F.lit(0).cast("long").alias("raises"), F.lit(0.0).alias("amount")
    )
    return cubed.unionByName(nothing).groupBy("raise_type", "commodity", "month").agg(F.sum("raises").alias("raises"), F.sum("amount").alias("amount"))


def raise_facet_ranges(raises: DataFrame) -> DataFrame:
    return facet_ranges(raises, RANGE_FACETS)


DASHBOARD = Dashboard(
    name="capital_raises",
    table="capital_raises",
    value_facets=["asx_code", "date", "raise_type"],
    range_facets=RANGE_FACETS,
    columns=[
        ("id", "id", "raw"),
        ("asx_code", "asx_code", "text"),
        ("date", "date", "date"),
        ("amount", "amount", "money0"),
        ("price", "price", "money0"),
        ("raise_type", "raise_type", "text"),
        ("bank_balance", "bank_balance", "money0"),
    ],
    kpis=raise_kpis,
    charts={"monthly": raise_monthly, "top_companies": raise_top_companies},
)


def capital_raised_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return capital_raised_breakdown(scan_table(spark, root, "capital_raises"))


def raise_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return raise_kpis(scan_table(spark, root, "capital_raises"))


def raise_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return raise_monthly(scan_table(spark, root, "capital_raises"))


def raise_top_companies_job(spark: SparkSession, root: str) -> DataFrame:
    return raise_top_companies(scan_table(spark, root, "capital_raises"))


def top_placement_raisers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_placement_raisers(scan_table(spark, root, "capital_raises"))


def facet_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    return raise_facet_ranges(scan_table(spark, root, "capital_raises"))


def capital_raises_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the dashboard for the placement band selection; returns its detail table."""
    return publish_dashboard(spark, root, DASHBOARD, PLACEMENT_SELECTION)


# DuckDB reference SQL over the tables registered as views under their own names.
RAISE_KPIS_SQL = """
SELECT count(*) AS row_count,
       coalesce(avg(coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, 0)), 0) AS avg_amount,
       coalesce(sum(coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, 0)), 0) AS total_amount,
       count(*) FILTER (WHERE CASE WHEN isnan(amount) THEN NULL ELSE amount END > 0) AS positive_count
FROM capital_raises
"""

RAISE_MONTHLY_SQL = """
SELECT date_trunc('month', date)::DATE AS month,
       strftime(date_trunc('month', date), '%B %Y') AS label,
       sum(coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, 0)) AS amount
FROM capital_raises
WHERE date IS NOT NULL
GROUP BY 1, 2
"""

RAISE_TOP_COMPANIES_SQL = """
WITH g AS (
  SELECT CASE WHEN asx_code IS NULL OR asx_code = '' THEN 'Unknown' ELSE asx_code END AS asx_code,
         sum(coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, 0)) AS amount, min(id) AS first_id
  FROM capital_raises GROUP BY 1)
SELECT row_number() OVER (ORDER BY amount DESC, first_id) AS rank, asx_code, amount
FROM g ORDER BY rank LIMIT 10
"""

TOP_PLACEMENT_RAISERS_SQL = """
WITH g AS (
  SELECT CASE WHEN asx_code IS NULL OR asx_code = '' THEN 'Unknown' ELSE asx_code END AS asx_code,
         sum(amount) AS amount, min(id) AS first_id
  FROM capital_raises
  WHERE raise_type = 'Placement' AND amount BETWEEN 100000 AND 300000
  GROUP BY 1)
SELECT row_number() OVER (ORDER BY amount DESC, first_id) AS rank, asx_code, amount
FROM g ORDER BY rank LIMIT 10
"""
