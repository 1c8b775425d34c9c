"""Directors dashboard: pay KPIs (positive means and medians), pay per company and per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import positive, present, unknown_if_missing, z
from lodestone.operators.filters import Selection
from lodestone.operators.measures import approx_median, distinct_count, exact_median, positive_mean
from lodestone.operators.ranking import top_groups
from lodestone.plans.dashboard import Dashboard
from lodestone.plans.publish import publish_dashboard
from lodestone.sources.tables import scan_table

PAY_RANGE = (500000, 1000000)
# Rank error allowed to the approximate medians, as a share of the value count.
APPROX_MEDIAN_ACCURACY = 1000


def director_kpis(seats: DataFrame) -> DataFrame:
    """Companies and people covered, positive-only means and exact medians of base and total
    pay, total pay (negatives included) and the count of paid seats."""
    base = seats.agg(
        distinct_count("asx_code", "present").alias("asx_count"),
        distinct_count("contact", "present").alias("contact_count"),
        positive_mean("base_remuneration").alias("avg_base"),
        positive_mean("total_remuneration").alias("avg_total"),
        F.coalesce(F.sum(z("total_remuneration")), F.lit(0.0)).alias("sum_total"),
        F.count_if(positive("base_remuneration") | positive("total_remuneration")).alias("paid_count"),
    )
    # The medians are one-row frames read as scalar subqueries.
    median_base = exact_median(seats, "base_remuneration").scalar()
    median_total = exact_median(seats, "total_remuneration").scalar()
    return base.select(
        "asx_count",
        "contact_count",
        "avg_base",
        "avg_total",
        median_base.alias("median_base"),
        median_total.alias("median_total"),
        "sum_total",
        "paid_count",
    )


def approx_director_pay_median(seats: DataFrame, accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """Medians of positive base and total pay from a mergeable quantile sketch, for director
    tables too large for an exact median. Each result is a value from the data whose place
    lies within n/accuracy of the middle."""
    return seats.agg(
        approx_median("base_remuneration", accuracy).alias("median_base"),
        approx_median("total_remuneration", accuracy).alias("median_total"),
    )


def director_pay_by_company(seats: DataFrame, k: int = 20) -> DataFrame:
    return top_groups(
        seats,
        unknown_if_missing("asx_code"),
        {"total_remuneration": z("total_remuneration"), "base_remuneration": z("base_remuneration")},
        "total_remuneration",
        k,
        "asx_code",
    )


def director_top_earners(seats: DataFrame, k: int = 25) -> DataFrame:
    return top_groups(
        seats, unknown_if_missing("contact"), {"total_remuneration": z("total_remuneration")}, "total_remuneration", k,
        "contact",
    )


def busiest_companies(seats: DataFrame, n: int = 3) -> list[str]:
    """The n codes with the most board seats (ties by code); a small list for a selection."""
    counts = seats.groupBy("asx_code").count()
    top = counts.orderBy(F.desc("count"), F.asc("asx_code")).limit(n)
    return [r["asx_code"] for r in top.collect()]


def default_selection(seats: DataFrame) -> Selection:
    """The selection the scheduled job publishes: the three busiest boards, paid 0.5M to 1M."""
    return {"asx_code": busiest_companies(seats), "total_remuneration": [PAY_RANGE]}


DASHBOARD = Dashboard(
    name="directors",
    table="directors",
    value_facets=["asx_code", "contact"],
    range_facets=["base_remuneration", "total_remuneration"],
    columns=[
        ("id", "id", "raw"),
        ("asx_code", "asx_code", "text"),
        ("contact", "contact", "text"),
        ("base_remuneration", "base_remuneration", "money0"),
        ("total_remuneration", "total_remuneration", "money0"),
    ],
    kpis=director_kpis,
    charts={"pay_by_company": director_pay_by_company, "top_earners": director_top_earners},
)


def director_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return director_kpis(scan_table(spark, root, "directors"))


def approx_director_pay_median_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_director_pay_median(scan_table(spark, root, "directors"))


def director_pay_by_company_job(spark: SparkSession, root: str) -> DataFrame:
    return director_pay_by_company(scan_table(spark, root, "directors"))


def director_top_earners_job(spark: SparkSession, root: str) -> DataFrame:
    return director_top_earners(scan_table(spark, root, "directors"))


def directors_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    seats = scan_table(spark, root, "directors")
    return publish_dashboard(spark, root, DASHBOARD, default_selection(seats))



# DuckDB reference SQL over the tables registered as views under their own names.
DIRECTOR_KPIS_SQL = """
SELECT count(DISTINCT nullif(asx_code, '')) AS asx_count,
       count(DISTINCT nullif(contact, '')) AS contact_count,
       coalesce(avg(base_remuneration) FILTER (WHERE base_remuneration > 0), 0) AS avg_base,
       coalesce(avg(total_remuneration) FILTER (WHERE total_remuneration > 0), 0) AS avg_total,
       coalesce(median(base_remuneration) FILTER (WHERE base_remuneration > 0), 0) AS median_base,
       coalesce(median(total_remuneration) FILTER (WHERE total_remuneration > 0), 0) AS median_total,
       coalesce(sum(coalesce(total_remuneration, 0)), 0) AS sum_total,
       count(*) FILTER (WHERE base_remuneration > 0 OR total_remuneration > 0) AS paid_count
FROM directors
"""

DIRECTOR_PAY_BY_COMPANY_SQL = """
WITH g AS (
  SELECT CASE WHEN asx_code IS NULL OR asx_code = '' THEN 'Unknown' ELSE asx_code END AS asx_code,
         sum(coalesce(total_remuneration, 0)) AS total_remuneration,
         sum(coalesce(base_remuneration, 0)) AS base_remuneration, min(id) AS first_id
  FROM directors GROUP BY 1)
SELECT row_number() OVER (ORDER BY total_remuneration DESC, first_id) AS rank,
       asx_code, total_remuneration, base_remuneration
FROM g ORDER BY rank LIMIT 20
"""

DIRECTOR_TOP_EARNERS_SQL = """
WITH g AS (
  SELECT CASE WHEN contact IS NULL OR contact = '' THEN 'Unknown' ELSE contact END AS contact,
         sum(coalesce(total_remuneration, 0)) AS total_remuneration, min(id) AS first_id
  FROM directors GROUP BY 1)
SELECT row_number() OVER (ORDER BY total_remuneration DESC, first_id) AS rank, contact, total_remuneration
FROM g ORDER BY rank LIMIT 25
"""


def directors_on_several_boards(seats: DataFrame) -> DataFrame:
    """People (contact as stored, present only) who sit on the boards of two or more
    companies: number of boards, seats and their summed total pay (null as 0). Counting
    distinct boards per person runs as two map-side combined aggregates, so a person on
    many boards is spread over tasks before the shuffle."""
    present_seats = seats.where(present("contact"))
    per_board = present_seats.groupBy("contact", "asx_code").agg(
        F.count(F.lit(1)).alias("_seats"), F.sum(z("total_remuneration")).alias("_pay"), F.min("id").alias("_first")
    )
    people = per_board.groupBy("contact").agg(
        F.count(F.lit(1)).alias("boards"),
        F.sum("_seats").alias("seats"),
        F.sum("_pay").alias("total_remuneration"),
        F.min("_first").alias("first_id"),
    )
    return people.where(F.col("boards") >= 2).select("contact", "boards", "seats", "total_remuneration", "first_id")


def directors_on_several_boards_job(spark: SparkSession, root: str) -> DataFrame:
    return directors_on_several_boards(scan_table(spark, root, "directors"))


DIRECTORS_ON_SEVERAL_BOARDS_SQL = """
SELECT contact, count(DISTINCT asx_code) AS boards, count(*) AS seats,
       sum(coalesce(CASE WHEN isnan(total_remuneration) THEN NULL ELSE total_remuneration END, 0))
         AS total_remuneration,
       min(id) AS first_id
FROM directors
WHERE contact IS NOT NULL AND contact <> ''
GROUP BY contact
HAVING count(DISTINCT asx_code) >= 2
"""
