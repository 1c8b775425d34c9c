"""Projects dashboard: drilling activity KPIs and the best drilling results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import present
from lodestone.operators.filters import Selection
from lodestone.operators.measures import distinct_count
from lodestone.operators.ranking import top_rows
from lodestone.plans.dashboard import Dashboard
from lodestone.plans.publish import publish_dashboard
from lodestone.sources.tables import scan_table

# The selection the scheduled job publishes: two grade bands.
DEFAULT_SELECTION: Selection = {"grade": [(2, 10), (20, 40)]}


def project_kpis(activity: DataFrame) -> DataFrame:
    return activity.agg(
        distinct_count("asx_code", "present").alias("asx_count"),
        distinct_count("project_name", "present").alias("project_count"),
    )


def _top_results(activity: DataFrame, measure: str, k: int) -> DataFrame:
    rows = activity.where(F.col(measure).isNotNull() & present("asx_code"))
    return top_rows(rows, [F.desc(measure), F.asc("id")], k).select("rank", "id", "asx_code", "project_name", measure)


def project_top_grades(activity: DataFrame, k: int = 10) -> DataFrame:
    """The k highest grades, ungrouped; a grade of 0 stays."""
    return _top_results(activity, "grade", k)


def project_top_intersects(activity: DataFrame, k: int = 10) -> DataFrame:
    return _top_results(activity, "intersect", k)


DASHBOARD = Dashboard(
    name="projects",
    table="projects",
    value_facets=["asx_code", "activity_date_per_day", "project_name"],
    range_facets=["intersect", "market_cap", "grade", "depth"],
    columns=[
        ("id", "id", "raw"),
        ("asx_code", "asx_code", "text"),
        ("market_cap", "market_cap", "money0"),
        ("intersect", "intersect", "money0"),
        ("grade", "grade", "money0"),
        ("depth", "depth", "money0"),
    ],
    kpis=project_kpis,
    charts={"top_grades": project_top_grades, "top_intersects": project_top_intersects},
)


def project_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return project_kpis(scan_table(spark, root, "projects"))


def project_top_grades_job(spark: SparkSession, root: str) -> DataFrame:
    return project_top_grades(scan_table(spark, root, "projects"))


def project_top_intersects_job(spark: SparkSession, root: str) -> DataFrame:
    return project_top_intersects(scan_table(spark, root, "projects"))


def projects_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_dashboard(spark, root, DASHBOARD, DEFAULT_SELECTION)


# DuckDB reference SQL over the tables registered as views under their own names.
PROJECT_KPIS_SQL = """
SELECT count(DISTINCT nullif(asx_code, '')) AS asx_count, count(DISTINCT nullif(project_name, '')) AS project_count
FROM projects
"""


def _top_results_sql(measure: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {measure} DESC, id) AS rank, id, asx_code, project_name, {measure}
FROM projects
WHERE {measure} IS NOT NULL AND asx_code IS NOT NULL AND asx_code <> ''
ORDER BY rank LIMIT 10
"""


PROJECT_TOP_GRADES_SQL = _top_results_sql("grade")
PROJECT_TOP_INTERSECTS_SQL = _top_results_sql('"intersect"')
