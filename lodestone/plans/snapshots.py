"""Publishing all eight dashboards as one consistent snapshot.

Every dashboard's KPIs, charts, facet options, detail table, first page and CSV export
are written under one new snapshot folder; a manifest listing every output is written
last. A snapshot without a manifest is incomplete and must not be served, so readers
always see all eight pages from the same run or none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.plans import (
    capital_raises,
    company_details,
    directors,
    financials,
    market_data,
    market_trends,
    projects,
    shareholders,
)
from lodestone.plans.concurrent import DEFAULT_PARALLELISM, run_concurrently
from lodestone.plans.dashboard import Dashboard
from lodestone.session import fresh_output_dir

DASHBOARDS: list[Dashboard] = [
    company_details.DASHBOARD,
    market_data.DASHBOARD,
    market_trends.DASHBOARD,
    directors.DASHBOARD,
    shareholders.DASHBOARD,
    capital_raises.DASHBOARD,
    projects.DASHBOARD,
    financials.DASHBOARD,
]

MANIFEST = "_manifest"


def refresh_dashboard_snapshots(
    spark: SparkSession, root: str, out: str, parallelism: int = DEFAULT_PARALLELISM
) -> DataFrame:
    """Recomputes every dashboard over its unfiltered rows into `out`, all outputs of all
    pages written side by side, and writes the manifest (dashboard, output, path) last.
    Returns the manifest as written."""
    views = [(board, board.view(board.rows(spark, root), None)) for board in DASHBOARDS]
    entries, actions = [], []
    for board, view in views:
        folders, acts = view.writes(f"{out}/{board.name}")
        entries += [(board.name, name, path) for name, path in folders.items()]
        actions += acts
    try:
        run_concurrently(actions, parallelism)
    finally:
        for _, view in views:
            view.release()
    manifest = spark.createDataFrame(entries, "dashboard string, output string, path string")
    manifest.coalesce(1).write.parquet(f"{out}/{MANIFEST}")
    return spark.read.parquet(f"{out}/{MANIFEST}")


def refresh_dashboard_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_dashboard_snapshots(spark, root, fresh_output_dir(spark, "dashboards"))
