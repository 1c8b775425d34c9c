"""Publishing dashboards as written snapshots in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.operators.filters import Selection
from lodestone.plans.dashboard import Dashboard
from lodestone.session import fresh_output_dir


def publish_dashboard(
    spark: SparkSession, root: str, board: Dashboard, selections: Selection | None, out: str | None = None
) -> DataFrame:
    """Computes every output of one dashboard for one selection, writes them to a new
    snapshot folder, and returns the detail table as written."""
    target = out or fresh_output_dir(spark, board.name)
    written = board.view(board.rows(spark, root), selections).publish(target)
    return spark.read.parquet(written["table"])
