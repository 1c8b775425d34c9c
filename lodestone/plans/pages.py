"""The detail tables of all dashboards, cut into pages as a pager serves them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators.filters import Selection
from lodestone.operators.ranking import global_positions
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
from lodestone.plans.dashboard import Dashboard

# Every dashboard with the selection that its published pages start from, or how to find it.
BOARDS: list[tuple[Dashboard, Selection | Callable[[DataFrame], Selection]]] = [
    (company_details.DASHBOARD, company_details.DEFAULT_SELECTION),
    (market_data.DASHBOARD, market_data.DEFAULT_SELECTION),
    (market_trends.DASHBOARD, market_trends.DEFAULT_SELECTION),
    (directors.DASHBOARD, directors.default_selection),
    (shareholders.DASHBOARD, shareholders.DEFAULT_SELECTION),
    (capital_raises.DASHBOARD, capital_raises.PLACEMENT_SELECTION),
    (projects.DASHBOARD, projects.DEFAULT_SELECTION),
    (financials.DASHBOARD, financials.DEFAULT_SELECTION),
]


def pages_of(board: Dashboard, rows: DataFrame, selection: Selection | None, size: int = 10) -> DataFrame:
    """Every selected row with its place, page, key and the text cells of the detail table."""
    table = board.view(rows, selection).table()
    cells = F.array(*[F.col(name) for name, kind in table.dtypes if kind == "string"])
    keyed = table.select(F.col(board.key).alias("key"), cells.alias("cells"))
    placed = global_positions(keyed, [F.col("key")])
    total = placed.count()
    return placed.select(
        F.lit(board.name).alias("dashboard"), "place", (F.floor(F.col("place") / size) + 1).alias("page"),
        F.col("key").cast("string").alias("row_key"), "cells", F.lit(total).cast("long").alias("total_rows"),
        F.lit(-(-total // size)).cast("long").alias("total_pages"),
    )


def dashboard_pages_job(spark: SparkSession, root: str, selections: Mapping[str, Selection] | None = None) -> DataFrame:
    """The pages of all dashboards; `selections` replaces the selection of the boards it names."""
    found = None
    for board, selection in BOARDS:
        rows = board.rows(spark, root)
        chosen = (selections or {}).get(board.name, selection)
        pages = pages_of(board, rows, chosen(rows) if callable(chosen) else chosen)
        found = pages if found is None else found.unionByName(pages)
    return found
