"""A dashboard as a declaration: its rows, facets, KPIs, charts and detail columns.

`Dashboard.view(rows, selections)` filters once and exposes every output as a lazy
DataFrame; `publish` writes them all to one snapshot folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators.facets import facet_ranges, facet_values
from lodestone.operators.filters import Selection, filter_facets, report_table
from lodestone.operators.ranking import page, page_count
from lodestone.plans.concurrent import DEFAULT_PARALLELISM, run_concurrently
from lodestone.sources.csv_export import export_csv
from lodestone.sources.tables import distinct_rows, scan_table

Frame = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Dashboard:
    name: str
    table: str
    value_facets: Sequence[str]
    range_facets: Sequence[str]
    columns: Sequence[tuple[str, str, str]]
    kpis: Frame
    charts: Mapping[str, Frame]
    key: str = "id"
    source: Callable[[SparkSession, str], DataFrame] | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    # Keep the rows in memory while publishing; only for rows bounded by the company count.
    cache_rows: bool = False

    def rows(self, spark: SparkSession, root: str) -> DataFrame:
        """The unfiltered rows the dashboard works on."""
        if self.source is not None:
            return self.source(spark, root)
        return scan_table(spark, root, self.table)

    def view(self, rows: DataFrame, selections: Selection | None = None) -> DashboardView:
        return DashboardView(self, rows, selections)


class DashboardView:
    """One dashboard over one selection. Facet options ignore the selection; everything
    else is computed on the filtered, de-duplicated rows."""

    def __init__(self, board: Dashboard, rows: DataFrame, selections: Selection | None):
        self.board = board
        self.rows = rows.persist() if board.cache_rows else rows
        self.selections = selections
        self.filtered = distinct_rows(filter_facets(self.rows, selections), board.table)

    def kpis(self) -> DataFrame:
        return self.board.kpis(self.filtered)

    def charts(self) -> dict[str, DataFrame]:
        return {name: fn(self.filtered) for name, fn in self.board.charts.items()}

    def facet_values(self) -> DataFrame:
        """Options from the unfiltered rows. Repeated copies share their id, so they cannot
        change a value's smallest id and need no de-duplication."""
        return facet_values(self.rows, self.board.value_facets, self.board.key)

    def facet_ranges(self) -> DataFrame:
        return facet_ranges(self.rows, self.board.range_facets)

    def table(self) -> DataFrame:
        return report_table(self.filtered, self.board.columns)

    def page(self, number: int, size: int = 10) -> DataFrame:
        """One page of the detail table in key order."""
        key = self.board.key
        numbered = page(self.filtered, number, size, order=[F.col(key)])
        cols = list(self.board.columns) + [("place", "place", "raw"), ("total_rows", "total_rows", "raw"),
                                           ("total_pages", "total_pages", "raw")]
        return report_table(numbered, cols)

    def page_count(self, size: int = 10) -> DataFrame:
        return page_count(self.filtered, size)

    def export_csv(self, path: str, table: DataFrame | None = None) -> None:
        """Writes the detail table (or an already written copy of it) under display headers."""
        headers = [(self.board.headers.get(name, display_header(name)), name) for name, _, _ in self.board.columns]
        export_csv(self.table() if table is None else table, headers, path)

    def writes(self, out: str) -> tuple[dict[str, str], list[Callable[[], None]]]:
        """The folder of every output (KPIs, charts, facet options, the detail table, its
        first page and its CSV export) and the write actions that fill them; the actions are
        independent of each other."""
        frames: dict[str, DataFrame] = {"kpis": self.kpis()}
        frames.update({f"chart_{name}": df for name, df in self.charts().items()})
        if self.board.value_facets:
            frames["facet_values"] = self.facet_values()
        if self.board.range_facets:
            frames["facet_ranges"] = self.facet_ranges()
        frames["page_1"] = self.page(1)

        def parquet(df: DataFrame, path: str) -> Callable[[], None]:
            return lambda: df.write.mode("errorifexists").parquet(path)

        def table_then_csv() -> None:
            # The CSV export reads the table just written instead of formatting it again.
            self.table().write.mode("errorifexists").parquet(f"{out}/table")
            spark = self.rows.sparkSession
            self.export_csv(f"{out}/export_csv", spark.read.parquet(f"{out}/table"))

        folders = {name: f"{out}/{name}" for name in [*frames, "table", "export_csv"]}
        actions = [parquet(df, folders[name]) for name, df in frames.items()] + [table_then_csv]
        return folders, actions

    def release(self) -> None:
        if self.board.cache_rows:
            self.rows.unpersist()

    def publish(self, out: str, parallelism: int = DEFAULT_PARALLELISM) -> dict[str, str]:
        """Writes every output under `out`, one folder each, the independent writes running
        side by side. Returns the folder of each output."""
        folders, actions = self.writes(out)
        try:
            run_concurrently(actions, parallelism)
        finally:
            self.release()
        return folders


def display_header(name: str) -> str:
    """Column header shown to users: `asx_code` reads `ASX Code`."""
    words = name.split("_")
    return " ".join("ASX" if w == "asx" else w.capitalize() for w in words)
