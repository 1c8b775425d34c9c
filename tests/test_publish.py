"""Publishing a dashboard: every output is written, pages and CSV export read back."""

from __future__ import annotations

import tempfile

from lodestone.plans import capital_raises, company_details, market_data
from lodestone.sources.csv_export import export_csv, read_csv_export
from tests.conftest import make


def test_csv_export_doubles_embedded_quotes(spark):
    # Made-up detail rows for the test.
    df = spark.createDataFrame([(1, 'Value with "quotes"'), (2, "a, b"), (3, None)], "id long, name string")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    export_csv(df.coalesce(1), [("ID", "id"), ("Name", "name")], out)
    text = "".join(open(p).read() for p in sorted(__import__("glob").glob(out + "/part-*.csv")))
    assert text.splitlines()[0] == "ID,Name"
    assert '"Value with ""quotes"""' in text and '"a, b"' in text
    back = sorted(tuple(r) for r in read_csv_export(spark, out).collect())
    assert back == [("1", 'Value with "quotes"'), ("2", "a, b"), ("3", None)]


def test_publish_capital_raises(spark):
    raises = make(spark, "capital_raises", [
        dict(asx_code="ABC", date="2023-01-01", amount=150000, price=1.5, raise_type="Placement", bank_balance=-1234.5),
        dict(asx_code="XYZ", date=None, amount=250000.4, price=2.5, raise_type="Placement", bank_balance=None),
        dict(asx_code="DEF", date="2023-03-01", amount=15000000, price=1.75, raise_type="Placement")])
    view = capital_raises.DASHBOARD.view(raises, capital_raises.PLACEMENT_SELECTION)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/board"
    written = view.publish(out)
    assert set(written) == {"kpis", "chart_monthly", "chart_top_companies", "facet_values", "facet_ranges", "table",
                            "page_1", "export_csv"}
    table = {r.id: r for r in spark.read.parquet(written["table"]).collect()}
    assert set(table) == {1, 2}
    assert (table[1].date, table[1].amount, table[1].price, table[1].bank_balance) == (
        "2023-01-01", "$150,000", "$2", "$-1,235")
    assert (table[2].date, table[2].amount, table[2].price, table[2].bank_balance) == ("", "$250,000", "$3", "$0")
    kpis = spark.read.parquet(written["kpis"]).first()
    assert kpis.row_count == 2
    facets = spark.read.parquet(written["facet_values"])
    assert facets.where("facet = 'asx_code'").count() == 3
    page = spark.read.parquet(written["page_1"]).collect()
    assert [(r.place, r.total_rows, r.total_pages) for r in sorted(page, key=lambda r: r.place)] == [(0, 2, 1), (1, 2, 1)]
    csv = read_csv_export(spark, written["export_csv"])
    assert csv.columns == ["Id", "ASX Code", "Date", "Amount", "Price", "Raise Type", "Bank Balance"] and csv.count() == 2


def test_company_dashboard_filters_after_the_roll_up(spark, sf0001):
    rows = company_details.build_company_details(spark, sf0001)
    view = company_details.DASHBOARD.view(rows, {"priority_commodity": ["Gold"]})
    table = view.table().collect()
    assert all(r.priority_commodity == "Gold" for r in table)
    assert all(r.bank_balance.startswith("$") and r.bank_balance[-3] == "." for r in table)
    view.release()


def test_market_data_table_formats_times(spark):
    snaps = make(spark, "market_data", [
        dict(asx_code="A", changed="2024-01-02 03:04:05", market_cap=1.5e8),
        dict(asx_code="B", changed="2024-01-02 03:04:05.000120", market_cap=None, ev_resource_per_ounce_ton=float("nan"))])
    got = {r.id: r for r in market_data.DASHBOARD.view(snaps).table().collect()}
    assert got[1].changed == "2024-01-02T03:04:05Z" and got[1].market_cap == "$150,000,000"
    assert got[2].changed == "2024-01-02T03:04:05.000120Z" and got[2].ev_resource_per_ounce_ton == 0.0
