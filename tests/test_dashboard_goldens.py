"""Dashboard KPIs and charts on small hand-made tables, with the answers worked out by hand."""

from __future__ import annotations

import pytest

from lodestone.plans import capital_raises, company_details, directors, financials, market_data, market_trends
from lodestone.plans import projects, shareholders
from tests.conftest import make

approx = pytest.approx


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


@pytest.fixture(scope="module")
def raises(spark):
    return make(spark, "capital_raises", [
        dict(asx_code="ABC", date="2023-01-01", amount=10000000, price=1.50, raise_type="Placement", bank_balance=5000000),
        dict(asx_code="XYZ", date="2023-02-01", amount=20000000, price=2.00, raise_type="Rights Issue",
             bank_balance=10000000),
        dict(asx_code="DEF", date="2023-03-01", amount=15000000, price=1.75, raise_type="Placement", bank_balance=7500000),
    ])


def test_raise_kpis(raises):
    k = capital_raises.raise_kpis(raises).first()
    assert (k.row_count, k.avg_amount, k.total_amount, k.positive_count) == (3, 15e6, 45e6, 3)


def test_raise_monthly_and_top(raises):
    m = capital_raises.raise_monthly(raises).orderBy("month").collect()
    assert [(r.label, r.amount) for r in m] == [("January 2023", 1e7), ("February 2023", 2e7), ("March 2023", 1.5e7)]
    assert rows(capital_raises.raise_top_companies(raises), "asx_code") == [("XYZ",), ("DEF",), ("ABC",)]


def test_raise_facet_ranges(raises):
    b = capital_raises.raise_facet_ranges(raises).collect()
    amount = sorted((r.lo, r.label) for r in b if r.facet == "amount")
    assert len(amount) == 10 and amount[0][1] == "10M to 11M" and amount[-1][1] == "19M to 20M"
    assert len([r for r in b if r.facet == "bank_balance"]) == 5
    assert [(r.lo, r.hi, r.label) for r in b if r.facet == "price"] == [(1, 2, "1 to 2")]


def test_raise_kpis_on_junk_amounts(spark):
    from lodestone.functions.columns import parse_number

    df = spark.createDataFrame([("Not a number",), (None,)], "amount string").select(
        parse_number("amount").alias("amount"))
    k = capital_raises.raise_kpis(df).first()
    assert (k.row_count, k.avg_amount, k.total_amount, k.positive_count) == (2, 0.0, 0.0, 0)


def test_raise_kpis_empty(spark):
    k = capital_raises.raise_kpis(make(spark, "capital_raises", [])).first()
    assert (k.row_count, k.avg_amount, k.total_amount, k.positive_count) == (0, 0.0, 0.0, 0)


@pytest.fixture(scope="module")
def details(spark):
    data = [("ABC", "Company A", 1000000, 5000000, "Gold", "Area X"), ("DEF", "Company B", 2000000, 7000000, "Silver", "Area Y"),
            ("GHI", "Company C", 3000000, 3000000, "Gold", "Area Z"), ("JKL", "Company D", 500000, 500000, "Copper", "Area X"),
            ("MNO", "Company E", 1500000, 1500000, "Iron", "Area Y"), ("PQR", "Company F", 800000, 800000, "Oil", "Area Z")]
    return spark.createDataFrame(
        [(a, b, float(c), float(d), e, f) for a, b, c, d, e, f in data],
        "asx_code string, company_name string, bank_balance double, value double, priority_commodity string, "
        "project_area string")


def test_company_charts(details):
    k = company_details.company_kpis(details).first()
    assert (k.asx_count, k.name_count, k.area_count) == (6, 6, 3)
    assert [r[0] for r in rows(company_details.company_top_bank_balances(details), "asx_code")] == [
        "GHI", "DEF", "MNO", "ABC", "PQR", "JKL"]
    assert rows(company_details.company_value_by_area(details), "project_area", "value") == [
        ("Area Y", 8.5e6), ("Area X", 5.5e6), ("Area Z", 3.8e6)]
    assert rows(company_details.company_value_by_commodity(details), "priority_commodity", "value") == [
        ("Gold", 8e6), ("Silver", 7e6), ("Iron", 1.5e6), ("Oil", 8e5), ("Copper", 5e5)]


def test_company_bank_balance_buckets(details):
    from lodestone.operators.facets import facet_ranges

    b = sorted((r.lo, r.label) for r in facet_ranges(details, ["bank_balance"]).collect())
    assert len(b) == 13 and b[0][1] == "400K to 600K" and b[-1][1] == "2.8M to 3M"


def test_company_details_first_child_rows(spark):
    companies = spark.createDataFrame([("XYZ", "Xyz Ltd"), ("EMP", "Empty Ltd")], "asx_code string, company_name string")
    raises = make(spark, "capital_raises", [dict(id=5, asx_code="XYZ", bank_balance=250000),
                                            dict(id=9, asx_code="XYZ", bank_balance=999)])
    holders = make(spark, "shareholders", [dict(id=3, asx_code="XYZ", value=None, project_area="WA"),
                                           dict(id=1, asx_code="XYZ", value=500000, project_area="WA")])
    projs = make(spark, "projects", [dict(id=7, asx_code="XYZ", commodity="Copper")])
    from lodestone.operators.joins import company_details as roll_up

    got = {r.asx_code: r for r in roll_up(companies, raises, holders, projs).collect()}
    x = got["XYZ"]
    assert (x.bank_balance, x.value, x.priority_commodity, x.project_area) == (250000, 500000, "Copper", "WA")
    e = got["EMP"]
    assert (e.bank_balance, e.value, e.priority_commodity, e.project_area) == (None, None, None, None)


def test_company_details_first_row_even_when_null(spark):
    companies = spark.createDataFrame([("XYZ", "Xyz Ltd")], "asx_code string, company_name string")
    holders = make(spark, "shareholders", [dict(id=1, asx_code="XYZ", value=None, project_area=None),
                                           dict(id=2, asx_code="XYZ", value=7.0, project_area="WA")])
    from lodestone.operators.joins import company_details as roll_up

    r = roll_up(companies, make(spark, "capital_raises", []), holders, make(spark, "projects", [])).first()
    assert (r.value, r.project_area) == (None, None)


def test_director_kpis_and_charts(spark):
    seats = make(spark, "directors", [
        dict(asx_code="ABC", contact="John Doe", base_remuneration=100000, total_remuneration=150000),
        dict(asx_code="XYZ", contact="Jane Smith", base_remuneration=200000, total_remuneration=250000),
        dict(asx_code="ABC", contact="Mike Johnson", base_remuneration=120000, total_remuneration=180000)])
    k = directors.director_kpis(seats).first()
    assert (k.asx_count, k.contact_count, k.paid_count) == (2, 3, 3)
    assert k.avg_base == approx(140000) and k.avg_total == approx(193333.3333)
    assert (k.median_total, k.median_base, k.sum_total) == (180000, 120000, 580000)
    assert rows(directors.director_pay_by_company(seats), "asx_code", "total_remuneration", "base_remuneration") == [
        ("ABC", 330000, 220000), ("XYZ", 250000, 200000)]
    assert [r[0] for r in rows(directors.director_top_earners(seats), "contact")] == [
        "Jane Smith", "Mike Johnson", "John Doe"]


def test_director_kpis_nulls_blanks_and_zeros(spark):
    seats = make(spark, "directors", [dict(asx_code="", contact="", base_remuneration=None, total_remuneration=None),
                                      dict(asx_code="ABC", contact="Named", base_remuneration=0, total_remuneration=0)])
    k = directors.director_kpis(seats).first()
    assert (k.asx_count, k.contact_count) == (1, 1)
    assert (k.avg_base, k.avg_total, k.median_base, k.median_total, k.sum_total, k.paid_count) == (0, 0, 0, 0, 0, 0)


def test_positive_mean_and_median_skip_zero_and_negative(spark):
    seats = make(spark, "directors", [dict(total_remuneration=v) for v in (0, 2000000, 678.90, -1000)])
    k = directors.director_kpis(seats).first()
    assert k.sum_total == approx(1999678.90)
    assert k.avg_total == approx(1000339.45) and k.median_total == approx(1000339.45)


def test_exact_median_matches_sorting(spark):
    import random

    from lodestone.operators.measures import exact_median

    rnd = random.Random(7)
    for n in (1, 2, 3, 10, 101, 1000):
        values = [float(rnd.choice([rnd.randint(-5, 50), rnd.randint(1, 5)])) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in values], "v double")
        pos = sorted(v for v in values if v > 0)
        want = 0.0 if not pos else (pos[(len(pos) - 1) // 2] + pos[len(pos) // 2]) / 2
        assert exact_median(df, "v", buckets=7).first().median == want


def test_financial_kpis_and_periods(spark):
    reports = make(spark, "financials", [
        dict(asx_code="ABC", ann_date="2023-01-01", period="Q1 2023", exploration_spend=500000,
             development_production_spend=300000, staff_costs=200000, admin_costs=100000, other_costs=50000,
             net_cash_invest=400000, bank_balance=2000000),
        dict(asx_code="XYZ", ann_date="2023-01-01", period="Q1 2023", exploration_spend=800000,
             development_production_spend=500000, staff_costs=300000, admin_costs=200000, other_costs=100000,
             net_cash_invest=600000, bank_balance=3000000)])
    k = financials.financial_kpis(reports).first()
    assert (k.asx_count, k.exploration_total, k.other_total, k.staff_admin_total, k.avg_project_spend) == (
        2, 1300000, 150000, 800000, 1625000)
    p = financials.financial_spend_by_period(reports).first()
    assert (p.admin_costs, p.staff_costs, p.development_production_spend, p.exploration_spend, p.other_costs) == (
        300000, 500000, 800000, 1300000, 150000)
    assert [r[0] for r in rows(financials.financial_top_bank_balances(reports), "asx_code")] == ["XYZ", "ABC"]


def test_market_data_kpis_and_tops(spark):
    snaps = make(spark, "market_data", [
        dict(asx_code="ABC", changed="2024-01-01 00:00:00", market_cap=1e8, debt=2e7, bank_balance=1.5e7),
        dict(asx_code="XYZ", changed="2024-01-02 00:00:00", market_cap=2e8, debt=3e7, bank_balance=2.5e7),
        dict(asx_code="DEF", changed="2024-01-03 00:00:00", market_cap=3e8, debt=4e7, bank_balance=3.5e7)])
    k = market_data.market_data_kpis(snaps).first()
    assert (k.asx_count, k.avg_bank_balance, k.avg_market_cap) == (3, 2.5e7, 2e8)
    for chart in (market_data.market_data_top_debt, market_data.market_data_top_market_cap,
                  market_data.market_data_top_bank_balance):
        assert [r[0] for r in rows(chart(snaps), "asx_code")] == ["DEF", "XYZ", "ABC"]


@pytest.fixture(scope="module")
def trends(spark):
    data = [("ABC", 500000, 10.5, 10.0, 2.5, 5.0, 15.0, 450000), ("XYZ", 250000, 5.0, 5.2, -1.5, -3.0, 7.0, 240000),
            ("DEF", 750000, 20.0, 19.0, 3.0, 8.0, 20.0, 720000), ("GHI", 600000, 15.0, 16.0, -2.0, -4.0, 10.0, 650000)]
    return make(spark, "market_trends", [
        dict(asx_code=a, trade_value=b, new_price=c, previous_price=d, week_price_change=e, month_price_change=f,
             year_price_change=g, previous_trade_value=h) for a, b, c, d, e, f, g, h in data])


def test_trend_kpis(trends):
    k = market_trends.trend_kpis(trends).first()
    assert k.row_count == 4 and k.avg_price_change == approx(0.041751, abs=1e-6)
    assert (k.avg_week_change, k.avg_month_change, k.avg_year_change) == (approx(0.5), approx(1.5), approx(13))
    assert (k.avg_trade_value, k.week_volume, k.month_volume, k.year_volume) == (
        525000, 2625000, 10500000, 132300000)


def test_trend_movers(trends):
    assert rows(market_trends.trend_price_movers(trends), "asx_code", "avg_price_change") == [
        ("GHI", -6.25), ("DEF", 5.263158), ("ABC", 5.0), ("XYZ", -3.846154)]
    assert rows(market_trends.trend_volume_movers(trends), "asx_code", "avg_volume_change") == [
        ("ABC", 11.111111), ("GHI", -7.692308), ("XYZ", 4.166667), ("DEF", 4.166667)]


def test_trend_changes_never_infinite(spark):
    t = make(spark, "market_trends", [
        dict(asx_code="A", new_price=float("nan"), previous_price=float("nan"), trade_value=float("nan")),
        dict(asx_code="B"), dict(asx_code="C", new_price=0, previous_price=0, trade_value=0, previous_trade_value=0),
        dict(asx_code="D", new_price=3, previous_price=0), dict(asx_code="E", new_price=None, previous_price=4)])
    got = {r.asx_code: (r.price_change_pct, r.volume_change_pct) for r in market_trends.trend_changes(t).collect()}
    assert got == {"A": (0, 0), "B": (0, 0), "C": (0, 0), "D": (0, 0), "E": (-100, 0)}


def test_market_statistics_skips_nulls(spark):
    t = make(spark, "market_trends", [dict(asx_code="A", week_price_change=1.2, month_price_change=5.0)])
    r = market_trends.market_statistics(t).first()
    assert (r.asx_code_count, r.avg_week_price_change, r.avg_month_price_change, r.avg_year_price_change) == (
        1, 1.2, 5.0, 0)


def test_project_charts(spark):
    p = make(spark, "projects", [
        dict(asx_code="ABC", project_name="Project 1", market_cap=1e6, intersect=50, grade=2.5, depth=200),
        dict(asx_code="XYZ", project_name="Project 2", market_cap=2e6, intersect=75, grade=3.2, depth=300)])
    assert [r[0] for r in rows(projects.project_top_grades(p), "grade")] == [3.2, 2.5]
    assert [r[0] for r in rows(projects.project_top_intersects(p), "intersect")] == [75, 50]
    k = projects.project_kpis(p).first()
    assert (k.asx_count, k.project_count) == (2, 2)


@pytest.fixture(scope="module")
def holders(spark):
    data = [("ABC", "Company A", 1000000, "Gold", "Area X"), ("DEF", "Company B", 2000000, "Silver", "Area Y"),
            ("ABC", "Company C", 3000000, "Gold", "Area Z"), ("GHI", "Company D", 500000, "Copper", "Area X"),
            ("JKL", "Company E", 1500000, "Iron", "Area Y"), ("MNO", "Company A", 800000, "Oil", "Area Z")]
    return make(spark, "shareholders", [
        dict(asx_code=a, entity=b, value=c, project_commodities=d, project_area=e, transaction_type="Buy")
        for a, b, c, d, e in data])


def test_shareholder_charts(holders):
    k = shareholders.shareholder_kpis(holders).first()
    assert (k.asx_count, k.entity_count, k.area_count) == (5, 5, 3)
    assert rows(shareholders.shareholder_top_entities(holders), "entity", "value") == [
        ("Company C", 3e6), ("Company B", 2e6), ("Company A", 1.8e6), ("Company E", 1.5e6), ("Company D", 5e5)]
    assert rows(shareholders.shareholder_top_companies(holders), "asx_code", "value") == [
        ("ABC", 4e6), ("DEF", 2e6), ("JKL", 1.5e6), ("MNO", 8e5), ("GHI", 5e5)]
    assert rows(shareholders.shareholder_top_commodities(holders), "project_commodities", "value") == [
        ("Gold", 4e6), ("Silver", 2e6), ("Iron", 1.5e6), ("Oil", 8e5), ("Copper", 5e5)]


def test_ties_at_rank_k_go_to_first_seen_group(spark):
    t = make(spark, "capital_raises", [dict(id=i, asx_code=c, amount=5) for i, c in
                                       [(4, "LATE"), (1, "EARLY"), (2, "MID"), (3, "LATE")]])
    assert rows(capital_raises.raise_top_companies(t, k=2), "asx_code", "amount") == [("LATE", 10), ("EARLY", 5)]
