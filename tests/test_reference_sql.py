"""Every query that has DuckDB reference SQL gives the same rows as that SQL, over sf0.01 and
over the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from lodestone.plans import (
    accounts,
    capital_raises,
    cash,
    commodities,
    company_details,
    directors,
    financials,
    ingest,
    market_data,
    market_trends,
    projects,
    raise_reaction,
    shareholders,
    value_history,
)
from tests.conftest import assert_same_rows, duckdb_query, odd_root

CASES = {
    "market_value_history": (value_history.market_value_history_job, value_history.MARKET_VALUE_HISTORY_SQL, ["month"]),
    "raise_kpis": (capital_raises.raise_kpis_job, capital_raises.RAISE_KPIS_SQL, ["row_count"]),
    "raise_monthly": (capital_raises.raise_monthly_job, capital_raises.RAISE_MONTHLY_SQL, ["month"]),
    "raise_top_companies": (capital_raises.raise_top_companies_job, capital_raises.RAISE_TOP_COMPANIES_SQL, ["rank"]),
    "top_placement_raisers": (
        capital_raises.top_placement_raisers_job, capital_raises.TOP_PLACEMENT_RAISERS_SQL, ["rank"]),
    "build_company_details": (
        company_details.build_company_details, company_details.BUILD_COMPANY_DETAILS_SQL, ["asx_code"]),
    "company_kpis": (company_details.company_kpis_job, company_details.COMPANY_KPIS_SQL, ["asx_count"]),
    "company_top_bank_balances": (
        company_details.company_top_bank_balances_job, company_details.COMPANY_TOP_BANK_BALANCES_SQL, ["rank"]),
    "company_value_by_area": (
        company_details.company_value_by_area_job, company_details.COMPANY_VALUE_BY_AREA_SQL, ["rank"]),
    "company_value_by_commodity": (
        company_details.company_value_by_commodity_job, company_details.COMPANY_VALUE_BY_COMMODITY_SQL, ["rank"]),
    "market_data_kpis": (market_data.market_data_kpis_job, market_data.MARKET_DATA_KPIS_SQL, ["asx_count"]),
    "market_data_top_debt": (market_data.market_data_top_debt_job, market_data.MARKET_DATA_TOP_DEBT_SQL, ["rank"]),
    "market_data_top_market_cap": (
        market_data.market_data_top_market_cap_job, market_data.MARKET_DATA_TOP_MARKET_CAP_SQL, ["rank"]),
    "market_data_top_bank_balance": (
        market_data.market_data_top_bank_balance_job, market_data.MARKET_DATA_TOP_BANK_BALANCE_SQL, ["rank"]),
    "latest_market_data_per_company": (
        market_data.latest_market_data_per_company_job, market_data.LATEST_MARKET_DATA_PER_COMPANY_SQL,
        ["asx_code"]),
    "trend_changes": (market_trends.trend_changes_job, market_trends.TREND_CHANGES_SQL, ["id"]),
    "trend_kpis": (market_trends.trend_kpis_job, market_trends.TREND_KPIS_SQL, ["row_count"]),
    "trend_price_movers": (market_trends.trend_price_movers_job, market_trends.TREND_PRICE_MOVERS_SQL, ["rank"]),
    "trend_volume_movers": (market_trends.trend_volume_movers_job, market_trends.TREND_VOLUME_MOVERS_SQL, ["rank"]),
    "market_statistics": (market_trends.market_statistics_job, market_trends.MARKET_STATISTICS_SQL,
                          ["asx_code_count"]),
    "director_kpis": (directors.director_kpis_job, directors.DIRECTOR_KPIS_SQL, ["asx_count"]),
    "director_pay_by_company": (
        directors.director_pay_by_company_job, directors.DIRECTOR_PAY_BY_COMPANY_SQL, ["rank"]),
    "director_top_earners": (directors.director_top_earners_job, directors.DIRECTOR_TOP_EARNERS_SQL, ["rank"]),
    "shareholder_kpis": (shareholders.shareholder_kpis_job, shareholders.SHAREHOLDER_KPIS_SQL, ["asx_count"]),
    "shareholder_top_entities": (
        shareholders.shareholder_top_entities_job, shareholders.SHAREHOLDER_TOP_ENTITIES_SQL, ["rank"]),
    "shareholder_top_companies": (
        shareholders.shareholder_top_companies_job, shareholders.SHAREHOLDER_TOP_COMPANIES_SQL, ["rank"]),
    "shareholder_top_commodities": (
        shareholders.shareholder_top_commodities_job, shareholders.SHAREHOLDER_TOP_COMMODITIES_SQL, ["rank"]),
    "facet_values": (shareholders.facet_values_job, shareholders.FACET_VALUES_SQL, ["facet", "value"]),
    "page_rows": (shareholders.page_rows_job, shareholders.PAGE_ROWS_FIRST_PAGE_SQL, ["place"]),
    "project_kpis": (projects.project_kpis_job, projects.PROJECT_KPIS_SQL, ["asx_count"]),
    "project_top_grades": (projects.project_top_grades_job, projects.PROJECT_TOP_GRADES_SQL, ["rank"]),
    "project_top_intersects": (projects.project_top_intersects_job, projects.PROJECT_TOP_INTERSECTS_SQL, ["rank"]),
    "financial_kpis": (financials.financial_kpis_job, financials.FINANCIAL_KPIS_SQL, ["asx_count"]),
    "financial_exploration_by_period": (
        financials.financial_exploration_by_period_job, financials.FINANCIAL_EXPLORATION_BY_PERIOD_SQL, ["period"]),
    "financial_spend_by_period": (
        financials.financial_spend_by_period_job, financials.FINANCIAL_SPEND_BY_PERIOD_SQL, ["period"]),
    "financial_top_bank_balances": (
        financials.financial_top_bank_balances_job, financials.FINANCIAL_TOP_BANK_BALANCES_SQL, ["rank"]),
    "clean_measures": (ingest.clean_measures_job, financials.CLEAN_MEASURES_SQL, ["id"]),
    "subscription_tiers": (accounts.subscription_tiers_job, accounts.SUBSCRIPTION_TIERS_SQL, ["id"]),
    "active_subscribers": (accounts.active_subscribers_job, accounts.ACTIVE_SUBSCRIBERS_SQL, ["id"]),
    "validate_signups": (accounts.validate_signups_job, accounts.VALIDATE_SIGNUPS_SQL, ["id"]),
    "cash_runway": (cash.cash_runway_job, cash.CASH_RUNWAY_SQL, ["asx_code"]),
    "raise_market_reaction": (
        raise_reaction.raise_market_reaction_job, raise_reaction.RAISE_MARKET_REACTION_SQL, ["id"]),
    "commodity_overview": (commodities.commodity_overview_job, commodities.COMMODITY_OVERVIEW_SQL, ["commodity"]),
    "company_profile": (company_details.company_profile_job, company_details.COMPANY_PROFILE_SQL, ["asx_code"]),
    "directors_on_several_boards": (
        directors.directors_on_several_boards_job, directors.DIRECTORS_ON_SEVERAL_BOARDS_SQL, ["contact"]),
    "shareholder_monthly_flows": (
        shareholders.shareholder_monthly_flows_job, shareholders.SHAREHOLDER_MONTHLY_FLOWS_SQL, ["asx_code", "month"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_sf001(spark, sf001, name):
    job, sql, keys = CASES[name]
    assert_same_rows(job(spark, sf001), duckdb_query(sf001, sql), keys)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, name):
    root = odd_root()
    if root is None:
        pytest.skip("no odd tables")
    job, sql, keys = CASES[name]
    assert_same_rows(job(spark, root), duckdb_query(root, sql), keys)
