"""Declared schemas of every table. Tables are always read with these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_COMMODITIES = T.StructType([T.StructField("commodities", T.ArrayType(T.StringType()))])


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


_S, _D, _L, _DT, _TS, _I = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.DateType(),
    T.TimestampType(),
    T.IntegerType(),
)

FINANCIAL_MEASURES = [
    "net_operating_cash_flow",
    "exploration_spend",
    "development_production_spend",
    "staff_costs",
    "admin_costs",
    "other_costs",
    "net_cash_invest",
    "cashflow_total",
    "bank_balance",
    "debt",
    "market_cap",
    "forecast_net_operating",
]

SCHEMAS: dict[str, T.StructType] = {
    "companies": _struct([("asx_code", _S), ("company_name", _S)]),
    "financials": _struct(
        [("id", _L), ("asx_code", _S), ("period", _S), ("ann_date", _DT)]
        + [(m, _D) for m in FINANCIAL_MEASURES]
    ),
    "market_data": _struct(
        [
            ("id", _L),
            ("asx_code", _S),
            ("changed", _TS),
            ("market_cap", _D),
            ("debt", _D),
            ("bank_balance", _D),
            ("enterprise_value", _D),
            ("ev_resource_per_ounce_ton", _D),
        ]
    ),
    "market_trends": _struct(
        [
            ("id", _L),
            ("asx_code", _S),
            ("market_cap", _D),
            ("trade_value", _D),
            ("total_shares", _D),
            ("new_price", _D),
            ("previous_price", _D),
            ("week_price_change", _D),
            ("month_price_change", _D),
            ("year_price_change", _D),
            ("previous_trade_value", _D),
        ]
    ),
    "directors": _struct(
        [
            ("id", _L),
            ("asx_code", _S),
            ("contact", _S),
            ("priority_commodities", _COMMODITIES),
            ("base_remuneration", _D),
            ("total_remuneration", _D),
        ]
    ),
    "shareholders": _struct(
        [
            ("id", _L),
            ("asx_code", _S),
            ("entity", _S),
            ("value", _D),
            ("project_commodities", _S),
            ("project_area", _S),
            ("transaction_type", _S),
            ("ann_date", _DT),
        ]
    ),
    "capital_raises": _struct(
        [
            ("id", _L),
            ("asx_code", _S),
            ("bank_balance", _D),
            ("date", _DT),
            ("amount", _D),
            ("price", _D),
            ("raise_type", _S),
            ("priority_commodities", _COMMODITIES),
        ]
    ),
    "projects": _struct(
        [
            ("id", _L),
            ("asx_code", _S),
            ("commodity", _S),
            ("activity_date_per_day", _DT),
            ("activity", _S),
            ("project_name", _S),
            ("intersect", _D),
            ("market_cap", _D),
            ("grade", _D),
            ("depth", _D),
            ("percentage_per_metre", _D),
        ]
    ),
    "signups": _struct(
        [
            ("id", _L),
            ("email", _S),
            ("username", _S),
            ("phone_number", _S),
            ("first_name", _S),
            ("last_name", _S),
            ("country", _S),
            ("state", _S),
            ("commodities", T.ArrayType(_S)),
            ("tier_level", _I),
            ("submitted_at", _TS),
        ]
    ),
    "billing_customers": _struct([("customer_id", _S), ("email", _S)]),
    "billing_events": _struct(
        [
            ("seq", _L),
            ("event_id", _S),
            ("type", _S),
            ("customer_email", _S),
            ("customer_id", _S),
            ("created", _TS),
        ]
    ),
    "feed_fetches": _struct(
        [("fetch_id", _L), ("feed_id", _S), ("kind", _S), ("fetched_at", _TS), ("payload", _S)]
    ),
    "editable_content": _struct([("id", _L), ("component", _S), ("section", _S), ("text_value", _S)]),
    "news_cards": _struct(
        [("id", _L), ("order", T.IntegerType()), ("category", _S), ("date", _S), ("title", _S), ("paragraphs", _S), ("link", _S)]
    ),
    "card_edits": _struct(
        [("edit_id", _L), ("card_id", _L), ("category", _S), ("date", _S), ("title", _S), ("paragraphs", _S), ("link", _S)]
    ),
    "account_edits": _struct(
        [("edit_id", _L), ("account_id", _L), ("username", _S), ("first_name", _S), ("last_name", _S), ("phone_number", _S),
         ("commodities", T.ArrayType(_S)), ("tier_level", T.IntegerType())]
    ),
    "documents": _struct([("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)]),
    "pages": _struct([("page_id", _L), ("url", _S), ("html", _S)]),
    "conversations": _struct([("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)]),
}

# Tables whose rows may be delivered more than once; copies share this key and are identical.
COPY_KEYS: dict[str, str] = {
    "market_data": "id",
    "shareholders": "id",
    "billing_events": "seq",
}

# The seven tables that hang off `companies` by asx_code.
CHILD_TABLES = [
    "financials",
    "market_data",
    "market_trends",
    "directors",
    "shareholders",
    "capital_raises",
    "projects",
]

# Columns the company data model marks not-null, with the text length limits it declares.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "companies": ["asx_code", "company_name"],
    "financials": ["asx_code", "period"],
    "market_data": ["asx_code", "changed"],
    "market_trends": ["asx_code"],
    "directors": ["asx_code", "contact"],
    "shareholders": ["asx_code", "entity", "project_commodities", "project_area", "transaction_type"],
    "capital_raises": ["asx_code", "raise_type"],
    "projects": ["asx_code", "commodity", "activity", "project_name"],
}

MAX_LENGTHS: dict[str, dict[str, int]] = {
    "companies": {"asx_code": 5, "company_name": 255},
    "financials": {"asx_code": 5, "period": 50},
    "market_data": {"asx_code": 5},
    "market_trends": {"asx_code": 5},
    "directors": {"asx_code": 5, "contact": 255},
    "shareholders": {
        "asx_code": 5,
        "entity": 255,
        "project_commodities": 255,
        "project_area": 255,
        "transaction_type": 255,
    },
    "capital_raises": {"asx_code": 5, "raise_type": 50},
    "projects": {"asx_code": 5, "commodity": 255, "activity": 255, "project_name": 255},
}
