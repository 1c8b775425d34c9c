"""Site content stored as (id, component, section, text_value) rows: lookups, wide views,
numbered records and text updates; plus the JSON commodity-list columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lodestone.operators.filters import lookup_rows
from lodestone.operators.maintenance import Applied, update_rows
from lodestone.operators.reshape import (
    decode_commodity_list,
    encode_json_column,
    pivot_attributes,
    pivot_numbered,
    unpivot_records,
)


def lookup_content(content: DataFrame, component: str, section: str | None = None) -> DataFrame:
    """Rows of one component, or of one (component, section), matched exactly."""
    return lookup_rows(content, component=component, section=section).select(
        "id", "component", "section", "text_value"
    )


def pivot_content_attributes(content: DataFrame, sections: Mapping[str, str]) -> DataFrame:
    return pivot_attributes(content, sections, "component", "id")


def pivot_numbered_content(content: DataFrame, fields: Sequence[str]) -> DataFrame:
    return pivot_numbered(content, fields, "component", "id")


def unpivot_content_records(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    return unpivot_records(records, fields, "component")


def update_content_text(content: DataFrame, changes: DataFrame) -> Applied:
    """Sets text_value on every row with exactly the change's (component, section); never
    inserts; unknown keys are reported; repeated keys reject the list."""
    return update_rows(content, changes, ["component", "section"], ["text_value"])


def decode_commodity_json(rows: DataFrame, column: str = "priority_commodities") -> DataFrame:
    """JSON text `{"commodities": [...]}` to struct<commodities: array<string>>."""
    return decode_commodity_list(rows, column)


def encode_commodity_json(rows: DataFrame, column: str = "priority_commodities") -> DataFrame:
    return encode_json_column(rows, column)

