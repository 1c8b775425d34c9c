"""Joins between companies and their child tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.operators.ranking import first_per_key


def company_details(
    companies: DataFrame, capital_raises: DataFrame, shareholders: DataFrame, projects: DataFrame
) -> DataFrame:
    """One row per company: `bank_balance` of its lowest-id raise, `value` and `project_area`
    of its lowest-id holder row, `priority_commodity` of its lowest-id project. The first
    child row is taken even when the wanted column is null there; no child gives nulls.

    Each child is reduced to one row per company by a map-side combined aggregate before
    any join, so the joins see at most one row per company from each side and a company
    holding most child rows costs no more than any other.
    """
    raise_first = first_per_key(capital_raises.select("asx_code", "id", "bank_balance"), "asx_code").drop("id")
    holder_first = first_per_key(
        shareholders.select("asx_code", "id", "value", "project_area"), "asx_code"
    ).drop("id")
    project_first = first_per_key(
        projects.select("asx_code", "id", F.col("commodity").alias("priority_commodity")), "asx_code"
    ).drop("id")
    return (
        companies.select("asx_code", "company_name")
        .join(raise_first, "asx_code", "left")
        .join(holder_first, "asx_code", "left")
        .join(project_first, "asx_code", "left")
        .select("asx_code", "company_name", "bank_balance", "value", "priority_commodity", "project_area")
    )


def cascade_delete(tables: Mapping[str, DataFrame], codes: DataFrame, key: str = "asx_code") -> dict[str, DataFrame]:
    """Every table without the rows whose key is in `codes`; null keys are kept."""
    drop = codes.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    return {name: df.join(drop, key, "left_anti") for name, df in tables.items()}


def entitlements(accounts: DataFrame, resources: DataFrame, tier: str = "tier_level") -> DataFrame:
    """Pairs each account with the resources whose access level is at most its tier (a missing
    tier counts as 0). A resource without a level is hidden from everyone.

    The join compares levels, so it has no key that a popular level could overload; Spark sends
    the menu to every task if it is small and pairs partitions of both sides if it isn't."""
    level = F.coalesce(F.col(tier), F.lit(0))
    return accounts.join(resources, F.col("access_level") <= level)
