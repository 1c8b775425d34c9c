"""The site menu, kept as JSON text in the site content, and who may see which of its entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import whole_json
from lodestone.operators.joins import entitlements
from lodestone.plans.accounts import subscription_tiers
from lodestone.session import fresh_output_dir
from lodestone.sources.tables import scan_table

MENU_COMPONENT = "Navbar"
GRAPH_TIER = 1  # entries of graph sections are for paying accounts at least


def decoded_menu(content: DataFrame) -> DataFrame:
    """The menu rows of site content with `entry`, a struct (text, link, showing, access_level),
    or null if the text isn't one JSON object, and nothing else, with those fields of the right kinds."""
    rows = content.where((F.col("component") == MENU_COMPONENT) & F.col("section").rlike("^(tab|graph)"))
    value = whole_json("text_value")

    def part(name: str, kind: str) -> tuple[Column, Column]:
        found = F.try_variant_get(value, f"$.{name}", "variant")
        wanted = {"string": "STRING", "boolean": "BOOLEAN", "long": "BIGINT"}[kind]
        return F.schema_of_variant(found) == wanted, F.try_variant_get(value, f"$.{name}", kind)

    parts = {
        "text": part("text", "string"), "link": part("link", "string"),
        "showing": part("showing", "boolean"), "access_level": part("accessLevel", "long"),
    }
    right = F.lit(True)
    for is_kind, _ in parts.values():
        right = right & F.coalesce(is_kind, F.lit(False))
    entry = F.struct(*[found.alias(name) for name, (_, found) in parts.items()])
    return rows.withColumn("entry", F.when(right, entry))


def menu_access(menu: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per account (id, tier_level) and menu entry that it sees: account_id, content_id,
    section, text and link. `menu` comes from `decoded_menu`; undecodable rows give no entry."""
    level = F.when(F.col("section").startswith("graph"), F.greatest("entry.access_level", F.lit(GRAPH_TIER)))
    shown = menu.where(F.col("entry.showing")).select(
        F.col("id").alias("content_id"), "section", "entry.text", "entry.link",
        F.coalesce(level, F.col("entry.access_level")).alias("access_level"),
    )
    return entitlements(accounts.select(F.col("id").alias("account_id"), "tier_level"), shown).select(
        "account_id", "content_id", "section", "text", "link"
    )


def site_menu_access_job(spark: SparkSession, root: str) -> DataFrame:
    """The menu of every account by its subscription tier. Menu rows that can't be decoded are
    written beside the result."""
    tiers = subscription_tiers(
        scan_table(spark, root, "signups"), scan_table(spark, root, "billing_events"), scan_table(spark, root, "billing_customers")
    )
    menu = decoded_menu(scan_table(spark, root, "editable_content"))
    menu.where(F.col("entry").isNull()).drop("entry").write.parquet(f"{fresh_output_dir(spark, 'site_menu')}/undecodable")
    return menu_access(menu, tiers)
