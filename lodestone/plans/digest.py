"""The latest news for each paying subscriber, by the commodities they follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import strip_space
from lodestone.plans.accounts import active_subscribers, subscription_tiers
from lodestone.sources.tables import scan_distinct, scan_table

LATEST = [F.desc, F.asc, F.desc, F.asc]  # how item_date, kind, item_id and asx_code are sorted
ITEM = ["item_date", "kind", "item_id", "asx_code"]


def _names(commodities: Column) -> Column:
    """The distinct names of an array in lower case, without outer white space."""
    return F.explode(F.array_distinct(F.transform(commodities, lambda name: F.lower(strip_space(name)))))


def news_items(projects: DataFrame, capital_raises: DataFrame) -> DataFrame:
    """Drilling activities and capital raises with a date, one row for each commodity they name."""
    activities = projects.select(
        _names(F.array("commodity")).alias("name"), F.col("activity_date_per_day").alias("item_date"), F.lit("activity").alias("kind"),
        F.col("id").alias("item_id"), "asx_code",
    )
    raises = capital_raises.select(
        _names(F.col("priority_commodities.commodities")).alias("name"), F.col("date").alias("item_date"), F.lit("raise").alias("kind"),
        F.col("id").alias("item_id"), "asx_code",
    )
    return activities.unionByName(raises).where("name <> '' AND item_date IS NOT NULL")


def subscriber_digest(subscribers: DataFrame, signups: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The `most` latest items for each of `subscribers` (id) that name a commodity of their sign-up.

    An item among a subscriber's latest is also among the latest of each commodity that they share. So
    each commodity is first cut to its own latest items, within every task before the shuffle, and
    subscribers meet only those few rows, however much news a commodity has."""
    order = [how(c) for how, c in zip(LATEST, ITEM, strict=True)]
    latest = (
        items.dropDuplicates(["name", *ITEM])
        .withColumn("rank", F.row_number().over(Window.partitionBy("name").orderBy(*order)))
        .where(F.col("rank") <= most).drop("rank")
    )
    follows = signups.join(subscribers.select("id").distinct(), "id", "left_semi").select(F.col("id").alias("account_id"), _names(F.col("commodities")).alias("name"))
    found = follows.join(latest, "name").select("account_id", *ITEM).distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("account_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).select("account_id", "rank", "kind", "item_id", "asx_code", "item_date")


def subscriber_digest_job(spark: SparkSession, root: str) -> DataFrame:
    signups = scan_table(spark, root, "signups")
    tiers = subscription_tiers(signups, scan_table(spark, root, "billing_events"), scan_table(spark, root, "billing_customers"))
    items = news_items(scan_distinct(spark, root, "projects"), scan_distinct(spark, root, "capital_raises"))
    return subscriber_digest(active_subscribers(tiers), signups, items)
