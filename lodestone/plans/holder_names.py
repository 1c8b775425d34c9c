"""Pairs of holder names that are one typing error apart, for review before stakes are added up.

No name is compared with all others. If one character differs, both names are equal without it; if one
is too many, the longer name without it is the shorter one. So each name is listed under what is left of
it without each of its characters, and names that meet there are pairs. Names that meet with one character
missing at the same place differ in that character alone, so a meeting place can't hold more names than
there are characters, however common a name is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import WHITESPACE, strip_space
from lodestone.session import pinned
from lodestone.sources.tables import scan_distinct


def holder_names(trades: DataFrame) -> DataFrame:
    """(name, trades, companies): every holder name in lower case and with single spaces, the number of
    its trades and the companies that it has traded in."""
    name = F.lower(F.regexp_replace(strip_space("entity"), f"[{WHITESPACE}]+", " "))
    per_company = trades.select(name.alias("name"), "asx_code").where("name <> ''").groupBy("name", "asx_code").agg(F.count(F.lit(1)).alias("n"))
    # A name has one entry here for each listed company at most.
    return per_company.groupBy("name").agg(F.sum("n").alias("trades"), F.collect_list("asx_code").alias("companies"))


def one_character_apart(names: DataFrame) -> DataFrame:
    """(name_a, name_b) of all pairs of distinct `names` (name) that inserting, deleting or replacing one
    character turns into each other; name_a comes first by code point."""
    at = F.explode(F.sequence(F.lit(1), F.length("name")))
    left_out = names.select("name", at.alias("at")).select(
        "name", "at", F.concat(F.expr("substring(name, 1, at - 1)"), F.expr("substring(name, at + 1)")).alias("rest")
    )
    # The rest is known by its hash, which is checked against the names at the end.
    left_out = left_out.select("name", "at", F.xxhash64("rest").alias("rest"))
    other = left_out.select(F.col("name").alias("name_b"), "at", "rest")
    replaced = left_out.withColumnRenamed("name", "name_a").join(other, ["at", "rest"]).where("name_a < name_b")
    # Any character of a run of equal ones leaves the same rest; only the last of a run is taken.
    last = F.expr("substring(name, at, 1) <> substring(name, at + 1, 1)")
    longer = left_out.where(last).select(F.col("name").alias("longer"), "rest")
    inserted = names.select("name", F.xxhash64("name").alias("rest")).join(longer, "rest")
    pairs = replaced.select("name_a", "name_b").unionByName(
        inserted.select(F.least("name", "longer").alias("name_a"), F.greatest("name", "longer").alias("name_b"))
    )
    return pairs.where(F.levenshtein("name_a", "name_b", 1) == 1)


def holder_name_matches(trades: DataFrame) -> DataFrame:
    """All pairs of holder names one character apart, with the number of trades under each name and the
    number of companies in which both have traded."""
    names = pinned(holder_names(trades))

    def facts(side: str) -> DataFrame:
        return names.select(F.col("name").alias(f"name_{side}"), F.col("trades").alias(f"trades_{side}"), F.col("companies").alias(f"companies_{side}"))

    shared = F.size(F.array_intersect("companies_a", "companies_b")).cast("long")
    return one_character_apart(names.select("name")).join(facts("a"), "name_a").join(facts("b"), "name_b").select(
        "name_a", "name_b", "trades_a", "trades_b", shared.alias("shared_companies")
    )


def holder_name_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return holder_name_matches(scan_distinct(spark, root, "shareholders"))
