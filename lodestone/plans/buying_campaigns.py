"""Runs of purchases by which a holder builds a stake in a company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import strip_space, z
from lodestone.sources.tables import scan_distinct

LONGEST_PAUSE = 30  # days between two purchases of one campaign


def holder_buying_campaigns(trades: DataFrame, longest_pause: int = LONGEST_PAUSE) -> DataFrame:
    """One row per campaign: asx_code, holder (lower case, without outer white space), first and last
    date, number of purchases and their summed value.

    A purchase at most `longest_pause` days after the one before continues a campaign; sales in between
    don't end it. Purchases are first added up by day, which leaves a busy holder with one row a day at
    most before its sessions are formed."""
    side, holder = F.lower(strip_space("transaction_type")), F.lower(strip_space("entity"))
    days = (
        trades.select("asx_code", holder.alias("holder"), "ann_date", side.alias("side"), z("value").alias("value"))
        .where("side = 'buy' AND holder <> '' AND ann_date IS NOT NULL")
        .groupBy("asx_code", "holder", "ann_date")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("bought"))
    )
    # Dates are midnights. Half a day more than the pause keeps the next purchase clear of the window's end.
    session = F.session_window(F.col("ann_date").cast("timestamp"), f"{longest_pause} days 12 hours")
    return (
        days.groupBy("asx_code", "holder", session.alias("session"))
        .agg(
            F.min("ann_date").alias("started"), F.max("ann_date").alias("ended"),
            F.sum("purchases").alias("purchases"), F.sum("bought").alias("bought"),
        )
        .drop("session")
    )


def holder_buying_campaigns_job(spark: SparkSession, root: str) -> DataFrame:
    return holder_buying_campaigns(scan_distinct(spark, root, "shareholders"))
