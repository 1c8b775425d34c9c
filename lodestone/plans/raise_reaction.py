"""How companies' market value moved around their capital raises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.sources.tables import scan_table

DAYS = 30


def raise_market_reaction(raises: DataFrame, snapshots: DataFrame, days: int = DAYS) -> DataFrame:
    """One row per dated raise: id, asx_code, date, cap_before, cap_after and change_pct.

    `cap_before` is the market value of the company's last snapshot in the `days` days before the
    raise, `cap_after` that of the first one in the `days` days after it; snapshots of the day
    itself count for neither. Without such a snapshot the value is null, and so is the change.

    Snapshots and raises are first reduced to a row per company and day, so that the window over a
    company holds no more rows than the calendar has days, however many snapshots there are."""
    cap = F.struct("changed", F.col("id").alias("snapshot"), "market_cap")
    seen = snapshots.where(F.col("market_cap").isNotNull() & ~F.isnan("market_cap")).select(
        "asx_code", F.to_date("changed").alias("date"), cap.alias("cap"), F.lit(False).alias("raised")
    )
    dated = raises.where(F.col("date").isNotNull()).select("id", "asx_code", "date")
    raised = dated.select("asx_code", "date", F.lit(None).cast(seen.schema["cap"].dataType).alias("cap"), F.lit(True).alias("raised"))
    daily = seen.unionByName(raised).groupBy("asx_code", "date").agg(
        F.min("cap").alias("first"), F.max("cap").alias("last"), F.max("raised").alias("raised")
    )
    by_day = Window.partitionBy("asx_code").orderBy(F.unix_date("date"))
    around = daily.select(
        "asx_code", "date", "raised",
        F.max("last").over(by_day.rangeBetween(-days, -1))["market_cap"].alias("cap_before"),
        F.min("first").over(by_day.rangeBetween(1, days))["market_cap"].alias("cap_after"),
    ).where("raised").drop("raised")
    change = (F.col("cap_after") - F.col("cap_before")) / F.col("cap_before") * 100
    return dated.join(around, ["asx_code", "date"]).select(
        "id", "asx_code", "date", "cap_before", "cap_after", F.when(F.col("cap_before") != 0, change).alias("change_pct")
    )


def raise_market_reaction_job(spark: SparkSession, root: str) -> DataFrame:
    return raise_market_reaction(scan_table(spark, root, "capital_raises"), scan_table(spark, root, "market_data"))


RAISE_MARKET_REACTION_SQL = """
WITH m AS (
    SELECT asx_code, changed::DATE AS day, {'changed': changed, 'id': id, 'cap': market_cap} AS s
    FROM market_data WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)
), r AS (
    SELECT c.id, c.asx_code, c.date,
           (max(m.s) FILTER (WHERE m.day < c.date)).cap AS cap_before,
           (min(m.s) FILTER (WHERE m.day > c.date)).cap AS cap_after
    FROM capital_raises c
    LEFT JOIN m ON m.asx_code = c.asx_code AND m.day BETWEEN c.date - 30 AND c.date + 30
    WHERE c.date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN cap_before <> 0 THEN (cap_after - cap_before) / cap_before * 100 END AS change_pct FROM r
"""
