"""How long companies' cash lasts at their latest reported burn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.sources.tables import scan_table


def _number(c: str) -> Column:
    return F.when(~F.isnan(c), F.col(c))


def cash_runway(financials: DataFrame, raises: DataFrame) -> DataFrame:
    """One row per company with a dated report: asx_code, report_id, ann_date, cash, burn and
    quarters_left.

    Cash is the latest report's bank balance plus what the company has raised since that date;
    burn is the operating cash that went out in that quarter, null if none did. Negative cash
    lasts 0 quarters. Nulls of the latest report aren't filled from earlier ones."""
    latest = (
        financials.where(F.col("ann_date").isNotNull()).groupBy("asx_code")
        .agg(F.max(F.struct("ann_date", "id", _number("bank_balance").alias("balance"), _number("net_operating_cash_flow").alias("flow"))).alias("r"))
        .select("asx_code", F.col("r.id").alias("report_id"), "r.ann_date", "r.balance", "r.flow")
    )
    # Amounts combine by company and day before they meet the reports.
    daily = raises.where(F.col("date").isNotNull()).groupBy("asx_code", "date").agg(F.sum(F.coalesce(_number("amount"), F.lit(0.0))).alias("amount"))
    since = (
        daily.join(latest.select("asx_code", "ann_date"), "asx_code").where("date > ann_date")
        .groupBy("asx_code").agg(F.sum("amount").alias("raised"))
    )
    cash = F.col("balance") + F.coalesce("raised", F.lit(0.0))
    left = F.when(F.col("burn").isNotNull(), F.when(F.col("cash") < 0, 0.0).otherwise(F.col("cash") / F.col("burn")))
    return (
        latest.join(since, "asx_code", "left")
        .select("asx_code", "report_id", "ann_date", cash.alias("cash"), F.when(F.col("flow") < 0, -F.col("flow")).alias("burn"))
        .withColumn("quarters_left", left)
    )


def cash_runway_job(spark: SparkSession, root: str) -> DataFrame:
    return cash_runway(scan_table(spark, root, "financials"), scan_table(spark, root, "capital_raises"))


CASH_RUNWAY_SQL = """
WITH f AS (
    SELECT asx_code, id, ann_date, CASE WHEN isnan(bank_balance) THEN NULL ELSE bank_balance END AS balance,
           CASE WHEN isnan(net_operating_cash_flow) THEN NULL ELSE net_operating_cash_flow END AS flow,
           row_number() OVER (PARTITION BY asx_code ORDER BY ann_date DESC, id DESC) AS n
    FROM financials WHERE ann_date IS NOT NULL
), r AS (
    SELECT f.asx_code, f.id AS report_id, f.ann_date, CASE WHEN f.flow < 0 THEN -f.flow END AS burn,
           f.balance + coalesce((
               SELECT sum(CASE WHEN c.amount IS NULL OR isnan(c.amount) THEN 0 ELSE c.amount END)
               FROM capital_raises c WHERE c.asx_code = f.asx_code AND c.date > f.ann_date), 0) AS cash
    FROM f WHERE n = 1
)
SELECT asx_code, report_id, ann_date, cash, burn,
       CASE WHEN burn IS NULL THEN NULL WHEN cash < 0 THEN 0 ELSE cash / burn END AS quarters_left
FROM r
"""
