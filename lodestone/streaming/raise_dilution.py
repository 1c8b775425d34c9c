"""Capital raises set against the company's market value in the week after, as both arrive.

Raises and valuation snapshots are read as two streams and joined on the company and the day. A raise
waits under each of the seven days after it, so a busy company's rows are spread over many keys. Pairs
are written once each: the query checkpoints its offsets and the rows that wait, and the file sink
commits whole micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestone.schemas import SCHEMAS
from lodestone.session import fresh_output_dir, pin_utc
from lodestone.streaming.subscriptions import stream_source

DAYS_AFTER = 7
PAIRS = "raise_id bigint, snapshot_id bigint, asx_code string, changed timestamp, amount double, market_cap double, raised_pct double"


def raise_dilution(raises: DataFrame, snapshots: DataFrame, lateness: str | None = None) -> DataFrame:
    """Every pair of a dated raise and a snapshot of its company 1 to 7 days later, with the amount as a
    percentage of the market value (null if either is missing or the value is 0). Repeated snapshots
    count once. Works on streams and on tables.

    On streams, rows wait for their partners for ever unless `lateness` (such as `30 days`) says how long
    after newer ones a row may still arrive; what waits then stays bounded, and later rows are dropped."""
    days = F.sequence(F.date_add("date", 1), F.date_add("date", DAYS_AFTER))
    raised = raises.where(F.col("date").isNotNull()).select(F.col("id").alias("raise_id"), "asx_code", "amount", F.explode(days.cast("array<timestamp>")).alias("day"))
    seen = snapshots.select(F.col("id").alias("snapshot_id"), "asx_code", "changed", "market_cap", F.date_trunc("day", "changed").alias("day"))
    if lateness:
        raised, seen = raised.withWatermark("day", lateness), seen.withWatermark("day", lateness)
    pairs = raised.join(seen.dropDuplicates(["snapshot_id", "day"]), ["asx_code", "day"])
    value = F.when(F.col("market_cap") != 0, F.when(~F.isnan("market_cap"), F.col("market_cap")))
    share = F.when(~F.isnan("amount"), F.col("amount")) / value * 100
    return pairs.select("raise_id", "snapshot_id", "asx_code", "changed", "amount", "market_cap", share.alias("raised_pct"))


def start_dilution_stream(
    spark: SparkSession,
    raises_path: str,
    snapshots_path: str,
    table_dir: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream that adds new pairs to `table_dir`; started again, it goes on where it ended."""
    pin_utc(spark)

    def arriving(table: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    pairs = raise_dilution(arriving("capital_raises", raises_path), arriving("market_data", snapshots_path), lateness)
    writer = pairs.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def dilution_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(PAIRS).parquet(table_dir)


def raise_dilution_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Consumes all raises and valuations available now and returns their pairs."""
    out = fresh_output_dir(spark, "raise_dilution_stream")
    sources = [stream_source(root, table) for table in ("capital_raises", "market_data")]
    start_dilution_stream(spark, *sources, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return dilution_pairs(spark, f"{out}/table")
