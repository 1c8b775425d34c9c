"""A de-duplicated news item table kept up to date as feed fetches arrive.

Every fetch repeats items seen before. Fetches are read as a stream and their items
extracted as in batch; a stateful aggregate keeps, per item (feed, title, link and
publication time, nulls equal), the first and last fetch holding it and the description
from the first. Changed items are upserted through an idempotent per-batch log; the query
checkpoints offsets and state, so a stop and restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestone.schemas import SCHEMAS
from lodestone.session import fresh_output_dir, pin_utc
from lodestone.sources.feeds import rss_items
from lodestone.streaming.subscriptions import stream_source
from lodestone.streaming.upsert_log import compact, read_changes, write_changes

# Micro-batches between compactions of the item table's change log.
COMPACT_EVERY = 50

ITEM_KEY = ["feed_id", "title", "link", "pub_ts"]
ITEM_TABLE = "feed_id string, title string, link string, pub_ts timestamp, first_fetch_id bigint, last_fetch_id bigint, description string"


def item_summary(items: DataFrame) -> DataFrame:
    """Per item: first fetch (with the lowest position there and its description) and last fetch."""
    return items.groupBy(*ITEM_KEY).agg(
        F.min(F.struct("fetch_id", "pos", "description")).alias("_first"), F.max("fetch_id").alias("last_fetch_id")
    ).select(
        *ITEM_KEY,
        F.col("_first.fetch_id").alias("first_fetch_id"),
        "last_fetch_id",
        F.col("_first.description").alias("description"),
    )


def start_item_stream(
    spark: SparkSession,
    fetches_path: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Starts the stream that keeps `table_dir` (the item table) up to date; every
    `compact_every` micro-batches the change log is folded into a new base."""
    pin_utc(spark)
    reader = spark.readStream.schema(SCHEMAS["feed_fetches"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    summary = item_summary(rss_items(reader.parquet(fetches_path)))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, table_dir)
        if (batch_id + 1) % compact_every == 0:
            compact(spark, table_dir, resolve_items)

    writer = summary.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """The item table: each item's latest upserted summary (state only grows, so the
    smallest first fetch and largest last fetch are the latest)."""
    changes = read_changes(spark, table_dir)
    if changes is None:
        return spark.createDataFrame([], ITEM_TABLE)
    return resolve_items(changes)


def resolve_items(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*ITEM_KEY).agg(
        F.min(F.struct("first_fetch_id", "description")).alias("_f"), F.max("last_fetch_id").alias("last_fetch_id")
    ).select(*ITEM_KEY, F.col("_f.first_fetch_id").alias("first_fetch_id"), "last_fetch_id",
             F.col("_f.description").alias("description"))


def feed_items_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Consumes every stored fetch available now and returns the de-duplicated item table."""
    out = fresh_output_dir(spark, "feed_items_stream")
    query = start_item_stream(spark, stream_source(root, "feed_fetches"), f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return current_items(spark, f"{out}/table")
