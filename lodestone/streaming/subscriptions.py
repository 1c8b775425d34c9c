"""Account tiers maintained continuously from billing webhook events.

Events are read as a stream. Each micro-batch is reduced to tier changes, and a stateful
aggregate keeps, per email, the tier of the largest seq seen so far; the state never
expires (no watermark), so a late event with a smaller seq can never override a newer one
and retried copies change nothing. Changed emails are upserted into the account tier table
through an idempotent per-batch log, and the query checkpoints its offsets and state, so
a stop and restart neither loses nor repeats an effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestone.plans.accounts import BASIC, tier_changes, unique_account_emails
from lodestone.schemas import SCHEMAS
from lodestone.session import fresh_output_dir, pin_utc
from lodestone.sources.tables import scan_table
from lodestone.streaming.upsert_log import compact, latest_by, read_current, write_changes

# Micro-batches between compactions of the tier table's change log.
COMPACT_EVERY = 50


def stream_source(root: str, table: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder."""
    return f"{root.rstrip('/')}/{table}.parq[u]et"


def start_tier_stream(
    spark: SparkSession,
    events_path: str,
    signups: DataFrame,
    customers: DataFrame,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Starts the stream that keeps `table_dir` (the account tier table) up to date; every
    `compact_every` micro-batches the change log is folded into a new base."""
    pin_utc(spark)
    reader = spark.readStream.schema(SCHEMAS["billing_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(events_path)
    per_email = (
        tier_changes(events, customers)
        .groupBy("email")
        .agg(F.max(F.struct("seq", "tier")).alias("_last"))
        .select("email", F.col("_last.seq").alias("last_seq"), F.col("_last.tier").alias("tier"))
    )
    owners = unique_account_emails(signups.select("id", "email"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.join(owners, "email").select(
            "id", "email", F.col("tier").cast("int").alias("tier_level"), "last_seq"
        )
        write_changes(changed, batch_id, table_dir)
        if (batch_id + 1) % compact_every == 0:
            compact_account_tiers(spark, table_dir)

    writer = (
        per_email.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def compact_account_tiers(spark: SparkSession, table_dir: str) -> None:
    compact(spark, table_dir, lambda changes: latest_by(changes, ["id"], "last_seq"))


def account_tiers(spark: SparkSession, table_dir: str, signups: DataFrame) -> DataFrame:
    """The account tier table: every account with its latest upserted tier, Basic if none."""
    accounts = signups.select("id", "email")
    current = read_current(spark, table_dir, ["id"], "last_seq")
    if current is None:
        return accounts.withColumn("tier_level", F.lit(BASIC).cast("int"))
    current = current.select("id", F.col("tier_level").alias("_t"))
    return accounts.join(current, "id", "left").select(
        "id", "email", F.coalesce(F.col("_t"), F.lit(BASIC)).cast("int").alias("tier_level")
    )


def subscription_tiers_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Consumes every billing event available now and returns the resulting tier table."""
    out = fresh_output_dir(spark, "account_tiers_stream")
    signups = scan_table(spark, root, "signups")
    customers = scan_table(spark, root, "billing_customers")
    query = start_tier_stream(
        spark, stream_source(root, "billing_events"), signups, customers, f"{out}/table", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return account_tiers(spark, f"{out}/table", signups)
