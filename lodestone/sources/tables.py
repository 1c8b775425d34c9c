"""Scanning the Parquet tables (one folder or file per table under a root path)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.schemas import COPY_KEYS, SCHEMAS
from lodestone.session import pin_utc


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def scan_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All rows and columns of one table, read with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the read is lazy and
    carries no inferred schema.
    """
    pin_utc(spark)
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(root, table))


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """One row per delivered record: copies of a record share its key and are identical.

    Tables that never repeat a record are returned as they are, so no shuffle is added.
    The dedup shuffles on the record key, which is evenly spread even when one company
    holds a large share of the rows.
    """
    key = COPY_KEYS.get(table)
    if key is None or key not in df.columns:
        return df
    return df.dropDuplicates([key])


def scan_distinct(spark: SparkSession, root: str, table: str) -> DataFrame:
    return distinct_rows(scan_table(spark, root, table), table)
