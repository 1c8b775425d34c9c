"""Reading text tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.session import fresh_output_dir, pin_utc
from lodestone.sources.tables import table_path

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))  # for bytes.translate
# A word is a run of characters other than the space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(table_path(root, table))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` to a new folder under the session's shared folder and reads it back.

    This cuts the lineage: a lost executor costs the tasks that were reading, never the work
    done before. Small columns of numbers compress well, so zstd keeps the copies small."""
    path = fresh_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` of the rows of `df`, or all if it has no more: those whose hash of `key` is
    low. The same keys are chosen every time, and nothing is sorted or gathered to choose them."""
    count = df.count()
    if count <= rows:
        return df
    return df.where(F.xxhash64(key) < int((2 * rows / count - 1) * 2**63))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z only. Text without multi-byte characters takes the faster way."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER_ASCII, UPPER_ASCII.lower()))


def text_parts(batches: Iterator[pa.RecordBatch], most: int = 2**22) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in parts of about `most` bytes of text (column `text`), so that what is
    made of a part stays small. No text is cut: one that is longer makes a part of its own size."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        starts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)
