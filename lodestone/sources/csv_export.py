"""CSV export of detail tables under display headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.operators.ranking import global_positions


def export_csv(df: DataFrame, columns: Sequence[tuple[str, str]], path: str) -> None:
    """Writes the chosen columns, as (header, column) pairs, with a header line. Embedded
    quotes are doubled, as CSV readers expect, and outer white space is kept. Every row is exported, not just one page."""
    out = df.select(*[F.col(c).alias(h) for h, c in columns])
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(spark, path: str) -> DataFrame:
    """Reads an export back; every field is text."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )


def csv_records(df: DataFrame, key: str, columns: Sequence[str], header: Sequence[str], in_ranges: bool = False) -> DataFrame:
    """(record_no, record): the CSV text of every row in ascending `key` order. Record 0 is the
    header; every other cell is quoted, with quotes inside it doubled, and null is empty.
    `in_ranges`: the partitions of `df` are ranges of `key`."""
    cells = [F.concat(F.lit('"'), F.replace(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"')) for c in columns]
    rows = global_positions(df.select(key, F.concat_ws(",", *cells).alias("record")), [F.col(key)], "record_no", in_ranges=in_ranges)
    first = df.sparkSession.createDataFrame([(0, ",".join(header))], "record_no bigint, record string")
    return first.unionByName(rows.select((F.col("record_no") + 1).alias("record_no"), "record"))


def csv_pages(records: DataFrame, header: Sequence[str], size: int = 10) -> DataFrame:
    """(page, csv): the text of one file for every `size` records of `csv_records`, each with the header.
    Records are joined by line feeds; no group holds more than one page."""
    page = F.floor((F.col("record_no") - 1) / size) + 1
    rows = records.where("record_no > 0").groupBy(page.alias("page")).agg(F.array_sort(F.collect_list(F.struct("record_no", "record"))).alias("rows"))
    return rows.select("page", F.concat_ws("\n", F.lit(",".join(header)), F.array_join("rows.record", "\n")).alias("csv"))
