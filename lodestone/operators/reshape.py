"""Reshaping: delimited text to rows and back, key/value rows to wide records and back,
and JSON text columns to typed columns and back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.functions.columns import whole_json

PARAGRAPH_DELIMITER = "#"


def split_paragraphs(cards: DataFrame, key: str = "id", text: str = "paragraphs") -> DataFrame:
    """One row per `#`-separated piece: (key, pos, paragraph). Pieces are kept exactly,
    empty ones included; null or empty text gives no rows."""
    pieces = F.split(F.col(text), PARAGRAPH_DELIMITER, -1)
    return (
        cards.where(F.col(text).isNotNull() & (F.col(text) != ""))
        .select(key, F.posexplode(pieces).alias("pos", "paragraph"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def join_paragraphs(rows: DataFrame, key: str = "id") -> DataFrame:
    """The inverse of `split_paragraphs`: pieces in ascending pos joined with `#`. Each card's
    pieces are gathered only within that card's group."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col("paragraph"))))
    return rows.groupBy(key).agg(
        F.array_join(F.transform(ordered, lambda x: x["paragraph"]), PARAGRAPH_DELIMITER).alias("paragraphs")
    )


def decode_commodity_list(df: DataFrame, column: str) -> DataFrame:
    """Types JSON text such as `{"commodities": ["Gold"]}` as a struct holding the list. Text that
    isn't a JSON object, or whose commodities aren't a list of strings, decodes to null."""
    value = whole_json(column)
    kind = F.schema_of_variant(F.try_variant_get(value, "$.commodities", "variant"))
    items = F.try_variant_get(value, "$.commodities", "array<string>")
    decoded = F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.struct(items.alias("commodities")))
    return df.withColumn(column, decoded)


def encode_json_column(df: DataFrame, column: str) -> DataFrame:
    """Writes a struct column as JSON text (null stays null)."""
    return df.withColumn(column, F.when(F.col(column).isNotNull(), F.to_json(F.col(column))))


def _first_text(matches, order: str):
    """The text of the lowest-`order` matching row; rows sharing that order are settled by
    the text itself (null first), so the choice never depends on row order."""
    return F.min(F.when(matches, F.struct(F.col(order), F.col("text_value"))))["text_value"]


def pivot_attributes(
    kv: DataFrame, sections: Mapping[str, str], key: str = "component", order: str = "id"
) -> DataFrame:
    """Key/value rows to one wide row per `key`: each section's column holds the text of the
    lowest-`order` row with exactly that section, or the section's default when there is
    none or its text is null or empty. One aggregate with one minimum per section, combined
    map-side."""
    aggs = [_first_text(F.col("section") == section, order).alias(section) for section in sections]
    wide = kv.groupBy(key).agg(*aggs)
    return wide.select(
        key,
        *[
            F.when(F.col(s).isNull() | (F.col(s) == ""), F.lit(d)).otherwise(F.col(s)).alias(s)
            for s, d in sections.items()
        ],
    )


def split_numbered_section(kv: DataFrame) -> DataFrame:
    """Adds `field` (text before the trailing digits) and `n` (the digits) to key/value rows;
    rows whose section has no trailing digits are dropped. A number too large for an int fails
    the job: no record could hold it."""
    pattern = r"(?s)^(.*?)([0-9]+)$"
    digits = F.regexp_extract(F.col("section"), pattern, 2)
    return (
        kv.where(F.col("section").rlike(r"[0-9]$"))
        .withColumn("field", F.regexp_extract(F.col("section"), pattern, 1))
        .withColumn("n", F.when(digits != "", digits).cast("int"))
    )


def pivot_numbered(kv: DataFrame, fields: Sequence[str], key: str = "component", order: str = "id") -> DataFrame:
    """Numbered sections (`name1`, `role1`, `name2`) to one record per (key, n) with one
    column per field: the text of the lowest-`order` row with that field and number."""
    numbered = split_numbered_section(kv)
    aggs = [_first_text(F.col("field") == f, order).alias(f) for f in fields]
    return numbered.groupBy(key, "n").agg(*aggs)


def unpivot_records(records: DataFrame, fields: Sequence[str], key: str = "component") -> DataFrame:
    """The inverse of `pivot_numbered`: one (key, section, text_value) row per record and
    non-null field, the section being the field name followed by n."""
    long = records.select(
        key,
        "n",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text_value")) for f in fields])).alias(
            "_kv"
        ),
    )
    return long.where(F.col("_kv.text_value").isNotNull()).select(
        key,
        F.concat(F.col("_kv.field"), F.col("n").cast("string")).alias("section"),
        F.col("_kv.text_value").alias("text_value"),
    )
