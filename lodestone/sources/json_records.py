"""JSON records: publishing a table as JSON records with every field present, and loading record payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.functions.columns import parse_number
from lodestone.schemas import SCHEMAS


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row: every column present even when null (written as JSON
    null), dates as `yyyy-MM-dd`, timestamps ISO-8601 in UTC, text unchanged."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def read_json_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads JSON records back with the table's declared schema (nothing inferred)."""
    return (
        spark.read.schema(SCHEMAS[table])
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def _as_text_schema(table: str) -> T.StructType:
    """The table's top-level fields with every measure and date read as text, so that dirty
    values survive parsing and are coerced afterwards."""
    fields = []
    for f in SCHEMAS[table].fields:
        if isinstance(f.dataType, (T.DoubleType, T.DateType, T.TimestampType)):
            fields.append(T.StructField(f.name, T.StringType()))
        elif isinstance(f.dataType, T.StructType):
            continue
        else:
            fields.append(f)
    return T.StructType(fields)


def parse_json_records(payloads: DataFrame, table: str, column: str = "payload") -> DataFrame:
    """One row per record in each payload: an array gives one row per element, a single
    object one row, anything else (a number, a string, junk) none. Measures are coerced by
    their leading numeric prefix; NaN and infinities become null; dates parse as
    `yyyy-MM-dd` or become null."""
    text_schema = _as_text_schema(table)
    checked = T.StructType(text_schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    p = F.trim(F.col(column))
    as_array = F.from_json(F.when(p.startswith("["), p), T.ArrayType(text_schema), options)
    as_object = F.from_json(F.when(p.startswith("{"), p), checked, options)
    well_formed_object = as_object.isNotNull() & as_object["_corrupt_record"].isNull()
    records = F.coalesce(
        as_array, F.when(well_formed_object, F.array(as_object.dropFields("_corrupt_record")))
    )
    rows = payloads.select(F.explode(records).alias("_r")).where(F.col("_r").isNotNull()).select("_r.*")
    out = []
    for f in SCHEMAS[table].fields:
        if f.name not in rows.columns:
            continue
        if isinstance(f.dataType, T.DoubleType):
            out.append(parse_number(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(F.try_to_date(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            out.append(F.try_to_timestamp(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return rows.select(*out)


def read_json_payload_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Parses every file under `path` as one payload."""
    payloads = spark.read.option("wholetext", True).text(path).withColumnRenamed("value", "payload")
    return parse_json_records(payloads, table)
