"""Publishing tables as API-style JSON records and loading record payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.session import fresh_output_dir
from lodestone.sources.json_records import parse_json_records, read_json_records, write_json_records
from lodestone.sources.tables import distinct_rows, scan_table

RAISE_RECORD_COLUMNS = ["id", "asx_code", "bank_balance", "date", "amount", "price", "raise_type"]


def export_json_records(spark: SparkSession, root: str, table: str, out: str) -> DataFrame:
    """Writes the table's distinct rows as JSON records under `out` and returns them read
    back with the declared schema."""
    write_json_records(distinct_rows(scan_table(spark, root, table), table), out)
    return read_json_records(spark, out, table)


def raise_records(payloads: DataFrame) -> DataFrame:
    """Capital raise records from JSON payloads (arrays, single objects or junk)."""
    return parse_json_records(payloads, "capital_raises").select(*RAISE_RECORD_COLUMNS)


def export_json_records_job(spark: SparkSession, root: str) -> DataFrame:
    return export_json_records(spark, root, "shareholders", fresh_output_dir(spark, "shareholders_json"))
