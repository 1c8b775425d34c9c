"""Loading company tables: company list checks, child-table validation with quarantine,
orphan separation, cascading deletes and measure cleaning.

Each job writes its tables to a new folder under the cluster's shared folder and reads
back what it wrote, so no job overwrites a table it reads.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.columns import blank, strip_space
from lodestone.operators.joins import cascade_delete
from lodestone.operators.quality import clean_measures, collect_errors, error, schema_checks
from lodestone.plans.concurrent import run_concurrently
from lodestone.schemas import CHILD_TABLES, FINANCIAL_MEASURES, MAX_LENGTHS, REQUIRED_COLUMNS
from lodestone.session import fresh_output_dir
from lodestone.sources.tables import distinct_rows, scan_table


def validate_companies(companies: DataFrame) -> DataFrame:
    """Adds `errors`: asx_code required, max_length and duplicate (a code on more than one
    row), then company_name required and max_length."""
    dupes = (
        companies.where(F.col("asx_code").isNotNull())
        .groupBy("asx_code")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select("asx_code", F.lit(True).alias("_dupe"))
    )
    marked = companies.join(dupes, "asx_code", "left")
    c, n = F.col("asx_code"), F.col("company_name")
    checks = [
        error("asx_code", "required", blank(c)),
        error("asx_code", "max_length", c.isNotNull() & (F.char_length(strip_space(c)) > 5)),
        error("asx_code", "duplicate", F.coalesce(F.col("_dupe"), F.lit(False))),
        error("company_name", "required", blank(n)),
        error("company_name", "max_length", n.isNotNull() & (F.char_length(strip_space(n)) > 255)),
    ]
    return marked.select("asx_code", "company_name", collect_errors(checks).alias("errors"))


def _status() -> Column:
    return F.when(F.size("errors") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))


def company_codes(companies: DataFrame) -> DataFrame:
    """Distinct non-null company codes; at most one row per listed company."""
    return companies.select("asx_code").where(F.col("asx_code").isNotNull()).distinct()


def validate_child(table: str, rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds `errors` to every distinct row of a child table: required, max_length and
    unknown_company, in schema column order."""
    known = codes.select("asx_code", F.lit(True).alias("_known"))
    marked = distinct_rows(rows, table).join(known, "asx_code", "left")
    checks = schema_checks(
        rows, REQUIRED_COLUMNS[table], MAX_LENGTHS[table], known_code=F.coalesce(F.col("_known"), F.lit(False))
    )
    return marked.select(*rows.columns, collect_errors(checks).alias("errors"))


def ingest_company_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Validates the seven child tables and writes each row once: accepted ones under
    `out/<table>/status=accepted`, rejected ones with their errors under `out/<table>/status=rejected`.
    Returns the quarantine: (table_name, id, errors) per rejected row."""
    codes = company_codes(scan_table(spark, root, "companies"))

    def load(table: str) -> DataFrame:
        validated = validate_child(table, scan_table(spark, root, table), codes).withColumn("status", _status())
        validated.write.partitionBy("status").parquet(f"{out}/{table}")
        written = spark.read.schema(validated.schema).parquet(f"{out}/{table}")
        return written.where(F.col("status") == "rejected").select(F.lit(table).alias("table_name"), "id", "errors")

    quarantine = run_concurrently([lambda t=t: load(t) for t in CHILD_TABLES])
    return reduce(DataFrame.unionByName, quarantine)


def orphan_child_rows(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Writes each child table's matched rows (code in `companies`, exactly) and orphans
    (any other code, null included) under `out/<table>/link=matched` and `link=orphan`, then counts them from
    what was written. One row per table, zero counts included."""
    codes = company_codes(scan_table(spark, root, "companies")).select("asx_code", F.lit(True).alias("matched"))

    def split(table: str) -> DataFrame:
        rows = distinct_rows(scan_table(spark, root, table), table)
        flagged = rows.join(codes, "asx_code", "left").withColumn(
            "link", F.when(F.col("matched"), F.lit("matched")).otherwise(F.lit("orphan"))
        ).drop("matched")
        flagged.write.partitionBy("link").parquet(f"{out}/{table}")
        written = spark.read.parquet(f"{out}/{table}")
        return written.agg(
            F.lit(table).alias("table_name"),
            F.count_if(F.col("link") == "matched").alias("matched_rows"),
            F.count_if(F.col("link") == "orphan").alias("orphan_rows"),
        )

    counts = run_concurrently([lambda t=t: split(t) for t in CHILD_TABLES])
    return reduce(DataFrame.unionByName, counts)


def cascade_delete_companies(spark: SparkSession, root: str, codes: Iterable[str], out: str) -> DataFrame:
    """Writes new snapshots of `companies` and the seven child tables without the given
    codes (exact match; null codes are kept; unknown codes are no error) under
    `out/<table>`. Returns (table_name, rows_before, rows_after) in distinct rows."""
    drop = spark.createDataFrame([(c,) for c in codes], "asx_code string")
    tables = {t: distinct_rows(scan_table(spark, root, t), t) for t in ["companies", *CHILD_TABLES]}
    kept = cascade_delete(tables, drop)
    run_concurrently([lambda t=t, df=df: df.write.parquet(f"{out}/{t}") for t, df in kept.items()])
    report = [
        tables[table]
        .agg(F.count(F.lit(1)).alias("rows_before"))
        .select(
            F.lit(table).alias("table_name"),
            "rows_before",
            spark.read.parquet(f"{out}/{table}").agg(F.count(F.lit(1))).scalar().alias("rows_after"),
        )
        for table in kept
    ]
    return reduce(DataFrame.unionByName, report)


def clean_financial_measures(reports: DataFrame) -> DataFrame:
    """Financial reports with all twelve measures coerced to clean doubles."""
    return clean_measures(reports.select("id", *FINANCIAL_MEASURES), FINANCIAL_MEASURES)


def validate_companies_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the accepted company list and the rejected rows; returns the rejected rows."""
    out = fresh_output_dir(spark, "companies")
    validated = validate_companies(scan_table(spark, root, "companies"))
    validated.withColumn("status", _status()).write.partitionBy("status").parquet(f"{out}/validated")
    written = spark.read.parquet(f"{out}/validated")
    written.where(F.col("status") == "accepted").select("asx_code", "company_name").write.parquet(f"{out}/accepted")
    return written.where(F.col("status") == "rejected").select("asx_code", "errors")


def ingest_company_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_company_tables(spark, root, fresh_output_dir(spark, "ingest"))


def orphan_child_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_child_rows(spark, root, fresh_output_dir(spark, "orphans"))


def clean_measures_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_financial_measures(scan_table(spark, root, "financials"))
