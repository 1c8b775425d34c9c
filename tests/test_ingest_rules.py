"""Ingest validation against a plain Python version of the schema rules, on real tables
with blanks, over-long text, unknown codes and repeated deliveries."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq

from lodestone.plans import ingest
from lodestone.schemas import CHILD_TABLES, COPY_KEYS, MAX_LENGTHS, REQUIRED_COLUMNS, SCHEMAS
from tests.conftest import odd_root


def python_errors(root: str, table: str, codes: set[str]) -> dict[int, list[tuple[str, str]]]:
    rows = pq.read_table(f"{root}/{table}.parquet").to_pylist()
    if table in COPY_KEYS:
        rows = list({r[COPY_KEYS[table]]: r for r in rows}.values())
    out = {}
    for r in rows:
        errs = []
        for f in SCHEMAS[table].fields:
            v = r.get(f.name)
            text = isinstance(v, str)
            if f.name in REQUIRED_COLUMNS[table] and (v is None or (text and v.strip() == "")):
                errs.append((f.name, "required"))
            if text and f.name in MAX_LENGTHS[table] and len(v.strip()) > MAX_LENGTHS[table][f.name]:
                errs.append((f.name, "max_length"))
            if f.name == "asx_code" and v is not None and v.strip() != "" and v not in codes:
                errs.append((f.name, "unknown_company"))
        if errs:
            out[r["id"]] = errs
    return out


def test_quarantine_matches_python_rules(spark, sf001):
    for root in [sf001] + ([odd_root()] if odd_root() else []):
        codes = {r["asx_code"] for r in pq.read_table(f"{root}/companies.parquet").to_pylist() if r["asx_code"]}
        out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        got = ingest.ingest_company_tables(spark, root, out).collect()
        for table in CHILD_TABLES:
            mine = {r.id: [(e.field, e.rule) for e in r.errors] for r in got if r.table_name == table}
            assert mine == python_errors(root, table, codes), (root, table)


def test_company_checks_match_python_rules(spark, sf001):
    for root in [sf001] + ([odd_root()] if odd_root() else []):
        rows = pq.read_table(f"{root}/companies.parquet").to_pylist()
        counts: dict[str, int] = {}
        for r in rows:
            if r["asx_code"] is not None:
                counts[r["asx_code"]] = counts.get(r["asx_code"], 0) + 1
        want = []
        for r in rows:
            c, n = r["asx_code"], r["company_name"]
            errs = []
            if c is None or c.strip() == "":
                errs.append(("asx_code", "required"))
            if c is not None and len(c.strip()) > 5:
                errs.append(("asx_code", "max_length"))
            if c is not None and counts.get(c, 0) > 1:
                errs.append(("asx_code", "duplicate"))
            if n is None or n.strip() == "":
                errs.append(("company_name", "required"))
            if n is not None and len(n.strip()) > 255:
                errs.append(("company_name", "max_length"))
            if errs:
                want.append((str(c), tuple(errs)))
        from pyspark.sql import functions as F

        got = ingest.validate_companies(spark.read.parquet(f"{root}/companies.parquet")).where(F.size("errors") > 0)
        mine = sorted((str(r.asx_code), tuple((e.field, e.rule) for e in r.errors)) for r in got.collect())
        assert mine == sorted(want), root
