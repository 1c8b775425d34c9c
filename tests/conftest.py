"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from lodestone.session import build_session

TABLES = [
    "companies", "financials", "market_data", "market_trends", "directors", "shareholders",
    "capital_raises", "projects", "signups", "billing_customers", "billing_events", "feed_fetches",
    "documents", "pages", "conversations",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "lodestone-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


def odd_root() -> str | None:
    """A small copy of the tables with nulls, repeated rows and repeated keys, if present."""
    for candidate in (data_root() / "odd", data_root().parent / "odd"):
        if candidate.is_dir():
            return str(candidate)
    return None


def duckdb_query(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(v):
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT)
                         else _normalise(x) for x in rec))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, keys: list[str]) -> None:
    """Both results hold the same rows (as multisets), matched on `keys`, floats compared
    with a small tolerance."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    g = sorted(_rows(got, columns), key=lambda r: tuple(str(r[columns.index(k)]) for k in keys))
    e = sorted(_rows(expected, columns), key=lambda r: tuple(str(r[columns.index(k)]) for k in keys))
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for rg, re_ in zip(g, e):
        assert all(_same(x, y) for x, y in zip(rg, re_)), f"{rg} != {re_}"


def make(spark, table: str, rows: list[dict]):
    """A small table with the declared schema; ids number the rows from 1 when not given."""
    import datetime as _dt

    from lodestone.schemas import SCHEMAS
    from pyspark.sql import types as T

    schema = SCHEMAS[table]
    out = []
    for i, r in enumerate(rows, start=1):
        rec = []
        for f in schema.fields:
            v = r.get(f.name, i if f.name == "id" else None)
            if v is not None and isinstance(f.dataType, T.DateType) and isinstance(v, str):
                v = _dt.date.fromisoformat(v)
            if v is not None and isinstance(f.dataType, T.TimestampType) and isinstance(v, str):
                v = _dt.datetime.fromisoformat(v)
            if v is not None and isinstance(f.dataType, T.DoubleType):
                v = float(v)
            rec.append(v)
        out.append(tuple(rec))
    return spark.createDataFrame(out, schema)
