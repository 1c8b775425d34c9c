"""Facet filtering: value selections, inclusive ranges, and their combination.

A selection maps a column to a list of choices. A choice that is a pair of numbers is an
inclusive range; anything else is a value matched exactly. Choices on one column are ORed,
columns are ANDed, and the whole selection becomes one predicate that Catalyst pushes into
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.functions.columns import money, text_or_empty

ANY = "Any"

Selection = Mapping[str, Sequence[object]]


def _is_range(choice: object) -> bool:
    return (
        isinstance(choice, (tuple, list))
        and len(choice) == 2
        and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in choice)
    )


def _dtype(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def value_predicate(df: DataFrame, column: str, values: Iterable[object]) -> Column | None:
    """Rows whose value equals any selection exactly; blank selections are dropped.

    Selections are cast to the column's type, so dates match as dates and the predicate
    stays pushable. Null never matches.
    """
    dtype = _dtype(df, column)
    chosen = [v for v in values if v is not None and v != "" and v != ANY]
    if not chosen:
        return None
    typed = [F.lit(v).try_cast(dtype) for v in chosen]
    return F.col(column).isin(typed)


def range_predicate(column: str, ranges: Iterable[Sequence[float]]) -> Column | None:
    """Rows inside any range, both ends inclusive. Null and NaN never match; malformed
    ranges (not two numbers, or low above high) match nothing."""
    parts = []
    for r in ranges:
        if not _is_range(r):
            continue
        lo, hi = float(r[0]), float(r[1])
        if lo > hi:
            continue
        c = F.col(column)
        parts.append((c >= F.lit(lo)) & (c <= F.lit(hi)) & ~F.isnan(c))
    if not parts:
        return F.lit(False) if ranges else None
    return reduce(lambda a, b: a | b, parts)


def filter_values(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    pred = value_predicate(df, column, values)
    return df if pred is None else df.where(pred)


def filter_ranges(df: DataFrame, column: str, ranges: Iterable[Sequence[float]]) -> DataFrame:
    pred = range_predicate(column, list(ranges))
    return df if pred is None else df.where(pred)


def facet_predicate(df: DataFrame, selections: Selection | None) -> Column | None:
    """OR within a column, AND across columns. `Any` or an empty list disables a column.
    An unknown column is an error rather than being silently ignored."""
    if not selections:
        return None
    preds = []
    for column, choices in selections.items():
        if column not in df.columns:
            raise ValueError(f"unknown facet column: {column}")
        choices = [c for c in (choices or []) if c != ANY]
        if not choices:
            continue
        ranges = [c for c in choices if _is_range(c)]
        values = [c for c in choices if not _is_range(c)]
        col_preds = [
            p
            for p in (
                range_predicate(column, ranges) if ranges else None,
                value_predicate(df, column, values) if values else None,
            )
            if p is not None
        ]
        if col_preds:
            preds.append(reduce(lambda a, b: a | b, col_preds))
    if not preds:
        return None
    return reduce(lambda a, b: a & b, preds)


def filter_facets(df: DataFrame, selections: Selection | None) -> DataFrame:
    pred = facet_predicate(df, selections)
    return df if pred is None else df.where(pred)


def lookup_rows(df: DataFrame, **keys: object) -> DataFrame:
    """Rows whose columns equal every given key exactly; keys given as None are ignored."""
    preds = [F.col(k) == F.lit(v) for k, v in keys.items() if v is not None]
    return df if not preds else df.where(reduce(lambda a, b: a & b, preds))


def report_table(df: DataFrame, columns: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Projects a detail table. Each entry is (output name, source column, format):
    `text` (missing is ''), `date` (`yyyy-MM-dd`), `money0`/`money2` (`$` and grouped
    digits), `number` (null or NaN as 0), or `raw` (as stored)."""
    from lodestone.functions.columns import iso_date, iso_timestamp, z

    out = []
    for name, source, fmt in columns:
        c = F.col(source)
        if fmt == "text":
            e = text_or_empty(c)
        elif fmt == "date":
            e = iso_date(c)
        elif fmt == "timestamp":
            e = iso_timestamp(c)
        elif fmt == "money0":
            e = money(c, 0)
        elif fmt == "money2":
            e = money(c, 2)
        elif fmt == "number":
            e = z(c)
        else:
            e = c
        out.append(e.alias(name))
    return df.select(*out)
