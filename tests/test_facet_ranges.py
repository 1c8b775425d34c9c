"""Round-number range options against a plain Python version of the same rule, on real
columns with nulls, NaN, negatives and repeats."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from lodestone.operators.facets import facet_ranges
from lodestone.sources.tables import scan_table
from tests.conftest import odd_root


def _half_up(x: float, places: int = 0) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _label(x: int) -> str:
    if x >= 1e9:
        s = f"{_half_up(x / 1e9, 2):.2f}"
        return (s[:-3] if s.endswith(".00") else s) + "B"
    if x >= 1e6:
        s = f"{_half_up(x / 1e6, 2):.2f}".rstrip("0").rstrip(".")
        return s + "M"
    if x >= 1e3:
        return f"{int(_half_up(x / 1e3))}K"
    return str(x)


def buckets(values: list[float]) -> list[tuple[int, int, str]]:
    vals = [v for v in values if v is not None and not math.isnan(v)]
    if not vals:
        return []
    lo, hi = math.floor(min(vals)), math.ceil(max(vals))
    if hi < 100:
        step = 1
    else:
        m = 10 ** math.floor(math.log10(hi))
        step = max(1, round(m / 10))
        if (hi - lo) / step > 20:
            step = max(1, round(m / 5))
        elif (hi - lo) / step < 5:
            step = max(1, round(m / 20))
    scale = 1
    while True:
        s = step * scale
        start = math.floor(lo / s) * s
        n = math.ceil((hi - start) / s) if start < hi else 0
        if n <= 1000:
            break
        scale *= 10
    out = []
    for i in range(n):
        a, b = start + i * s, start + (i + 1) * s
        label = f"{a} to {b}" if hi < 100 else f"{_label(a)} to {_label(b)}"
        out.append((a, b, label))
    return out


def _roots(sf001):
    roots = [sf001]
    if odd_root():
        roots.append(odd_root())
    return roots


@pytest.mark.parametrize("table,columns", [
    ("capital_raises", ["bank_balance", "amount", "price"]),
    ("financials", ["exploration_spend", "net_cash_invest", "debt"]),
    ("market_trends", ["week_price_change", "new_price", "total_shares"]),
])
def test_facet_ranges_match_python_rule(spark, sf001, table, columns):
    for root in _roots(sf001):
        got = facet_ranges(scan_table(spark, root, table), columns).collect()
        data = pq.read_table(f"{root}/{table}.parquet", columns=columns).to_pydict()
        for c in columns:
            mine = sorted((r.lo, r.hi, r.label) for r in got if r.facet == c)
            assert mine == buckets(data[c]), (root, c)
