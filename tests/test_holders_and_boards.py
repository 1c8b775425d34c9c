"""Holder names, campaigns and activity, board influence, similar companies and the breakdown of raises
against plain Python versions. All names and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lodestone.plans import board_influence, buying_campaigns, capital_raises, holder_activity, holder_names, similar_companies
from lodestone.schemas import FINANCIAL_MEASURES
from lodestone.sources.tables import distinct_rows
from tests.conftest import make

NAN = float("nan")


@pytest.fixture(scope="module")
def trades(spark):
    rnd = random.Random(3)
    names = ["Acme Pty", " acme  pty", "ACME PTY", "acme pt", "acme ptyy", "bcme pty", "acem pty", "aacme pty", "Zoë", "zoe", "zo", "", "  ", "x", "y", "𝒳y"]
    rows = []
    for i in range(1, 900):
        rows.append(dict(
            id=i, asx_code=rnd.choice(["AAA", "AAA", "AAA", "BBB", "CC1"]), entity=rnd.choice(names),
            transaction_type=rnd.choice(["Buy", " buy\t", "BUY", "Sell", "Hold"]), value=rnd.choice([None, NAN, 0.0, 5.0, -2.0, rnd.random()]),
            ann_date=rnd.choice([None] + [dt.date(2022, 1, 1) + dt.timedelta(days=rnd.randrange(1400)) for _ in range(9)]),
        ))
    rows += [dict(id=1000 + i, asx_code="GAP", entity="g", transaction_type="Buy", value=1.0, ann_date=dt.date(2023, 1, 1) + dt.timedelta(days=d)) for i, d in enumerate([0, 0, 30, 60, 91, 121, 152])]
    rows += rows[:40]  # delivered twice
    return rows, distinct_rows(make(spark, "shareholders", rows), "shareholders")


def once(rows):
    return list({r["id"]: r for r in rows}.values())


def test_holder_names_one_character_apart(trades):
    rows, frame = trades
    count, companies = Counter(), defaultdict(set)
    for r in once(rows):
        if name := " ".join(r["entity"].lower().split()):
            count[name] += 1
            companies[name].add(r["asx_code"])

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    want = {(a, b, count[a], count[b], len(companies[a] & companies[b])) for a, b in itertools.combinations(sorted(count), 2) if one_apart(a, b)}
    got = [tuple(r) for r in holder_names.holder_name_matches(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert ("acme pty", "bcme pty") in {r[:2] for r in got} and ("acem pty", "acme pty") not in {r[:2] for r in got}


def test_buying_campaigns(trades):
    rows, frame = trades
    bought = defaultdict(list)
    for r in once(rows):
        holder = r["entity"].strip().lower()
        if r["transaction_type"].strip().lower() == "buy" and holder and r["ann_date"]:
            value = r["value"]
            bought[r["asx_code"], holder].append((r["ann_date"], 0.0 if value is None or math.isnan(value) else value))
    want = {}
    for key, days in bought.items():
        run = []
        for day, value in [*sorted(days), (dt.date.max, 0.0)]:
            if run and (day - run[-1][0]).days > 30:
                want[(*key, run[0][0])] = (run[-1][0], len(run), pytest.approx(sum(v for _, v in run)))
                run = []
            run.append((day, value))
    got = buying_campaigns.holder_buying_campaigns(frame).collect()
    assert {(r.asx_code, r.holder, r.started): (r.ended, r.purchases, r.bought) for r in got} == want and len(got) == len(want)
    assert sorted(r.purchases for r in got if r.asx_code == "GAP") == [1, 2, 4]  # 30 days go on, 31 don't


def check_activity(got, rows, first, last):
    """Within 5% of the holders and 3% of the middle place, as sketches of this detail promise."""
    by_company = defaultdict(list)
    for r in once(rows):
        if r["ann_date"] and first <= r["ann_date"].replace(day=1) <= last:
            by_company[r["asx_code"]].append(r)
    assert {r.asx_code: r.trades for r in got} == {k: len(v) for k, v in by_company.items()}
    for r in got:
        holders = len({t["entity"] for t in by_company[r.asx_code]})
        assert abs(r.holders - holders) <= math.ceil(0.05 * holders)
        values = [t["value"] for t in by_company[r.asx_code] if t["value"] is not None and not math.isnan(t["value"])]
        if not values:
            assert r.typical_value is None
            continue
        for beyond in (sum(v < r.typical_value for v in values), sum(v > r.typical_value for v in values)):
            assert beyond <= 0.53 * len(values) + 1


def test_activity_from_summaries(spark, trades, sf001):
    rows, frame = trades
    span = dt.date(2022, 3, 1), dt.date(2024, 2, 1)
    check_activity(holder_activity.estimate_activity(holder_activity.monthly_summaries(frame), *span).collect(), rows, *span)
    real = [r.asDict() for r in spark.read.parquet(f"{sf001}/shareholders.parquet").collect()]
    check_activity(holder_activity.estimate_holder_activity_job(spark, sf001).collect(), real, *holder_activity.DEFAULT_SPAN)


def test_activity_needs_no_trades_after_the_summaries(spark, trades):
    summaries = holder_activity.monthly_summaries(trades[1])
    assert summaries.groupBy("asx_code", "month").count().where("count > 1").isEmpty()
    assert holder_activity.estimate_activity(summaries, dt.date(1990, 1, 1), dt.date(1990, 1, 1)).isEmpty()


def test_board_influence_equals_the_exact_scores(spark, sf001):
    made = [dict(id=1, asx_code="AAA", contact=" Ann "), dict(id=2, asx_code="AAA", contact="ann"), dict(id=3, asx_code="AAA", contact="Bob"),
            dict(id=4, asx_code="BBB", contact="bob"), dict(id=5, asx_code="CCC", contact="AAA"), dict(id=6, asx_code="DDD", contact=" \t")]
    made += [dict(id=10 + i, asx_code="BBB", contact=f"p{i}") for i in range(200)]
    for seats in (make(spark, "directors", made), spark.read.parquet(f"{sf001}/directors.parquet")):
        links = {(("person", r.contact.strip().lower()), ("company", r.asx_code)) for r in seats.collect() if r.contact.strip()}
        nodes = sorted({n for link in links for n in link})
        at = {n: i for i, n in enumerate(nodes)}
        joined = np.zeros((len(nodes), len(nodes)))
        for a, b in links:
            joined[at[a], at[b]] = joined[at[b], at[a]] = 1
        degree = joined.sum(0)
        exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * joined / degree, np.full(len(nodes), 0.15 / len(nodes)))
        got = {(r.kind, r.name): (r.links, r.score) for r in board_influence.board_influence(seats).collect()}
        assert got.keys() == at.keys()
        assert all(got[n] == (degree[i], pytest.approx(exact[i], rel=1e-5)) for n, i in at.items())
        assert sum(score for _, score in got.values()) == pytest.approx(1)
    assert board_influence.board_influence(make(spark, "directors", [])).isEmpty()


def test_similar_companies_finds_nearly_all_nearest(spark, sf001):
    got = similar_companies.similar_companies_job(spark, sf001).collect()
    latest = {}
    for r in spark.read.parquet(f"{sf001}/financials.parquet").where("ann_date is not null").collect():
        if r.asx_code not in latest or (r.ann_date, r.id) > (latest[r.asx_code].ann_date, latest[r.asx_code].id):
            latest[r.asx_code] = r
    codes = sorted(latest)
    points = np.nan_to_num(np.array([[latest[c][m] for m in FINANCIAL_MEASURES] for c in codes], float), nan=0, posinf=0, neginf=0)
    points = np.sign(points) * np.log10(1 + np.abs(points))
    distance = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2))
    np.fill_diagonal(distance, np.inf)
    fifth = np.sort(distance, axis=1)[:, 4]
    at = {c: i for i, c in enumerate(codes)}
    assert Counter((r.asx_code, r.rank) for r in got) == Counter((c, k) for c in codes for k in range(1, 6))
    assert len({(r.asx_code, r.peer_code) for r in got}) == len(got)
    assert all(r.distance == pytest.approx(distance[at[r.asx_code], at[r.peer_code]]) for r in got)
    ordered = sorted(got, key=lambda r: (r.asx_code, r.rank))
    assert all(a.asx_code != b.asx_code or (a.distance, a.peer_code) <= (b.distance, b.peer_code) for a, b in zip(ordered, ordered[1:]))
    assert sum(r.distance <= fifth[at[r.asx_code]] + 1e-9 for r in got) >= 0.95 * len(got)


def test_similar_companies_with_equal_or_few_reports(spark):
    day = dt.date(2024, 1, 1)
    rows = [dict(id=i, asx_code=f"C{i:03d}", ann_date=day, debt=None if i % 2 else NAN) for i in range(1, 301)]  # all alike
    got = similar_companies.similar_companies(make(spark, "financials", rows)).collect()
    assert len(got) == 5 * 300 and all(r.distance == 0 and r.peer_code != r.asx_code for r in got)
    three = similar_companies.similar_companies(make(spark, "financials", rows[:3])).collect()
    assert {(r.asx_code, r.rank, r.peer_code) for r in three} == {("C001", 1, "C002"), ("C001", 2, "C003"), ("C002", 1, "C001"), ("C002", 2, "C003"), ("C003", 1, "C001"), ("C003", 2, "C002")}
    assert similar_companies.similar_companies(make(spark, "financials", rows[:1])).isEmpty()
    assert similar_companies.similar_companies(make(spark, "financials", [])).isEmpty()


def test_breakdown_of_raises(spark, sf001):
    made = [dict(raise_type=" Placement", amount=5.0, date="2024-01-31", priority_commodities=(["Gold", "gold ", "", None, "Tin"],)),
            dict(raise_type="", amount=NAN, date=None, priority_commodities=(None,)), dict(raise_type="placement", amount=2.0, date="2024-01-01", priority_commodities=None),
            dict(raise_type=None, amount=None, date="2023-12-31", priority_commodities=(["TIN"],))]
    for raises in (make(spark, "capital_raises", made), spark.read.parquet(f"{sf001}/capital_raises.parquet"), make(spark, "capital_raises", [])):
        want = defaultdict(lambda: [0, 0.0])
        want[None, None, None]
        for r in raises.collect():
            kind = (r.raise_type or "").strip().lower() or "unknown"
            month = f"{r.date:%Y-%m}" if r.date else "unknown"
            listed = (r.priority_commodities.commodities if r.priority_commodities else None) or []
            names = {n.strip().lower() for n in listed if n and n.strip()} or {"unknown"}
            amount = 0.0 if r.amount is None or math.isnan(r.amount) else r.amount
            for key in itertools.product((kind, None), (*names, None), (month, None)):
                want[key][0] += 1
                want[key][1] += amount
        got = {(r.raise_type, r.commodity, r.month): [r.raises, r.amount] for r in capital_raises.capital_raised_breakdown(raises).collect()}
        assert got == {k: [n, pytest.approx(amount)] for k, (n, amount) in want.items()}
