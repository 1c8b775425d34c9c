"""Leads that became accounts, and the news that subscribers get. All people below are made up."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pandas as pd

from lodestone.plans.digest import news_items, subscriber_digest
from lodestone.plans.leads import LEAD_CONVERSION_SQL, lead_conversion
from tests.conftest import assert_same_rows, make

DAY = dt.datetime(2025, 3, 1, 12)


def test_leads_become_accounts(spark):
    hours = lambda n: DAY + dt.timedelta(hours=n)
    signups = [
        (1, "ann@x.test", hours(47)), (2, " ANN@x.test ", hours(90)), (3, "bob@x.test", hours(-1)), (4, "cy@x.test", None),
        (5, "", hours(1)), (6, None, hours(1)), (7, "dee@x.test", hours(48)), (8, "dee@x.test", hours(48)), (9, "eve@x.test", DAY),
    ]
    leads = [(i, e, DAY) for i, e in enumerate(["Ann@X.test\t", "bob@x.test", "cy@x.test", "", None, "dee@x.test", "eve@x.test", "new@x.test", "ann@x.test"])]
    tables = {
        "leads": spark.createDataFrame(leads, "lead_id long, email string, submitted_at timestamp"),
        "signups": spark.createDataFrame(signups, "id long, email string, submitted_at timestamp"),
        "subscribers": spark.createDataFrame([(1,), (3,), (3,), (8,)], "id long"),
    }
    got = lead_conversion(tables["leads"], tables["signups"], tables["subscribers"])
    assert {r.lead_id: tuple(r)[1:] for r in got.collect()} == {
        0: ("converted", 1, 1, True), 1: ("known", 3, None, True), 2: ("converted", 4, None, False), 3: ("open", None, None, False),
        4: ("open", None, None, False), 5: ("converted", 7, 2, False), 6: ("converted", 9, 0, False), 7: ("open", None, None, False),
        8: ("converted", 1, 1, True),
    }
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table.toPandas())
    assert_same_rows(got, pd.DataFrame(con.execute(LEAD_CONVERSION_SQL).fetchall(), columns=got.columns, dtype=object), ["lead_id"])


def test_digest_equals_a_plain_search(spark):
    rng = random.Random(3)
    names = ["Gold", "gold ", "Tin", "ZINC", "zinc", "Iron", "", None]
    day = lambda: rng.choice([None, *(dt.date(2025, 1, d) for d in range(1, 9))])
    projects = [{"id": i, "asx_code": f"C{i % 7}", "commodity": rng.choice(names), "activity_date_per_day": day()} for i in range(150)]
    raises = [{"id": i, "asx_code": f"C{i % 5}", "priority_commodities": rng.choice([None, (rng.choices(names, k=3),)]), "date": day()} for i in range(80)]
    signups = [(i, rng.choice([None, [], rng.choices(names, k=2), rng.choices(names, k=4)])) for i in range(40)]
    paying = range(0, 40, 2)

    clean = lambda found: {n.strip().lower() for n in found or [] if n and n.strip()}
    items = [("activity", p["id"], p["asx_code"], p["activity_date_per_day"], clean([p["commodity"]])) for p in projects]
    items += [("raise", r["id"], r["asx_code"], r["date"], clean((r["priority_commodities"] or [None])[0])) for r in raises]
    want = set()
    for account, follows in signups:
        if account in paying:
            mine = [i for i in items if i[3] and i[4] & clean(follows)]
            mine.sort(key=lambda i: (-i[3].toordinal(), i[0], -i[1]))
            want |= {(account, rank, *i[:4]) for rank, i in enumerate(mine[:10], 1)}
    news = news_items(make(spark, "projects", projects + projects[:9]), make(spark, "capital_raises", raises))
    subscribers = spark.createDataFrame([(i,) for i in paying], "id long")
    got = subscriber_digest(subscribers, spark.createDataFrame(signups, "id long, commodities array<string>"), news).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
