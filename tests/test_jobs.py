"""Account, ingest, record and feed jobs checked against brute-force Python versions, exact
round trips and hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lodestone.plans import accounts, ingest, news_cards, records
from lodestone.sources.tables import distinct_rows, scan_table
from tests.conftest import make


def admit_one_at_a_time(requests):
    emails, users, out = set(), set(), {}
    for rid, email, user in sorted(requests):
        if not email or not user:
            out[rid] = "required"
        elif email in emails:
            out[rid] = "email_taken"
        elif user in users:
            out[rid] = "username_taken"
        else:
            emails.add(email)
            users.add(user)
            out[rid] = None
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_admit_signups_equals_one_at_a_time(spark, seed):
    rnd = random.Random(seed)
    # Made-up registration requests with heavy reuse of emails and usernames.
    reqs = [(i, rnd.choice(["a@x.io", "b@x.io", "c@x.io", "d@x.io", "", None, "A@x.io"]),
             rnd.choice(["ann", "bob", "cat", "dan", "eve", "", None])) for i in range(1, 301)]
    rnd.shuffle(reqs)
    df = make(spark, "signups", [dict(id=i, email=e, username=u, tier_level=2, commodities=[]) for i, e, u in reqs])
    got = {r.id: (r.accepted, r.reason, r.tier_level) for r in accounts.admit_signups(df).collect()}
    want = admit_one_at_a_time(reqs)
    assert {k: v[1] for k, v in got.items()} == want
    assert all((v[0], v[2]) == ((True, 0) if v[1] is None else (False, None)) for v in got.values())


def test_admit_signups_long_chain(spark):
    # A chain where each acceptance frees the next request: ids descend along the chain.
    reqs = [(100 - i, f"e{i // 2}@x.io" if i % 2 == 0 else f"e{(i + 1) // 2}@x.io", f"u{(i + 1) // 2}") for i in range(40)]
    df = make(spark, "signups", [dict(id=i, email=e, username=u, commodities=[], tier_level=0) for i, e, u in reqs])
    got = {r.id: r.reason for r in accounts.admit_signups(df).collect()}
    assert got == admit_one_at_a_time(reqs)


def test_subscription_tiers_rules(spark):
    # Made-up accounts and webhook events for the test.
    signups = make(spark, "signups", [dict(id=1, email="a@x.io"), dict(id=2, email="b@x.io"), dict(id=3, email="b@x.io"),
                                      dict(id=4, email="A@x.io"), dict(id=5, email=None)])
    customers = spark.createDataFrame([("cus_1", "a@x.io"), ("cus_2", None), ("cus_4", "A@x.io")],
                                      "customer_id string, email string")
    events = make(spark, "billing_events", [
        dict(seq=1, type="checkout.session.completed", customer_email="a@x.io"),
        dict(seq=5, type="customer.subscription.deleted", customer_id="cus_1"),
        dict(seq=3, type="checkout.session.completed", customer_email="a@x.io"),
        dict(seq=2, type="checkout.session.completed", customer_email="b@x.io"),
        dict(seq=4, type="checkout.session.completed", customer_email="A@x.io"),
        dict(seq=6, type="customer.subscription.deleted", customer_id="cus_2"),
        dict(seq=7, type="customer.subscription.deleted", customer_id="cus_9"),
        dict(seq=8, type="invoice.paid", customer_email="A@x.io"),
        dict(seq=4, type="checkout.session.completed", customer_email="A@x.io")])
    got = {r.id: r.tier_level for r in accounts.subscription_tiers(signups, events, customers).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 1, 5: 0}
    assert [r.id for r in accounts.active_subscribers(accounts.subscription_tiers(signups, events, customers)).collect()] == [4]


def test_entitlements(spark):
    tiers = spark.createDataFrame([(1, 0), (2, 1), (3, None), (4, 2)], "id long, tier_level int")
    menu = spark.createDataFrame([("tab0", -1), ("tab4", 0), ("graph0", 1)], "section string, access_level int")
    got = sorted(tuple(r) for r in accounts.account_entitlements(tiers, menu).collect())
    assert got == [(1, "tab0"), (1, "tab4"), (2, "graph0"), (2, "tab0"), (2, "tab4"), (3, "tab0"), (3, "tab4"),
                   (4, "graph0"), (4, "tab0"), (4, "tab4")]


def test_validate_signups(spark):
    df = make(spark, "signups", [dict(phone_number="+61412345678", commodities=["Gold"]),
                                 dict(phone_number="0412 345 678", commodities=[]),
                                 dict(phone_number="0412345678\n", commodities=[]),
                                 dict(phone_number="04123456789", commodities=["Gold", "Gold"]),
                                 dict(phone_number="04123456789", commodities=["Gold", ""]),
                                 dict(phone_number=None, commodities=["", ""])])
    got = [(r.valid, r.error) for r in accounts.validate_signups(df).orderBy("id").collect()]
    assert got == [(True, None), (False, "phone"), (False, "phone"), (False, "commodities"), (False, "commodities"),
                   (False, "phone")]


def test_child_validation_and_quarantine(spark):
    codes = spark.createDataFrame([("ABC",)], "asx_code string")
    rows = make(spark, "directors", [dict(asx_code="ABC", contact="Ann"), dict(asx_code="  ", contact=" "),
                                     dict(asx_code="ABCDEFG", contact="x" * 256), dict(asx_code="abc", contact="Bo")])
    got = {r.id: [(e.field, e.rule) for e in r.errors] for r in ingest.validate_child("directors", rows, codes).collect()}
    assert got[1] == []
    assert got[2] == [("asx_code", "required"), ("contact", "required")]
    assert got[3] == [("asx_code", "max_length"), ("asx_code", "unknown_company"), ("contact", "max_length")]
    assert got[4] == [("asx_code", "unknown_company")]


def test_ingest_accepted_plus_rejected_is_distinct_input(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    quarantine = ingest.ingest_company_tables(spark, sf001, out)
    for table in ("shareholders", "market_data", "projects"):
        accepted = spark.read.parquet(f"{out}/{table}/status=accepted").count()
        rejected = quarantine.where(F.col("table_name") == table).count()
        assert accepted + rejected == distinct_rows(scan_table(spark, sf001, table), table).count()


def test_validate_companies(spark):
    df = spark.createDataFrame([("ABC", "A Ltd"), ("ABC", "A2 Ltd"), ("", "B"), ("TOOLONG", " "), ("XYZ", "é" * 255)],
                               "asx_code string, company_name string")
    got = sorted((r.asx_code, tuple((e.field, e.rule) for e in r.errors)) for r in ingest.validate_companies(df).collect())
    assert got == [("", (("asx_code", "required"),)), ("ABC", (("asx_code", "duplicate"),)),
                   ("ABC", (("asx_code", "duplicate"),)), ("TOOLONG", (("asx_code", "max_length"), ("company_name", "required"))),
                   ("XYZ", ())]


def test_json_records_round_trip(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/json"
    back = records.export_json_records(spark, sf001, "shareholders", out)
    want = distinct_rows(scan_table(spark, sf001, "shareholders"), "shareholders")

    def rows(df):
        return sorted(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())

    assert rows(back) == rows(want)
    text = spark.read.text(out).first().value
    assert '"value":' in text and "null" in spark.read.text(out).where("value LIKE '%null%'").first().value


def test_raise_payloads(spark):
    payloads = spark.createDataFrame([
        ('[{"id": 1, "asx_code": "A", "amount": "12abc", "date": "2024-01-02", "price": null},'
         ' {"id": 2, "asx_code": "A", "amount": "NaN", "date": null, "price": "1,5"}]',),
        ('{"id": 3, "asx_code": "B", "amount": "7", "raise_type": "Placement"}',), ("42",), ('"none"',), ("{bad",)],
        "payload string")
    got = sorted((tuple(r) for r in records.raise_records(payloads).select("id", "amount", "date", "price").collect()),
                 key=lambda r: r[0])
    assert got == [(1, 12.0, dt.date(2024, 1, 2), None), (2, None, None, 1.0), (3, 7.0, None, None)]


# Made-up feed payloads for the test.
RSS = ('<?xml version="1.0"?><rss version="2.0"><channel><title>t</title>'
       '<item><title>One</title><link>http://x/1</link><description><![CDATA[<b>bold</b> &amp;]]></description>'
       '<pubDate>Sun, 02 Mar 2025 10:00:00 GMT</pubDate></item>'
       '<item><title>Two</title><pubDate>not a date</pubDate></item></channel></rss>')


def test_news_card_validation(spark):
    cards = spark.createDataFrame([
        (1, "News", "March 1", "Title", "p1#p2", "https://x.org/a"),
        (2, " ", None, "T", "p1##p3", "ftp://x.org"),
        (3, "N", "D", "T", None, "not a url"),
        (4, "N", "D", "T", "ok", "HTTP://X.ORG")],
        "id long, category string, date string, title string, paragraphs string, link string")
    got = sorted(tuple(r) for r in news_cards.validate_news_cards(cards).collect())
    assert got == [(2, "category"), (2, "date"), (2, "link"), (2, "paragraph"), (3, "link"), (3, "paragraphs")]


def test_admit_signups_on_real_tables_equals_one_at_a_time(spark, sf001):
    import pyarrow.parquet as pq

    from tests.conftest import odd_root

    for root in [sf001] + ([odd_root()] if odd_root() else []):
        rows = pq.read_table(f"{root}/signups.parquet", columns=["id", "email", "username"]).to_pylist()
        want = admit_one_at_a_time([(r["id"], r["email"], r["username"]) for r in rows])
        got = {r.id: r.reason for r in accounts.admit_signups(scan_table(spark, root, "signups")).collect()}
        assert got == want, root


def test_approximate_pay_median_lies_near_the_middle(spark, sf001):
    import pyarrow.parquet as pq

    from lodestone.plans import directors
    from tests.conftest import odd_root

    for root in [sf001] + ([odd_root()] if odd_root() else []):
        got = directors.approx_director_pay_median_job(spark, root).first()
        data = pq.read_table(f"{root}/directors.parquet").to_pydict()
        for column, value in (("base_remuneration", got.median_base), ("total_remuneration", got.median_total)):
            vals = sorted(v for v in data[column] if v is not None and v == v and v > 0)
            n = len(vals)
            if n == 0:
                assert value == 0
                continue
            places = [i + 1 for i, v in enumerate(vals) if v == value]
            assert places and any(abs(p - n / 2) <= 0.01 * n for p in places), (root, column)


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    import math

    from lodestone.plans import shareholders
    from tests.conftest import odd_root

    for root in [sf001] + ([odd_root()] if odd_root() else []):
        approx = shareholders.approx_shareholder_kpis_job(spark, root).first()
        exact = shareholders.shareholder_kpis_job(spark, root).first()
        for c in ("asx_count", "entity_count", "area_count"):
            assert abs(approx[c] - exact[c]) <= math.ceil(0.05 * exact[c]), (root, c, approx[c], exact[c])
