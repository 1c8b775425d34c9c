"""Partial edits, the site menu, feeds, CSV text and links on small rows, odd ones included.
All names, accounts, cards and addresses are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from lodestone.operators import reshape
from lodestone.operators.joins import entitlements
from lodestone.operators.quality import collect_errors, rule_checks
from lodestone.plans import accounts, cash, news_cards, pages, shareholders, site_menu
from lodestone.sources import csv_export
from lodestone.sources.tables import scan_table
from tests.conftest import assert_same_rows, duckdb_query, make


def test_account_edits(spark):
    people = make(spark, "signups", [{"id": i, "username": f"user{i}", "first_name": "Ann", "commodities": ["Gold"], "tier_level": 2} for i in (1, 2, 3)])
    edits = make(spark, "account_edits", [
        {"edit_id": 1, "account_id": 1, "username": "first", "tier_level": 1},
        {"edit_id": 5, "account_id": 1, "username": "last", "commodities": []},
        {"edit_id": 3, "account_id": 1, "username": "middle"},
        {"edit_id": 4, "account_id": 2, "username": "good name", "tier_level": 3},
        {"edit_id": 6, "account_id": 2, "username": " \t"},
        {"edit_id": 7, "account_id": 2, "first_name": "é" * 30},
        {"edit_id": 8, "account_id": 2, "first_name": "é" * 31},
        {"edit_id": 9, "account_id": 9, "username": "nobody"},
    ])
    edited = accounts.apply_account_edits(people, edits)
    got = {r.id: (r.username, r.first_name, r.commodities, r.tier_level, r.edit_count) for r in edited.table.collect()}
    assert got == {1: ("last", "Ann", [], 1, 3), 2: ("user2", "é" * 30, ["Gold"], 0, 1), 3: ("user3", "Ann", ["Gold"], 0, 0)}
    assert {(r.edit_id, *r.reasons) for r in edited.rejected.collect()} == {(4, "tier_level"), (6, "username"), (8, "first_name")}
    assert [r.edit_id for r in edited.unknown.collect()] == [9]


def test_card_edits(spark):
    cards = make(spark, "news_cards", [{"id": i, "order": o, "title": f"t{i}", "paragraphs": "a#b", "link": "http://x.y/"} for i, o in ((1, 5), (2, 5), (3, 0))])
    edits = make(spark, "card_edits", [
        {"edit_id": 1, "card_id": 1, "title": " kept as sent "}, {"edit_id": 2, "card_id": 1, "paragraphs": "a# #b"},
        {"edit_id": 3, "card_id": 2, "link": "HTTPS://my_site.test/a"}, {"edit_id": 4, "card_id": 2, "link": "/relative"}, {"edit_id": 5, "card_id": 7, "title": "x"},
    ])
    edited = news_cards.edit_news_cards(cards, edits)
    got = {r.id: (r.order, r.title, r.paragraphs, r.link) for r in edited.table.collect()}
    assert got == {3: (0, "t3", "a#b", "http://x.y/"), 1: (1, " kept as sent ", "a#b", "http://x.y/"), 2: (2, "t2", "a#b", "HTTPS://my_site.test/a")}
    assert sorted(r.edit_id for r in edited.rejected.collect()) == [2, 4]
    assert [r.edit_id for r in edited.unknown.collect()] == [5]



def test_batches_of_cards_are_judged_in_one_pass(spark):
    good = {"category": "c", "date": "d", "paragraphs": "a#b", "link": "http://x.y/"}
    existing = make(spark, "news_cards", [{"id": i, "order": 1, "title": f"old{i}", **good} for i in (4, 8)])
    titles = [(1, "b"), (0, "a"), (2, " "), (3, "twin"), (3, None), (5, "same"), (5, "same"), (None, "no place"), (None, "")]
    batch = make(spark, "news_cards", [{"order": 0, "title": title, **good} for _, title in titles])
    batch = batch.withColumn("place", F.element_at(F.array(*[F.lit(p).cast("long") for p, _ in titles]), F.col("id").cast("int"))).drop("id")
    plan = news_cards.without_invalid(batch.withColumn("id", F.col("place")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1
    added = news_cards.append_news_cards(existing, batch, "place", all_or_nothing=False).orderBy("order").collect()
    # A place that an invalid card shares is refused; cards without a place all stay, and come first.
    assert sorted(r.title for r in added[:2]) == ["", "no place"]
    assert [(r.id, r.title) for r in added[2:]] == [(11, "a"), (12, "b"), (13, "same"), (14, "same"), (4, "old4"), (8, "old8")]
    assert news_cards.append_news_cards(existing, batch, "place").count() == 2
    assert news_cards.append_news_cards(existing, batch.where("place < 2"), "place").count() == 4


def test_links(spark):
    good = ["http://my_site.com/a", "https://münchen.example", " HTTP://a.b/ c ", "http://u:p@h:80/x", "http://[::1]/", "https://a?b"]
    bad = ["/a", "ftp://a.b/", "http://", "http:///a", "https://?x", "www.a.b", "", None, "http://a b/", "http://:80/"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "link string").select(news_cards.link_is_web_url(F.col("link"))).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)


def test_menu_access(spark):
    entry = '{"accessLevel": %s, "text": "T", "link": "/t", "showing": %s}'
    texts = [("tab1", entry % (-1, "true")), ("tab2", entry % (1, "true")), ("graph1", entry % (0, "true")), ("tab3", entry % (0, "false")),
             ("tab4", entry % ('"0"', "true")), ("tab5", "{broken"), ("tab6", "[1]"), ("tab7", '{"text": "T"}'), ("Tab8", entry % (0, "true")), ("graph2", entry % (2, "true"))]
    whole = entry % (0, "true")  # followed by something else, it is no menu entry
    texts += [("tab8", f"{whole} oops"), ("tab9", f"{whole} {whole}"), ("tab10", f"{whole}, {whole}"), ("tab11", f"{whole}] {{}}"), ("tab12", ""), ("tab13", None), ("graph3", f" {whole}\n")]
    content = make(spark, "editable_content", [{"component": "Navbar", "section": s, "text_value": t} for s, t in texts])
    menu = site_menu.decoded_menu(content)
    people = spark.createDataFrame([(10, 0), (11, 1), (12, 2), (13, None)], "id long, tier_level int")
    got = {}
    for r in site_menu.menu_access(menu, people).collect():
        got.setdefault(r.account_id, set()).add(r.section)
    assert got == {10: {"tab1"}, 11: {"tab1", "tab2", "graph1", "graph3"}, 12: {"tab1", "tab2", "graph1", "graph2", "graph3"}, 13: {"tab1"}}
    assert {r.section for r in menu.where("entry IS NULL").collect()} == {f"tab{i}" for i in range(4, 14)}


def test_entries_without_a_level_are_hidden(spark):
    menu = spark.createDataFrame([("a", 0), ("b", None)], "section string, access_level int")
    assert [r.section for r in entitlements(spark.createDataFrame([(1, 5)], "id long, tier_level int"), menu).collect()] == ["a"]


def test_commodity_text_of_other_shapes_is_null(spark):
    texts = ['{"commodities": ["A", "", "A"]}', '{"commodities": []}', "[1, 2]", '"Gold"', "{}", "{bad", '{"commodities": [1]}', '{"commodities": "A"}', '{"commodities": ["A"]} x', None]
    rows = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r.c and r.c.commodities for r in reshape.decode_commodity_list(rows, "c").collect()]
    assert got == [["A", "", "A"], []] + [None] * 8


def test_section_numbers_that_fit_no_record_fail(spark):
    kv = spark.createDataFrame([(1, "c", "name99999999999", "x")], "id long, component string, section string, text_value string")
    with pytest.raises(Exception, match="CAST|overflow|99999999999"):
        reshape.pivot_numbered(kv, ["name"]).collect()


ITEM = "<rss version='2.0'><channel><item><title>t</title><pubDate>%s</pubDate></item></channel></rss>"


def test_csv_keeps_text(spark, tmp_path):
    texts = [" Ann ", 'say "hi", ok', "two\nlines", "back\\slash", "\tx", "é, ü"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, name string")
    csv_export.export_csv(df, [("Id", "id"), ("Name", "name")], str(tmp_path / "out"))
    got = {int(r.Id): r.Name for r in csv_export.read_csv_export(spark, str(tmp_path / "out")).collect()}
    assert got == dict(enumerate(texts))
    records = {r.record_no: r.record for r in csv_export.csv_records(df, "id", ["name"], ["Name"]).collect()}
    assert records == {0: "Name"} | {i + 1: '"' + t.replace('"', '""') + '"' for i, t in enumerate(texts)}


def test_cash_runway_equals_its_reference(spark, sf001):
    assert_same_rows(cash.cash_runway_job(spark, sf001), duckdb_query(sf001, cash.CASH_RUNWAY_SQL), ["asx_code"])


def test_growth_ends_at_the_active_subscribers(spark, sf001):
    last = accounts.subscription_growth_job(spark, sf001).orderBy(F.desc("month")).first()
    assert last.active == accounts.active_subscribers_job(spark, sf001).count()


def test_holder_spellings_are_joined(spark):
    rows = [(" Acme ", "Buy", 5), ("ACME", " buy", 2), ("acme", "SELL", 4), ("acme", "Hold", 9), (" ", "Buy", 1), ("acme", "Buy", None)]
    trades = make(spark, "shareholders", [{"asx_code": "AAA", "entity": e, "transaction_type": t, "value": v} for e, t, v in rows])
    assert [tuple(r) for r in shareholders.holder_net_positions(trades).collect()] == [("AAA", "acme", 7, 4, 3, 4, None)]


def test_csv_pages_hold_every_record_once(spark):
    trades = make(spark, "shareholders", [dict(id=i, asx_code="A,B", entity=f'line\nbreak "{i}"', value=-1234.5) for i in [*range(1, 24), 3, 3]])
    pages = {r.page: r.csv for r in csv_export.csv_pages(shareholders.csv_rows(trades), shareholders.CSV_HEADER).collect()}
    assert sorted(pages) == [1, 2, 3]
    for page, text in pages.items():
        rows = list(csv.reader(io.StringIO(text)))
        ids = range(10 * page - 9, min(10 * page, 23) + 1)
        assert rows == [shareholders.CSV_HEADER, *(["A,B", "", f'line\nbreak "{i}"', "$-1,235", "", "", ""] for i in ids)]
    assert csv_export.csv_pages(shareholders.csv_rows(trades.limit(0)), shareholders.CSV_HEADER).isEmpty()


def test_csv_rows_are_shuffled_once(spark):
    ids = [None, None, *range(-300, 900, 3), *range(0, 900, 9)]
    trades = make(spark, "shareholders", [dict(id=i, entity=f"e{i}") for i in ids]).repartition(7)
    plan = shareholders.table_in_ranges(trades)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning(id") == 1 and "hashpartitioning(id" not in plan
    rows = shareholders.csv_rows(trades).where("record_no > 0").orderBy("record_no").collect()
    assert [r.record_no for r in rows] == list(range(1, 402))
    assert [r.record.split(",")[2] for r in rows] == [f'"e{i}"' for i in [None, *range(-300, 900, 3)]]


def test_account_rules(spark):
    # Made-up accounts; each text says what is wrong with it.
    long = "é" * 21
    rows = [dict(id=1, email="a", username="u", tier_level=2), dict(id=2, email=" \t", username=None, tier_level=3), dict(id=3, email=None, username=" " * 101, tier_level=None),
            dict(id=4, email="a", username="é" * 100, phone_number=long, first_name="x" * 30, last_name="x" * 31, country="x" * 101, state=" " * 101, tier_level=-1)]
    got = {r.id: [tuple(e) for e in r.errors] for r in accounts.validate_accounts(make(spark, "signups", rows)).collect()}
    assert got == {
        1: [], 2: [("email", "required"), ("username", "required"), ("tier_level", "choice")],
        3: [("email", "required"), ("username", "required"), ("username", "max_length")],
        4: [("phone_number", "max_length"), ("last_name", "max_length"), ("country", "max_length"), ("state", "max_length"), ("tier_level", "choice")],
    }
    edits = make(spark, "account_edits", [dict(edit_id=1), dict(edit_id=2, username=""), dict(edit_id=3, username="u", tier_level=9)])
    got = {r.edit_id: [tuple(e) for e in r.errors] for r in accounts.validate_accounts(edits, partial=True).collect()}
    assert got == {1: [], 2: [("username", "required")], 3: [("tier_level", "choice")]}


def test_type_rule(spark):
    rows = spark.createDataFrame([("1.5",), ("x",), (None,), ("2024-01-01",)], "amount string")
    checked = rows.withColumn("errors", collect_errors(rule_checks(rows.columns, [("amount", "type", "double"), ("other", "required", None)]))).collect()
    assert [[e.rule for e in r.errors] for r in checked] == [[], ["type"], [], ["type"]]


def test_all_invalid_accounts_are_returned(spark, sf001):
    got = {(r.table_name, r.id): r.errors for r in accounts.validate_accounts_job(spark, sf001).collect()}
    want = {}
    for table, key in (("signups", "id"), ("account_edits", "edit_id")):
        checked = accounts.validate_accounts(scan_table(spark, sf001, table), partial=table == "account_edits").collect()
        want |= {(table, r[key]): r.errors for r in checked if r.errors}
    assert got == want and want
