"""News cards: validation before saving, paragraph text, positions, and card list edits.

A card is (id, order, category, date, title, paragraphs, link); `paragraphs` holds the
card's paragraphs joined with `#`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.columns import NOT_SPACE, blank
from lodestone.operators.edits import Edited, apply_edits
from lodestone.operators.maintenance import (
    Applied,
    append_rows,
    delete_rows,
    renumber_positions,
    sync_snapshot,
    update_rows,
)
from lodestone.operators.reshape import join_paragraphs, split_paragraphs
from lodestone.session import fresh_output_dir
from lodestone.sources.tables import scan_table

# Scheme, optional user, host (a name or a bracketed IPv6 address), optional port, the rest.
WEB_URL = r"(?is)^\s*https?://([^\s/?#@]*@)?([^\s/?#@:\[\]<>^|\\]+|\[[0-9a-f:.]+\])(:[0-9]*)?([/?#].*)?\s*$"


def link_is_web_url(link: Column) -> Column:
    """An absolute URL with an http or https scheme (any case) and a host; surrounding white space
    is ignored. Hosts may hold any letters and underscores, as browsers accept them."""
    return F.coalesce(link.rlike(WEB_URL), F.lit(False))


def failed_checks() -> Column:
    """The names of the checks that a card fails: blank category, date or title; a link that is
    blank or not an http(s) URL; missing paragraphs; a blank paragraph among them."""
    pieces = F.split(F.col("paragraphs"), "#", -1)
    checks = [
        ("category", blank(F.col("category"))),
        ("date", blank(F.col("date"))),
        ("title", blank(F.col("title"))),
        ("link", blank(F.col("link")) | ~link_is_web_url(F.col("link"))),
        ("paragraphs", F.col("paragraphs").isNull()),
        (
            "paragraph",
            F.col("paragraphs").isNotNull() & F.exists(pieces, lambda p: ~p.rlike(NOT_SPACE)),
        ),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def card_errors(cards: DataFrame) -> DataFrame:
    """(id, field) for every check a card fails, each field at most once."""
    return cards.select("id", F.explode(failed_checks()).alias("field"))


def without_invalid(cards: DataFrame) -> DataFrame:
    """The cards whose id no invalid card has, found in one pass over them. Cards without an id
    can't be told apart by it and all stay."""
    invalid = F.max(F.col("_invalid")).over(Window.partitionBy("id"))
    judged = cards.withColumn("_invalid", F.size(failed_checks()) > 0).withColumn("_invalid", invalid)
    return judged.where(F.col("id").isNull() | ~F.col("_invalid")).drop("_invalid")


def validate_news_cards(cards: DataFrame) -> DataFrame:
    return card_errors(cards)


def split_news_paragraphs(cards: DataFrame) -> DataFrame:
    return split_paragraphs(cards, "id", "paragraphs")


def join_news_paragraphs(rows: DataFrame) -> DataFrame:
    return join_paragraphs(rows, "id")


def renumber_card_positions(cards: DataFrame) -> DataFrame:
    return renumber_positions(cards, "order", "id")


def append_news_cards(existing: DataFrame, batch: DataFrame, position: str, all_or_nothing: bool = True) -> DataFrame:
    """Adds a batch of cards (without ids) under fresh increasing ids in batch order, then
    renumbers every card. With `all_or_nothing`, one invalid card leaves the table as it
    was; otherwise only the valid cards are added."""
    with_ids = batch.withColumn("id", F.col(position))
    if all_or_nothing:
        if not card_errors(with_ids).isEmpty():
            return existing
        accepted = batch
    else:
        accepted = without_invalid(with_ids).drop("id")
    return renumber_card_positions(append_rows(existing, accepted, position))


def update_card_positions(cards: DataFrame, changes: DataFrame) -> Applied:
    """Applies (id, order) changes: null ids are skipped, unknown ids are reported, repeated
    ids reject the list; no renumbering."""
    return update_rows(cards, changes, ["id"], ["order"])


def delete_news_cards(cards: DataFrame, ids: DataFrame) -> DataFrame:
    return delete_rows(cards, ids, "id")


def sync_news_cards(stored: DataFrame, edited: DataFrame, position: str) -> DataFrame:
    return sync_snapshot(stored, edited, position, "id")


CARD_FIELDS = ["category", "date", "title", "paragraphs", "link"]


def edit_news_cards(cards: DataFrame, edits: DataFrame) -> Edited:
    """Field edits (card_id, fields; null: not sent) applied to the cards, which are then
    renumbered by (order, id). An edit that would blank a field, a paragraph or the link's host is
    refused as a whole."""
    sent = {f: F.col(f).isNotNull() for f in CARD_FIELDS}
    checks = {f: sent[f] & blank(f) for f in ("category", "date", "title")}
    checks["link"] = sent["link"] & ~link_is_web_url(F.col("link"))
    checks["paragraph"] = F.exists(F.split("paragraphs", "#", -1), lambda p: ~p.rlike(NOT_SPACE))
    edited = apply_edits(cards, edits, "card_id", CARD_FIELDS, checks)
    return Edited(renumber_card_positions(edited.table.drop("edit_count")), edited.rejected, edited.unknown)


def edit_news_cards_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the edited cards, the refused edits with reasons and the edits of unknown cards."""
    edited = edit_news_cards(scan_table(spark, root, "news_cards"), scan_table(spark, root, "card_edits"))
    out = fresh_output_dir(spark, "card_edits")
    edited.rejected.write.parquet(f"{out}/rejected")
    edited.unknown.write.parquet(f"{out}/unknown")
    edited.table.write.parquet(f"{out}/cards")
    return spark.read.parquet(f"{out}/cards")
