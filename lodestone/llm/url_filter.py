"""Blocking web addresses: stated rules first, a trained classifier for the rest.

A rule names a host and the start of a path; it holds for the host's subdomains too, and the
longest rule that fits decides. Addresses without a rule are judged by logistic regression on
hashed character n-grams of host and path, learned from a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.tables import lower_ascii, read_table

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 14

# (verdict, host, path); a host fits itself and its subdomains.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

# Invented addresses in the manner of advertising, betting, adult, pharmacy and link-farm sites.
BLOCKED = """
ads-track.example/click cdn.adserver.example/banner/7 track.click-ads.example/r popup-ads.example/en/1
free-bets.example/en/12 casino-win.example/slots www.casino-royal.example/de/4 bet-now.example/odds poker-bonus.example/join
adult-x.example/video m.adult-cams.example/en/9 xxx-tube.example/7 sex-chat.example/live hot-adult.example/fr/3
cheap-pills.example/buy blog.cheap-meds.example/en/5 viagra-pills.example/order diet-pills.example/offer
spam-farm.example/en/3 www.spam-links.example/de/8 link-farm.example/seo free-money.example/win win-prize.example/claim
cheap-loans.example/apply free-iphone.example/win replica-watches.example/buy crack-warez.example/download
"""
ALLOWED = """
news.example/en/2024/05/budget www.library.example/catalogue/81 blog.garden.example/en/31 docs.software.example/guide/install
university.example/de/studium museum.example/fr/expositions city-council.example/minutes/12 m.weather.example/es/forecast
recipes.example/en/bread www.history.example/article/7 forum.cycling.example/thread/99 shop.books.example/en/item/5
science.example/papers/2023/11 blog.travel.example/es/lima www.hospital.example/en/visitors radio.example/fr/emissions
open-data.example/sets/4 maps.example/de/berlin school.example/en/term-dates theatre.example/fr/2024
then.example/en/101 blog.tion.example/de/2040 m.other.example/fr/77 www.thand.example/es/310 string.example/en/9.html
"""


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The small training table: host, path, label (1: block)."""
    rows = [(*u.partition("/")[::2], label) for urls, label in ((BLOCKED, 1.0), (ALLOWED, 0.0)) for u in urls.split()]
    return spark.createDataFrame([(host, f"/{path}", label) for host, path, label in rows], "host string, path string, label double")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first `://` up to `/`, `?`, `#` or the end, A to Z in lower case. Path:
    from there up to `?`, `#` or the end. Both are empty for null and without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def _grams(host: Column, path: Column) -> Column:
    """All character n-grams of ^host and path$, each marked as one or the other."""
    def of(text: Column, mark: str) -> Column:
        return F.flatten(F.array(*[
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))),
            )
            for n in GRAM_SIZES
        ]))

    return F.array_distinct(F.concat(of(F.concat(F.lit("^"), host, F.lit("$")), "h:"), of(F.concat(path, F.lit("$")), "p:")))


def _features(urls: DataFrame) -> DataFrame:
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(urls.withColumn("grams", _grams(F.col("host"), F.col("path")))).drop("grams")


def fit(labelled: DataFrame) -> LogisticRegressionModel:
    """Learns from (host, path, label)."""
    return LogisticRegression(maxIter=50, regParam=0.01, predictionCol="blocked", probabilityCol="chance", rawPredictionCol="margin").fit(_features(labelled))


def _rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (text, verdict), or null."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in reversed(ordered):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_pages(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Judges the url of every row of `pages` (page_id, url; other columns are ignored).

    One row per row of `pages`: page_id, host, path, rule (the one that decided, else null),
    verdict (allow or block) and chance (the classifier's probability that the address is to be
    blocked). A url that is null or has no `://` has an empty host and path and is left to the
    classifier. An empty table gives no rows."""
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = fit(labelled).transform(_features(urls))
    found = judged.withColumn("found", _rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    guess = F.when(F.col("blocked") == 1, "block").otherwise("allow")
    return found.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", guess).alias("verdict"),
        F.element_at(F.from_json(F.to_json(F.struct("chance")), "chance struct<values:array<double>>")["chance"]["values"], 2).alias("chance"),
    )


def judge_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """`judge_pages` over the whole `pages` table, by the stated rules and labelled addresses."""
    return judge_pages(read_table(spark, root, "pages"), labelled_addresses(spark))
