"""How much the sources of each language differ in their words, and by which words.

Each task folds whole documents into stripes: for a term, the number of documents that have it and its
count in each source. Stripes of frequent terms so leave the task once, not once a document. When a
task holds many terms, it sends its stripes off and starts anew. The stripes of a term then meet in one
sorted run and are added up one after another, so no task holds more than one term's sum.

The divergence of two sources is the sum of (p - q)² / (p + q) over the kept terms, where p and q are a
term's shares of the sources' words. All shares are whole billionths, so results are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.tables import LOWER_BYTES, read_table, stored, text_parts

LEAST_DOCUMENTS = 10  # of its language that a kept term must be in
ADDED = 2  # to each count, so that no share is 0
TOP_TERMS = 10
HELD_TERMS = 200_000  # stripes in a task before it sends them off

_TERM = re.compile(rb"[a-z\x80-\xff]+")
_STRIPE = "lang string, term string, documents bigint, sources array<string>, counts array<bigint>"
_NAMES = ["lang", "term", "documents", "sources", "counts"]


def _stripe_batch(lang: pa.Array, term: pa.Array, documents: pa.Array, ends: np.ndarray, sources: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    """Stripes whose sources and counts lie end to end; `ends` has the place after each stripe's last."""
    bounds = pa.array(np.concatenate([[0], ends]), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, x) for x in (sources, counts)]
    return pa.RecordBatch.from_arrays([lang, term, documents, *lists], _NAMES)


def _sent_off(found: dict[str, dict[bytes, dict]]) -> Iterator[pa.RecordBatch]:
    """The stripes of a task in batches of bounded size."""
    for lang, terms in found.items():
        rest = iter(terms.items())
        while part := list(islice(rest, 20_000)):
            documents = [stripe.pop(None) for _, stripe in part]
            yield _stripe_batch(
                pa.array([lang] * len(part), pa.string()), pa.array([term for term, _ in part], pa.string()), pa.array(documents, pa.int64()),
                np.cumsum([len(stripe) for _, stripe in part]), pa.array(chain.from_iterable(stripe for _, stripe in part), pa.string()),
                pa.array(chain.from_iterable(stripe.values() for _, stripe in part), pa.int64()),
            )


def stripes(docs: DataFrame, held: int = HELD_TERMS) -> DataFrame:
    """(lang, term, documents, sources, counts) of parts of `docs` (lang, source, text)."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, dict[bytes, dict]] = {}  # a stripe has its documents under the key None
        for part in text_parts(batches):
            texts, langs, sources = (part.column(c).to_pylist() for c in ("text", "lang", "source"))
            for text, lang, source in zip(texts, langs, sources):
                terms = found.setdefault(lang, {})
                for term, count in Counter(_TERM.findall(text.translate(LOWER_BYTES))).items():
                    stripe = terms.get(term)
                    if stripe is None:
                        terms[term] = {None: 1, source: count}
                    else:
                        stripe[None] += 1
                        stripe[source] = stripe.get(source, 0) + count
                if sum(map(len, found.values())) > held:
                    yield from _sent_off(found)
                    found = {}
        yield from _sent_off(found)

    return docs.select(F.col("text").cast("binary").alias("text"), "lang", "source").mapInArrow(fold, _STRIPE)


def _added_up(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One stripe for each run of equal terms in a sorted batch."""
    lang, term, documents, sources, counts = batch.columns
    same = pc.and_(pc.equal(lang[1:], lang[:-1]), pc.equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.concatenate([[True], ~same]))
    run = np.cumsum(np.concatenate([[0], ~same]))[pc.list_parent_indices(sources).to_numpy()]
    names = sources.flatten().dictionary_encode()
    key = run * len(names.dictionary) + names.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    run, name = np.divmod(key[first], len(names.dictionary))
    return _stripe_batch(
        lang.take(pa.array(starts)), term.take(pa.array(starts)), pa.array(np.add.reduceat(documents.to_numpy(), starts)),
        np.searchsorted(run, np.arange(len(starts)), "right"), names.dictionary.take(pa.array(name)),
        pa.array(np.add.reduceat(counts.flatten().to_numpy()[order], first)),
    )


def merged(parts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """One stripe for each term of a language that enough documents have."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the sum so far of a term whose run may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            sums = _added_up(batch)
            last = sums.slice(sums.num_rows - 1)
            yield enough(sums.slice(0, sums.num_rows - 1))
        if last is not None:
            yield enough(last)

    def enough(sums: pa.RecordBatch) -> pa.RecordBatch:
        return sums.filter(pc.greater_equal(sums.column("documents"), least_documents))

    return parts.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, _STRIPE)


@dataclass
class Language:
    """The sources of a language, how many words of kept terms each has, and the number of terms."""

    sources: list[str]
    words: list[int]
    terms: int


def shares(counts: np.ndarray, words: np.ndarray, terms: int) -> np.ndarray:
    """1 + the share of each term, in billionths, rounded down. Division by thousands, digit group by
    digit group, keeps counts of up to 10**15 exact."""
    below = words + ADDED * terms
    whole, rest = np.divmod(counts + ADDED, below)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + digits
    return 1 + whole


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _partial_divergences(kept: DataFrame, languages: dict[str, Language], top: int) -> DataFrame:
    """Sums over parts of the terms for pairs of sources, and each part's first terms of a source."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {lang: np.zeros((len(x.sources),) * 2, np.int64) for lang, x in languages.items()}
        first: dict[tuple[str, str], list[tuple[int, bytes]]] = {}
        for batch in batches:
            rows: dict[str, list] = {}
            for lang, term, sources, counts in zip(*(batch.column(c).to_pylist() for c in ("lang", "term", "sources", "counts"))):
                rows.setdefault(lang, []).append((term, sources, counts))
            for lang, found in rows.items():
                x = languages[lang]
                place = {s: i for i, s in enumerate(x.sources)}
                step = max(1, 2**20 // len(place))
                for part in (found[i : i + step] for i in range(0, len(found), step)):
                    counts = np.zeros((len(part), len(place)), np.int64)
                    for row, (_, sources, numbers) in zip(counts, part):
                        row[[place[s] for s in sources]] = numbers
                    p = shares(counts, np.array(x.words), x.terms)
                    for i in range(len(place)):
                        pairs[lang][i] += difference(p[:, i : i + 1], p).sum(0)
                    q = shares(counts.sum(1), np.int64(sum(x.words)), x.terms)[:, None]
                    value, typical = difference(p, q), (counts > 0) & (p > q)
                    for i, source in enumerate(x.sources):
                        own = [(-int(value[t, i]), part[t][0].encode()) for t in np.flatnonzero(typical[:, i])]
                        first[lang, source] = sorted(first.get((lang, source), []) + own)[:top]
        out = [(lang, s, "pair", o, int(v)) for lang, x in languages.items() if pairs[lang].any()
               for s, line in zip(x.sources, pairs[lang]) for o, v in zip(x.sources, line) if o != s]
        out += [(*key, "term", term.decode(), -value) for key, best in first.items() for value, term in best]
        if out:
            kinds = [pa.string()] * 4 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["lang", "source", "part", "item", "value"])

    return kept.mapInArrow(scan, "lang string, source string, part string, item string, value bigint")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source of `docs` (text, lang, source; other columns are ignored) is from the others
    of its language, and by which terms it stands out.

    One row for each source and other source (part `pair`: item is the other source, value their
    divergence), and for each of the `top` terms that are most typical of the source (part `term`):
    lang, source, part, item, value in billionths, and rank, from 1 by falling value, equal ones by item.
    Null counts as an empty text, language or source. A language without terms in `least_documents`
    documents has divergences of 0; one with a single source has no pairs. An empty table gives no rows.

    The names of all sources and one number for each reach Spark's driver and every task; the result
    has a row for each pair of them."""
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = stored(merged(stripes(filled), least_documents), "source-terms")
    words = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x")).groupBy("lang", F.col("x.sources").alias("source"))
    groups = filled.select("lang", "source").distinct().join(words.agg(F.sum("x.counts").alias("words")), ["lang", "source"], "left")
    groups = stored(groups, "source-words")
    terms = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    languages: dict[str, Language] = {}
    for row in groups.orderBy("lang", "source").collect():
        lang = languages.setdefault(row["lang"], Language([], [], terms.get(row["lang"], 0)))
        lang.sources.append(row["source"])
        lang.words.append(row["words"] or 0)
    found = _partial_divergences(kept, languages, top)
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where(F.col("source") != F.col("item"))
    no_terms = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = found.unionByName(no_terms).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top)).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """`source_divergence` over the whole `documents` table."""
    return source_divergence(read_table(spark, root, "documents"))
