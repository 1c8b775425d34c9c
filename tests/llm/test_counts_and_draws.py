"""Token counts, importance resampling and source divergences against plain versions on small rows
built here, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestone.llm import mixing, importance, source_divergence, token_counts

SYLLABLES = ["lo", "ra", "ti", "mé", "ön", "ku", "ST", "vi", "ß", "x1", "漢", "2"]
SPECIAL = "<|endoftext|>"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """(doc_id, text, lang, source) with nulls, empty and long texts, ties and repeated rows."""
    rng = random.Random(11)
    made: list[tuple] = [(i, sentence(rng, rng.randint(0, 60)), rng.choice(["en", "de"]), f"s{i % 4}") for i in range(150)]
    made += [(200, sentence(rng, 9000), "en", "s0"), (201, "x" * 5000, "en", "s1"), (202, None, None, None), (203, "", "en", None)]
    made += [(204, " \t\n ", "fr", "s9"), (205, f"it's  {SPECIAL} they'LL {SPECIAL}{SPECIAL} ", "de", None), (None, made[3][1], "de", "s1")]
    return [*made, made[7], made[7], (208, made[8][1], "en", "s2"), (209, "a lone text", "it", "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # columns that clash with names used inside the operators
    return frame.withColumns({"weight": F.lit("x"), "term": F.lit(1), "place": F.lit(None).cast("string"), "n_bytes": F.lit("y"), "rank": F.lit(2.0)}).repartition(5)


def test_token_counts_equal_the_encoder(docs, rows):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    want = Counter()
    for doc_id, text, *_ in rows:
        n = len(encoder.encode(text or "", add_special_tokens=False).ids)
        want[doc_id, len((text or "").encode()), n, n > 512] += 1
    got = token_counts.token_counts(docs, token_counts.load_merges()).collect()
    assert Counter(map(tuple, got)) == want
    assert {r.over_limit for r in got} == {True, False}


def test_merging_takes_the_lowest_rank_first():
    ranks = {("a", "b"): 1, ("b", "c"): 0, ("a", "bc"): 2, ("a", "a"): 3, ("aa", "aa"): 4}
    assert token_counts.tokens_of_word("abc", ranks) == 1  # a bc, then abc
    assert token_counts.tokens_of_word("abb", ranks) == 2
    assert token_counts.tokens_of_word("a" * 7, ranks) == 3  # aaaa aa a
    assert token_counts.tokens_of_word("", ranks) == 0


def grams(text: str | None, longest: int) -> tuple[int, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (2, 50)])
def test_resampling(spark, docs, rows, longest, buckets):
    likes = [(1, rows[0][1]), (2, rows[200 - 50][1][:400]), (3, None), (3, None)]

    def bucket(gram: str) -> int:
        return zlib.crc32(gram.encode()) % buckets

    s = Counter(bucket(g) for r in rows for g in grams(r[1], longest)[1])
    t = Counter(bucket(g) for _, text in likes for g in grams(text, longest)[1])

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))

    scored = []
    for doc_id, text, *_ in rows:
        n_words, found = grams(text, longest)
        weight = sum(gain(bucket(g)) for g in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    enough = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    want = Counter((*r[:4], i + 1 if i < len(enough) * 30 // 100 else None) for i, r in enumerate(enough))
    want.update((*r[:4], None) for r in scored if r[4] < 20)
    target = spark.createDataFrame(likes, "item_id long, text string")
    got = importance.resample(docs, target, percent=30, buckets=buckets, longest=longest).collect()
    assert Counter(map(tuple, got)) == want


def test_interning_tells_equal_hashes_apart(monkeypatch):
    monkeypatch.setattr(importance, "xxh64_intdigest", lambda gram: len(gram))  # many n-grams collide
    found = [b"a", b"b", b"a", b"cc", b"dd", b"b", b"a", b"e"] * 50
    table = importance.intern(found, 1000)
    by_slot = defaultdict(set)
    for gram, slot in zip(found, table.slots):
        by_slot[slot].add(gram)
        assert table.buckets[slot] == zlib.crc32(gram) % 1000
        assert table.counts[slot] == found.count(gram)
    assert len(by_slot) == 5 and all(len(x) == 1 for x in by_slot.values())
    assert len(importance.intern([], 10).slots) == 0


def plain_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    have, count = defaultdict(set), defaultdict(Counter)
    for i, (_, text, lang, source) in enumerate(rows):
        group = count[lang or "", source or ""]
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            term = re.sub("[A-Z]", lambda m: m[0].lower(), term)
            have[lang or "", term].add(i)
            group[term] += 1
    out = set()

    def f(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang, source in count:
        kept = [t for (x, t), ids in have.items() if x == lang and len(ids) >= least]
        groups = {s: c for (x, s), c in count.items() if x == lang}

        def share(c: Counter) -> dict[str, int]:
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}

        p, q = share(groups[source]), share(sum(groups.values(), Counter()))
        pairs = [(-sum(f(p[t], o[t]) for t in kept), s) for s, o in ((s, share(c)) for s, c in groups.items() if s != source)]
        terms = [(-f(p[t], q[t]), t.encode()) for t in kept if groups[source][t] and p[t] > q[t]]
        out |= {(lang, source, "pair", s, -v, i) for i, (v, s) in enumerate(sorted(pairs, key=lambda x: (x[0], x[1].encode())), 1)}
        out |= {(lang, source, "term", t.decode(), -v, i) for i, (v, t) in enumerate(sorted(terms)[:top], 1)}
    return out


@pytest.mark.parametrize("least", [3, 1000])
def test_source_divergence(docs, rows, least):
    got = source_divergence.source_divergence(docs, least, top=5).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_divergence(rows, least, 5)


def test_stripes_sent_off_early_add_up(docs):
    def stripes(held: int) -> set:
        found = source_divergence.merged(source_divergence.stripes(docs.fillna(""), held), 1).collect()
        return {(r.lang, r.term, r.documents, frozenset(zip(r.sources, r.counts))) for r in found}

    assert stripes(10**6) == stripes(5)


def test_shares_of_huge_counts_are_exact():
    counts, words = [0, 7, 10**12, 10**15 - 3], 10**15
    assert source_divergence.shares(np.array(counts), np.int64(words), 9).tolist() == [1 + 10**9 * (c + 2) // (words + 18) for c in counts]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert token_counts.token_counts(none, token_counts.load_merges()).isEmpty()
    assert importance.resample(none, none).isEmpty()
    assert importance.resample(docs, none).count() == docs.count()
    assert source_divergence.source_divergence(none).isEmpty()


def test_documents_mixed_in_part_keep_their_white_space(spark):
    rows = [(i, "\n ".join(f"  a{i}\t b{j}" for j in range(900)), f"s{i % 3}") for i in range(6)]
    texts = {i: t for i, t, _ in rows}
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert any(r.text != texts[r.doc_id] for r in mixed)
    assert all(r.text in texts[r.doc_id] for r in mixed)
