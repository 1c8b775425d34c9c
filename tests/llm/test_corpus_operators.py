"""Each text operator against a plain Python version on small rows built here, odd ones included.
All texts, pages and addresses below are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lodestone.llm import components, exact_dedup, fingerprints, language_model, licences, mixing, pieces, simhash, toxicity, url_filter, warc

WORDS = [f"{a}{b}" for a in ("lo", "ra", "ti", "mé", "ön", "ku") for b in ("ne", "st", "vi", "ß", "x")]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    """(doc_id, text, source): copies, near copies, nulls, empty and long texts, repeated rows."""
    rng = random.Random(5)
    rows: list[tuple[int | None, str | None, str | None]] = [(i, sentence(rng, rng.randint(1, 60)), f"s{i % 3}") for i in range(60)]
    long = sentence(rng, 6000)
    rows += [(100, long, "s0"), (101, long.upper().replace("É", "é").replace("Ö", "ö"), "s1"), (102, f"{long} ende", "s0")]
    rows += [(200 + i, rows[3][1].title() if i % 2 else rows[3][1], "s0") for i in range(30)]
    rows += [(300, None, None), (301, "", "s1"), (302, " \t\n", "s1"), (303, "\u00a0", "s2"), (7, "other text", "s2"), rows[5], rows[5], (None, rows[6][1], None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    # columns that clash with names used inside the operators
    return frame.withColumns({"row": F.lit(1), "name": F.lit("x"), "key": F.lit("y"), "size": F.lit(2.0), "block": F.lit(None).cast("string"), "ids": F.lit("z")}).repartition(5)


def test_exact_duplicates(docs, texts):
    groups: dict[str, list] = {}
    for doc_id, text, _ in texts:
        groups.setdefault(lower(text), []).append(doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: -1 if i is None else i)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want.update((i, keep, len(ids), digest) for i in ids)
    for block_chars in (7, 8192):
        got = exact_dedup.exact_duplicates(docs, block_chars).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert sum(r.kept for r in got) == len(groups)
        assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_rows_without_duplicates_keep_their_columns(docs, texts):
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(lower(r.text) for r in kept.collect()) == sorted({lower(t) for _, t, _ in texts})


def plain_simhash(text: str | None) -> int:
    w = words(text)
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], max_bits: int = 3) -> list[int]:
    group = list(range(len(prints)))
    for i, x in enumerate(prints):
        for j in range(i):
            if (x ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates(docs, texts):
    rows = [(i, plain_simhash(t)) for i, t, _ in texts]
    group = plain_components([p for _, p in rows])
    first: dict[int, int] = {}
    for g, (i, _) in zip(group, rows, strict=True):
        if i is not None:
            first[g] = min(first.get(g, i), i)
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == Counter((i, f"{p:016x}", first.get(g)) for g, (i, p) in zip(group, rows, strict=True))


def test_one_text_of_each_group_stays(docs, texts):
    group = plain_components([plain_simhash(t) for _, t, _ in texts])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    of = {lower(t): g for g, (_, t, _) in zip(group, texts, strict=True)}
    assert sorted(of[lower(r.text)] for r in kept.collect()) == sorted(set(group))  # both texts of doc_id 7 too


def test_links_between_shards_are_found(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 600, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64) for _ in range(2)]
    prints = np.unique(np.concatenate([base, base ^ flips[0], base ^ flips[0] ^ flips[1]]))
    frame = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "simhash long")
    links = simhash.near_links(frame, 3, shard_size=100)
    found = {r.a: r.b for r in components.components(links).collect()}
    order = np.sort(prints.view(np.int64))
    group = plain_components([int(x) for x in order.view(np.uint64)])
    assert [found.get(int(x), int(x)) for x in order] == [int(order[g]) for g in group]


def test_mix_meets_its_targets(docs, texts):
    got = mixing.mixed_amounts(docs).collect()
    assert len(got) == len(texts)
    assert Counter((r.doc_id, r.size) for r in got) == Counter((i, len(words(t))) for i, t, _ in texts)
    total = sum(r.size for r in got)
    by_target = {(r.source_size, r.target) for r in got}
    assert math.isclose(sum(t for _, t in by_target), 1.5 * total)
    assert all(0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size for r in got)
    for size, target in by_target:
        assert abs(sum(r.taken for r in got if (r.source_size, r.target) == (size, target)) - target) <= 1
    key = lambda rows: Counter(tuple(r) for r in rows)
    assert key(got) == key(mixing.mixed_amounts(docs).collect())


def test_targets_reshare_what_small_sources_cannot_give(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 400), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(sources).collect()}
    assert got["a"] == 20 and got[None] == 0  # twice its size; nothing
    assert math.isclose(got["c"], 800) and math.isclose(got["b"], 1.5 * 1410 - 820)


def test_schedule_is_even_over_any_stretch(spark):
    sources = spark.createDataFrame([("a", 60_000, 60_000.0), ("b", 30_000, 30_000.0), ("c", 10_000, 10_000.0)], "source string, source_size long, target double")
    slots = sorted(mixing.schedule(spark, sources, 10).collect(), key=lambda r: r.slot)
    for start in range(0, 9000, 500):
        share = Counter(r.source for r in slots[start : start + 500])
        assert abs(share["a"] - 300) <= 5 and abs(share["c"] - 50) <= 5


def test_mixed_documents_hold_the_words_taken(docs, texts):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == pytest.approx(1.5 * sum(len(words(t)) for _, t, _ in texts), abs=4)


@pytest.fixture(scope="module")
def vocabulary() -> pieces.Vocabulary:
    rng = random.Random(2)
    cuts = {w[i:j] for w in WORDS for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    plain = sorted(cuts | {"▁" + c for c in cuts} | {"▁", "▁▁", "e", "n"})
    names = ["<unk>", *(f"<0x{b:02X}>" for b in range(256)), *plain]
    return pieces.make_vocabulary(names, [0.0] * 257 + [-rng.random() * 9 for _ in plain], list(range(1, 257)), {0})


def best_score(v: pieces.Vocabulary, text: str) -> float:
    own = {p: v.scores[i] for i, p in enumerate(v.pieces) if i > 256}
    data = f" {text}".encode() if text else b""
    best = [0.0] + [-math.inf] * len(data)
    for i, byte in enumerate(data):
        if byte & 0xC0 == 0x80:
            continue
        char = 1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
        for j in range(i + 1, min(len(data), i + 12) + 1):
            best[j] = max(best[j], best[i] + own.get(data[i:j], -math.inf))
        if data[i : i + char] not in own:
            best[i + char] = max(best[i + char], best[i] + v.scores.min() - pieces.UNKNOWN_PENALTY)
    return best[-1]


def test_encoding_takes_the_best_path_and_decodes_to_the_text(vocabulary):
    rng = random.Random(3)
    samples = [sentence(rng, n) for n in (1, 5, 50)] + ["", " ", "a  b   ", "▁ x▁", "\n\n x\ny", "汉字😀 é\u0301", "\0 \x7f", "lone" * 900]
    for text, ids in zip(samples, pieces.Encoder(vocabulary).encode([s.encode() for s in samples]), strict=True):
        assert pieces.decode_ids(ids.tolist(), vocabulary.pieces) == text
        score, run = 0.0, b""
        for i in ids.tolist():
            if i > 256:
                score += vocabulary.scores[i]
            else:  # a character's bytes count once
                run += vocabulary.pieces[i]
                if len(run) == 1 + (run[0] >= 0xC0) + (run[0] >= 0xE0) + (run[0] >= 0xF0):
                    score, run = score + vocabulary.scores.min() - pieces.UNKNOWN_PENALTY, b""
        assert score == pytest.approx(best_score(vocabulary, text))


def test_round_trip_of_a_table(docs, texts, vocabulary):
    got = pieces.round_trip(docs, vocabulary).collect()
    assert Counter((r.doc_id, r.decoded) for r in got) == Counter((i, t or "") for i, t, _ in texts)
    assert all(r.n_ids == len(r.ids) for r in got)


def test_language_model_counts_and_probabilities(docs, texts):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t, _ in texts if not held(i) for w in [*words(t), ""])
    n, v = sum(counts.values()), len(counts)
    want = Counter()
    for i, t, _ in texts:
        tokens = [*words(t), ""]
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens)
        want[i, held(i), len(tokens), sum(counts[w] > 0 for w in tokens), n, round(base, 6)] += 1
    got = language_model.score_documents(docs).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_language_model_learns_contexts():
    rng = np.random.default_rng(4)
    follow = rng.permutation(20)
    text = [0]
    for _ in range(20_000):
        text.append(int(follow[text[-1]]) if rng.random() < 0.8 else int(rng.integers(20)))
    data = np.array(text)
    model = language_model.train([data], 0, np.bincount(data, minlength=20))
    logs = model.log10_probabilities(data, 0)
    assert logs.mean() > math.log10(1 / 20) + 0.4  # far better than single words allow
    every = [10 ** model.log10_probabilities(np.array([3, 5, 8, 1, c]), 0)[-1] for c in range(20)]
    assert sum(every) == pytest.approx(1, abs=1e-4)


def test_rare_words_are_scored_by_their_context(spark):
    """Each of 400 equally rare words follows a word of its own."""
    rng = random.Random(6)
    pairs = [(f"{a}{i}", f"{b}{i}") for i in range(200) for a, b in (("lead", "next"), ("first", "then"))]
    rows = [(i, " ".join(w for pair in rng.choices(pairs, k=60) for w in pair)) for i in range(600)]
    mixed = [(10_000 + i, " ".join(rng.sample(t.split(), 120))) for i, t in rows[:100]]
    got = language_model.score_documents(spark.createDataFrame(rows + mixed, "doc_id long, text string")).where("held_out").collect()
    mean = lambda chosen: sum(r.score - r.base_score for r in chosen) / len(chosen)
    assert mean([r for r in got if r.doc_id < 10_000]) > mean([r for r in got if r.doc_id >= 10_000]) + 5


def test_language_model_learns_from_all_of_a_long_text(spark):
    """Pairs of words stand only at the start of one long text, far from its middle."""
    rng = random.Random(8)
    noise = [f"n{i}" for i in range(50)]
    pairs = " ".join(f"lead{i} next{i}" for i in rng.choices(range(20), k=20_000))
    rows = [(None, f"{pairs} {' '.join(rng.choices(noise, k=60_000))}")]
    held = [i for i in range(2, 200) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    rows += [(held[0], " ".join(f"lead{i} next{i}" for i in range(20))), (held[1], " ".join(f"lead{i} next{(i + 7) % 20}" for i in range(20)))]
    got = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[held[0]].score > got[held[1]].score + 5


def test_words_without_vectors_of_their_own_get_proper_probabilities():
    rng = np.random.default_rng(3)
    follow = rng.permutation(27)
    text = [0]
    for _ in range(30_000):
        text.append(5 + int(follow[text[-1] - 5]) if text[-1] >= 5 and rng.random() < 0.8 else int(rng.integers(32)))
    mass = np.bincount(text, minlength=32) + 1
    model = language_model.LogBilinearModel(mass[:5], mass[5:].reshape(3, 3, 3))
    for _ in range(4):
        model.learn([np.array(text)], 0, rng)
    after = lambda word: np.array([mass[w] ** (w >= 5) * 10 ** model.log10_probabilities(np.array([1, 9, word, w]), 0)[-1] for w in range(32)])
    assert after(7).sum() == pytest.approx(1, abs=1e-4)
    assert after(7)[5 + follow[2]] > 2 * after(8)[5 + follow[2]]


def test_scoring_weighs_few_words_at_a_time():
    """Weights of all choices for all words of a long text would take 17 MB for groups alone."""
    rng = np.random.default_rng(5)
    model = language_model.LogBilinearModel(np.ones(16_384), np.ones((60, 60, 60)))
    words = rng.integers(0, 16_384 + 60**3, 32_000)
    tracemalloc.start()
    try:
        logs = model.log10_probabilities(words, 0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    alone = np.concatenate([model.log10_probabilities(words[i - 4 : i + 1], 0)[-1:] for i in (4, 1023, 1024, 5000, 31_999)])
    assert logs[[4, 1023, 1024, 5000, 31_999]] == pytest.approx(alone, abs=1e-5)
    assert peak < 14e6


def test_toxicity_learns_from_labels_of_other_texts(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 30) + (f" {rng.choice(['grubhead', 'muckface'])}!" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    rows += [(1000, None, 0), (1001, "", 0), (1002, sentence(rng, 20_000), 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_documents(table.withColumn("score", F.lit("x")), table.select("doc_id", "toxic")).collect()
    assert len(got) == len(rows)
    toxic = {i: t for i, _, t in rows}
    tested = [r for r in got if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    assert sum(r.predicted == toxic[r.doc_id] for r in tested) >= 0.95 * len(tested)


def test_rows_without_toxic_texts_keep_their_columns(spark):
    rng = random.Random(12)
    rows = [(i, sentence(rng, 20) + (" grubhead" if i % 4 == 0 else ""), int(i % 4 == 0), "x") for i in range(400)] + [(500, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    labels = table.select("doc_id", "toxic")
    model = toxicity.fit(table, labels)
    kept = toxicity.without_toxic(table, labels)
    assert kept.columns == table.columns
    left = {r.doc_id for r in kept.collect()}
    assert left == {i for i, text, _, _ in rows if model.score((text or "").encode()) < toxicity.THRESHOLD}
    assert left >= {i for i, _, toxic, _ in rows if toxic != 1} and len(left) <= 306  # 301 texts are clean


def test_toxicity_weighs_pairs_of_terms():
    rng = random.Random(8)
    rows = []
    for _ in range(3000):  # toxic only if both words meet
        a, b = rng.random() < 0.5, rng.random() < 0.5
        rows.append(((["grub"] if a else ["fine"]) + (["folk"] if b else ["tree"]), a and b))
    hashed = [toxicity.hashed_terms(" ".join(w).encode()) for w, _ in rows]
    model = toxicity.train(hashed, np.array([t for _, t in rows], float))
    assert model.score(b"grub folk") > 0.7 > 0.5 > max(model.score(b"grub tree"), model.score(b"fine folk"))


def test_archives_give_back_every_page(spark):
    big, small = "<p>Ünïcode\r\n\r\nWARC/1.1</p>" * 60, "<p>tiny</p>"
    rows = [(1, "https://a.example/", big), (2, None, big), (9, "https://b.example/\r\nX: y", big), (3, "u", small), (4, "u", small), (5, "u", None), (6, "u", ""), (None, "u", "no id"), (8, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1)).repartition(3)
    got = {r.page_id: r for r in warc.archive_pages(pages).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = page_id in (1, 2)
        assert tuple(got[page_id]) == (page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None)


def test_index_finds_single_records(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"https://a.example/{i}", f"page {i}") for i in range(20)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "raw"))
    archive = warc.normalise(spark, str(tmp_path / "raw"), str(tmp_path / "members")).where("records > 0").first()
    import json

    entries = [json.loads(line) for line in open(archive.path.removeprefix("file://") + ".idx")]
    assert len(entries) == archive.records == 20
    fields, block = warc.read_record(archive.path, entries[7]["offset"], entries[7]["length"])
    assert fields["warc-record-id"] == entries[7]["id"] and block.endswith(fields["warc-target-uri"].rpartition("/")[2].encode())


def test_url_parts_and_rules(spark):
    rows = [
        (1, "http://A.Example.NET/en/x?q=/de/", "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "https://example.net", "example.net", "", None, None),
        (3, "https://notexample.com/de/", "notexample.com", "/de/", None, None), (4, "https://x.example.com/de/1#a", "x.example.com", "/de/1", "example.com/de/", "block"),
        (5, None, "", "", None, None), (6, "no scheme", "", "", None, None), (7, "x://net/", "net", "/", "net/", "block"), (8, "ftp://é.ORG/fr/?://b", "é.org", "/fr/", "org/fr/", "allow"),
    ]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_pages(pages.withColumn("host", F.lit(1)), url_filter.labelled_addresses(spark)).collect()}
    for page_id, _, host, path, rule, verdict in rows:
        r = got[page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_url_classifier_tells_unseen_addresses_apart(spark):
    urls = {"https://my-casino.test/slots": "block", "https://super-cheap-pills.test/x": "block", "https://adult-video.test/1": "block",
            "https://www.museum-paris.test/fr/plan": "allow", "https://blog.science.test/en/article/4": "allow"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = url_filter.judge_pages(pages, url_filter.labelled_addresses(spark), rules=[]).orderBy("page_id").collect()
    assert [r.verdict for r in got] == list(urls.values())


def test_fingerprints(spark):
    rng = random.Random(9)
    a, b = sentence(rng, 400), sentence(rng, 400)
    rows = [("same", a, a), ("moved", f"new start {a}", a), ("half", " ".join(a.split()[:200] + b.split()[:200]), a), ("other", a, b), ("short", "two words", "two words"), ("none", None, " ")]
    frame = spark.createDataFrame(rows, "name string, a string, b string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(frame, "a", "pa"), "b", "pb")
    got = {r.name: r for r in both.withColumn("like", fingerprints.likeness(F.col("pa"), F.col("pb"))).collect()}
    assert got["same"].like == got["short"].like == got["none"].like == 1
    assert got["moved"].like > 0.9 and 0.15 < got["half"].like < 0.55 and got["other"].like < 0.1
    assert all(len(r.pa.codes) == len(r.pa.places) for r in got.values()) and len(got["same"].pa.codes) > 150


def test_a_short_passage_of_long_texts_is_found(spark):
    rng = random.Random(12)
    passage, a, b = (" ".join(f"{rng.choice(WORDS)}{rng.randrange(1000)}" for _ in range(n)) for n in (60, 5000, 5000))
    before = {text: [*text.split()[:at]] for text, at in ((a, 700), (b, 4000))}
    rows = [(i, " ".join([*words, passage, *text.split()[len(words) :]])) for i, (text, words) in enumerate(before.items())]
    frame = fingerprints.with_fingerprint(spark.createDataFrame(rows, "id long, text string"), "text", "print")
    [found] = fingerprints.shared_passages(frame.where("id = 0"), frame.where("id = 1")).collect()
    start_a, start_b = (len(text_pieces(" ".join(words))) for words in before.values())
    assert found.start_b - found.start_a == start_b - start_a and start_a <= found.start_a < start_a + 10
    assert 0.8 * len(text_pieces(passage)) < found.n_pieces <= len(text_pieces(passage))


def text_pieces(text: str | None) -> list[str]:
    return re.findall(r"[\u4e00-\u9fff]|[^\x20\x09-\x0D\u4e00-\u9fff]{1,4}", text or "")


def plain_syncmers(text: str | None) -> list[tuple[int, int]]:
    """(code, place) of each run of five pieces whose smallest inner pair is at an edge."""
    def signed(x: int) -> int:
        return x - 2**64 if x >= 2**63 else x

    def chained(*values: int) -> int:
        seed = 42
        for v in values:
            seed = xxhash.xxh64_intdigest((v % 2**64).to_bytes(8, "little"), seed)
        return signed(seed)

    h = [signed(xxhash.xxh64_intdigest(p.encode(), 42)) for p in text_pieces(text)]
    pairs = [chained(x, y) for x, y in zip(h, h[1:])]
    found = [(chained(pairs[i], pairs[i + 2], h[i + 4]), i) for i in range(len(h) - 4) if min(pairs[i], pairs[i + 3]) <= min(pairs[i + 1 : i + 3])]
    return found or ([(chained(*h), 0)] if h else [])


def test_chosen_runs_equal_the_plain_ones(docs, texts):
    clashing = docs.withColumns({"_hashes": F.lit(1), "_pairs": F.lit("x"), "_codes": F.lit(None).cast("string")})
    got = fingerprints.with_fingerprint(clashing, "text", "print")
    assert got.columns == [*clashing.columns, "print"]
    rows = got.select("doc_id", "print", "_hashes", fingerprints.as_text(F.col("print")).alias("as_text")).collect()
    want = Counter((i, tuple(plain_syncmers(t))) for i, t, _ in texts)
    assert Counter((r.doc_id, tuple(zip(r.print.codes, r.print.places))) for r in rows) == want
    assert all(r.as_text == " ".join(f"{c % 2**64:X}@{p}" for c, p in zip(r.print.codes, r.print.places)) and r["_hashes"] == 1 for r in rows)


def test_every_character_is_cut_by_its_script(spark):
    every = spark.range(0x110000).where("id not between 55296 and 57343").select(F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("c"))
    by_script = rf"[{fingerprints.UNSPACED}]|[^\x20\x09-\x0D{fingerprints.UNSPACED}]{{1,4}}"
    text = F.concat(F.lit("ab"), "c", F.lit("d"), "c", "c", "c", "c", "c", F.lit(" "), "c")
    got, want = (F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for pattern in (fingerprints.PIECE, by_script))
    assert every.where(got != want).isEmpty()


def test_pieces_are_gone_through_once_for_each_part_of_a_fingerprint(docs):
    plan = fingerprints.with_fingerprint(docs, "text", "print")._jdf.queryExecution().optimizedPlan().toString()
    # Hashes, pairs, places and codes, and the place of a text without a chosen run.
    assert plan.count("lambdafunction(") == 5 and plan.count("regexp_extract_all(") == 1


def test_one_more_word_never_changes_a_fingerprint_abruptly(spark):
    rng = random.Random(14)
    rows = [(n, text := sentence(rng, n), f"{text} {rng.choice(WORDS)}") for n in range(5, 101) for _ in range(10)]
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(spark.createDataFrame(rows, "n int, a string, b string"), "a", "pa"), "b", "pb")
    mean = {r.n: r.like for r in both.groupBy("n").agg(F.avg(fingerprints.likeness(F.col("pa"), F.col("pb"))).alias("like")).collect()}
    assert all(like > 1 - 3 / n for n, like in mean.items())


def test_edited_texts_of_few_words_or_without_spaces_stay_alike(spark):
    rng = random.Random(13)
    signs = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(600))
    rows = [("short", "extraordinary circumstances", "extraordinary circus"), ("signs", signs, signs[:400] + signs[:200][::-1]), ("other", "extraordinary", "plumbing")]
    frame = spark.createDataFrame(rows, "name string, a string, b string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(frame, "a", "pa"), "b", "pb")
    got = {r.name: r.like for r in both.select("name", fingerprints.likeness(F.col("pa"), F.col("pb")).alias("like")).collect()}
    assert got["short"] > 0.3 and 0.3 < got["signs"] < 0.7 and got["other"] == 0


def plain_cosine(text: str, templates: list[tuple[str, str]]) -> tuple[float, str] | None:
    n = len(templates)
    bags = [Counter(re.findall(licences.TERM, t.lower())) for _, t in templates]
    spread = Counter(t for bag in bags for t in bag)

    def vector(bag: Counter) -> dict[str, float]:
        return {t: (1 + math.log(c)) * (math.log((1 + n) / (1 + max(1, spread[t]))) + 1) for t, c in bag.items()}

    def length(v: dict[str, float]) -> float:
        return math.sqrt(sum(x * x for x in v.values()))

    own = vector(Counter(re.findall(licences.TERM, text.lower())))
    found = [(sum(own.get(t, 0) * x for t, x in v.items()) / (length(own) * length(v) or 1), -i) for i, v in enumerate(map(vector, bags))]
    score, at = max(found)
    return (score, templates[-at][0]) if score >= licences.MIN_COSINE else None


def test_licences_of_files_and_directories(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/LICENSE", "x\nLicensed under the Apache License, Version 2.0.\ny"), ("a/b/c.txt", "plain"), ("d.txt", None), ("a/b/d.txt", "All rights reserved."),
        ("e/f.txt", "This work is LICENSED under the GNU General Public License, version 3!"), ("aa/x", ""), ("a/LICENSE.old/z", "text"),
    ]
    got = {r.path: r for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {p: (r.licence, r.origin, r.licence_path) for p, r in got.items()} == {
        "LICENSE": ("MIT", "header", None), "a/LICENSE": ("Apache-2.0", "header", None), "a/b/c.txt": ("Apache-2.0", "directory", "a/LICENSE"), "d.txt": ("MIT", "directory", "LICENSE"),
        "a/b/d.txt": ("proprietary", "header", None), "e/f.txt": ("GPL-3.0", "header", None), "aa/x": ("MIT", "directory", "LICENSE"), "a/LICENSE.old/z": ("Apache-2.0", "directory", "a/LICENSE"),
    }


def test_whole_licence_texts_and_headers(spark):
    texts = dict(licences.BLOCKS[4:])
    header = "\n".join(f"# {line}" for line in ("Copyright 2020 Some Body", "", *licences.BLOCKS[0][1].split("\n")))
    files = [
        ("LICENSE", texts["MIT"]), ("a/x.py", f"{header}\nimport os\n"), ("a/y.c", f"/* {licences.BLOCKS[2][1]} */ int x;"), ("b/COPYING", texts["GPL-2.0"]), ("b/z", "text"),
        ("c/LICENSE", texts["BSD-3-Clause"].replace("All rights reserved.", "\nAll rights reserved.\n")), ("c/z", "text"), ("d/LICENSE", "Ask us first."), ("d/e/z", "text"),
        ("f/NOTICE", "Thanks to all."), ("f/z", "text"), ("g.py", "# SPDX-License-Identifier: Apache-2.0\nx = 1"),
    ]
    got = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "LICENSE": "MIT", "a/x.py": "GPL-3.0", "a/y.c": "Apache-2.0", "b/COPYING": "GPL-2.0", "b/z": "GPL-2.0", "c/LICENSE": "BSD-3-Clause", "c/z": "BSD-3-Clause",
        "d/LICENSE": None, "d/e/z": None, "f/NOTICE": "MIT", "f/z": "MIT", "g.py": "Apache-2.0",
    }


def test_whole_texts_match_the_plain_cosine(spark):
    rng = random.Random(12)
    rows = []
    for i, (_, text) in enumerate(licences.BLOCKS * 3):
        lines = text.split("\n")  # as they are, then with ever more lines missing or strange
        kept = [line if rng.random() > 0.3 * (i // len(licences.BLOCKS)) else rng.choice(["", sentence(rng, 8)]) for line in lines]
        rows.append((f"{i}/LICENSE", "\n".join(kept)))
    rows += [(f"{i}/COPYING", sentence(rng, 30 + 30 * i)) for i in range(20)] + [("x/LICENSE", None), ("y/LICENSE", ""), ("z/LICENSE", "the of " * 5000)] + rows[:2]
    got = {(r.path, round(r.score, 6), r.licence) for r in licences.whole_texts(spark.createDataFrame(rows, "path string, text string")).collect()}
    want = {(path, w) for path, text in rows if (w := plain_cosine(text or "", licences.BLOCKS))}
    assert got == {(p, round(score, 6), licence) for p, (score, licence) in want}


def test_related_licences_keep_their_own_names(spark):
    by_name = {name: [text for n, text in licences.BLOCKS if n == name] for name, _ in licences.BLOCKS}
    assert {"LGPL-3.0", "LGPL-2.1", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "GPL-2.0"} <= by_name.keys()
    files = [(f"{name}/{i}/LICENSE", f"Copyright 2021 Some Body\n\n{text}") for name, texts in by_name.items() for i, text in enumerate(texts)]
    got = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {path: path.split("/")[0] for path, _ in files}


def test_licence_lines_match_the_plain_cosine(spark):
    rng = random.Random(10)
    lines = []
    for _, text in licences.TEMPLATES * 12:
        w = text.split()
        for _ in range(rng.randint(0, 4)):
            w[rng.randrange(len(w))] = rng.choice([*WORDS, "license", "the", "2.0"])
        lines.append(" ".join(w))
    rows = [(f"f{i}", line) for i, line in enumerate(lines)]
    got = {r.path: (round(r.score, 6), r.licence) for r in licences.statements(spark.createDataFrame(rows, "path string, text string")).collect()}
    want = {path: plain_cosine(line, licences.TEMPLATES) for path, line in rows}
    assert got == {p: (round(w[0], 6), w[1]) for p, w in want.items() if w}


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        exact_dedup.exact_duplicates(none), exact_dedup.without_duplicates(none), simhash.near_duplicates(none), simhash.one_of_each_group(none), mixing.mixed_amounts(none), mixing.mixed_documents(none),
        pieces.round_trip(none, vocabulary), language_model.score_documents(none), toxicity.score_documents(none, labels), toxicity.without_toxic(none, labels), warc.archive_pages(pages),
        url_filter.judge_pages(pages, url_filter.labelled_addresses(spark)), licences.scan_licences(none.withColumnRenamed("source", "path")), fingerprints.with_fingerprint(none, "text", "print"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_stages_keep_columns_whose_names_they_use_themselves(spark):
    names = ["_id", "_key", "_sha", "key", "doc", "row", "_row", "words", "start"]
    text = "one two three four five six seven"
    rows = [(i, t, "web", *[f"{n}{i}" for n in names]) for i, t in [(1, text), (2, text.upper()), (3, "other words here"), (None, None)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names))
    for stage in (exact_dedup.without_duplicates, simhash.one_of_each_group, mixing.mixed_documents):
        out = stage(docs)
        assert out.columns == docs.columns
        kept = out.collect()
        assert kept and all(r[n] == f"{n}{r.doc_id}" for r in kept for n in names)
