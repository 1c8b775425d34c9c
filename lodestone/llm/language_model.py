"""Scoring texts with a log-bilinear language model.

The model predicts a word from the few words before it. Each word has a vector; position weights
combine the context's vectors into one, whose product with the next word's vector says how much
more or less likely than by its count that word is here. It is trained in numpy by
noise-contrastive estimation: to tell true next words from words drawn at random, which needs no
sum over the vocabulary. Every task trains on its own texts, and the vectors are averaged.

The most frequent words have vectors of their own. The vector of any other word is the sum of three:
one for how it ends, one for how it begins and one picked by a hash of the whole word, called its
digits. Words with a common ending or beginning so learn from each other. For
scoring, a word is reached in steps: its group, then its place in the group or one digit after the
other. Each step is a choice among few, weighed by counts and context, whose probabilities sum to
one. Words with the same digits have their add-one shares of the corpus counts. So every text,
whatever words it has, gets a proper probability at a bounded cost a word.

Word counts cover the whole corpus. Counts of frequent words (a fixed number) go to every task;
those of all other words meet the texts that hold them in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.tables import read_table, stored, text_parts

OWN_VECTORS = 16_384  # the most words with vectors of their own
GROUP = 128  # words in a group of these
MOST_DIGITS = 128  # the most values of a digit; three digits tell two million words apart
KNOWN_WORDS = 65_536  # the most words whose counts every task holds
STEPS = 32  # parts into which each doubling of a word's count is cut to find the most frequent
CONTEXT = 4
FACTORS = 16
NOISE = 64
ROUNDS = 4  # of training, to which the texts are dealt; the tasks' vectors are averaged after each
RATE = 0.2  # the size of training steps
BATCH = 1024  # the most words of a training step
AT_ONCE = 1024  # words scored at a time, so that their weights stay in the processor's cache
EDGE = 3  # bytes of a word's beginning and ending that pick its digits
TOKENS_AT_ONCE = 500_000  # words, about, that a task puts in random order
END = b""  # the token after a text's last word; no word is empty


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case, then the end token."""
    return [*text.lower().split(), END]


def digit_code(word: bytes, digits: int) -> int:
    """The three digits, each below `digits`, of a word without a vector of its own, as one number."""
    ending, beginning, whole = zlib.crc32(word[-EDGE:]), zlib.crc32(word[:EDGE]), zlib.crc32(word)
    return (ending % digits * digits + beginning % digits) * digits + whole % digits


def _digit_code(word: Column, digits: int) -> Column:
    """`digit_code` as a column."""
    ending, beginning = F.substring(word, -EDGE, EDGE), F.substring(word, 1, EDGE)
    return (F.crc32(ending) % digits * digits + F.crc32(beginning) % digits) * digits + F.crc32(word) % digits


def _joined(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each after `CONTEXT` times `start`, and which places are their own."""
    gap, none = np.full(CONTEXT, start, np.int64), np.zeros(CONTEXT, bool)
    flat = np.concatenate([gap[:0], *(part for text in texts for part in (gap, text))])
    return flat, np.concatenate([none[:0], *(part for text in texts for part in (none, np.ones(len(text), bool)))])


def _exp(tilt: np.ndarray) -> np.ndarray:
    """Turns each number of `tilt`, cut to between -30 and 30, into its exponential. Few are that far out."""
    if tilt.max(initial=0) > 30 or tilt.min(initial=0) < -30:
        np.clip(tilt, -30, 30, out=tilt)
    return np.exp(tilt, out=tilt)


class LogBilinearModel:
    """Words are numbers: below `own` those with vectors of their own, from there on the three
    digits of any other word. `mass` has the add-one count of each number.

    `values` has a row for each vector: those of words and digits as context, the same as the word
    predicted, those of groups and the position weights. Its last two columns are a bias and the
    sum of squared slopes, which sets the size of the next training steps."""

    def __init__(self, own_mass: np.ndarray, digit_mass: np.ndarray, seed: int = 11) -> None:
        """`digit_mass` has three dimensions of one length, which is 0 if there are no other words."""
        self.own, self.digits = len(own_mass), len(digit_mass)
        self.own_mass, self.digit_mass = own_mass.astype(np.float32), digit_mass.astype(np.float32)
        self.groups = -(-self.own // GROUP) + 1
        self.two_digits = self.digit_mass.sum(2)
        groups = np.add.reduceat(self.own_mass, np.arange(0, self.own, GROUP)) if self.own else []
        self.group_mass = np.append(groups, self.digit_mass.sum()).astype(np.float32)
        self.words = self.own + 3 * self.digits
        self.values = np.zeros((2 * self.words + self.groups + CONTEXT, FACTORS + 2), np.float32)
        self.values[:, :FACTORS] = np.random.default_rng(seed).normal(0, 0.1, (len(self.values), FACTORS))
        self.values[-CONTEXT:, :FACTORS] = 0.5
        self.values[:, -1] = 1e-3

    def group(self, words: np.ndarray) -> np.ndarray:
        return np.where(words < self.own, words // GROUP, self.groups - 1)

    def _rows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The row of each word or its first digit, the places of words with digits, and the rows
        of their second and third digits."""
        n, more = self.digits, np.flatnonzero(words >= self.own)
        code = words[more] - self.own
        first = words.copy()
        first[more] = self.own + code // max(n * n, 1)
        return first, more, self.own + n + code // max(n, 1) % max(n, 1), self.own + 2 * n + code % max(n, 1)

    def _vectors(self, words: np.ndarray, at: int) -> tuple[np.ndarray, tuple]:
        """Vectors with biases, from the part of `values` that begins at `at`. Rows are taken whole:
        their last column has no meaning here."""
        first, more, second, third = rows = self._rows(words)
        found = self.values.take(at + first, 0)
        if len(more):
            found[more] += self.values.take(at + second, 0) + self.values.take(at + third, 0)
        return found, rows

    def _context(self, flat: np.ndarray, at: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
        """The combined contexts of the places of `own` from `at` on, with a one that meets the
        biases; the weights of the words before each place, and the vectors they weigh."""
        n = len(own)
        vectors, rows = self._vectors(flat[at - CONTEXT : at + n - 1], 0)
        weights = np.zeros((CONTEXT, n, FACTORS + 2), np.float32)
        weights[:, :, :FACTORS] = self.values[-CONTEXT:, None, :FACTORS]
        mean = sum(weights[j] * vectors[CONTEXT - 1 - j :][:n] for j in range(CONTEXT))
        mean[:, FACTORS] = 1
        return mean.compress(own, 0), weights, vectors, rows

    def learn(self, texts: list[np.ndarray], start: int, rng: np.random.Generator) -> None:
        """Goes once through all words of `texts`, whose order is random."""
        flat, own = _joined([texts[i] for i in rng.permutation(len(texts))], start)
        mass = np.cumsum(np.concatenate([self.own_mass, self.digit_mass.ravel()]), dtype=np.float64)
        size = min(max(len(flat) // 64, 128), BATCH)
        for at in range(CONTEXT, len(flat), size):
            noise = np.minimum(np.searchsorted(mass, rng.random(NOISE) * mass[-1], "right"), len(mass) - 1)
            self._step(flat, at, own[at : at + size], noise)

    def _step(self, flat: np.ndarray, at: int, own: np.ndarray, noise: np.ndarray) -> None:
        """Learns to tell the words at the places of `own` from those of `noise`."""
        mean, weights, vectors, before = self._context(flat, at, own)
        true = flat[at : at + len(own)][own]
        away, to_mean = -mean, np.zeros_like(mean)
        rows, slopes = [], []

        def add(start: int, first: np.ndarray, more: np.ndarray, second: np.ndarray, third: np.ndarray, slope: np.ndarray) -> None:
            rows.append(start + first)
            slopes.append(slope)
            if len(more):
                rows.extend([start + second, start + third])
                slopes.extend([slope.take(more, 0)] * 2)

        def chance(tilt_away: np.ndarray) -> np.ndarray:
            odds = _exp(tilt_away)
            odds *= NOISE
            odds += 1
            return np.divide(1, odds, out=odds)

        def contrast(start: int, right_one: np.ndarray, right_rows: tuple, wrong_ones: np.ndarray, wrong_rows: tuple) -> None:
            right = chance(np.einsum("nf,nf->n", away, right_one))[:, None] - 1
            wrong = chance(away @ wrong_ones.T)
            right_one *= right
            right_one += wrong @ wrong_ones
            to_mean[:] += right_one
            add(start, *right_rows, mean * right)
            add(start, *wrong_rows, wrong.T @ mean)

        none = np.zeros(0, np.int64)
        contrast(self.words, *self._vectors(true, self.words), *self._vectors(noise, self.words))
        groups = self.values[2 * self.words :]
        contrast(2 * self.words, *(x for g in (self.group(true), self.group(noise)) for x in (groups.take(g, 0), (g, none, none, none))))
        back = np.zeros((len(own), FACTORS + 2), np.float32)
        back[own] = to_mean
        to_context = np.zeros_like(vectors)
        to_place = np.zeros((CONTEXT, FACTORS + 2), np.float32)
        for j in range(CONTEXT):
            there = slice(CONTEXT - 1 - j, CONTEXT - 1 - j + len(own))
            to_place[j, :FACTORS] = (back * vectors[there]).sum(0)[:FACTORS]
            to_context[there] += np.multiply(back, weights[j], out=weights[j])
        add(0, *before, to_context)
        add(len(self.values) - CONTEXT, np.arange(CONTEXT), none, none, none, to_place)

        row = np.concatenate(rows)
        order = np.argsort(row.astype(np.min_scalar_type(len(self.values))), kind="stable")  # short numbers sort faster
        row = row[order]
        begins = np.flatnonzero(np.diff(row, prepend=-1) > 0)
        row = row[begins]
        total = np.add.reduceat(np.concatenate(slopes).take(order, 0), begins)
        total /= max(len(true), 1)
        values = self.values.take(row, 0)
        values[:, -1] += np.einsum("nf,nf->n", total, total) / (FACTORS + 1)
        total *= RATE / np.sqrt(values[:, -1:])
        values -= total
        self.values[row] = values

    def log10_probabilities(self, words: np.ndarray, start: int) -> np.ndarray:
        """For each place of a text the log10 probability of its word after the words before it; a
        text begins as if after others' ends, whose number is `start`. Words with digits still
        need their add-one count as a factor."""
        return self.log10_of_texts([words], start)

    def log10_of_texts(self, texts: list[np.ndarray], start: int) -> np.ndarray:
        """`log10_probabilities` of several texts, one after the other."""
        flat, own = _joined(texts, start)
        parts = [self._logs(flat, at, own[at : at + 32_768]) for at in range(CONTEXT, len(flat), 32_768)]
        return np.concatenate([np.zeros(0), *parts]) / np.log(10)

    def _logs(self, flat: np.ndarray, at: int, own: np.ndarray) -> np.ndarray:
        words = flat[at : at + len(own)][own]
        mean = np.concatenate([self._context(flat, at + i, own[i : i + AT_ONCE])[0] for i in range(0, len(own), AT_ONCE)])

        def log_share(mean: np.ndarray, start: int, mass: np.ndarray, chosen: np.ndarray, which: np.ndarray | None = None) -> np.ndarray:
            """Of the choice among the vectors from `start` on, weighed by `mass` or its row `which`."""
            rows, out = self.values[start : start + mass.shape[-1]], np.empty(len(mean), np.float32)
            for i in range(0, len(mean), AT_ONCE):
                part = slice(i, i + AT_ONCE)
                w = mean[part, :FACTORS] @ rows[:, :FACTORS].T
                w += rows[:, FACTORS]
                w = _exp(w)
                if which is None:
                    total, mine = w @ mass, mass[chosen[part]]
                else:
                    masses = mass.take(which[part], 0)
                    total, mine = np.einsum("nk,nk->n", w, masses), mass[which[part], chosen[part]]
                out[part] = w[np.arange(len(w)), chosen[part]] * mine / total
            return np.log(out, out=out)

        group, n = self.group(words), self.digits
        out = log_share(mean, 2 * self.words, self.group_mass, group)
        order = np.argsort(group.astype(np.min_scalar_type(self.groups)), kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=self.groups))
        words, mean, sums = words[order], mean.take(order, 0), out[order]
        for g in np.unique(group):
            here = slice(ends[g - 1] if g else 0, ends[g])
            if g < self.groups - 1:
                sums[here] += log_share(mean[here], self.words + g * GROUP, self.own_mass[g * GROUP : (g + 1) * GROUP], words[here] - g * GROUP)
            else:
                code, start = words[here] - self.own, self.words + self.own
                two, c = code // n, code % n
                a, b = two // n, two % n
                sums[here] += log_share(mean[here], start, self.two_digits.sum(1), a)
                sums[here] += log_share(mean[here], start + n, self.two_digits, b, a)
                sums[here] += log_share(mean[here], start + 2 * n, self.digit_mass.reshape(n * n, n), c, two)
                sums[here] -= np.log(self.digit_mass[a, b, c])
        out[order] = sums
        return out


def train(texts: list[np.ndarray], start: int, frequency: np.ndarray, seed: int = 11) -> LogBilinearModel:
    """Learns from texts whose words all have vectors of their own. `frequency` has each word's
    count in the corpus."""
    model, rng = LogBilinearModel(frequency + 1, np.zeros((0, 0, 0)), seed), np.random.default_rng(seed)
    for _ in range(ROUNDS):
        model.learn(texts, start, rng)
    return model


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) over all texts of `docs`; each batch of texts is counted before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.column("text"):
                counts.update(tokens(text.as_py() or b""))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "count"])

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word binary, count bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Scorer:
    """What every task needs: places of the known words by count, their log10(count + 1), the
    model's number of each, with one more at the end, and the model."""

    places: dict[bytes, int]
    logs: np.ndarray
    numbers: np.ndarray
    model: LogBilinearModel

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The places of words, -1 for those that aren't known, and their numbers."""
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        numbers, others = self.numbers[places], np.flatnonzero(places < 0)
        numbers[others] = self.model.own + np.fromiter((digit_code(words[i], self.model.digits) for i in others), np.int64, len(others))
        return places, numbers

    @property
    def end(self) -> int:
        return int(self.find([END])[1][0])


def _scorer(counts: DataFrame, n_words: int) -> Scorer:
    """An untrained model of the words of (word, count), of which there are `n_words`. There are
    about as many combinations of digits as words that need them, up to a bound; each also has the
    add-one count of a word that the corpus lacks."""
    top = _frequent(counts, KNOWN_WORDS).toPandas().sort_values(["count", "word"], ascending=[False, True])
    words, mass = [bytes(w) for w in top["word"]], top["count"].to_numpy(np.int64) + 1
    own = min(len(words), OWN_VECTORS)
    digits = min(max(int((n_words - own) ** (1 / 3)), 1), MOST_DIGITS)
    codes = np.fromiter((digit_code(w, digits) for w in words), np.int64, len(words))
    sums = counts.groupBy(_digit_code(F.col("word"), digits).alias("code")).agg(F.sum(F.col("count") + 1).alias("mass")).toArrow()
    others = np.ones(digits**3, np.int64)
    others[sums["code"].to_numpy()] += sums["mass"].to_numpy()
    np.subtract.at(others, codes[:own], mass[:own])
    numbers = np.concatenate([np.arange(own), own + codes[own:], [0]])
    return Scorer({w: i for i, w in enumerate(words)}, np.log10(mass), numbers, LogBilinearModel(mass[:own], others.reshape(digits, digits, digits)))


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words of (word, count), at most `most`. Words are grouped by the size of
    their count, in few groups however many words there are; whole groups are taken from the top."""
    size = F.floor(F.log2("count") * STEPS)
    groups = sorted(counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True)
    taken, least = 0, None
    for group in groups:
        taken += group["n"]
        if taken > most:
            break
        least = group["size"]
    return counts.where(F.lit(False) if least is None else size >= least)


def _numbered(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Per row of `docs` (row, doc_id, held_out, text): the numbers of its words, what the counts of
    known words contribute, and the words still to look up. Training and scoring go on from here, so
    texts are cut into words only once more after counting. A text's numbers are bytes, four each:
    Spark passes these on whole, not one by one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts([batch]):
                rows, texts = [], []
                for text in part.column("text"):
                    words = tokens(text.as_py() or b"")
                    places, numbers = scorer.find(words)
                    known = places >= 0
                    others = scorer.logs[places[known & (numbers >= scorer.model.own)]].sum()
                    rows.append((len(words), int(known.sum()), float(scorer.logs[places[known]].sum()), float(others), [words[i] for i in np.flatnonzero(~known)]))
                    texts.append(numbers.astype(np.int32))
                n_tokens, n_here, log_counts, log_others, rare = zip(*rows, strict=True)
                found = [
                    pa.array([text.tobytes() for text in texts], pa.binary()), pa.array(n_tokens, pa.int64()), pa.array(n_here, pa.int64()),
                    pa.array(log_counts), pa.array(log_others), pa.array(rare, pa.list_(pa.binary())),
                ]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *found], [*kept, *names])

    kept, names = ["row", "doc_id", "held_out"], ["numbers", "n_tokens", "n_here", "log_counts", "log_others", "rare"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row bigint, doc_id {kind}, held_out boolean, numbers binary, n_tokens bigint, n_here bigint, log_counts double, log_others double, rare array<binary>"
    return docs.select(*kept, F.col("text").cast("binary").alias("text")).mapInArrow(scan, schema)


def _texts(numbers: pa.BinaryArray) -> list[np.ndarray]:
    """Each text's word numbers."""
    return [np.frombuffer(text.as_buffer(), np.int32).astype(np.int64) for text in numbers]


def _learn(rows: DataFrame, scorer: Scorer) -> None:
    """Trains on all words of all texts of `rows` (row, numbers), each of which is dealt to one of the
    rounds. In each round every task goes on from the same vectors over its own texts; then each
    vector becomes the mean of what the tasks that trained it have made of it, weighed by how much
    it was trained."""
    model, end = scorer.model, scorer.end
    columns = [f"v{i}" for i in range(FACTORS + 2)]

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, before = np.random.default_rng(11), model.values[:, -1].copy()
        texts, size = [], 0
        for batch in batches:
            for text in _texts(batch.column("numbers")):
                texts.append(text)
                size += len(text)
                if size >= TOKENS_AT_ONCE:
                    model.learn(texts, end, rng)
                    texts, size = [], 0
        model.learn(texts, end, rng)
        weight = model.values[:, -1].astype(np.float64) - before
        rows = np.flatnonzero(weight > 0)
        values = (model.values[rows] * weight[rows, None]).T
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(weight[rows]), *map(pa.array, values)], ["vector", "weight", *columns])

    for i in range(ROUNDS):
        texts = rows.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == i).select("numbers")
        changed = texts.mapInArrow(trained, ", ".join(["vector bigint, weight double", *(f"{c} double" for c in columns)]))
        means = changed.groupBy("vector").agg(*((F.sum(c) / F.sum("weight")).cast("float").alias(c) for c in columns)).toArrow()
        model.values[means["vector"].to_numpy()] = np.column_stack([means[c].to_numpy() for c in columns])


def _scored(rows: DataFrame, scorer: Scorer) -> DataFrame:
    """(row, log_model): the model's log10 probability of each text, but for the counts of words with digits."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = scorer.end
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = _texts(part.column("numbers"))
                begins = np.cumsum([0, *map(len, texts[:-1])])  # no text is without tokens
                logs = np.add.reduceat(scorer.model.log10_of_texts(texts, end), begins)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(logs)], [*kept, "log_model"])

    kept = [c for c in rows.columns if c not in ("numbers", "rare")]
    schema = rows.select(*kept, F.lit(0.0).alias("log_model")).schema
    return rows.select(*kept, "numbers").mapInArrow(scan, schema)


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores every text of `docs` (doc_id, text; other columns are ignored) by a model that never
    saw a seventh of them.

    Returns doc_id, held_out, n_tokens, n_known (tokens that the training texts have),
    train_tokens (all tokens of those texts), base_score (log10 probability by add-one word
    counts) and score (by the log-bilinear model). Rows are held out if the CRC-32 of their doc_id
    as text leaves 2 when divided by 7; a null doc_id isn't. A null text counts as empty: just the
    end token. An empty table gives no rows."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    counts = stored(word_counts(docs.where(~held_out)), "word-counts")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    scorer = _scorer(counts, total["words"])
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), "text")
    rows = stored(_numbered(texts, scorer), "numbered-texts")
    _learn(rows.where("NOT held_out"), scorer)

    found = (
        rows.select("row", F.explode("rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.sum(F.log10(F.col("count") + 1)).alias("log_rare"), F.count(F.lit(1)).alias("n_rare"))
    )
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    all_mass = float(np.log10(total["n"] + total["words"] + 1))
    return _scored(rows, scorer).join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_here") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_rare - F.col("n_tokens") * all_mass).alias("base_score"),
        (F.col("log_model") + F.col("log_others") + log_rare).alias("score"),
    )


def score_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """`score_documents` over the whole `documents` table."""
    return score_documents(read_table(spark, root, "documents"))
