"""Counting the tokens of texts under a byte-pair vocabulary, without making the tokens.

Texts are cut into words as the vocabulary's tokenizer cuts them. The symbols of a word, at first
its bytes, stand in a linked list, and its adjacent pairs that the vocabulary merges wait in a heap.
The pair of lowest rank is merged again and again, the leftmost first of equal ones. Each merge makes
one symbol of two, so a word has as many tokens as it had symbols, less the merges.

A task remembers the counts of words that it has seen, since few distinct words make up most texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
REMEMBERED = 500_000  # words whose counts a task remembers before it starts over
LONG_WORD = 64  # longer words rarely come again and aren't remembered

# The public split pattern of byte-level vocabularies: contractions, runs of letters, of digits and
# of other characters, each with one space before it, and white space. Which characters are letters
# depends on the library's Unicode version, so the newest ones may be cut unlike elsewhere.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass
class Merges:
    """`ranks` has the rank of each pair of symbols that merges; each of the `specials` is one token
    wherever it stands in a text."""

    ranks: dict[tuple[str, str], int]
    specials: list[str]


def byte_symbols() -> dict[int, str]:
    """How vocabulary files write each byte: printable Latin-1 characters stand for themselves, the
    other bytes take the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def load_merges(path: str | None = None) -> Merges:
    """The merges of a byte-level vocabulary in the `tokenizers` JSON format; by default a public one
    in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        stored = json.load(file)
    cut, added = stored["pre_tokenizer"], stored["added_tokens"]
    if stored["normalizer"] or cut["type"] != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]:
        raise ValueError("only byte-level vocabularies that take texts as they are can be counted")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError("special tokens that depend on the text around them aren't supported")
    pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"])
    return Merges({pair: rank for rank, pair in enumerate(pairs)}, [t["content"] for t in added])


def tokens_of_word(symbols: str, ranks: dict[tuple[str, str], int]) -> int:
    """The number of tokens that a word of these symbols ends up with."""
    rank_of = ranks.get
    parts: list[str | None] = list(symbols)
    end = len(parts)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    # One number holds a pair's rank and the place of its left symbol.
    heap = [rank * end + at for at, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
    heapify(heap)
    count = end
    while heap:
        rank, left = divmod(heappop(heap), end)
        right = after[left]
        if right == end or parts[left] is None or rank_of((parts[left], parts[right])) != rank:
            continue  # one of the two symbols has merged with another neighbour since
        merged = parts[left] = parts[left] + parts[right]
        parts[right] = None
        count -= 1
        after[left] = following = after[right]
        if following < end:
            before[following] = left
            if (found := rank_of((merged, parts[following]))) is not None:
                heappush(heap, found * end + left)
        if (previous := before[left]) >= 0 and (found := rank_of((parts[previous], merged))) is not None:
            heappush(heap, found * end + previous)
    return count


class WordCounts(dict):
    """Token counts by word, found when first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int]) -> None:
        super().__init__()
        self.ranks, self.symbols = ranks, byte_symbols()

    def __missing__(self, word: str) -> int:
        count = tokens_of_word(word.encode().decode("latin-1").translate(self.symbols), self.ranks)
        if len(word) <= LONG_WORD:
            self[word] = count
        return count


class Counter:
    """Counts the tokens of texts, remembering those of words."""

    def __init__(self, merges: Merges) -> None:
        self.known = WordCounts(merges.ranks)
        self.words = regex.compile(WORDS)
        self.specials = re.compile("|".join(map(re.escape, sorted(merges.specials, key=len, reverse=True))) or r"(?!)")

    def count(self, text: str) -> int:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = self.specials.split(text)
        return len(parts) - 1 + sum(sum(map(self.known.__getitem__, self.words.findall(part))) for part in parts)


def token_counts(docs: DataFrame, merges: Merges, limit: int = TOKEN_LIMIT) -> DataFrame:
    """The number of tokens of every text of `docs` (doc_id, text; other columns are ignored).

    One row per row of `docs`: doc_id, n_bytes (of the text in UTF-8), n_tokens, and over_limit,
    whether there are more than `limit` tokens. No begin or end token is counted. Null and empty texts
    have 0 bytes and tokens. Repeated rows are counted each; an empty table gives no rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(merges)
        for batch in batches:
            counts = np.fromiter((counter.count(t.as_py() or "") for t in batch.column("text")), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = sized.mapInArrow(scan, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """`token_counts` over the whole `documents` table with the default vocabulary."""
    return token_counts(read_table(spark, root, "documents"), load_merges())
