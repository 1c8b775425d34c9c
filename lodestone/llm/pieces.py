"""Encoding texts into SentencePiece ids and decoding them again.

A text is cut into the vocabulary pieces with the highest sum of log scores (the Viterbi path of a
unigram model). Pieces are looked up in a double-array trie: one addition and one comparison per
byte. Characters without a piece of their own fall back to byte pieces, so that every text decodes
to exactly itself. Spaces belong to the pieces that follow them (the vocabulary writes them as
U+2581); encoding adds one space in front and decoding takes it away.

No piece goes on past the start of a space, so each stretch between such places has its own best
path. A task remembers the paths of stretches that it has seen, and finds those of all new ones at
once with numpy.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"  # how the vocabulary writes a space
UNKNOWN_PENALTY = 10.0  # below the lowest piece score, for characters that fall back to bytes
WINDOW = 1024  # places of the trie that are tried at once
REMEMBERED = 200_000  # stretches whose paths a task remembers before it starts over


@dataclass
class Vocabulary:
    """Pieces by id as bytes, with log scores, and the trie that finds them.

    The trie's state t follows state s on byte c if t = base[s] + c + 1 and check[t] = s; piece[t]
    is the id of the piece that ends there, or -1."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    stretch: re.Pattern[bytes]


def _log_scores(scores: np.ndarray) -> np.ndarray:
    """Log probabilities of pieces. A vocabulary learned by merging stores whole negative merge
    ranks instead; by Zipf's law the piece at place r has a probability in proportion to 1/r."""
    if not len(scores) or (scores != np.round(scores)).any():
        return scores
    place = np.empty(len(scores))
    place[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
    return -np.log(place * (1 / np.arange(1, len(scores) + 1)).sum())


def _double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, check and piece of the trie over `pieces`."""
    tree: dict = {}
    for text, number in pieces.items():
        node = tree
        for byte in text:
            node = node.setdefault(byte + 1, {})
        node[0] = number
    base, check, piece = (np.full(4 * WINDOW, x, np.int32) for x in (0, -1, -1))
    check[0] = -2
    start, last, todo = 0, 0, [(0, tree)]
    while todo:
        state, node = todo.pop()
        codes = [c for c in node if c]
        piece[state] = node.get(0, -1)
        if not codes:
            continue
        at = start
        while True:  # the first place where the slots of all children are free
            if at + 2 * WINDOW > len(check):
                base, check, piece = (np.concatenate([x, np.full(len(x), y, np.int32)]) for x, y in ((base, 0), (check, -1), (piece, -1)))
            free = np.logical_and.reduce([check[at + c : at + c + WINDOW] == -1 for c in codes])
            if free.any():
                break
            at += WINDOW
        if at > start and len(codes) == 1:
            start = at  # what lies before is full
        at += int(free.argmax())
        base[state] = at
        for c in codes:
            check[at + c] = state
            todo.append((at + c, node[c]))
            last = max(last, at + c)
    end = last + 258  # a step from any state stays inside the arrays
    return base[:end], check[:end], piece[:end]


def make_vocabulary(pieces: list[str], scores: list[float], byte_ids: list[int], special_ids: set[int]) -> Vocabulary:
    """`byte_ids` has the ids of the 256 byte pieces; special pieces stand for no text."""
    texts = [p.replace(MARKER, " ").encode() for p in pieces]
    plain = [i for i in range(len(pieces)) if i not in special_ids and i not in set(byte_ids)]
    log_scores = np.zeros(len(pieces))
    log_scores[plain] = _log_scores(np.array([scores[i] for i in plain], float))
    for i in special_ids:
        texts[i] = b""
    for byte, i in enumerate(byte_ids):
        texts[i] = bytes([byte])
    found = {texts[i]: i for i in reversed(plain)}
    if any(re.search(b"[^ ] ", t) for t in found):
        raise ValueError("a piece goes on past the start of a space; such vocabularies aren't supported")
    stretch = rb" *[^ ]+| +" if any(b"\n" in t for t in found) else rb"\n| *[^ \n]+| +"
    return Vocabulary(texts, log_scores, np.array(byte_ids), *_double_array(found), re.compile(stretch))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces; by default a public one in
    the folder that the environment variable TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(model.get_piece_size())
    return make_vocabulary(
        [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
        [i for i in ids if model.is_byte(i)], {i for i in ids if model.is_control(i) or model.is_unknown(i)},
    )


def best_paths(v: Vocabulary, stretches: list[bytes]) -> list[list[int]]:
    """The ids on each stretch's best path. All stretches are walked at once, byte by byte."""
    size = np.array([len(s) for s in stretches])
    width = int(size.max())
    text = np.frombuffer(b"".join(s.ljust(width + 1, b"\0") for s in stretches), np.uint8).reshape(len(stretches), width + 1)
    unknown = v.scores.min() - UNKNOWN_PENALTY
    best = np.full((len(stretches), width + 1), -np.inf)
    best[:, 0] = 0
    step = np.zeros((len(stretches), width + 1), np.int32)
    chosen = np.full((len(stretches), width + 1), -1, np.int32)
    for i in range(width):
        rows = np.flatnonzero((best[:, i] > -np.inf) & (i < size))
        if not len(rows):
            continue
        lead = text[rows, i]
        char = 1 + (lead >= 0xC0).astype(np.int32) + (lead >= 0xE0) + (lead >= 0xF0)
        lacks, begun = np.ones(len(stretches), bool), rows
        state = np.zeros(len(rows), np.int64)
        at, sizes = i, np.zeros(len(stretches), np.int32)
        sizes[rows] = char
        while len(rows):
            to = v.base[state] + text[rows, at] + 1
            ok = (v.check[to] == state) & (at < size[rows])
            rows, state, at = rows[ok], to[ok], at + 1
            if not len(rows):
                break
            ends = v.piece[state] >= 0
            here, number = rows[ends], v.piece[state[ends]]
            lacks[here[sizes[here] == at - i]] = False
            score = best[here, i] + v.scores[number]
            better = score > best[here, at]
            here, number = here[better], number[better]
            best[here, at], step[here, at], chosen[here, at] = score[better], at - i, number
        rows = begun[lacks[begun]]
        end, score = i + sizes[rows], best[rows, i] + unknown
        better = score > best[rows, end]
        rows, end = rows[better], end[better]
        best[rows, end], step[rows, end], chosen[rows, end] = score[better], sizes[rows], -1
    paths = []
    for row, stretch in enumerate(stretches):
        path, end, steps, ids = [], len(stretch), step[row].tolist(), chosen[row].tolist()
        while end:
            begin = end - steps[end]
            path += [ids[end]] if ids[end] >= 0 else v.byte_ids[list(stretch[begin:end])][::-1].tolist()
            end = begin
        paths.append(path[::-1])
    return paths


class Encoder:
    """Encodes texts, remembering the paths of stretches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.known = vocabulary, {}

    def _learn(self, stretches: set[bytes]) -> None:
        new = sorted(stretches - self.known.keys(), key=len)
        at = 0
        while at < len(new):  # stretches of like length together, in parts of bounded size
            most = len(new[at]) * 5 // 4 + 4
            end = at
            while end < len(new) and len(new[end]) <= most and (end - at) * most < 2**20:
                end += 1
            end = max(end, at + 1)
            self.known.update(zip(new[at:end], best_paths(self.vocabulary, new[at:end]), strict=True))
            at = end

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each UTF-8 text."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        cut = [self.vocabulary.stretch.findall(b" " + t) if t else [] for t in texts]
        self._learn(set(chain.from_iterable(cut)))
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, c)), np.int32) for c in cut]


def _parts(texts: pa.Array, most: int = 2**22) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in order, in parts of about `most` bytes, each with the place of its first."""
    part, size, start = [], 0, 0
    for at, text in enumerate(texts):
        part.append((text.as_py() or "").encode())
        size += len(part[-1])
        if size >= most:
            yield start, part
            part, size, start = [], 0, at + 1
    if part:
        yield start, part


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`docs` with the column `ids`: its text's piece ids. A null text is encoded as the empty
    one, without ids. A column of that name is replaced; the others pass through."""
    docs = docs.drop("ids")
    schema = docs.withColumn("ids", F.array(F.lit(0))).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for start, part in _parts(batch.column("text")):
                found = encoder.encode(part)
                ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate([*found, np.zeros(0, np.int32)]))
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(part)).columns, ids], [*batch.schema.names, "ids"])

    return docs.mapInArrow(scan, schema)


def decode_ids(ids: list[int], pieces: list[bytes]) -> str:
    """The text of piece ids; bytes that aren't valid UTF-8 become U+FFFD."""
    return b"".join(map(pieces.__getitem__, ids))[1:].decode("utf-8", "replace")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`encoded` with the column `decoded`: the text that its column `ids` stands for. Null ids
    decode to null."""
    encoded = encoded.drop("decoded")
    schema = encoded.withColumn("decoded", F.lit("").cast("string")).schema
    schema["decoded"].nullable = True
    pieces = vocabulary.pieces

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [decode_ids(ids.values.to_numpy().tolist(), pieces) if ids.is_valid else None for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(scan, schema)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every text of `docs` (doc_id, text; other columns are ignored) as piece ids and back.

    One row per row of `docs`: doc_id, ids, n_ids and decoded, which equals the text; null and
    empty texts have no ids and decode to the empty text. An empty table gives no rows."""
    return decode(encode(docs.select("doc_id", "text"), vocabulary).drop("text"), vocabulary).select(
        "doc_id", "ids", F.size("ids").alias("n_ids"), "decoded"
    )


def round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    """`round_trip` over the whole `documents` table with the default vocabulary."""
    return round_trip(read_table(spark, root, "documents"), load_vocabulary())
