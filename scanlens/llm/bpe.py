"""Byte-level BPE encoding and decoding by speculation and verification.

A word is first cut greedily into the longest tokens of the vocabulary.  That cut
is the exact encoding if every token is the encoding of its own bytes and no pair
of neighbours would have merged across their border, which one vectorised pass
checks for all words of a batch.  Only words that fail are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.columnar import list_array, text_slices
from scanlens.llm.tables import read_table

#: The published split pattern of byte-level vocabularies.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words remembered between batches of a task.
REMEMBERED = 300_000
_NEVER = 1 << 40


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of one tokenizer file."""

    def __init__(self, definition: str) -> None:
        content = json.loads(definition)
        letters = {letter: b for b, letter in enumerate(byte_letters())}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ids = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in self.special}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        pairs = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
        merges = [tuple(self.ids[bytes(letters[c] for c in part)] for part in pair) for pair in pairs]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made_by = [self.ids[self.tokens[a] + self.tokens[b]] for a, b in merges]
        self.single = [self.ids[bytes([b])] for b in range(256)]
        size = max(self.tokens) + 1
        self.made, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        for rank, (a, b) in enumerate(merges):
            token = self.made_by[rank]
            if self.made[token] < 0:
                self.made[token], self.left[token], self.right[token] = rank, a, b
        packed = np.array([(a << 32) | b for a, b in merges], np.int64).reshape(-1)
        order = np.argsort(packed)
        self._packed, self._order = packed[order], order
        # A token that merging its own bytes does not give can't stand in an encoding.
        self.whole = {token for token, i in self.ids.items() if len(token) == 1 or self.merge(token) == [i]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding: merge the pair of the lowest rank, wherever it stands,
        until no pair can merge."""
        parts, ranks_of, made = [self.single[byte] for byte in word], self.ranks.get, self.made_by
        while True:
            ranks = [ranks_of(pair, _NEVER) for pair in zip(parts, parts[1:])]
            lowest = min(ranks, default=_NEVER)
            if lowest == _NEVER:
                return parts
            if ranks.count(lowest) == 1:
                at = ranks.index(lowest)
                parts[at : at + 2] = [made[lowest]]
                continue
            merged, at = [], 0
            for found in [i for i, rank in enumerate(ranks) if rank == lowest]:
                if found >= at:  # else its left part has just been used
                    merged += parts[at:found]
                    merged.append(made[lowest])
                    at = found + 2
            parts = merged + parts[at:]

    def propose(self, word: bytes) -> list[int]:
        """Longest token first, from left to right."""
        found, at = [], 0
        while at < len(word):
            end = min(len(word), at + self.longest)
            while word[at:end] not in self.whole:
                end -= 1
            found.append(self.ids[word[at:end]])
            at = end
        return found

    def _rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = (a.astype(np.int64) << 32) | b
        at = np.minimum(np.searchsorted(self._packed, pair), len(self._packed) - 1)
        return np.where(self._packed[at] == pair, self._order[at], _NEVER)

    def border_holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For neighbouring tokens: True where nothing merges across their border.

        While the two tokens form, a row of smaller parts faces each other at the
        border.  Going back in time, the part made last is taken apart; two parts
        that face each other would merge if their own merge ranks before both of
        those that use them up (of equal ranks, the left one comes first)."""
        holds = np.ones(len(a), bool)
        at, a, b = np.arange(len(a)), a.copy(), b.copy()
        a_used, b_used = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(at):
            rank = self._rank_of(a, b)
            merges = (rank < a_used) & (rank <= b_used) & (rank < _NEVER)
            holds[at[merges]] = False
            a_made, b_made = self.made[a], self.made[b]
            open_ = ~merges & (np.maximum(a_made, b_made) >= 0)
            at, a, b, a_used, b_used, a_made, b_made = (x[open_] for x in (at, a, b, a_used, b_used, a_made, b_made))
            later_a = a_made > b_made
            a_used, b_used = np.where(later_a, a_made, a_used), np.where(later_a, b_used, b_made)
            a, b = np.where(later_a, self.right[a], a), np.where(later_a, b, self.left[b])
        return holds

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as the bytes of 32-bit integers."""
        data = [word.encode() for word in words]
        proposed = [self.propose(word) for word in data]
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        ids = np.fromiter(chain.from_iterable(proposed), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = owner[1:] == owner[:-1]
        pairs = (ids[:-1][inner] << 32) | ids[1:][inner]
        known, place = np.unique(pairs, return_inverse=True)
        failed = owner[1:][inner][~self.border_holds(known >> 32, known & 0xFFFFFFFF)[place]]
        flat, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(sizes)).tolist()
        encoded = [flat[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.unique(failed).tolist():
            encoded[i] = array("i", self.merge(data[i])).tobytes()
        return encoded


class Pieces:
    """Byte strings numbered from 0, joined by number with numpy."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._data = np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, numbers: np.ndarray) -> bytes:
        return self._data[spread(self._starts[numbers], self.sizes[numbers])].tobytes()


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of consecutive ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Encoder:
    """Encodes whole texts; remembers the ids of words between batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self._known = vocabulary, {}

    def split(self, text: str) -> list[str]:
        special = self.vocabulary.special
        if not any(token in text for token in special):
            return WORD.findall(text)
        parts = self.vocabulary.special_split.split(text)
        return [word for part in parts for word in ([part] if part in special else WORD.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text)."""
        if len(self._known) > REMEMBERED:
            self._known = {}
        known, special = self._known, self.vocabulary.special
        cut = [self.split(text) for text in texts]
        distinct = dict.fromkeys(chain.from_iterable(cut))
        new = [word for word in distinct if word not in known]
        plain = [word for word in new if word not in special]
        known.update(zip(plain, self.vocabulary.encode_words(plain), strict=True))
        known.update((word, array("i", [special[word]]).tobytes()) for word in new if word in special)
        ids = [known[word] for word in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        starts = np.cumsum(sizes) - sizes
        number = dict(zip(distinct, range(len(distinct)), strict=True))
        words = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64)
        bounds = np.cumsum([0, *map(len, cut)])
        ends = np.concatenate([[0], np.cumsum(sizes[words])])
        return flat[spread(starts[words], sizes[words])], np.diff(ends[bounds])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(Vocabulary(definition))


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> Pieces:
    tokens = _encoder(definition).vocabulary.tokens
    return Pieces([tokens.get(i, b"") for i in range(max(tokens) + 1)])


def _encode(batches: Iterable[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Replaces the column ``text`` by ``ids``."""
    encoder = _encoder(definition)
    for batch in batches:
        for part, data, offsets in text_slices(batch, "text", max_bytes=1 << 20):
            texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            ids, counts = encoder.encode(texts)
            rest = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, list_array(ids, counts)], [*rest.schema.names, "ids"])


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    for ids in column:
        yield ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)


def _decode(batches: Iterable[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Adds the column ``text``; bytes that are no valid UTF-8 become U+FFFD."""
    pieces = _token_bytes(definition)
    for batch in batches:
        texts = [pieces.join(ids).decode("utf-8", "replace") for ids in _lists(batch.column("ids"))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def read_definition(spark: SparkSession, path: str) -> str:
    """The JSON of a tokenizer file; a local path or any that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids (NULL text: none); other columns
    stay.  The strings of special tokens in a text become those tokens."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(docs.sparkSession, tokenizer))
    rest = [docs[c] for c in docs.columns if c not in ("text", "ids")]
    shape = docs.select(*rest, F.array().cast("array<int>").alias("ids")).schema
    return docs.select(*rest, "text").mapInArrow(lambda batches: _encode(batches, definition.value), shape)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``, the text that ``ids`` stand for, in place of any such column."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(encoded.sparkSession, tokenizer))
    encoded = encoded.drop("text")
    shape = encoded.withColumn("text", F.lit("")).schema
    return encoded.mapInArrow(lambda batches: _decode(batches, definition.value), shape)


def _digests(batches: Iterable[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Digests of ids and decoded texts."""
    decimals = Pieces([b"%d," % i for i in range(len(_token_bytes(definition).sizes))])
    for batch in batches:
        lists = list(_lists(batch.column("ids")))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(ids) for ids in lists], pa.int64()),
                pa.array([hashlib.sha256(decimals.join(ids)[:-1]).hexdigest() for ids in lists]),
                pa.array([hashlib.sha256(text.as_py().encode()).hexdigest() for text in batch.column("text")]),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: token count, and digests of the ids and of the text decoded from
    them.  Encoding, decoding and hashing run in one pass over the texts."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    definition = spark.sparkContext.broadcast(read_definition(spark, path))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    shape = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.mapInArrow(lambda batches: _digests(_decode(_encode(batches, definition.value), definition.value), definition.value), shape)
