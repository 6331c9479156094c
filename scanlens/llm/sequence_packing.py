"""Packing tokenised documents into training sequences of equal length.

Documents are cut into pieces of at most one sequence; whole-sequence pieces stand
alone.  The others start in bins filled in order of arrival, and a local search then
swaps them: the fullest bin with room takes the piece, or the exchange of one or two of
its pieces for one of a bin no fuller, that fills it best.  Every step raises the sum of
squared fills, so room gathers in few bins until they are empty.  Pieces are dealt at
random to groups of bounded size that are searched apart.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.bpe import WORD, byte_letters, read_definition
from scanlens.llm.columnar import text_slices
from scanlens.llm.tables import keep, read_table

#: Tokens of a sequence, and the id that ends each document.
CAPACITY, END = 1024, 2
#: Pieces that one task packs together, on average.
GROUP = 20_000


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tiktoken.Encoding:
    """A byte-level tokenizer file for the encoder that merges by token id."""
    content = json.loads(definition)
    letters = {letter: b for b, letter in enumerate(byte_letters())}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ids = {token: i for token, i in content["model"]["vocab"].items() if token not in special}
    made = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in content["model"]["merges"]]
    if made != sorted(made):
        raise ValueError("the tokenizer's ids must be in the order of its merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in ids.items()}
    return tiktoken.Encoding("documents", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens=special)


def _pieces(batches: Iterable[pa.RecordBatch], definition: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    tokenizer, closing = _tokenizer(definition), np.array([end], "<u4")
    for batch in batches:
        for part, data, offsets in text_slices(batch, "text"):
            texts = (data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True))
            ids = [tokenizer.encode_to_numpy(text, allowed_special="all") for text in texts]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) + 1
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(ids)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = sizes - (counts - 1) * capacity
            start = np.where(piece > 0, first[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[row])
            flat = np.concatenate([*chain.from_iterable((x, closing) for x in ids)]).astype("<u4")
            ends = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int64)
            packed = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
            rest = part.drop_columns(["text"]).take(pa.array(row))
            columns = {"piece": pa.array(piece, pa.int32()), "start": pa.array(start), "length": pa.array(length), "ids": packed.cast(pa.binary())}
            yield pa.RecordBatch.from_arrays([*rest.columns, *columns.values()], [*rest.schema.names, *columns])


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Documents as pieces of up to ``capacity`` tokens, in place of ``text``.

    A document's tokens are those of its text (NULL: none; strings of special tokens
    are those tokens) and ``end``.  Longer ones are cut into full pieces, except for the
    first, which may be shorter.  Each piece has its number ``piece`` from 0, the
    ``start`` of its tokens in the document, its ``length`` and its ``ids`` as unsigned
    little-endian 32-bit integers.  Other columns stay.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(docs.sparkSession, tokenizer))
    rest = [docs[c] for c in docs.columns if c not in ("text", "piece", "start", "length", "ids")]
    shape = docs.select(*rest, F.lit(0).alias("piece"), F.lit(0).cast("bigint").alias("start"), F.lit(0).cast("bigint").alias("length"), F.lit(b"").alias("ids")).schema
    return docs.select(*rest, "text").mapInArrow(lambda batches: _pieces(batches, definition.value, capacity, end), shape)


class Bins:
    """Pieces in bins, and the local search that empties bins."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.contents, self.fill = [], []
        for piece, length in enumerate(lengths):
            if not self.fill or self.fill[-1] + length > capacity:
                self.contents.append([])
                self.fill.append(0)
            self.contents[-1].append(piece)
            self.fill[-1] += length

    def search(self) -> None:
        """Improve until a pass over the bins with room changes nothing."""
        while self._pass():
            pass

    def _pass(self) -> bool:
        self._bin_of, self._waiting = {}, [[] for _ in range(self.capacity + 1)]
        self._counts, self._lengths = [0] * (self.capacity + 1), 0
        by_fill = [[] for _ in range(self.capacity + 1)]
        for number, fill in enumerate(self.fill):
            if 0 < fill < self.capacity:
                by_fill[fill].append(number)
                for piece in self.contents[number]:
                    self._offer(piece, number)
        changed = False
        for fill in range(self.capacity - 1, 0, -1):
            for number in by_fill[fill]:  # a bin that gives comes again further down
                if self.fill[number] != fill or not self.contents[number] or self.contents[number][0] not in self._bin_of:
                    continue
                for piece in self.contents[number]:
                    self._withdraw(piece)
                while self.fill[number] < self.capacity and (found := self._best(number)):
                    changed = True
                    self._exchange(number, *found, by_fill)
        return changed

    def _offer(self, piece: int, number: int) -> None:
        length = self.lengths[piece]
        self._bin_of[piece] = number
        self._waiting[length].append(piece)
        self._counts[length] += 1
        self._lengths |= 1 << length

    def _withdraw(self, piece: int) -> None:
        length = self.lengths[piece]
        del self._bin_of[piece]
        self._counts[length] -= 1
        if not self._counts[length]:
            self._lengths ^= 1 << length

    def _best(self, number: int) -> tuple[tuple[int, ...], int] | None:
        """(pieces to give, length to take) that fill a bin best: for nothing, for one
        piece, or for two.  Of equal ones the longest is taken, since short pieces fit
        anywhere later."""
        room, best, gain = self.capacity - self.fill[number], None, (0, 0)
        lengths, pieces = Counter(), []
        for piece in self.contents[number]:  # a third piece of one length adds no choice
            lengths[self.lengths[piece]] += 1
            if lengths[self.lengths[piece]] <= 2:
                pieces.append(piece)
        for given in chain([()], ((piece,) for piece in pieces), combinations(pieces, 2)):
            size = sum(self.lengths[piece] for piece in given)
            length = (self._lengths & ((2 << (size + room)) - 1)).bit_length() - 1
            if length > size and (length - size, length) > gain:
                gain, best = (length - size, length), (given, length)
        return best

    def _exchange(self, number: int, given: tuple[int, ...], length: int, by_fill: list[list[int]]) -> None:
        while (taken := self._waiting[length].pop()) not in self._bin_of:
            pass
        other = self._bin_of[taken]
        self._withdraw(taken)
        self.contents[other].remove(taken)
        self.contents[number].append(taken)
        for piece in given:
            self.contents[number].remove(piece)
            self.contents[other].append(piece)
            self._offer(piece, other)
        gain = length - sum(self.lengths[piece] for piece in given)
        self.fill[number] += gain
        self.fill[other] -= gain
        by_fill[self.fill[other]].append(other)


def _pack_group(rows: pa.Table, capacity: int) -> pa.Table:
    bins = Bins(rows["length"].to_pylist(), capacity)
    bins.search()
    sequence, offset = np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
    group = rows["group"][0].as_py()
    for number, pieces in enumerate(bins.contents):
        at = 0
        for piece in pieces:
            sequence[piece], offset[piece] = (group << 32) + number, at
            at += bins.lengths[piece]
    return rows.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add to pieces (any rows with a ``length`` from 1 to ``capacity``) the sequence
    that each is in and its ``offset`` there; sequences have no gaps and no overlaps."""
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "group")]
    pieces = keep(pieces.select(*names, F.monotonically_increasing_id().alias("group")), "pieces")
    full = pieces.where(F.col("length") == capacity).select(*names, (-1 - F.col("group")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)
    groups = rest.count() // GROUP + 1
    rest = rest.withColumn("group", F.pmod(F.xxhash64("group"), F.lit(groups)))
    return full.union(rest.groupBy("group").applyInArrow(lambda rows: _pack_group(rows, capacity), full.schema))


def fill_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that have their ``ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece.ids)).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut_documents(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
