"""Text kernels over Arrow string columns.

An Arrow string column keeps all texts of a batch in one byte buffer.  The
functions here split that buffer into words, hash words and runs of words, and
find sliding minima with numpy, without making a Python object per word.
Texts are UTF-8 throughout; a word class is a table over byte values, which is
exact because the classes treat every non-ASCII character alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD6E8FEB86659FD93
#: Text handled at a time; the arrays of a slice take some 50 times as much.
SLICE_BYTES = 1_000_000


def _byte_table(keep) -> np.ndarray:
    return np.array([bool(keep(b)) for b in range(256)])


#: Digits, letters and every non-ASCII character.
ALNUM_WORD = _byte_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or 0x41 <= b <= 0x5A or b >= 0x80)
#: Everything but ASCII white space.
SPACED_WORD = _byte_table(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D))
#: A-Z to a-z, all else unchanged.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES, max_rows: int = 8192) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of up to ``max_rows`` texts and about ``max_bytes``
    of text (one text at least) and yield (slice, bytes, offsets of the texts).
    NULL is empty.

    Arrow keeps the memory of earlier batches, also between the tasks of a worker;
    it goes back to the system here, so that an executor's workers stay small."""
    pa.default_memory_pool().release_unused()
    texts = batch.column(column)
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), at + max_rows, len(texts))
        yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> U64(31))) * U64(0x7FB5D329728EA185)
    x = (x ^ (x >> U64(27))) * U64(0x81DADEF4BC2DD44D)
    return x ^ (x >> U64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, U64), np.full(size, inverse, U64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class RangeHash:
    """Position-independent hashes of any byte range of one buffer."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(16, int(len(data) + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum((data.astype(U64) + U64(1)) * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


@dataclass
class Words:
    """Words of a slice: byte ranges, hashes, and per text the range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
    """Maximal runs of ``word_bytes`` in each text, with A-Z read as a-z if ``fold_case``."""
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, RangeHash(LOWER[data] if fold_case else data).of(starts, ends), np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on (across text ends;
    callers keep the positions that fit)."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, U64)
    for j in range(length):
        total = total * U64(_STEP) + hashes[j : j + count]
    return mix(total + U64(length))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """Arrow lists of the given lengths over one flat array."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def shared_rows(batches: Iterable[pa.RecordBatch], names: list[str], group: str, same: list[str]) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray]]:
    """From rows sorted by ``group``, those whose group has several rows.

    Neighbours of a group that agree in ``same`` count once.  Yields (rows, for
    each of them the first row of its group, and False where the group surely has
    just two rows).  Only one row is held between batches, so a group may be of any
    size.
    """
    held, told = None, False
    for batch in batches:
        rows = pa.Table.from_batches([batch]).select(names)
        if held is not None:
            rows = pa.concat_tables([held, rows])
        if not rows.num_rows:
            continue
        rows = rows.combine_chunks()
        copy = np.zeros(rows.num_rows, bool)
        copy[1:] = True
        for name in [group, *same]:
            column = rows[name].combine_chunks()
            copy[1:] &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        rows = rows.filter(pa.array(~copy))
        value = rows[group].to_numpy()
        starts = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
        sizes = np.diff(np.r_[starts, len(value)])
        out = np.repeat(sizes > 1, sizes)
        last, was_told = int(starts[-1]), told
        told = bool(sizes[-1] > 1 or (told and last == 0))
        if was_told:
            out[0] = False
        held = rows.slice(last, 1)
        if out.any():
            many = sizes > 2
            many[0] = many[-1] = True  # these may go on in other batches
            yield rows.filter(pa.array(out)), rows.take(pa.array(np.repeat(starts, sizes)[out])), np.repeat(many, sizes)[out]
