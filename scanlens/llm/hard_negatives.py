"""Hard negatives for contrastive training: rows of other labels that score nearly as
high for an anchor as its positives do.

The anchors are compared with all rows in blocks of bounded size: a block is sent to
every task, which scores its rows by matrix products.  A first pass finds each anchor's
positives.  In a second pass a task keeps the few negatives per positive that can still
be among the first, and packs each pair into a key of anchor, descending score and id.
One shuffle deals the keys by anchor and sorts them within partitions, so that an
iterator sees an anchor's pairs from the best score down: a positive opens a window of
scores, a negative goes to the windows that are open, and no anchor is ever held.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlens.llm.tables import keep

#: Vector components count in steps of 1 / STEPS; larger ones than LARGEST steps count as that.
STEPS, LARGEST = 256, 1 << 22
#: Bytes of the anchors' vectors that are sent to the tasks at a time.
BLOCK_BYTES = 16 << 20
#: Scores that a task works on at a time, and pairs that it holds before it drops the hopeless.
SCORES, HELD = 4_000_000, 1_000_000
#: Anchor, score and id as unsigned integers; the middle byte puts positives before negatives of equal score.
KEY = struct.Struct(">QQBQ")
_SIGN, _ALL = 1 << 63, (1 << 64) - 1
PAIR = "anchor_id bigint, score bigint, id bigint"


@dataclass
class Anchors:
    """A block of anchors: ids, labels and vectors, and once its positives are known
    the lowest and highest score of each one's window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray | None = None
    highest: np.ndarray | None = None


def _steps(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors in whole steps, cut or filled with zeros to ``width`` components."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = np.clip(np.floor(values * STEPS), -LARGEST, LARGEST)
    sizes = vectors.value_lengths().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    row, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = at < width
    out[row[inside], at[inside]] = values[inside]
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 1 << 53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]  # anchor's place in the block, score, id


def _rank(flags: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """For rows in order of anchor: how many flags the anchor has up to each row."""
    total = np.cumsum(flags)
    first = np.searchsorted(anchor, anchor)
    return total - np.r_[0, total][first]


def _best(pairs: Pairs, wanted: int) -> Pairs:
    """The first pairs of each anchor."""
    order = np.lexsort((pairs[2], -pairs[1], pairs[0]))
    anchor, score, row = (x[order] for x in pairs)
    first = _rank(np.ones(len(anchor), np.int64), anchor) <= wanted
    return anchor[first], score[first], row[first]


def _near(pairs: Pairs, block: Anchors, wanted: int) -> Pairs:
    """The first pairs of each anchor in each of its windows."""
    order = np.lexsort((pairs[2], -pairs[1], pairs[0]))
    anchor, score, row = (x[order] for x in pairs)
    needed = np.zeros(len(anchor), bool)
    for low, high in zip(block.lowest.T, block.highest.T, strict=True):
        inside = (score >= low[anchor]) & (score <= high[anchor])
        needed |= inside & (_rank(inside, anchor) <= wanted)
    return anchor[needed], score[needed], row[needed]


def _search(batches: Iterable[pa.RecordBatch], block: Anchors, chosen: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], pruned: Callable[[Pairs], Pairs]) -> Iterator[pa.RecordBatch]:
    """Score all rows against a block; ``chosen`` marks pairs worth a look from (scores,
    equal labels, ids), and ``pruned`` drops those that others have beaten."""
    held: list[Pairs] = []
    rows_at_once = max(1, SCORES // max(1, len(block.ids)))
    for batch in batches:
        for at in range(0, batch.num_rows, rows_at_once):
            part = batch.slice(at, rows_at_once)
            ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
            scores = _scores(block.vectors, _steps(part.column("embedding"), block.vectors.shape[1]))
            anchor, row = np.nonzero(chosen(scores, block.labels[:, None] == labels, ids))
            held.append(pruned((anchor, scores[anchor, row], ids[row])))
            if sum(len(pairs[0]) for pairs in held) > HELD:
                held = [pruned(tuple(map(np.concatenate, zip(*held, strict=True))))]
    if held:
        anchor, score, row = pruned(tuple(map(np.concatenate, zip(*held, strict=True))))
        yield pa.RecordBatch.from_arrays([pa.array(block.ids[anchor]), pa.array(score), pa.array(row)], ["anchor_id", "score", "id"])


def _positives(batches: Iterable[pa.RecordBatch], block: Anchors, wanted: int) -> Iterator[pa.RecordBatch]:
    def chosen(scores: np.ndarray, same: np.ndarray, ids: np.ndarray) -> np.ndarray:
        same = same & (block.ids[:, None] != ids)
        if scores.shape[1] <= wanted:
            return same
        known = np.where(same, scores, np.iinfo(np.int64).min)
        return same & (scores >= np.partition(known, -wanted, axis=1)[:, -wanted, None])

    return _search(batches, block, chosen, lambda pairs: _best(pairs, wanted))


def _negatives(batches: Iterable[pa.RecordBatch], block: Anchors, wanted: int) -> Iterator[pa.RecordBatch]:
    low, high = block.lowest.min(axis=1)[:, None], block.highest.max(axis=1)[:, None]
    return _search(batches, block, lambda scores, same, ids: ~same & (scores >= low) & (scores <= high), lambda pairs: _near(pairs, block, wanted))


def _key(anchor: int, score: int, is_negative: int, row: int) -> bytes:
    """Bytes that sort by anchor, descending score, positives first, and id."""
    return KEY.pack(anchor + _SIGN, _ALL - (score + _SIGN), is_negative, row + _SIGN)


def _windows(keys: Iterable[tuple[bytes, None]], percent: int, wanted: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(anchor, positive, rank, negative, their scores) from sorted keys."""
    current, windows = None, []
    for key, _ in keys:
        anchor, score, is_negative, row = KEY.unpack(key)
        score, row = _ALL - score - _SIGN, row - _SIGN
        if anchor != current:
            current, windows = anchor, []
        if not is_negative:
            windows.append([row, score, 0])
            continue
        windows = [window for window in windows if window[2] < wanted and percent * window[1] <= 100 * score]
        for window in windows:
            window[2] += 1
            yield anchor - _SIGN, window[0], window[2], row, window[1], score


def usable_rows(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers, one for each id: of
    repeated ids the smallest label, then the smallest vector, counts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding")
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the first negatives that score from
    ``percent`` of the positive's score up to that score.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition
    on these.  A row's score is its inner product with the anchor, in whole steps of
    1/256 per component; higher scores come first, then smaller ids.  An anchor's
    positives are its first ``positives`` other rows of the same label, its negatives
    rows of other labels; there may be fewer.  Rows that lack an id, a label or a finite
    vector take no part; components that one of two vectors lacks count as 0.
    """
    spark = vectors.sparkSession
    rows = keep(usable_rows(vectors), "usable-vectors")
    anchors = rows.where(is_anchor)
    count, width = anchors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = count * 8 * max(1, width or 0) // BLOCK_BYTES + 1
    shape = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    found = spark.createDataFrame([], shape)
    for number in range(blocks if count else 0):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        block = Anchors(table["vec_id"].to_numpy(), table["label"].to_numpy(), _steps(table["embedding"].combine_chunks(), width))
        found = found.union(spark.createDataFrame(_mine(rows, block, positives, negatives, percent), shape, verifySchema=False))
    return found


def _mine(rows: DataFrame, block: Anchors, positives: int, negatives: int, percent: int) -> RDD:
    """The hard negatives of one block."""
    spark = rows.sparkSession
    sent = spark.sparkContext.broadcast(block)
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    tops = rows.mapInArrow(lambda batches: _positives(batches, sent.value, positives), PAIR)
    tops = tops.withColumn("place", F.row_number().over(best_first) - 1).where(F.col("place") < positives).collect()

    number = {anchor: i for i, anchor in enumerate(block.ids.tolist())}
    windows = np.full((len(number), positives), -1)  # nothing is in the window of a negative score
    for top in tops:
        windows[number[top.anchor_id], top.place] = top.score
    lowest = np.where(windows < 0, np.iinfo(np.int64).max, -(-percent * windows // 100))
    known = spark.sparkContext.broadcast(replace(block, lowest=lowest, highest=windows))

    below = rows.mapInArrow(lambda batches: _negatives(batches, known.value, negatives), PAIR)
    keys = below.rdd.map(lambda pair: (_key(pair[0], pair[1], 1, pair[2]), None))
    keys = keys.union(spark.sparkContext.parallelize([(_key(top.anchor_id, top.score, 0, top.id), None) for top in tops], 1))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartitionAndSortWithinPartitions(parts, lambda key: zlib.crc32(key[:8]))
    return ordered.mapPartitions(lambda part: _windows(part, percent, negatives))
