"""Removal of long byte strings that occur more than once in a corpus.

Every byte inside a ``SPAN``-byte string that also starts anywhere else goes.
Equal strings choose the same anchor (the smallest hash of their short byte
grams), so each text is cut into fragments, the strings that share one anchor,
and only fragments whose anchor occurs again are looked at further.  Those are
spread over shards of bounded size.  A shard sorts the suffixes of its fragments
(Larsson-Sadakane refinement), measures common prefixes of neighbours (Kasai),
and so finds the strings that repeat.  An anchor with too many fragments for one
shard is split, and its shards are merged by binary search in their sorted
strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.columnar import RangeHash, list_array, shared_rows, sliding_min, text_slices
from scanlens.llm.tables import keep, read_table, text_key

SPAN = 200
#: Long enough that unrelated texts do not share an anchor by chance.
GRAM = 48
SHARD_BYTES = 1 << 20
_SYMBOL_BITS, _FIRST = 9, 7


def _fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) to the fragments of each text: the hash of the anchor, the hash of
    the fragment's bytes, where its first string starts and how many start in it."""
    seen = set()
    for batch in batches:
        for part, data, offsets in text_slices(batch, "text"):
            fresh = np.array([not (k in seen or seen.add(k)) for k in part.column("key").to_pylist()])
            if len(data) < SPAN or not fresh.any():
                continue
            ranges = RangeHash(data)
            at = np.arange(len(data) - GRAM + 1)
            grams = ranges.of(at, at + GRAM)
            lowest = sliding_min((grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), SPAN - GRAM + 1)
            anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
            text = np.searchsorted(offsets, np.arange(len(anchor)), side="right") - 1
            valid = (np.arange(len(anchor)) + SPAN <= offsets[text + 1]) & fresh[text]
            new = valid.copy()
            new[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            counts = np.diff(np.r_[np.cumsum(valid)[first] - 1, valid.sum()])
            owner = text[first]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams[anchor[first]].view(np.int64)),
                    pa.array(ranges.of(first, first + counts + SPAN - 1).view(np.int64)),
                    part.column("key").take(pa.array(owner)),
                    pa.array(first - offsets[owner], pa.int32()),
                    pa.array(counts, pa.int32()),
                ],
                ["anchor", "body", "key", "start", "strings"],
            )


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in shared_rows(batches, ["anchor", "body", "key", "start", "strings"], "anchor", ["key", "start"]):
        yield from rows.combine_chunks().to_batches()


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted fragments of each text."""
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted"), strict=True):
            data, rows = text.as_py().encode(), wanted.as_py()
            columns = {name: [row[name] for row in rows] for name in ("shard", "anchor", "body", "pieces")}
            columns["bytes"] = [data[row["start"] : row["start"] + row["strings"] + SPAN - 1] for row in rows]
            yield pa.RecordBatch.from_pydict(columns)


def suffix_array(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes in order; ``ends`` says for each where its text ends.

    Suffixes start in groups of equal first symbols.  Each round splits only the
    groups that still have several members, by the rank of what follows, and
    doubles the length.  Equal suffixes of different texts stay in text order."""
    count = len(symbols)
    at = np.arange(count)
    padded = np.zeros(count + _FIRST, np.int64)
    padded[:count] = symbols
    value = np.zeros(count, np.int64)
    for j in range(_FIRST):
        value = (value << _SYMBOL_BITS) | np.where(at + j < ends, padded[j : j + count], 0)
    order = np.argsort(value, kind="stable")
    value, slots, length = value[order], at, _FIRST
    rank = np.zeros(count, np.int64)
    while len(slots):
        new = np.ones(len(slots), bool)
        new[1:] = value[1:] != value[:-1]
        first = np.flatnonzero(new)
        sizes = np.diff(np.r_[first, len(slots)])
        rank[order[slots]] = np.repeat(slots[first], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        group = order[slots]
        after = group + length
        value = (rank[group] << 32) | np.where(after < ends[group], rank[np.minimum(after, count - 1)], group)
        by_value = np.argsort(value, kind="stable")
        order[slots], value = group[by_value], value[by_value]
        length *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length (up to ``SPAN``) that each suffix shares with the one before it in
    ``order``.  Moving one position on in a text shortens a shared prefix by one
    symbol at most; all fragments are walked side by side."""
    before = np.full(len(symbols), -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(symbols), np.int64)
    padded = np.concatenate([symbols, np.zeros(SPAN + 1, symbols.dtype)])
    at, ends, length = starts.copy(), ends.copy(), np.zeros(len(starts), np.int64)
    while len(at):
        other = before[at]
        symbol = padded[at + length]
        more = (other >= 0) & (length < SPAN) & (symbol > 0) & (symbol == padded[other + length])
        stop = ~more
        shared[at[stop]] = np.where(other[stop] >= 0, length[stop], 0)
        length = np.where(more, length + 1, np.maximum(length - 1, 0))
        at = at + stop
        left = at < ends
        if not left.all():
            at, ends, length = at[left], ends[left], length[left]
    return shared


def _sort_shard(rows: pa.Table) -> pa.Table:
    """One shard: which strings of each fragment repeat in it (flags), and for
    anchors in several pieces the hashes of all strings."""
    bodies = rows["bytes"].combine_chunks()
    offsets = np.frombuffer(bodies.buffers()[1], np.int32)[bodies.offset : bodies.offset + len(bodies) + 1].astype(np.int64)
    data = np.frombuffer(bodies.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    sizes, offsets = np.diff(offsets), offsets - offsets[0]
    starts = offsets[:-1] + np.arange(len(sizes))  # one end mark, 0, after each fragment
    symbols = np.zeros(len(data) + len(sizes), np.int64)
    symbols[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data.astype(np.int64) + 1
    order = suffix_array(symbols, np.repeat(starts + sizes + 1, sizes + 1))
    shared = common_prefixes(symbols, order, starts, starts + sizes) >= SPAN
    repeated = shared.copy()
    repeated[order[:-1]] |= shared[order[1:]]
    counts = sizes - SPAN + 1
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)
    hashes = np.zeros(0, np.int64)
    split = rows["pieces"].to_numpy() > 1
    if split.any():
        chosen = at[np.repeat(split, counts)] - np.repeat(np.arange(len(sizes)), counts)[np.repeat(split, counts)]
        hashes = RangeHash(data).of(chosen, chosen + SPAN).view(np.int64)
    return pa.table(
        {"anchor": rows["anchor"], "body": rows["body"], "pieces": rows["pieces"], "flags": list_array(repeated[at], counts), "hashes": list_array(hashes, np.where(split, counts, 0))}
    )


def _deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of each fragment, dealt by hash to as many cells as its anchor has
    pieces."""
    names = ["anchor", "cell", "body", "at", "hashes"]
    for batch in batches:
        out = {name: [] for name in names}
        for anchor, body, pieces, hashes in zip(*(batch.column(c) for c in ("anchor", "body", "pieces", "hashes")), strict=True):
            values = hashes.values.to_numpy()
            cells = values % pieces.as_py()
            for cell in np.unique(cells):
                at = np.flatnonzero(cells == cell)
                for name, value in zip(names, (anchor.as_py(), int(cell), body.as_py(), at, values[at]), strict=True):
                    out[name].append(value)
        types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in zip(names, types, strict=True)], names)


def _merge_cell(rows: pa.Table) -> pa.Table:
    """Where each fragment has strings that stand in the cell more than once."""
    hashes = rows["hashes"].combine_chunks().flatten().to_numpy()
    at = rows["at"].combine_chunks().flatten().to_numpy()
    ordered = np.sort(hashes)
    found = np.searchsorted(ordered, hashes, side="right") - np.searchsorted(ordered, hashes, side="left") > 1
    owner = np.repeat(np.arange(rows.num_rows), rows["at"].combine_chunks().value_lengths().to_numpy())
    counts = np.bincount(owner[found], minlength=rows.num_rows)
    return rows.select(["anchor", "body"]).append_column("also", list_array(at[found], counts)).filter(pa.array(counts > 0))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that their repeated strings cover."""
    for batch in batches:
        out = {name: [] for name in ("key", "n_removed", "n_spans", "kept")}
        for key, text, runs in zip(*(batch.column(c) for c in ("key", "text", "runs")), strict=True):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            for run in runs.as_py():
                flags = np.array(run["flags"], np.int64) if run["flags"] else np.ones(run["strings"], np.int64)
                at = run["start"] + np.flatnonzero(flags)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + SPAN, -1)
            covered = np.cumsum(edge[:-1]) > 0
            out["key"].append(key.as_py())
            out["n_removed"].append(int(covered.sum()))
            out["n_spans"].append(int(np.count_nonzero(covered[1:] & ~covered[:-1]) + covered[0]))
            out["kept"].append(data[~covered].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(out["key"], pa.binary()), pa.array(out["n_removed"], pa.int64()), pa.array(out["n_spans"], pa.int64()), pa.array(out["kept"], pa.binary())], list(out))


def remove_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Texts that lose bytes: ``key`` (digest of the text), ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes).

    Strings are judged on the whole input.  NULL and short texts lose nothing; a
    text of ``SPAN`` bytes or more that occurs in several rows loses everything.
    """
    texts = docs.select(text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    row = "anchor bigint, body bigint, key binary, start int, strings int"
    cut = texts.mapInArrow(_fragments, row).repartition("anchor").sortWithinPartitions("anchor", "key", "start")
    repeats = keep(cut.mapInArrow(_repeated, row), "repeated-anchors")

    bodies = repeats.groupBy("anchor", "body").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "strings")).alias("one"))
    bodies = keep(bodies, "bodies")
    anchors = bodies.groupBy("anchor").agg(F.count("*").alias("bodies"), F.sum(F.col("one.strings") + SPAN).alias("size")).where("bodies > 1")
    anchors = keep(anchors, "anchors")
    total = anchors.agg(F.sum("size")).first()[0] or 0
    shards = total // shard_bytes + 1
    pieces = F.ceil(F.col("size") / shard_bytes)
    wanted = bodies.join(anchors, "anchor").select(
        "anchor", "body", "one.*", pieces.alias("pieces"), F.pmod(F.xxhash64("anchor", F.pmod("body", pieces)), F.lit(shards)).alias("shard")
    )
    wanted = wanted.groupBy("key").agg(F.collect_list(F.struct("shard", "anchor", "body", "pieces", "start", "strings")).alias("wanted"))
    wanted = keep(wanted, "wanted-fragments")
    distinct = texts.join(wanted, "key").dropDuplicates(["key"]).select("text", "wanted")
    shard_rows = distinct.mapInArrow(_cut, "shard bigint, anchor bigint, body bigint, pieces bigint, bytes binary")
    judged = shard_rows.groupBy("shard").applyInArrow(_sort_shard, "anchor bigint, body bigint, pieces bigint, flags array<boolean>, hashes array<bigint>")
    judged = keep(judged, "judged-fragments")

    strings = judged.where("pieces > 1").select("anchor", "body", "pieces", "hashes")
    cells = strings.mapInArrow(_deal, "anchor bigint, cell bigint, body bigint, at array<bigint>, hashes array<bigint>")
    merged = cells.groupBy("anchor", "cell").applyInArrow(_merge_cell, "anchor bigint, body bigint, also array<bigint>")
    merged = merged.groupBy("anchor", "body").agg(F.flatten(F.collect_list("also")).alias("also"))
    flags = judged.join(merged, ["anchor", "body"], "left").select(
        "anchor", "body", F.when(F.col("also").isNull(), F.col("flags")).otherwise(F.transform("flags", lambda flag, i: flag | F.array_contains("also", i.cast("bigint")))).alias("flags")
    )
    result = bodies.join(flags, ["anchor", "body"], "left").where("copies > 1 or exists(flags, f -> f)")
    result = result.select("anchor", "body", F.when(F.col("copies") == 1, F.col("flags")).alias("flags"))
    runs = repeats.join(result, ["anchor", "body"]).groupBy("key").agg(F.collect_list(F.struct("start", "strings", "flags")).alias("runs"))

    copied = texts.groupBy("key").agg(F.count("*").alias("rows"), F.first(F.octet_length("text")).alias("size")).where(f"rows > 1 and size >= {SPAN}")
    copied = keep(copied.select("key", F.col("size").cast("bigint").alias("size")), "copied-texts")
    runs = keep(runs.join(copied, "key", "left_anti"), "repeated-runs")
    partly = texts.join(runs, "key").mapInArrow(_remove, "key binary, n_removed bigint, n_spans bigint, kept binary")
    return partly.union(copied.select("key", "size", F.lit(1).cast("bigint"), F.lit(b"")))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed, and a digest of the rest."""
    docs = read_table(spark, folder, "documents")
    removed = remove_repeats(docs).select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.octet_length(text).cast("bigint").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return whole.join(removed, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )
