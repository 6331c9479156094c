"""Benchmark decontamination by winnowed word fingerprints.

A document word is contaminated when it lies inside a run of ``SPAN`` words
that also stands in a benchmark item.  Each text keeps the smallest k-gram hash
of every sliding window, so two texts that share a run of ``SPAN`` words share a
fingerprint.  Documents and items that share one are compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.columnar import ALNUM_WORD, list_array, run_hashes, sliding_min, split_words, text_slices
from scanlens.llm.tables import keep, read_table, small_side, text_key

SPAN = 10
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words_of(text: str) -> list[str]:
    return WORD.findall(text.translate(_ASCII_LOWER))


def winnow(hashes: np.ndarray, bounds: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that cover every run of ``span`` words: (text number, hash), distinct.

    The k-grams are half a span long; a window holds all k-grams of one span."""
    size = (span + 1) // 2
    lowest = sliding_min(run_hashes(hashes, size), span - size + 1)
    fits = np.maximum(np.diff(bounds) - span + 1, 0)
    text = np.repeat(np.arange(len(fits)), fits)
    at = np.arange(len(text)) - np.repeat(np.cumsum(fits) - fits, fits) + np.repeat(bounds[:-1], fits)
    prints = lowest[at]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (prints[1:] != prints[:-1])
    return text[new], prints[new] ^ np.uint64(span)


def _fingerprints(spans: list[int], whole: bool):
    """Batches of (key, text) to (key, n_words, prints).  ``whole``: texts are
    benchmark items, whose only span is their own length where that is shorter."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                words = split_words(data, offsets, ALNUM_WORD)
                found = []
                for span in spans:
                    text, prints = winnow(words.hashes, words.bounds, span)
                    if whole and span < SPAN:
                        own = words.counts[text] == span
                        text, prints = text[own], prints[own]
                    found.append((text, prints))
                text, prints = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(text, kind="stable")
                counts = np.bincount(text, minlength=part.num_rows)
                lists = list_array(prints[order].view(np.int64), counts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key"), pa.array(words.counts), lists], ["doc_id", "key", "n_words", "prints"]
                )

    return run


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact hits of each text against the items that share a fingerprint with it."""
    for batch in batches:
        keys, hits, found = [], [], []
        for key, text, items in zip(*(batch.column(c) for c in ("key", "text", "items")), strict=True):
            runs = defaultdict(set)
            for item in items.as_py():
                words = words_of(item["text"])
                size = min(SPAN, len(words))
                for i in range(len(words) - size + 1):
                    runs[tuple(words[i : i + size])].add(item["item_id"])
            words, ids = words_of(text.as_py()), set()
            hit = np.zeros(len(words) + 1, np.int64)
            for size in {len(x) for x in runs}:
                for i in range(len(words) - size + 1):
                    if known := runs.get(tuple(words[i : i + size])):
                        ids |= known
                        hit[i] += 1
                        hit[i + size] -= 1
            if ids:
                keys.append(key.as_py())
                hits.append(int(np.count_nonzero(np.cumsum(hit))))
                found.append(sorted(ids))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(hits, pa.int64()), pa.array(found, pa.list_(pa.string()))], ["key", "n_hit", "items"]
        )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Benchmark passages in documents.

    Returns (profiles, leaks): one row per document with ``doc_id``, ``key`` (the
    digest of its text) and ``n_words``; and one row per contaminated text with
    ``key``, ``n_hit`` (words inside shared runs) and ``items`` (ids as text).
    Items without an id or without words are ignored; repeated items count once;
    an item shorter than ``SPAN`` words must stand in the document as a whole.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).where("item_id is not null").distinct()
    kind = "doc_id string, key binary, n_words bigint, prints array<bigint>"
    marked = items.select(F.col("item_id").alias("doc_id"), text_key(F.col("text")).alias("key"), "text")
    item_prints = keep(marked.mapInArrow(_fingerprints(list(range(1, SPAN + 1)), whole=True), kind), "item-prints")
    lengths = item_prints.select(F.least("n_words", F.lit(SPAN)).alias("n")).where("n > 0").distinct()
    spans = sorted(row.n for row in lengths.collect()) or [SPAN]

    source = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    doc_kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key binary, n_words bigint, prints array<bigint>"
    profiles = keep(source.mapInArrow(_fingerprints(spans, whole=False), doc_kind), "document-prints")

    wanted = item_prints.select(F.explode("prints").alias("print"), F.col("doc_id").alias("item_id")).distinct()
    wanted = small_side(keep(wanted, "wanted-prints"), 64)
    shared = profiles.select("key", F.explode("prints").alias("print")).join(wanted, "print").select("key", "item_id").distinct()
    shared = shared.join(items, "item_id").groupBy("key").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    shared = small_side(keep(shared, "shared-prints"), 2048)
    suspects = source.select("key", "text").join(shared, "key")
    leaks = suspects.mapInArrow(_compare, "key binary, n_hit bigint, items array<string>").dropDuplicates(["key"])
    return profiles.select("doc_id", "key", "n_words"), keep(leaks, "leaks")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    leaks = find_leaks(docs, benchmark)[1].select(F.col("key").alias("leaked_key"))
    return docs.join(leaks, text_key(docs["text"]) == leaks["leaked_key"], "left_anti")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items found."""
    profiles, leaks = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return profiles.join(leaks, "key", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.array_size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
