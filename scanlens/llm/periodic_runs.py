"""Stretches of text that repeat themselves: "word word word ..." with any period.

A run is a longest stretch of words with smallest period q (words q apart are equal)
that holds the period at least four times and six words at least.  Runs are found with
a dictionary of basic factors, level by level: every stretch of 1, 2, 4, ... words gets
a number, equal stretches the same one, from the numbers of its two halves.  A factor
that comes again after d words, and once more after another d, proposes the period d;
each level judges the periods of more than half its length up to its length, so every
run is proposed on one level only.  Inside a run each word proposes its period, and
just outside none does, so neighbouring proposals of one period are the whole run.
Factors that stand once in their text drop out early, which leaves little work for
the longer levels.  All texts of a slice are handled together with numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.llm.columnar import SPACED_WORD, Words, mix, split_words, text_slices

#: A run holds its period this often and has this many words at least.
TURNS, LEAST_WORDS = 4, 6
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order that sorts the values and keeps ties in place, whether each sorted value
    equals the one before it, number of each value from 1 on)."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    same = np.zeros(len(values), bool)
    same[1:] = ordered[1:] == ordered[:-1]
    numbers = np.empty(len(values), np.int64)
    numbers[order] = np.cumsum(~same)
    return order, same, numbers


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, length, period) of every run, ordered by first word, then period.
    Words are numbered through all texts of the slice."""
    counts = words.counts
    text = np.repeat(np.arange(len(counts)), counts)
    at, values = np.arange(len(text)), words.hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    found, size = [np.zeros((0, 3), np.int64)], 1
    while len(at):
        order, same, numbers = _numbered(values)
        places = at[order]
        step = np.diff(places)
        thrice = same[1:-1] & same[2:] & (step[:-1] == step[1:]) & (2 * step[:-1] > size) & (step[:-1] <= size)
        period = np.zeros(len(text) + 1, np.int64)
        period[places[:-2][thrice]] = step[:-1][thrice]
        edges = np.flatnonzero(period[1:] != period[:-1]) + 1
        edges = np.concatenate([np.zeros(1, np.int64), edges])
        first, last = edges[:-1], edges[1:]
        q = period[first]
        length = last - 1 - first + 2 * q + size
        long_enough = (q > 0) & (length >= np.maximum(LEAST_WORDS, TURNS * q))
        found.append(np.stack([first, length, q], axis=1)[long_enough])

        again = same.copy()
        again[:-1] |= same[1:]
        number = np.zeros(len(text) + size, np.int64)
        number[places[again]] = numbers[order][again]
        at = np.sort(places[again])
        at = at[number[at + size] > 0]
        at = at[text[at] == text[at + size]]
        values = (number[at] << 32) | number[at + size]
        size *= 2
    runs = np.concatenate(found)
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def _collapsed(data: np.ndarray, offsets: np.ndarray, words: Words, runs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[bytes]:
    """Each text's words, without those that only repeat a run's first period."""
    start, length, period = runs
    edge = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edge, start + period, 1)
    np.add.at(edge, start + length, -1)
    kept = np.cumsum(edge[:-1]) == 0
    whole = np.logical_and.reduceat(np.r_[kept, True], words.bounds[:-1]) | (words.counts == 0)
    texts = []
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        parts = data[a:b].tobytes().split()
        if not whole[i]:
            parts = [parts[k] for k in np.flatnonzero(kept[words.bounds[i] : words.bounds[i + 1]])]
        texts.append(b" ".join(parts))
    return texts


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_slices(batch, "text"):
            words = split_words(data, offsets, SPACED_WORD, fold_case=False)
            runs = find_runs(words)
            texts = pa.array(_collapsed(data, offsets, words, runs), pa.binary()).cast(pa.string())
            bounds = np.searchsorted(runs[0], words.bounds)
            first = np.repeat(words.bounds[:-1], np.diff(bounds))
            fields = [pa.array(column) for column in (runs[0] - first, *runs[1:])]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            rest = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, texts, lists], [*rest.schema.names, "text", "runs"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Documents with every run cut down to its first period.

    ``text`` holds the remaining words, joined by single spaces, and ``runs`` the runs
    of the original text: first word (from 0), length in words, and period, ordered by
    first word, then period.  Words are split at ASCII white space and compared
    exactly.  NULL and blank texts become empty texts without runs.  Other columns
    stay; each row is judged alone, so repeated rows get equal results.
    """
    rest = [docs[c] for c in docs.columns if c not in ("text", "runs")]
    shape = docs.select(*rest, F.lit("").alias("text"), F.array().cast(RUNS).alias("runs")).schema
    return docs.select(*rest, "text").mapInArrow(_collapse, shape)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one (of equal ones the first, then
    that of the smallest period), and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, -run.start, -run.period)))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
