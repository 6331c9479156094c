"""Toxicity scores from the nearest labelled examples.

A text is a TF-IDF vector over the words and word beginnings that set toxic
examples apart.  Its nearest examples by cosine are found exactly in an inverted
index whose blocks know their largest weights, so most blocks are never opened.
Similar examples vote with their similarity, and the vote is calibrated on the
examples themselves, each judged by the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.columnar import ALNUM_WORD, LOWER, RangeHash, list_array, run_hashes, split_words, text_slices
from scanlens.llm.tables import keep, read_table, small_side, text_key

#: Labelled rows to learn from, at most, of each class.
EXAMPLES = 2000
#: Terms of the vectors, at most.
TERMS = 2048
#: A term stands in this share of the toxic examples at least, and in three.
LEAST_SHARE = 0.01
LEAST_ASSOCIATION = 15.0
BEGINNINGS = (4, 5, 6)
NEIGHBOURS = 15
TOXIC_FROM = 0.7
_BLOCK = 64


def held_out(doc_id):
    """Rows whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, term) for each word and each beginning of a longer word, and a
    sketch of each text that near copies mostly share."""
    words = split_words(data, offsets, ALNUM_WORD)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    ranges, sizes = RangeHash(LOWER[data]), words.ends - words.starts
    texts, terms = [text], [words.hashes]
    for size in BEGINNINGS:
        long = sizes > size
        texts.append(text[long])
        terms.append(ranges.of(words.starts[long], words.starts[long] + size) ^ np.uint64(size))
    sketch = np.zeros(len(words.counts), np.uint64)
    runs, full = run_hashes(words.hashes, 3), words.counts >= 3
    for i in np.flatnonzero(full):
        sketch[i] = runs[words.bounds[i] : words.bounds[i + 1] - 2].min()
    return np.concatenate(texts), np.concatenate(terms), sketch


def _example_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in text_slices(batch, "text"):
            text, terms, sketch = _terms(data, offsets)
            pairs = np.unique(np.stack([text.astype(np.uint64), terms]), axis=1) if len(text) else np.zeros((2, 0), np.uint64)
            counts = np.bincount(pairs[0].astype(np.int64), minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array(sketch.view(np.int64)), list_array(pairs[1].view(np.int64), counts)], ["toxic", "sketch", "terms"]
            )


def _vectors(terms):
    """Counts of the chosen terms in each text, by their number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = terms.value
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                text, found, _ = _terms(data, offsets)
                at = np.minimum(np.searchsorted(chosen, found), max(0, len(chosen) - 1))
                known = chosen[at] == found if len(chosen) else np.zeros(len(found), bool)
                cells, counts = np.unique(text[known] * TERMS + at[known], return_counts=True)
                sizes = np.bincount(cells // TERMS, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key"), list_array((cells % TERMS).astype(np.int32), sizes), list_array(counts.astype(np.int32), sizes)],
                    ["doc_id", "key", "terms", "counts"],
                )

    return run


@dataclass
class Index:
    """Inverted index of unit vectors, in blocks of neighbouring examples."""

    idf: np.ndarray
    weights: np.ndarray  # (terms, examples)
    largest: np.ndarray  # (terms, blocks)
    toxic: np.ndarray
    names: np.ndarray
    votes: np.ndarray  # calibration: votes seen, ascending
    rates: np.ndarray  # and the share of toxic rows at each
    unknown: float  # score of a text without any term

    def unit(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt((weights**2).sum())

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The examples most similar to a vector, exactly: blocks are opened by their
        upper bound until none can hold a better one."""
        bounds = weights @ self.largest[terms]
        best, similar = np.zeros(0, np.int64), np.zeros(0)
        blocks = np.argsort(-bounds, kind="stable")
        for first in range(0, len(blocks), 8):
            if bounds[blocks[first]] <= 0 or (len(similar) == count and similar[-1] > bounds[blocks[first]]):
                break
            ids = (blocks[first : first + 8, None] * _BLOCK + np.arange(_BLOCK)).ravel()
            ids = ids[ids < len(self.toxic)]
            best = np.concatenate([best, ids])
            similar = np.concatenate([similar, weights @ self.weights[np.ix_(terms, ids)]])
            order = np.lexsort((best, -similar))[:count]
            best, similar = best[order], similar[order]
        return best[similar > 0], similar[similar > 0]

    def vote(self, near: np.ndarray, similar: np.ndarray) -> float:
        return float((similar * self.toxic[near]).sum() / similar.sum()) if len(near) else -1.0

    def score(self, vote: float) -> float:
        return float(np.interp(vote, self.votes, self.rates)) if vote >= 0 and len(self.votes) else self.unknown


def _rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Closest non-decreasing sequence: neighbours that fall are averaged."""
    runs: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        runs.append([value, weight, 1])
        while len(runs) > 1 and runs[-2][0] >= runs[-1][0]:
            value_b, weight_b, size_b = runs.pop()
            value_a, weight_a, size_a = runs.pop()
            total = weight_a + weight_b
            runs.append([(value_a * weight_a + value_b * weight_b) / total, total, size_a + size_b])
    return np.repeat([r[0] for r in runs], [int(r[2]) for r in runs])


def build_index(examples: list, idf: np.ndarray, class_rows: dict[int, int]) -> Index:
    """Index of the example vectors, with votes calibrated to the share of toxic rows
    among all labelled ones."""
    toxic = np.array([row.toxic for row in examples], np.int64)
    count = -(-max(1, len(examples)) // _BLOCK) * _BLOCK
    index = Index(idf, np.zeros((len(idf), count)), np.zeros(0), toxic, np.array([str(row.doc_id) for row in examples]), np.zeros(0), np.zeros(0), 0.0)
    units = []
    for i, row in enumerate(examples):
        terms = np.array(row.terms, np.int64)
        units.append((terms, index.unit(terms, np.array(row.counts)) if len(terms) else np.zeros(0)))
        index.weights[terms, i] = units[-1][1]
    index.largest = index.weights.reshape(len(idf), -1, _BLOCK).max(axis=2)
    share = np.array([class_rows.get(c, 0) / max(1, (toxic == c).sum()) for c in (0, 1)])
    weight, votes = share[toxic], np.full(len(examples), -1.0)
    for i, (terms, unit) in enumerate(units):
        if len(terms):
            near, similar = index.nearest(terms, unit, NEIGHBOURS + 1)
            votes[i] = index.vote(near[near != i], similar[near != i])
    silent = votes < 0
    index.unknown = float((weight * toxic)[silent].sum() / max(1e-9, weight[silent].sum()))
    order = np.flatnonzero(~silent)[np.argsort(votes[~silent], kind="stable")]
    levels, first = np.unique(votes[order], return_index=True)
    if len(levels):
        mass = np.add.reduceat(weight[order], first)
        index.votes, index.rates = levels, _rising(np.add.reduceat((weight * toxic)[order], first) / mass, mass)
    return index


def _score(index):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = index.value
        for batch in batches:
            scores, evidence = [], []
            for terms, counts in zip(batch.column("terms"), batch.column("counts"), strict=True):
                near, vote = np.zeros(0, np.int64), -1.0
                if len(terms):
                    numbers = terms.values.to_numpy()
                    near, similar = model.nearest(numbers, model.unit(numbers, counts.values.to_numpy()), NEIGHBOURS)
                    vote = model.vote(near, similar)
                scores.append(model.score(vote))
                evidence.append(model.names[near].tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string()))], ["doc_id", "key", "score", "evidence"]
            )

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row per document: ``doc_id``, ``key`` (digest of its text), ``score`` (0 to 1)
    and ``evidence`` (ids of the examples that voted).

    Labels without an id or a class are ignored, as are those of held-out ids.  A
    text without any known term, such as an empty one, scores the share of toxic
    rows among such examples.  Without examples of both classes every score is that
    of the class there is, or 0.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    class_rows = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.where(f"toxic = {c}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES) for c in (0, 1)]
    chosen = F.broadcast(keep(chosen[0].union(chosen[1]), "chosen-labels"))
    examples = keep(source.join(chosen, "doc_id").dropDuplicates(["doc_id"]), "examples")

    seen = keep(examples.mapInArrow(_example_terms, "toxic int, sketch bigint, terms array<bigint>").dropDuplicates(["sketch"]), "example-terms")
    sizes = {row.toxic: row["count"] for row in seen.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    counted = seen.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    share = F.lit(bad / max(1, bad + good))
    rate = F.col("bad") / F.col("all")
    rest = F.col("all") - F.col("bad")
    association = 2 * (F.col("bad") * F.log(rate / share) + F.when(rest > 0, rest * F.log((1 - rate) / (1 - share))).otherwise(0.0))
    telling = counted.where(F.col("bad") >= max(3, LEAST_SHARE * bad)).where(rate > share).withColumn("association", association)
    telling = telling.where(F.col("association") >= LEAST_ASSOCIATION).orderBy(F.desc("association"), "term").limit(TERMS)
    terms = np.sort(np.array([row.term for row in telling.collect()], np.int64).view(np.uint64))

    shape = f"doc_id {kind}, key binary, terms array<int>, counts array<int>"
    sent = spark.sparkContext.broadcast(terms)
    vectors = keep(source.mapInArrow(_vectors(sent), shape), "term-counts")
    having = {row.term: row["count"] for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    idf = np.log1p(vectors.count() / np.array([having.get(i, 1) for i in range(len(terms))], float)) if len(terms) else np.zeros(1)
    rows = examples.select("doc_id", "key", "text").mapInArrow(_vectors(sent), shape).join(chosen, "doc_id").orderBy("doc_id").collect()
    index = spark.sparkContext.broadcast(build_index(rows, idf, class_rows))
    # The table is small, but scoring is work: spread it beyond what its size asks for.
    spread = vectors.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(_score(index), f"doc_id {kind}, key binary, score double, evidence array<string>")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC_FROM``, with all their columns."""
    toxic = score_toxicity(docs, labels).where(F.col("score") >= TOXIC_FROM).select(F.col("key").alias("toxic_key")).distinct()
    toxic = small_side(keep(toxic, "toxic-texts"), 64)
    return docs.join(toxic, text_key(docs["text"]) == toxic["toxic_key"], "left_anti")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its score, the verdict, and the examples behind it."""
    scores = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")
