"""Near-duplicate documents: an exact Jaccard join on word n-grams.

All distinct n-grams have one global order, rarest first, and the order is cut
into fragments.  Two texts can only be similar enough if they share an n-gram
among the first quarter of their own, so those n-grams propose pairs; the
overlap of a proposed pair is counted in each fragment separately and summed.

Groups of copies never become all their pairs.  Within the texts that share an
n-gram, every text is first paired with one leader only, and further pairs are
tried only between texts that these links left in different components.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.columnar import SPACED_WORD, list_array, run_hashes, shared_rows, split_words, text_slices
from scanlens.llm.components import components
from scanlens.llm.tables import keep, read_table, small_side, text_key

WORDS = 5
#: Similar means: FROM * size of the intersection >= LEAST * size of the union.
LEAST, FROM = 75, 100
#: Frequencies are counted for groups of n-grams with equal leading hash bits.
BUCKET_BITS = 20
FRAGMENTS = 8
#: Each text also keeps how many of its n-grams fall into each of these cells.
CELLS = 512
_PIECE = 4096


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, n-gram hash), distinct, in the order of the texts.  A text of
    fewer words than an n-gram has its whole sequence as its only member."""
    words = split_words(data, offsets, SPACED_WORD)
    texts, hashes = [], []
    for size in range(1, WORDS + 1):
        fits = np.maximum(words.counts - WORDS + 1, 0) if size == WORDS else (words.counts == size).astype(np.int64)
        text = np.repeat(np.arange(len(fits)), fits)
        at = np.arange(len(text)) - np.repeat(np.cumsum(fits) - fits, fits) + np.repeat(words.bounds[:-1], fits)
        texts.append(text)
        hashes.append(run_hashes(words.hashes, size)[at])
    text, shingles = np.concatenate(texts), np.concatenate(hashes)
    order = np.argsort(shingles)
    order = order[np.argsort(text[order].astype(np.uint16), kind="stable")]
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return text[new], shingles[new]


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with the size of its set; at the end of the task, how
    many different texts hold an n-gram of each bucket, in pieces."""
    names = ["doc_id", "key", "n_shingles", "cells", "piece", "counts"]
    counts, seen, kind = np.zeros(1 << BUCKET_BITS, np.int64), set(), None
    for batch in batches:
        kind = batch.schema.field("doc_id").type
        for part, data, offsets in text_slices(batch, "text"):
            text, shingles = shingle_sets(data, offsets)
            sizes = np.bincount(text, minlength=part.num_rows)
            fresh = np.array([not (k in seen or seen.add(k)) for k in part.column("key").to_pylist()])
            counts += np.bincount(_buckets(shingles[fresh[text]]), minlength=len(counts))
            cells = np.bincount(text * CELLS + (shingles & np.uint64(CELLS - 1)).astype(np.int64), minlength=part.num_rows * CELLS)
            cells = np.minimum(cells, 255).astype(np.uint8).tobytes()
            cells = [cells[i * CELLS : (i + 1) * CELLS] if new else None for i, new in enumerate(fresh)]
            none = [pa.nulls(part.num_rows, pa.int32()), pa.nulls(part.num_rows, pa.binary())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("key"), pa.array(sizes), pa.array(cells, pa.binary()), *none], names)
    if kind is not None:
        pieces = len(counts) // _PIECE
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(pieces, kind), pa.nulls(pieces, pa.binary()), pa.nulls(pieces, pa.int64()), pa.nulls(pieces, pa.binary()), pa.array(np.arange(pieces), pa.int32()), pa.array([zlib.compress(piece.tobytes(), 1) for piece in counts.astype(np.int32).reshape(-1, _PIECE)])],
            names,
        )


def _add_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            total[piece] = total.get(piece, 0) + np.frombuffer(zlib.decompress(counts), np.int32).astype(np.int64)
    for piece, counts in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), list_array(counts, np.array([len(counts)]))], ["piece", "counts"])


def global_order(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rank of every bucket, rarest first, and the fragment each one lies in
    (fragments hold about equally many n-grams).  Both arrays have a fixed size."""
    pieces = profiles.where("piece is not null").select("piece", "counts").repartition("piece")
    rows = pieces.mapInArrow(_add_pieces, "piece int, counts array<bigint>").collect()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for row in rows:
        counts[row.piece * _PIECE : (row.piece + 1) * _PIECE] = row.counts
    order = np.argsort(counts, kind="stable")
    rank = np.empty(len(counts), np.uint32)
    rank[order] = np.arange(len(counts))
    mass = np.cumsum(counts[order])
    fragment = np.empty(len(counts), np.int32)
    fragment[order] = np.minimum((mass - counts[order]) * FRAGMENTS // max(1, mass[-1]), FRAGMENTS - 1)
    return rank, fragment


def _prefixes(rank):
    """Each text's first n-grams in the global order: as many as leave fewer than
    ``LEAST`` percent of its set behind them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, seen = rank.value, set()
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                text, shingles = shingle_sets(data, offsets)
                fresh = np.array([not (k in seen or seen.add(k)) for k in part.column("key").to_pylist()])
                own = fresh[text]
                text, shingles = text[own], shingles[own]
                if not len(text):
                    continue
                sizes = np.bincount(text, minlength=part.num_rows)
                place = (text.astype(np.uint64) << np.uint64(51)) | (ranks[_buckets(shingles)].astype(np.uint64) << np.uint64(51 - BUCKET_BITS))
                place |= (shingles << np.uint64(BUCKET_BITS)) >> np.uint64(13 + BUCKET_BITS)
                order = np.argsort(place)
                place, starts = place[order], np.cumsum(sizes) - sizes
                at = np.arange(len(text)) - np.repeat(starts, sizes)
                keep_first = sizes - (LEAST * sizes + FROM - 1) // FROM + 1
                last = place[np.minimum(starts + keep_first, len(place)) - 1]
                head = place <= np.repeat(last, sizes)  # with all that tie with the last one
                rows = text[order][head]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[order][head].view(np.int64)), pa.array(at[head], pa.int32()), pa.array(sizes[rows], pa.int32()), part.column("key").take(pa.array(rows))],
                    ["gram", "place", "size", "key"],
                )

    return run


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by n-gram to the rows of n-grams that several texts share, each
    with the first row of its n-gram as leader, and whether there may be more than two."""
    for members, leaders, many in shared_rows(batches, ["gram", "place", "size", "key"], "gram", ["key"]):
        for name in ("place", "size", "key"):
            members = members.append_column(f"lead_{name}", leaders[name])
        members = members.append_column("many", pa.array(many))
        yield from members.combine_chunks().to_batches()


def _can_match(a_place: str, a_size: str, b_place: str, b_size: str) -> str:
    """Sizes are compatible, and what follows the shared n-gram can still reach the
    overlap that similarity needs."""
    return (
        f"{FROM} * least({a_size}, {b_size}) >= {LEAST} * greatest({a_size}, {b_size}) and "
        f"{FROM + LEAST} * least({a_size} - {a_place}, {b_size} - {b_place}) >= {LEAST} * ({a_size} + {b_size})"
    )


def _cells_fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose cell counts differ too much share too few n-grams; they go."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int64) for c in ("a_cells", "b_cells"))
        total = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
        fits = (FROM + LEAST) * np.abs(a - b).sum(axis=1) <= (FROM - LEAST) * total
        yield batch.filter(pa.array(fits)).select(["a", "b", "a_size", "b_size"])


def _segments(fragment, whole: bool):
    """The n-grams of each text by fragment, as their ``whole`` hashes or the last 32 bits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = fragment.value
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                text, shingles = shingle_sets(data, offsets)
                cell = text * FRAGMENTS + fragments[_buckets(shingles)]
                order = np.argsort(cell, kind="stable")
                counts = np.bincount(cell, minlength=part.num_rows * FRAGMENTS)
                full = np.flatnonzero(counts)
                grams = shingles[order].view(np.int64) if whole else shingles[order].astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(full // FRAGMENTS)), pa.array(full % FRAGMENTS, pa.int32()), list_array(grams, counts[full])],
                    ["key", "fragment", "grams"],
                )

    return run


def _overlaps(pairs: DataFrame, texts: DataFrame, fragment, whole: bool) -> DataFrame:
    """The written pairs (a, b, a_size, b_size) with ``surplus``: how far their overlap,
    summed over the fragments, lies above what similarity needs."""
    ends = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    wanted = small_side(keep(ends, "pair-texts"), 64)
    # Copies of a text may stand in many tasks; its n-grams must count once.
    once = texts.join(wanted, "key").dropDuplicates(["key"])
    segments = keep(once.mapInArrow(_segments(fragment, whole), f"key bigint, fragment int, grams array<{'bigint' if whole else 'int'}>"), "segments")
    # Only one side's n-grams travel for each pair; those of the other, often the leader
    # of many texts, are sent once.
    sent = segments.withColumnsRenamed({"key": "b", "grams": "b_grams"}).join(small_side(pairs, 128), "b")
    partial = sent.join(segments.withColumnsRenamed({"key": "a", "grams": "a_grams"}), ["a", "fragment"])
    common = F.array_size(F.array_intersect("a_grams", "b_grams"))
    summed = partial.groupBy("a", "b", "a_size", "b_size").agg(F.sum(common).alias("common"))
    return summed.withColumn("surplus", F.expr(f"{FROM + LEAST} * common - {LEAST} * (a_size + b_size)"))


def _similar(pairs: DataFrame, texts: DataFrame, cells: DataFrame, fragment) -> DataFrame:
    """The pairs (a, b) of those proposed that are similar enough.

    Half of each n-gram's hash is compared first.  Different n-grams may agree in it, so
    pairs near the limit are counted again with whole hashes."""
    pairs = small_side(keep(pairs, "proposed-pairs"), 128)
    sided = cells.select(F.col("key").alias("a"), F.col("cells").alias("a_cells")).join(pairs, "a")
    sided = small_side(keep(sided, "sided-pairs"), CELLS + 128)
    sided = cells.select(F.col("key").alias("b"), F.col("cells").alias("b_cells")).join(sided, "b")
    pairs = keep(sided.mapInArrow(_cells_fit, "a bigint, b bigint, a_size int, b_size int").distinct(), "pairs")

    # Two n-grams agree by chance a_size * b_size / 2**35 times; many times that is allowed for.
    near = F.expr(f"abs(surplus) <= {FROM + LEAST} * (2 + a_size * (b_size / pow(2, 32)))")
    counted = keep(_overlaps(pairs, texts, fragment, False).withColumn("near", near).where("near or surplus > 0"), "overlaps")
    close = keep(counted.where("near").select("a", "b", "a_size", "b_size"), "close-pairs")
    exact = _overlaps(close, texts, fragment, True).where("surplus >= 0")
    return keep(counted.where("not near").select("a", "b").union(exact.select("a", "b")), "similar")


def near_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of near-duplicate texts.

    Returns (profiles, groups): a row per document with ``doc_id``, ``key`` (the
    digest of its text), ``number`` and ``n_shingles``; and a row per text that is linked
    to a different text, with ``node`` (its number) and ``root`` (the number of its group).
    A text's number is a 64-bit hash of its digest, which halves what is shuffled.
    NULL and wordless texts have an empty set and link with nothing.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    profiles = keep(source.mapInArrow(_profile, f"doc_id {kind}, key binary, n_shingles bigint, cells binary, piece int, counts binary"), "profiles")
    rank, fragment = (spark.sparkContext.broadcast(x) for x in global_order(profiles))
    number = F.xxhash64("key")
    texts, cells = source.select(number.alias("key"), "text"), profiles.where("cells is not null").select(number.alias("key"), "cells")

    heads = texts.mapInArrow(_prefixes(rank), "gram bigint, place int, size int, key bigint")
    member = "gram bigint, place int, size int, key bigint, lead_place int, lead_size int, lead_key bigint, many boolean"
    blocks = keep(heads.repartition("gram").sortWithinPartitions("gram", "place", "key").mapInArrow(_blocks, member), "blocks")

    # Two texts alone with an n-gram are compared.  In larger circles each text is
    # compared with one leader, the one that it shares most n-grams with.
    met = blocks.where("key <> lead_key").where(_can_match("lead_place", "lead_size", "place", "size"))
    often = met.where("many").groupBy("key", "size", "lead_key", "lead_size").agg(F.count("*").alias("shared"))
    closest = often.groupBy("key", "size").agg(F.max(F.struct("shared", "lead_key", "lead_size")).alias("by")).select("by.lead_key", "key", "by.lead_size", "size")
    led = met.where("not many").select(*closest.columns).union(closest).distinct().toDF("a", "b", "a_size", "b_size")
    links = _similar(led, texts, cells, fragment)
    groups = keep(components(links), "groups")

    # Larger circles may hide links between texts that no leader brought together.
    roots = small_side(groups, 128).withColumnRenamed("node", "key")
    rooted = blocks.where("many").join(roots, "key", "left").select("gram", "place", "size", "key", F.coalesce("root", "key").alias("root"))
    mixed = rooted.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    mixed = small_side(keep(mixed.select("gram"), "mixed-grams"), 32)
    rooted = keep(rooted.join(mixed, "gram"), "mixed-blocks")
    across = rooted.alias("x").join(rooted.alias("y"), F.expr("x.gram = y.gram and x.root < y.root and " + _can_match("x.place", "x.size", "y.place", "y.size")))
    across = across.select(F.col("x.key").alias("a"), F.col("y.key").alias("b"), F.col("x.size").alias("a_size"), F.col("y.size").alias("b_size")).distinct()
    late = _similar(across, texts, cells, fragment)
    if not late.isEmpty():
        groups = keep(components(links.union(late)), "groups")
    return profiles.where("piece is null").select("doc_id", "key", number.alias("number"), "n_shingles"), groups


def _members(profiles: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents with the group of their text; equal texts form a group of their own."""
    root = F.coalesce(F.unhex(F.hex("root")), "key").alias("root")
    return profiles.join(groups, profiles["number"] == groups["node"], "left").select("doc_id", "n_shingles", "key", root)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: that of the
    smallest ``doc_id``.  Documents without words all stay."""
    profiles, groups = near_duplicates(docs)
    rows = _members(profiles.where("n_shingles > 0"), groups).groupBy("root", "doc_id", "key").agg(F.count("*").alias("rows"))
    first = rows.groupBy("root").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    stays = F.struct("doc_id", "key").eqNullSafe(F.col("first"))
    extra = rows.join(first, "root").where(~stays | (F.col("rows") > 1)).select(F.col("doc_id").alias("extra_id"), F.col("key").alias("extra_key"), stays.alias("stays"))
    extra = small_side(keep(extra, "extra-documents"), 64)

    def same(side: DataFrame):
        return docs["doc_id"].eqNullSafe(side["extra_id"]) & (text_key(docs["text"]) == side["extra_key"])

    repeated = extra.where("stays")  # rows that stand several times in the table: one stays
    return docs.join(extra, same(extra), "left_anti").union(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its n-gram set and the smallest doc_id of its group."""
    members = _members(*near_duplicates(read_table(spark, folder, "documents")))
    firsts = members.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    return members.join(firsts, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")
    )
