"""Licence notices in documents, by the relative positions of rare words.

Every licence word of a document is kept with its position.  An index of short
licence notices knows the words of each key phrase that are rarest in the whole
corpus; where they stand as far apart as in the notice, they agree on where it would
begin.  A notice counts once its key phrase is found at that place word by word, so
it is found whatever else the document holds.  Everything is built from Spark
expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.tables import keep, read_table, text_key

#: Phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Short notices: label, words, and the phrase among them that must stand.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "released to the public domain under cc0 1 0 universal", "public domain"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "copy modify and or distribute"),
    ("lgpl", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]
#: Words too common to say anything about licences; positions of the others are kept.
COMMON = frozenset("a and any are for in is of or the this to under use with without work".split())
#: Rarest words of a key phrase, which must agree on a place; each phrase has as many
#: licence words at least.
RAREST = 2


def words_of(text: Column) -> Column:
    """Words of a text with A-Z read as a-z.  Two capitals outside ASCII whose small
    letters lie inside it are masked, so that only A-Z change class."""
    small = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), "[İK]", "�"))
    return F.array_remove(F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _stands(words: Column, at: Column, phrase: str) -> Column:
    return reduce(lambda a, b: a & b, [F.coalesce(F.get(words, at + j) == word, F.lit(False)) for j, word in enumerate(phrase.split())])


def _places(words: Column, at: Column, phrases: dict[str, str], name: str) -> Column:
    """Where each phrase stands among ``at``, with the value it maps to."""

    def places(phrase: str, value: str) -> Column:
        starts = F.filter(at, lambda i: _stands(words, i, phrase))
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(value).alias(name)))

    return F.concat(*[places(*pair) for pair in phrases.items()])


def _index(spark: SparkSession) -> DataFrame:
    """A row for each licence word of each notice, with its place, the number of such
    words, the key phrase and where it begins, and whether the word is part of it."""
    rows = []
    for number, (label, notice, phrase) in enumerate(NOTICES):
        words = notice.split()
        size, phrase_at = sum(word not in COMMON for word in words), len(notice[: notice.index(phrase)].split())
        for place, word in enumerate(words):
            if word not in COMMON:
                row = {"notice": number, "label": label, "word": word, "place": place, "size": size, "phrase": phrase, "phrase_at": phrase_at}
                row["key_word"] = phrase_at <= place < phrase_at + len(phrase.split())
                rows.append(F.struct(*[F.lit(value).alias(name) for name, value in row.items()]))
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """A row per document: ``doc_id``, ``n_words``, ``places`` (``at``, ``label``) of
    the base phrases, ``notices`` (labels found by the index) and ``coverage``, the
    largest share of a notice's licence words that stand in place.

    NULL and empty texts have no words and no labels.
    """
    spark = docs.sparkSession
    known = {word for _, notice, _ in NOTICES for word in notice.split()} - COMMON | {phrase.split()[0] for phrase in PHRASES}
    scanned = docs.select("doc_id", text_key(F.col("text")).alias("key"), words_of(F.col("text")).alias("words"))
    scanned = scanned.withColumn("at", F.array_compact(F.transform("words", lambda word, i: F.when(word.isin(*sorted(known)), i))))
    scanned = scanned.select(
        "doc_id",
        "key",
        F.size("words").cast("bigint").alias("n_words"),
        _places(F.col("words"), F.col("at"), PHRASES, "label").alias("places"),
        F.transform("at", lambda i: F.struct(i.alias("at"), F.get("words", i).alias("word"))).alias("seen"),
        _places(F.col("words"), F.col("at"), {key: key for _, _, key in NOTICES}, "phrase").alias("standing"),
    )
    scanned = keep(scanned, "licence-words")

    texts = scanned.where("size(standing) > 0").select("key", "seen", "standing").dropDuplicates(["key"])
    having = scanned.select(F.explode(F.array_distinct("seen.word")).alias("word")).groupBy("word").agg(F.count("*").alias("having"))
    seen = texts.select("key", F.explode("seen").alias("hit")).select("key", "hit.*")

    index = _index(spark)
    ranked = index.where("key_word").join(F.broadcast(having), "word").groupBy("notice")
    rarest = ranked.agg(F.slice(F.array_sort(F.collect_set(F.struct("having", "word"))), 1, RAREST).alias("rarest"))
    rare = F.exists("rarest", lambda r: r["word"] == F.col("word"))
    index = F.broadcast(index.join(F.broadcast(rarest), "notice").withColumn("rare", rare))
    agreed = seen.join(index, "word").groupBy("key", "notice", "label", "size", "phrase", "phrase_at", (F.col("at") - F.col("place")).alias("start"))
    agreed = agreed.agg(F.count("*").alias("words"), F.count_if("rare").alias("rare")).where(f"rare >= {RAREST}")
    there = F.exists("standing", lambda s: (s["at"] == F.col("start") + F.col("phrase_at")) & (s["phrase"] == F.col("phrase")))
    verified = agreed.join(texts.select("key", "standing"), "key").where(there)
    found = verified.groupBy("key").agg(F.collect_set("label").alias("notices"), F.max(F.col("words") / F.col("size")).alias("coverage"))
    return scanned.join(found, "key", "left").select(
        "doc_id", "n_words", "places", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"), F.coalesce("coverage", F.lit(0.0)).alias("coverage")
    )


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, places of the base phrases, and all licence labels."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    base = F.array_sort(F.array_distinct("places.label"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.at").cast("bigint").alias("first_word"),
        F.array_max("places.at").cast("bigint").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "notices")), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.least("coverage", F.lit(1.0))).alias("score"),
    )
