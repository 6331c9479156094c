"""Small corpora for the tests.  All texts, names and numbers are made up here."""

from __future__ import annotations

import random

from pyspark.sql import types as T

#: Columns of documents, and some whose names the operators also use inside.
DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("ids", T.StringType()),
    ]
)


def prose(seed: int, words: int = 80) -> str:
    dice = random.Random(seed)
    syllables = "ka lo mi nu re sa to vi ñe über".split()
    return " ".join("".join(dice.choice(syllables) for _ in range(dice.randint(1, 4))) for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    dice, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[dice.randrange(len(words))] = f"changed{dice.randrange(10**6)}"
    return " ".join(words)


def odd_texts() -> list[str | None]:
    """NULL, empty and blank texts, copies, near copies, shared passages, one letter
    many times, and a long text."""
    base, passage = prose(1, 120), prose(2, 60)
    near = [edited(base, seed, seed % 7) for seed in range(12)]
    return [
        None, "", " \n\t ", "one", "two words", base, base, *near, prose(3) + " " + passage, passage + " " + prose(4),
        "a" * 700, "A" * 450 + "\n", prose(5, 6000), prose(6), "\x00 \U0001f600 ẞ İK", "line\nline\nother\nline",
    ]


def documents(spark, texts, repeat_last=False):
    rows = [(i, text, f"host{i % 3}" if i else None, "k", "n", 0.5, "x") for i, text in enumerate(texts)]
    if repeat_last and rows:
        rows.append(rows[-1])
    return spark.createDataFrame(rows, DOCUMENTS)


def save(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return folder
