"""From raw documents to tokens for language-model training.

Each stage is a function of (session, documents, data folder) that returns a table;
``run`` writes every stage's result as Parquet and reads it for the next one, so a
stage can be repeated alone and lost executors cost one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm import bpe, decontamination, ngram_join, personal_data, toxicity
from scanlens.llm.tables import keep, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that score as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each group of near duplicates."""
    return ngram_join.drop_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data and secrets in the texts by marks."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts: ``ids`` in place of ``text``.  The tokenizer file lies in the
    folder that TOKENIZER_DIR names."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
