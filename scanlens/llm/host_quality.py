"""Text quality by rules per document and per host.

Simple rules mark texts that are too short, repetitive, full of symbols or of repeated
lines.  Texts of the first two kinds go.  Beyond that the host decides: how often its
texts break each rule is compared with the other hosts, small hosts are drawn towards
the common rate (a beta prior fitted to the hosts), and a host that stays far above the
typical one loses all its documents.  Everything is built from Spark
expressions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.tables import keep, read_table

LEAST_WORDS = 50
#: Largest share of a text's words in repeated three-word runs, in percent.
MOST_REPEATED = 50
#: Rules that count towards the host only: symbols per word, and share of repeated lines.
MOST_SYMBOLS = 0.1
MOST_DUPLICATE_LINES = 0.5
#: A host is dropped if its shrunk failure rate of any rule is this far above the median host's.
FAR = 0.25
SPACES = r"[\x20\x09-\x0D]+"


def _repeated_words(words: Column) -> Column:
    """Words inside three-word runs that stand twice or more in the text."""
    runs = F.transform(words, lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")))
    ordered = F.sort_array(F.slice(runs, 1, F.greatest(F.size(words) - 2, F.lit(0))))

    def covered(ordered: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["run"] == b["run"], F.lit(False))

        twice = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i + 1)) | same(x, F.get(ordered, i - 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    # A one-element transform binds the sorted runs once for all later uses.
    return F.get(F.transform(F.array(ordered), covered), 0)


def text_figures(docs: DataFrame) -> DataFrame:
    """Figures of each text, beside ``doc_id`` and ``host``.  NULL has no words."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.col("source").alias("host"), text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return split.select(
        "doc_id",
        "host",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
    )


def _rules() -> dict[str, Column]:
    return {
        "short": F.col("n_words") < LEAST_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"),
        "symbols": F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words"),
        "lines": F.col("n_dup_lines") > MOST_DUPLICATE_LINES * F.col("n_lines"),
    }


def judge_hosts(figures: DataFrame) -> DataFrame:
    """Per host and rule the failure rate, shrunk by a beta prior whose mean and
    spread are those of the hosts' own rates, and its distance from the median host's
    rate.  Rows without a host form one."""
    rules = _rules()
    counts = figures.groupBy("host").agg(F.count("*").alias("texts"), *[F.count_if(rule).alias(name) for name, rule in rules.items()])
    rates = counts.select("host", "texts", F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed")) for r in rules])).alias("x")).select("host", "texts", "x.*")
    rates = rates.withColumn("rate", F.col("failed") / F.col("texts"))
    prior = rates.groupBy("rule").agg(F.avg("rate").alias("mean"), F.var_pop("rate").alias("spread"), F.percentile_approx("rate", 0.5).alias("typical"))
    weight = F.greatest(F.lit(1.0), F.coalesce(F.try_divide(F.col("mean") * (1 - F.col("mean")), F.col("spread")) - 1, F.lit(1e6)))
    rates = rates.join(F.broadcast(prior), "rule").withColumn("weight", F.least(weight, F.lit(1e6)))
    shrunk = (F.col("failed") + F.col("weight") * F.col("mean")) / (F.col("texts") + F.col("weight"))
    return rates.select("host", "rule", "texts", "rate", shrunk.alias("shrunk"), (shrunk - F.col("typical")).alias("distance"))


def judge_texts(docs: DataFrame) -> DataFrame:
    """A row per document: its figures, ``base_failed`` (too short or repetitive) and
    ``kept``: neither that, nor is its host dropped."""
    figures = keep(text_figures(docs), "text-figures")
    dropped = judge_hosts(figures).where(F.col("distance") >= FAR).select(F.col("host").alias("dropped"), F.lit(True).alias("bad_host")).distinct()
    rules = _rules()
    judged = figures.join(dropped, figures["host"].eqNullSafe(dropped["dropped"]), "left").withColumn("base_failed", rules["short"] | rules["repetitive"])
    return judged.withColumn("kept", ~(F.col("base_failed") | F.coalesce("bad_host", F.lit(False)))).drop("dropped", "bad_host")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: figures, the base verdict and the final one."""
    return judge_texts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
