"""Chat transcripts as training texts, with a mask of what to learn.

A transcript reads ``[INST]role[/INST]text</s>text</s>[INST]role[/INST]...``: one
header for all neighbouring turns of a role, one end mark per turn.  Texts that
contain such marks get a backslash inside them, which reading takes out again.
Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """One more backslash inside every control string, however many it has."""
    return F.regexp_replace(F.regexp_replace(text, r"\[(\\*)(/?INST\])", r"[$1\\$2"), r"<(\\*)(/s>)", r"<$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\[(\\*)\\(/?INST\])", "[$1$2"), r"<(\\*)\\(/s>)", "<$1$2")


def format_chats(turns: DataFrame) -> DataFrame:
    """Turns (``conv_id``, ``turn``, ``role``, ``text``) to a row per conversation:
    ``conv_id``, ``formatted`` and ``loss_spans``, the character ranges (``start``,
    ``length``) of the assistant's words in it.

    NULL texts and roles are empty.  Turns of the same number, repeated rows too,
    are kept and follow each other by role and text; turns without a number come
    first, and rows without a conversation form one of their own.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit("[INST]"), escape(F.col("role")), F.lit("[/INST]"))
    said = said.select(
        "conv_id",
        F.row_number().over(order).alias("at"),
        F.when(F.lag("role").over(order) == F.col("role"), "").otherwise(head).alias("head"),
        escape(F.col("text")).alias("body"),
        (F.col("role") == ASSISTANT).alias("learn"),
    )
    size = F.char_length("head") + F.char_length("body") + len("</s>")
    before = F.sum(size).over(Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    said = said.withColumn("start", F.coalesce(before, F.lit(0)) + F.char_length("head"))
    parts = F.array_sort(F.collect_list(F.struct("at", "head", "body", "learn", "start")))
    return said.groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit("</s>"))), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: F.struct(p["start"].alias("start"), F.char_length(p["body"]).alias("length"))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript, as an array of (role, text)."""
    blocks = F.slice(F.split(formatted, r"\[INST\]", -1), 2, 1 << 30)

    def turns_of(block: Column) -> Column:
        halves = F.split(block, r"\[/INST\]", 2)
        texts = F.split(halves[1], "</s>", -1)
        return F.transform(F.slice(texts, 1, F.size(texts) - 1), lambda text: F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: counts and digests of what a reader of its transcript gets
    back, the turns and the words under the loss mask."""
    chats = format_chats(turns).withColumn("turns", read_turns(F.col("formatted")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"])))
    chats = chats.withColumn("learned", F.array_join(learned, ""))
    return chats.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
