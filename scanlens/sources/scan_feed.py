"""Decoding the flat scan feed, whose nested values arrive as JSON text.

Decoding is two-stage and never fails on bad text.  ``guardrail_results`` is
first parsed as an array of raw JSON texts: objects keep their text, and an
item that is itself a JSON string yields the string's content, which is the
encoded object.  Each raw item is then parsed as an object; anything that is
not an object (NULL, numbers, plain strings) is dropped.  A bare object stands
for a one-item array.  ``tokens_granular`` is parsed as an object of texts, so
numbers written as strings are accepted.  All of it is built-in JSON functions,
so it runs inside Spark's generated code with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlens.functions.calendar import micros
from scanlens.schema import TOOL_RESULT, TOOL_RESULTS

FLAG_TRUE = ("true", "True", "1")
FLAG_FALSE = ("false", "False", "0")


#: White space that JSON allows around a value.
JSON_SPACE = " \t\r\n"
#: Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(JSON_SPACE))


def _blank(text: Column) -> Column:
    return text.isNull() | (_trimmed(text) == "")


def _only(text: Column, kind: str) -> Column:
    """The text as one JSON value of ``kind``; NULL if it is not, or if more follows.

    It is read as the first of two items of an array.  The reader stops at the first
    bracket that closes the array, so the second item, a hash of the text itself, comes
    back only if the text had nothing but its value."""
    end = F.xxhash64(text).cast("string")
    last = F.concat(F.lit('{"'), end, F.lit('":""}')) if kind.startswith("map") else F.concat(F.lit('["'), end, F.lit('"]'))
    items = F.from_json(F.concat(F.lit("["), text, F.lit(","), last, F.lit("]")), f"array<{kind}>", STRICT)
    second = F.get(items, 1)
    closed = F.map_contains_key(second, end) if kind.startswith("map") else F.array_contains(second, end)
    return F.when((F.array_size(items) == 2) & closed, F.get(items, 0))


def _as_long(text: Column) -> Column:
    exact = text.try_cast("bigint")
    as_double = text.try_cast("double")
    integral = F.when(as_double == F.floor(as_double), as_double.try_cast("bigint"))
    return F.coalesce(exact, integral)


def _object(text: Column) -> Column:
    return _only(text, "map<string,string>")


def decode_token_detail(text: Column) -> Column:
    """The four token counts of a JSON object; NULL struct for NULL, empty or
    non-object text; a missing key gives a NULL field."""
    m = _object(text)
    fields = ["input", "output", "cache_read_input", "cache_write_input"]
    return F.when(m.isNotNull(), F.struct(*[_as_long(m[f]).alias(f) for f in fields]))


def raw_result_items(text: Column) -> Column:
    """Raw JSON text of each item; NULL when the text is blank or unreadable."""
    trimmed = _trimmed(text)
    return (
        F.when(_blank(text), F.lit(None))
        .when(trimmed.startswith("["), _only(text, "array<string>"))
        .when(trimmed.startswith("{") & _object(text).isNotNull(), F.array(trimmed))
    )


def _item(m: Column) -> Column:
    flag = m["indirect_prompt_injection"]
    indirect = F.when(flag.isin(*FLAG_TRUE), F.lit(True)).when(flag.isin(*FLAG_FALSE), F.lit(False))
    return F.struct(
        m["tool_use_id"].alias("tool_use_id"),
        m["tool_type"].alias("tool_type"),
        indirect.alias("indirect_prompt_injection"),
        _as_long(m["token_count"]).alias("token_count"),
    ).cast(TOOL_RESULT)


def decode_tool_results(text: Column) -> Column:
    """Tool-result items as structs; non-object items dropped; an empty array for
    NULL, empty or unreadable text."""
    parsed = F.transform(raw_result_items(text), lambda x: _object(x))
    objects = F.filter(parsed, lambda m: m.isNotNull())
    return F.coalesce(F.transform(objects, _item), F.array().cast(TOOL_RESULTS))


def tokens_unreadable(text: Column) -> Column:
    """Non-blank text that is not a JSON object."""
    return ~_blank(text) & _object(text).isNull()


def results_unreadable(text: Column) -> Column:
    """Non-blank text that is neither an array nor an object, or an array with
    an item that is neither an object nor a string encoding one."""
    items = raw_result_items(text)
    bad_item = F.exists(items, lambda x: _object(x).isNull())
    return ~_blank(text) & (items.isNull() | F.coalesce(bad_item, F.lit(False)))


def row_hash(df: DataFrame) -> Column:
    """SHA-256 of a row's values: identical rows share it, NULL differs from
    empty text, and timestamps are taken as microseconds since the epoch."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = micros(c.cast("timestamp"))
        fields.append(c.alias(f.name))
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def decode_feed(feed: DataFrame) -> DataFrame:
    """Canonical scans of the feed: exact repeated rows once, JSON decoded, a
    row hash as ``scan_id`` and ``json_ok`` false where text could not be read
    or an item was dropped."""
    rows = feed.dropDuplicates()
    return rows.select(
        row_hash(feed).alias("scan_id"),
        "user_name",
        "request_id",
        "parent_request_id",
        F.col("agentic_source").alias("source"),
        "usage_time",
        F.col("token_credits").alias("credits"),
        "tokens",
        decode_token_detail(F.col("tokens_granular")).alias("token_detail"),
        decode_tool_results(F.col("guardrail_results")).alias("tool_results"),
        F.col("guardrails_signal").alias("flagged"),
        "role_name",
        (~(tokens_unreadable(F.col("tokens_granular")) | results_unreadable(F.col("guardrail_results")))).alias(
            "json_ok"
        ),
    )


def bad_feed_rows(feed: DataFrame) -> DataFrame:
    """Distinct feed rows with unreadable JSON text and the reason, for repair."""
    tok = tokens_unreadable(F.col("tokens_granular"))
    res = results_unreadable(F.col("guardrail_results"))
    return (
        feed.dropDuplicates()
        .where(tok | res)
        .select(
            "usage_time",
            "user_name",
            "request_id",
            "tokens_granular",
            "guardrail_results",
            F.when(tok & res, "both").when(tok, "tokens").otherwise("results").alias("reason"),
        )
    )


# Reference SQL of the feed quarantine, over the feed registered as the view
# scan_feed: DuckDB's JSON functions decide what is readable.
BAD_FEED_ROWS_SQL = """
WITH f AS (SELECT DISTINCT * FROM scan_feed),
k AS (
    SELECT *,
           tokens_granular IS NOT NULL AND trim(tokens_granular) <> ''
             AND NOT (CASE WHEN json_valid(tokens_granular) THEN json_type(tokens_granular) = 'OBJECT'
                           ELSE false END) AS tok,
           guardrail_results IS NOT NULL AND trim(guardrail_results) <> ''
             AND NOT (CASE
                 WHEN NOT json_valid(guardrail_results) THEN false
                 WHEN json_type(guardrail_results) = 'OBJECT' THEN true
                 WHEN json_type(guardrail_results) = 'ARRAY' THEN NOT coalesce(list_bool_or(list_transform(
                     CAST(json_extract(guardrail_results, '$[*]') AS JSON[]),
                     lambda x: NOT (CASE
                         WHEN json_type(x) = 'OBJECT' THEN true
                         WHEN json_type(x) = 'VARCHAR' AND json_valid(x ->> '$')
                             THEN json_type(x ->> '$') = 'OBJECT'
                         ELSE false END))), false)
                 ELSE false END) AS res
    FROM f
)
SELECT usage_time, user_name, request_id, tokens_granular, guardrail_results,
       CASE WHEN tok AND res THEN 'both' WHEN tok THEN 'tokens' ELSE 'results' END AS reason
FROM k WHERE tok OR res
"""
