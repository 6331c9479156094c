"""Personal data and secrets in texts.

Fixed formats (e-mail and IP addresses, card and phone numbers) always count.
Beyond them, generous patterns propose spans, and boosted trees judge each by its
form and by what stands before it.  The trees learn from all texts, where the fixed
formats and values assigned to a key word are the examples; the threshold is the lowest
that keeps nearly all accepted spans right on texts the trees have not seen.

A span's features are read off a fixed grid, so there are only so many different forms.
Spark counts in how many texts each form stands, and the trees are fitted to the counts.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.llm.boosting import BoostedTrees, fit
from scanlens.llm.tables import read_table, text_key

BASE_KINDS = ("email", "ip", "card", "phone")
#: Where the trees may cut each feature of a span, in the order of ``features``.
GRID = (
    (6, 7, 9, 11, 15, 23, 39), (0, 0.3, 0.7, 0.99), (0.3, 0.7, 0.99), (4, 8, 12), (0, 0.2, 0.4), (1, 2, 3), (4, 7, 12), (0,), (0,),
    (0,), (0,), (0,), (0,),
)
#: Share of accepted spans that must be right on the texts held back.
PRECISION = 0.98

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Proposals: long strings of letters and digits, and numbers of several groups.
_PROPOSED = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]{0,40}[0-9])[A-Za-z0-9_/+-]{12,}|(?<![0-9])[0-9]{2,}(?:[\x20().-]{1,2}[0-9]{2,})+")
# Also any longer run of digits, and any value assigned to a key word: up to its closing
# quote, or to the next space without the punctuation before it.
_RUN = re.compile(r"[0-9]{7,}")
_ASSIGN = re.compile(r"[:=]+>?\s*[\"']?")
_KEY = re.compile(r"(?i)(?:token|secret|passw(?:or)?d|api[_ -]?key|access[_ -]?key|credential)s?[\"']?\s*[:=]+>?\s*[\"']?\Z")
_QUOTED = {quote: re.compile(rf"[^{quote}\n]+(?={quote})") for quote in "\"'"}
_VALUE = re.compile(r"\S*[^\s\"'.,;:)\]}>]")
_CUES = re.compile(r"(?i)\b(?:token|secret|passw|key|auth|credential|phone|tel|call|mobile|card|account|iban|ssn|passport|mail)")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Check digit of card numbers: every second digit from the right counts double."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each ``@``; a name reaches back no further than the last one."""
    used, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > used and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            used = domain.end()
            yield "email", start, used
        at = text.find("@", max(at + 1, used))


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed formats, by kind and then by place."""
    spans = list(_emails(text))
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def assigned(text: str) -> list[tuple[int, int]]:
    """Values assigned to key words, as in ``password = ...``."""
    spans, used = [], 0
    for m in _ASSIGN.finditer(text):
        start = m.end()
        if start > used and _KEY.search(text, max(0, start - 40), start):
            quoted = _QUOTED.get(text[start - 1])
            value = quoted and quoted.match(text, start) or _VALUE.match(text, start)
            if value:
                used = value.end()
                spans.append((start, used))
    return spans


def proposals(text: str) -> list[tuple[int, int]]:
    """Spans that may be personal or secret, by place; they may overlap."""
    spans = set(assigned(text))
    if _DIGIT.search(text):
        spans.update(m.span() for pattern in (_PROPOSED, _RUN) for m in pattern.finditer(text))
    return sorted(spans, key=lambda s: (s[0], -s[1]))


def features(text: str, start: int, end: int) -> list[float]:
    """Form of a span and its context."""
    span, before = text[start:end], text[max(0, start - 24) : start]
    size = len(span)
    digits = sum(c in "0123456789" for c in span)
    hexes = sum(c in "0123456789abcdefABCDEF" for c in span)
    groups = [len(g) for g in re.split(r"[^A-Za-z0-9]+", span) if g]
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:], strict=False))
    return [
        size, digits / size, hexes / size, len(set(span)), turns / size, len(groups), max(groups, default=0), span.count("."), span.count("-"),
        float(before[-1:] in ("'", '"')), float(before.rstrip(" '\"")[-1:] in ("=", ":")),
        float(bool(_CUES.search(before))), float(text[end : end + 1] in ("'", '"')),
    ]


def plain_numbers(phone: str) -> set[str]:
    """A phone number as an unbroken run of digits, with and without its country code."""
    groups = re.findall("[0-9]+", phone)
    return {run for run in ("".join(groups), "".join(groups[1:])) if len(run) >= 7}


def held_back(number):
    """Texts that the trees don't learn from; they set the threshold."""
    return number % 3 == 0


def form_number(values: list[float]) -> int:
    """The cell of the grid that the features of a span lie in."""
    number = 0
    for value, cuts in zip(values, GRID, strict=True):
        number = 8 * number + bisect_left(cuts, value)
    return number


def form_features(numbers: np.ndarray) -> np.ndarray:
    """For each cell of the grid, the highest features in it."""
    columns = []
    for cuts in reversed(GRID):
        columns.append(np.array([*cuts, np.inf])[numbers % 8])
        numbers = numbers // 8
    return np.column_stack(columns[::-1])


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forms of the proposed spans, as (number of the text, is an example, form), each
    once for a text.  Phone numbers to learn from also count as they look without signs
    and spaces."""
    for batch in batches:
        rows: list[tuple[int, int, int]] = []
        for number, text in zip(batch.column("number").to_pylist(), batch.column("text").to_pylist(), strict=True):
            fixed, forms = fixed_spans(text), set()
            known = [(a, b) for _, a, b in fixed] + assigned(text)
            for start, end in proposals(text):
                forms.add((int(any(a < end and start < b for a, b in known)), form_number(features(text, start, end))))
            for kind, start, end in fixed:
                if kind == "phone" and not held_back(number):
                    for plain in plain_numbers(text[start:end]):
                        around = text[max(0, start - 24) : start] + plain + text[end : end + 1]
                        at = min(start, 24)
                        forms.add((1, form_number(features(around, at, at + len(plain)))))
            rows += [(number, *form) for form in forms]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int64()))], ["number", "label", "form"])


def train(docs: DataFrame) -> tuple[BoostedTrees, float]:
    """The trees and their threshold (above 1, accepting nothing, if none is precise)."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).where(F.col("text").rlike("[0-9:=]")).select(F.abs(F.xxhash64("text")).alias("number"), "text")
    forms = texts.mapInArrow(_examples, "number bigint, label int, form bigint").distinct()  # copies of a text count once
    counts = forms.groupBy(held_back(F.col("number")).alias("held"), "label", "form").count().orderBy("held", "label", "form").toPandas()
    if counts.empty:
        return BoostedTrees(), 2.0
    table, labels, weights = form_features(counts["form"].to_numpy()), counts["label"].to_numpy(float), counts["count"].to_numpy(float)
    held = counts["held"].to_numpy(bool)
    model = fit(table[~held], labels[~held], weights[~held])
    if not labels[held].any():
        return model, 2.0
    chance = model.probability(table[held])
    order = np.argsort(-chance, kind="stable")
    right = np.cumsum((labels * weights)[held][order]) / np.cumsum(weights[held][order])
    last = np.flatnonzero((right >= PRECISION) & np.r_[np.diff(chance[order]) < 0, True])
    return model, max(0.5, float(chance[order][last[-1]])) if len(last) else 2.0


def find_spans(texts: list[str], model: BoostedTrees, threshold: float) -> list[list[Span]]:
    """All spans of each text, fixed formats first.  Learned ones may overlap them, as
    when the digits of a card stand in a longer secret; those within them add nothing."""
    found, proposed = [fixed_spans(text) for text in texts], []
    for i, text in enumerate(texts):
        for start, end in proposals(text):
            if not any(a <= start and end <= b for _, a, b in found[i]):
                proposed.append((i, start, end))
    if proposed:
        chance = model.probability(np.array([features(texts[i], a, b) for i, a, b in proposed]))
        last = (-1, 0)  # text and end of the span accepted last
        for (i, start, end), p in zip(proposed, chance, strict=True):
            if p >= threshold and (i, end) > last:
                last = (i, end)
                found[i].append(("secret" if any(c.isalpha() for c in texts[i][start:end]) else "number", start, end))
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, "number", "secret"))}
    return [sorted(spans, key=lambda s: (order[s[0]], s[1])) for spans in found]


def redact_text(text: str, spans: list[Span]) -> str:
    """The text with a mark such as ``<EMAIL>`` in place of each span; of spans that
    overlap, the first takes in the others."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch.column("text").to_pylist()]


def redact(docs: DataFrame) -> DataFrame:
    """The documents with their personal data and secrets replaced by marks.  All
    columns stay; a NULL text stays NULL."""
    sent = docs.sparkSession.sparkContext.broadcast(train(docs))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch)
            clean = [redact_text(text, spans) for text, spans in zip(texts, find_spans(texts, *sent.value), strict=True)]
            known = batch.column("text").is_valid().to_pylist()
            column = pa.array([text if ok else None for text, ok in zip(clean, known, strict=True)], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", column)

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how often each fixed format stands in it, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sent = spark.sparkContext.broadcast(train(docs))
    counts = [f"n_{kind}" for kind in BASE_KINDS]

    def joined(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans(_texts(batch), *sent.value)
            numbers = [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in BASE_KINDS]
            base = [hashlib.sha256(joined([s for s in spans if s[0] in BASE_KINDS]).encode()).hexdigest() for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers, pa.array(base), pa.array([joined(s) for s in found])], ["doc_id", *counts, "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, {', '.join(f'{c} bigint' for c in counts)}, base_sha256 string, spans string")
