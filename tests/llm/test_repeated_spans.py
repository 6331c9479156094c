from collections import Counter

import numpy as np
import pytest
from texts import documents, edited, odd_texts, prose

from scanlens.llm import repeated_spans as r
from scanlens.llm.tables import text_key


def brute_force(texts):
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + r.SPAN] for text in data for i in range(len(text) - r.SPAN + 1))
    for text in data:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - r.SPAN + 1):
            if seen[text[i : i + r.SPAN]] > 1:
                gone[i : i + r.SPAN] = True
        yield np.frombuffer(text, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("shard_bytes", [r.SHARD_BYTES, 900])
def test_equals_looking_up_every_string(spark, shard_bytes):
    """Small shards split common anchors, so their shards have to be merged."""
    passage = prose(20, 70)
    texts = odd_texts() + [prose(50 + i, 30) + passage + prose(90 + i, 30) for i in range(25)] + [edited(prose(8, 300), i, 3) for i in range(9)]
    docs = documents(spark, texts)
    kept = {bytes(row.key): bytes(row.kept) for row in r.remove_repeats(docs, shard_bytes).collect()}
    keys = {row.doc_id: bytes(row.digest) for row in docs.select("doc_id", text_key(docs["text"]).alias("digest")).collect()}
    for i, expected in enumerate(brute_force(texts)):
        assert kept.get(keys[i], (texts[i] or "").encode()) == expected, i


def test_suffixes_come_in_order():
    fragments = [b"banana", b"ananas", b"banana", b"aaaa"]
    symbols = np.array([c + 1 for f in fragments for c in [*f, -1]], np.int64)
    ends = np.repeat(np.cumsum([len(f) + 1 for f in fragments]), [len(f) + 1 for f in fragments])
    order = r.suffix_array(symbols, ends)
    suffixes = [symbols[i : ends[i]].tolist() for i in order]
    assert suffixes == sorted(suffixes)


def test_no_documents(spark):
    assert r.remove_repeats(documents(spark, [])).count() == 0
