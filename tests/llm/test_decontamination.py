import hashlib

import pytest
from texts import documents, odd_texts, prose, save

from scanlens.llm import decontamination as d


def brute_force(texts, items):
    runs = {}
    for name, text in items:
        words = d.words_of(text or "")
        size = min(d.SPAN, len(words))
        for i in range(len(words) - size + 1) if name is not None and size else ():
            runs.setdefault(tuple(words[i : i + size]), set()).add(str(name))
    for i, text in enumerate(texts):
        words, hit, ids = d.words_of(text or ""), set(), set()
        for size in {len(run) for run in runs}:
            for at in range(len(words) - size + 1):
                if found := runs.get(tuple(words[at : at + size])):
                    ids |= found
                    hit |= {*range(at, at + size)}
        yield i, len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("short_items", [False, True])
def test_equals_comparing_every_window(spark, scratch, short_items):
    texts = odd_texts()
    words = prose(6).split(" ")
    items = [(1, " ".join(words[20:45])), (1, " ".join(words[20:45])), (2, " ".join(words[30:40]).upper()), (None, prose(5, 30)), (3, None), (4, "")]
    items += [(5, "two words"), (6, " ".join(words[3:10]))] if short_items else []
    save(documents(spark, texts), scratch, "documents")
    save(spark.createDataFrame(items, "item_id bigint, text string"), scratch, "benchmark")
    found = sorted(tuple(row) for row in d.contamination(spark, scratch).collect())
    assert found == sorted(brute_force(texts, items))
    assert any(row[5] for row in found)


def test_clean_documents_stay_whole(spark):
    docs = documents(spark, odd_texts(), repeat_last=True)
    items = spark.createDataFrame([(1, " ".join(prose(6).split(" ")[20:45]))], "item_id bigint, text string")
    left = d.drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert {row.doc_id for row in docs.collect()} - {row.doc_id for row in left.collect()} == {i for i, t in enumerate(odd_texts()) if t == prose(6)}
    assert left.count() == docs.count() - 1


def test_empty_tables(spark):
    docs, items = documents(spark, odd_texts()[:8]), spark.createDataFrame([], "item_id bigint, text string")
    assert d.drop_contaminated(docs, items).count() == 8
    assert d.drop_contaminated(docs.limit(0), items).count() == 0
