import re
from itertools import combinations

from texts import documents, edited, odd_texts, prose, save

from scanlens.llm import components, ngram_join as n


def groups_of(texts):
    """Smallest number of each text's group, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[i : i + n.WORDS]) for i in range(max(1, len(words) - n.WORDS + 1))} if words else set())
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return [(i, len(sets[i]), root[i]) for i in range(len(texts))]


def test_equals_comparing_all_pairs(spark, scratch):
    # Near copies of one text that are often no near copies of each other.
    texts = odd_texts() + [edited(prose(9, 200), seed, 4 + seed % 5) for seed in range(40)] + [prose(9, 200)]
    save(documents(spark, texts), scratch, "documents")
    assert sorted(map(tuple, n.duplicate_groups(spark, scratch).collect())) == groups_of(texts)


def test_copies_in_many_tasks_link_nothing_else(spark, scratch):
    # Long texts and edited ones on both sides of the limit, each in every part of the table.
    texts = [text for seed in range(4) for text in (prose(50 + seed, 2000), edited(prose(50 + seed, 2000), seed, 40 + 20 * seed))] * 8
    save(documents(spark, texts).repartition(8, "doc_id"), scratch, "documents")
    assert sorted(map(tuple, n.duplicate_groups(spark, scratch).collect())) == groups_of(texts)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, odd_texts(), repeat_last=True)
    left = n.drop_duplicates(docs)
    assert left.columns == docs.columns
    expected = [i for i, size, root in groups_of(odd_texts()) if root == i]
    assert sorted(row.doc_id for row in left.collect()) == expected


def test_no_documents(spark):
    assert n.drop_duplicates(documents(spark, [])).count() == 0
    assert n.drop_duplicates(documents(spark, [None, "", None])).count() == 3


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 301), (301, 300)]
    found = dict(map(tuple, components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 300: 300, 301: 300}
