import zlib

from texts import documents, prose

from scanlens.llm import toxicity

# Made-up insults, one of them inflected.
INSULTS = ["zorgface", "blatherwit", "grumblok", "grumbloken"]


def corpus():
    texts, labels = [], []
    for i in range(240):
        words = prose(1000 + i, 60).split(" ")
        if i % 4 == 0:
            words[7], words[31] = INSULTS[i % 3], INSULTS[(i + 1) % 4]
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    return [*texts, None, ""], labels


def test_scores_of_held_out_documents(spark):
    texts, labels = corpus()
    table = spark.createDataFrame([*labels, labels[0], (None, 1), (5000, None)], "doc_id bigint, toxic int")
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(documents(spark, texts), table).collect()}
    unseen = [(i, toxic) for i, toxic in labels if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all((scores[i] >= toxicity.TOXIC_FROM) == bool(toxic) for i, toxic in unseen)
    assert scores[240] == scores[241] < 0.2
    left = toxicity.drop_toxic(documents(spark, texts), table)
    assert left.columns == documents(spark, []).columns
    assert {row.doc_id for row in left.collect()} >= {i for i, toxic in labels if not toxic} | {240, 241}


def test_without_labels_nothing_is_toxic(spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.drop_toxic(documents(spark, ["some text", None]), none).count() == 2
    assert toxicity.score_toxicity(documents(spark, []), none).count() == 0


def test_nearest_examples_are_exact(spark):
    import numpy as np

    dice = np.random.default_rng(5)

    class Row:
        def __init__(self, i):
            self.doc_id, self.toxic = i, i % 2
            self.terms = np.flatnonzero(dice.random(30) < 0.2).tolist() or [0]
            self.counts = dice.integers(1, 5, len(self.terms)).tolist()

    index = toxicity.build_index([Row(i) for i in range(700)], np.linspace(1, 3, 30), {0: 350, 1: 350})
    for _ in range(50):
        query = Row(0)
        terms = np.array(query.terms)
        unit = index.unit(terms, np.array(query.counts))
        every = np.sort(unit @ index.weights[terms])[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(index.nearest(terms, unit, toxicity.NEIGHBOURS)[1], every[every > 0])
