import os
import random

import pytest
from texts import documents, odd_texts
from tokenizers import Tokenizer

from scanlens.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(4)
    letters = [*map(chr, range(32, 127)), *"\n\t\r\x00éßñ漢字😀  aaeett  "]
    mixed = ["".join(dice.choice(letters) for _ in range(dice.randint(0, 50))) for _ in range(3000)]
    return [t or "" for t in odd_texts()] + mixed + ["a" * n for n in range(1, 200, 9)] + ["<|endoftext|>x<|endoftext|>", "aab" * 90, " " * 300]


def test_ids_equal_those_of_the_tokenizers_library(texts):
    ids, counts = bpe.Encoder(bpe.Vocabulary(open(PATH, encoding="utf-8").read())).encode(texts)
    library, at = Tokenizer.from_file(PATH), 0
    for text, count in zip(texts, counts, strict=True):
        assert ids[at : at + count].tolist() == library.encode(text, add_special_tokens=False).ids
        at += count


def test_round_trip_keeps_other_columns(spark):
    docs = documents(spark, odd_texts())
    back = bpe.decode(bpe.encode(docs, PATH), PATH)
    assert set(back.columns) == set(docs.columns)
    assert {row.doc_id: row.text for row in back.collect()} == {i: text or "" for i, text in enumerate(odd_texts())}
    assert bpe.encode(docs.limit(0), PATH).count() == 0
