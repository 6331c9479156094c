import os
import random
import zlib

import numpy as np
import pytest
from texts import documents, odd_texts, prose, save
from tokenizers import Tokenizer

from scanlens.llm import sequence_packing as p

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(text):
    return [*Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids, p.END]


@pytest.mark.parametrize("group", [p.GROUP, 9])
def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(spark, scratch, monkeypatch, group):
    monkeypatch.setattr(p, "GROUP", group)
    texts = [*odd_texts(), "<|endoftext|> x", " " * 3000, "ab " * 1023, "ab " * 1024, *[prose(i, 20 + 7 * i) for i in range(60)]]
    save(documents(spark, texts), scratch, "documents")
    rows = p.packed_documents(spark, scratch).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for i, text in enumerate(texts):
        ids, at = ids_of(text), 0
        own = sorted(pieces[i], key=lambda row: row.piece)
        assert [row.piece for row in own] == list(range(-(-len(ids) // p.CAPACITY)))
        for row in own:
            assert row.start == at and (row.length == p.CAPACITY or row.piece == 0)
            at += row.length
            assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start : at], "<u4").tobytes())
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for row in sorted(members, key=lambda row: row.offset):
            assert row.offset == at
            at += row.length
        assert at <= p.CAPACITY


def test_sequences_hold_the_tokens_in_order(spark):
    texts = [prose(i, 30) for i in range(50)]
    packed = p.pack_pieces(p.cut_documents(documents(spark, texts), PATH, 256), 256)
    tokens = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in p.fill_sequences(packed).collect()}
    for row in packed.collect():
        assert tokens[row.sequence_id][row.offset : row.offset + row.length].tobytes() == row.ids
    assert sum(map(len, tokens.values())) == sum(len(ids_of(text)) for text in texts)


@pytest.mark.parametrize(("low", "high"), [(1, 1023), (1, 9), (300, 700), (340, 345), (513, 1023)])
def test_search_leaves_few_bins(low, high):
    dice = random.Random(low)
    lengths = [dice.randint(low, high) for _ in range(3000)]
    bins = p.Bins(lengths, 1024)
    before = [sum(fill**2 for fill in bins.fill), len(bins.fill)]
    bins.search()
    used = sum(fill > 0 for fill in bins.fill)
    assert sum(fill**2 for fill in bins.fill) >= before[0]
    assert sorted(piece for pieces in bins.contents for piece in pieces) == list(range(3000))
    assert all(fill == sum(lengths[piece] for piece in pieces) <= 1024 for fill, pieces in zip(bins.fill, bins.contents, strict=True))
    # From 340 to 345 three pieces fit only if they average 341: at most 600 such bins can be made.
    least = max(-(-sum(lengths) // 1024), sum(length > 512 for length in lengths), 1200 if low == 340 else 0)
    assert used <= least * 1.05 + 1, (used, least)


def test_no_documents(spark):
    assert p.pack_pieces(p.cut_documents(documents(spark, []), PATH)).count() == 0
