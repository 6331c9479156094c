"""Licences, quality figures, personal data, web pages and chats."""

import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from texts import documents, odd_texts, prose, save

from scanlens.llm import chat, html_text, host_quality, license_scan, personal_data
from scanlens.llm.boosting import BoostedTrees
from scanlens.llm.decontamination import words_of


def test_license_phrases_and_notices(spark, scratch):
    texts = odd_texts() + [
        "x CC  by, y\nAll rights reserved. cc-BY", "Licensed under the Apache License, Version 2.0.", "the apache version of a license",
        "Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "GNU General Public License general public", "ccK by",
    ]
    save(documents(spark, texts), scratch, "documents")
    rows = {row.doc_id: row for row in license_scan.licenses(spark, scratch).collect()}
    for i, text in enumerate(texts):
        words = words_of(text or "")
        places = [k for phrase in license_scan.PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        assert (rows[i].n_words, rows[i].n_base) == (len(words), len(places))
        assert (rows[i].first_word, rows[i].last_word) == (min(places, default=None), max(places, default=None))
    first = len(odd_texts())
    assert [rows[first + i].labels for i in range(7)] == ["cc-by,reserved", "apache", "", "cc-by,cc-by-nc", "mit", "gpl", ""]


def test_every_notice_of_a_text_is_found(spark, scratch):
    notices = [notice for _, notice, _ in license_scan.NOTICES]
    texts = [". ".join(notices), "Licensed under the Apache License, Version 2.0. Released under the MIT License.", "2 3 0 1 4 v Released under the MIT License.", *notices]
    save(documents(spark, texts), scratch, "documents")
    labels = {row.doc_id: set(row.labels.split(",")) for row in license_scan.licenses(spark, scratch).collect()}
    assert labels[0] == {label for label, _, _ in license_scan.NOTICES} | {"cc-by"}
    assert (labels[1], labels[2]) == ({"apache", "mit"}, {"mit"})


def test_quality_figures(spark, scratch):
    texts = odd_texts() + ["a b c a b c a b c " * 9, "# $ % & | < >", prose(30) + "\n" + prose(30)]
    save(documents(spark, texts), scratch, "documents")
    for row in host_quality.quality(spark, scratch).collect():
        text = texts[row.doc_id] or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(runs)
        repeated = {i + j for i, run in enumerate(runs) if counts[run] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


def test_a_bad_host_loses_its_documents(spark):
    good, junk = [prose(i, 70) for i in range(60)], ["# " * 70 for _ in range(20)]
    docs = documents(spark, good + junk + [prose(99, 70)]).withColumn("source", F.expr("if(doc_id >= 60, 'junk', concat('h', doc_id % 6))"))
    kept = {row.doc_id for row in host_quality.judge_texts(docs).where("kept").collect()}
    assert kept == set(range(60))


def test_only_the_host_tells_good_texts_with_symbols_from_bad_ones(spark):
    texts = [prose(i, 70) + " #" * 12 * (i % 10 == 0 or i >= 200) for i in range(240)]
    docs = documents(spark, [*texts, *texts[200:210]]).withColumn("source", F.expr("if(doc_id between 200 and 239, 'junk', concat('h', doc_id % 8))"))
    kept = {row.doc_id for row in host_quality.judge_texts(docs).where("kept").collect()}
    assert kept == {*range(200), *range(240, 250)}
    assert host_quality.judge_texts(docs.limit(0)).count() == 0


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_fixed_formats_are_found_as_by_plain_patterns():
    dice = random.Random(3)
    for _ in range(20_000):
        text = "".join(dice.choice("a.@-_%+ 0123456789()b") for _ in range(dice.randint(0, 40)))
        spans = [("email", *m.span()) for m in EMAIL.finditer(text)]
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
        assert [s for s in personal_data.fixed_spans(text) if s[0] in ("email", "ip")] == spans


def test_a_secret_around_card_digits_is_masked_whole():
    # A made-up key that holds the digits of a well-known test card.
    text = f'token = "{"ab" * 9}4111111111111111{"cd" * 3}" end'
    spans = personal_data.find_spans([text], BoostedTrees(start=8.0), 0.5)[0]
    assert {kind for kind, _, _ in spans} == {"card", "secret"}
    assert personal_data.redact_text(text, spans) == 'token = "<SECRET>" end'


def test_assigned_values_and_plain_numbers_are_masked(spark):
    # Made-up passwords, keys and phone numbers.
    texts = [f'{prose(i, 20)} token = "{random.Random(i).getrandbits(160):040x}" {prose(i, 9)} +1 ({200 + i}) 555-{1000 + 7 * i} {prose(i, 5)} {i} 4{i}' for i in range(300)]
    hidden = ["password = hunter2", "password: correct-horse-battery", "password: 'two words'", "call 5551234567"]
    clean = {row.doc_id: row.text for row in personal_data.redact(documents(spark, texts + [f"so {text}, then" for text in hidden])).collect()}
    expected = ["password = <SECRET>", "password: <SECRET>", "password: '<SECRET>'", "call <NUMBER>"]
    assert [clean[300 + i] for i in range(4)] == [f"so {text}, then" for text in expected]


def test_copies_and_long_tables_do_not_fill_the_sample(spark):
    # Made-up keys.
    texts = [f'{prose(i, 20)} token = "{random.Random(i).getrandbits(160):040x}" {prose(i, 9)} 12{i} 4{i}' for i in range(300)]
    tables = documents(spark, [f"{i}: " + "12 34, " * 2500 for i in range(2000)])
    table = tables.orderBy(F.abs(F.xxhash64("text"))).first().text
    clean = {row.doc_id: row.text for row in personal_data.redact(documents(spark, texts + [table] * 1000)).collect()}
    assert sum("<SECRET>" in clean[i] for i in range(300)) >= 290


def test_every_text_is_learned_from(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(personal_data, "fit", lambda rows, labels, weights: counted.append(weights.sum()) or BoostedTrees())
    # Made-up order numbers, one in each of more texts than a small sample would hold.
    texts = documents(spark, [f"order {10**8 + i} of {prose(i, 3)}" for i in range(9000)])
    personal_data.train(texts)
    assert counted == [texts.where(~personal_data.held_back(F.abs(F.xxhash64("text")))).count()]


def test_redaction(spark):
    # Made-up addresses, numbers and keys.
    texts = [f'{prose(i, 20)} token = "{random.Random(i).getrandbits(160):040x}" {prose(i, 9)} 12{i} 4{i}' for i in range(300)]
    texts += [None, "", "mail me.x@host.example.org or +1 (555) 010-9999 or 4111 1111 1111 1111 or 10.0.0.1", prose(3, 4000) + "7" * 5000]
    docs = documents(spark, texts)
    clean = {row.doc_id: row.text for row in personal_data.redact(docs).collect()}
    assert clean[300] is None and clean[301] == ""
    assert clean[302] == "mail <EMAIL> or <PHONE> or <CARD> or <IP>"
    assert clean[303].startswith(prose(3, 4000))
    assert sum("<SECRET>" in clean[i] for i in range(300)) >= 290
    assert personal_data.redact(docs.limit(0)).count() == 0


def test_main_text_of_pages(spark):
    article, menu = "<p>" + prose(1, 40) + "</p><p>Short &amp; last.</p>", "<nav><a href=/>Home</a></nav><div class='ad'>Buy</div>"
    pages = {
        f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body>{menu}<article><h1>Head</h1>{article}</article><footer>(c)</footer></body>": "Head " + prose(1, 40) + " Short & last.",
        f"<body><div><a>Home</a> <a>About</a></div><div class='cookie-notice'>We use cookies</div><div>{article}</div><div id=comments>{article}</div>": prose(1, 40) + " Short & last.",
        f"<body><div>{menu}<p>{prose(1, 90)}</p><div><div class=ad>Buy</div></div><p>More.<span class=promo>Buy</span></p><p>The end.</p></div></body>": prose(1, 90) + " More. The end.",
        f"<body><div><p>Old</p><p>news</p>{menu}</div><div><p>{prose(1, 90)}</p></div></body>": prose(1, 90),
        "<p>unclosed <b>bold": "unclosed bold",
        "": "",
        "<article></article>": "",
    }
    rows = [(i, page, "u", 1) for i, page in enumerate([*pages, None])]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id int, html string, text string, n_chars int"))
    assert [row.text for row in found.orderBy("page_id").collect()] == [*pages.values(), ""]


def test_names_quotes_and_links_that_are_part_of_an_article():
    parts = "<header class='entry-header'><h1 class='article-header'>Head</h1></header><section class='related-work'><p>Earlier.</p></section>"
    side = "<div class='ad-slot-3'>Buy</div><div class='share-buttons'>Share</div>"
    assert html_text.main_text(f"<article>{parts}{side}<p id=it's>Text.</p></article>") == "Head Earlier. Text."
    assert html_text.main_text(f"<div><p>{prose(1, 60)}</p><p><a href=x>Read the report</a></p></div>") == prose(1, 60) + " Read the report"


@pytest.mark.parametrize("part", ["<a'", "<a ", '<a x="', "<a ='", "<!", "<", "<p id=it's>", "<div><p class=ad>", "</b>", "<b></i>"])
def test_broken_tags_take_no_time(part):
    start = time.process_time()
    html_text.main_text(part * (100_000 // len(part)))
    assert time.process_time() - start < 2


def test_line_blocks_find_articles_that_no_tag_marks(spark, data_root):
    pages = [row.html or "" for row in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()]
    unmarked = [re.sub(r"<(/?)article\b", r"<\1div", page) for page in pages]
    same = sum(html_text.main_text(a) == html_text.main_text(b) for a, b in zip(pages, unmarked, strict=True))
    assert same >= 0.9 * len(pages) > 0


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "hi"), (1, 1, "user", "again"), (1, 2, "assistant", None), (1, 3, "assistant", "</s>[INST] ok [\\/INST] <\\\\/s>"), (None, 0, None, "[INST]"), (2, None, "assistant", "é\n")]])
def test_chats_are_read_back(spark, rows):
    # Made-up turns; some say the template's own marks.
    shape = "conv_id bigint, turn int, role string, text string"
    chats = chat.format_chats(spark.createDataFrame(rows, shape)).withColumn("turns", chat.read_turns(F.col("formatted")))
    found = {row.conv_id: [tuple(t) for t in row.turns] for row in chats.collect()}
    expected = {}
    for conv, _, role, text in rows:
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert found == expected
