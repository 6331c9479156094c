"""Tolerant decoding of the flat feed's JSON text.

The rows are made up for the test, including deliberately broken JSON."""

from __future__ import annotations

from datetime import datetime

from scanlens.schema import SCAN_FEED
from scanlens.sources.scan_feed import bad_feed_rows, decode_feed

T = datetime(2024, 5, 1, 12, 0, 0)
ITEM = '{"tool_use_id": "t1", "tool_type": "web_search", "indirect_prompt_injection": "True", "token_count": "7"}'


def row(req, tokens_text, results_text):
    return (T, "USER_A", "CLI", req, None, 0.5, 10, tokens_text, True, results_text, "ANALYST")


def test_decoding_odd_json(spark):
    rows = [
        row("r1", '{"input": "3", "output": 4}', f"[{ITEM}, null, 5, {ITEM}]"),
        row("r2", None, f'["{ITEM.replace(chr(34), chr(92) + chr(34))}"]'),
        row("r3", "", ITEM),
        row("r4", "{}", "[]"),
        row("r5", '{"input": 1', '[{"tool_use_id": "x"'),
        row("r6", "[1]", None),
        row("r7", '{"input": 1}', '[{"tool_use_id": "z", "indirect_prompt_injection": 0, "extra": 1}]'),
    ]
    feed = spark.createDataFrame(rows + [rows[0]], SCAN_FEED)
    got = {r.request_id: r for r in decode_feed(feed).collect()}
    assert len(got) == 7
    r1 = got["r1"]
    assert (r1.token_detail.input, r1.token_detail.output, r1.token_detail.cache_read_input) == (3, 4, None)
    assert [(i.tool_type, i.indirect_prompt_injection, i.token_count) for i in r1.tool_results] == [
        ("web_search", True, 7), ("web_search", True, 7)
    ]
    assert r1.json_ok is False
    assert [i.tool_use_id for i in got["r2"].tool_results] == ["t1"] and got["r2"].json_ok
    assert got["r2"].token_detail is None
    assert len(got["r3"].tool_results) == 1 and got["r3"].json_ok and got["r3"].token_detail is None
    r4 = got["r4"]
    assert r4.tool_results == [] and r4.token_detail.input is None and r4.json_ok
    assert got["r5"].tool_results == [] and got["r5"].token_detail is None and got["r5"].json_ok is False
    assert got["r6"].token_detail is None and got["r6"].json_ok is False
    assert got["r7"].tool_results[0].indirect_prompt_injection is False and got["r7"].json_ok

    bad = {r.request_id: r.reason for r in bad_feed_rows(feed).collect()}
    assert bad == {"r1": "results", "r5": "both", "r6": "tokens"}


def test_identical_rows_share_a_scan_id(spark):
    feed = spark.createDataFrame([row("r1", "{}", "[]"), row("r1", "{}", "[]"), row("r1", "{}", None)], SCAN_FEED)
    ids = [r.scan_id for r in decode_feed(feed).collect()]
    assert len(ids) == 2 and len(set(ids)) == 2
