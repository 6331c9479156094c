"""Audit digest laws, chain roots against a brute-force walk, and the CSV
round trip of scans with awkward text (made up for the test)."""

from __future__ import annotations

import os
from datetime import timedelta

from builders import NOW, raw_log, scan, scans_of

from scanlens.operators.chains import request_chain_roots
from scanlens.operators.compliance import audit_digest
from scanlens.sources.stores import export_csv, read_exported_csv


def _digest(df):
    return audit_digest(df).first().digest


def test_digest_ignores_order_and_partitioning_but_not_content(spark):
    rows = [scan(i, NOW - timedelta(minutes=i), user=f"U{i % 3}") for i in range(30)]
    base = raw_log(spark, rows)
    d = _digest(base)
    assert len(d) == 16 and all(c in "0123456789abcdef" for c in d)
    assert _digest(raw_log(spark, list(reversed(rows))).repartition(7)) == d
    assert _digest(raw_log(spark, rows + [rows[0]])) != d
    assert _digest(raw_log(spark, rows[1:])) != d
    changed = [dict(r) for r in rows]
    changed[5]["user_name"] = "U9"
    assert _digest(raw_log(spark, changed)) != d
    empty_text = [dict(r) for r in rows]
    empty_text[3]["parent_request_id"] = ""
    assert _digest(raw_log(spark, empty_text)) != d


def _walk(parents, r):
    seen, depth, cur = set(), 0, r
    while True:
        p = parents.get(cur)
        if cur not in parents or p is None:
            return cur, depth
        if cur in seen:
            return None, None
        seen.add(cur)
        cur, depth = p, depth + 1


def test_chain_roots_match_a_walk(spark):
    # a <- b <- c <- d ; e -> missing ; f <-> g cycle ; h -> g (leads into it) ; i -> i
    links = {"a": None, "b": "a", "c": "b", "d": "c", "e": "missing", "f": "g", "g": "f", "h": "g", "i": "i",
             "j": None}
    rows = []
    for k, (req, parent) in enumerate(links.items()):
        rows.append(scan(k, NOW, request=req, parent=parent))
    rows.append(scan(99, NOW, request="d", parent="zzz"))  # a second parent; the smaller one wins
    got = {r.request_id: (r.root_request_id, r.depth, r.root_in_log)
           for r in request_chain_roots(scans_of(spark, rows)).collect()}
    parents = dict(links)
    parents["d"] = min("c", "zzz")
    for req in links:
        root, depth = _walk(parents, req)
        assert got[req][:2] == (root, depth), req
    assert got["e"][2] is False and got["d"][2] is True and got["f"] == (None, None, None)


def test_csv_round_trip(spark, scratch):
    odd = ['comma, inside', 'quote " inside', "line\nbreak", "ÄÖÜ žluťoučký 漢字", "", None]
    rows = [scan(i, NOW - timedelta(microseconds=i * 1001), user=u, credits=0.000000123 * (i + 1),
                 items=[{"tool_use_id": u, "tool_type": "web_search", "indirect_prompt_injection": None,
                         "token_count": i}])
            for i, u in enumerate(odd)]
    scans = scans_of(spark, rows)
    path = os.path.join(scratch, "csv")
    export_csv(scans, path)
    back = {r.scan_id: r for r in read_exported_csv(spark, path).collect()}
    for r in scans.collect():
        b = back[r.scan_id]
        assert b.user_name == r.user_name
        assert b.usage_time == r.usage_time
        assert b.credits == r.credits
    from pyspark.sql import functions as F

    from scanlens.schema import TOOL_RESULTS

    items = read_exported_csv(spark, path).select("scan_id", F.from_json("tool_results", TOOL_RESULTS).alias("t"))
    assert {r.scan_id: r.t[0].tool_use_id for r in items.collect()} == {r.scan_id: r.user_name for r in scans.collect()}


def test_chain_roots_on_the_bundled_log_match_a_walk(spark, sf0001):
    from scanlens.plans import jobs

    scans = jobs.scans(spark, sf0001)
    parents = {}
    for r in scans.select("request_id", "parent_request_id").collect():
        cur = parents.get(r.request_id)
        p = r.parent_request_id
        parents[r.request_id] = p if cur is None else (cur if p is None else min(cur, p))
    got = {r.request_id: (r.root_request_id, r.depth) for r in request_chain_roots(scans).collect()}
    assert len(got) == len(parents)
    deep = 0
    for req in parents:
        root, depth = _walk(parents, req)
        assert got[req] == (root, depth), req
        deep += (depth or 0) >= 2
    assert deep > 0


def test_ordered_digests_span_batches(spark):
    import hashlib

    from pyspark.sql import functions as F

    from scanlens.operators.compliance import ordered_digests

    # Ids made up for the test; many per key, so each key spans Arrow batches.
    rows = [(k, i, f"req-{(i * 7919) % 1000:04d}") for k in range(3) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.k: r.audit_hash for r in ordered_digests(df, F.col("k"), [F.col("t"), F.col("v")], F.col("v")).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    for k in range(3):
        text = ",".join(v for kk, t, v in sorted(rows) if kk == k)
        assert got[k] == hashlib.sha256(text.encode()).hexdigest()


def test_scan_log_reads_from_a_catalog_view(spark, sf0001):
    from scanlens.sources.scan_log import read_scan_log, read_scan_table

    raw = read_scan_log(spark, os.path.join(sf0001, "scan_log.parquet"))
    raw.createOrReplaceTempView("scan_log_view")
    assert read_scan_table(spark, "scan_log_view").count() == raw.count()
