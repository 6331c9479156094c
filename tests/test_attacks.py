"""Attack chains and attacks on two accounts: cycles, one huge chain, one busy user.

All scans and users here are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import timedelta

from builders import NOW, scan, scans_of
from pyspark.sql import functions as F

from scanlens.operators.chains import attack_chains, request_chain_roots
from scanlens.operators.correlation import cross_account_attacks


def _chains(spark, rows):
    scans = scans_of(spark, rows)
    return {row.root_request_id: row for row in attack_chains(scans, request_chain_roots(scans)).collect()}


def test_what_an_injection_reached(spark):
    at = [NOW + timedelta(minutes=i) for i in range(9)]
    rows = [
        scan(1, at[0], request="a", user="U1", source="CLI"),
        scan(2, at[3], request="b", parent="a", user="U2", source="WEB", flagged=True),
        scan(3, at[3], request="c", parent="b", user=None, source=None, flagged=True, credits=None),
        scan(4, at[4], request="a", user="U1"),
        scan(5, at[2], request="c", parent="b", user="U1"),
        scan(6, at[5], request="alone"),  # no flag: not listed
        scan(7, at[6], request="x", parent="y", flagged=True),  # a cycle
        scan(8, at[7], request="y", parent="x"),
        scan(9, at[8], request="z", parent="z"),  # shares the chain without a root
    ]
    found = _chains(spark, rows)
    assert set(found) == {"a", None}
    a = found["a"]
    assert (a.requests, a.scans, a.flagged_scans, a.users, a.sources, a.max_depth) == (3, 5, 2, 2, ["CLI", "WEB"], 2)
    assert (a.entry_request_id, a.entry_depth, a.scans_after) == ("b", 1, 1)
    lost = found[None]
    assert (lost.requests, lost.scans, lost.max_depth, lost.entry_request_id, lost.entry_depth, lost.scans_after) == (3, 3, None, "x", None, 2)


def test_one_huge_chain(spark):
    links = [scan(i, NOW + timedelta(seconds=i), request=f"r{i:04d}", parent=f"r{i - 1:04d}" if i else None, flagged=i == 700) for i in range(1500)]
    busy = [scan(5000 + i, NOW + timedelta(seconds=i), request="r0003", user=f"U{i % 7}") for i in range(3000)]
    (chain,) = _chains(spark, links + busy).values()
    assert (chain.requests, chain.scans, chain.max_depth, chain.entry_depth) == (1500, 4500, 1499, 700)
    assert chain.scans_after == 799 + 2299


def _both_accounts(spark, flags):
    rows = [(origin, user, when, flag, role) for origin, user, when, flag, role in flags]
    return spark.createDataFrame(rows, "origin string, user_name string, usage_time timestamp, flagged boolean, role_name string")


def test_each_flag_near_one_of_the_other_account_counts_once(spark):
    dice, hour = random.Random(2), timedelta(hours=1)
    flags = [(dice.choice(["log", "feed"]), f"U{dice.randrange(6)}", NOW + timedelta(minutes=dice.randrange(12000)), True, "ANALYST") for _ in range(500)]
    edge = timedelta(microseconds=1)
    flags += [("log", "exact", NOW, True, "SYSADMIN"), ("feed", "exact", NOW + hour, True, None), ("log", "past", NOW, True, None), ("feed", "past", NOW + hour + edge, True, None)]
    flags += [("log", None, NOW, True, None), ("feed", None, NOW, True, None), ("log", "calm", NOW, False, None), ("feed", "calm", NOW, True, None)]
    found = {row.user_name: row for row in cross_account_attacks(_both_accounts(spark, flags)).collect()}
    expected = {}
    for origin, user, when, flag, _ in flags:
        if user and flag and any(o != origin and u == user and f and abs(w - when) <= hour for o, u, w, f, _ in flags):
            expected.setdefault(user, []).append((origin, when))
    assert set(found) == set(expected) and "exact" in found and "past" not in found
    for user, matched in expected.items():
        row = found[user]
        assert (row.log_flags, row.feed_flags) == tuple(sum(o == origin for o, _ in matched) for origin in ("log", "feed"))
        assert row.privileged == (user == "exact")
        assert (row.first_time, row.last_time) == tuple(f(w for _, w in matched).replace(tzinfo=None) for f in (min, max))


def test_a_busy_user_makes_no_pairs(spark):
    """A user with many flags in one hour of both accounts: no join grows beyond the flags."""
    log = spark.range(40_000).select(F.lit("log").alias("origin"), F.lit("BOT").alias("user_name"), F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 3000).alias("usage_time"), F.lit(True).alias("flagged"), F.lit("X").alias("role_name"))
    row = cross_account_attacks(log.union(log.withColumn("origin", F.lit("feed")))).first()
    assert (row.log_flags, row.feed_flags) == (40_000, 40_000)
