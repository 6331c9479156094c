"""Small scan logs built in the tests, on a fixed clock in UTC.

All users, requests and tool results here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from scanlens.schema import SCAN_LOG
from scanlens.sources.scan_log import analysis_scans

NOW = datetime(2024, 1, 31, 12, 0, 0, tzinfo=timezone.utc)


def scan(i, when, user="USER_0", flagged=False, role="ANALYST_ROLE", credits=0.001, tokens=100,
         source="CLI", parent=None, items=None, request=None, token_detail=None):
    return {
        "scan_id": f"S{i:06d}",
        "user_id": None,
        "user_name": user,
        "user_tags": None,
        "request_id": request or f"REQ-{i:06d}",
        "parent_request_id": parent,
        "source": source,
        "usage_time": when,
        "credits": None if credits is None else Decimal(str(credits)).quantize(Decimal("0.000000001")),
        "tokens": tokens,
        "token_detail": token_detail,
        "credit_detail": None,
        "tool_results": items if items is not None else [],
        "flagged": flagged,
        "metadata": {"role_id": None, "role_name": role},
        "loaded_at": when + timedelta(minutes=5),
    }


def raw_log(spark, rows):
    ordered = [tuple(r[f.name] for f in SCAN_LOG.fields) for r in rows]
    return spark.createDataFrame(ordered, SCAN_LOG)


def scans_of(spark, rows):
    return analysis_scans(raw_log(spark, rows))


def at_hour(when, hour):
    return when.replace(hour=hour)


def clean_rows():
    """50 clean scans in business hours over a few days."""
    return [
        scan(i, at_hour(NOW - timedelta(hours=i), 10 + i % 8), user=f"USER_{i % 5}", credits=0.0001 * (i + 1))
        for i in range(50)
    ]


def web_item(i):
    return [{"tool_use_id": f"T{i}", "tool_type": "web_search", "indirect_prompt_injection": True, "token_count": 10}]


def attack_rows():
    """100 scans: 25 flagged, 10 privileged, 15 at night, 8 nested."""
    rows = []
    for i in range(100):
        when = at_hour(NOW - timedelta(hours=i % 72), 3 if i < 15 else 14)
        rows.append(
            scan(
                i,
                when,
                user=f"USER_{i % 8}",
                flagged=i < 25,
                role="ACCOUNTADMIN" if i < 10 else "ANALYST_ROLE",
                credits=0.05 if i < 25 else 0.001,
                parent="PARENT-1" if i < 8 else None,
                items=web_item(i) if i < 25 else [],
            )
        )
    return rows


def spike_rows():
    """One user: 4, 5, 5, 5, 5, 50 and 1 scans in hours 8 to 14."""
    counts = [4, 5, 5, 5, 5, 50, 1]
    rows, i = [], 0
    for k, c in enumerate(counts):
        for j in range(c):
            rows.append(scan(i, NOW.replace(hour=8 + k, minute=j % 60), user="BOT"))
            i += 1
    return rows


def drift_rows():
    rows = [scan(i, NOW - timedelta(hours=48 + i)) for i in range(50)]
    rows += [scan(100 + i, NOW - timedelta(hours=i), flagged=i < 25) for i in range(50)]
    return rows
