"""Thresholds and constants shared by every analysis.

All analyses read their parameters from one frozen ``Settings`` object so a
data team can change a threshold in one place.  The defaults are the values the
monitoring rules and dashboards were designed around.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Roles whose use by an agent is always worth an alert.
PRIVILEGED_ROLES = ("ACCOUNTADMIN", "SYSADMIN", "SECURITYADMIN")

# Tool types that bring outside content into an agent's context.
EXTERNAL_TOOL_TYPES = ("web_search", "server_mcp")

# As-of instant of the scheduled reports over the bundled scan log.  Callers
# running live pass their own ``as_of``; analyses never read the wall clock.
REPORT_AS_OF = datetime(2024, 5, 27, 0, 0, 0, tzinfo=timezone.utc)

# Length in days of the whole-log period the dashboard reports cover.
REPORT_DAYS = 91


@dataclass(frozen=True)
class Settings:
    """Tunable thresholds of the risk, cost and alert rules."""

    breaker_pct: float = 15.0          # circuit breaker: flag rate in percent
    daily_budget: float = 1.0          # credits per day
    velocity_multiplier: float = 3.0   # spike = count >= multiplier x baseline
    velocity_min_count: int = 10       # strict spikes need this many scans in the hour
    velocity_min_hours: int = 5        # strict spikes need this many active hours
    business_start_hour: int = 8       # off-hours: hour < 8 or hour >= 20
    business_end_hour: int = 20
    night_start_hour: int = 22         # night: hour < 6 or hour >= 22
    night_end_hour: int = 6
    mass_injection_flags: int = 10     # flags in five minutes for an emergency
    watermark: str = "10 minutes"      # event-time watermark of the streaming jobs
    privileged_roles: tuple[str, ...] = field(default=PRIVILEGED_ROLES)
    external_tool_types: tuple[str, ...] = field(default=EXTERNAL_TOOL_TYPES)


DEFAULT = Settings()


def risk_level_thresholds() -> tuple[tuple[float, str], ...]:
    """Score floors of the risk levels, highest first."""
    return ((60.0, "CRITICAL"), (41.0, "HIGH"), (21.0, "MODERATE"))
