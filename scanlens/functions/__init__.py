"""Column expressions shared by the analyses: UTC calendar parts, predicates,
rounding and counters.  All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from scanlens.functions.calendar import (
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_minute_bucket,
    utc_weekday,
    micros,
)
from scanlens.functions.predicates import (
    flagged,
    privileged,
    off_hours,
    night,
    weekend,
    count_true,
)
from scanlens.functions.rounding import round_half_away, round_half_even, risk_level

__all__ = [
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "utc_minute_bucket",
    "utc_weekday",
    "micros",
    "flagged",
    "privileged",
    "off_hours",
    "night",
    "weekend",
    "count_true",
    "round_half_away",
    "round_half_even",
    "risk_level",
]
