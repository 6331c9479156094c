"""Row predicates of the scan log and the conditional counters built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions.calendar import utc_hour, utc_weekday


def flagged(col: str = "flagged") -> Column:
    """The scanner's verdict; a NULL verdict counts as not flagged."""
    return F.coalesce(F.col(col), F.lit(False))


def privileged(role_col: str = "role_name", cfg: Settings = DEFAULT) -> Column:
    """The scan ran under a privileged role; a NULL role is not privileged."""
    return F.coalesce(F.col(role_col).isin(*cfg.privileged_roles), F.lit(False))


def off_hours(ts_col: str = "usage_time", cfg: Settings = DEFAULT) -> Column:
    """Outside business hours in UTC."""
    h = utc_hour(ts_col)
    return (h < cfg.business_start_hour) | (h >= cfg.business_end_hour)


def night(ts_col: str = "usage_time", cfg: Settings = DEFAULT) -> Column:
    """Night time in UTC, narrower than off-hours."""
    h = utc_hour(ts_col)
    return (h < cfg.night_end_hour) | (h >= cfg.night_start_hour)


def weekend(ts_col: str = "usage_time") -> Column:
    """Saturday or Sunday in UTC."""
    return utc_weekday(ts_col) >= 5


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, 0 on no rows (never NULL)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")
