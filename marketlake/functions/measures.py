"""Measures whose result must not depend on partitioning or engine.

Money is summed as decimal and converted to double once, so a total is the
same however rows are split across tasks.  Percentages are rounded half-up in
integer arithmetic, which avoids the binary representation of doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_days(end, start) -> Column:
    """Calendar days from start to end: 23:59 to 00:01 the next day is 1."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def money_sum(c) -> Column:
    """Exact decimal sum as double; NULLs ignored, NULL when all are NULL."""
    return F.sum(_col(c)).cast("double")


def percent_half_up(part, whole, decimals: int = 2) -> Column:
    """part * 100 / whole rounded half-up to ``decimals``, for counts >= 0."""
    scale = 10 ** decimals
    p, w = (_col(c).cast("decimal(20,0)") for c in (part, whole))
    units = F.call_function("div", p * (200 * scale) + w, w * 2)  # exact integer division
    return F.when(w > 0, units.cast("double") / F.lit(float(scale)))


def hours_between(start, end) -> Column:
    """Fractional hours from start to end (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3.6e9)


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_instant(c) -> Column:
    """A zone-less wall-clock time as the instant with that wall clock in UTC,
    independent of the session time zone (event time for watermarks)."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(c))
    return F.timestamp_micros(micros)


def wall_clock(c) -> Column:
    """Inverse of ``wall_clock_instant``: the instant's UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.expr(_EPOCH))
