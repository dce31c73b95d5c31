"""Date arithmetic on whole days.

Durations are measured in days with ``datediff`` and turned into years with a
fixed 365.25-day year, so results do not depend on calendar months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of one year in days, the mean Julian year.
DAYS_PER_YEAR = 365.25

# Seconds in one day, used for durations reported in seconds.
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.datediff(_col(end), _col(start))


def years_between(start: Column | str, end: Column | str) -> Column:
    """Fixed-length years from ``start`` to ``end`` as a double."""
    return days_between(start, end).cast("double") / F.lit(DAYS_PER_YEAR)


def days_to_seconds(days: Column | str) -> Column:
    """A day count as seconds (bigint)."""
    return _col(days).cast("bigint") * F.lit(SECONDS_PER_DAY)


def annualized_rate(count: Column | str, days: Column | str, min_years: float = 1.0) -> Column:
    """Events per year of exposure; null below ``min_years`` of exposure."""
    years = _col(days).cast("double") / F.lit(DAYS_PER_YEAR)
    return F.when(years >= min_years, _col(count).cast("double") / years)
