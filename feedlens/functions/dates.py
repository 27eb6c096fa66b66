"""Calendar helpers for job arguments.

Job arguments (a day, an as-of time) are validated on the driver before any
plan is built; the shifted start of a lookback is then a literal in the plan,
so Spark can prune partitions and push the comparison into the scan.
"""

from __future__ import annotations

import calendar
import datetime as _dt


def valid_day(day: str) -> str:
    """Return ``day`` if it is a real calendar date written ``yyyyMMdd``, else raise."""
    if not isinstance(day, str) or len(day) != 8 or not day.isdigit():
        raise ValueError(f"day must be yyyyMMdd, got {day!r}")
    try:
        _dt.datetime.strptime(day, "%Y%m%d")
    except ValueError as err:
        raise ValueError(f"not a calendar date: {day!r}") from err
    return day


def _add_months(d: _dt.datetime, months: int) -> _dt.datetime:
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return d.replace(year=year, month=month, day=min(d.day, last))


def shift_hour_text(stamp: str, day_offset: int = 0, month_offset: int = 0) -> str:
    """Shift a ``yyyyMMdd[HH[mm[ss]]]`` text by days, then by months.

    Days are added first, then months, with the day clamped to the end of the
    resulting month and the time of day kept: ``20180330`` with +1 day and -1
    month gives ``20180228``. The result has the same length as the input.
    """
    if not stamp.isdigit() or len(stamp) not in (8, 10, 12, 14):
        raise ValueError(f"time must be yyyyMMdd[HH[mm[ss]]], got {stamp!r}")
    fmt = {8: "%Y%m%d", 10: "%Y%m%d%H", 12: "%Y%m%d%H%M", 14: "%Y%m%d%H%M%S"}[len(stamp)]
    try:
        d = _dt.datetime.strptime(stamp, fmt)
    except ValueError as err:
        raise ValueError(f"not a calendar time: {stamp!r}") from err
    d = _add_months(d + _dt.timedelta(days=day_offset), month_offset)
    return d.strftime(fmt)


def lookback_start(as_of: str, day_offset: int = 0, month_offset: int = -3) -> str:
    """First arrival hour ``yyyyMMddHH`` of the lookback ending at ``as_of``.

    ``as_of`` is ``yyyyMMddHH[mm[ss]]``; only its first ten characters count.
    """
    return shift_hour_text(as_of[:10], day_offset, month_offset)


def day_range(first: str, last: str) -> list[str]:
    """Every ``yyyyMMdd`` day from ``first`` to ``last`` inclusive."""
    a = _dt.datetime.strptime(valid_day(first), "%Y%m%d")
    b = _dt.datetime.strptime(valid_day(last), "%Y%m%d")
    if b < a:
        raise ValueError(f"empty day range {first}..{last}")
    return [(a + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((b - a).days + 1)]
