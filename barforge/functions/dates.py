"""Calendar helpers: lookback periods and the trading-day calendar."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERIOD = re.compile(r"^(\d+)(y|mo|d)$")

# Exchange holidays that close the market on the same date every year
# (month, day): New Year's Day, Independence Day, Christmas Day.
DEFAULT_HOLIDAYS = [(1, 1), (7, 4), (12, 25)]


def parse_period(period: str) -> tuple[int, str]:
    """Split a lookback period such as `10y`, `3mo` or `5d` into count and unit."""
    m = _PERIOD.match(period or "")
    if not m:
        raise ValueError(f"unsupported period {period!r}; use Ny, Nmo or Nd")
    return int(m.group(1)), m.group(2)


def period_start(as_of: Column, period: str) -> Column:
    """`as_of` minus the period, on the calendar (month ends clamp)."""
    n, unit = parse_period(period)
    if unit == "y":
        return F.add_months(as_of, -12 * n)
    if unit == "mo":
        return F.add_months(as_of, -n)
    return F.date_sub(as_of, n)


def as_date(value: date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, date) else date.fromisoformat(value))


def is_holiday(d: Column, holidays=DEFAULT_HOLIDAYS) -> Column:
    cond = F.lit(False)
    for month, day in holidays:
        cond = cond | ((F.month(d) == month) & (F.dayofmonth(d) == day))
    return cond


def is_trading_day(d: Column, holidays=DEFAULT_HOLIDAYS) -> Column:
    """Monday to Friday, except the holidays."""
    return (F.dayofweek(d).between(2, 6)) & ~is_holiday(d, holidays)


def trading_days_between(start: Column, end: Column, holidays=DEFAULT_HOLIDAYS) -> Column:
    """Number of trading days in [start, end], in closed form (no date expansion).

    Weekdays come from whole weeks plus the remainder; each fixed-date holiday
    is then subtracted once for every year in which it falls on a weekday
    inside the span.
    """
    days = F.datediff(end, start) + 1
    # Monday-based weekday index of start: 0 = Monday ... 6 = Sunday.
    wd = (F.dayofweek(start) + 5) % 7
    full_weeks = F.floor(days / 7)
    rem = days - full_weeks * 7
    # Weekdays among the `rem` days starting at weekday `wd`.
    rem_weekdays = F.greatest(F.least(rem, 5 - wd), F.lit(0)) + F.greatest(
        rem - (7 - wd), F.lit(0)
    )
    weekdays = full_weeks * 5 + rem_weekdays
    hol = F.lit(0)
    for month, day in holidays:
        years = F.sequence(F.year(start), F.year(end))
        hol = hol + F.size(
            F.filter(
                years,
                lambda y: (
                    F.make_date(y, F.lit(month), F.lit(day)).between(start, end)
                    & F.dayofweek(F.make_date(y, F.lit(month), F.lit(day))).between(2, 6)
                ),
            )
        )
    return (weekdays - hol).cast("long")


def run_time(at: datetime | Column | None = None) -> Column:
    """The given time as a timestamp, or the time of the run when omitted."""
    if at is None:
        return F.current_timestamp()
    return at if isinstance(at, Column) else F.lit(at).cast("timestamp")
