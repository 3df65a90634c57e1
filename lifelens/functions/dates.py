"""Date and period expressions (column in, column out).

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Month arithmetic uses `add_months`, which clamps to the end of
a shorter month (31 Jan + 1 month = 29 Feb; 29 Feb + 12 months = 28 Feb).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _d(x) -> Column:
    """A column name, a Column, or a date/ISO literal."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str) and (len(x) == 10 and x[4] == "-" and x[7] == "-"):
        return F.to_date(F.lit(x))
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def whole_years(start, end) -> Column:
    """Completed years from start to end, birthday style.

    A year counts once its anniversary is reached; a 29 February start has its
    anniversary on 28 February in other years. NULL in, NULL out.
    """
    s, e = _d(start), _d(end)
    years = F.year(e) - F.year(s)
    return F.when(F.add_months(s, years * 12) > e, years - 1).otherwise(years).cast("int")


def whole_months(start, end) -> Column:
    """Completed calendar months from start to end (negative when end is earlier).

    A month counts once the same day of the month is reached, clamped to the
    end of shorter months.
    """
    s, e = _d(start), _d(end)
    months = (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
    return (
        F.when((months > 0) & (F.add_months(s, months) > e), months - 1)
        .when((months < 0) & (F.add_months(s, months) < e), months + 1)
        .otherwise(months)
        .cast("int")
    )


def calendar_month_diff(start, end) -> Column:
    """Difference of the calendar month numbers, ignoring the day."""
    s, e = _d(start), _d(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def days_between(start, end) -> Column:
    """Signed days from start to end."""
    return F.datediff(_d(end), _d(start))


def month_end(d, months_back: int = 0) -> Column:
    """Last day of the month `months_back` months before d."""
    return F.last_day(F.add_months(_d(d), -months_back))


def month_start(d) -> Column:
    return F.trunc(_d(d), "month")


def year_start(d) -> Column:
    return F.trunc(_d(d), "year")


def anniversary(d, year) -> Column:
    """Anniversary of date d in the given year; 29 Feb falls on 28 Feb."""
    dd = _d(d)
    y = F.lit(year) if isinstance(year, int) else _c(year)
    return F.add_months(dd, (y - F.year(dd)) * 12)


def elapsed(start, end, unit: str = "days", method: str = "exact") -> Column:
    """Elapsed time by one of the reporting conventions.

    method 'exact': days, whole_months or whole_years; 'months_between':
    Spark's fractional months; 'days365': days / 365.25; 'days30': days / 30
    rounded away from zero.
    """
    if method == "months_between":
        return F.months_between(_d(end), _d(start))
    days = days_between(start, end)
    if method == "days365":
        return days / F.lit(365.25)
    if method == "days30":
        q = days / F.lit(30.0)
        return F.when(q >= 0, F.ceil(q)).otherwise(F.floor(q))
    if unit == "days":
        return days
    if unit == "months":
        return whole_months(start, end)
    if unit == "years":
        return whole_years(start, end)
    raise ValueError(f"unknown unit {unit!r}")


def to_local_time(ts, tz: str = "Asia/Ho_Chi_Minh") -> Column:
    """UTC timestamp shifted to a local time zone."""
    return F.from_utc_timestamp(_c(ts), tz)


def period_key(d, fmt: str = "yyyyMM") -> Column:
    """Format a date as a period key such as yyyyMM or yyyy-MM."""
    return F.date_format(_d(d), fmt)


def period_year(col) -> Column:
    """Year of a yyyyMM value; 0 for 0, NULL for text that is not a period."""
    c = _c(col).cast("string")
    return F.when(c == "0", F.lit(0)).otherwise(F.substring(c, 1, 4).try_cast("int"))


def epoch_to_timestamp(col) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(_c(col))
