"""Calendar arithmetic on timestamps without zone and on dates.

All of it works on the stored wall-clock values, so no session time zone or
daylight-saving shift can move a row across a day, month or year boundary.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulebatch.functions.numbers import int_div

MICROS_PER_DAY = 86_400_000_000
# A month counts as 31 days when a date difference is not whole months.
MONTH_MICROS = 31 * MICROS_PER_DAY


def to_date_value(value: date | datetime | str) -> date:
    """Accept ``date``, ``datetime`` or ISO text; return the day."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def to_datetime_value(value: date | datetime | str) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


def ntz(value: date | datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; it is constant-folded and pushed to the scan."""
    moment = to_datetime_value(value)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def reporting_year(as_of: date | datetime | str) -> int:
    """The year a run reports on: the one before ``as_of``."""
    return to_date_value(as_of).year - 1


def previous_year_window(as_of: date | datetime | str) -> tuple[datetime, datetime]:
    """1 January 00:00 and 31 December 00:00 of the year before ``as_of``.

    Both ends are inclusive, so a grant later on 31 December falls outside.
    """
    year = reporting_year(as_of)
    return datetime(year, 1, 1), datetime(year, 12, 31)


def in_previous_year(col: Column, as_of: date | datetime | str) -> Column:
    lo, hi = previous_year_window(as_of)
    return col.between(ntz(lo), ntz(hi))


def in_year_to_last_midnight(col: Column) -> Column:
    """True when ``col`` is not later than 31 December 00:00 of its own year."""
    return ~(
        (F.month(col) == 12)
        & (F.dayofmonth(col) == 31)
        & (col > F.to_date(col).cast("timestamp_ntz"))
    )


def in_calendar_year(col: Column, year: int) -> Column:
    """Half-open range over a whole calendar year, written so it reaches the scan."""
    return (col >= ntz(datetime(year, 1, 1))) & (col < ntz(datetime(year + 1, 1, 1)))


def in_years(col: Column, first: int, last: int) -> Column:
    return (col >= ntz(datetime(first, 1, 1))) & (col < ntz(datetime(last + 1, 1, 1)))


def month_start(col: Column) -> Column:
    return F.trunc(F.to_date(col), "month")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    The times are subtracted as typed, so clock changes of the session zone don't count.
    """
    span = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    return F.extract(F.lit("day"), span).cast("long")


def _time_of_day_micros(col: Column) -> Column:
    return F.timestamp_diff(
        "MICROSECOND", F.to_date(col).cast("timestamp_ntz"), col.cast("timestamp_ntz")
    )


def completed_years(later: Column, earlier: Column) -> Column:
    """Completed calendar years from ``earlier`` to ``later``, toward zero.

    Months between two days are whole when the day of month is the same or both
    days are the last of their month (29 Feb 2020 to 28 Feb 2021 is 12 months);
    otherwise the rest counts in 31-day months, time of day included. The sum is
    kept in exact integer microseconds before dividing by twelve months.
    """
    whole_months = (F.year(later) - F.year(earlier)) * 12 + (
        F.month(later) - F.month(earlier)
    )
    later_day, earlier_day = F.to_date(later), F.to_date(earlier)
    aligned = (F.dayofmonth(later) == F.dayofmonth(earlier)) | (
        (later_day == F.last_day(later_day)) & (earlier_day == F.last_day(earlier_day))
    )
    rest = (
        (F.dayofmonth(later) - F.dayofmonth(earlier)).cast("long") * MICROS_PER_DAY
        + _time_of_day_micros(later)
        - _time_of_day_micros(earlier)
    )
    span = whole_months.cast("long") * MONTH_MICROS + F.when(aligned, F.lit(0)).otherwise(
        rest
    )
    return int_div(span, 12 * MONTH_MICROS)


def add_months_keep_end(ts: Column, months: Column) -> Column:
    """Add months; the day is clipped to the target month and a month-end stays
    a month-end (28 Feb 2023 plus one month is 31 Mar 2023). Time of day is kept."""
    day = F.to_date(ts)
    shifted = F.add_months(day, months)
    target = F.when(day == F.last_day(day), F.last_day(shifted)).otherwise(shifted)
    return F.timestamp_add("DAY", F.datediff(target, day), ts.cast("timestamp_ntz"))


def period_stamp(value: date | datetime | str) -> Column:
    """``MMYYYY`` text of a processing date."""
    return F.lit(to_date_value(value).strftime("%m%Y"))
