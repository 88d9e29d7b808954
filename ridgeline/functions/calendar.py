"""Calendar arithmetic on zone-free timestamps and date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
# Length of the month used for fractional months: 31 days, in seconds.
_SECONDS_PER_MONTH = 2_678_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def months_between(end: Column | str, start: Column | str) -> Column:
    """Signed months from ``start`` to ``end``, rounded half up to 8 places.

    Whole months are ``12 * years + months``. When the days of month differ
    and are not both month ends, the difference of day of month plus time of
    day, in whole seconds, is added as a fraction of a 31-day month. Fields
    are read straight from the zone-free value, so the result does not depend
    on the session time zone.
    """
    e, s = _col(end), _col(start)
    whole = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    same_day = (F.dayofmonth(e) == F.dayofmonth(s)) | (
        (F.dayofmonth(e) == F.dayofmonth(F.last_day(e)))
        & (F.dayofmonth(s) == F.dayofmonth(F.last_day(s)))
    )

    def second_of_day(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c))

    seconds = (F.dayofmonth(e) - F.dayofmonth(s)) * _SECONDS_PER_DAY + (
        second_of_day(e) - second_of_day(s)
    )
    fraction = whole.cast("double") + seconds.cast("double") / _SECONDS_PER_MONTH
    return F.when(same_day, whole.cast("double")).otherwise(F.round(fraction, 8))


def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as a zone-free timestamp literal."""
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")


def within_year(ts: Column | str, year: int) -> Column:
    """``ts`` falls in calendar ``year``; a half-open range the scan can use."""
    c = _col(ts)
    return (c >= year_start(year)) & (c < year_start(year + 1))


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """Days between the dates of two timestamps, ignoring time of day."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


# A birth date written as ten characters, four-digit year, month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column | str) -> Column:
    """The date named by exact ``yyyy-MM-dd`` text, else null.

    Other layouts, impossible dates such as 30 February, empty strings and
    nulls all give null; nothing raises under ANSI mode.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, staying zone-free (``date_trunc`` would
    return a zoned timestamp interpreted in the session time zone)."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )
