"""Time expressions that do not depend on the session time zone.

``TIMESTAMP`` columns are instants and are bucketed in UTC through epoch seconds;
``TIMESTAMP_NTZ`` columns are naive wall-clock times meant as UTC and are bucketed as they are.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_datetime(value: str | datetime | date) -> datetime:
    """The instant as a naive UTC datetime; naive input is read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    elif isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def utc_instant(value: str | datetime | date) -> Column:
    """A ``TIMESTAMP`` literal for a UTC instant; naive input is read as UTC."""
    moment = utc_datetime(value)
    micros = calendar.timegm(moment.timetuple()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def naive_instant(value: str | datetime | date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (naive wall-clock time, meant as UTC)."""
    moment = utc_datetime(value)
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def date_of(value: str | datetime | date) -> date:
    """The UTC calendar date of an instant given as text, datetime or date."""
    return utc_datetime(value).date()


def utc_day(t: Column | str) -> Column:
    """UTC calendar date of a ``TIMESTAMP`` instant (``toDate``)."""
    t = F.col(t) if isinstance(t, str) else t
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / SECONDS_PER_DAY).cast("int"))


def month_bucket(d: Column | str) -> Column:
    """Integer year-month of a date, ``year * 100 + month`` (``toYYYYMM``)."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 100 + F.month(d)).cast("int")


def utc_month(t: Column | str) -> Column:
    """Integer UTC year-month of a ``TIMESTAMP`` instant."""
    return month_bucket(utc_day(t))


def shift_days(t: Column | str, days: int | Column) -> Column:
    """``t`` moved by a whole number of days (negative moves back)."""
    t = F.col(t) if isinstance(t, str) else t
    days = days if isinstance(days, Column) else F.lit(int(days))
    return t + F.make_dt_interval(days=days)


def within_days_after(t: Column | str, start: Column | str, days: int) -> Column:
    """``start < t <= start + days``: open at the start, closed at the end."""
    t = F.col(t) if isinstance(t, str) else t
    start = F.col(start) if isinstance(start, str) else start
    return (t > start) & (t <= shift_days(start, days))


def alive_after(t: Column | str, days: int, as_of: Column) -> Column:
    """Lifetime test of a row with ``days`` to live: ``t + days > as_of``.

    A row whose lifetime ends exactly at ``as_of`` is expired. Written as
    ``t > as_of - days`` (the same test, since day intervals are exact), so that with a
    constant ``as_of`` the bound folds to a literal and is pushed to the Parquet scan.
    """
    t = F.col(t) if isinstance(t, str) else t
    return t > shift_days(as_of, -days)
