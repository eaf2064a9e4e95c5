"""Date and time expressions, all on UTC instants.

Warehouse timestamps are instants.  Measures that speak of calendar dates use
the UTC date of the instant, computed from epoch microseconds so that the
result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant (NULL stays NULL)."""
    # Whole numbers only: as a fraction, the last microsecond of a far-off day rounds up to the next.
    micros, day = F.unix_micros(ts), F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def format_date(ts: Column) -> Column:
    """UTC date as 'yyyy-MM-dd' text; NULL when the timestamp is NULL."""
    return utc_date(ts).cast("string")


def utc_midnight(d: Column) -> Column:
    """Midnight UTC of a DATE as a TIMESTAMP instant."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86_400))


def month_start(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def age_at(birth: Column, event: Column) -> Column:
    """Completed years from the UTC date of ``birth`` to the UTC date of ``event``.

    A birthday counts on its own date; a 29 February birthday counts on
    1 March in years without one.  NULL if either side is NULL.  When birth
    follows the event the age is negative: -1 within the year before birth.
    """
    born, on = utc_date(birth), utc_date(event)
    before_birthday = F.month(on) * 100 + F.dayofmonth(on) < F.month(born) * 100 + F.dayofmonth(born)
    return (F.year(on) - F.year(born) - before_birthday.cast("int")).cast("int")


def calendar_day_diff(end: Column, start: Column) -> Column:
    """Number of UTC calendar dates crossed from ``start`` to ``end``."""
    return F.datediff(utc_date(end), utc_date(start))


def elapsed_day_diff(end: Column, start: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", F.unix_millis(end) - F.unix_millis(start), F.lit(MILLIS_PER_DAY))


def utc_instant(text: str) -> Column:
    """A fixed UTC instant ('YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS') as a TIMESTAMP literal."""
    value = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
