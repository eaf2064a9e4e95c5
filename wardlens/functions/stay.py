"""Length-of-stay measures as Column expressions.

Two definitions exist and both are kept:

* calendar days: UTC dates crossed between admission and discharge;
* elapsed days: complete 24-hour periods between the two instants.

Both are at least 1, and 1 when an end is missing or the stay is negative,
so a stay measure is never NULL.  From 23:00 to 01:00 two dates later the
calendar measure gives 2 and the elapsed one 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.dates import calendar_day_diff, elapsed_day_diff


def at_least_one(days: Column) -> Column:
    return F.greatest(F.lit(1), F.coalesce(days, F.lit(1))).cast("int")


def los_calendar_days(admission: Column, discharge: Column) -> Column:
    return at_least_one(calendar_day_diff(discharge, admission))


def los_elapsed_days(admission: Column, discharge: Column) -> Column:
    return at_least_one(elapsed_day_diff(discharge, admission))
