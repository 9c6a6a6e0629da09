"""Calendar arithmetic as native column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed whole days from ``start`` to ``end``, rounded down.

    9 Dec 12:50 to 11 Dec 00:00 is 1 day (``datediff`` would say 2). Rounding is
    toward minus infinity, so negative spans round away from zero.
    """
    seconds = F.timestamp_diff("SECOND", start, end)
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("bigint")


def month_start(ts: Column) -> Column:
    """First day of the month of ``ts`` as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_offset(start_month: Column, end_month: Column) -> Column:
    """Calendar months from ``start_month`` to ``end_month``."""
    return ((F.year(end_month) - F.year(start_month)) * 12
            + F.month(end_month) - F.month(start_month)).cast("int")


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal (``F.lit`` of a datetime would carry a zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
