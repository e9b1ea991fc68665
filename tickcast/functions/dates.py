"""Business-day calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_weekday(col: Column) -> Column:
    """True for Monday to Friday (``weekday`` is 0 on Monday)."""
    return F.weekday(col) < 5


def weekdays_between(start: Column, end: Column) -> Column:
    """Array of the Monday-to-Friday dates in ``[start, end]``; empty when ``end < start``."""
    days = F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
    return F.when(end >= start, F.filter(days, lambda d: F.weekday(d) < 5)).otherwise(
        F.array().cast("array<date>")
    )


def add_weekdays(day: Column, n: Column) -> Column:
    """The ``n``-th Monday-to-Friday date after ``day`` (``n >= 1``), holidays not skipped.

    With ``w = min(weekday(day), 4)`` and ``k = w + n``, the result lies
    ``k div 5`` weeks after the Monday of ``day``'s week, on weekday ``k mod 5``.
    """
    w = F.least(F.weekday(day), F.lit(4))
    k = w + n
    return F.date_add(day, (F.floor(k / 5) * 7 + k % 5 - F.weekday(day)).cast("int"))


def weekday_position(day: Column, first: dt.date) -> Column:
    """1-based position of ``day`` among the Monday-to-Friday days from ``first`` on.

    ``first`` must itself be a weekday. Weekend days share the position of the
    preceding Friday.
    """
    monday = first - dt.timedelta(days=first.weekday())
    n = F.datediff(day, F.lit(monday))
    count_from_monday = F.floor(n / 7) * 5 + F.least(n % 7, F.lit(4)) + 1
    return (count_from_monday - first.weekday()).cast("int")
