"""Date arguments and day-range predicates on timestamp columns.

Bounds may be given as ISO strings, ``date`` or ``datetime`` values. Predicates
compare the raw timestamp column with literals of the column's own type, so
Catalyst folds them to constants and pushes them into the Parquet scan as a
range on the column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = str | dt.date | dt.datetime


def as_date(value: DateLike | None) -> dt.date | None:
    """Calendar day of a bound given as ISO text, date or datetime."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def midnight(df: DataFrame, column: str, day: dt.date) -> Column:
    """00:00:00 of ``day`` as a literal of the same type as ``df[column]``."""
    return F.lit(day.isoformat()).cast(df.schema[column].dataType)


def within_days(df: DataFrame, column: str, start: DateLike | None, end: DateLike | None) -> Column:
    """True when the calendar day of ``column`` lies in [start, end]; either bound may be open.

    Null timestamps never pass.
    """
    cond = F.col(column).isNotNull()
    first, last = as_date(start), as_date(end)
    if first is not None:
        cond = cond & (F.col(column) >= midnight(df, column, first))
    if last is not None:
        cond = cond & (F.col(column) < midnight(df, column, last + dt.timedelta(days=1)))
    return cond
