"""Calendar Column helpers: day attributes and month buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names and order of the calendar dimension.
CALENDAR_COLUMNS = (
    "date",
    "day",
    "month",
    "quarter",
    "year",
    "month_name",
    "dayName",
    "dayOfWeek",
    "dayOfMonth",
)


def calendar_attributes(d: Column) -> list[Column]:
    """The nine calendar columns for a date column ``d``.

    ``dayOfWeek`` counts Monday as 0 and Sunday as 6; ``month_name`` and
    ``dayName`` are full English names; ``dayOfMonth`` equals ``day``.
    """
    return [
        d.alias("date"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("dayName"),
        F.weekday(d).cast("int").alias("dayOfWeek"),
        F.dayofmonth(d).cast("int").alias("dayOfMonth"),
    ]


def null_attributes(d: Column) -> list[Column]:
    """The nine calendar columns with only the date set (a backfilled stub)."""
    types = ("int", "int", "int", "int", "string", "string", "int", "int")
    return [d.alias("date")] + [F.lit(None).cast(t).alias(n) for n, t in zip(CALENDAR_COLUMNS[1:], types)]


def month_end(d: Column) -> Column:
    """Label of the month of ``d``: its last day."""
    return F.last_day(d)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
