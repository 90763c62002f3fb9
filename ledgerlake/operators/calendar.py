"""The calendar dimension: generation, missing order dates and backfill.

A calendar holds one row per day, so its size is bounded by the number of
days it spans; that bound is what makes it safe to broadcast.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import calendar_attributes, null_attributes

DEFAULT_START = _dt.date(2021, 1, 1)
DEFAULT_END = _dt.date(2022, 12, 31)

log = logging.getLogger(__name__)


def _as_date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def date_dim(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with its attributes."""
    start, end = _as_date(start), _as_date(end)
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(*calendar_attributes(d))


def calendar_between(dates: DataFrame, column: str) -> DataFrame:
    """One calendar row per day from the first to the last non-null date of ``dates``.

    The bounds come from a single aggregate row, and the days are exploded on
    the executors; no value is collected to the driver.
    """
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.select(*calendar_attributes(F.col("date")))


def missing_dates(order_dates: DataFrame, calendar: DataFrame, column: str = "order_date") -> DataFrame:
    """Distinct non-null ``column`` values that the calendar does not hold.

    The distinct runs as a partial aggregate before its shuffle, so at most one
    row per day and task crosses the network; the calendar side is broadcast
    because it has one row per day.
    """
    dates = order_dates.select(F.col(column).alias("date")).where(F.col("date").isNotNull()).distinct()
    return dates.join(F.broadcast(calendar.select("date")), "date", "left_anti")


def backfill_dates(calendar: DataFrame, order_dates: DataFrame, column: str = "order_date", derive: bool = False) -> DataFrame:
    """The calendar plus one row per missing order date.

    Added rows carry only the date (all attributes null), as the order load
    adds them, unless ``derive`` is true, in which case they get the same
    attributes a generated calendar would give that day.
    """
    added = missing_dates(order_dates, calendar, column)
    attrs = calendar_attributes(F.col("date")) if derive else null_attributes(F.col("date"))
    return calendar.unionByName(added.select(*attrs))


def dates_outside(order_dates: DataFrame, start=DEFAULT_START, end=DEFAULT_END, column: str = "order_date") -> int:
    """Number of distinct non-null order dates outside ``[start, end]`` (an action)."""
    start, end = _as_date(start), _as_date(end)
    c = F.col(column)
    return (
        order_dates.where(c.isNotNull() & ((c < F.lit(start)) | (c > F.lit(end))))
        .agg(F.countDistinct(c).alias("n"))
        .first()["n"]
    )


def report_dates_outside(order_dates: DataFrame, start=DEFAULT_START, end=DEFAULT_END, column: str = "order_date") -> int:
    n = dates_outside(order_dates, start, end, column)
    log.info("%d distinct order dates fall outside the calendar %s..%s", n, start, end)
    return n
