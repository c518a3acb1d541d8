"""Trading calendar: one row per calendar date with trading and month-end flags.

The calendar is a small dimension (one row per day of the range, about 3,300
rows for nine years), so it is the one table the library broadcasts freely:
its size is bounded by the number of days in the range, not by the data.
Global windows over it are fine for the same reason.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LO = "2013-01-01"
DEFAULT_HI = "2021-12-31"

# Closure value that makes a weekday a non-trading day; 'early' closures trade.
FULL_CLOSURE = "full"


def _date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def covering(start, end) -> tuple[dt.date, dt.date]:
    """First and last date of a calendar for a window: whole months, the one before the start included.

    Never shorter than the default range.
    """
    start, end = _date(start), _date(end)
    lo = (start.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    hi = (end.replace(day=1) + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    return min(lo, _date(DEFAULT_LO)), max(hi, _date(DEFAULT_HI))


def trading_calendar(holidays: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Calendar over ``[lo, hi]`` built from the holiday list.

    Columns: ``date, y, m, d, dow, trading, eom, prev_trading_day, month_end``
    plus ``n_trading``, the number of trading days up to and including the
    date, which numbers trading days consecutively and makes "previous trading
    day" and "trading days between two dates" equi-join lookups.
    """
    lo, hi = _date(lo), _date(hi)
    spark = holidays.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date")
    )
    closed = (
        holidays.where((F.col("closure") == FULL_CLOSURE) & F.col("holiday_date").between(lo, hi))
        .select(F.col("holiday_date").alias("date"))
        .distinct()
        .withColumn("closed", F.lit(True))
    )
    cal = days.join(F.broadcast(closed), "date", "left")
    weekday = ~F.dayofweek("date").isin(1, 7)
    cal = cal.select(
        "date",
        F.year("date").alias("y"),
        F.month("date").alias("m"),
        F.dayofmonth("date").alias("d"),
        F.date_format("date", "EEE").alias("dow"),
        F.when(weekday & F.col("closed").isNull(), 1).otherwise(0).cast("smallint").alias("trading"),
        F.last_day("date").alias("month_end"),
    )
    by_month = Window.partitionBy("y", "m")
    ordered = Window.orderBy("date")
    trading_date = F.when(F.col("trading") == 1, F.col("date"))
    return cal.select(
        "date",
        "y",
        "m",
        "d",
        "dow",
        "trading",
        F.when(F.col("date") == F.max(trading_date).over(by_month), 1)
        .otherwise(0)
        .cast("smallint")
        .alias("eom"),
        F.max(trading_date)
        .over(ordered.rowsBetween(Window.unboundedPreceding, -1))
        .alias("prev_trading_day"),
        "month_end",
        F.sum(F.col("trading").cast("int"))
        .over(ordered.rowsBetween(Window.unboundedPreceding, 0))
        .alias("n_trading"),
    )


def public_calendar(cal: DataFrame) -> DataFrame:
    """The published calendar columns, without the helper ordinal."""
    return cal.select("date", "y", "m", "d", "dow", "trading", "eom", "prev_trading_day", "month_end")


def session_days(cal: DataFrame, kind: str = "trading") -> DataFrame:
    """``(date, idx)`` of the days a series is sampled on, numbered from 1.

    ``kind`` is ``'trading'`` for daily series or ``'eom'`` for month-end series.
    """
    w = Window.orderBy("date")
    return cal.where(F.col(kind) == 1).select(
        "date", F.row_number().over(w).alias("idx")
    )


def month_end_calendar(cal: DataFrame) -> DataFrame:
    """One row per month with trading days: last trading day, month end, count."""
    return (
        cal.where(F.col("trading") == 1)
        .groupBy("y", "m")
        .agg(
            F.max("date").alias("last_trading_day"),
            F.max("month_end").alias("month_end"),
            F.count("*").alias("n_trading_days"),
        )
    )


@dataclass(frozen=True)
class Bounds:
    """Where a series window sits on the session days.

    ``base`` is the last session day before ``start`` (None if the calendar has
    none); ``lo_idx`` and ``hi_idx`` number the first grid day (the base day if
    any) and the last session day on or before ``end``; ``n_days`` counts the
    session days in ``[start, end]``.
    """

    start: dt.date
    end: dt.date
    base: dt.date | None
    lo_idx: int | None
    hi_idx: int | None
    n_days: int


def window_bounds(cal: DataFrame, start, end, kind: str = "trading") -> Bounds:
    """Resolve a window against the calendar with one small job.

    The result is a handful of scalars, so callers can write the date filter as
    literals that reach the Parquet scan.
    """
    start, end = _date(start), _date(end)
    days = session_days(cal, kind)
    r = days.agg(
        F.max(F.when(F.col("date") < start, F.col("date"))).alias("base"),
        F.max(F.when(F.col("date") < start, F.col("idx"))).alias("base_idx"),
        F.min(F.when(F.col("date") >= start, F.col("idx"))).alias("first_idx"),
        F.max(F.when(F.col("date") <= end, F.col("idx"))).alias("hi_idx"),
        F.count(F.when(F.col("date").between(start, end), 1)).alias("n_days"),
    ).first()
    lo_idx = r["base_idx"] if r["base_idx"] is not None else r["first_idx"]
    return Bounds(start, end, r["base"], lo_idx, r["hi_idx"], int(r["n_days"]))
