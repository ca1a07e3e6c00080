"""Day keys, calendars and interval expansion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value: str | dt.date) -> dt.date:
    """Accept an ISO date string or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def utc_midnight(value: str | dt.date) -> dt.datetime:
    """Midnight UTC at the start of a day, as an aware datetime literal."""
    day = as_date(value)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_spine(spark: SparkSession, start: str | dt.date, as_of: str | dt.date,
               name: str = "day") -> DataFrame:
    """Every calendar day from ``start`` to ``as_of``, both included."""
    lo, hi = as_date(start), as_date(as_of)
    if lo > hi:
        raise ValueError(f"calendar start {lo} is after its end {hi}")
    return spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(name))


def expand_intervals(df: DataFrame, start: str | dt.date, as_of: str | dt.date,
                     day_col: str = "day", next_col: str = "next_day") -> DataFrame:
    """One row per calendar day in ``[day, next_day)`` clipped to ``[start, as_of]``.

    This is a range join against a calendar written as a per-row
    ``explode(sequence(...))``: it needs no join and no shuffle, and an
    interval that misses the window produces no rows.  ``day_col`` is replaced
    by the calendar day and ``next_col`` is dropped.
    """
    lo = F.greatest(F.col(day_col), F.lit(as_date(start)))
    hi = F.least(F.date_sub(F.col(next_col), 1), F.lit(as_date(as_of)))
    others = [c for c in df.columns if c not in (day_col, next_col)]
    return (
        df.withColumn("_lo", lo).withColumn("_hi", hi)
        .where(F.col("_lo") <= F.col("_hi"))
        .select(*others, F.explode(F.sequence("_lo", "_hi")).alias(day_col))
    )
