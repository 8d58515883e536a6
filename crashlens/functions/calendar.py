"""Calendar parts of a crash date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(date: str | Column) -> Column:
    """Monday 0 through Sunday 6."""
    return F.weekday(_col(date))


def is_weekend(date: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(day_of_week(date) >= 5, F.lit(1)).otherwise(F.lit(0))


def season(date: str | Column) -> Column:
    """Calendar quarter: 1 for months 1-3 through 4 for months 10-12."""
    return F.quarter(_col(date))


def calendar_columns(date: str | Column = "CRASH_DATE") -> dict[str, Column]:
    """YEAR, MONTH, DAY_OF_WEEK, IS_WEEKEND and SEASON of a date, all ints."""
    d = _col(date)
    return {
        "YEAR": F.year(d),
        "MONTH": F.month(d),
        "DAY_OF_WEEK": day_of_week(d),
        "IS_WEEKEND": is_weekend(d),
        "SEASON": season(d),
    }
