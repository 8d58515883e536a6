"""Parsers for the text fields of raw crash reports.

Malformed non-null text is an error for the job (``raise_error``), never a
silent null: a report with an unreadable date must not vanish from counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMATS = ("MM/dd/yyyy", "yyyy-MM-dd")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Date written in any of ``formats``; non-null text fitting none raises."""
    c = _col(c)
    parsed = F.coalesce(*[F.try_to_date(c, f) for f in formats])
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("unreadable date: "), c)).cast("date"))
        .otherwise(parsed)
    )


def parse_time(c: str | Column) -> Column:
    """Time of day written ``H:mm`` (hour 0-23, optional seconds) as ``HH:mm:ss``.

    ``2:39`` gives ``02:39:00``; an hour of 24 or more raises.
    """
    c = _col(c)
    pattern = r"^\s*(\d{1,2}):(\d{2})(?::(\d{2}))?\s*$"
    hour = F.regexp_extract(c, pattern, 1)
    minute = F.regexp_extract(c, pattern, 2)
    second = F.regexp_extract(c, pattern, 3)
    valid = (
        c.rlike(pattern)
        & (hour.try_cast("int") < 24)
        & (minute.try_cast("int") < 60)
        & ((second == "") | (second.try_cast("int") < 60))
    )
    text = F.concat_ws(
        ":", F.lpad(hour, 2, "0"), minute, F.when(second == "", F.lit("00")).otherwise(second)
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(valid, text)
        .otherwise(F.raise_error(F.concat(F.lit("unreadable time: "), c)).cast("string"))
    )


def parse_count(c: str | Column) -> Column:
    """Integer a count text denotes, truncated toward zero (``2.0`` is 2); null for null or blank."""
    c = _col(c)
    trimmed = F.trim(c)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(None).cast("int")).otherwise(
        trimmed.cast("double").cast("int")
    )
