"""Street names and the junctions they name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def street_name(c: str | Column) -> Column:
    """Upper-case name without outer white space, each inner run of it as one blank; accents stay."""
    return F.trim(F.regexp_replace(F.upper(c), r"\p{IsWhite_Space}+", " "))


def junction(on: str | Column, cross: str | Column) -> Column:
    """``struct<street_a, street_b>`` of two different streets, first by code point first.

    Null if a name is missing or blank, or if both are the same.
    """
    a, b = street_name(on), street_name(cross)
    pair = F.struct(F.least(a, b).alias("street_a"), F.greatest(a, b).alias("street_b"))
    return F.when((a != "") & (b != "") & (a != b), pair)
