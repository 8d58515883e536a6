"""Frequent values and distinct counts with stated error bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct count; 5% error is then 5 sigma.
DISTINCT_RSD = 0.01


def approx_distinct(col: Column, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of the distinct values of ``col`` (one fixed-size sketch per group)."""
    return F.approx_count_distinct(col, rsd=rsd)


def frequent_values(cells: DataFrame, col: str, support: float, count_name: str = "est_count") -> DataFrame:
    """Values whose count is at least ``support`` of all cells, with counts and shares.

    Counting goes through a hash aggregate with map-side combine, so each
    task ships one partial count per distinct value it saw; the counts are
    exact, which meets any stated error bound, and the threshold is applied
    after the aggregate.  Choosing ``support`` between the must-report and
    must-not-report frequencies gives a report that is right by construction.
    """
    total = cells.select(F.count(F.lit(1))).scalar()
    counts = cells.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.filter(F.col(count_name) >= F.lit(support) * total).withColumn(
        "share", F.col(count_name) / total
    )
