"""Join strategies with checked sizes and split hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by guarded_broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def guarded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` for a shuffle join.

    The row count is measured (one small job), so a side that grows with the
    data falls back to a sort-merge join instead of overflowing the driver.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(df: DataFrame, key: str, max_hot_keys: int = 1000, min_rows: int = 100_000) -> DataFrame:
    """Keys holding at least ``max(min_rows, rows / max_hot_keys)`` rows.

    By counting, at most ``max_hot_keys`` keys can pass the threshold, so the
    result is bounded whatever the data and safe to broadcast.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(int(min_rows)), F.ceil(total / F.lit(int(max_hot_keys))))
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") >= threshold)
        .select(key)
    )


def skew_split_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    max_hot_keys: int = 1000,
    min_rows: int = 100_000,
) -> DataFrame:
    """Inner many-to-one equi-join that keeps hot keys out of a single shuffle task.

    ``one`` must hold at most one row per key.  Keys of ``many`` with a large
    share of its rows are joined by broadcasting their few ``one`` rows (at
    most ``max_hot_keys``), so their rows never shuffle; all other keys go
    through a regular shuffle join.  Null keys match nothing.
    """
    hot = F.broadcast(hot_keys(many, key, max_hot_keys, min_rows))
    many_hot = many.join(hot, key, "left_semi")
    many_cold = many.join(hot, key, "left_anti")
    one_hot = F.broadcast(one.join(hot, key, "left_semi"))
    return many_hot.join(one_hot, key, "inner").unionByName(many_cold.join(one, key, "inner"))
