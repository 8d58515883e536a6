"""Exact, repeatable samples and splits without a window over whole groups.

Every unit gets a seeded 64-bit hash; "the k smallest hashes of a group" is
a uniformly random k-subset that does not depend on partitioning or row
order.  The k-th smallest (hash, id) of each group is found exactly from a
histogram over the top 16 hash bits: buckets below the boundary bucket are
wholly in, buckets above wholly out, and only the rows of the one boundary
bucket per group are ranked.  A group holding a third of all rows thus never
lands in a single task; the ranked bucket holds about 1/65536 of it.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.hashing import seeded_hash
from crashlens.session import materialize
from crashlens.operators.joins import guarded_broadcast

BUCKET_SHIFT = 48  # top 16 bits of the hash: 65536 buckets


def kth_smallest_thresholds(
    units: DataFrame,
    group_cols: list[str],
    hash_col: str,
    id_col: str,
    k_of_size: Callable[[Column], Column],
) -> DataFrame:
    """Per group, the (hash, id) of its k-th smallest unit, k = ``k_of_size(group size)``.

    Returns columns ``group_cols + [_th, _tid]``; groups with k = 0 are absent.
    """
    g = list(group_cols)
    # The narrow unit projection is written once: the histogram, the size
    # checks of the small sides and the boundary ranking all re-read it
    # instead of recomputing the caller's whole lineage.
    d = materialize(units.select(*g, hash_col, id_col, F.shiftright(hash_col, BUCKET_SHIFT).alias("_b")),
                    "sample_units")
    hist = d.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*g)
    hist = hist.withColumns({"_cum": F.sum("_n").over(order), "_size": F.sum("_n").over(whole)})
    hist = hist.withColumn("_k", k_of_size(F.col("_size")).cast("bigint"))
    boundary = hist.filter((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))).select(
        *g, "_b", (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_need")
    )
    rows = d.join(guarded_broadcast(boundary), [*g, "_b"])
    rank = Window.partitionBy(*g).orderBy(hash_col, id_col)
    return (
        rows.withColumn("_rn", F.row_number().over(rank))
        .filter(F.col("_rn") == F.col("_need"))
        .select(*g, F.col(hash_col).alias("_th"), F.col(id_col).alias("_tid"))
    )


def flag_smallest(
    df: DataFrame,
    group_cols: list[str],
    hash_col: str,
    id_col: str,
    k_of_size: Callable[[Column], Column],
    flag: str,
    units: DataFrame | None = None,
) -> DataFrame:
    """Add boolean ``flag``: the row's unit is among the k smallest (hash, id) of its group.

    ``units`` holds one row per unit (group, hash, id); by default every row
    of ``df`` is a unit.  Rows are compared with their group's threshold,
    so no row is moved to rank it.
    """
    src = df if units is None else units
    groups = list(group_cols)
    if not groups:
        groups = ["_all"]
        df, src = df.withColumn("_all", F.lit(0)), src.withColumn("_all", F.lit(0))
    thresholds = kth_smallest_thresholds(src, groups, hash_col, id_col, k_of_size)
    joined = df.join(guarded_broadcast(thresholds), groups, "left")
    chosen = F.coalesce(
        F.struct(F.col(hash_col), F.col(id_col)) <= F.struct(F.col("_th"), F.col("_tid")), F.lit(False)
    )
    out = joined.withColumn(flag, chosen).drop("_th", "_tid")
    return out.drop("_all") if not group_cols else out


def capped_group_sample(df: DataFrame, group: str, id_col: str, cap: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(cap, n)`` rows of each group of ``n`` rows, uniformly without replacement."""
    hashed = df.withColumn("_h", seeded_hash(seed, "capped_sample", id_col))
    flagged = flag_smallest(hashed, [group], "_h", id_col, lambda n: F.least(n, F.lit(int(cap))), "_keep")
    return flagged.filter("_keep").drop("_keep", "_h")


def test_count(n: Column, test_tenths: int = 3) -> Column:
    """ceil(test_tenths / 10 * n) in exact integer arithmetic."""
    return F.floor((n * F.lit(int(test_tenths)) + F.lit(9)) / F.lit(10))


def train_test_split(df: DataFrame, id_col: str, seed: int = 42, test_tenths: int = 3,
                     flag: str = "is_test") -> DataFrame:
    """Unstratified split: exactly ceil(test_tenths/10 * n) rows get ``flag`` true, at random."""
    hashed = df.withColumn("_h", seeded_hash(seed, "train_test_split", id_col))
    return flag_smallest(hashed, [], "_h", id_col, lambda n: test_count(n, test_tenths), flag).drop("_h")


def folds(df: DataFrame, unit_col: str, n_folds: int, seed: int = 42, fold: str = "fold") -> DataFrame:
    """Add ``fold``, 0 to n_folds - 1, at random by unit; the folds' numbers of units differ by at most one."""
    out = df.withColumn("_h", seeded_hash(seed, "folds", unit_col))
    units = out.select(unit_col, "_h").distinct()
    later = F.lit(n_folds - 1)
    for i in range(1, n_folds):
        out = flag_smallest(out, [], "_h", unit_col, lambda n, i=i: F.floor(n * i / n_folds), f"_below_{i}", units=units)
        later = later - F.col(f"_below_{i}").cast("int")
    return out.withColumn(fold, later).drop("_h", *(f"_below_{i}" for i in range(1, n_folds)))


def grouped_train_test_split(df: DataFrame, unit_col: str, seed: int = 42, test_tenths: int = 3,
                             flag: str = "is_test") -> DataFrame:
    """Split by unit: exactly ceil(test_tenths/10 * c) of the c distinct units are test; rows follow them."""
    hashed = df.withColumn("_h", seeded_hash(seed, "grouped_split", unit_col))
    units = hashed.select(unit_col, "_h").distinct()
    return flag_smallest(hashed, [], "_h", unit_col, lambda n: test_count(n, test_tenths), flag,
                         units=units).drop("_h")
