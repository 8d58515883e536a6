"""Label codes of category columns: a sorted dictionary, encoding and decoding.

The dictionary holds one row per (column, distinct value); it is bounded by
the number of categories, not by the rows, and is broadcast after a size
check.  Codes are 0-based ranks of the values in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import guarded_broadcast


def label_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (column_name, value) with its 0-based code in code-point order; nulls ignored."""
    cells = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in columns])).alias("cell")
    ).select("cell.*")
    values = cells.filter(F.col("value").isNotNull()).distinct()
    rank = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("code", (F.row_number().over(rank) - 1).cast("int"))


def encode(df: DataFrame, dictionary: DataFrame, columns: list[str], suffix: str = "_ENCODED",
           how: str = "left") -> DataFrame:
    """Add ``<col><suffix>`` codes by joining each column to its dictionary slice.

    With ``how='inner'`` rows holding a value absent from the dictionary are dropped.
    """
    small = guarded_broadcast(dictionary)
    out = df
    for c in columns:
        slice_ = small.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}")
        )
        out = out.join(slice_, out[c] == F.col(f"_v_{c}"), how).drop(f"_v_{c}")
    return out


def decode(df: DataFrame, dictionary: DataFrame, column_name: str, code_col: str, value_col: str) -> DataFrame:
    """Add ``value_col``: the value of ``column_name`` whose code equals ``code_col``."""
    slice_ = guarded_broadcast(dictionary).filter(F.col("column_name") == column_name).select(
        F.col("code").alias("_code"), F.col("value").alias(value_col)
    )
    return df.join(slice_, F.col(code_col).cast("int") == F.col("_code"), "left").drop("_code")
