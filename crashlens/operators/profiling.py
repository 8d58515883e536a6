"""Table profiles as DataFrames: null counts, schema, value counts, shapes, previews.

Each profile is one aggregation pass with map-side combine; per-column
results are turned into rows after the aggregate, so the wide intermediate
never exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rows_from_struct_array(df: DataFrame, structs: list) -> DataFrame:
    return df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_counts(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per column: column_name (``names`` if given, else the column name) and nulls."""
    names = names or df.columns
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
    structs = [F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, n in enumerate(names)]
    return _rows_from_struct_array(agg, structs)


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position (1-based), column_name, data_type, non_null."""
    agg = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _rows_from_struct_array(agg, structs)


def value_counts(df: DataFrame, col: str, count_name: str = "count", keep_null: bool = False) -> DataFrame:
    """Rows per distinct value of ``col`` (nulls left out unless ``keep_null``)."""
    src = df if keep_null else df.filter(F.col(col).isNotNull())
    return src.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def ranked_value_counts(df: DataFrame, col: str, count_name: str, rank_name: str = "rank") -> DataFrame:
    """``value_counts`` with a 1-based rank by count descending, ties by value.

    The window runs over the aggregated counts (one row per distinct value),
    never over the input rows.
    """
    counts = value_counts(df, col, count_name)
    w = Window.orderBy(F.col(count_name).desc(), F.col(col).asc())
    return counts.withColumn(rank_name, F.row_number().over(w))


def share_within(df: DataFrame, count_col: str, share_name: str, by: list[str] | None = None) -> DataFrame:
    """Add ``share_name`` = count divided by the total count of its ``by`` group (all rows if none)."""
    groups = Window.partitionBy(*(by or [F.lit(1)]))
    return df.withColumn(share_name, F.col(count_col) / F.sum(count_col).over(groups))


def table_shape(df: DataFrame, name: str, columns: int | None = None) -> DataFrame:
    """One row: table_name, rows, columns."""
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns) if columns is None else columns).alias("columns"),
    )


def first_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``key``: a top-n, the same whatever the partitioning."""
    return df.orderBy(F.col(key).asc()).limit(n)
