"""Comparison of Spark results with DuckDB reference SQL over the same input tables."""

import datetime
import glob
import math
import os

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        source = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    return con


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if getattr(value, "tzinfo", None) is not None:
        value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_matches_sql(df, con, sql: str) -> int:
    """The Spark rows equal the SQL rows as multisets, column by column of the SQL result."""
    result = con.sql(sql)
    columns = list(result.columns)
    expected = rows_of([dict(zip(columns, r)) for r in result.fetchall()], columns)
    actual = rows_of([r.asDict() for r in df.select(*columns).collect()], columns)
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert a == e, f"columns {columns}: spark {a} != sql {e}"
    return len(actual)
