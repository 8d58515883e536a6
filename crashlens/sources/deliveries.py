"""Typed tables from raw CSV deliveries.

A delivery is a headed UTF-8 CSV file, or a folder of them.  Column names may hold spaces
and come in any order.  Quotes inside a quoted field are doubled, and such a field may hold
line breaks; for that, each file is read by one task, so large deliveries come in many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens import session
from crashlens.functions.parsing import parse_date, parse_time
from crashlens.operators import cleaning
from crashlens.sources import schemas
from crashlens.sources.tables import normalize_header

# Field texts that stand for a missing value, besides the empty one.
MISSING_TEXTS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN", "-NaN", "-nan", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

CSV_FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def present(column: Column) -> Column:
    """The text, or null if it is empty or stands for a missing value."""
    return F.when((column != "") & ~column.isin(MISSING_TEXTS), column)


def read_delivery(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per delivered line, with the columns and types of ``schema``.

    A missing delivery or column is an error, as is a text that its declared type cannot hold.
    """
    if not session.exists(spark, path):
        raise FileNotFoundError(f"no delivery at {path}")
    raw = spark.read.options(**CSV_FORMAT).options(multiLine="true", lineSep="\n", mode="FAILFAST").csv(path)
    raw = raw.toDF(*map(normalize_header, raw.columns))
    missing = [name for name in schema.names if name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks declared columns {missing}")
    return raw.select([present(F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_crashes(spark: SparkSession, delivery: str, table: str) -> DataFrame:
    """Load crash reports into the typed Parquet table ``table``, replacing its earlier version."""
    return session.write_table(cleaning.crash_scan(read_delivery(spark, delivery, schemas.CRASH_RECORDS)), table)


def load_persons(spark: SparkSession, delivery: str, table: str) -> DataFrame:
    """Load person records into the typed Parquet table ``table``, replacing its earlier version."""
    rows = read_delivery(spark, delivery, schemas.PERSON_RECORDS)
    typed = rows.withColumns({"CRASH_DATE": parse_date("CRASH_DATE"), "CRASH_TIME": parse_time("CRASH_TIME")})
    return session.write_table(typed, table)
