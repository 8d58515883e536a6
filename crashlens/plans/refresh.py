"""The whole chain as one resumable job, and the CSV export of the merged table.

``full_refresh`` runs location_data, person_detail, merged_data,
location_model_data and hotspot_markers in order, each stage reading the
table the previous stage wrote.  A small run record names the input files with
their sizes and times, and the stages written so far.  A run that was stopped
resumes at its first unwritten stage, as long as the input is the same; after
a finished run, or on changed input, every table is written anew.  A stop at
any point therefore ends with the same tables, never with a mix of two inputs.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from crashlens import session
from crashlens.plans import inputs, stages
from crashlens.plans.hotspots import hotspot_marker_rows
from crashlens.plans.modelling import model_rows
from crashlens.sources import schemas, tables

STAGES = ("location_data", "person_detail", "merged_data", "location_model_data", "hotspot_markers")
INPUTS = ("crash_records", "person_records", "borough_zones")
CSV_RECORDS_PER_FILE = 1_000_000
CSV_READ_NULL_MARKER = "\u0001"


def _stage_plans(spark: SparkSession, data_dir: str, read):
    """Each stage's rows as a function of the tables already written (``read(name)``)."""
    return {
        "location_data": lambda: stages.location_data(
            inputs.crash_lines(spark, data_dir), inputs.borough_zones(spark, data_dir)),
        "person_detail": lambda: stages.person_detail(inputs.person_lines(spark, data_dir)),
        "merged_data": lambda: stages.merged_data(read("location_data"), read("person_detail")),
        "location_model_data": lambda: model_rows(read("merged_data")),
        "hotspot_markers": lambda: hotspot_marker_rows(read("location_model_data")),
    }


def run_full_refresh(spark: SparkSession, data_dir: str, stop_after: str | None = None) -> dict[str, str]:
    """Write every stage table that this run still lacks; returns their folders.

    ``stop_after`` ends the run after that stage, as a stop would.
    """
    root = session.table_dir(spark, data_dir, "full_refresh")
    paths = {name: posixpath.join(root, name) for name in STAGES}

    def read(name: str) -> DataFrame:
        return spark.read.parquet(paths[name])

    plans = _stage_plans(spark, data_dir, read)
    record_path = posixpath.join(root, "run.json")
    files = session.input_files(spark, *(tables.table_path(data_dir, name) for name in INPUTS))
    record = session.read_note(spark, record_path)
    if record is None or record["input"] != files or record["written"] == list(STAGES):
        record = {"input": files, "written": []}
        session.write_note(spark, record_path, record)
    for name in STAGES:
        if name not in record["written"]:
            plans[name]().write.mode("overwrite").parquet(paths[name])
            record["written"].append(name)
            session.write_note(spark, record_path, record)
        if name == stop_after:
            break
    return paths


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or resume) the chain; one row per written table with its row count."""
    paths = run_full_refresh(spark, data_dir)
    counts = [(name, spark.read.parquet(paths[name]).count()) for name in STAGES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# --- CSV export -----------------------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV files that keep nulls, blanks and quotes apart.

    Nulls are written as nothing and empty text as a quoted empty field
    (the writer's default), which the reader's defaults tell apart again;
    quotes are doubled; no blanks are trimmed.  Files are capped in rows so
    the multi-line reader, which reads each file whole, stays bounded.
    """
    (df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "")
     .option("maxRecordsPerFile", CSV_RECORDS_PER_FILE).csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by ``write_csv`` with a declared schema.

    An unquoted empty field is null and a quoted one empty text.  The null
    marker is set to a lone control character, which no text field is, so
    the empty text is not mistaken for a null.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", CSV_READ_NULL_MARKER)
            .option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))


def clean_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """merged_data written as a headed CSV folder (replacing it) and read back with declared types."""
    from crashlens.plans.cleaning import merged_table

    path = session.table_dir(spark, data_dir, "merged_data_csv")
    write_csv(merged_table(spark, data_dir), path)
    return read_csv(spark, path, schemas.MERGED_DATA)
