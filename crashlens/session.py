"""Where jobs keep the tables they write.

Written tables, lineage cuts and stream checkpoints go under one shared folder,
read from the session: ``spark.checkpoint.dir`` (the folder the cluster names
for checkpoints), else the SparkContext checkpoint folder.  Only a session in
local mode, where driver and executors are one process, may go without either;
it gets a temporary folder.  On a cluster a missing setting is an error.
"""

from __future__ import annotations

import atexit
import functools
import hashlib
import json
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_run_dirs: set[str] = set()


@functools.cache
def _local_dir() -> str:
    return tempfile.mkdtemp(prefix="crashlens-")


def shared_dir(spark: SparkSession) -> str:
    """Root folder for everything the jobs write, taken from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = posixpath.dirname(root.rstrip("/"))
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
        root = _local_dir()
    return root.rstrip("/")


def input_key(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    base = posixpath.basename(data_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def table_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Stable folder of a named output table for one input folder."""
    return posixpath.join(shared_dir(spark), "crashlens", input_key(data_dir), *parts)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """Fresh folder for one run's intermediate tables, removed by ``release_runs``."""
    if not _run_dirs:
        atexit.register(release_runs)
    path = posixpath.join(shared_dir(spark), "crashlens", "_runs", uuid.uuid4().hex)
    _run_dirs.add(path)
    return posixpath.join(path, *parts)


def release_runs() -> None:
    """Delete the run folders made by this process; no result built on them may be read afterwards.

    Long-running callers call it between jobs; otherwise it runs when the process ends.
    """
    from pyspark import SparkContext

    jvm = SparkContext._jvm
    while _run_dirs and jvm is not None:
        path = jvm.org.apache.hadoop.fs.Path(_run_dirs.pop())
        path.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(path, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it read back.

    Reading back cuts the lineage: later stages start from the written files,
    so a lost executor only costs the re-read of a file split.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh run folder under the shared folder and read it back."""
    return write_table(df, run_dir(df.sparkSession, name))


def _hadoop(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, files = _hadoop(spark, path)
    return files.exists(hadoop_path)


def delete_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has made itself in this run."""
    hadoop_path, files = _hadoop(spark, folder)
    files.delete(hadoop_path, True)


def input_files(spark: SparkSession, *tables: str) -> dict[str, list[int]]:
    """Length and modification time of each file of the tables, by path; a missing table has none."""
    found = {}
    for table in tables:
        hadoop_path, files = _hadoop(spark, table)
        if not files.exists(hadoop_path):
            continue
        listing = files.listFiles(hadoop_path, True)
        while listing.hasNext():
            status = listing.next()
            found[status.getPath().toString()] = [status.getLen(), status.getModificationTime()]
    return found


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file in one step: a reader sees the old one or the new one."""
    new, files = _hadoop(spark, f"{path}.{uuid.uuid4().hex}")
    out = files.create(new, True)
    out.write(bytearray(json.dumps(note).encode("utf-8")))
    out.close()
    context = spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), files.getConf())
    rename = getattr(spark.sparkContext._jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    context.rename(files.makeQualified(new), files.makeQualified(_hadoop(spark, path)[0]), overwrite)


def read_note(spark: SparkSession, path: str) -> dict | None:
    """The note at ``path``, or None if there is none."""
    hadoop_path, files = _hadoop(spark, path)
    if not files.exists(hadoop_path):
        return None
    source = files.open(hadoop_path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()
