"""Structured Streaming jobs over the crash change feed.

The feed is read as a file stream with its declared schema, in file order.
Every job keeps its progress and state in a checkpoint folder under the
shared folder (``crashlens.session``), so a stop and restart resumes where
the last committed micro-batch ended: no message is lost or applied twice.

Redelivered copies (same ``message_id``) are dropped with a streaming
``dropDuplicates`` whose seen-id state lives in the state store (RocksDB,
so it spills to local disk and is snapshotted to the checkpoint rather than
held on the JVM heap).

Latest-wins state is a per-batch log: each micro-batch reduces its messages
to the latest one per collision and overwrites its own ``batch_id=N``
partition of the log, so a retried batch replaces, never appends to, its
earlier attempt.  Readers fold the log with the same associative max, which
makes the result independent of batch sizes, order and restarts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens import session
from crashlens.operators import changefeed
from crashlens.plans import inputs
from crashlens.sources import schemas, tables

STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LATE_WINDOW_WATERMARK = "7 days"


# Reference SQL (DuckDB dialect, input tables as views under their names) for
# the final results of the streams, which do not depend on the batching.
FEED_DEDUP_MESSAGES_SQL = "SELECT DISTINCT * FROM crash_feed"

FEED_HOURLY_ARRIVALS_SQL = """
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS window_start, op, count(*) AS messages
FROM (SELECT DISTINCT * FROM crash_feed) GROUP BY 1, 2
"""

FEED_CURRENT_DAILY_SEVERITY_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY received_at DESC, message_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM crash_feed)) WHERE rn = 1 AND op <> 'delete')
SELECT CAST(crash_ts AT TIME ZONE 'UTC' AS DATE) AS crash_date,
  CASE WHEN coalesce(persons_killed, 0) > 0 THEN 'Fatal'
       WHEN coalesce(persons_injured, 0) >= 3 THEN 'Major Injury'
       WHEN coalesce(persons_injured, 0) > 0 THEN 'Minor Injury'
       ELSE 'No Injury' END AS ACCIDENT_SEVERITY,
  count(*) AS collisions
FROM latest GROUP BY 1, 2
"""


def stream_root(spark: SparkSession, data_dir: str, job: str, base: tuple[str, ...] = (),
                streamed: tuple[str, ...] = ("crash_feed",)) -> str:
    """Folder of a job's checkpoint and output.

    A file stream never reads a file name twice.  The folder's record holds the size and time
    of each input file; when a known file has changed, the job starts afresh in a new
    sub-folder.  New files beside the known ones are read as the stream's next input.
    ``streamed`` names the tables read as streams, ``base`` those that the job reads as a whole: any
    change to them starts it afresh.
    """
    root = session.table_dir(spark, data_dir, "streams", job)
    note = posixpath.join(root, "input.json")
    files = session.input_files(spark, *(tables.table_path(data_dir, name) for name in streamed))
    base_files = session.input_files(spark, *(tables.table_path(data_dir, name) for name in base))
    record = session.read_note(spark, note) or {"start": 0, "files": {}, "base": base_files}
    changed = any(files.get(name, seen) != seen for name, seen in record["files"].items())
    if changed or record["base"] != base_files:
        record = {"start": record["start"] + 1, "files": {}, "base": base_files}
    if not files.keys() <= record["files"].keys() or not record["files"]:
        record["files"].update(files)
        session.write_note(spark, note, record)
    return posixpath.join(root, f"start-{record['start']}")


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """crash_feed as a file stream with the declared schema, oldest files first."""
    return table_stream(spark, data_dir, "crash_feed", schemas.CRASH_FEED, max_files_per_trigger)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream with its declared schema, oldest files first.

    The table may be one Parquet file or a folder of them; a glob on the last
    character of the name lets the file source take either.
    """
    path = tables.table_path(data_dir, name)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path[:-1] + f"[{path[-1]}]")


def _use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == STATE_STORE_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


def distinct_messages(stream: DataFrame) -> DataFrame:
    """Each message once, at its first delivery, across micro-batches and restarts."""
    return stream.dropDuplicates(["message_id"])


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- feed_dedup_messages ------------------------------------------------------------------

def run_dedup(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Stream the feed into a Parquet folder holding each message once; returns the folder."""
    _use_rocksdb(spark)
    root = stream_root(spark, data_dir, "feed_dedup_messages")
    out = posixpath.join(root, "data")
    writer = (
        distinct_messages(feed_stream(spark, data_dir, max_files_per_trigger)).writeStream.format("parquet")
        .option("path", out).option("checkpointLocation", posixpath.join(root, "checkpoint"))
        .outputMode("append")
    )
    _run(writer)
    return out


def feed_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct feed message once, all columns unchanged, after streaming the whole feed."""
    out = run_dedup(spark, data_dir)
    return spark.read.schema(schemas.CRASH_FEED).parquet(out)


# --- crash table and latest-message log ---------------------------------------------------------

def batch_folder(log_dir: str, batch_id: int) -> str:
    return posixpath.join(log_dir, f"batch_id={batch_id}")


def _write_latest(log_dir: str, written: set[int]):
    def write(batch: DataFrame, batch_id: int) -> None:
        changefeed.latest_messages(batch).write.mode("overwrite").parquet(batch_folder(log_dir, batch_id))
        written.add(batch_id)
    return write


def run_latest_log(spark: SparkSession, data_dir: str, job: str, max_files_per_trigger: int | None = None,
                   base: tuple[str, ...] = (), written: set[int] | None = None) -> str:
    """Stream the feed into a per-batch log of latest messages per collision; returns the log folder.

    ``written`` takes the numbers of the batches that this call adds.
    """
    _use_rocksdb(spark)
    root = stream_root(spark, data_dir, job, base)
    log_dir = posixpath.join(root, "latest_log")
    writer = (
        distinct_messages(feed_stream(spark, data_dir, max_files_per_trigger)).writeStream
        .foreachBatch(_write_latest(log_dir, set() if written is None else written))
        .option("checkpointLocation", posixpath.join(root, "checkpoint"))
    )
    _run(writer)
    return log_dir


def fold_latest_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """One row per collision: the latest message over every batch of the log."""
    if not session.exists(spark, log_dir):
        empty = spark.createDataFrame([], schemas.CRASH_FEED)
        return changefeed.latest_messages(empty)
    return fold_latest(spark.read.parquet(log_dir))


def fold_latest(log: DataFrame) -> DataFrame:
    """One row per collision: the latest of the log's messages."""
    order = F.struct(F.col("m.received_at"), F.col("m.message_id"))
    return log.groupBy("collision_id").agg(F.max_by("m", order).alias("m"))


def crash_feed_ingest_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The crash table: the distinct reports with the latest streamed message of each collision."""
    log_dir = run_latest_log(spark, data_dir, "crash_feed_ingest_stream", max_files_per_trigger)
    return changefeed.apply_latest(inputs.crash_reports(spark, data_dir), fold_latest_log(spark, log_dir))


def retire(spark: SparkSession, log_dir: str, covered: list[int], own: set[int]) -> None:
    """Take batches out of the log: those of this run are deleted, older ones replaced by empty tables."""
    for batch_id in covered:
        folder = batch_folder(log_dir, batch_id)
        if batch_id in own:
            session.delete_own(spark, folder)
        else:
            spark.read.parquet(folder).limit(0).write.mode("overwrite").parquet(folder)


def compact_log(spark: SparkSession, log_dir: str, own: set[int]) -> DataFrame:
    """Fold all batches of the log into one, retire the others and return the folded rows.

    The new batch is complete before any other goes, and a message that is found twice counts
    once, so a stop at any point changes nothing.  Folded batches have negative numbers, which
    the stream never uses.
    """
    if not session.exists(spark, log_dir):
        return fold_latest_log(spark, log_dir)
    log = spark.read.parquet(log_dir)
    batches = sorted(x["batch_id"] for x in log.select("batch_id").distinct().collect())
    if len(batches) > 1:
        folded = -1 - max(max(batches), -min(batches))
        fold_latest(log).write.mode("overwrite").parquet(batch_folder(log_dir, folded))
        retire(spark, log_dir, batches, own)
    return fold_latest(spark.read.parquet(log_dir))


def crash_feed_compaction(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The crash snapshot, withdrawn collisions included, from a log that is folded into one batch."""
    own: set[int] = set()
    log_dir = run_latest_log(spark, data_dir, "crash_feed_compaction", max_files_per_trigger, written=own)
    latest = compact_log(spark, log_dir, own)
    return changefeed.current_state(changefeed.with_latest(inputs.crash_reports(spark, data_dir), latest))


# --- running counts ---------------------------------------------------------------------------

def _write_batch(out: str):
    """Keep each batch's rows in a sub-folder of its own, which a retried batch replaces."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(out, f"batch_id={batch_id}"))
    return write


def _overwrite(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    return write


def feed_current_daily_severity(spark: SparkSession, data_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Surviving collisions per UTC crash date and severity.

    Each collision's latest message is kept as state, so a call streams only new messages.  A
    batch writes the present place of the collisions it touched; the latest one counts.
    """
    _use_rocksdb(spark)
    root = stream_root(spark, data_dir, "daily_severity")
    out = posixpath.join(root, "places")
    places = changefeed.latest_places(feed_stream(spark, data_dir, max_files_per_trigger))
    _run(places.writeStream.outputMode("update").foreachBatch(_write_batch(out)).option(
        "checkpointLocation", posixpath.join(root, "checkpoint")
    ))
    written = spark.read.schema(places.schema).parquet(out) if session.exists(spark, out) else spark.createDataFrame([], places.schema)
    current = written.groupBy("collision_id").agg(F.max("latest").alias("latest")).select("latest.*")
    return current.filter(F.col("ACCIDENT_SEVERITY").isNotNull()).groupBy("crash_date", "ACCIDENT_SEVERITY").agg(
        F.count(F.lit(1)).alias("collisions")
    )


def feed_hourly_arrivals(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct messages per tumbling UTC hour of arrival and operation, late messages included.

    No watermark: every hour stays open, so the state holds one count per
    (hour, op) - it grows with the feed's time span, not with its volume.
    """
    _use_rocksdb(spark)
    root = stream_root(spark, data_dir, "feed_hourly_arrivals")
    out = posixpath.join(root, "data")
    counts = (
        distinct_messages(feed_stream(spark, data_dir, max_files_per_trigger))
        .groupBy(F.window("received_at", "1 hour").alias("w"), "op")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), "op", "messages")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(out)).option(
        "checkpointLocation", posixpath.join(root, "checkpoint")
    )
    _run(writer)
    return spark.read.parquet(out)


def feed_late_window_counts(spark: SparkSession, data_dir: str, watermark: str = LATE_WINDOW_WATERMARK,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct messages per tumbling UTC hour of crash time and operation, closed by a watermark.

    The watermark trails the latest crash time seen by ``watermark``; a
    message whose crash hour has already closed is dropped.  Each batch
    writes the present counts of the hours it touched, so hours that are
    still open are reported too.  Deletes carry no crash time and fall in no
    hour.  Deduplication keeps one small state row per message, the counts one
    per hour and operation.
    """
    _use_rocksdb(spark)
    root = stream_root(spark, data_dir, "feed_late_window_counts")
    out = posixpath.join(root, "data")
    counts = (
        distinct_messages(feed_stream(spark, data_dir, max_files_per_trigger).withWatermark("crash_ts", watermark))
        .groupBy(F.window("crash_ts", "1 hour").alias("w"), "op")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "messages")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_write_batch(out)).option(
        "checkpointLocation", posixpath.join(root, "checkpoint")
    )
    _run(writer)
    # An hour's count only grows, so its largest value is the latest.
    schema = "window_start timestamp, window_end timestamp, op string, messages bigint"
    written = spark.read.schema(schema).parquet(out) if session.exists(spark, out) else spark.createDataFrame([], schema)
    return written.groupBy("window_start", "window_end", "op").agg(F.max("messages").alias("messages"))
