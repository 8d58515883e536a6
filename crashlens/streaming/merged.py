"""The merged person table, kept current while person records and crash messages stream in.

Both inputs run through one query, so a micro-batch may hold either or both.  Every batch is
written to an inbox first.  Then the collisions it touches are merged anew: their latest
messages, and the persons of the batch and, if a message changed the crash, all earlier
persons of it.  The result is a batch of changes: a person's new row, or none if the person
left the table.  A batch that is repeated after a stop replaces its own files.

A person's last change is the present row.  Missing ages stay open in it and take the mean of
all persons when the table is read, so a new mean rewrites nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import session
from crashlens.operators import changefeed, cleaning
from crashlens.plans import feed as feed_plans
from crashlens.plans import inputs, stages
from crashlens.sources import schemas
from crashlens.streaming import feed

JOB = "merged_data_ingest_stream"


class MergedTable:
    """Inbox and changes of the merged table in one folder, in a partition for each batch."""

    def __init__(self, spark: SparkSession, root: str, reports: DataFrame, zones: DataFrame) -> None:
        self.spark, self.reports, self.zones = spark, reports, zones
        self.inbox, self.changes = posixpath.join(root, "inbox"), posixpath.join(root, "changes")

    def persons(self) -> DataFrame:
        """Every person received, with the number of the batch."""
        return self.spark.read.parquet(self.inbox).filter("person IS NOT NULL").select("person.*", "batch_id")

    def messages(self) -> DataFrame:
        return self.spark.read.parquet(self.inbox).filter("message IS NOT NULL").select("message.*", "batch_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch of new persons and messages and write the changes that follow from it."""
        batch.write.mode("overwrite").parquet(posixpath.join(self.inbox, f"batch_id={batch_id}"))
        is_new, is_known = F.col("batch_id") == batch_id, F.col("batch_id") <= batch_id
        arrived = self.persons().filter(is_new)
        changed = self.messages().filter(is_new).select(F.col("collision_id").alias("COLLISION_ID")).distinct()
        changed = session.materialize(changed, "changed")
        touched = session.materialize(changed.union(arrived.select("COLLISION_ID")).distinct(), "touched")

        messages = self.messages().filter(is_known).join(touched, "COLLISION_ID", "left_semi")
        current = feed_plans.current_crashes(self.reports.join(touched, "COLLISION_ID", "left_semi"), messages)
        located = session.materialize(feed_plans.current_location_rows(current, self.zones), "located")

        earlier = self.persons().filter(F.col("batch_id") < batch_id).join(changed, "COLLISION_ID", "left_semi")
        persons = stages.cleaned_persons(arrived.unionByName(earlier), F.lit(None).cast("int"))
        rows = stages.merged_data(located, session.materialize(persons, "persons"))
        rows = rows.select("UNIQUE_ID", F.struct(*stages.MERGED_COLUMNS).alias("row"))
        gone = earlier.join(located, "COLLISION_ID", "left_anti").select("UNIQUE_ID")
        rows = rows.unionByName(gone, allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(posixpath.join(self.changes, f"batch_id={batch_id}"))

    def rows(self) -> DataFrame:
        """The present table."""
        if not session.exists(self.spark, self.changes):
            return self.spark.createDataFrame([], schemas.MERGED_DATA)
        last = self.spark.read.parquet(self.changes).groupBy("UNIQUE_ID").agg(F.max_by("row", "batch_id").alias("row"))
        mean_age = cleaning.rounded_mean(self.persons(), "PERSON_AGE")
        rows = last.filter("row IS NOT NULL").select("row.*")
        return rows.withColumn("PERSON_AGE", F.coalesce("PERSON_AGE", mean_age)).select(*stages.MERGED_COLUMNS)


def merged_data_ingest_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Persons of the current located crashes, after streaming all persons and messages that have arrived."""
    feed._use_rocksdb(spark)
    root = feed.stream_root(spark, data_dir, JOB, ("crash_records", "borough_zones"), ("person_records", "crash_feed"))
    reports = session.materialize(inputs.crash_reports(spark, data_dir), "crash_reports")
    table = MergedTable(spark, root, reports, inputs.borough_zones(spark, data_dir))

    persons = feed.table_stream(spark, data_dir, "person_records", schemas.PERSON_RECORDS, max_files_per_trigger)
    persons = persons.select(*stages.PERSON_COLUMNS).dropDuplicates(["UNIQUE_ID"])
    messages = feed.distinct_messages(feed.feed_stream(spark, data_dir, max_files_per_trigger))
    both = persons.select(F.struct("*").alias("person")).unionByName(
        messages.select(F.struct("*").alias("message")), allowMissingColumns=True
    )
    feed._run(both.writeStream.foreachBatch(table.apply).option("checkpointLocation", posixpath.join(root, "checkpoint")))
    return table.rows()
