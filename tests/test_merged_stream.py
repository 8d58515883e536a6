"""The streamed merged table against the batch jobs, in many small batches with a restart."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from crashlens.plans import feed, inputs, stages
from crashlens.sources import tables
from crashlens.streaming import merged
from tests.conftest import data_dir


def deliver(rows, folder, name, part, parts):
    """Write some of the parts of a table, each as a file of its own."""
    for i in part:
        own = rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == i).toArrow()
        os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
        pq.write_table(own, os.path.join(folder, f"{name}.parquet", f"part-{i}.parquet"))


def expected(spark, folder):
    persons = stages.person_detail(inputs.person_lines(spark, folder))
    return stages.merged_data(feed.current_location_table(spark, folder), persons)


def test_stream_equals_the_batch_result_after_every_delivery(spark, fresh_dir):
    source = data_dir("sf0.001")
    for name in ("crash_records", "borough_zones"):
        os.symlink(tables.table_path(source, name), tables.table_path(fresh_dir, name))
    # Only some collisions, to keep the test short; a few persons come with the second delivery only.
    persons = tables.read_person_records(spark, source).filter("COLLISION_ID % 4 = 0")
    messages = tables.read_crash_feed(spark, source).filter("collision_id % 4 = 0")
    for part in ([0, 1], [2, 3]):
        deliver(persons, fresh_dir, "person_records", part, 4)
        deliver(messages, fresh_dir, "crash_feed", part, 4)
        found = merged.merged_data_ingest_stream(spark, fresh_dir, max_files_per_trigger=1)
        want = expected(spark, fresh_dir)
        assert found.columns == want.columns
        assert found.count() == want.count() > 0
        assert found.exceptAll(want).isEmpty()
