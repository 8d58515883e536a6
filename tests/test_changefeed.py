"""Latest-wins merge, batch and streamed, on small feeds built here.

The collisions, timestamps and messages below are made up for the tests.
"""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from crashlens.operators import changefeed
from crashlens.plans import feed, inputs
from crashlens.sources import schemas
from crashlens.streaming import feed as feed_streams
from tests.helpers import assert_matches_sql, duckdb_over

UTC = dt.timezone.utc


def ts(day, hour=12, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


DEFAULT_CRASH = ts(1, 8, 5)


def message(mid, cid, op, received, crash=DEFAULT_CRASH, injured=0, killed=0, lat=40.7, lon=-73.9, f1="A", f2="B"):
    return (mid, cid, op, received, crash, lat, lon, injured, killed, f1, f2, "test")


# Made-up feed: collision 1 amended twice (ties on received_at broken by id),
# 2 deleted then re-upserted earlier (stays deleted), 3 only in the feed,
# 4 deleted, 5 untouched, plus a redelivered copy and a null crash time.
MESSAGES = [
    message(10, 1, "upsert", ts(2), injured=1),
    message(12, 1, "upsert", ts(3), injured=3, crash=ts(1, 23, 59)),
    message(11, 1, "upsert", ts(3), injured=9),
    message(20, 2, "delete", ts(5)),
    message(21, 2, "upsert", ts(4), killed=1),
    message(30, 3, "upsert", ts(6), lat=None, f2=None),
    message(30, 3, "upsert", ts(6), lat=None, f2=None),
    message(40, 4, "delete", ts(7)),
    message(60, 6, "upsert", ts(8), crash=None),
]

REPORTS = [
    # COLLISION_ID, CRASH_DATE, CRASH_TIME, LATITUDE, LONGITUDE, injured, killed, f1, f2, ON_STREET_NAME
    (1, dt.date(2024, 2, 1), "01:00:00", 40.6, -73.8, 0, 0, "X", "Y", "FIRST AVE"),
    (2, dt.date(2024, 2, 2), "02:00:00", 40.6, -73.8, 0, 0, "X", "Y", "SECOND AVE"),
    (4, dt.date(2024, 2, 4), "04:00:00", 40.6, -73.8, 0, 0, "X", "Y", "FOURTH AVE"),
    (5, dt.date(2024, 2, 5), "05:00:00", 40.6, -73.8, 2, 0, "X", "Y", "FIFTH AVE"),
]
REPORT_SCHEMA = (
    "COLLISION_ID bigint, CRASH_DATE date, CRASH_TIME string, LATITUDE double, LONGITUDE double, "
    "NUMBER_OF_PERSONS_INJURED int, NUMBER_OF_PERSONS_KILLED int, CONTRIBUTING_FACTOR_VEHICLE_1 string, "
    "CONTRIBUTING_FACTOR_VEHICLE_2 string, ON_STREET_NAME string"
)


def merged(spark, messages):
    reports = spark.createDataFrame(REPORTS, REPORT_SCHEMA)
    msgs = spark.createDataFrame(messages, schemas.CRASH_FEED).distinct()
    return {r["COLLISION_ID"]: r.asDict() for r in feed.current_crashes(reports, msgs).collect()}


def test_latest_message_wins_and_deletes_remove(spark):
    out = merged(spark, MESSAGES)
    assert sorted(out) == [1, 3, 5, 6]
    one = out[1]
    assert one["last_message_id"] == 12 and one["NUMBER_OF_PERSONS_INJURED"] == 3
    assert one["CRASH_DATE"] == dt.date(2024, 3, 1) and one["CRASH_TIME"] == "23:59:00"
    assert one["ON_STREET_NAME"] == "FIRST AVE"
    three = out[3]
    assert three["ON_STREET_NAME"] is None and three["LATITUDE"] is None
    assert three["CONTRIBUTING_FACTOR_VEHICLE_2"] is None
    five = out[5]
    assert five["last_message_id"] is None and five["NUMBER_OF_PERSONS_INJURED"] == 2
    six = out[6]
    assert six["CRASH_DATE"] is None and six["CRASH_TIME"] is None


def test_merge_ignores_order_and_redelivery(spark):
    shuffled = list(MESSAGES) + MESSAGES[:3]
    random.Random(7).shuffle(shuffled)
    assert merged(spark, shuffled) == merged(spark, MESSAGES)


def test_utc_fields_do_not_depend_on_session_time_zone(spark):
    from pyspark.sql import functions as F

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(ts(1, 2, 30),)], "t timestamp")
        row = df.select(changefeed.utc_date("t").alias("d"), changefeed.utc_time_text("t").alias("h")).first()
        assert row["d"] == dt.date(2024, 3, 1) and row["h"] == "02:30:00"
        month = df.select(changefeed.utc_month_start(F.col("t"))).first()[0]
        assert month == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _write_feed_file(spark, folder, i, rows):
    """One feed file as a source system would drop it (microsecond timestamps)."""
    part = os.path.join(folder, "crash_feed.parquet", f"part-{i:03d}.parquet")
    frame = spark.createDataFrame(rows, schemas.CRASH_FEED).toPandas()
    frame.to_parquet(part, index=False, coerce_timestamps="us")


def _write_feed_files(spark, folder, batches, first=0):
    for i, rows in enumerate(batches):
        _write_feed_file(spark, folder, first + i, rows)


def test_stream_resumes_after_stop_and_matches_batch_merge(spark, fresh_dir):
    os.makedirs(os.path.join(fresh_dir, "crash_feed.parquet"))
    first, second = MESSAGES[:4], MESSAGES[4:] + [MESSAGES[0]]
    _write_feed_files(spark, fresh_dir, [first[:2], first[2:]])
    seen = feed_streams.run_latest_log(spark, fresh_dir, "test_ingest", max_files_per_trigger=1)
    partial = feed_streams.fold_latest_log(spark, seen).count()
    assert partial == 2
    # More files arrive after the stop; the restart picks up only those.
    _write_feed_files(spark, fresh_dir, [second[:2], second[2:]], first=2)
    log_dir = feed_streams.run_latest_log(spark, fresh_dir, "test_ingest", max_files_per_trigger=1)
    folded = feed_streams.fold_latest_log(spark, log_dir)
    streamed = {r["collision_id"]: r["m"]["message_id"] for r in folded.collect()}
    batch = changefeed.latest_messages(spark.createDataFrame(MESSAGES, schemas.CRASH_FEED))
    expected = {r["collision_id"]: r["m"]["message_id"] for r in batch.collect()}
    assert streamed == expected


def test_crash_table_is_right_after_each_batch_and_a_stop(spark, fresh_dir):
    reports = spark.createDataFrame([(1,), (2,), (77,), (None,)], "COLLISION_ID bigint")
    for field in schemas.CRASH_RECORDS.fields[1:]:
        reports = reports.withColumn(field.name, F.lit(None).cast(field.dataType))
    reports.write.parquet(f"{fresh_dir}/crash_records.parquet")
    typed = inputs.crash_reports(spark, fresh_dir)
    sent = []
    for i, one in enumerate(MESSAGES):
        sent.append(one)
        arrived = spark.createDataFrame([one], schemas.CRASH_FEED).coalesce(1)
        arrived.write.mode("append").parquet(f"{fresh_dir}/crash_feed.parquet")
        if i % 4 == 3 or i == len(MESSAGES) - 1:
            table = feed_streams.crash_feed_ingest_stream(spark, fresh_dir, max_files_per_trigger=1)
            latest = changefeed.latest_messages(spark.createDataFrame(sent, schemas.CRASH_FEED))
            expected = sorted(changefeed.apply_latest(typed, latest).collect(), key=str)
            assert sorted(table.collect(), key=str) == expected
            for _ in range(2):
                snapshot = feed_streams.crash_feed_compaction(spark, fresh_dir, max_files_per_trigger=1)
                assert sorted(snapshot.filter("not withdrawn").drop("withdrawn").collect(), key=str) == expected
    # A batch that is delivered again after a stop changes nothing.
    log_dir = feed_streams.run_latest_log(spark, fresh_dir, "crash_feed_compaction")
    feed_streams._write_latest(log_dir, set())(spark.createDataFrame(MESSAGES[:1], schemas.CRASH_FEED), 0)
    snapshot = feed_streams.crash_feed_compaction(spark, fresh_dir)
    assert sorted(snapshot.filter("not withdrawn").drop("withdrawn").collect(), key=str) == expected


def test_compaction_stopped_before_it_retires_batches(spark, fresh_dir, monkeypatch):
    log_dir = f"{fresh_dir}/log"
    for i, one in enumerate(MESSAGES):
        feed_streams._write_latest(log_dir, set())(spark.createDataFrame([one], schemas.CRASH_FEED), i)
    expected = sorted(feed_streams.fold_latest_log(spark, log_dir).collect(), key=str)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(feed_streams, "retire", stop)
        feed_streams.compact_log(spark, log_dir, set())
    assert sorted(feed_streams.fold_latest_log(spark, log_dir).collect(), key=str) == expected
    own = {0, 1, 2}
    assert sorted(feed_streams.compact_log(spark, log_dir, own).collect(), key=str) == expected
    assert spark.read.parquet(log_dir).select("batch_id").distinct().count() == 1
    assert not any(os.path.exists(feed_streams.batch_folder(log_dir, i)) for i in own)


def test_an_older_message_revives_no_withdrawn_collision(spark, fresh_dir):
    log_dir, reports = f"{fresh_dir}/log", spark.createDataFrame([], schemas.CRASH_RECORDS)
    write = feed_streams._write_latest(log_dir, set())

    def state():
        rows = changefeed.with_latest(reports, feed_streams.compact_log(spark, log_dir, set()))
        return [(r.COLLISION_ID, r.withdrawn, r.last_message_id) for r in changefeed.current_state(rows).collect()]

    for i, (one, expected) in enumerate([
        (message(1, 5, "delete", ts(9)), (5, True, 1)),
        (message(2, 5, "upsert", ts(3)), (5, True, 1)),
        (message(3, 5, "upsert", ts(10)), (5, False, 3)),
    ]):
        write(spark.createDataFrame([one], schemas.CRASH_FEED), i)
        assert state() == [expected]


def test_dedup_stream_passes_each_message_once(spark, fresh_dir):
    os.makedirs(os.path.join(fresh_dir, "crash_feed.parquet"))
    _write_feed_files(spark, fresh_dir, [MESSAGES[:5], MESSAGES[5:], MESSAGES[2:7]])
    out = feed_streams.run_dedup(spark, fresh_dir, max_files_per_trigger=1)
    ids = [r["message_id"] for r in spark.read.parquet(out).collect()]
    assert sorted(ids) == sorted({m[0] for m in MESSAGES})


def test_daily_severity_is_right_after_each_delivery(spark, fresh_dir):
    deliveries = [MESSAGES[:1], MESSAGES[2:5], MESSAGES[1:3] + MESSAGES[5:], MESSAGES[:4]]
    deliveries += [[message(90, 1, "delete", ts(9)), message(91, 4, "upsert", ts(9), killed=1)]]
    for messages in deliveries:
        new = spark.createDataFrame(messages, schemas.CRASH_FEED).repartition(2)
        new.write.mode("append").parquet(f"{fresh_dir}/crash_feed.parquet")
        counts = feed_streams.feed_current_daily_severity(spark, fresh_dir, max_files_per_trigger=1)
        assert_matches_sql(counts, duckdb_over(fresh_dir), feed_streams.FEED_CURRENT_DAILY_SEVERITY_SQL)


def test_latest_message_places_a_collision_without_leaving_spark(spark):
    messages = [message(1, 1, "upsert", ts(1), killed=1), message(2, 1, "upsert", ts(2)), message(2, 1, "upsert", ts(2)),
                message(3, 2, "upsert", ts(1)), message(4, 2, "delete", ts(2))]
    places = changefeed.latest_places(spark.createDataFrame(messages, schemas.CRASH_FEED))
    assert "Pandas" not in places._jdf.queryExecution().executedPlan().toString()
    found = {x.collision_id: (x.latest.message_id, x.latest.ACCIDENT_SEVERITY) for x in places.collect()}
    assert found == {1: (2, "No Injury"), 2: (4, None)}
