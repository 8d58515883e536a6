"""Latest-wins merge of crash change messages into crash reports.

A collision's latest message has the greatest ``(received_at, message_id)``.
Taking that maximum is associative, commutative and idempotent, so the merge
gives the same table whatever the message order, the batching or the number
of redeliveries, and it can run as a partial aggregate: each task keeps one
row per collision before the shuffle, so a collision with a huge share of
all messages never sends them all to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.functions import labels
from crashlens.sources import schemas

UPSERT, DELETE = "upsert", "delete"
SECONDS_PER_DAY = 86_400

# Crash-table columns a message sets, and the message fields they come from.
MESSAGE_FIELDS = {
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "NUMBER_OF_PERSONS_INJURED": "persons_injured",
    "NUMBER_OF_PERSONS_KILLED": "persons_killed",
    "CONTRIBUTING_FACTOR_VEHICLE_1": "factor_1",
    "CONTRIBUTING_FACTOR_VEHICLE_2": "factor_2",
}

CURRENT_COLUMNS = [
    "COLLISION_ID", "CRASH_DATE", "CRASH_TIME", "LATITUDE", "LONGITUDE",
    "NUMBER_OF_PERSONS_INJURED", "NUMBER_OF_PERSONS_KILLED",
    "CONTRIBUTING_FACTOR_VEHICLE_1", "CONTRIBUTING_FACTOR_VEHICLE_2", "ON_STREET_NAME",
    "last_message_id", "last_received_at",
]

MESSAGE_COLUMNS = [
    "message_id", "op", "received_at", "crash_ts", "latitude", "longitude",
    "persons_injured", "persons_killed", "factor_1", "factor_2",
]


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_time_text(ts: str | Column) -> Column:
    """UTC time of day of a timestamp as zero-padded HH:mm:ss (null for null), whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY))
    parts = [F.floor(seconds / 3600), F.floor(F.pmod(seconds, F.lit(3600)) / 60), F.pmod(seconds, F.lit(60))]
    text = F.concat_ws(":", *[F.lpad(p.cast("string"), 2, "0") for p in parts])
    return F.when(ts.isNotNull(), text)


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def latest_messages(messages: DataFrame, key: str = "collision_id") -> DataFrame:
    """One row per collision: its latest message as struct ``m``, ordered by (received_at, message_id)."""
    order = F.struct("received_at", "message_id")
    return messages.groupBy(key).agg(F.max_by(F.struct(*MESSAGE_COLUMNS), order).alias("m"))


def with_latest(table: DataFrame, latest: DataFrame | None) -> DataFrame:
    """Report columns and the latest message ``m`` of every collision of either side.

    ``table`` holds distinct reports, or the result of an earlier call, whose
    messages give way to newer ones only; ``latest`` holds one row per
    collision with struct ``m``.  Reports without a COLLISION_ID match no message.
    """
    kept = ["COLLISION_ID", "CRASH_DATE", "CRASH_TIME", *MESSAGE_FIELDS, "ON_STREET_NAME"]
    if "m" not in table.columns:
        table = table.withColumn("m", F.lit(None).cast(StructType([schemas.CRASH_FEED[c] for c in MESSAGE_COLUMNS])))
    if latest is None:
        return table.select(*kept, "m")
    new = latest.select(F.col("collision_id").alias("_id"), F.col("m").alias("_new"))
    known = table.select(*kept, "m", (F.col("COLLISION_ID").isNull() & F.col("m").isNull()).alias("_lone"))
    joined = known.join(new, F.col("COLLISION_ID").eqNullSafe(F.col("_id")) & ~F.col("_lone"), "full_outer")
    is_newer = F.struct("_new.received_at", "_new.message_id") > F.struct("m.received_at", "m.message_id")
    newest = F.when(F.col("_new").isNotNull() & (F.col("m").isNull() | is_newer), F.col("_new")).otherwise(F.col("m"))
    return joined.withColumns({"COLLISION_ID": F.coalesce("COLLISION_ID", "_id"), "m": newest}).select(*kept, "m")


def current_state(table: DataFrame) -> DataFrame:
    """Every collision of ``with_latest`` as its latest message leaves it, with a flag ``withdrawn``.

    Upserts set date, time (UTC), coordinates, counts and factors, nulls
    included; deletes leave them null.  ON_STREET_NAME stays the report's.
    """
    has_msg = F.col("m").isNotNull()
    withdrawn = has_msg & F.col("m.op").eqNullSafe(F.lit(DELETE))

    def value(column: str, from_message: Column) -> Column:
        return F.when(~has_msg, F.col(column)).when(~withdrawn, from_message)

    values = {
        "CRASH_DATE": value("CRASH_DATE", utc_date(F.col("m.crash_ts"))),
        "CRASH_TIME": value("CRASH_TIME", utc_time_text(F.col("m.crash_ts"))),
        **{c: value(c, F.col("m")[f]) for c, f in MESSAGE_FIELDS.items()},
        "last_message_id": F.col("m.message_id"),
        "last_received_at": F.col("m.received_at"),
        "withdrawn": withdrawn,
    }
    return table.withColumns(values).select(*CURRENT_COLUMNS, "withdrawn")


def surviving(table: DataFrame) -> DataFrame:
    """The current crash table: ``current_state`` without the withdrawn collisions."""
    return current_state(table).filter(~F.col("withdrawn")).drop("withdrawn")


def apply_latest(reports: DataFrame, latest: DataFrame) -> DataFrame:
    """The current crash table: distinct reports overlaid with each collision's latest message."""
    return surviving(with_latest(reports, latest))


def latest_places(messages: DataFrame) -> DataFrame:
    """collision_id, latest: UTC crash day and severity of each collision under its latest message, both null if deleted.

    ``latest`` starts with the message's rank, so the greatest of several is the present one.
    Over a stream, Spark keeps it as the collision's state.
    """
    kept = F.col("op") != F.lit(DELETE)
    place = F.struct(
        "received_at", "message_id",
        F.when(kept, utc_date("crash_ts")).alias("crash_date"),
        F.when(kept, labels.severity_label("persons_injured", "persons_killed")).alias("ACCIDENT_SEVERITY"),
    )
    return messages.groupBy("collision_id").agg(F.max(place).alias("latest"))
