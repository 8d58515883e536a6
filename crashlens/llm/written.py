"""Tables written between two steps of an operator, without the files that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.session import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows, written and read back; the shuffle files of this step are deleted at once."""
    conf = df.sparkSession.conf
    usual = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(SHUFFLE_CLEANUP, usual)
