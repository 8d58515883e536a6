"""Pack tokenized documents into training sequences: put end to end, then cut.

The tokens of each partition are counted once and written.  A prefix sum over the
partitions' totals gives each partition its place in one long stream, and a prefix sum
inside the partition gives each document its own; every document is then cut where the
fixed windows of the stream end.  Nothing is shuffled, and all sequences but the last are
full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tokens import library_encoder, read_tokenizer, runs
from crashlens.llm.wordhash import binary_column, limit_batches, text_slices
from crashlens.session import materialize

SEQUENCE_TOKENS = 2048


def append_id(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Add one id after each text's ids."""
    return np.insert(ids, first[1:], end_id), first + np.arange(len(first))


def tokenize(df: DataFrame, key: str, text: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """One row per document: part, before, n_tokens, ids and the document's key.

    ``part`` numbers the partition, ``before`` counts the ids before the document in it.
    """
    tokenizer = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    fields = df.select(F.spark_partition_id().alias("part"), F.col(key).alias("key"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer.value)
        before = 0
        for batch in batches:
            for texts, ids, first in encoder.encode_column(batch["text"]):
                rows = batch.slice(texts.first, len(texts.offsets) - 1)
                ids, first = append_id(ids, first, end_id)
                narrow = ids.astype("<u2") if not len(ids) or ids.max() < 1 << 16 else ids
                width = pa.array(np.full(len(rows), narrow.itemsize, np.int32))
                n_tokens = pa.array(np.diff(first))
                columns = [rows["part"], rows["key"], pa.array(first[:-1] + before), n_tokens, width]
                yield pa.RecordBatch.from_arrays(
                    [*columns, binary_column(narrow, first)], ["part", "key", "before", "n_tokens", "width", "ids"]
                )
                before += int(first[-1])

    key_type = fields.schema["key"].dataType.simpleString()
    return fields.mapInArrow(
        encode, f"part int, key {key_type}, before long, n_tokens long, width int, ids binary"
    )


def partition_starts(tokenized: DataFrame) -> DataFrame:
    """part, part_start: the tokens in all partitions before it.  One row per partition of the input."""
    totals = tokenized.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    return totals.select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_start")
    )


def pack(
    df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece of a document: key, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are little-endian unsigned 32-bit integers.  A document is its text's ids, then
    ``end_id``; a null or empty text is ``end_id`` alone.  Pieces of a sequence follow each
    other without a gap.  Repeated rows are packed once each.  Other columns of the input
    are left out, so their names do not matter.
    """
    limit_batches(df.sparkSession)
    tokenized = materialize(tokenize(df, key, text, tokenizer_path, end_id), "tokens")
    placed = tokenized.join(F.broadcast(partition_starts(tokenized)), "part").withColumn(
        "stream_start", F.col("part_start") + F.col("before")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["ids"]):
                yield cut_rows(batch.slice(part.first, len(part.offsets) - 1), sequence_tokens)

    key_type = df.schema[key].dataType.simpleString()
    return placed.select("key", "stream_start", "n_tokens", "width", "ids").mapInArrow(
        cut,
        f"key {key_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("key", key)


def cut_rows(rows: pa.RecordBatch, sequence_tokens: int) -> pa.RecordBatch:
    """Cut each document at the multiples of ``sequence_tokens`` in the stream."""
    starts, tokens = rows["stream_start"].to_numpy(), rows["n_tokens"].to_numpy()
    ids = np.concatenate(
        [np.frombuffer(x, f"<u{w.as_py()}").astype("<u4") for x, w in zip(rows["ids"].to_pylist(), rows["width"])]
    )
    first_window, last_window = starts // sequence_tokens, (starts + tokens - 1) // sequence_tokens
    pieces = last_window - first_window + 1
    doc = np.repeat(np.arange(len(rows)), pieces)
    sequence = runs(first_window, pieces)
    begin = np.maximum(starts[doc], sequence * sequence_tokens)
    length = np.minimum((starts + tokens)[doc], (sequence + 1) * sequence_tokens) - begin
    columns = [
        rows["key"].take(pa.array(doc)),
        pa.array(begin - starts[doc]),
        pa.array(length),
        binary_column(ids, np.concatenate([[0], np.cumsum(length)])),
        pa.array(tokens[doc]),
        pa.array(sequence),
        pa.array(begin - sequence * sequence_tokens),
    ]
    return pa.RecordBatch.from_arrays(
        columns, ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    )
