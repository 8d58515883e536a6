"""Token files: length-delimited binary records with checksums, and an index of offsets.

A file is records end to end, all integers little-endian:

    length    8 bytes   bytes in the payload
    check     4 bytes   masked CRC-32 of the length field
    payload             key (8 bytes), bytes per id (1 byte: 2 or 4, plus 128 if the key is null), then the ids
    check     4 bytes   masked CRC-32 of the payload

A masked checksum is the CRC-32 turned right by 15 bits plus 0xA282EAD8, so that a payload
holding checksums does not look valid by itself.  The index is a Parquet table beside the
files with one row per record (file, offset, length), so that a training job can read any
record, in any order, without scanning.  Only files named in the index count: a task that
is run again writes a new file, and the file of the lost attempt is never read.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.packing import append_id, partition_starts
from crashlens.llm.tokens import library_encoder, read_tokenizer
from crashlens.llm.wordhash import limit_batches

HEAD = struct.Struct("<QI")
KEY = struct.Struct("<qB")
NULL_KEY = 128
CHECK = struct.Struct("<I")

INDEX_SCHEMA = "part int, file string, offset long, length long, key long, n_tokens long, before long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, CHECK.pack(masked_crc(length)), payload, CHECK.pack(masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ValueError if it is damaged."""
    length, check = HEAD.unpack_from(record)
    if check != masked_crc(record[:8]) or len(record) != length + HEAD.size + CHECK.size:
        raise ValueError("damaged record: its length field does not match")
    payload = record[HEAD.size : -CHECK.size]
    if CHECK.unpack_from(record, len(record) - CHECK.size)[0] != masked_crc(payload):
        raise ValueError("damaged record: its payload does not match its checksum")
    return payload


def record(key: int | None, ids: np.ndarray) -> bytes:
    """The framed record of one sequence, with ids of 2 bytes where they fit."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    head = KEY.pack(0, width | NULL_KEY) if key is None else KEY.pack(key, width)
    return frame(head + ids.astype(f"<u{width}").tobytes())


def parse(data: bytes) -> tuple[int | None, np.ndarray]:
    """Key and ids of one framed record."""
    payload = unframe(data)
    key, width = KEY.unpack_from(payload)
    if width & NULL_KEY:
        key, width = None, width ^ NULL_KEY
    return key, np.frombuffer(payload, f"<u{width}", offset=KEY.size).astype("<u4")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that driver and executors share."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_token_files(
    df: DataFrame, folder: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write every text's ids and ``end_id`` to ``folder`` in ascending order of the integer key, nulls first.

    Returns the index, read back.  A null or empty text is a record of ``end_id`` alone;
    rows with equal keys each get a record, in any order among themselves.  Other columns
    of the input are left out.  Ids take 2 bytes where all ids of a record are under 65,536.
    """
    limit_batches(df.sparkSession)
    tokenizer = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    ordered = (
        df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer.value)
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:05d}-{uuid.uuid4().hex}.bin"
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        offset = before = 0
        with system.open_output_stream(posixpath.join(path, name)) as file:
            for batch in batches:
                for texts, ids, first in encoder.encode_column(batch["text"]):
                    ids, first = append_id(ids, first, end_id)
                    keys = batch["key"].slice(texts.first, len(first) - 1)
                    rows = []
                    for k, begin, end in zip(keys.to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                        data = record(k, ids[begin:end])
                        file.write(data)
                        rows.append((part, name, offset, len(data), k, end - begin, before))
                        offset += len(data)
                        before += end - begin
                    columns = [pa.array(x) for x in zip(*rows, strict=True)]
                    columns[0], columns[4] = columns[0].cast(pa.int32()), columns[4].cast(pa.int64())
                    yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in INDEX_SCHEMA.split(", ")])

    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(posixpath.join(folder, "index"))
    return read_index(df.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(posixpath.join(folder, "index"))


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows name: part, before, key, ids (unsigned 32-bit integers).

    Any subset or order of index rows will do.  Every record's checksums are verified.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, file = None, None
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = batch.slice(at, 100)
                keys, ids = [], []
                for own, offset, length in zip(*(rows[x].to_pylist() for x in ("file", "offset", "length")), strict=True):
                    if own != name:
                        name, file = own, system.open_input_file(posixpath.join(path, own))
                    key, own_ids = parse(file.read_at(length, offset))
                    keys.append(key)
                    ids.append(own_ids.tobytes())
                columns = [rows["part"], rows["before"], pa.array(keys, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "before", "key", "ids"])

    return index.select("part", "before", "file", "offset", "length").mapInArrow(
        read, "part int, before long, key long, ids binary"
    )


def token_spans(index: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Each record read back, with its place in the whole collection: key, start, n_tokens, ids."""
    return (
        read_token_files(index, folder)
        .join(F.broadcast(partition_starts(index)), "part")
        .select(
            F.col("key").alias(key),
            (F.col("part_start") + F.col("before")).alias("start"),
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            "ids",
        )
    )
