"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns unit vectors by a pseudo-random rotation, three rounds of random signs and
a fast Hadamard transform, and files them under the axis they come nearest to, with its
sign.  A query looks into several axes of each table, those it comes nearest to itself, and
ranks all vectors found there by their exact Euclidean distance.

Vectors of one axis are compared in blocks of bounded size, so an axis that holds a large
share of all vectors, such as copies of one vector, is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.vectors import best_ranked, list_column, matrix, usable
from crashlens.session import materialize

TABLES = 8
PROBES = 16
BLOCK_ROWS = 4096
SEED = 7


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the row length is a power of two."""
    n = rows.shape[1]
    step = 1
    while step < n:
        pairs = rows.reshape(len(rows), n // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, n)
        step *= 2
    return rows / np.sqrt(n)


def rotate(rows: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number ``table`` of the rows' directions."""
    size = 1 << max(1, (rows.shape[1] - 1).bit_length())
    out = np.zeros((len(rows), size))
    # Scaling by the largest component first keeps tiny and huge vectors in range.
    out[:, : rows.shape[1]] = rows / np.abs(rows).max(axis=1, keepdims=True)
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        out = hadamard(out * flip)
    return out


def axes(rows: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The nearest signed axes of each row, as numbers below twice the dimension, nearest first."""
    turned = rotate(rows, table)
    signed = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :probes]


def filed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """table, axis, id, vector: each vector under its nearest axes of every table."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows = matrix(part["vector"])
                for table in range(tables):
                    found = axes(rows, table, probes)
                    number = np.repeat(np.arange(len(rows)), found.shape[1])
                    columns = [pa.array(np.full(len(number), table, np.int32)), pa.array(found.ravel().astype(np.int32))]
                    columns += [part["id"].take(pa.array(number)), list_column(rows[number])]
                    yield pa.RecordBatch.from_arrays(columns, ["table", "axis", "id", "vector"])

    return vectors.mapInArrow(file, "table int, axis int, id long, vector array<double>")


def nearest_rows(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k rows nearest to each query, by exact distance, ties to smaller ids."""
    query_ids, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(query_ids) and len(ids):
        a, b = matrix(queries["vector"]), matrix(rows["vector"])
        b_squares = (b * b).sum(axis=1)
        for start in range(0, len(a), 256):
            part = a[start : start + 256]
            squares = (part * part).sum(axis=1)[:, None] + b_squares
            about = squares - 2 * part @ b.T
            about[query_ids[start : start + 256, None] == ids] = np.inf
            last = min(k, len(ids)) - 1
            limit = np.partition(about, last, axis=1)[:, last]
            # The quick formula rounds; whatever may be among the k is measured again exactly.
            near = (about <= (limit + 1e-9 * squares.max(axis=1))[:, None]) & (about < np.inf)
            for i in range(len(part)):
                at = np.flatnonzero(near[i])
                distance = np.sqrt(((part[i] - b[at]) ** 2).sum(axis=1))
                order = np.lexsort((ids[at], distance))[:k]
                found.append((np.full(len(order), query_ids[start + i]), ids[at][order], distance[order]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.empty(0, t) for t in ("i8", "i8", "f8")]
    return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))


def search(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """query_id, id, score: the nearest of each axis and block that a query looks into."""
    keys = ["table", "axis"]

    def blocks(df: DataFrame, name: str) -> DataFrame:
        # At most tables x axes rows, whatever the number of vectors.
        return df.groupBy(keys).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    sizes = F.broadcast(blocks(index, "blocks").join(blocks(probes, "query_blocks"), keys))

    def spread(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    rows = index.join(sizes, keys).withColumn("block", spread("blocks")).withColumn("query_block", every("query_blocks"))
    asked = probes.join(sizes, keys).withColumn("query_block", spread("query_blocks")).withColumn("block", every("blocks"))
    group = [*keys, "block", "query_block"]
    columns = [*group, "id", "vector"]
    return (
        asked.select(columns)
        .groupBy(group)
        .cogroup(rows.select(columns).groupBy(group))
        .applyInArrow(lambda a, b: nearest_rows(a, b, k), "query_id long, id long, score double")
    )


def nearest(
    df: DataFrame,
    is_query: Column,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """query_id, rank, ``key``, score: the nearest rows found for each row that ``is_query`` picks.

    The score is the Euclidean distance of the vectors as they are; directions alone decide
    where to look, so vectors should have similar lengths.  Equal distances go by smaller
    key, and a row is never its own neighbour.  Vectors that are null, empty or zero, or have
    a null or non-finite component, take no part; all others must have the same number of
    components.  A query that finds fewer than ``k`` rows is compared with all rows.  Other
    columns of the input are left out, so their names do not matter.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.filter(usable("vector") & F.exists("vector", lambda x: x != 0))
    index = materialize(filed(rows.select("id", "vector"), tables, 1), "axes")
    queries = rows.filter("asks").select("id", "vector")
    found = materialize(search(index, filed(queries, tables, probes), k), "neighbours")
    full = found.groupBy("query_id").agg(F.countDistinct("id").alias("n")).filter(F.col("n") >= k)
    short = materialize(queries.join(full, queries["id"] == full["query_id"], "left_anti"), "short")
    if short.limit(1).count():
        every_axis = filed(short, 1, 1 << 30)
        found = found.unionByName(search(index.filter("table = 0"), every_axis, k))
    return best_ranked(found, k, F.col("score"), F.col("id")).select("query_id", "rank", F.col("id").alias(key), "score")
