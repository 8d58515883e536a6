"""Exact largest inner products: long vectors first, pruned by partial sums.

An inner product is at most the product of the two lengths, so long vectors are tried first
and short ones drop out once a query has good scores.  All vectors are turned so that the
first coordinates carry most of their length (the singular vectors of the whole table).
The sum over those few coordinates, plus the product of the lengths of what remains, bounds
the inner product by Cauchy and Schwarz; only candidates whose bound reaches the query's
present k-th best score are computed in full.

Queries and vectors meet in blocks.  Queries that need similarly long vectors share a block, so
a short vector is only copied to the blocks that it can matter to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from crashlens.llm.vectors import best_ranked, matrix, usable
from crashlens.session import materialize

FIRST_ROWS = 2048
QUERY_BLOCK = 8192
ROW_BLOCK = 8192
# Queries are told apart by the length they need in so many levels at most.
LEVELS = 16
# So many queries and vectors are multiplied at a time.
CHUNK = 1024
# Bounds are rounded; this share of the lengths' product is added to stay on the safe side.
SLACK = 1e-9


def singular_vectors(rows: DataFrame) -> np.ndarray:
    """The right singular vectors of all rows, the strongest first, as columns.

    Each task adds up the products of its components; only that square matrix is collected.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            values = matrix(batch["vector"]).astype(np.float64)
            if len(values):
                total = values.T @ values + (0 if total is None else total)
        if total is not None:
            i, j = np.indices(total.shape)
            columns = [pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["i", "j", "value"])

    table = rows.select("vector").mapInArrow(products, "i long, j long, value double")
    table = table.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    if table.empty:
        return np.eye(1)
    size = int(table["i"].max()) + 1
    square = np.zeros((size, size))
    square[table["i"], table["j"]] = table["value"]
    return np.linalg.eigh(square)[1][:, ::-1]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; floating point where every partial sum fits exactly."""
    if len(a) and len(b) and np.abs(a).max() * float(np.abs(b).max()) * a.shape[1] < 2.0**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]


def best_rows(queries: pa.Table, rows: pa.Table, k: int, turn: np.ndarray) -> pa.Table:
    """The k best rows of one block for each query of one block, as far as they can matter."""
    rows = rows.sort_by([("length", "descending")])
    starts = range(0, max(1, len(queries)), CHUNK)
    return pa.concat_tables([best_of_sorted(queries.slice(at, CHUNK), rows, k, turn) for at in starts])


def best_of_sorted(queries: pa.Table, rows: pa.Table, k: int, turn: np.ndarray) -> pa.Table:
    """``best_rows`` for a few queries; the longest rows come first."""
    query_ids, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    if not len(query_ids) or not len(ids):
        return pa.table({x: np.empty(0, np.int64) for x in ("query_id", "id", "score")})
    a, b = matrix(queries["vector"]), matrix(rows["vector"])
    floor = queries["floor"].to_numpy().copy()
    a_length, b_length = queries["length"].to_numpy(), rows["length"].to_numpy()
    head = max(1, a.shape[1] // 4)
    a_turned, b_turned = a @ turn, b @ turn
    a_rest, b_rest = (np.sqrt((x[:, head:] ** 2).sum(axis=1)) for x in (a_turned, b_turned))
    best_scores = np.full((len(a), k), -np.inf)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(b), CHUNK):
        part = slice(start, start + CHUNK)
        slack = SLACK * a_length * b_length[start]
        active = np.flatnonzero(a_length * b_length[start] + slack >= floor)
        if not len(active):
            break  # all later vectors are shorter still
        bound = a_turned[active, :head] @ b_turned[part, :head].T + np.outer(a_rest[active], b_rest[part])
        may = bound + slack[active, None] >= floor[active, None]
        columns = np.flatnonzero(may.any(axis=0))
        if not len(columns):
            continue
        scores = exact_products(a[active], b[part][columns])
        own_ids = ids[part][columns]
        other = query_ids[active, None] != own_ids
        # Ties at the floor stay: the smaller key may be among them.
        best_scores[active] = -np.sort(-np.hstack([best_scores[active], np.where(other, scores, -np.inf)]), axis=1)[:, :k]
        floor[active] = np.maximum(floor[active], best_scores[active, -1])
        i, j = np.nonzero(other & (scores >= floor[active, None]))
        found.append((query_ids[active[i]], own_ids[j], scores[i, j]))
    if not found:
        return pa.table({x: np.empty(0, np.int64) for x in ("query_id", "id", "score")})
    query, own, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((own, -score, query))
    query, own, score = query[order], own[order], score[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return pa.table({"query_id": query[keep], "id": own[keep], "score": score[keep]})


def meeting_blocks(queries: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the level, query_block and block in which they meet, once for each.

    ``needed`` is the length from which on a vector can matter to a query.  What the driver
    holds is one row for each level.
    """
    n = min(LEVELS, -(-queries.count() // QUERY_BLOCK))
    cuts = queries.approxQuantile("needed", [i / n for i in range(1, n)], 0.01) if n > 1 else []
    level = sum(((F.col("needed") >= x).cast("int") for x in sorted(set(cuts))), F.lit(0))
    queries = queries.withColumn("level", level)
    levels = queries.groupBy("level").agg(F.count("*").alias("n"), F.min("needed").alias("needed")).collect()
    levels = levels or [Row(level=0, n=0, needed=0.0)]

    def matters(needed: Column) -> Column:
        return F.col("length") * (1 + SLACK) >= needed

    long_enough = rows.agg(*(F.count_if(matters(F.lit(x.needed))) for x in levels)).first()
    layout = F.array(*(
        F.struct(
            F.lit(x.level).alias("level"), F.lit(x.needed).alias("needed"),
            F.lit(max(1, -(-x.n // QUERY_BLOCK))).alias("query_blocks"), F.lit(max(1, -(-count // ROW_BLOCK))).alias("blocks"),
        )
        for x, count in zip(levels, long_enough, strict=True)
    ))

    def one(of: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(of)).cast("int")

    def each(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of).cast("int") - 1))

    asked = queries.withColumn("to", F.filter(layout, lambda x: x["level"] == F.col("level"))[0])
    asked = asked.withColumn("query_block", one("to.query_blocks")).withColumn("block", each("to.blocks"))
    met = rows.withColumn("to", F.explode(F.filter(layout, lambda x: matters(x["needed"])))).withColumn("level", F.col("to.level"))
    return asked, met.withColumn("query_block", each("to.query_blocks")).withColumn("block", one("to.blocks"))


def largest_products(
    df: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """query_id, rank, ``key``, score: the rows with the largest inner products for each query row.

    Vectors hold integers.  Results are exact; equal scores go by smaller key, and a row is
    never its own match.  Vectors that are null or empty, or have a null component, take no
    part; zero vectors do, and all must have the same number of components.  Other columns
    of the input are left out, so their names do not matter.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), is_query.alias("asks"))
    rows = materialize(rows.filter(usable("vector")).withColumn("length", F.sqrt(squares)), "vectors")
    spark = df.sparkSession
    turn = spark.sparkContext.broadcast(singular_vectors(rows))

    # Each query's k-th best score among the longest vectors is a first floor.
    longest = rows.orderBy(F.desc("length"), "id").limit(FIRST_ROWS).select("id", "vector").toArrow()
    first = spark.sparkContext.broadcast((longest["id"].to_numpy(), matrix(longest["vector"])))

    def add_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = first.value
        for batch in batches:
            for at in range(0, len(batch), QUERY_BLOCK):
                part = batch.slice(at, QUERY_BLOCK)
                scores = exact_products(matrix(part["vector"]), vectors).astype(np.float64)
                scores[part["id"].to_numpy()[:, None] == ids] = -np.inf
                yield part.append_column("floor", pa.array(kth_best(scores, k)))

    queries = rows.filter("asks").select("id", "vector", "length")
    queries = materialize(queries.mapInArrow(add_floor, "id long, vector array<long>, length double, floor double"), "queries")
    needed = F.when(F.col("length") > 0, F.col("floor") / F.col("length")).otherwise(F.lit(0.0))
    asked, candidates = meeting_blocks(queries.withColumn("needed", needed), rows)
    group = ["level", "query_block", "block"]
    found = (
        asked.select(*group, "id", "vector", "length", "floor")
        .groupBy(group)
        .cogroup(candidates.select(*group, "id", "vector", "length").groupBy(group))
        .applyInArrow(lambda a, b: best_rows(a, b, k, turn.value), "query_id long, id long, score long")
    )
    return best_ranked(found, k, F.desc("score"), F.col("id")).select("query_id", "rank", F.col("id").alias(key), "score")
