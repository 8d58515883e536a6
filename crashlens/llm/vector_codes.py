"""Compress vectors to one codebook index per part, by exact integer k-means.

Each vector is cut into equal parts, and each part is replaced by the nearest entry of that
part's codebook.  All arithmetic is on integers, so the codes do not depend on how the rows
are spread over tasks.

The parts are sorted along a Hilbert curve, which keeps near ones together, and cut into flat
blocks.  A block stores the smallest and largest value of each component and the sum of its
vectors.  In every round, the distances from this box to the codebook's entries leave a
shortlist: entries that may be nearest to some vector inside.  Only these are compared with
the vectors.  Where a single entry is left, the stored sum is all that is needed.

A round sends the codebooks out and brings one sum per entry back; both have a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.vectors import list_column, matrix, usable
from crashlens.llm.wordhash import limit_batches
from crashlens.session import materialize

BLOCK_ROWS = 256
# Scaled components stay below this, so that squared distances are exact in 64 bits.
COMPONENT_LIMIT = 1 << 26
CURVE_BITS = 63


def hilbert_places(points: np.ndarray, low: int, high: int) -> np.ndarray:
    """Place of each point along a Hilbert curve through the cube from ``low`` to ``high``.

    The curve has as many steps as fit 63 bits; beyond 63 components, only the first count.
    """
    n = min(points.shape[1], CURVE_BITS)
    bits = CURVE_BITS // n
    axes = ((points[:, :n].T - low) * ((1 << bits) - 1) // max(1, high - low)).astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(n):
            upper = (axes[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] ^= np.where(upper, below, swap)
            axes[i] ^= swap
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    flips = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[n - 1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flips
    places = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            places = places << 1 | (axes[i] >> level & 1)
    return places


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Indexes of the entries that may be nearest, or tie for it, to a point of the box."""
    least = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(axis=1)
    most = (np.maximum(np.abs(low - entries), np.abs(high - entries)) ** 2).sum(axis=1)
    return np.flatnonzero(least <= most.min())


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, the first of equal ones, and the squared distance."""
    largest = int(np.abs(points).max()) * int(np.abs(entries).max()) * points.shape[1]
    if largest < 1 << 52:  # floating-point products are whole numbers, and faster
        products = (points.astype(float) @ entries.T.astype(float)).astype(np.int64)
    else:
        products = points @ entries.T
    distances = (entries**2).sum(axis=1) - 2 * products
    at = distances.argmin(axis=1)
    return at, distances[np.arange(len(points)), at] + (points**2).sum(axis=1)


@dataclass
class Codes:
    rows: DataFrame  # the input's other columns with code and error
    codebooks: list[np.ndarray]  # one row per entry, for each part


def make_blocks(kept: DataFrame, parts: int, size: int) -> DataFrame:
    """part, ids, points, low, high, total: runs of near parts in the order of the curve."""
    low, high = kept.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"])
            for part in range(parts if len(vectors) else 0):
                points = vectors[:, part * size : (part + 1) * size]
                columns = [pa.array(np.full(len(points), part, np.int32)), batch["id"]]
                columns += [pa.array(hilbert_places(points.astype(np.int64), low, high)), list_column(points)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "id", "place", "point"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, points, ids = batch["part"].to_numpy(), matrix(batch["point"]), batch["id"].to_numpy()
            borders = np.flatnonzero(np.diff(part)) + 1
            for first, last in zip([0, *borders], [*borders, len(part)], strict=True):
                for start in range(first, last, BLOCK_ROWS):
                    own = points[start : min(start + BLOCK_ROWS, last)]
                    values = [ids[start : start + len(own)], own.ravel(), own.min(axis=0), own.max(axis=0)]
                    values.append(own.sum(axis=0, dtype=np.int64))
                    columns = [pa.array([part[start]]), *(list_column(x[None, :]) for x in values)]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "ids", "points", "low", "high", "total"])

    order = ("part", "place", "id")  # the id divides a vector that many rows share
    return (
        kept.mapInArrow(cut, "part int, id long, place long, point array<int>")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(gather, "part int, ids array<long>, points array<int>, low array<int>, high array<int>, total array<long>")
    )


def blocks_of(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[tuple]:
    """Each block's part, shortlist and columns."""
    for batch in batches:
        for i, part in enumerate(batch["part"].to_pylist()):
            block = {name: batch[name][i].values.to_numpy().astype(np.int64) for name in batch.schema.names[1:]}
            yield part, shortlist(block["low"], block["high"], codebooks[part]), block


def improved(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks with each entry moved to the mean, rounded down, of the parts nearest to it."""
    size = codebooks[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(entries), size + 1), np.int64) for entries in codebooks]
        for part, candidates, block in blocks_of(batches, codebooks):
            if len(candidates) == 1:
                sums[part][candidates[0]] += np.append(block["total"], len(block["ids"]))
                continue
            points = block["points"].reshape(-1, size)
            at, _ = nearest(points, codebooks[part][candidates])
            np.add.at(sums[part], candidates[at], np.column_stack([points, np.ones(len(points), np.int64)]))
        for part, own in enumerate(sums):
            used = np.flatnonzero(own[:, -1])
            columns = [pa.array(np.full(len(used), part, np.int32)), pa.array(used.astype(np.int32)), list_column(own[used])]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "sums"])

    totals = F.array(*(F.sum(F.col("sums")[i]) for i in range(size + 1)))
    found = blocks.mapInArrow(add_up, "part int, entry int, sums array<long>").groupBy("part", "entry").agg(totals.alias("sums"))
    codebooks = [entries.copy() for entries in codebooks]
    for part, entry, sums in found.collect():
        codebooks[part][entry] = np.array(sums[:-1]) // sums[-1]
    return codebooks


def compress(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> Codes:
    """Learn codebooks from all vectors and return every row's code and error.

    A component x counts as floor(``scale`` * x).  The codebooks start from the vectors with
    the smallest keys (nulls last, equal keys by vector) and are improved ``rounds`` times;
    entries that no part is nearest to stay as they are.  ``code`` holds the entries' indexes
    in hexadecimal, ``error`` the squared distance between the vector and its entries.  The
    rows keep all their columns but the vector; columns named code or error are replaced.

    Left out are vectors that are null, empty or hold null or non-finite components, those
    with a scaled component of 2**26 or more, and those of another length than most (the
    shortest of equally frequent lengths).  That length must be a multiple of ``parts``.
    Repeated rows each count and get their code.  Without vectors the result is empty and
    there are no codebooks.
    """
    limit_batches(df.sparkSession)
    others = [F.col(f"`{name}`") for name in df.columns if name not in (vector, "code", "error")]
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale)).cast("int"))
    in_range = F.forall(vector, lambda x: F.abs(x.cast("double")) * float(scale) < COMPONENT_LIMIT)
    rows = df.filter(usable(vector)).filter(in_range)
    rows = rows.select(F.col(key).alias("key"), F.struct(*others, F.lit(0).alias("_")).alias("own"), scaled.alias("vector"))
    kept = materialize(rows.withColumn("id", F.monotonically_increasing_id()), "vectors")

    common = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    size = length // parts
    kept = kept.filter(F.size("vector") == length)
    first = kept.orderBy(F.asc_nulls_last("key"), "vector").limit(entries).select("vector").collect()
    codebooks = list(np.array([row[0] for row in first], np.int64).reshape(-1, parts, size).transpose(1, 0, 2))

    digits = len(f"{entries - 1:x}")
    code = F.concat(*(F.lpad(F.lower(F.hex(F.max(F.when(F.col("part") == i, F.col("entry"))))), digits, "0") for i in range(parts)))
    if not first:
        none = kept.select("own.*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return Codes(none.drop("_"), [])
    blocks = materialize(make_blocks(kept, parts, size), "blocks")
    for _ in range(rounds):
        codebooks = improved(blocks, codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, candidates, block in blocks_of(batches, codebooks):
            at, error = nearest(block["points"].reshape(-1, size), codebooks[part][candidates])
            columns = [block["ids"], np.full(len(at), part, np.int32), candidates[at].astype(np.int32), error]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "part", "entry", "error"])

    codes = blocks.mapInArrow(assign, "id long, part int, entry int, error long").groupBy("id")
    codes = codes.agg(code.alias("code"), F.sum("error").alias("error"))
    return Codes(kept.join(codes, "id").select("own.*", "code", "error").drop("_"), codebooks)
