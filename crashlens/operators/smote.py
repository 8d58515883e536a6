"""SMOTE oversampling (Chawla et al., 2002) as Spark joins.

Every class of size s below the largest size m gains exactly m - s synthetic
rows.  A synthetic row takes a base row b of its class, one of the k rows of
that class nearest to b (Euclidean, unscaled features, k = min(5, s - 1),
exact duplicates counting as neighbours at distance 0), and a gap g in
[0, 1); each feature is ``trunc(b + g * (q - b))``.  A class of one row
gains copies of it.  Base rows are used evenly (each row q or q + 1 times,
the extra ones chosen at random), and neighbour choice and gap come from
seeded hashes of the row key, so the result is repeatable.

Nearest neighbours are exact.  Identical vectors are collapsed with their
counts, the vectors of a class are dealt to blocks of about ``BLOCK_ROWS``, and
each pair of blocks is compared in a group of its own.  A group holds two blocks
and passes on the few nearest rows only, however large the class is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.hashing import seeded_hash, seeded_uniform
from crashlens.operators.sampling import flag_smallest
from crashlens.session import materialize

NEIGHBOURS = 5
BLOCK_ROWS = 2048
CHUNK_ROWS = 64  # query rows compared at a time, so that their distances stay in the processor's cache
FOLD = 16
ROUNDING = 1e-13  # largest relative error of a squared distance from a matrix product, with room to spare


def _top_k(pairs: DataFrame, most: int) -> DataFrame:
    """Per query vector, the nearest candidates whose counts first reach k (ties by vector id).

    No k is above ``most``, and every candidate counts once at least, so the nearest ``most`` are enough.  Spark applies this limit
    in the tasks that make the pairs, so no more of a vector's pairs leave each of them.
    """
    w = Window.partitionBy("label", "qid").orderBy("d2", "rid")
    nearest = pairs.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= most).drop("_rank")
    ranked = nearest.withColumn("cum", F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return ranked.filter(F.col("cum") - F.col("w") < F.col("k"))


def _squared_distances(queries: np.ndarray, refs: np.ndarray) -> np.ndarray:
    """Row i against row i; infinite where a feature is missing."""
    total = np.zeros(len(queries))
    for q, r in zip(queries.T, refs.T, strict=True):
        total += (q - r) ** 2
    total[np.isnan(total)] = np.inf
    return total


def _limits(distances: np.ndarray, most: int) -> np.ndarray:
    """Per row, a value that ``most`` distances at least do not exceed, or all if there are fewer.

    The smallest distance of every ``FOLD`` stands for them, so few values have to be ordered.
    """
    folded = distances.shape[1] // FOLD
    if folded >= most:
        whole = distances[:, :FOLD * folded].reshape(len(distances), FOLD, folded)
        distances = np.hstack([whole.min(axis=1), distances[:, FOLD * folded:]])
    last = min(most, distances.shape[1]) - 1
    return np.partition(distances, last, axis=1)[:, last]


def _nearest_in_block(most: int):
    """Function of two blocks of one class: the ``most`` nearest references of each query, ties by vector id.

    A vector is its own candidate with weight n - 1 (its other copies).  A matrix product finds the
    few candidates that can be among the nearest, rounding allowed for; only their distances are
    then taken feature by feature.
    """

    def nearest(key, queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        refs = refs.sort_values("vid", kind="stable")
        q, r = (np.array(x["features"].tolist(), dtype="float64") for x in (queries, refs))
        qid, rid, copies = queries["vid"].to_numpy(), refs["vid"].to_numpy(), refs["n"].to_numpy()
        found = [(np.zeros(0, int),) * 3]
        if len(q) and len(r):
            q_squares, r_squares = (np.square(x).sum(axis=1) for x in (q, r))
            rounding = ROUNDING * (np.nanmax(q_squares, initial=0) + np.nanmax(r_squares, initial=0))
            missing = not np.isfinite(q_squares.sum() + r_squares.sum())
            columns = -2 * np.ascontiguousarray(r.T)
        for start in range(0, len(q) if len(r) else 0, CHUNK_ROWS):
            own = slice(start, start + CHUNK_ROWS)
            about = q[own] @ columns
            about += r_squares
            about += q_squares[own, None]
            if missing:
                about[np.isnan(about)] = np.inf
            if key[1] == key[2]:
                about[np.equal.outer(qid[own], rid) & (copies == 1)] = np.inf
            at = np.flatnonzero(about <= _limits(about, most)[:, None] + rounding)
            i, j = at // len(r) + start, at % len(r)
            other = (qid[i] != rid[j]) | (copies[j] > 1)
            i, j = i[other], j[other]
            d2 = _squared_distances(q[i], r[j])
            order = np.lexsort((j, d2, i))
            i, j, d2 = i[order], j[order], d2[order]
            keep = np.arange(len(i)) - np.searchsorted(i, i) < most
            found.append((i[keep], j[keep], d2[keep]))
        i, j, d2 = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({
            "label": key[0], "qid": qid[i], "k": queries["k"].to_numpy()[i], "rid": rid[j], "d2": d2,
            "w": copies[j] - (qid[i] == rid[j]),
        })

    return nearest


def nearest_neighbours(vectors: DataFrame, most: int = NEIGHBOURS) -> DataFrame:
    """Per distinct vector (label, vid): ``entries``, its nearest vectors with counts reaching k.

    ``vectors`` has label, vid, features, n (copies) and k, which is ``most`` at most.  Each entry has
    features and ``end``, the cumulative count, for weighted picking.
    """
    blocks = vectors.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    dealt = vectors.join(F.broadcast(blocks), "label").withColumn("block", F.pmod(F.xxhash64("vid"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    queries = dealt.filter(F.col("k") > 0).select("label", F.col("block").alias("q"), every.alias("r"), "vid", "features", "k")
    refs = dealt.select(every.alias("q"), F.col("block").alias("r"), *(F.col(c).alias(c) for c in ("label", "vid", "features", "n")))
    pairs = queries.groupBy("label", "q", "r").cogroup(refs.groupBy("label", "q", "r")).applyInPandas(
        _nearest_in_block(most), "label double, qid bigint, k bigint, rid bigint, d2 double, w bigint"
    )
    features = vectors.select("label", F.col("vid").alias("rid"), F.col("features").alias("rf"))
    near = _top_k(pairs, most).join(features, ["label", "rid"]).groupBy("label", "qid").agg(
        F.sort_array(F.collect_list(F.struct("d2", "rid", "cum", "rf"))).alias("near")
    )
    entries = F.transform("near", lambda e: F.struct(e["rf"].alias("features"), e["cum"].alias("end")))
    return near.select("label", F.col("qid").alias("vid"), entries.alias("entries"))


def smote(train: DataFrame, id_col: str = "UNIQUE_ID", seed: int = 42, k: int = NEIGHBOURS) -> DataFrame:
    """Original rows (is_synthetic false) plus exactly m - s synthetic rows per class of size s."""
    base = train.select(id_col, "features", F.col("label").cast("double").alias("label"))
    sizes = base.groupBy("label").agg(F.count(F.lit(1)).alias("s"))
    m = sizes.select(F.max("s")).scalar()
    sizes = sizes.withColumns({"need": m - F.col("s"), "k": F.least(F.lit(k), F.col("s") - 1)})
    minority = base.join(F.broadcast(sizes.filter(F.col("need") > 0)), "label")
    vectors = minority.groupBy("label", "features").agg(
        F.count(F.lit(1)).alias("n"), F.min(id_col).alias("vid"), F.first("k").alias("k")
    )
    vectors = materialize(vectors, "smote_vectors")
    neighbours = nearest_neighbours(vectors, k)

    hashed = minority.withColumn("_h", seeded_hash(seed, "smote_base", id_col))
    extra = flag_smallest(hashed, ["label"], "_h", id_col, lambda s: (m - s) % s, "_extra")
    children = extra.withColumn(
        "_children", F.floor(F.col("need") / F.col("s")) + F.when(F.col("_extra"), 1).otherwise(0)
    ).filter(F.col("_children") > 0)
    with_vid = children.join(vectors.select("label", "features", "vid"), ["label", "features"])
    with_near = with_vid.join(neighbours, ["label", "vid"], "left")
    born = with_near.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_children") - 1)))
    j = F.floor(seeded_uniform(seed, "smote_neighbour", id_col, "_i") * F.col("k"))
    gap = seeded_uniform(seed, "smote_gap", id_col, "_i")
    partner = F.filter(F.col("entries"), lambda e: e["end"] > j)[0]["features"]
    synthetic_features = F.when(F.col("k") <= 0, F.col("features")).otherwise(
        F.zip_with("features", partner, lambda b, q: (b + gap * (q - b)).cast("long").cast("double"))
    )
    synthetic = born.select(
        F.lit(None).cast("bigint").alias(id_col), synthetic_features.alias("features"), "label",
        F.lit(True).alias("is_synthetic"),
    )
    originals = base.select(id_col, "features", "label", F.lit(False).alias("is_synthetic"))
    return originals.unionByName(synthetic)
