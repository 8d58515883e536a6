"""Remove passages that also occur in an earlier document: seed and extend.

A document loses every word covered by a window of 50 words whose word sequence also
starts in a document with a smaller key.

Seeds.  Among the short word runs of each window, the one with the smallest hash is its
anchor.  Equal windows have equal anchors, so documents that share a passage meet on its
anchors, at a few per cent of all positions.  An anchor is the choice of a run of
neighbouring windows, which together form its stretch.

Extend.  Seeds that also agree on the whole stretch agree on all its windows: every one of
them outside the first document is covered, without comparing pairs.  Where an anchor's
stretches differ, as they do at the edges of a shared passage, one document for each
different stretch is extended to both sides window by window, and each window is covered
in all documents but the first that holds it.  Overlapping covered windows join into
maximal repeats.

Every step is a hash aggregate or a join on hashes, so a passage shared by any number of
documents costs in proportion to its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tokens import runs
from crashlens.llm.wordhash import WORD_BASE, SpanHasher, Words, binary_column, limit_batches, text_slices
from crashlens.session import materialize

WINDOW_WORDS = 50
SEED_WORDS = 20


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` neighbours, the first of equal ones."""
    best = np.arange(len(values))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        reach += step
    return best


def seed_columns(words: Words, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor hash and stretch hash of each seed."""
    spans = SpanHasher(words.hashes(), WORD_BASE)
    n = len(words.starts)
    if n < window:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(n - seed + 1)
    anchors = spans.spans(at, at + seed)
    best = sliding_minimum(anchors, window - seed + 1)
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    starts = np.arange(n - window + 1)
    inside = text[starts] == text[starts + window - 1]
    starts, best = starts[inside], best[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (best[1:] != best[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin, anchor = starts[first], best[first]
    stretch = spans.spans(begin, begin + count - 1 + window) + (anchor - begin).astype(np.uint64)
    return text[begin], begin - words.offsets[text[begin]], count, anchors[anchor], stretch


def find_seeds(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """anchor, stretch, key, first, windows: the seeds of every document."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                text, first, count, anchor, stretch = seed_columns(texts.words(), window, seed)
                keys = batch["key"].take(pa.array(text + texts.first))
                columns = [pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), keys]
                columns += [pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "stretch", "key", "first", "windows"])

    key_type = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(seeds, f"anchor long, stretch long, key {key_type}, first int, windows int")


def extend(docs: DataFrame, contested: DataFrame, window: int) -> DataFrame:
    """hash, key, first: every window of the contested seeds."""
    lists = contested.groupBy("key").agg(F.collect_list(F.struct("first", "windows")).alias("seeds"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                words = texts.words()
                spans = SpanHasher(words.hashes(), WORD_BASE)
                own = batch["seeds"].slice(texts.first, len(texts.offsets) - 1)
                flat = own.flatten()
                text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                first, count = flat.field("first").to_numpy(), flat.field("windows").to_numpy()
                start = runs(first.astype(np.int64), count)
                text = np.repeat(text, count)
                at = start + words.offsets[text]
                columns = [
                    pa.array(spans.spans(at, at + window).view(np.int64)),
                    batch["key"].take(pa.array(text + texts.first)),
                    pa.array(start.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "key", "first"])

    key_type = docs.schema["key"].dataType.simpleString()
    return (
        docs.join(lists.hint("shuffle_hash"), "key")
        .select("key", "text", "seeds")
        .mapInArrow(windows, f"hash long, key {key_type}, first int")
    )


def covered_windows(docs: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """key, first, windows: runs of windows that also start in a document with a smaller key.

    ``docs`` has the columns key (unique, not null) and text.
    """
    seeds = materialize(find_seeds(docs, window, seed), "seeds")
    stretches = seeds.groupBy("anchor", "stretch").agg(
        F.min("key").alias("first_key"), F.max("key").alias("last_key")
    )
    stretches = materialize(stretches, "stretches")
    contested = (
        stretches.groupBy("anchor")
        .agg(F.min("stretch").alias("one"), F.max("stretch").alias("other"))
        .filter("one != other")
        .select("anchor", F.lit(True).alias("contested"))
    )
    shared = stretches.join(contested, "anchor", "left").filter("contested or first_key != last_key")
    met = materialize(seeds.join(shared, ["anchor", "stretch"]), "met_seeds")
    whole = met.filter("key > first_key").select("key", "first", "windows")
    edges = materialize(extend(docs, met.filter("contested and key = first_key"), window), "windows")
    firsts = (
        edges.groupBy("hash")
        .agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"))
        .filter("first_key != last_key")
    )
    single = edges.join(firsts, "hash").filter("key > first_key").select("key", "first", F.lit(1).alias("windows"))
    return whole.unionByName(single)


def remove_repeats(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    seed: int = SEED_WORDS,
    out: str = "cleaned",
) -> DataFrame:
    """Add ``out``, a struct of kept, n_words, n_removed and repeats.

    ``kept`` holds the remaining words joined by single spaces, ``repeats`` the maximal
    removed runs as (start, end) word positions.  The key must be unique and not null.  A
    null, empty or blank text has no words and keeps an empty text; texts shorter than the
    window keep all words.  A passage repeated inside one document only is kept.  All rows
    and columns stay; a column already named ``out`` is replaced.
    """
    limit_batches(df.sparkSession)
    found = covered_windows(df.select(F.col(key).alias("key"), F.col(text).alias("text")), window, seed)
    lists = found.groupBy("key").agg(F.collect_list(F.struct("first", "windows")).alias("covered"))
    # Joined under names of their own, so that no column of the input clashes.
    lists = lists.select(F.col("key").alias("_repeats_key"), F.col("covered").alias("_repeats_covered"))

    @F.arrow_udf("struct<kept:string,n_words:long,n_removed:long,repeats:array<struct<start:int,end:int>>>")
    def remove(texts: pa.Array, covered: pa.Array) -> pa.Array:
        parts = [
            remove_words(x.words(), covered.slice(x.first, len(x.offsets) - 1), window) for x in text_slices(texts)
        ]
        return pa.concat_arrays(parts)

    joined = df.join(lists.hint("shuffle_hash"), df[key] == lists["_repeats_key"], "left")
    # Spark repeats a deterministic function in every filter on its result, each time in Python workers of its own.
    remove = remove.asNondeterministic()
    joined = joined.withColumn(out, remove(df[text], F.col("_repeats_covered")))
    return joined.drop("_repeats_key", "_repeats_covered")


def remove_words(words: Words, covered: pa.Array, window: int) -> pa.StructArray:
    """Drop the covered words of each text and join the rest by single spaces."""
    n = len(words.starts)
    flat = covered.flatten()
    text = np.repeat(np.arange(len(covered)), covered.value_lengths().fill_null(0).to_numpy())
    begin = flat.field("first").to_numpy() + words.offsets[text]
    end = begin + flat.field("windows").to_numpy() + window - 1
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, end, -1)
    gone = np.cumsum(change[:-1]) > 0

    # Maximal runs of removed words, ended at the borders between texts.
    border = np.zeros(n + 1, bool)
    border[words.offsets] = True
    from_gone, to_gone = np.append(False, gone), np.append(gone, False)
    run_start = np.flatnonzero(to_gone & (~from_gone | border))
    run_end = np.flatnonzero(from_gone & (~to_gone | border))
    run_text = np.searchsorted(run_start, words.offsets)
    own = words.offsets[np.searchsorted(words.offsets, run_start, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [pa.array((run_start - own).astype(np.int32)), pa.array((run_end - own).astype(np.int32))], ["start", "end"]
    )

    # Each kept word takes the byte before it along, as the space, unless it comes first.
    kept = np.flatnonzero(~gone)
    bounds = np.searchsorted(kept, words.offsets)
    data = words.texts.data.copy()
    lead = np.ones(len(kept), np.int64)
    lead[bounds[:-1][np.diff(bounds) > 0]] = 0
    starts = words.starts[kept] - lead
    data[starts[lead == 1]] = 0x20
    lengths = words.ends[kept] - starts
    out = data[runs(starts, lengths)]
    offsets = np.append(0, np.cumsum(lengths))[bounds]
    n_words = np.diff(words.offsets)
    return pa.StructArray.from_arrays(
        [
            binary_column(out, offsets).cast(pa.string()),
            pa.array(n_words),
            pa.array(n_words - np.diff(bounds)),
            pa.ListArray.from_arrays(pa.array(run_text.astype(np.int32)), spans),
        ],
        ["kept", "n_words", "n_removed", "repeats"],
    )
