"""Group documents whose sets of word n-grams are similar: an exact n-gram Jaccard join.

Two documents link when ``100 * |both| >= percent * |either|`` over their sets of n-grams.
The join finds the groups that links connect, without listing the links inside a group:

1. Documents with equal sets are one class, represented by its smallest key.
2. Each set is ordered rare n-grams first.  Linked sets share an n-gram among the first few,
   so only those prefixes are joined.  Set sizes, positions in the order and a 1024-bit parity
   signature each bound how much two sets can share, and drop most pairs before their sets
   are compared.
3. Every prefix n-gram has a hub, the document that holds it nearest the front.  Each
   document is compared with its hubs, which connects most groups in a number of pairs
   proportional to the documents.
4. Pairs that share a prefix n-gram and are still in different groups are compared with each
   other, so no link that connects two groups is lost.

Every pair is compared once at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import components
from crashlens.llm.wordhash import WORD_BASE, SpanHasher, TextSlice, binary_column, limit_batches, mix, text_slices
from crashlens.operators.joins import guarded_broadcast
from crashlens.session import materialize

# At most this many common n-grams get a frequency of their own; it bounds what is broadcast.
COMMON_NGRAMS = 300_000
# Set members counted together, in a task's memory.
COUNTED_TOGETHER = 1_000_000
SIGNATURE = [f"s{i}" for i in range(16)]
# The same folded to a quarter, for the many rows of prefix n-grams.
FOLDED = ["folded_0", "folded_1", "folded_2", "folded_3"]
PARITY_BITS = 8192


def ngram_sets(texts: TextSlice, words_per_ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each different n-gram, in order of both.

    Words are compared without the case of A to Z.  A text with fewer words than an n-gram
    has its whole word sequence as the only one.
    """
    words = texts.words()
    spans = SpanHasher(words.hashes(lower=True), WORD_BASE)
    n = np.diff(words.offsets)
    text = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(words.starts))
    end = start + words_per_ngram
    last = words.offsets[1:][text]
    whole = (end <= last) | (start == words.offsets[:-1][text])
    text, start, end = text[whole], start[whole], np.minimum(end, last)[whole]
    hashes = spans.spans(start, end)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def parities(text: np.ndarray, hashes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """For each set, ``bits`` bits packed in bytes: whether an odd number of its n-grams falls on each."""
    bounds = np.searchsorted(text, np.arange(n + 1))
    bit = (hashes >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)
    packed = np.zeros((n, bits // 8), np.uint8)
    for start in range(0, n, 128):
        end = min(start + 128, n)
        own = slice(bounds[start], bounds[end])
        odd = np.bincount((text[own] - start) * bits + bit[own], minlength=(end - start) * bits) & 1
        packed[start:end] = np.packbits(odd.astype(np.uint8)).reshape(end - start, bits // 8)
    return packed


def summaries(docs: DataFrame, words_per_ngram: int) -> DataFrame:
    """key, size, two fingerprints of the set, and its parity signature."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                text, hashes = ngram_sets(texts, words_per_ngram)
                n = len(texts.offsets) - 1
                bounds = np.searchsorted(text, np.arange(n + 1))
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(x)))) for x in (1, 2)]
                prints = [pa.array((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64)) for x in sums]
                bits = parities(text, hashes, n, 64 * len(SIGNATURE)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(texts.first, n), pa.array(np.diff(bounds)), *prints]
                    + [pa.array(np.ascontiguousarray(bits[:, i])) for i in range(len(SIGNATURE))],
                    ["key", "size", "f1", "f2", *SIGNATURE],
                )

    key_type = docs.schema["key"].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in ("size", "f1", "f2", *SIGNATURE))
    return docs.mapInArrow(summarise, f"key {key_type}, {columns}")


def repeated(values: np.ndarray) -> pa.RecordBatch:
    """ngram, n: the values that occur more than once."""
    values = np.sort(values)
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    counts = np.diff(np.append(starts, len(values)))
    columns = [pa.array(values[starts][counts > 1].view(np.int64)), pa.array(counts[counts > 1])]
    return pa.RecordBatch.from_arrays(columns, ["ngram", "n"])


def common_ngrams(docs: DataFrame, words_per_ngram: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of common n-grams, sorted, and how many documents hold each.

    Counts what repeats among neighbouring documents, over all documents.  An n-gram is common from
    one in ``COMMON_NGRAMS`` of all set members on, which also bounds how many there can be.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for texts in text_slices(batch["text"]):
                held.append(ngram_sets(texts, words_per_ngram)[1])
                if sum(map(len, held)) >= COUNTED_TOGETHER:
                    yield repeated(np.concatenate(held))
                    held = []
        if held:
            yield repeated(np.concatenate(held))

    counted = docs.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    common = counted.filter(F.col("n") >= max(8, -(-total // COMMON_NGRAMS))).toPandas()
    ngrams, counts = common["ngram"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    order = np.argsort(ngrams)
    return ngrams[order], counts[order]


def prefixes(docs: DataFrame, words_per_ngram: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """key, size and prefix: the first n-grams of each set, rare ones first."""
    sent = docs.sparkSession.sparkContext.broadcast(common)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = sent.value
        for batch in batches:
            for texts in text_slices(batch["text"]):
                text, hashes = ngram_sets(texts, words_per_ngram)
                often = np.zeros(len(hashes), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    often = np.where(known[at] == hashes, counts[at], 0)
                order = np.lexsort((hashes, often, text))
                n = len(texts.offsets) - 1
                bounds = np.searchsorted(text, np.arange(n + 1))
                size = np.diff(bounds)
                length = size - (percent * size + 99) // 100 + (size > 0)
                take = np.arange(len(text)) - bounds[text] < length[text]
                offsets = np.append(0, np.cumsum(length)).astype(np.int32)
                prefix = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[order][take].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(texts.first, n), pa.array(size), prefix], ["key", "size", "prefix"]
                )

    key_type = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(cut, f"key {key_type}, size long, prefix array<long>")


def may_link(percent: int, size: Column, other_size: Column, shared_at_most: Column) -> Column:
    """Whether two sets of these sizes link if they share so many n-grams."""
    return shared_at_most * (100 + percent) >= (size + other_size) * percent


def left_from(prefix: str) -> Column:
    """N-grams from the shared one to the end of the order."""
    return F.col(f"{prefix}size") - F.col(f"{prefix}at")


def described(
    docs: DataFrame, pairs: DataFrame, words_per_ngram: int, describe: Callable[[np.ndarray, np.ndarray, int], pa.Array]
) -> DataFrame:
    """a, b, a_set, b_set: the pairs, each side with what ``describe`` makes of its set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                n = len(texts.offsets) - 1
                found = describe(*ngram_sets(texts, words_per_ngram), n)
                yield pa.RecordBatch.from_arrays([batch["key"].slice(texts.first, n), found], ["key", "set"])

    key_type = docs.schema["key"].dataType.simpleString()
    involved = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    found = docs.join(guarded_broadcast(involved), "key", "left_semi").mapInArrow(sets, f"key {key_type}, set binary")
    found = materialize(found, "sets")
    return pairs.join(found.select(F.col("key").alias("a"), F.col("set").alias("a_set")), "a").join(
        found.select(F.col("key").alias("b"), F.col("set").alias("b_set")), "b"
    )


def parity_bits(text: np.ndarray, hashes: np.ndarray, n: int) -> pa.Array:
    """For each set, 4 bytes of its size, then a bit for each hash value's odd or even count."""
    sizes = np.bincount(text, minlength=n).astype("<u4").view(np.uint8).reshape(n, 4)
    return pa.array([x.tobytes() for x in np.hstack([sizes, parities(text, hashes, n, PARITY_BITS)])], pa.binary())


def whole_sets(text: np.ndarray, hashes: np.ndarray, n: int) -> pa.Array:
    return binary_column(hashes, np.searchsorted(text, np.arange(n + 1)))


def bits_apart(names: list[str]) -> Column:
    """Number of bits in which the signatures of documents a and b differ."""
    return sum((F.bit_count(F.col(f"a_{x}").bitwiseXOR(F.col(f"b_{x}"))) for x in names), F.lit(0))


def similar_pairs(docs: DataFrame, pairs: DataFrame, summary: DataFrame, words_per_ngram: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar: by ever larger signatures, then the whole sets.

    Sets that differ in d n-grams share half of what their sizes leave beside d, and d is at
    least the number of bits in which their parities differ.
    """
    sides = [summary.select(*(F.col(c).alias(f"{x}_{c}") for c in ("key", "size", *SIGNATURE))) for x in "ab"]
    shared_at_most = F.floor((F.col("a_size") + F.col("b_size") - bits_apart(SIGNATURE)) / 2)
    left = (
        pairs.join(sides[0], F.col("a") == F.col("a_key"))
        .join(sides[1], F.col("b") == F.col("b_key"))
        .filter(may_link(percent, F.col("a_size"), F.col("b_size"), shared_at_most))
        .select("a", "b")
    )
    left = materialize(left, "pairs")

    @F.arrow_udf("boolean")
    def parities_agree(a: pa.Array, b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(c), -1) for c in (a, b))
        total = sum(np.ascontiguousarray(c[:, :4]).view("<u4")[:, 0].astype(np.int64) for c in (x, y))
        apart = np.bitwise_count(x[:, 4:] ^ y[:, 4:]).sum(axis=1, dtype=np.int64)
        return pa.array((total - apart) // 2 * (100 + percent) >= total * percent)

    left = described(docs, left, words_per_ngram, parity_bits).filter(parities_agree("a_set", "b_set"))
    left = materialize(left.select("a", "b"), "pairs")

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(a, b, strict=True):
            both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            found.append(shared * (100 + percent) >= len(both) * percent)
        return pa.array(found, pa.bool_())

    return described(docs, left, words_per_ngram, whole_sets).filter(similar("a_set", "b_set")).select("a", "b")


def similar_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", words_per_ngram: int = 5, percent: int = 80
) -> DataFrame:
    """key, n_ngrams (set size) and group: the smallest key that links lead to, itself included.

    The key must be unique and not null.  Null, empty and blank texts have an empty set and
    link with nothing.  Other columns of the input are left out, so their names do not matter.
    """
    limit_batches(df.sparkSession)
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    summary = materialize(summaries(docs, words_per_ngram), "summaries")
    classes = summary.filter("size > 0").groupBy("size", "f1", "f2").agg(F.min("key").alias("first"))
    classes = materialize(classes, "classes")
    total = summary.agg(F.sum("size")).first()[0] or 0
    common = common_ngrams(docs, words_per_ngram, total)

    entries = (
        prefixes(docs, words_per_ngram, percent, common)
        .join(classes.select(F.col("first").alias("key")), "key", "left_semi")
        .select("key", "size", F.posexplode("prefix").alias("at", "ngram"))
    )
    entries = materialize(entries, "prefixes")
    hubs = (
        entries.groupBy("ngram")
        .agg(F.count("*").alias("n"), F.min(F.struct("at", "key", "size")).alias("hub"), F.min("size").alias("smallest"))
        .filter("n > 1")
    )
    # No partner in this n-gram's documents is smaller than the smallest of them.
    partner = F.greatest(F.col("smallest"), F.ceil(F.col("size") * percent / 100))
    met = entries.join(hubs, "ngram").filter(may_link(percent, F.col("size"), partner, left_from("")))
    met = materialize(met.select("ngram", "key", "size", "at", "hub"), "met")

    to_hub = (
        met.filter("key != hub.key")
        .filter(may_link(percent, F.col("size"), F.col("hub.size"), F.least(left_from(""), left_from("hub."))))
        .select(F.least("key", "hub.key").alias("a"), F.greatest("key", "hub.key").alias("b"))
        .distinct()
    )
    to_hub = materialize(to_hub, "hub_pairs")
    links = materialize(similar_pairs(docs, to_hub, summary, words_per_ngram, percent), "hub_links")
    groups = components(links)

    placed = met.join(groups, met["key"] == groups["node"], "left").select(
        "ngram", "key", "size", "at", F.coalesce("component", "key").alias("group")
    )
    open_ngrams = (
        placed.groupBy("ngram").agg(F.min("group").alias("one"), F.max("group").alias("other")).filter("one != other")
    )
    folded = [reduce(Column.bitwiseXOR, map(F.col, SIGNATURE[i::4])).alias(name) for i, name in enumerate(FOLDED)]
    placed = placed.join(open_ngrams.select("ngram"), "ngram", "left_semi").join(summary.select("key", *folded), "key")
    placed = materialize(placed, "open")
    a, b = (placed.select("ngram", *(F.col(c).alias(f"{x}_{c}") for c in placed.columns if c != "ngram")) for x in "ab")
    shared_at_most = F.least(
        left_from("a_"), left_from("b_"), F.floor((F.col("a_size") + F.col("b_size") - bits_apart(FOLDED)) / 2)
    )
    across = (
        a.withColumnRenamed("ngram", "a_ngram")
        .join(
            b,
            (F.col("a_ngram") == F.col("ngram"))
            & (F.col("a_key") < F.col("b_key"))
            & (F.col("a_group") != F.col("b_group"))
            & may_link(percent, F.col("a_size"), F.col("b_size"), shared_at_most),
        )
        .select(F.col("a_key").alias("a"), F.col("b_key").alias("b"))
        .distinct()
        .join(to_hub, ["a", "b"], "left_anti")
    )
    more = similar_pairs(docs, across, summary, words_per_ngram, percent)
    groups = components(links.unionByName(more))

    return (
        summary.join(classes, ["size", "f1", "f2"], "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select(F.col("key").alias(key), F.col("size").alias("n_ngrams"), F.coalesce("component", "first", "key").alias("group"))
    )
