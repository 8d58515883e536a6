"""Frequent phrases whose words belong together, by set-oriented relational mining.

The occurrences of all words are one relation, sorted by text, piece and position.  In each
step, occurrences of phrases at adjacent positions of one piece join into phrases one word
longer, which are grouped and counted.  Before the next step, a semi-join with the frequent
groups removes all other occurrences: a phrase can only be frequent if both phrases that it
is made of are.

The relation is written after every step, as lists of word ids with a gap (0) wherever a
piece ends or an occurrence was removed.  So ``length`` ids in a row without a gap are one
occurrence of a phrase that is still in question, and joining adjacent positions is a
comparison of neighbours.  The semi-join tests one bit per phrase of a table of fixed size.
Two phrases can share a bit; then some rare phrases are counted in vain and dropped by their
count, which is always exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.tokens import runs
from crashlens.llm.wordhash import LOWER, Words, binary_column, limit_batches, mix, text_slices
from crashlens.llm.written import written

PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATOR = PIECE_END.copy()
SEPARATOR[[0x20, 0x09]] = True

NO_LANGUAGE = "und"
# The relation is stored in rows of about so many ids.
ROW_IDS = 512
# The table of frequent phrases has between 2**13 and 2**28 bits (32 MB), 32 for each phrase if possible.
TABLE_BITS = (13, 28)
BITS_PER_PHRASE = 32


def word_ids(words: Words, languages: np.ndarray) -> np.ndarray:
    """An id above 0 for each word of each language."""
    language = np.repeat(languages.view(np.uint64), np.diff(words.offsets))
    return (mix(words.hashes(lower=True) ^ mix(language)) >> np.uint64(1)).view(np.int64) | 1


def phrase_hashes(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` ids from each position."""
    hashes = np.zeros(len(at), np.uint64)
    for i in range(length):
        hashes = mix(hashes ^ ids[at + i].view(np.uint64))
    return hashes


def tally(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different hash occurs first, and how often it occurs."""
    which, different = pd.factorize(hashes)
    first = np.empty(len(different), np.int64)
    first[which[::-1]] = np.arange(len(which))[::-1]
    return first, np.bincount(which, minlength=len(different))


def occurrences(ids: np.ndarray, length: int) -> np.ndarray:
    """Positions from which ``length`` ids follow without a gap."""
    gaps = np.append(0, np.cumsum(ids == 0))
    at = np.arange(max(0, len(ids) - length + 1))
    return at[gaps[at + length] == gaps[at]]


def neighbours(ids: np.ndarray, at: np.ndarray, length: int) -> pa.Array:
    """The ids of the occurrences at ``at`` that have an adjacent one, in rows that end with a gap."""
    first = np.flatnonzero(np.append(True, np.diff(at) != 1)[: len(at)])
    count = np.diff(np.append(first, len(at)))
    first, count = at[first[count > 1]], count[count > 1] + length
    kept = ids[np.minimum(runs(first, count), len(ids) - 1)]
    ends = np.cumsum(count)
    kept[ends - 1] = 0
    cuts = ends[np.searchsorted(ends, np.arange(ROW_IDS, len(kept), ROW_IDS))]
    offsets = np.unique(np.concatenate([[0], cuts, ends[-1:]]))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(kept))


class BitTable:
    """Tells which phrases may be frequent, by one bit of a packed table for each hash."""

    def __init__(self, frequent: DataFrame, length: int) -> None:
        """``frequent`` has the columns item_1 to item_``length``."""
        wanted = (frequent.count() * BITS_PER_PHRASE).bit_length()
        power = min(max(wanted, TABLE_BITS[0]), TABLE_BITS[1])
        self.shift = shift = np.uint64(64 - power)

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = np.column_stack([batch[f"item_{i + 1}"].to_numpy() for i in range(length)]).ravel()
                bits = phrase_hashes(ids, np.arange(0, len(ids), length), length) >> shift
                masks = np.uint64(1) << (bits & np.uint64(63))
                columns = [pa.array((x).astype(np.int64)) for x in (bits >> np.uint64(6), masks)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "mask"])

        words = frequent.mapInArrow(places, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask"))
        words = words.toArrow()
        table = np.zeros(1 << (power - 6), np.int64)
        table[words["word"].to_numpy()] = words["mask"].to_numpy()
        self.bytes = table.view(np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bits = hashes >> self.shift
        return (self.bytes[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_words(docs: DataFrame) -> DataFrame:
    """item_1, lang, word, n for every word of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                words = texts.words(SEPARATOR)
                languages = batch["language"].slice(texts.first, len(texts.offsets) - 1).to_numpy()
                ids = word_ids(words, languages)
                first, n = tally(ids)
                starts, lengths = words.starts[first], words.ends[first] - words.starts[first]
                names = binary_column(LOWER[texts.data[runs(starts, lengths)]], np.append(0, np.cumsum(lengths)))
                text = np.searchsorted(words.offsets, first, "right") - 1 + texts.first
                columns = [pa.array(ids[first]), batch["lang"].take(pa.array(text)), names.cast(pa.string()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["item_1", "lang", "word", "n"])

    found = docs.mapInArrow(count, "item_1 long, lang string, word string, n long")
    return found.groupBy("item_1", "lang", "word").agg(F.sum("n").alias("n"))


def word_relation(docs: DataFrame, frequent: BitTable) -> DataFrame:
    """ids: all occurrences of frequent words, by text, piece and position."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                words = texts.words(SEPARATOR)
                languages = batch["language"].slice(texts.first, len(texts.offsets) - 1).to_numpy()
                ids = word_ids(words, languages)
                ids[~frequent.has(phrase_hashes(ids, np.arange(len(ids)), 1))] = 0
                # A gap goes in front of each word that begins a piece or a text.
                pieces = np.cumsum(PIECE_END[texts.data])[words.starts]
                begins = np.append(True, np.diff(pieces) > 0)[: len(ids)]
                begins[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
                spaced = np.zeros(len(ids) + int(begins.sum()) + 1, np.int64)
                spaced[np.arange(len(ids)) + np.cumsum(begins)] = ids
                yield pa.RecordBatch.from_arrays([neighbours(spaced, np.flatnonzero(spaced), 1)], ["ids"])

    return docs.mapInArrow(find, "ids array<long>")


def count_phrases(relation: DataFrame, length: int) -> DataFrame:
    """item_1 .. item_``length``, n: adjacent occurrences joined, grouped and counted."""
    items = [f"item_{i + 1}" for i in range(length)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy()
            at = occurrences(ids, length)
            first, n = tally(phrase_hashes(ids, at, length))
            columns = [pa.array(ids[at[first] + i]) for i in range(length)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], [*items, "n"])

    found = relation.mapInArrow(count, "".join(f"{item} long, " for item in items) + "n long")
    return found.groupBy(*items).agg(F.sum("n").alias("n"))


def semi_join(relation: DataFrame, frequent: BitTable, length: int) -> DataFrame:
    """The relation without occurrences of phrases that are not frequent."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy()
            at = occurrences(ids, length)
            at = at[frequent.has(phrase_hashes(ids, at, length))]
            yield pa.RecordBatch.from_arrays([neighbours(ids, at, length)], ["ids"])

    return relation.mapInArrow(keep, "ids array<long>")


def scored(phrases: DataFrame) -> DataFrame:
    """items, a, l, r, score of all phrases of two words or more, each at its weakest cut."""
    cuts = phrases.filter("size(items) > 1").withColumn("cut", F.explode(F.expr("sequence(1, size(items) - 1)")))
    first = phrases.select(F.col("items").alias("first"), F.col("n").alias("l"))
    rest = phrases.select(F.col("items").alias("rest"), F.col("n").alias("r"))
    # Decimals, as the product may pass 64 bits.
    score = F.expr("2000000 * CAST(n AS DECIMAL(20, 0)) div (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    return (
        cuts.withColumns({"first": F.expr("slice(items, 1, cut)"), "rest": F.expr("slice(items, cut + 1, size(items))")})
        .join(first, "first")
        .join(rest, "rest")
        .groupBy("items", F.col("n").alias("a"))
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("items", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def collocations(
    df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = 4,
    min_count: int = 30,
    absorbed: int = 80,
    top: int = 2000,
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: each language's phrases that hold together best.

    Words are lower-cased (A to Z only) and separated by spaces and tabs; a phrase of two to
    ``longest`` words lies within a piece between punctuation marks or line ends.  ``a`` counts
    its occurrences, ``min_count`` at least, and ``n`` all words of the language.  Cut in two,
    its parts occur ``l`` and ``r`` times; the score is 2,000,000 a / (l + r), rounded down, at
    the cut where it is lowest, the first of equal ones.  A phrase is left out if one that
    contains it occurs at least ``absorbed`` per cent as often.

    The ``top`` phrases by score, then ``a``, then the phrase itself are returned.  A null text
    has no words; a null language counts as ``und``.  Repeated rows count each time.  Other
    columns are not read.
    """
    limit_batches(df.sparkSession)
    language = F.coalesce(F.col(lang), F.lit(NO_LANGUAGE))
    docs = df.select(F.col(text).alias("text"), language.alias("lang"), F.xxhash64(language).alias("language"))

    words = written(count_words(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.filter(F.col("n") >= min_count)
    phrases = frequent.select(F.array("item_1").alias("items"), "n")
    relation = word_relation(docs, BitTable(frequent, 1))
    for length in range(2, longest + 1):
        relation = written(relation, f"occurrences_{length - 1}")
        found = written(count_phrases(relation, length).filter(F.col("n") >= min_count), f"phrases_{length}")
        phrases = phrases.unionByName(found.select(F.array(*found.columns[:-1]).alias("items"), "n"))
        if length < longest:
            relation = semi_join(relation, BitTable(found, length), length)

    # Of all longer phrases around one, those with one word more are the most frequent.
    inner = F.expr("explode(array(slice(items, 1, size(items) - 1), slice(items, 2, size(items) - 1)))")
    around = phrases.filter("size(items) > 2").select(inner.alias("items"), "n").groupBy("items").agg(F.max("n").alias("around"))
    held = F.coalesce(F.col("around"), F.lit(0)).cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * absorbed
    chosen = scored(phrases).join(around, "items", "left").filter(held).drop("around")

    named = chosen.select("*", F.posexplode("items").alias("place", "item_1")).join(frequent.drop("n"), "item_1")
    in_order = F.array_sort(F.collect_list(F.struct("place", "word")))
    named = named.groupBy("lang", *chosen.columns).agg(F.array_join(in_order["word"], " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        named.withColumn("rank", F.row_number().over(order).cast("long"))
        .filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), F.col("score").cast("long").alias("score"))
    )
