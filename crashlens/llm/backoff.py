"""Stupid-backoff language-model scores of documents, from counts of the corpus itself.

A word after another scores the count of their pair over that of the first word; if no other
document has the pair, 0.4 times the word's own share of all words.  All counts leave out the
document that is scored, so text that nothing else resembles scores low and repeated text
scores high.

Documents are dealt to groups of about equal size.  Each group lists its different words and
pairs with their counts.  This table, partitioned by the hash of the n-gram, gives the count
in the whole corpus, which is joined back to the groups that hold the n-gram.  An n-gram moves
once per group, however many documents share it, and a missing count means that the n-gram
occurs nowhere else.  The scores are then summed per document.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tokens import unicode_spaces
from crashlens.llm.wordhash import TextSlice, Words, limit_batches, mix, text_slices
from crashlens.llm.written import written

BACKOFF = 0.4
# Text of one group of documents; a group's n-grams need about six times as much memory.
GROUP_BYTES = 8_000_000
# The n-grams are counted in so many rounds, each with its share of them, so that less is on disk at a time.
ROUNDS = 2


def words_of(texts: TextSlice) -> Words:
    """The maximal runs of characters that are not Unicode white space."""
    odd = unicode_spaces(texts.data)
    if len(odd):
        data = texts.data.copy()
        three = odd[data[odd] != 0xC2]
        data[np.concatenate([odd, odd + 1, three + 2])] = 0x20
        texts = TextSlice(texts.first, data, texts.offsets)
    return texts.words()


def ngrams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, of its pair with the word before it, and whether it is a document's first."""
    hashes = words.hashes()
    first = np.zeros(len(hashes), bool)
    first[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    pairs = hashes.copy()
    pairs[1:] = mix(mix(hashes[:-1]) + hashes[1:])
    return hashes, pairs, first


def borders(ordered: np.ndarray) -> np.ndarray:
    """Where each different value of a sorted array starts, and the array's end."""
    return np.append(np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]), len(ordered))


def group_counter(round_: int) -> Callable[[pa.Table], pa.Table]:
    """Lists a round's different words and pairs of a group of documents: ngram, group, n."""

    def count_group(table: pa.Table) -> pa.Table:
        found = []
        for texts in text_slices(table["text"]):
            hashes, pairs, first = ngrams(words_of(texts))
            found += [x[x % np.uint64(ROUNDS) == round_] for x in (hashes, pairs[~first])]
        hashes = np.concatenate(found)
        del found
        hashes.sort()
        starts = borders(hashes)
        group = np.full(len(starts) - 1, table["group"][0].as_py(), np.int32)
        return pa.table({"ngram": hashes[starts[:-1]].view(np.int64), "group": group, "n": np.diff(starts).astype(np.int32)})

    return count_group


def join_totals(table: pa.Table) -> pa.Table:
    """group, ngram, total: each group's n-grams that occur more than once in the corpus."""
    ngram = table["ngram"].to_numpy()
    order = np.argsort(ngram)
    starts = borders(ngram[order])
    total = np.add.reduceat(table["n"].to_numpy()[order], starts[:-1], dtype=np.int64)
    total = np.repeat(total, np.diff(starts))
    order, total = order[total > 1], total[total > 1]
    return pa.table({"group": table["group"].to_numpy()[order], "ngram": ngram[order], "total": total})


def in_other_documents(hashes: np.ndarray, document: np.ndarray, known: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs outside its own document."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    which, _ = pd.factorize(hashes ^ mix(document.astype(np.uint64)))
    own = np.bincount(which)[which]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, totals[at] - own, 0)


def score_group(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """key, n_words, part, shares: a document's log score, but for the size of the corpus in its ``shares``."""
    known = counts["ngram"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, totals = known[order], counts["total"].to_numpy()[order]
    columns = []
    for texts in text_slices(docs["text"]):
        words = words_of(texts)
        hashes, pairs, first = ngrams(words)
        n_words = np.diff(words.offsets)
        document = np.repeat(np.arange(len(n_words)), n_words)
        word = in_other_documents(hashes, document, known, totals)
        pair = in_other_documents(pairs, document, known, totals)
        seen = ~first & (pair > 0)
        before = np.append(1, word[:-1])[: len(word)]
        log = np.log(np.where(seen, pair / np.maximum(before, 1), np.where(first, 1, BACKOFF) * np.maximum(word, 1)))
        columns.append([np.bincount(document, x, len(n_words)) for x in (log, ~seen)] + [n_words])
    part, shares, n_words = (np.concatenate(x) for x in zip(*columns, strict=True))
    return pa.table({"key": docs["key"], "n_words": n_words, "part": part, "shares": shares})


def scores(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_words, log_score (sum over the words of the log score) and mean_log_score.

    Words are the maximal runs of characters other than Unicode white space, compared as they
    are.  A document's first word scores its share of all words.  Every row is a document of
    its own: repeated rows and copies under another key count for each other.  The key may be
    null or repeated.  Both scores are null if the document, or all others together, have no
    words; a null text has none.  Other columns of the input are left out.
    """
    limit_batches(df.sparkSession)
    docs = df.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    docs = docs.withColumn("group", F.pmod(F.xxhash64("key", "text"), F.lit(groups)).cast("int"))

    # As many parts as there are groups, so that they are no larger; ranges of hashes, as sorted rows compress better.
    part = F.shiftright(F.shiftrightunsigned("ngram", 33) * groups, 31)
    tables = []
    for i in range(ROUNDS):
        own = docs.select("text", "group").groupBy("group").applyInArrow(group_counter(i), "ngram long, group int, n int")
        tables.append(written(own.groupBy(part).applyInArrow(join_totals, "group int, ngram long, total long"), "ngrams"))
    counts = reduce(DataFrame.unionByName, tables)

    key_type = docs.schema["key"].dataType.simpleString()
    found = docs.groupBy("group").cogroup(counts.groupBy("group"))
    found = written(found.applyInArrow(score_group, f"key {key_type}, n_words long, part double, shares double"), "scores")
    others = F.lit(found.agg(F.sum("n_words")).first()[0]) - F.col("n_words")
    score = F.when((F.col("n_words") > 0) & (others > 0), F.col("part") - F.col("shares") * F.ln(others))
    return found.select(F.col("key").alias(key), "n_words", score.alias("log_score"), (score / F.col("n_words")).alias("mean_log_score"))
