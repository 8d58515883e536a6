"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the 1- to 3-letter sequences of labelled texts per language, in hashed
columns.  The log-probabilities form one small matrix (columns x languages) that is sent to
every task; a text's score for a language is the sum of its n-grams' rows.  Case, digits,
punctuation and white space carry no weight: letters are lower-cased, everything else is
one blank.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.wordhash import limit_batches, mix, text_slices

COLUMNS = 1 << 16
LONGEST = 3
# Labelled texts used per language; more are thinned by a hash of the key.
TRAIN_ROWS = 20_000
# So many languages are learned at most, those with the most texts; it bounds what is broadcast to 100 MB.
LANGUAGES = 200
SMOOTHING = 0.1
UNKNOWN = "und"
BLANK = 0x20


@functools.cache
def letters() -> np.ndarray:
    """Each code point's lower-case letter, or the blank."""
    table = np.full(0x110000, BLANK, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, hashed columns, and the row (from the first) of each n-gram, slice by slice."""
    for texts in text_slices(column, 250_000):
        codes = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        # A code point starts at every byte that does not continue one.
        starts = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))[texts.offsets]
        codes = letters()[codes]
        row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != BLANK) | (codes[:-1] != BLANK) | (row[1:] != row[:-1])
        codes, row = codes[keep].astype(np.uint64), row[keep]
        found, rows = [], []
        value = np.zeros(len(codes), np.uint64)
        for n in range(1, LONGEST + 1):
            size = len(codes) - n + 1
            if size <= 0:
                break
            value = value[:size] * np.uint64(1 << 21) + codes[n - 1 :]
            whole = row[:size] == row[n - 1 :]
            if n == 1:
                whole &= codes != BLANK
            found.append(mix(value[whole] + np.uint64(n)) >> np.uint64(48))
            rows.append(row[:size][whole])
        if found:
            yield texts.first, np.concatenate(found).astype(np.int64), np.concatenate(rows)


@dataclass
class Model:
    """Log-probability of each hashed column in each language, and the languages' names."""

    languages: list[str]
    weights: np.ndarray  # COLUMNS x languages

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Most probable language and its probability; texts without letters are unknown."""
        total = np.zeros((len(column), len(self.languages)))
        seen = np.zeros(len(column), np.int64)
        for first, found, rows in features(column):
            n = int(rows[-1]) + 1 if len(rows) else 0
            n = int(rows.max()) + 1 if len(rows) else n
            seen[first : first + n] += np.bincount(rows, minlength=n)
            for i in range(len(self.languages)):
                total[first : first + n, i] += np.bincount(rows, self.weights[found, i], minlength=n)
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        best = total.argmax(1)
        share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        names = [self.languages[i] if n else UNKNOWN for i, n in zip(best.tolist(), seen.tolist(), strict=True)]
        return names, np.where(seen > 0, share, 0.0)


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """Learn from the rows with text and label, at most about ``TRAIN_ROWS`` per language.

    Of more than ``LANGUAGES`` labels, the most frequent are learned, so that mistyped ones cannot
    swell the model.
    The rows of a larger language are thinned by a hash of the key, so that the same rows
    are taken on every run.  Languages share one prior: how common a language is among the
    labels does not count.  Without labelled rows every text is unknown.
    """
    limit_batches(labelled.sparkSession)
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.filter("text is not null and lang is not null")
    largest = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(LANGUAGES)
    sizes = {x["lang"]: x["n"] for x in largest.collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, F.lit(min(1.0, TRAIN_ROWS / sizes[name]))).otherwise(share)
    sample = rows.filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), COLUMNS), np.int64)
        number = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            own = np.array([number[x] for x in batch["lang"].to_pylist()], np.int64)
            for first, found, row in features(batch["text"]):
                np.add.at(counts, (own[first + row], found), 1)
        language, column = np.nonzero(counts)
        columns = [pa.array(language), pa.array(column), pa.array(counts[language, column])]
        yield pa.RecordBatch.from_arrays(columns, ["language", "column", "n"])

    # At most COLUMNS rows per language come back, whatever the size of the input.
    table = (
        sample.select("text", "lang")
        .mapInArrow(count, "language long, column long, n long")
        .groupBy("language", "column")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.full((COLUMNS, len(languages)), SMOOTHING)
    counts[table["column"].to_numpy(int), table["language"].to_numpy(int)] += table["n"].to_numpy(float)
    return Model(languages, np.log(counts / counts.sum(0)))


def identify(df: DataFrame, model: Model, text: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its probability among the learned ones.

    All rows and columns stay; columns already named ``lang`` or ``score`` are replaced.  A
    text that is null or has no letter is ``und`` with score 0.
    """
    limit_batches(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            names, share = sent.value.predict(column)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(share)], ["lang", "score"])

    # Spark repeats a deterministic function in every filter on its result, each time in Python workers of its own.
    predict = predict.asNondeterministic()
    found = df.select("*", predict(F.col(text)).alias("_language"))
    return found.withColumns({lang: F.col("_language.lang"), score: F.col("_language.score")}).drop("_language")
