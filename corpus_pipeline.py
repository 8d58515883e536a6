"""From raw documents to packed training sequences.

Each stage takes what the one before kept and returns documents with the same columns; the
last returns the pieces of the training sequences.  ``run`` writes every stage's result and
reads it back, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import jaccard_join, language, packing, repeats
from crashlens.session import materialize

# The tokenizer file's id for the end of a text.
END_OF_TEXT = 50256
# A document whose most probable language is less certain than this has no clear language.
CLEAR_LANGUAGE = 0.5


def with_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or a clear language; fill in missing language labels.

    If no document has a label, there is no language to learn, and all documents with letters stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model, lang="_predicted", score="_certainty")
    found = found.filter((F.col("_predicted") != language.UNKNOWN) & (F.col("_certainty") >= CLEAR_LANGUAGE))
    return found.withColumn("lang", F.coalesce("lang", "_predicted")).select(docs.columns)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """Keep one row of each key and text; texts are only compared if a key occurs twice."""
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return materialize(docs.dropDuplicates(["doc_id", "text"]), "documents")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 0.8 of its five-word sequences."""
    docs = without_repeated_rows(docs)
    groups = jaccard_join.similar_groups(docs, words_per_ngram=5, percent=80)
    return docs.join(groups.filter("doc_id = group").select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds; drop documents left empty."""
    found = repeats.remove_repeats(docs, out="_cleaned").filter("_cleaned.n_words > _cleaned.n_removed")
    text = F.when(F.col("_cleaned.n_removed") > 0, F.col("_cleaned.kept")).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, tokenizer, end_id=END_OF_TEXT)


STAGES = [
    ("language", with_clear_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of one data folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
