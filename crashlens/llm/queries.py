"""Jobs over one data folder: each applies an operator to a whole table.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    backoff,
    bpe,
    collocations,
    inner_products,
    jaccard_join,
    language,
    main_text,
    neighbours,
    packing,
    repeats,
    token_files,
    url_rules,
    vector_codes,
)
from crashlens.session import materialize, run_dir

# Hosts and beginnings of paths with their verdicts, in SQL that Spark and other engines read.
URL_RULES_SQL = """
    SELECT * FROM (VALUES
        ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    ) AS listed(host, path, verdict)
"""

URL_VERDICTS_SQL = f"""
    WITH parts AS (
        SELECT page_id, coalesce(translate(regexp_extract(url, '://([^/?#]*)', 1), '{string.ascii_uppercase}',
                                           '{string.ascii_lowercase}'), '') AS host,
               coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    ), fitting AS (
        SELECT page_id, arg_max(listed.host || listed.path, length(listed.host || listed.path)) AS rule,
               arg_max(verdict, length(listed.host || listed.path)) AS verdict
        FROM parts JOIN ({URL_RULES_SQL}) AS listed
          ON (parts.host = listed.host OR suffix(parts.host, '.' || listed.host)) AND prefix(parts.path, listed.path)
        GROUP BY page_id
    )
    SELECT parts.*, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN fitting USING (page_id)
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by ranked byte pairs and decode it again: digests of ids and bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, each closed by id 1, into training sequences of 2048 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents, each closed by id 0, as token files in key order and read them back."""
    folder = run_dir(spark, "token_files")
    documents = table(spark, data_dir, "documents")
    index = token_files.write_token_files(documents, folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.token_spans(index, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 50 words that an earlier document holds too."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents")).select("doc_id", "cleaned.*")
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from a model fitted on three quarters of the labels."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(documents.filter(~held_out))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = main_text.extract(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word sequences have a Jaccard similarity of 0.9 or more."""
    groups = jaccard_join.similar_groups(table(spark, data_dir, "documents"), words_per_ngram=3, percent=90)
    return groups.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("group").alias("component_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings found for every hundredth one."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth embedding, in steps of 1/256."""
    embeddings = table(spark, data_dir, "embeddings")
    # A non-finite component has no integer, so its vector takes no part.
    steps = F.transform(
        "embedding",
        lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(F.lit(256.0) * x.cast("double"))),
    )
    rows = embeddings.select("vec_id", steps.alias("vector"))
    return inner_products.largest_products(rows, F.col("vec_id") % 50 == 0, k=5)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much every document reads like the rest of the corpus."""
    return backoff.scores(table(spark, data_dir, "documents"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two to four words that hold together best."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the listed hosts and paths block or allow each web page; unlisted ones are allowed."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge(pages, spark.sql(URL_RULES_SQL)).select("page_id", "host", "path", "rule", "verdict")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four codebook indexes, with its error, that of its label, and a digest of the codebooks."""
    found = vector_codes.compress(table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    numbers = ",".join(str(x) for entries in found.codebooks for x in entries.ravel().tolist())
    codes = materialize(found.rows, "codes")
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, codes["label"].eqNullSafe(errors["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )
