"""Encoding, packing and token files against the public tokenizer libraries."""

import base64
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from crashlens.llm import bpe, packing, token_files
from crashlens.session import run_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for the tests: white space of all kinds, special tokens as text, very long words.
TEXTS = [
    "Plain words, and a few more.\nA new line  and two spaces.",
    "",
    None,
    " leading",
    "trailing ",
    "tab\tand\r\nline ends\n\n\nthree",
    "don't we're I'll 'tis 12 345.67 <|endoftext|>",
    "wide space 　 and   more lines",
    "a\x00b \x1c c",
    "żółć 漢字かな 🙂🙃 naïve",
    "ab" * 30_000,
    "z" * 20_000 + " " * 3_000 + "!" * 5_000,
    "the cat sat on the mat. " * 2_000,
    "Plain words, and a few more.\nA new line  and two spaces.",
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i * 3, text, "kept", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, part int").repartition(4)


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return {i * 3: tokenizer.encode(x or "", add_special_tokens=False).ids for i, x in enumerate(TEXTS)}


def test_byte_pairs_equal_the_library_and_decode_to_the_text(texts):
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(texts, RANKS), RANKS).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = row["text"] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["decoded"] == text.encode()
        assert row["key"] == "kept"


def test_another_pattern_is_applied_to_whole_texts(spark):
    df = spark.createDataFrame([("ab ab  ab",)], "text string")
    ids = bpe.encode(df, RANKS, pattern=r"\s*\S+").first()["token_ids"]
    assert bpe.decode(spark.createDataFrame([(ids,)], "token_ids binary"), RANKS).first()["decoded"] == b"ab ab  ab"


def test_packing_places_every_id_once_and_fills_all_sequences_but_the_last(texts, expected):
    size = 64
    pieces = packing.pack(texts, TOKENIZER, end_id=1, sequence_tokens=size).collect()
    sequences: dict[int, list] = {}
    documents: dict[int, list] = {}
    for piece in pieces:
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
        documents.setdefault(piece["doc_id"], []).append(piece)
    assert set(documents) == set(expected)
    for doc_id, own in documents.items():
        own.sort(key=lambda x: x["start"])
        assert np.frombuffer(b"".join(x["ids"] for x in own), "<u4").tolist() == [*expected[doc_id], 1]
        assert {x["doc_tokens"] for x in own} == {len(expected[doc_id]) + 1}
    for number, spans in sequences.items():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == size or number == max(sequences)
    assert sorted(sequences) == list(range(len(sequences)))


def test_token_files_keep_key_order_and_allow_any_read(spark, texts, expected):
    folder = run_dir(spark, "tokens")
    index = token_files.write_token_files(texts, folder, TOKENIZER, end_id=0)
    start = 0
    for row in token_files.token_spans(index, folder).orderBy("doc_id").collect():
        own = [*expected[row["doc_id"]], 0]
        assert (row["start"], row["n_tokens"]) == (start, len(own))
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(own, "<u4").tobytes())
        start += len(own)
    some = token_files.read_token_files(index.filter("key in (6, 30)").orderBy("length"), folder).collect()
    assert {x["key"]: np.frombuffer(x["ids"], "<u4").tolist() for x in some} == {k: [*expected[k], 0] for k in (6, 30)}


def test_null_and_repeated_keys_keep_their_records(spark):
    rows = [(None, "no key"), (3, "three"), (None, None), (3, "three again"), (-4, "below")]
    folder = run_dir(spark, "null_keys")
    data = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = token_files.token_spans(token_files.write_token_files(data, folder, TOKENIZER, end_id=0), folder).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [tokenizer.decode(np.frombuffer(x["ids"], "<u4")[:-1].tolist()) for x in found]
    assert [x["doc_id"] for x in found] == [None, None, -4, 3, 3]
    assert sorted(zip(map(str, (x["doc_id"] for x in found)), texts, strict=True)) == sorted((str(k), x or "") for k, x in rows)


def test_a_damaged_record_is_an_error():
    data = bytearray(token_files.record(5, np.array([1, 70_000], np.uint32)))
    key, ids = token_files.parse(bytes(data))
    assert (key, ids.tolist()) == (5, [1, 70_000])
    for place in (0, 9, 14, len(data) - 1):
        broken = data.copy()
        broken[place] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            token_files.parse(bytes(broken))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(empty, RANKS), RANKS).count() == 0
    assert packing.pack(empty, TOKENIZER, end_id=1).count() == 0
    folder = run_dir(spark, "no_tokens")
    assert token_files.token_spans(token_files.write_token_files(empty, folder, TOKENIZER, 0), folder).count() == 0
