"""The document pipeline as a whole, on made-up texts."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_documents import WORD

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_packs_what_the_stages_keep(spark, fresh_dir):
    rng = random.Random(6)
    words = "the of and that with have this from they which would there their about river stone winter garden".split()
    texts = {i: " ".join(rng.choices(words, k=120)) for i in range(30)}
    passage = " ".join(rng.choices(words, k=60))
    own = " ".join(rng.choices(words, k=150))
    odd = {50: texts[3], 51: texts[4] + " winter", 52: None, 53: "", 54: "1234 5678", 60: f"{own} {passage}", 61: f"{texts[9][::-1]} {passage}"}
    rows = [(i, x, "en" if i < 50 else None, "web", len(x or "")) for i, x in (texts | odd).items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{fresh_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, fresh_dir).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for piece in sorted(pieces, key=lambda x: (x.doc_id, x.start)):
        found[piece.doc_id] = found.get(piece.doc_id, b"") + bytes(piece.ids)
    decoded = {}
    for i, data in found.items():
        ids = [int.from_bytes(data[at : at + 4], "little") for at in range(0, len(data), 4)]
        assert ids[-1] == corpus_pipeline.END_OF_TEXT
        decoded[i] = tokenizer.decode(ids[:-1])
    assert {i: decoded[i] for i in texts} == texts
    assert decoded[60] == odd[60]
    assert WORD.findall(decoded[61]) == WORD.findall(texts[9][::-1])
    assert decoded.keys() == {*texts, 60, 61}


def test_pipeline_without_documents(spark, fresh_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{fresh_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, fresh_dir).count() == 0
