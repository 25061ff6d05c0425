"""Ids against the sentencepiece library, and exact round trips."""

import os
import random

import pytest
import sentencepiece

from memberflow.llm.sentencepiece_codec import MODEL_FILE, Codec, PieceModel, decode_documents, encode_documents


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def test_ids_equal_the_library(library):
    rng = random.Random(7)
    codec = Codec(PieceModel.load())
    parts = ["a", " ", "\n", "é", "the", "ing", "1", "%", "&&&", "x" * 9, "中", "don't", ".,", "://", "\x00", "er", "▁", "<s>", "😀"]
    texts = ["".join(rng.choice([*parts, " " * rng.randint(1, 40)]) for _ in range(rng.randint(0, 14))) for _ in range(800)]
    texts += ["".join(rng.choices("abcdefghinorstéß", k=3000)), "a" * 5000, " " * 3000, "-" * 700 + ".," * 400]
    for text in texts:
        assert codec.encode(text).tolist() == library.encode(text), text[:50]
        assert codec.decode(library.encode(text)) == text.replace("▁", " ")


def test_ids_are_given_out_while_the_text_goes_on():
    codec = Codec(PieceModel.load())
    seen = []

    class Text(str):
        def __getitem__(self, key):
            seen.append(key.stop)
            return str.__getitem__(self, key)

    first = next(codec.viterbi(Text("nothing" * 1000)))
    assert first == codec.merged("nothing" * 3)[0] and max(seen) < 1000


def test_whole_table(spark, sf_small, library):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "text")
    docs = docs.toDF("doc_id", "text", "ids").union(spark.createDataFrame([(-1, None, ""), (-2, "", ""), (-2, "", "")], "doc_id long, text string, ids string"))
    rows = encode_documents(docs)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = rows.collect()
    assert len(got) == docs.count() and all(r.round_trip and r.n_tokens == len(r.ids) for r in got)
    assert all(r.ids == library.encode(texts[r.doc_id]) for r in got)
    assert {r.doc_id: r.text for r in decode_documents(rows).collect()} == texts
    assert encode_documents(docs.limit(0)).collect() == []
