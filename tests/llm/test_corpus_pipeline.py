"""The whole pipeline on a small table; personal data in it is made up for the test."""

import os

from corpus_pipeline import STAGES, run
from memberflow.llm.decontamination import cut_words
from memberflow.llm.sentencepiece_codec import decode_documents


def test_words_are_cut_with_their_surroundings_kept():
    assert cut_words("Ä, one-two 3! four", [(1, 3)]) == "Ä,   3! four"
    assert cut_words("one two", [(0, 2)]) == " "


def test_each_stage_takes_effect(spark, workdir):
    item = " ".join(f"question{i}" for i in range(30))
    story = " ".join(f"the word{i} and" for i in range(80))
    rows = [(1, story, "en"), (2, story, "en"), (3, "12345 !!!", "en"), (4, None, None), (5, "before the text " + item + " after the text", "en"),
            (6, item.upper(), "en"), (7, "Please write to jane.doe@mail.example.com about the story", "en"),
            (8, "der Hund und die Katze schlafen in dem Haus", "de"), (8, "der Hund und die Katze schlafen in dem Haus", "de")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(workdir, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(workdir, "benchmark.parquet"))
    got = {r.doc_id: r.text for r in decode_documents(run(spark, workdir)).collect()}
    assert got == {1: story, 5: "before the text   after the text", 7: "Please write to [EMAIL] about the story", 8: rows[7][1]}
    stage = docs
    for _, function in STAGES[:-1]:
        stage = function(spark, stage, workdir)
        assert stage.columns == docs.columns
        assert function(spark, docs.limit(0), workdir).count() == 0
    assert all(r.n_chars == len(r.text) for r in stage.collect())
