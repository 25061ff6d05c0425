"""Language identification: odd rows, and accuracy on documents the model has not seen."""

import numpy as np

from memberflow.llm.language_id import fit_language_model, held_out_languages, identify_languages


def test_accuracy_on_unseen_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = held_out_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_column_names(spark):
    train = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    model = fit_language_model(train)
    assert model.languages == ("de", "en")
    assert np.allclose(np.exp(model.log_probabilities.astype(float)).sum(axis=0), 1, atol=1e-3)
    odd = [(1, None, 0), (2, "", 0), (3, "12 % !", 0), (4, "THE DOG", 0), (4, "THE DOG", 0), (5, "der und " * 200_000, 0), (None, "the", 0)]
    docs = spark.createDataFrame(odd, "doc_id long, text string, score int")
    got = [(r.doc_id, r.lang_pred) for r in identify_languages(docs, model).collect()]
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de"), (None, "en")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert held_out_languages(none).collect() == []
    some = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in held_out_languages(some).collect()] == ["und"]
