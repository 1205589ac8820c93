"""Operators that learn from the documents, by their accuracy on held-out ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelens.llm import classifier, language, queries


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf001).join(truth, "doc_id").where("held_out AND lang_pred != 'und'")
    assert rows.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert rows.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_texts(odd_docs, no_docs):
    models = language.train_language_models(odd_docs)
    rows = language.identify_languages(odd_docs, models).collect()
    assert len(rows) == odd_docs.count()
    assert all((r.lang_pred, r.score, r.accepted) == ("und", 0, False) for r in rows if r.doc_id in (3, 4, 5))
    assert all(r.lang_pred != "und" and 0 <= r.score <= 1 for r in rows if r.doc_id not in (3, 4, 5))
    assert language.train_language_models(no_docs) is None
    assert {r.lang_pred for r in language.identify_languages(odd_docs, None).collect()} == {"und"}


def test_rare_languages_are_learned(spark, monkeypatch):
    # Made-up texts: one document of 2,001 is in a second language.
    rows = [(i, "the end of the long road", "en") for i in range(2000)] + [(2000, "mae hi yn bwrw glaw yng nghymru", "cy")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    models = language.train_language_models(docs)
    assert models.languages == ["cy", "en"]
    found = language.identify_languages(docs.where("doc_id >= 1999"), models).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1999: "en", 2000: "cy"}
    monkeypatch.setattr(language, "TABLE_LANGUAGES", 1)
    apart = language.train_language_models(docs)
    assert len(apart.tables) == 2
    some = ["the", "glaw", "road", "ñandú"]
    assert apart.word_costs(some) == pytest.approx(models.word_costs(some), rel=1e-5)


def test_scores_grow_with_the_length_of_a_text(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    models = language.train_language_models(docs)
    texts = spark.createDataFrame([(1, "the "), (2, "the house and the road " * 50)], "doc_id bigint, text string")
    short, long = (r.score for r in language.identify_languages(texts, models).sort("doc_id").collect())
    assert 0 < short < long <= 1


def test_quality_of_odd_texts(spark, odd_docs, no_docs):
    stats = classifier.document_statistics(odd_docs)
    labels = spark.createDataFrame([(1, 1), (6, 0), (9, None), (99, 1)], "doc_id bigint, label int")
    for known in (labels, labels.limit(0)):
        model = classifier.train_quality_model(stats, known)
        scores = [r.score for r in model.score_statistics(stats).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert scores == [0.5] * len(scores)
    assert no_docs.where(model.score_column("text") > 0).count() == 0


def test_weights_are_those_of_ridge_regression(spark, sf0001):
    stats = classifier.document_statistics(spark.read.parquet(f"{sf0001}/documents.parquet")).repartition(40)
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = classifier.train_quality_model(stats, labels, penalty=0.1)
    rows = stats.join(labels, "doc_id").collect()
    x, y = model.features(np.array([r.stats for r in rows])), np.array([r.label for r in rows])
    # Least squares with a row for each penalised weight.
    extended = np.vstack([x, np.sqrt(0.1) * np.eye(x.shape[1])])
    expected = np.linalg.lstsq(extended, np.append(y, np.zeros(x.shape[1])))[0]
    assert model.weights == pytest.approx(expected, abs=1e-6)


def test_isotonic_curve_never_falls():
    points, values = classifier.isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([1.0, 0, 4, 9]), np.array([10.0, 10, 4, 10]))
    assert points.tolist() == [0.1, 0.2, 0.3, 0.4]
    assert values.tolist() == pytest.approx([1.5 / 21] * 2 + [13.5 / 15] * 2)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_pipeline_stages_take_odd_and_empty_documents(spark, sf0001, name, stage):
    rows = [(1, "some text here", "en", "a", 14), (2, None, None, None, None), (3, "", "en", "a", 0), (3, "", "en", "a", 0)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars int"
    for given in (rows, []):
        docs = spark.createDataFrame(given, schema)
        found = stage(spark, docs, sf0001)
        if name != "packing":
            assert found.columns == docs.columns
        assert (found.count() > 0) == bool(given)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_pipeline_stages_keep_other_columns(spark, sf0001, name, stage):
    # Made-up columns with names that the stages could use themselves.
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select(
        "*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in ("row_number", "lines", "row", "number", "copies")])
    found = stage(spark, docs, sf0001)
    assert found.columns == docs.columns and found.count() > 100
    assert found.where("row_number != concat('row_number', doc_id) OR lines != concat('lines', doc_id) OR copies != concat('copies', doc_id)").count() == 0


def test_one_row_of_each_group_stays(spark, sf0001):
    # Made-up texts: copies under one doc_id, without a doc_id, and under several.
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue", "grey")]
    ids = [(5, 0), (5, 0), (None, 1), (None, 1), (9, 2), (7, 2), (None, 2), (7, 3)]
    docs = spark.createDataFrame([(d, texts[t], "en", "a", 400) for d, t in ids], "doc_id bigint, text string, lang string, source string, n_chars int")
    found = [(r.doc_id, texts.index(r.text)) for r in corpus_pipeline.one_of_each_group(spark, docs, sf0001).collect()]
    assert sorted(found, key=lambda r: r[1]) == [(5, 0), (None, 1), (7, 2), (7, 3)]


def test_pipeline_on_a_whole_table(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001)
    assert rows.where("length > 1024 OR length * 4 != octet_length(tokens)").count() == 0
    assert rows.count() > 200
