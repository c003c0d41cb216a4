import os
import random

import numpy as np
from pyspark.sql.functions import avg, col

from tallymart.llm import queries, toxicity
from tallymart.llm.ordinal import SparseMatrix, fit_ordinal
from tallymart.llm.toxicity import train_toxicity, with_toxicity
from tallymart.sources.tables import create_local_df, read_table
from tests.helpers import rows
from tests.llm.corpora import make_documents_df, generate_text, read_sample_rows

# Synthetic placeholders for insults of severity grades 0 to 3.
INSULTS = ["", "blorft", "grèzzle", "snarvok"]


def make_graded_corpus(spark, num_docs: int = 400):
    rng = random.Random(1)
    filler_words = generate_text(1, 60).split()
    texts = [
        " ".join([*rng.choices(filler_words, k=30), INSULTS[n % 4]])
        for n in range(num_docs)
    ]
    grades = [
        *((n, n % 4) for n in range(num_docs)),
        (None, 3),
        (0, None),
        (num_docs, 2),
        (1, 0),
    ]
    return make_documents_df(spark, texts), create_local_df(
        spark, grades, "doc_id long, grade int"
    )


def recall_by_language(scored_df) -> dict[str, float]:
    toxic_by_lang = scored_df.filter("grade > 0").groupBy("lang")
    return dict(rows(toxic_by_lang.agg(avg(col("toxic").cast("int")))))


def test_ordinal_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, 1.0, 0.0, 3.0])
    thresholds = np.array([1.0, 2.5, 4.0])
    dense = rng.random((8000, 4)) < 0.3
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseMatrix(*np.nonzero(dense), np.ones(dense.sum()), dense.shape)
    fitted = fit_ordinal(features, grades, penalty=0.5)
    np.testing.assert_allclose(
        np.concatenate(fitted), [*weights, *thresholds], atol=0.15
    )


def test_expected_severity_matches_grade_regardless_of_term_position(spark):
    model = train_toxicity(*make_graded_corpus(spark))
    assert {term.decode() for term in model.terms} == set(INSULTS[1:])
    texts = [f"{generate_text(2, 20_000)} ({insult.upper()})!" for insult in INSULTS]
    actual = rows(
        with_toxicity(make_documents_df(spark, texts), model),
        "doc_id",
        "severity",
        "toxic",
    )
    np.testing.assert_allclose([row[1] for row in actual], [0, 1, 2, 3], atol=0.2)
    assert [row[2] for row in actual] == [False, True, True, True]


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    sample_sizes = []

    def fit_spy(features, grades, *args, **kwargs):
        sample_sizes.append(len(grades))
        return fit_ordinal(features, grades, *args, **kwargs)

    monkeypatch.setattr(toxicity, "fit_ordinal", fit_spy)
    for limits in ({}, {"max_examples": 3}, {"max_bytes": 600}):
        train_toxicity(*make_graded_corpus(spark), **limits)
    assert sample_sizes == [400, 3, 2]


def test_model_classifies_held_out_documents(spark):
    input_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs_df = read_table(spark, input_dir, "documents")
    grades_df = read_table(spark, input_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    model = train_toxicity(
        docs_df, grades_df.filter("doc_id % 4 > 0"), escalate_at=(3, 10)
    )
    assert len(model.thresholds) == 3
    holdout_df = with_toxicity(
        docs_df.join(grades_df.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    positive_rates = dict(
        rows(holdout_df.groupBy("grade").agg(avg(col("toxic").cast("int"))))
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
    recalls = recall_by_language(holdout_df)
    assert len(recalls) == 4 and min(recalls.values()) >= 0.75


def test_recall_is_high_for_languages_with_few_labels(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    grades_df = read_table(spark, sample_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    model = train_toxicity(docs_df, grades_df, escalate_at=(3, 10))
    recalls = recall_by_language(
        with_toxicity(docs_df.join(grades_df, "doc_id"), model)
    )
    assert len(recalls) == 4 and min(recalls.values()) > 0.9


def test_query_scores_all_documents_and_agrees_with_labels(spark, sample_dir):
    predictions = dict(
        rows(queries.ordinal_toxicity(spark, sample_dir), "doc_id", "toxic")
    )
    assert sorted(predictions) == sorted(
        doc["doc_id"] for doc in read_sample_rows(sample_dir)
    )
    labels = read_sample_rows(sample_dir, "labels")
    assert (
        np.mean([predictions[label["doc_id"]] == label["toxic"] for label in labels])
        > 0.96
    )
