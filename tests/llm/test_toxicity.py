import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm import queries
from logtally.llm.corpus import read_table
from logtally.llm.logistic import fit_logistic, sigmoid
from logtally.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# These insults are made up for the test.
INSULTS = ("grumpkin", "snörflewit", "blatherbag")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    docs = [(n, generate_text(rng, 60)) for n in range(300)]
    docs[::5] = [(n, f"{text} {rng.choice(INSULTS)}") for n, text in docs[::5]]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9005, 0),
        (0, 0),
        (777, 1),
    ]
    return docs + EDGE_CASE_DOCUMENTS, labels + edge_case_labels


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs, labels = corpus
    return train_toxicity(
        create_documents_df(spark, docs),
        table(spark, LABELS_SCHEMA, labels),
        max_per_class=100,
    )


def test_unseen_texts_are_classified_by_character_ngrams(spark, model):
    rng = random.Random(2)
    clean = [
        (n, generate_text(rng, 5 + 20 * n)) for n in range(30)
    ] + EDGE_CASE_DOCUMENTS
    toxic = [(100, f"{generate_text(rng, 40)} GRUMPKINS!"), (101, "you,Snörflewitted")]
    docs = create_documents_df(spark, clean + toxic)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df["doc_id", "text"].collect()) == sort_rows(clean)


def test_long_text_is_scored_without_truncation(spark, model):
    texts = [(1, "x " * 200_000 + "grumpkin"), (2, "x " * 200_000 + "pleasant")]
    scores = dict(
        create_documents_df(spark, texts).select("doc_id", model.score()).collect()
    )
    assert 0 < scores[2] < scores[1] < 1


def test_toxicity_throughout_long_text_is_not_diluted(spark, model):
    rng = random.Random(3)
    toxic_text = " ".join(f"{generate_text(rng, 60)} grumpkin" for _ in range(2000))
    docs = create_documents_df(
        spark, [(1, toxic_text), (2, generate_text(rng, 120_000))]
    )
    assert [row.doc_id for row in drop_toxic(docs, model).collect()] == [2]


def test_score_does_not_depend_on_chunk_boundaries(spark, model):
    boundary_offsets = range((1 << 17) - 12, (1 << 17) + 3)
    texts = [
        (offset, (" " * offset + "grumpkin").ljust(140_000))
        for offset in (0, *boundary_offsets)
    ]
    assert (
        create_documents_df(spark, texts).select(model.score()).distinct().count() == 1
    )


def test_training_does_not_depend_on_partitioning(tight_spark, corpus, model):
    docs, labels = (rows[::-1] for rows in corpus)
    docs = create_documents_df(tight_spark, docs).repartition(5)
    labels = table(tight_spark, LABELS_SCHEMA, labels)
    retrained_model = train_toxicity(docs, labels, max_per_class=100)
    assert (retrained_model.bias, list(retrained_model.weights)) == (
        model.bias,
        list(model.weights),
    )


@pytest.mark.parametrize("labels", [[], [(9004, 0)], [(9001, 0), (9002, 1), (9003, 0)]])
def test_uninformative_training_data_flags_no_documents(spark, labels):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    model = train_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
    assert drop_toxic(docs, model).count() == len(EDGE_CASE_DOCUMENTS)
    assert drop_toxic(create_documents_df(spark, []), model).isEmpty()


def test_logistic_regression_converges_to_near_zero_gradient():
    rng = np.random.default_rng(1)
    feature_mask = rng.random((700, 9)) < 0.4
    labels = rng.integers(0, 2, 700).astype(float)
    values = feature_mask * rng.random((700, 9))
    feature_scales = rng.normal(size=9)
    feature_indices = pa.array([np.flatnonzero(row) for row in feature_mask])
    feature_values = pa.array(
        [row[row_mask] for row, row_mask in zip(values, feature_mask)]
    )
    weights, bias = fit_logistic(
        feature_indices, feature_values, feature_scales, labels, penalty=2
    )
    dense_features = values * feature_scales
    residuals = sigmoid(dense_features @ weights + bias) - labels
    assert (
        np.abs([*(dense_features.T @ residuals + 2 * weights), residuals.sum()]).max()
        < 0.1
    )


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_held_out_sample_has_high_recall_and_low_false_positive_rate(
    spark, data_dir, sample
):
    archive_dir = str(data_dir / sample)
    scored_df = queries.toxicity_scores(spark, archive_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, archive_dir, "labels"), "doc_id")
    positive_rates = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
