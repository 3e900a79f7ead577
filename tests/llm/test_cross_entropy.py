import math
import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logtally.llm import queries
from logtally.llm.corpus import read_table
from logtally.llm.cross_entropy import score_documents, train_models
from logtally.operators.sizing import BROADCAST_BYTES
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text

DISCOUNT = 0.7


def tokenize(text, vocabulary):
    tokens = (
        word if word in vocabulary else "unknown"
        for word in (text or "").encode().split()
    )
    return ("start", *tokens, "end")


def build_reference_model(corpus, vocabulary, order):
    """Return a function that computes P(word | context) by recursive interpolation."""
    counts = Counter()
    context_totals = Counter()
    discounted_totals = Counter()
    for tokens in (tokenize(text, vocabulary) for _, text in corpus):
        for n in range(1, order + 1):
            counts.update(tokens[i : i + n] for i in range(n == 1, len(tokens) - n + 1))
    discounted = Counter(
        {ngram: count - DISCOUNT for ngram, count in counts.items() if count >= 2}
    )
    for ngram, n in counts.items():
        context_totals[ngram[:-1]] += n
        discounted_totals[ngram[:-1]] += discounted[ngram]

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (context_totals[()] + len(vocabulary) + 2)
        total = max(context_totals[ngram[:-1]], 1)
        return discounted[ngram] / total + (
            1 - discounted_totals[ngram[:-1]] / total
        ) * probability(ngram[1:])

    next_word_probs = (
        probability((b"w1", b"w1", w)[-order:]) for w in (*vocabulary, "unknown", "end")
    )
    assert sum(next_word_probs) == pytest.approx(1)
    return probability


@pytest.mark.parametrize(
    "session, order, broadcast_grams",
    [("spark", 1, 1000), ("tight_spark", 2, 0), ("spark", 3, 50)],
)
def test_cross_entropies_match_reference_models(
    request, session, order, broadcast_grams
):
    spark = request.getfixturevalue(session)
    rng = random.Random(order)
    target = [(n, generate_text(rng, 40, vocabulary=30)) for n in range(20)]
    docs = target[:5] + [
        (n, generate_text(rng, 40, vocabulary=90)) for n in range(20, 60)
    ]
    docs += EDGE_CASE_DOCUMENTS
    models = train_models(
        create_documents_df(spark, target),
        create_documents_df(spark, docs),
        order=order,
    )
    word_counts = Counter(word for _, text in target for word in text.encode().split())
    vocabulary = {word for word, n in word_counts.items() if n >= 2}
    assert set(models.vocabulary) == vocabulary

    ref_models = [
        build_reference_model(corpus, vocabulary, order) for corpus in (target, docs)
    ]
    scored_rows = score_documents(
        create_documents_df(spark, docs), models, broadcast_grams
    ).collect()
    actual = {(row.doc_id, row.n_tokens): row[2:] for row in scored_rows}
    assert len(scored_rows) == len(docs)
    for doc_id, text in docs:
        tokens = tokenize(text, vocabulary)
        ngrams = [tokens[max(i + 1 - order, 0) : i + 1] for i in range(1, len(tokens))]
        target_ce, general_ce = (
            -sum(math.log2(model(g)) for g in ngrams) / len(ngrams)
            for model in ref_models
        )
        assert actual[doc_id, len(ngrams)] == pytest.approx(
            (target_ce, general_ce, target_ce - general_ce), abs=1e-5
        )


@pytest.mark.parametrize("order, broadcast_limit", [(2, 32 << 20), (3, 2000)])
def test_large_target_vocabulary_includes_every_word_seen_twice(
    spark, order, broadcast_limit
):
    session = spark.newSession()
    rng = random.Random(order)
    session.conf.set(BROADCAST_BYTES, broadcast_limit)
    # Words written by multiple tasks get sparse IDs, which require more than one key column.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rare_word_docs = [
        (n, " ".join(f"r{n}x{i}" for i in range(1000))) for n in range(210)
    ]
    target = rare_word_docs * 2 + [
        (n, generate_text(rng, 400, vocabulary=30)) for n in range(210, 220)
    ]
    docs = (
        rare_word_docs[::7]
        + target[-3:]
        + [(300, "w1 r0x0 r0x1 unseen r209x999 w2"), (301, None)]
    )
    models = train_models(
        create_documents_df(session, target),
        create_documents_df(session, docs),
        order=order,
    )
    word_counts = Counter(word for _, text in target for word in text.encode().split())
    vocabulary = {word for word, n in word_counts.items() if n >= 2}
    assert len(models.vocabulary) == len(vocabulary) > 210_000
    assert set(models.vocabulary) == vocabulary

    ref_models = [
        build_reference_model(corpus, vocabulary, order) for corpus in (target, docs)
    ]
    scored_rows = score_documents(create_documents_df(session, docs), models).collect()
    actual = {row.doc_id: row[2:] for row in scored_rows}
    assert len(scored_rows) == len(docs)
    for doc_id, text in docs:
        tokens = tokenize(text, vocabulary)
        ngrams = [tokens[max(i + 1 - order, 0) : i + 1] for i in range(1, len(tokens))]
        target_ce, general_ce = (
            -sum(math.log2(model(g)) for g in ngrams) / len(ngrams)
            for model in ref_models
        )
        assert actual[doc_id] == pytest.approx(
            (target_ce, general_ce, target_ce - general_ce), abs=1e-5
        )


def test_join_and_broadcast_scores_match_for_heavily_duplicated_text(
    spark, tight_spark
):
    rng = random.Random(4)
    target = [(n, generate_text(rng, 40, vocabulary=30)) for n in range(20)]
    docs = target + [(n, target[0][1]) for n in range(20, 520)]
    models = train_models(
        create_documents_df(spark, target), create_documents_df(spark, target[:10])
    )
    join_scores = score_documents(
        create_documents_df(tight_spark, docs), models, broadcast_grams=0
    ).collect()
    assert len(join_scores) == len(docs)
    assert sorted(join_scores) == sorted(
        score_documents(create_documents_df(spark, docs), models).collect()
    )


def test_training_and_scoring_clean_up_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    rng = random.Random(5)
    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    docs_df = create_documents_df(
        spark, [(n, generate_text(rng, 40)) for n in range(50)]
    )
    scores_df = score_documents(
        docs_df, train_models(docs_df, docs_df), broadcast_grams=10
    )
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert scores_df.count() == 50
    assert spark.conf.getAll == initial_conf


def test_models_trained_on_empty_corpora_have_equal_cross_entropy(spark):
    empty_df = create_documents_df(spark, [])
    models = train_models(empty_df, empty_df)
    assert score_documents(
        create_documents_df(spark, [(1, "a b")]), models
    ).collect() == [(1, 3, 1, 1, 0)]
    assert score_documents(empty_df, models).isEmpty()


def test_low_quality_sample_documents_score_worse(spark, usual_archive):
    scores_df = queries.cross_entropy_scores(spark, usual_archive)
    labelled_df = scores_df.join(
        read_table(spark, usual_archive, "labels"), "doc_id", "left"
    )
    medians = dict(labelled_df.groupBy("quality").agg(F.median("score")).collect())
    assert medians[0] > max(medians[1], medians[None])
