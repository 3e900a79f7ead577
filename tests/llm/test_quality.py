import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.llm import queries
from logtally.llm.corpus import read_table
from logtally.llm.quality import drop_low_quality, fit_log_ratios, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    generate_text,
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def signals_by_brute_force(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_base_signals_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "é#\u00a0", "\r\n", "<😀>\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + EDGE_CASE_DOCUMENTS
    phrase = "r1 r2 r3 r4 r5 r6 r7 r8 r9"
    filler_words = [f"x{n}" for n in range(42)]
    rows += [
        (200, " ".join([phrase, *filler_words, phrase])),
        (201, " ".join([phrase, *filler_words[1:], phrase])),
    ]
    docs = create_documents_df(spark, rows)
    scored_df = evaluate_quality(
        docs, fit_log_ratios(create_documents_df(spark, []), docs)
    )
    assert sort_rows(scored_df.drop("score", "kept").collect()) == sort_rows(
        (doc_id, *signals_by_brute_force(text or "")) for doc_id, text in rows
    )
    assert scored_df.filter("score != 0 OR kept = base_failed").isEmpty()


def test_documents_are_scored_and_filtered_by_mean_log_ratio(spark):
    rng = random.Random(2)
    high_quality = [(n, generate_text(rng, 80, vocabulary=12)) for n in range(90)]
    low_quality = [
        (n, generate_text(rng, 80, vocabulary=12).replace("w", "$$W"))
        for n in range(90, 100)
    ]

    def extract_ngrams(text):
        return [*words(text), *zip(words(text), words(text)[1:])]

    trusted_counts, raw_counts = (
        Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
        for rows in (high_quality[:40], high_quality + low_quality)
    )
    scale = trusted_counts.total() / raw_counts.total()
    docs = create_documents_df(spark, high_quality + low_quality)
    ratios = fit_log_ratios(create_documents_df(spark, high_quality[:40]), docs)
    scores = dict(evaluate_quality(docs, ratios)["doc_id", "score"].collect())
    for doc_id, text in high_quality + low_quality:
        log_ratios = [
            math.log((trusted_counts[g] + 10) / (raw_counts[g] * scale + 10))
            for g in extract_ngrams(text)
        ]
        assert scores[doc_id] == pytest.approx(sum(log_ratios) / len(log_ratios))
    filtered_df = drop_low_quality(docs, ratios)
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df["doc_id", "text"].collect()) == sort_rows(high_quality)


def test_empty_corpus_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert evaluate_quality(empty_df, fit_log_ratios(empty_df, empty_df)).isEmpty()


def test_held_out_sample_predictions_agree_with_labels(spark, usual_archive):
    docs = read_table(spark, usual_archive, "documents")
    labelled_df = docs.join(read_table(spark, usual_archive, "labels"), "doc_id")
    ratios = fit_log_ratios(labelled_df.filter("quality = 1 AND doc_id % 2 = 0"), docs)
    for scored_df in (
        evaluate_quality(docs, ratios),
        queries.quality_verdicts(spark, usual_archive),
    ):
        held_out_df = scored_df.filter("n_words >= 20").join(
            labelled_df.filter("doc_id % 2 = 1"), "doc_id"
        )
        pass_rates = dict(
            held_out_df.groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")))
            .collect()
        )
        assert pass_rates[1] > 0.9 and pass_rates[0] < 0.3
