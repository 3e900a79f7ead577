import random
import re

import pytest
from pyspark import TaskContext

from logtally.llm import phrase_index, queries, queries_sql
from logtally.llm.decontamination import measure_contamination, drop_contaminated
from logtally.llm.phrase_index import build_index, search
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    generate_text,
    table,
)
from tests.support import assert_matches_sql

ITEMS_SCHEMA = "item_id bigint, text string"


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def spans_by_brute_force(tokens, phrase, slop):
    def has_phrase(start, end):
        remaining = iter(tokens[start:end])
        return all(word in remaining for word in phrase)

    merged_spans = []
    for start in range(len(tokens)):
        for end in range(start + 1, min(start + len(phrase) + slop, len(tokens)) + 1):
            if (
                has_phrase(start, end)
                and not has_phrase(start + 1, end)
                and not has_phrase(start, end - 1)
            ):
                overlaps = merged_spans and start < merged_spans[-1][1]
                merged_spans.append((merged_spans.pop()[0] if overlaps else start, end))
    return merged_spans


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    docs = [(n, generate_text(rng, rng.randrange(40), vocabulary=7)) for n in range(60)]
    items = [(n, generate_text(rng, 1 + n % 5, vocabulary=9)) for n in range(30)]
    index_df = build_index(
        create_documents_df(spark, docs), str(tmp_path / "index"), shard_bytes=500
    )
    matches_df = search(
        index_df, table(spark, ITEMS_SCHEMA, items), slop=slop, block_bytes=700
    )
    assert index_df.count() > 6
    assert sort_rows(
        matches_df.select("document.doc_id", "item_id", "start", "end").collect()
    ) == sort_rows(
        (doc_id, str(item_id), *span)
        for doc_id, text in docs
        for item_id, phrase in items
        for span in spans_by_brute_force(words(text), words(phrase), slop)
    )


def test_items_are_tokenized_on_executors(spark, tmp_path, monkeypatch):
    index_df = build_index(
        create_documents_df(spark, [(1, "a0 b0 x b7 c7")]), str(tmp_path / "index")
    )
    items_df = table(
        spark, ITEMS_SCHEMA, [(n, f"a{n} b{n} c{n}") for n in range(8)] + [(8, None)]
    )

    def tokenize_on_executor(text):
        if TaskContext.get() is None:
            raise AssertionError("an item was split outside of a task")
        return text.split()

    monkeypatch.setattr(phrase_index, "words_of", tokenize_on_executor)
    matches_df = search(index_df, items_df, window=2, block_bytes=200).select(
        "item_id", "start", "end"
    )
    assert sort_rows(matches_df.collect()) == [("0", 0, 2), ("7", 3, 5)]


def test_small_benchmark_uses_single_pass_regardless_of_partition_count(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 23)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    index_df = build_index(
        create_documents_df(session, [(1, "a0 b0 x a5 b5")]), str(tmp_path / "index")
    )
    items_df = table(session, ITEMS_SCHEMA, [(n, f"a{n} b{n}") for n in range(6)])
    # Force every shuffle to use many partitions, even when only one is requested.
    original_repartition = type(items_df).repartition
    monkeypatch.setattr(
        type(items_df),
        "repartition",
        lambda df, _, *keys: original_repartition(df, 23, *keys),
    )
    matches_df = search(index_df, items_df, folder=str(tmp_path / "matches")).select(
        "item_id", "start", "end"
    )
    assert sort_rows(matches_df.collect()) == [("0", 0, 2), ("5", 3, 5)]
    assert len(list((tmp_path / "matches").iterdir())) == 1


def test_contamination_matches_brute_force_on_edge_cases(either_spark):
    rng = random.Random(1)
    long_item = generate_text(rng, 30).split()
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:25])),
        (9, "two texts"),
        (None, "has no ID"),
        (3, "SAME, row"),
        (4, None),
        (5, "?!"),
        (6, "İß\u00a0Éé"),
        (7, "long29999 text4"),
        (8, "la " * 12),
    ]
    docs = [
        (1, f"{generate_text(rng, 9)} {'; '.join(long_item[2:18]).upper()} x"),
        (2, " ".join(long_item[:9])),
        (3, " ".join(long_item[9:18])),
        (4, " ".join(long_item * 2)),
        (5, "la " * 500),
        *EDGE_CASE_DOCUMENTS,
    ]
    windows = [
        (item_id, item_tokens[start : start + 10])
        for item_id, text in items
        if (item_tokens := words(text))
        for start in range(max(len(item_tokens) - 9, 1))
    ]

    def compute_expected_report(tokens):
        matches = [
            (item_id, range(pos, pos + len(window)))
            for item_id, window in windows
            for pos, word in enumerate(tokens)
            if word == window[0] and tokens[pos : pos + len(window)] == window
        ]
        matched_item_ids = sorted(
            {str(item_id) for item_id, _ in matches if item_id is not None}
        )
        return (
            len(tokens),
            len({pos for _, span in matches for pos in span}),
            matched_item_ids,
        )

    expected = [
        (doc_id, *compute_expected_report(words(text))) for doc_id, text in docs
    ]
    docs_df = create_documents_df(either_spark, docs)
    items_df = table(either_spark, ITEMS_SCHEMA, items)
    assert sort_rows(measure_contamination(docs_df, items_df).collect()) == sort_rows(
        expected
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        doc for doc, (_, _, n_matched, _) in zip(docs, expected) if not n_matched
    )


def test_heavily_duplicated_rows_do_not_inflate_match_counts(tight_spark):
    docs_df = create_documents_df(
        tight_spark, [(1, "a quoted item here")] * 3000 + [(2, "clean")]
    )
    report_df = measure_contamination(
        docs_df, table(tight_spark, ITEMS_SCHEMA, [(7, "quoted item")])
    )
    assert sort_rows(report_df.collect()) == [(1, 4, 2, ["7"])] * 3000 + [(2, 1, 0, [])]


def test_empty_inputs_produce_no_matches(spark):
    blank_docs_df = create_documents_df(spark, [(1, None), (2, "...")])
    empty_items_df = table(spark, ITEMS_SCHEMA, [])
    items_df = table(spark, ITEMS_SCHEMA, [(1, "word")])
    assert sort_rows(
        measure_contamination(blank_docs_df, empty_items_df).collect()
    ) == [(1, 0, 0, []), (2, 0, 0, [])]
    assert drop_contaminated(blank_docs_df, items_df).count() == 2
    assert measure_contamination(create_documents_df(spark, []), items_df).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, usual_archive):
    result_df = queries.benchmark_contamination(spark, usual_archive)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_CONTAMINATION, usual_archive)
    assert not result_df.filter("contaminated").isEmpty()
