import random

import pytest
from pyspark.sql import functions as F

from logtally.llm.line_dedup import RunLengthThreshold, dedup_lines, drop_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    generate_text,
)


def deduplicate_by_brute_force(texts, threshold):
    """Scan every run of lines in order and remove duplicate runs that meet the threshold."""
    seen = set()
    for lines in texts:
        removed_indices = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                n_words = sum(len(line.split()) for line in run)
                if run in seen and (
                    len(run) >= threshold.min_lines or n_words >= threshold.min_words
                ):
                    removed_indices.update(range(start, end))
                seen.add(run)
        yield [line for i, line in enumerate(lines) if i not in removed_indices]


@pytest.mark.parametrize(
    "session, length",
    [
        ("tight_spark", RunLengthThreshold(3, 8)),
        ("spark", RunLengthThreshold(5, 14)),
        ("spark", RunLengthThreshold(1, 99)),
    ],
)
def test_winnowing_finds_all_long_duplicate_runs(request, session, length):
    spark = request.getfixturevalue(session)
    rng = random.Random(length.min_lines)
    common_lines = [
        generate_text(rng, n_words) for n_words in (1, 1, 2, 3, 4, 5, 9, 15)
    ]
    texts = [
        [
            rng.choice(common_lines) if rng.random() < 0.85 else f"own {doc_id} {n}"
            for n in range(rng.randrange(1, 15))
        ]
        for doc_id in range(150)
    ]
    docs = create_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    )
    result = sorted(
        dedup_lines(docs, length)["doc_id", "text", "n_removed_lines"].collect()
    )
    assert result == [
        (doc_id, "\n".join(retained_lines), len(texts[doc_id]) - len(retained_lines))
        for doc_id, retained_lines in enumerate(
            deduplicate_by_brute_force(texts, length)
        )
    ]


def test_removes_duplicate_passages_and_preserves_other_documents(spark):
    passage = generate_text(random.Random(1), 50)
    unchanged_rows = [
        (1, f"a\nb\nc\n\n{passage}\n"),
        (2, " a\r\nb\n\nnew\n"),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows_with_duplicates = [
        (3, f"own\n{passage}\nend"),
        (4, "x\n\na \r\n\nb\n  c\n\ny"),
        (5, "a\nb\nc\n"),
    ]
    docs = create_documents_df(spark, unchanged_rows + rows_with_duplicates).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    deduplicated_df = drop_repeated_lines(docs, length_column="n_chars")
    assert deduplicated_df.dtypes == docs.dtypes
    assert sort_rows(
        deduplicated_df["doc_id", "text", "n_chars"].collect()
    ) == sort_rows(
        [
            *((*row, -1) for row in unchanged_rows),
            (3, "own\nend", 7),
            (4, "x\n\n\ny", 5),
        ]
    )


def test_duplicate_rows_are_treated_as_one_document(tight_spark):
    docs = create_documents_df(
        tight_spark, [(1, "a\nb\nc"), (2, "own\na\nb\nc")] * 2000
    )
    result = dedup_lines(docs).groupBy("doc_id", "text", "n_removed_lines").count()
    assert sort_rows(result.collect()) == [(1, "a\nb\nc", 0, 2000), (2, "own", 3, 2000)]


def test_single_repeated_line_is_deduplicated_to_one_occurrence(spark):
    assert dedup_lines(
        create_documents_df(spark, [(1, "\n".join(["again"] * 20_000))])
    ).collect() == [(1, "again", 1, 19_999)]
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()
