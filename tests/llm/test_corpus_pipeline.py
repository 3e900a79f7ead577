import random

import corpus_pipeline
from logtally.llm.corpus import read_table
from logtally.operators.sizing import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, folder, texts, labels, benchmark_items):
    sources = ("a", "b", None)
    rows = [
        (doc_id, text, None, sources[(doc_id or 0) % 3], None) for doc_id, text in texts
    ]
    docs_df = with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    table(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: generate_text(rng, 900 if doc_id == 1 else 70) for doc_id in range(200)
    }
    # "grumpkin" is a synthetic stand-in for a toxic term.
    texts |= {doc_id: f"{texts[doc_id]} grumpkin" for doc_id in range(160, 200)}
    labels = [(doc_id, int(doc_id >= 160)) for doc_id in range(190)]
    benchmark_text = generate_text(rng, 25)
    texts |= {
        300: texts[0],
        301: f"its own line\n{texts[0]}",
        302: f"{texts[1]} more",
        303: f"{generate_text(rng, 30)} {benchmark_text.upper()}",
    }
    folder = write_tables(
        spark,
        tmp_path,
        [*texts.items(), *EDGE_CASE_DOCUMENTS],
        labels,
        [(1, benchmark_text)],
    )
    expected_removed_ids = {
        "toxicity": set(range(160, 200)),
        "line_dedup": {300},
        "simhash_near_dedup": {302, 9002, 9003},
        "decontamination": {303},
    }

    docs_df = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").subtract(docs_df.select("doc_id"))
        assert {row.doc_id for row in removed_df.collect()} == expected_removed_ids[
            name
        ]
    assert docs_df.filter("doc_id = 301")["text", "n_chars"].collect() == [
        ("its own line", 12)
    ]

    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.dtypes == docs_df.dtypes and mixed_df.subtract(docs_df).isEmpty()
    assert max(n for *_, n in mixed_df.groupBy("doc_id", "text").count().collect()) == 3


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
