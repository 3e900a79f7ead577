"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes ``(spark, docs, sf_dir)`` and returns the retained documents with the same columns
as its input. ``sf_dir`` is the directory containing the ``documents``, ``labels`` and
``benchmark`` tables. See `logtally.llm` for how nulls, duplicate rows and empty tables are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from logtally.llm import mixing
from logtally.llm.corpus import read_table
from logtally.llm.decontamination import drop_contaminated
from logtally.llm.line_dedup import drop_repeated_lines
from logtally.llm.queries import plan_rotating_mix, toxicity_model
from logtally.llm.simhash import drop_near_duplicates
from logtally.llm.toxicity import drop_toxic
from logtally.operators.sizing import materialize, stages
from logtally.sources.files import scratch_folder, new_work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels. No-op without labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long runs of lines, keeping the first, and drop documents left with no words.

    ``n_chars`` is updated for shortened texts. Documents that were already empty or null are kept.
    """
    return drop_repeated_lines(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match the target source weights."""
    with scratch_folder(spark, "sizes") as scratch_dir:
        plan, budget = plan_rotating_mix(
            materialize(mixing.measure_documents(docs), f"{scratch_dir}/measured")
        )
    return mixing.apply_mix(docs, plan, budget)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and write the mix to the new directory `output`.

    Each stage is materialized as Parquet in the shared directory, so losing an executor reruns
    only that executor's tasks. The intermediate outputs are deleted at the end.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    with stages():
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize(
            last_stage(spark, docs, sf_dir), output or new_work_folder(spark, "mix")
        )


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(session, arguments.tables, arguments.output)
