"""``python -m logtally.llm RUN TABLES OUTPUT`` runs a predefined query and writes its result."""

from argparse import ArgumentParser

from pyspark.sql import SparkSession

from logtally.llm import queries

RUNS = (
    queries.benchmark_contamination,
    queries.page_main_text,
    queries.toxicity_scores,
    queries.cross_entropy_scores,
    queries.url_verdicts,
    queries.source_mix,
    queries.quality_verdicts,
    queries.texts_without_repeats,
    queries.simhash_groups,
)

if __name__ == "__main__":
    by_name = {run.__name__: run for run in RUNS}
    parser = ArgumentParser(prog="python -m logtally.llm")
    parser.add_argument("run", choices=by_name)
    parser.add_argument("tables", help="folder with one <table>.parquet per table")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    arguments = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    by_name[arguments.run](spark, arguments.tables).write.parquet(arguments.output)
