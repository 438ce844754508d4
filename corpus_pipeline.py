"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a session, the previous stage's output, and the directory containing the `labels`
and `benchmark` tables. All stages but the last preserve the input columns. See each operator's
module for how it handles null ids, sources and texts, duplicate rows and empty tables.

`spark-submit corpus_pipeline.py INPUT OUTPUT` publishes a token store or resumes a partial run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from debtlens.llm import queries
from debtlens.llm.corpus import materialise, write_once
from debtlens.llm.decontamination import decontaminate
from debtlens.llm.near_dedup import drop_near_duplicates
from debtlens.llm.toxicity import drop_toxic
from debtlens.session import build_session
from debtlens.sources.files import fingerprint_paths
from debtlens.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model classifies as toxic."""
    model = queries.fit_standard_toxicity_model(spark, docs, sf_dir)
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the lowest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per epoch in which it is sampled, so ids may repeat."""
    return queries.build_standard_mixture(docs).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token store under `spark.checkpoint.dir`, and list its documents as read back."""
    return queries.compute_stored_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def publish(
    spark: SparkSession, sf_dir: str, output: str, run_id: str | None = None
) -> str:
    """Write each stage's output under `output/run_id` and return the token store path.

    A rerun resumes after the last completed stage. `run_id` defaults to a fingerprint of the input
    files' sizes and modification times, so changed input starts a new run. Pass a new `run_id`
    after changing settings.
    """
    input_paths = [
        table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    run_dir = f"{output}/{run_id or fingerprint_paths(spark, input_paths)}"
    docs = queries.read_table(spark, sf_dir, "documents")
    *document_stages, (final_name, _) = STAGES
    for name, stage in document_stages:
        stage_path = write_once(
            spark,
            run_dir,
            name,
            lambda path: stage(spark, docs, sf_dir).write.parquet(path),
        )
        docs = spark.read.parquet(stage_path)
    return write_once(
        spark,
        run_dir,
        final_name,
        lambda path: queries.write_standard_tokens(docs, path),
    )


def main() -> None:
    """Parse command-line arguments, publish the corpus and print the token store path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a store of token ids"
    )
    parser.add_argument(
        "input", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="absolute path or URI of a folder that all executors share"
    )
    parser.add_argument(
        "--run-id", help="the run to start or resume (default: by input files)"
    )
    options = parser.parse_args()
    print(publish(build_session(), options.input, options.output, options.run_id))


if __name__ == "__main__":
    main()
