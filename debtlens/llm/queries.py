"""Queries that run the corpus operators with production settings, given a session and a folder.

The folder contains the Parquet tables `documents` and, where needed, `labels` (doc_id, quality,
toxic) and `benchmark` (item_id, text). Documents are split into folds by id; `held_out` marks the
fold that is excluded from training and can be used for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.llm.decontamination import build_contamination_report
from debtlens.llm.language_model import score_texts, train_language_model
from debtlens.llm.mixing import SourceMixture, assign_cyclic_weights
from debtlens.llm.near_dedup import find_duplicate_classes
from debtlens.llm.quality_classifier import fit_quality_model, score_quality
from debtlens.llm.quality_rules import BASE_POLICY, apply_policy, write_quality_metrics
from debtlens.llm.secret_scan import find_secrets
from debtlens.llm.substring_dedup import find_passages, build_passage_report
from debtlens.llm.token_store import read_token_store, write_token_store
from debtlens.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from debtlens.session import new_work_folder
from debtlens.sources.tables import table_path

QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.7
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1

_BASE_SECRET_KINDS = ("assign", "access", "hex")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(table_path(folder, name))


def build_standard_mixture(docs: DataFrame) -> SourceMixture:
    """Mix sources with cyclic weights 3, 1, 2 to 150% of the word count, capped at two epochs."""
    return SourceMixture(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), scale=1.5, max_epochs=2
    )


def fit_standard_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Fit a toxicity model on `docs` using two thirds of the folder's labels."""
    return fit_toxicity_model(
        docs, _read_training_labels(spark, folder, "toxic", _in_toxicity_fold())
    )


def write_standard_tokens(
    docs: DataFrame, path: str, tokenizer_folder: str | None = None
) -> None:
    """Write `docs` as a token store. The tokenizer's folder defaults to `TOKENIZER_DIR`."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    write_token_store(docs, path, os.path.join(folder, TOKENIZER_FILE), END_ID)


def compute_stored_token_digests(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write `docs` as a token store, read it back and return a digest of each document."""
    store_path = new_work_folder(docs.sparkSession, "token-store")
    write_standard_tokens(docs, store_path, tokenizer_folder)
    return read_token_store(docs.sparkSession, store_path, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mixture samples from each document."""
    return build_standard_mixture(read_table(spark, folder, "documents")).allocation()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality with a sparse rule ensemble."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, _read_training_labels(spark, folder, "quality", held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document is contaminated with a benchmark item."""
    benchmark = read_table(spark, folder, "benchmark")
    return build_contamination_report(read_table(spark, folder, "documents"), benchmark)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report on each document after removing passages of 50+ words found in an earlier one."""
    docs = read_table(spark, folder, "documents")
    return build_passage_report(docs, find_passages(docs))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failure bitmask and whether it passes the standard policy."""
    metrics = write_quality_metrics(
        read_table(spark, folder, "documents"), new_work_folder(spark, "rule-ledger")
    )
    base_failed = ~BASE_POLICY.keeps(F.col("failures"))
    return apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(base_failed.alias("base_failed"), "kept", "failures", "policy"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the three base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs = read_table(spark, folder, "documents")
    scores = score_toxicity(docs, fit_standard_toxicity_model(spark, docs, folder))
    return _select_predictions(scores, _in_toxicity_fold(), TOXICITY_THRESHOLD)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a unigram and a log-bilinear model."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        *(
            F.lit(model.train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        ),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's offset, length and checksum in a token store of the whole corpus."""
    return compute_stored_token_digests(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class."""
    return find_duplicate_classes(read_table(spark, folder, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document's id hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _in_toxicity_fold() -> Column:
    return _in_fold(1, of=3)


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, folder, "labels")
    return labels.where(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
