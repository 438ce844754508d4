"""Score document quality with a small, interpretable rule ensemble over text statistics.

The rules are fitted on a bounded sample of labelled documents and applied as one column
expression. Each row is scored independently, so null and duplicate ids pass through. A null or
empty text is scored with all of its statistics equal to 0.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from debtlens.llm.arrays import distinct, mix64, parent_indices
from debtlens.llm.batches import Columns, batch_to_columns, map_slices
from debtlens.llm.corpus import sample_labelled_docs, select_texts
from debtlens.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from debtlens.llm.words import TokenizedTexts

# Each character class is measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "symbol_share": "#$%&*+<=>@[\\]^_`{|}~",
    "punctuation_share": ".,;:",
    "exclamation_share": "!?",
    "line_break_share": "\n",
}
STATISTICS = (
    "word_count",
    "mean_word_bytes",
    "distinct_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    *_CHARACTER_CLASSES,
)
_STATISTICS_SCHEMA = ", ".join(f"{name} DOUBLE" for name in STATISTICS)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `STATISTICS` computed over its full text."""
    return map_slices(
        select_texts(docs),
        _compute_batch_statistics,
        f"doc_id BIGINT, {_STATISTICS_SCHEMA}",
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> RuleEnsemble:
    """Fit a model to `labels` (doc_id, label; 1 is good) on up to `max_training_rows` documents."""
    sample = sample_labelled_docs(docs, labels, max_training_rows)
    features = map_slices(
        sample,
        _compute_batch_statistics,
        f"doc_id BIGINT, label INT, {_STATISTICS_SCHEMA}",
    )
    table = features.toArrow().sort_by("doc_id")
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(statistics, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's `doc_id`, `score` (probability of good quality) and text statistics."""
    return compute_text_statistics(docs).select(
        "doc_id", model.column().alias("score"), *STATISTICS
    )


def _compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])

    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, batch.num_rows)

    def count_distinct(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        return sum_per_text(text_indices[distinct(hashes + mix64(text_indices))[0]])

    text_indices = words.text_of
    word_count = np.maximum(words.counts, 1)
    is_doubled = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigrams, trigram_count = words.shingles(3)
    repeat_count = trigram_count - count_distinct(
        trigrams, parent_indices(trigram_count)
    )
    statistics = {
        "word_count": words.counts.astype(float),
        "mean_word_bytes": sum_per_text(text_indices, words.ends - words.starts)
        / word_count,
        "distinct_word_share": count_distinct(words.hashes, text_indices) / word_count,
        "doubled_word_share": sum_per_text(text_indices[1:][is_doubled]) / word_count,
        "repeated_trigram_share": repeat_count / np.maximum(trigram_count, 1),
    }
    data = np.frombuffer(words.data, np.uint8)
    offsets = words.text_starts
    text_bytes = (data[start : end - 1] for start, end in zip(offsets, offsets[1:]))
    histograms = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    byte_count = np.maximum(histograms.sum(axis=1), 1)
    for name, characters in _CHARACTER_CLASSES.items():
        statistics[name] = (
            histograms[:, list(characters.encode())].sum(axis=1) / byte_count
        )
    return batch_to_columns(batch) | statistics
