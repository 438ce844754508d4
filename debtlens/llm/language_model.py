"""Train a log-bilinear language model on a corpus, and score texts by their log-probability.

Tokens are ASCII-lowercased, whitespace-delimited words, plus one end-of-text token per text. Words
are identified by a 64-bit hash. All are counted to build a unigram model with add-one smoothing, in
which unseen words share one count. The neural model multiplies that by a normalised context factor.
The most frequent words have their own embeddings, and the rest share one.

Training covers every text: each task runs gradient descent on its partition, starting from the
broadcast embeddings, and Spark averages the results. As a result `score`, unlike `base_score`,
depends slightly on partitioning.

Rows are counted and scored independently, so null and duplicate ids pass through. A null or empty
text has only the end-of-text token. A model trained on an empty corpus contains only the unknown
word and scores every text 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.arrays import lengths_to_offsets, distinct, parent_indices
from debtlens.llm.batches import Columns, map_partitions, map_slices
from debtlens.llm.corpus import materialise, select_texts
from debtlens.llm.log_bilinear import LogBilinear
from debtlens.llm.words import TokenizedTexts
from debtlens.operators.joins import skew_join

_END_HASH = 0
_END, _RARE = (
    0,
    1,
)  # Reserved token ids in the neural model. `_END` also pads the start of a text.
_SCORED_SCHEMA = """doc_id BIGINT, n_tokens BIGINT, log_counts DOUBLE, log_lift DOUBLE,
    rare ARRAY<BIGINT>"""


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    vector_words: int = 8192
    dimensions: int = 15
    epochs: int = 1
    merges_per_epoch: int = 2
    batch_tokens: int = 8192
    # Broadcast the counts of words with relative frequency above 1 / broadcast_words, so fewer
    # than this many words qualify. The remaining counts are looked up with a join.
    broadcast_words: int = 2**22


@dataclass(frozen=True)
class Vocabulary:
    """The `hashes`, `counts` and neural model token ids (`tokens`) of the frequent words.

    `counts` and `tokens` have an extra final entry for all out-of-vocabulary words.
    """

    hashes: pd.Index
    counts: np.ndarray
    tokens: np.ndarray

    def examples(self, vocab_idx: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Build rows of (token, previous token, second previous token) from vocabulary indices."""
        tokens = self.tokens[vocab_idx]
        lag2_tokens = np.roll(tokens, 2)
        lag2_tokens[lengths_to_offsets(lengths)[:-1]] = _END
        return np.column_stack([tokens, np.roll(tokens, 1), lag2_tokens])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Only `counts`, the materialised (`word`, `count`) table, is unbounded."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    network: LogBilinear


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all tokens in `docs`, then train the neural model on all of them."""
    corpus = select_texts(docs)
    counts = map_slices(corpus, _count, "word BIGINT, count BIGINT").groupBy("word")
    counts = materialise(counts.agg(F.sum("count").alias("count")), "word-counts")
    total_tokens, distinct_tokens = counts.selectExpr(
        "nvl(sum(count), 0)", "count(*)"
    ).first()
    frequent_words = counts.where(
        f"count > {total_tokens // config.broadcast_words} OR word = {_END_HASH}"
    )
    vocabulary = _build_vocabulary(frequent_words.toArrow(), config.vector_words)

    unigram = np.bincount(vocabulary.tokens, vocabulary.counts + 1.0)
    unigram[_RARE] += total_tokens + distinct_tokens + 1 - unigram.sum()
    network = LogBilinear.initial(unigram / unigram.sum(), config.dimensions)
    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(config.merges_per_epoch))
    for step in range(config.epochs * config.merges_per_epoch):
        shard = corpus.where(shard_id == step % config.merges_per_epoch)
        network = _train_and_average(
            shard, vocabulary, network, config.batch_tokens, step
        )
    return LanguageModel(counts, total_tokens, distinct_tokens, vocabulary, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two scores per row.

    Both are log10 probabilities: `base_score` from the unigram model, `score` from the neural one.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network, model.network.log_normalisers())
    )
    scored = map_slices(
        select_texts(docs),
        lambda batch: _score_batch(batch, *model_bc.value),
        _SCORED_SCHEMA,
    )
    scored = materialise(
        scored.withColumn("row_id", F.monotonically_increasing_id()), "text-scores"
    )
    rare_words = scored.select("row_id", F.explode("rare").alias("word"))
    rare_words = skew_join(rare_words, model.counts, "word").groupBy("row_id")
    rare_words = rare_words.agg(
        F.expr("count(*) AS known"), F.expr("sum(log10(count + 1)) AS rare_counts")
    )
    smoothed_total = model.train_tokens + model.distinct_tokens + 1
    base_score = (
        f"log_counts + nvl(rare_counts, 0) - n_tokens * log10({smoothed_total})"
    )
    return (
        scored.withColumn("rare", F.size("rare"))
        .join(rare_words, "row_id", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - rare + nvl(known, 0) AS n_known",
            f"{base_score} AS base_score",
            f"least({base_score} + log_lift, 0) AS score",
        )
    )


def _hash_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count per text."""
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    return (
        np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_HASH),
        words.counts + 1,
    )


def _count(batch: pa.RecordBatch) -> Columns:
    hashes, _ = _hash_tokens(batch)
    unique_idx, inverse_idx = distinct(hashes)
    return {"word": hashes[unique_idx], "count": np.bincount(inverse_idx)}


def _build_vocabulary(frequent_words: pa.Table, vector_words: int) -> Vocabulary:
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    hashes = frequent_words["word"].to_numpy()
    rank = np.cumsum(hashes != _END_HASH)
    tokens = np.select(
        [hashes == _END_HASH, rank > vector_words], [_END, _RARE], _RARE + rank
    )
    counts = np.append(frequent_words["count"].to_numpy(), 0)
    return Vocabulary(pd.Index(hashes), counts, np.append(tokens, _RARE))


def _train_and_average(
    corpus: DataFrame,
    vocabulary: Vocabulary,
    network: LogBilinear,
    batch_tokens: int,
    step: int,
) -> LogBilinear:
    """Train a copy of `network` per partition and average the copies, weighted by token count."""
    model_bc = corpus.sparkSession.sparkContext.broadcast((vocabulary, network))
    column_names = [f"x{column}" for column in range(network.table.shape[1])]

    def train_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocab, global_network = model_bc.value
        local_network = LogBilinear(global_network.unigram, global_network.table)
        squared_grads = np.ones_like(global_network.table)
        num_tokens = 0
        rng = np.random.default_rng([step, TaskContext.get().partitionId()])
        for batch in slices:
            hashes, lengths = _hash_tokens(batch)
            examples = vocab.examples(vocab.hashes.get_indexer(hashes), lengths)
            stride = -(-len(examples) // batch_tokens)
            for start in range(stride):
                local_network.learn(examples[start::stride], squared_grads, rng)
            num_tokens += len(examples)
        if num_tokens:
            rows = np.arange(len(local_network.table))
            yield {
                "row": rows,
                "seen": np.full(len(rows), num_tokens),
                **dict(zip(column_names, local_network.table.T)),
            }

    schema = ", ".join(
        ["row INT", "seen DOUBLE", *(f"{name} FLOAT" for name in column_names)]
    )
    weighted_means = [
        F.expr(f"sum(seen * {name}) / sum(seen) AS {name}") for name in column_names
    ]
    averaged = (
        map_partitions(corpus, train_partition, schema)
        .groupBy("row")
        .agg(*weighted_means)
        .toArrow()
    )
    model_bc.unpersist()
    if not averaged.num_rows:
        return network
    averaged = averaged.sort_by("row")
    return LogBilinear(
        network.unigram, np.column_stack([averaged[name] for name in column_names])
    )


def _score_batch(
    batch: pa.RecordBatch,
    vocabulary: Vocabulary,
    network: LogBilinear,
    normalisers: np.ndarray,
) -> Columns:
    hashes, lengths = _hash_tokens(batch)
    vocab_idx = vocabulary.hashes.get_indexer(hashes)
    text_idx = parent_indices(lengths)
    log_lift = network.log_lift(vocabulary.examples(vocab_idx, lengths), normalisers)
    is_rare = vocab_idx < 0
    rare_offsets = lengths_to_offsets(
        np.bincount(text_idx[is_rare], minlength=batch.num_rows)
    )
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": lengths,
        "log_counts": np.bincount(text_idx, np.log10(vocabulary.counts[vocab_idx] + 1)),
        "log_lift": np.bincount(text_idx, log_lift) / np.log(10),
        "rare": pa.ListArray.from_arrays(rare_offsets, hashes[is_rare]),
    }
