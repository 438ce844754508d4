"""Tests for the language model: token counts, normalised probabilities and held-out likelihood."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from debtlens.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from debtlens.llm.log_bilinear import FAR_CONTEXT_TOKENS, LogBilinear
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    split_words,
)


def tokenize(text: str | None) -> list[str]:
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        "",
    ]


def test_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(0)
    vocab_size = FAR_CONTEXT_TOKENS + 400
    embeddings = rng.normal(0, 0.7, (2 * vocab_size + FAR_CONTEXT_TOKENS, 9))
    model = LogBilinear(rng.dirichlet(np.ones(vocab_size)), embeddings)
    normalisers = model.log_normalisers()
    for context in rng.integers(0, vocab_size, (20, 2)):
        examples = np.column_stack(
            [np.arange(vocab_size), np.tile(context, (vocab_size, 1))]
        )
        total = model.unigram @ np.exp(model.log_lift(examples, normalisers))
        assert total == approx(1, abs=1e-4)


@pytest.mark.parametrize("broadcast_words", [2**22, 100], ids=["broadcast", "joined"])
def test_unigram_scores_match_brute_force(spark, no_broadcasts, broadcast_words):
    train_rows = [*edge_case_rows(), (1, "The THE the É é")]
    rows = [*train_rows, (2, "the unseen É É one"), (3, random_text(50, 3))]
    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    smoothed_total = counts.total() + len(counts) + 1
    config = TrainingConfig(vector_words=300, broadcast_words=broadcast_words)
    model = train_language_model(corpus(spark, train_rows), config)

    def build_expected_row(doc_id, text, *_):
        freqs = [counts[token] for token in tokenize(text)]
        return (
            doc_id,
            len(freqs),
            np.count_nonzero(freqs),
            sum(math.log10((c + 1) / smoothed_total) for c in freqs),
        )

    actual = sorted_tuples(score_texts(corpus(spark, rows), model))
    assert model.train_tokens == counts.total() and all(row[4] < 0 for row in actual)
    assert [row[:4] for row in actual] == list(
        map(approx, sort_rows(build_expected_row(*r) for r in rows))
    )


def test_learns_two_word_context_across_partitions(spark):
    rng = random.Random(0)

    def generate_sentence() -> str:
        """Generate word triples in which the first word determines the third."""
        indices = [rng.randrange(6) for _ in range(20)]
        return " ".join(f"open{n} filler{rng.randrange(3)} close{n}" for n in indices)

    docs_df = corpus(
        spark, [(n, generate_sentence()) for n in range(1500)]
    ).repartition(3)
    model = train_language_model(docs_df, TrainingConfig(batch_tokens=256, epochs=2))
    valid_text = generate_sentence()
    corrupted_text = re.sub(
        r"close(\d)", lambda match: f"close{(int(match[1]) + 1) % 6}", valid_text
    )
    scores_df = score_texts(
        corpus(spark, [(1, valid_text), (2, corrupted_text)]), model
    )
    (_, base_score, valid_score), (_, _, corrupted_score) = sorted_tuples(
        scores_df, "doc_id", "base_score", "score"
    )
    assert valid_score == approx(20 * math.log10(1 / 18), abs=4)
    assert valid_score > base_score + 35 and corrupted_score < valid_score - 30


def test_trains_and_scores_on_empty_corpus(spark):
    model = train_language_model(corpus(spark, []))
    (scored_row,) = sorted_tuples(score_texts(corpus(spark, [(1, "a b")]), model))
    assert scored_row == approx((1, 3, 0, 0, 0), abs=1e-6)
    assert score_texts(corpus(spark, []), model).count() == 0
