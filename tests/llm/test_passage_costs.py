"""Tests that the edited-passage search prunes unnecessary work without losing recall."""

from collections import defaultdict

import numpy as np
import pytest

from debtlens.llm import edited_passages, seed_contexts, shared_seeds
from debtlens.llm.corpus import row_key_columns
from debtlens.llm.seed_contexts import ContextAligner
from tests.llm.corpora import corpus, replace_words, random_text

ALIGNER = ContextAligner(4, 50, 0.8)


def find_passages(
    contexts: np.ndarray, aligner: ContextAligner = ALIGNER
) -> np.ndarray:
    count = len(contexts)
    group_ids = np.zeros(count, np.int64)
    is_target = np.ones(count, bool)
    return aligner.passages(group_ids, np.arange(count), is_target, contexts)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of pairs in each word-by-word comparison."""
    pair_counts = []
    original_ceilings = seed_contexts._ceilings

    def ceilings_spy(targets, *args):
        pair_counts.append(len(targets))
        return original_ceilings(targets, *args)

    monkeypatch.setattr(seed_contexts, "_ceilings", ceilings_spy)
    return pair_counts


def test_prunes_contexts_sharing_only_a_short_span(compared):
    contexts = np.random.default_rng(0).integers(1, 2**32, (100, 2, 62), np.uint32)
    contexts[:, 1, :38], contexts[99] = contexts[7, 1, :38], contexts[7]
    assert find_passages(contexts).tolist() == [[99, 7, 62, 62, 128, 0]]
    assert sum(compared) < 300


def test_long_repeated_word_run_is_not_compared_with_short_runs(compared):
    contexts = np.random.default_rng(0).integers(2, 2**32, (100, 2, 62), np.uint32)
    contexts[:, :, :10] = contexts[98:] = 1
    assert find_passages(contexts).tolist() == [[99, 98, 62, 62, 128, 0]]
    assert compared == [1]


@pytest.mark.parametrize(
    "min_words, identity", [(50, 0.8), (50, 0.9), (50, 0.7), (20, 0.4)]
)
@pytest.mark.parametrize("longest_run", [1, 3, 25])
def test_pruned_search_finds_same_targets_as_all_pairs_alignment(
    min_words, identity, longest_run
):
    rng = np.random.default_rng(0)
    aligner = ContextAligner(4, min_words, identity)
    context_width = int(min_words / identity)
    run_hashes = rng.choice(rng.integers(1, 2**32, 300, np.uint32), 120 * context_width)
    texts = np.repeat(run_hashes, rng.integers(1, longest_run + 1, len(run_hashes)))[
        : len(run_hashes)
    ]
    texts = np.repeat(texts.reshape(30, 2, -1), 3, axis=0)
    # Apply synthetic word substitutions and deletions.
    is_substituted, is_deleted = rng.random((2, *texts.shape)) < 0.35 * (1 - identity)
    texts[is_substituted] = rng.integers(1, 2**32, is_substituted.sum(), np.uint32)
    contexts = np.take_along_axis(
        texts, np.argsort(is_deleted, kind="stable")[..., :context_width], -1
    )
    contexts *= np.arange(context_width) < rng.integers(0, 2 * min_words, (90, 2, 1))

    (target, source), (gain, cost) = np.tril_indices(90, -1), aligner._prices
    scores = seed_contexts._extensions(contexts[target], contexts[source], gain, cost)
    expected = set(target[aligner._totals(scores).max(axis=1) + 4 * gain >= 0])
    assert 0 < len(expected) < 89
    assert set(find_passages(contexts, aligner)[:, 0]) == expected


@pytest.mark.parametrize("open_count, most_rows", [(1, 450), (25, 1200), (200, 3800)])
def test_blocking_pairs_open_occurrences_with_all_others_within_row_limit(
    spark, monkeypatch, open_count, most_rows
):
    monkeypatch.setattr(edited_passages, "BLOCK_CONTEXTS", 10)
    schema = "seed LONG, last_id LONG, count LONG, open_count LONG"
    seed_df = edited_passages._with_block_counts(
        spark.createDataFrame([(1, 199, 200, open_count)], schema)
    )
    occurrences_df = spark.range(200).selectExpr(
        "id row_hash", "0 at", f"id < {open_count} is_open"
    )
    rows = edited_passages._explode_block_pairs(
        occurrences_df.crossJoin(seed_df)
    ).collect()
    block_pairs = defaultdict(set)
    for row in rows:
        block_pairs[row.row_hash].add(row.meeting)
    assert all(
        block_pairs[a] & block_pairs[b] for a in range(open_count) for b in range(200)
    )
    assert len(rows) <= most_rows


def test_exact_copy_keeps_only_seeds_near_non_duplicate_text(spark):
    original = random_text(300, "original")
    extended = f"{random_text(30, 'opening')} {original}"
    # Apply synthetic substitutions to an excerpt spanning the prefix and the copied text.
    boundary_excerpt = replace_words(" ".join(extended.split()[:59]), range(4, 59, 5))
    docs_df = corpus(
        spark, list(enumerate([original, original, extended, boundary_excerpt]))
    )
    docs_df = docs_df.select("doc_id", "text")
    copies_df = docs_df.where("doc_id IN (1, 2)").select(*row_key_columns())
    copies_df = copies_df.selectExpr(
        "*",
        "int(30 * (id_key - 1)) start_word",
        "start_word + 300 end_word",
        "1D identity",
    )
    hashed_texts = shared_seeds.hash_texts(
        docs_df, copies_df, 4, ALIGNER.reach, 1
    ).toArrow()
    seeds = shared_seeds.seeds_of(4, 0, hashed_texts.combine_chunks().to_batches()[0])
    assert np.bincount(seeds["doc_id"]).tolist() == [297, 1, 30 + 62, 56]
    passages = (
        edited_passages.find_edited_passages(docs_df, copies_df, ALIGNER)
        .where("doc_id = 3")
        .collect()
    )
    assert {(row.source_id, row.start_word, row.end_word) for row in passages} == {
        (2, 0, 59)
    }
