"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from debtlens.llm import near_dedup
from debtlens.llm.bag_minhash import Bags, compute_signatures
from debtlens.llm.near_dedup import drop_near_duplicates, find_duplicate_classes
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    corpus,
    replace_words,
    sort_rows,
    edge_case_rows,
    random_text,
)


def bag_of(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity(first: Counter, second: Counter) -> float:
    intersection = (first & second).total()
    return intersection / (first.total() + second.total() - intersection)


def brute_force_clusters(texts: list[str]) -> list[int]:
    bags, cluster_ids = list(map(bag_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if cluster_ids[a] != cluster_ids[b] and similarity(bags[a], bags[b]) >= 0.8:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (random_text(200, 1), replace_words(random_text(200, 1), [50, 100, 150])),
        ("a " * 27, "a " * 11),
        ("a " * 104 + "b " * 9, "a " * 37 + "b " * 70),
        ("a b", "a c"),
    ],
    ids=["edited", "one_heavy_shingle", "two_heavy_shingles", "short"],
)
def test_signatures_estimate_weighted_jaccard_similarity(first, second):
    signatures = compute_signatures(Bags.of_texts(pa.array([first, second]), 5), 8192)
    first_bag, second_bag = (
        Bags.of_texts(pa.array([text]), 5) for text in (first, second)
    )
    expected = similarity(bag_of(first), bag_of(second))
    assert first_bag.similarity(second_bag) == approx([expected])
    assert np.mean(signatures[0] == signatures[1]) == approx(expected, abs=0.02)
    assert np.array_equal(compute_signatures(second_bag, 8192)[0], signatures[1])


def test_clusters_match_brute_force(spark, no_broadcasts):
    rng = random.Random(0)
    original = random_text(150, "original")
    passage = random_text(100, "passage")
    texts = [
        replace_words(original, rng.sample(range(150), n % 7), n % 3)
        for n in range(150)
    ]
    texts += [f"{passage} {random_text(5 + n % 40, n // 2)}" for n in range(120)]
    texts += [
        replace_words(random_text(200, "drifting"), range(0, 18 * n, 6))
        for n in range(11)
    ]
    texts += [
        random_text(44, "edge"),
        random_text(54, "edge"),
        random_text(43, "under"),
        random_text(53, "under"),
    ]
    texts += [
        original.upper(),
        "a b",
        "a  B",
        "a c",
        *(random_text(60, n) for n in range(200, 230)),
    ]
    rng.shuffle(texts)
    cluster_ids = brute_force_clusters(texts)
    expected = [
        (n, cluster_id, cluster_ids.count(cluster_id), n != cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]
    assert (
        sorted_tuples(find_duplicate_classes(corpus(spark, list(enumerate(texts)))))
        == expected
    )


def test_large_groups_are_compared_only_with_pivots(spark, monkeypatch):
    pair_counts = []
    original_verify = near_dedup._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    original = random_text(200, "original")
    passage = random_text(100, "passage")
    rows = [(n, replace_words(original, [n % 200], n)) for n in range(1000)]
    rows += [(n, f"{passage} {random_text(20, n)}") for n in range(1000, 2000)]
    # Two subgroups that are near-duplicates of each other but have separate pivots.
    variants = [
        replace_words(random_text(200, "split"), [position]) for position in (40, 90)
    ]
    rows += [(n, f"{variants[n % 2]} {n}") for n in range(2000, 3000)]
    cluster_sizes = Counter(
        row.class_id for row in find_duplicate_classes(corpus(spark, rows)).collect()
    )
    assert cluster_sizes == {0: 1000, 2000: 1000, **dict.fromkeys(range(1000, 2000), 1)}
    pivot_comparisons, pairwise_comparisons = pair_counts
    assert pivot_comparisons < 5 * len(rows) and pairwise_comparisons == 0


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_copy = (
        9100,
        replace_words(random_text(200_000, "long"), range(0, 20_000, 2)),
        "b",
    )
    docs_df = corpus(spark, [*edge_case_rows(), long_copy, (None, "ONE", "b")])
    blank_rows = [(9002, "", None), (9003, " \t\r\n\x0b\x0c", "b"), (None, None, None)]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_tuples(deduplicated_df, "doc_id", "text", "source") == sort_rows(
        set(edge_case_rows()) - set(blank_rows)
    )


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(corpus(spark, [])).count() == 0
