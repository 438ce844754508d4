"""Tests for source mixing, checked against hand-computed word budgets."""

from collections import Counter

import pytest
from pytest import approx

from debtlens.llm.mixing import SourceMixture, assign_cyclic_weights
from debtlens.llm.queries import build_standard_mixture
from debtlens.session import session_settings
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.llm.test_helpers import MANY_PARTITIONS

# The sources have 70, 700, 280 and 350 words, weights 3, 1, 2 and 3, and a total budget of 2,100
# words. All but the second hit the two-epoch cap, which leaves 700 words for the second.
DOC_COUNTS_BY_SOURCE = {"A": 10, "a": 100, "é": 40, None: 50}
ROWS = [
    (1000 * source_index + n, random_text(7, (source, n)), source)
    for source_index, (source, count) in enumerate(DOC_COUNTS_BY_SOURCE.items())
    for n in range(count)
]


def weights(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source STRING, weight DOUBLE"
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    weights_df = assign_cyclic_weights(corpus(spark, ROWS), (3, 1, 2))
    assert sorted_tuples(weights_df) == [(None, 3), ("A", 3), ("a", 1), ("é", 2)]


def test_redistributes_excess_budget_from_capped_sources(spark):
    rows = build_standard_mixture(corpus(spark, ROWS)).allocation().collect()
    assert {row.source_size: row.target for row in rows} == approx(
        {70: 140, 700: 700, 280: 560, 350: 700}
    )
    assert all(row.taken == (7 if row.source_size == 700 else 14) for row in rows)


def test_budget_cutoff_is_exact_and_independent_of_partitioning(spark, no_broadcasts):
    docs_df = corpus(spark, ROWS)
    weights_df = weights(spark, A=1.0, a=2.0, é=float("nan"))
    mixture = SourceMixture(docs_df, weights_df, scale=0.375, max_epochs=3)
    with session_settings(spark, MANY_PARTITIONS):
        repartitioned = SourceMixture(
            docs_df.repartition(7), weights_df, scale=0.375, max_epochs=3
        )
        assert sorted_tuples(repartitioned.allocation()) == sorted_tuples(
            mixture.allocation()
        )

    mixed_df = mixture.documents()
    words_by_source = Counter()
    words_by_doc = Counter()
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        words_by_source[row.source] += len(row.text.split())
        words_by_doc[row.doc_id] += len(row.text.split())
    assert mixed_df.columns == docs_df.columns and words_by_source == {
        "A": 175,
        "a": 350,
    }
    assert words_by_doc == Counter(
        dict(sorted_tuples(mixture.allocation(), "doc_id", "taken"))
    )
    assert sorted(n for n in words_by_doc if n >= 1000) != list(range(1000, 1050))


def test_duplicate_rows_at_cutoff_split_remaining_budget(spark):
    mixture = SourceMixture(
        corpus(spark, [(1, " a  b\nc d")] * 3), weights(spark, web=1.0), scale=7 / 12
    )
    assert sorted_tuples(mixture.documents(), "text") == [(" a  b",)] * 3


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [], [(1, None, None)]], ids=["odd", "none", "blank"]
)
def test_allocation_covers_all_edge_case_rows(spark, rows):
    mixture = build_standard_mixture(corpus(spark, rows))
    actual = sorted_tuples(mixture.allocation(), "doc_id", "size", "taken")
    assert [row[:2] for row in actual] == sort_rows(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    assert all(0 <= allocated <= 2 * size for _, size, allocated in actual)
    total_words = sum(
        len(split_words(row.text)) for row in mixture.documents().collect()
    )
    assert (
        total_words
        == sum(row[2] for row in actual)
        == approx(1.5 * sum(r[1] for r in actual), abs=7)
    )
