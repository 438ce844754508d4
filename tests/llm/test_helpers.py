"""Tests for the utilities shared by the corpus operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from debtlens.llm.arrays import chunk_by_cost
from debtlens.llm.batches import TRANSFER_BYTES, TRANSFER_SETTING, map_slices
from debtlens.llm.components import connected_components
from debtlens.llm.corpus import (
    join_on_row_key,
    sample_labelled_docs,
    row_key_columns,
    materialise,
)
from debtlens.llm.logistic import fit_logistic, sigmoid
from debtlens.llm.prefix_sums import with_offsets
from debtlens.llm.words import TokenizedTexts
from debtlens.operators.joins import balanced_join, skew_join
from debtlens.session import session_settings
from tests.builders import sorted_tuples
from tests.llm.corpora import corpus, make_labels_df, split_words

MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab \n\x0b\x00é😀", max_size=40), min_size=1, max_size=5
    )
)
def test_word_and_shingle_hashes_match_iff_values_match(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    word_lists = [split_words(text) for text in texts]
    all_words = [word for words in word_lists for word in words]
    bigrams = [pair for words in word_lists for pair in zip(words, words[1:])]
    assert tokenized.strings(np.arange(len(all_words))).to_pylist() == all_words
    assert tokenized.counts.tolist() == list(map(len, word_lists))
    for hashes, values in (
        (tokenized.hashes, all_words),
        (tokenized.shingles(2)[0], bigrams),
    ):
        assert (
            len(set(hashes))
            == len(set(values))
            == len(set(zip(hashes, values, strict=True)))
        )


def test_chunks_respect_budget_without_splitting_items():
    chunks = list(chunk_by_cost(np.array([2, 3, 9, 0, 1, 4, 1]), 5))
    assert chunks == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]


def test_arrow_batch_size_is_capped_unless_overridden(spark):
    df = spark.range(0, 400, 1, 1).selectExpr("repeat(string(id % 10), 100000) AS text")

    def get_max_batch_bytes() -> int:
        sizes_df = map_slices(
            df, lambda batch: {"held": [batch.get_total_buffer_size()]}, "held LONG"
        )
        return sizes_df.agg(F.max("held")).first()[0]

    assert get_max_batch_bytes() < 1.5 * TRANSFER_BYTES
    with session_settings(spark, {TRANSFER_SETTING: "64m"}):
        assert get_max_batch_bytes() > 5 * TRANSFER_BYTES


def test_offsets_accumulate_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 7 * 1000000000 AS amount")
    with session_settings(spark, MANY_PARTITIONS):
        actual = sorted_tuples(with_offsets(df, [F.desc("id")], "amount"))[::-1]
    assert [row[2] for row in actual] == [0, *accumulate(row[1] for row in actual[:-1])]


def test_skew_join_matches_plain_join_and_balances_partitions(spark, no_broadcasts):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(8000).selectExpr("id AS key", "id + 1 AS fact")
    with session_settings(spark, MANY_PARTITIONS):
        joined_df = skew_join(skewed_df, lookup_df, "key", "left").withColumn(
            "task", F.spark_partition_id()
        )
        actual = sorted_tuples(joined_df, "id", "fact", "task")
    assert [row[:2] for row in actual] == sorted_tuples(
        skewed_df.join(lookup_df, "key", "left"), "id", "fact"
    )
    assert np.bincount([row[2] for row in actual]).max() < 0.2 * len(actual)


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
def test_unmatched_documents_bypass_shuffle(spark, no_broadcasts, monkeypatch, how):
    shuffled_counts = []

    def balanced_join_spy(df, *args):
        shuffled_counts.append(df.count())
        return balanced_join(df, *args)

    monkeypatch.setattr("debtlens.llm.corpus.balanced_join", balanced_join_spy)
    rows = [(n, "known" if n % 50 == 0 else "other") for n in range(2000)]
    docs_df = corpus(
        spark, [*rows, (None, "known"), (None, None), (50, "known"), (50, "other")]
    )
    has_match = F.col("text").eqNullSafe("known")
    lookup_df = materialise(
        docs_df.where(has_match)
        .select(*row_key_columns(), F.lit(1).alias("n"))
        .distinct(),
        "facts",
    )
    joined_df = join_on_row_key(docs_df, lookup_df, how)
    expected_df = {"left": docs_df, "anti": docs_df.where(~has_match)}.get(
        how, docs_df.where(has_match)
    )
    assert sorted_tuples(joined_df.select("row.*")) == sorted_tuples(expected_df)
    assert 42 <= sum(shuffled_counts) < 100
    if how in ("inner", "left"):
        assert sorted_tuples(joined_df.where("n = 1").select("row.*")) == sorted_tuples(
            docs_df.where(has_match)
        )


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(1).permutation(40).tolist()
    edges = [*zip(path, path[1:]), *((150, n) for n in range(100, 200)), (300, 300)]
    roots = sorted_tuples(
        connected_components(spark.createDataFrame(edges, "node LONG, other LONG"))
    )
    assert roots == [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in range(101, 200)),
    ]


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs_df = corpus(spark, [(n, f"text {n}") for n in range(50)] * 2)
    labels_df = make_labels_df(
        spark, [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1), (4, 0)]
    )
    assert sorted_tuples(sample_labelled_docs(docs_df, labels_df, 10)) == [
        (1, 1, "text 1"),
        (4, 0, "text 4"),
    ]
    assert (
        sample_labelled_docs(
            docs_df, make_labels_df(spark, [(n, 1) for n in range(50)]), 10
        ).count()
        == 10
    )


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(2000), rng.normal(size=(2000, 6))])
    labels = rng.random(2000) < sigmoid(2 * features[:, 1] - features[:, 2])
    weights = fit_logistic(
        features, labels.astype(float), np.zeros(7), ridge=1e-9, lasso=60
    )
    gradient = features.T @ (sigmoid(features @ weights) - labels)
    assert not weights[3:].any() and np.abs(gradient[3:]).max() < 60
    assert gradient[:3] == approx([0, -60, 60], abs=0.1)
