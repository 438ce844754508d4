"""Test the rule ensemble on held-out documents. The low-quality text is synthetic."""

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from debtlens.llm.quality_classifier import STATISTICS, fit_quality_model, score_quality
from debtlens.llm.rule_ensemble import fit_rule_ensemble
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    corpus,
    sort_rows,
    make_labels_df,
    edge_case_rows,
    random_words,
)

TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(word for word in words[:9] for _ in range(12)),
)


def make_document(doc_id: int) -> str:
    words = random_words(30 + doc_id % 90, doc_id)
    return " ".join(words) if doc_id % 4 else TEXT_CORRUPTIONS[doc_id % 3](words)


def test_classifies_held_out_documents_with_few_rules(spark):
    rows = [(n, make_document(n)) for n in range(400)] + edge_case_rows()
    docs = corpus(spark, rows)
    model = fit_quality_model(
        docs, make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(300)])
    )
    scores = sorted_tuples(score_quality(docs, model), "doc_id", "score")
    assert 1 <= len(model.weights) <= 12
    assert [row[:1] for row in scores] == sort_rows(row[:1] for row in rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score > 0.5) == (n % 4 > 0) for n, score in scores if n in range(300, 400)
    )


def test_learns_conjunction_and_compiles_it_to_sql(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in "abcd"}
    labels = (features["a"] > 0.6) & (features["b"] <= 0.3)
    model = fit_rule_ensemble(features, labels.astype(int))
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {(c.statistic, c.above, round(c.threshold, 2)) for c in top_rule} == {
        ("a", True, 0.6),
        ("b", False, 0.3),
    }
    samples_df = spark.sql(
        "SELECT *, .5 c, .5 d FROM VALUES (.9, .1), (.9, .9), (.1, .1) AS t(a, b)"
    )
    probabilities = [row[0] for row in samples_df.select(F.expr(model.sql())).collect()]
    assert probabilities == approx([1, 0, 0], abs=0.05)


def test_returns_statistics_and_default_score_without_labels(spark):
    docs = corpus(spark, [(1, "Go go go go 42!\n#"), (2, None)])
    model = fit_quality_model(docs, make_labels_df(spark, []))
    first, second = sorted_tuples(
        score_quality(docs, model), "doc_id", "score", *STATISTICS
    )
    char_ratios = [count / 17 for count in (1, 2, 1, 0, 1, 1)]
    assert first == approx((1, 0.5, 6, 2, 4 / 6, 2 / 6, 0, *char_ratios))
    assert second == (2, 0.5, *[0] * len(STATISTICS))
    assert score_quality(corpus(spark, []), model).count() == 0


def test_single_class_labels_yield_smoothed_prior():
    model = fit_rule_ensemble({"a": np.arange(8.0)}, np.ones(8))
    assert not model.weights and model.intercept == approx(np.log(9))
