"""Test the quality rules against a pure-Python reference. The low-quality text is synthetic."""

import random
import re
from collections import Counter

import pytest

from debtlens.llm import quality_rules as rules
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    random_words,
    split_words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FAILING_TEXT_BY_RULE = {
    "too_few_words": random_text(49, 1),
    "repeated_phrases": f"{random_text(30, 2)} " * 2,
    "many_symbols": "# ".join(random_words(60, 3)),
    "odd_word_length": " ".join(word * 3 for word in random_words(60, 4)),
    "duplicate_lines": random_text(90, 5) + "\nhome" * 5,
    "mostly_capitals": random_text(60, 6).upper(),
    "few_letters": " 1234567 ".join(random_words(60, 7)),
    "mostly_bullets": "\n".join(f" - {random_text(9, n)}" for n in range(8)),
    "many_ellipses": "\r\n".join(f"{random_text(9, n)}..." for n in range(8)),
}


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    two_warning_text = "\n".join(f"- {random_text(9, n)}…" for n in range(8))
    rows = [
        *enumerate(FAILING_TEXT_BY_RULE.values()),
        (20, random_text(50, 0)),
        (21, two_warning_text),
        (22, None),
    ]
    return rules.write_quality_metrics(
        corpus(spark, rows), f"{tmp_path_factory.mktemp('rules')}/ledger"
    )


def test_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    alphabet = [
        "a",
        "b",
        "A",
        "😀",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\u00a0",
        "\x85",
    ]
    rows = [
        (n, "".join(rng.choices(alphabet, k=n)), None) for n in range(300)
    ] + edge_case_rows()
    metrics_df = rules.write_quality_metrics(corpus(spark, rows), f"{tmp_path}/ledger")
    assert sorted_tuples(metrics_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (n, *compute_expected_metrics(t)) for n, t, _ in rows
    )


def test_each_rule_sets_its_own_bit(ledger):
    bits = [rules.RULE_BITS[name] for name in FAILING_TEXT_BY_RULE]
    assert list(FAILING_TEXT_BY_RULE) == list(rules.RULES)
    assert sorted_tuples(ledger, "doc_id", "failures") == [
        *enumerate(bits),
        (20, 0),
        (21, 384),
        (22, 1),
    ]


def test_policies_evaluate_stored_failure_bitmask(ledger):
    def get_kept_doc_ids(policy):
        rows = rules.apply_policy(ledger, policy).collect()
        return sorted(row.doc_id for row in rows if row.kept)

    assert {policy.version: get_kept_doc_ids(policy) for policy in rules.POLICIES} == {
        "base-1": [2, 3, 4, 5, 6, 7, 8, 20, 21],
        "standard-1": [3, 4, 7, 8, 20],
        "strict-1": [20],
    }
    with pytest.raises(ValueError, match="Unknown quality rules: typos"):
        rules.QualityPolicy("mine-1", ("typos",))


def test_ablations_count_rejections_unique_to_each_rule(ledger):
    ablations = {
        row[1]: row[2:]
        for row in sorted_tuples(
            rules.compute_rule_ablations(ledger, [rules.STANDARD_POLICY])
        )
    }
    assert ablations["too_few_words"] == (5, 2, 2, 49)
    assert ablations["mostly_bullets"] == (5, 2, 1, 80)
    assert ablations["duplicate_lines"] == (5, 1, 0, 0)


def test_handles_empty_input(spark, tmp_path):
    metrics_df = rules.write_quality_metrics(corpus(spark, []), f"{tmp_path}/ledger")
    assert (
        rules.apply_policy(metrics_df).count()
        == rules.compute_rule_ablations(metrics_df).count()
        == 0
    )
