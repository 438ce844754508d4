"""Heuristic quality rules, evaluated once and stored as a failure bitmask in a metrics table.

The table has one row per document, with its metrics and a bit set for each rule it fails. Policies
are versioned masks over those bits, so evaluating a policy or ablating a rule never rescans the
text. Everything here runs in the JVM.

Each row is evaluated independently, so null and duplicate ids pass through. A null or empty text
has all metrics equal to 0 and fails only `too_few_words`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.llm.corpus import WORD_PATTERN, select_texts

# Failure condition for each rule. A rule's position determines its bit, and stored metrics tables
# depend on that: append new rules at the end, and give a changed rule a new name.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """Keep documents that fail no `fatal` rules and at most `tolerated` of the `warnings` rules."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def __post_init__(self) -> None:
        if unknown := sorted({*self.fatal, *self.warnings} - set(RULES)):
            raise ValueError(f"Unknown quality rules: {', '.join(unknown)}")

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the `failures` bitmask passes this policy."""
        warning_count = F.bit_count(failures.bitwiseAND(_build_bitmask(self.warnings)))
        return (failures.bitwiseAND(_build_bitmask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    fatal=(*BASE_POLICY.fatal, "many_symbols", "mostly_capitals", "few_letters"),
    warnings=("odd_word_length", "duplicate_lines", "mostly_bullets", "many_ellipses"),
    tolerated=1,
)
STRICT_POLICY = QualityPolicy(
    "strict-1", STANDARD_POLICY.fatal + STANDARD_POLICY.warnings
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write each row's `doc_id`, metrics and `failures` bitmask to Parquet and return the table."""
    bit_exprs = (
        f"IF({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    metrics = _compute_metrics(docs).withColumn(
        "failures", F.expr(" | ".join(bit_exprs))
    )
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `kept` flag and the `policy` version that produced it to the metrics table."""
    policy_columns = {
        "kept": policy.keeps(F.col("failures")),
        "policy": F.lit(policy.version),
    }
    return metrics.withColumns(policy_columns)


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count failures per policy and rule, and the documents and words regained without that rule.

    The metrics are first aggregated by failure bitmask. An empty input returns no rows.
    """
    bitmask_counts = metrics.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failures = F.col("failures")
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            (failures.bitwiseAND(RULE_BITS[rule]) != 0).alias("fails"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~RULE_BITS[rule])).alias("kept_without"),
        )
        for policy in policies
        for rule in policy.fatal + policy.warnings
    ]
    return (
        bitmask_counts.select("documents", "words", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(IF(kept, documents, 0)) AS n_kept"),
            F.expr("sum(IF(fails, documents, 0)) AS n_failing"),
            F.expr("sum(IF(kept_without AND NOT kept, documents, 0)) AS n_regained"),
            F.expr("sum(IF(kept_without AND NOT kept, words, 0)) AS words_regained"),
        )
    )


def _build_bitmask(rules: Sequence[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))


def _compute_metrics(docs: DataFrame) -> DataFrame:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern)))

    tokenized_docs = select_texts(docs).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    word_chars = F.length(F.array_join("words", ""))
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        # Each repeated trigram only counts words that do not overlap the previous one.
        "n_repeat_words": F.expr(
            """aggregate(zip_with(repeats, array_prepend(repeats, -3), (own, last) -> own - last),
                0, (covered, gap) -> covered + least(nvl(gap, 0), 3))"""
        ),
        "n_lines": F.size("lines"),
        "n_letters": word_chars - count_matches(r"[^\p{L}\p{M}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matches(r"(?dm)[.…](?<=\.\.\.|…)[ \t\r]*+$"),
    }
    columns = (column.cast("long").alias(name) for name, column in metric_exprs.items())
    return _with_repeated_trigrams(tokenized_docs).select("doc_id", *columns)


def _with_repeated_trigrams(tokenized_docs: DataFrame) -> DataFrame:
    """Add `repeats`, the sorted positions of word trigrams that occur more than once.

    Sorting a text's trigrams makes duplicates adjacent, which is O(n log n) and avoids a shuffle.
    """
    count_sql = "greatest(size(words) - 2, 0)"
    trigrams_sql = f"""sort_array(transform(slice(words, 1, {count_sql}), (word, i) ->
        named_struct('phrase', concat_ws(' ', word, words[i + 1], words[i + 2]), 'at', i)))"""
    repeats_sql = """sort_array(filter(windows, (own, i) ->
        own.phrase = get(windows, i - 1).phrase OR own.phrase = get(windows, i + 1).phrase).at)"""
    return tokenized_docs.withColumn("windows", F.expr(trigrams_sql)).withColumn(
        "repeats", F.expr(repeats_sql)
    )
