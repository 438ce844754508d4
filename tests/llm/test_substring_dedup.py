"""Test substring deduplication against injected duplicates and a quadratic chaining reference."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from debtlens.llm import edited_passages, seed_contexts
from debtlens.llm.chaining import align, chain_anchors
from debtlens.llm.corpus import materialise
from debtlens.llm.substring_dedup import (
    remove_passages,
    find_passages,
    build_passage_report,
)
from debtlens.operators import joins
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    corpus,
    replace_words,
    sort_rows,
    edge_case_rows,
    random_text,
    random_words,
)


def wrap_in_random_text(passage: str, seed: int) -> str:
    return f"{random_text(seed % 90, ('a', seed))} <{seed} {passage} {seed}> {random_text(seed % 7, seed)}"


def contains_aligned_passage(target: list[str], source: list[str]) -> bool:
    """Check by brute force whether 50+ words of `target` align with `source` at identity >= 0.8."""
    neg_inf = -(10**6)
    gap_penalties = 4 * np.arange(len(source) + 1)
    scores_by_length = np.full((51, len(source) + 1), neg_inf)
    scores_by_length[0] = 0
    for word in target:
        is_match = np.array(source) == word
        diagonal_scores = scores_by_length[:, :-1] + np.where(is_match, 1, -4)
        diagonal_scores[0, ~is_match] = neg_inf
        if (diagonal_scores[49:, is_match] >= 0).any():
            return True
        next_scores = scores_by_length - 4
        next_scores[0] = neg_inf
        next_scores[:, 1:] = np.maximum(next_scores[:, 1:], diagonal_scores)
        next_scores = (
            np.maximum.accumulate(next_scores + gap_penalties, axis=1) - gap_penalties
        )
        scores_by_length[1:] = next_scores[:-1]
        scores_by_length[50] = np.maximum(scores_by_length[50], next_scores[50])
    return False


@pytest.mark.parametrize("seed", range(5))
def test_first_chain_has_highest_score(seed):
    rng = random.Random(seed)
    anchors = [
        (60 * n, 60 * n + 2 * rng.randint(-150, 150) + n % 2) for n in range(5, 90)
    ]

    def score_link(prev_anchor, next_anchor):
        return 48 - 0.1 * (sum(next_anchor) - sum(prev_anchor))

    best_scores = {}
    for anchor in anchors:
        best_scores[anchor] = max(
            [
                48,
                *(
                    best_scores[a] + score_link(a, anchor)
                    for a in best_scores
                    if a[1] < anchor[1]
                ),
            ]
        )
    chains = list(chain_anchors(anchors))
    assert 48 + sum(map(score_link, chains[0], chains[0][1:])) == approx(
        max(best_scores.values())
    )
    assert sorted(anchor for chain in chains for anchor in chain) == anchors


def test_alignment_spans_edits_and_short_gaps_but_splits_at_long_gaps():
    source = list(range(300))
    target = [
        *source[:40],
        -1,
        *source[41:70],
        *source[73:120],
        *[-2] * 9,
        *source[120:200],
    ]
    target += [-3] * 30 + source[200:]
    first, second = align(target, source, [(10, 10), (136, 130), (246, 210)], 0.8)
    assert first == (0, 206, 0, 200, 196, 13) and second == (236, 336, 200, 300, 100, 0)


def test_removes_duplicate_passages_except_first_occurrence(spark, no_broadcasts):
    exact = {n: random_text(50 + n % 3 * 40, ("exact", n)) for n in range(40)}
    fuzzy = random_text(120, "fuzzy")
    short = random_text(49, "short")
    common = random_text(60, "common")
    duplicates = {
        **{100 + n: passage for n, passage in exact.items()},
        200: replace_words(fuzzy, [30, 60, 61, 90]).replace(" ", "\n"),
        **dict.fromkeys(range(301, 600), common),
    }
    originals = {**exact, 50: fuzzy, 60: short, 61: short, 300: common}
    docs = corpus(
        spark,
        [
            (n, wrap_in_random_text(text, n))
            for n, text in (originals | duplicates).items()
        ],
    )
    passages = materialise(find_passages(docs), "passages")

    assert sorted_tuples(passages, "doc_id", "source_id", "identity") == [
        *((100 + n, n, 1) for n in exact),
        (200, 50, approx(116 / 120)),
        *((n, 300, 1) for n in range(301, 600)),
    ]
    assert sorted_tuples(build_passage_report(docs, passages)) == sort_rows(
        [(n, 0, 0, wrap_in_random_text(text, n)) for n, text in originals.items()]
        + [
            (n, 1, len(text.split()), wrap_in_random_text("", n))
            for n, text in duplicates.items()
        ]
    )


def test_overlapping_passages_from_two_sources_are_removed_once(spark):
    start, middle, end, other = (
        random_text(60, name) for name in ("start", "middle", "end", "other")
    )
    rows = [(1, f"{start} {middle}"), (2, f"{other} {middle} {end}")]
    docs = corpus(spark, [*rows, (3, f"é {start} {middle} {end} ü {other} ß")])
    assert sorted_tuples(build_passage_report(docs, find_passages(docs)))[1:] == [
        (2, 1, 60, f"{other}  {end}"),
        (3, 2, 240, "é  ü  ß"),
    ]


def test_finds_all_exact_duplicates_when_seeds_first_occur_in_fragments(spark):
    rng = random.Random(0)
    passage = random_text(70, "passage").split()
    doc_words = [passage[:45], passage[25:], passage, ["é", *passage]]
    for _ in range(150):
        doc_words.append(
            "".join(word * rng.randint(14, 16) for word in rng.choices("abcd", k=9))
        )
    docs = corpus(spark, [(n, " ".join(words)) for n, words in enumerate(doc_words)])
    matches = find_passages(docs).collect()
    matched_positions = {
        (row.doc_id, pos)
        for row in matches
        for pos in range(row.start_word, row.end_word)
    }

    first_doc_by_ngram = {}
    duplicate_positions = set()
    for n, words in enumerate(doc_words):
        for start in range(len(words) - 49):
            if first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), n) < n:
                duplicate_positions |= {(n, pos) for pos in range(start, start + 50)}
    assert len(duplicate_positions) > 1000 and duplicate_positions <= matched_positions
    assert {pair for pair in matched_positions if pair[0] < 4} == {
        (3, pos) for pos in range(1, 71)
    }
    for row in matches:
        span_bytes = " ".join(doc_words[row.doc_id]).encode()[
            row.start_byte : row.end_byte
        ]
        assert span_bytes.decode() == " ".join(
            doc_words[row.doc_id][row.start_word : row.end_word]
        )


def test_finds_near_duplicate_when_seeds_first_occur_in_fragments(spark):
    rows, expected = [], []
    for n_copies in (1, 40):
        passage = random_text(70, ("passage", n_copies))
        fragments = [" ".join(passage.split()[:48]), " ".join(passage.split()[22:])]
        # The word substitution is synthetic.
        rows += [*fragments * n_copies, passage, replace_words(passage, [35])]
        expected.append((len(rows) - 1, len(rows) - 2, 0, 70))
    grouped_matches = find_passages(corpus(spark, list(enumerate(rows)))).groupBy(
        "doc_id", "source_id"
    )
    assert (
        sorted_tuples(grouped_matches.agg(F.min("start_word"), F.max("end_word")))
        == expected
    )


def test_matches_brute_force_on_passages_with_up_to_20_percent_edits(spark):
    rng, rows, expected = random.Random(0), [], set()
    for case in range(150):
        passage, step = (
            random_words(55 + case % 6, ("passage", case)),
            (10, 7, 6, 5, 4)[case % 5],
        )
        # The substitutions, deletions and insertions are synthetic.
        segments = [[word] for word in passage]
        for pos in range(step - 1, len(passage), step):
            segments[pos] = rng.choice([["x"], ["x"], [], [passage[pos], "x"]])
        source = wrap_in_random_text(" ".join(passage), 2 * case)
        target = wrap_in_random_text(
            " ".join(word for segment in segments for word in segment), 2 * case + 1
        )
        rows += [source, target]
        if contains_aligned_passage(target.split(), source.split()):
            expected.add((2 * case + 1, 2 * case))
    matches = find_passages(corpus(spark, list(enumerate(rows)))).collect()
    assert 100 < len(expected) < 150
    assert {(row.doc_id, row.source_id) for row in matches} == expected
    assert all(
        row.identity >= 0.8 and row.end_word - row.start_word >= 50 for row in matches
    )


def test_finds_passage_whose_only_seeds_are_in_a_common_line(spark, monkeypatch):
    monkeypatch.setattr(edited_passages, "BLOCK_CONTEXTS", 32)
    monkeypatch.setattr(edited_passages, "SHARE_BYTES", 30_000)
    rows = [f"{random_text(20, 'line')} {random_text(23, n)}" for n in range(90)]
    rows.append(f"{random_text(20, 'line')} {random_text(32, 'ending')}")
    # The word substitutions are synthetic.
    rows += [replace_words(rows[90], range(20, 52, 4), n) for n in range(9)]
    docs = corpus(spark, list(enumerate(rows)))
    report = build_passage_report(docs, find_passages(docs)).where(
        "n_removed_words > 0"
    )
    assert sorted_tuples(report) == [(n, 1, 52, "") for n in range(91, 100)]


@pytest.mark.parametrize("vocabulary", [2, 5, 40, 2**32 - 1])
@pytest.mark.parametrize("reach", [2, 62, 63, 70])
def test_alignment_scores_never_exceed_upper_bound(vocabulary, reach):
    rng = np.random.default_rng(0)
    texts = rng.integers(1, vocabulary, (300, 2, 2 * reach), np.uint32, endpoint=True)
    # The word deletions are synthetic.
    word_indices = np.argsort(rng.random((2, *texts.shape)) < 0.1, kind="stable")[
        ..., :reach
    ]
    is_within_text = np.arange(reach) < rng.integers(0, 2 * reach, (2, 300, 2, 1))
    targets, sources = (
        np.take_along_axis(texts[None], word_indices, -1) * is_within_text
    )
    exact_scores = seed_contexts._extensions(targets, sources, 1, 4)
    assert (seed_contexts._ceilings(targets, sources, 1, 4) >= exact_scores).all()


def test_skips_alignment_for_permuted_words(monkeypatch):
    rng = np.random.default_rng(0)
    batch_sizes = []
    original_extensions = seed_contexts._extensions

    def extensions_spy(targets, *args):
        batch_sizes.append(len(targets))
        return original_extensions(targets, *args)

    monkeypatch.setattr(seed_contexts, "_extensions", extensions_spy)
    contexts = rng.permuted(
        np.tile(np.arange(1, 63, dtype=np.uint32), (40, 2, 1)), axis=2
    )
    contexts[39] = contexts[7]
    aligner = seed_contexts.ContextAligner(4, 50, 0.8)
    matches = aligner.passages(
        np.zeros(40, np.int64), np.arange(40), np.ones(40, bool), contexts
    )
    assert matches.tolist() == [[39, 7, 62, 62, 128, 0]] and batch_sizes == [1, 1]


def test_repeated_word_is_looked_up_once(monkeypatch):
    lookup_counts = []
    original_ranges = seed_contexts.ranges

    def ranges_spy(starts, lengths):
        lookup_counts.append(np.count_nonzero(lengths))
        return original_ranges(starts, lengths)

    monkeypatch.setattr(seed_contexts, "ranges", ranges_spy)
    contexts = np.tile(np.repeat(np.arange(1, 32, dtype=np.uint32), 2), (2, 2, 1))
    aligner = seed_contexts.ContextAligner(4, 50, 0.8)
    matches = aligner.passages(
        np.zeros(2, np.int64), np.arange(2), np.ones(2, bool), contexts
    )
    assert matches.tolist() == [[1, 0, 62, 62, 128, 0]] and lookup_counts == [62]


def test_seed_shard_count_does_not_affect_text_reads_or_results(spark, monkeypatch):
    passages = [random_text(59, ("passage", n)) for n in range(20)]
    # The word substitutions are synthetic.
    rows = passages + [replace_words(passage, range(4, 59, 5)) for passage in passages]
    docs = corpus(spark, list(enumerate(rows))).select("doc_id", "text")
    empty_spans_df = spark.createDataFrame(
        [], "id_key LONG, row_hash LONG, start_word INT, end_word INT"
    )
    texts_read = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow

    def count_text_rows(batches):
        for batch in batches:
            texts_read.add(len(batch) * ("text" in batch.schema.names))
            yield batch

    def counting_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: func(count_text_rows(batches)), schema)

    monkeypatch.setattr(type(docs), "mapInArrow", counting_map_in_arrow)
    for n_shards, broadcast_bytes in ((3, joins.MAX_BROADCAST_BYTES), (2, -1)):
        monkeypatch.setattr(
            edited_passages, "SHARE_BYTES", len("".join(rows)) // n_shards + 1
        )
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
        texts_read.value, aligner = 0, seed_contexts.ContextAligner(4, 50, 0.8)
        matches = edited_passages.find_edited_passages(
            docs, empty_spans_df, aligner
        ).collect()
        spans = {
            (row.doc_id, row.source_id, row.start_word, row.end_word) for row in matches
        }
        assert spans == {(20 + n, n, 0, 59) for n in range(20)}
        assert texts_read.value == len(rows) + len(passages)


@pytest.mark.parametrize("identity", [0.4, 0.7, 0.8, 0.9])
def test_prefilter_has_no_false_negatives(identity):
    rng = np.random.default_rng(0)
    aligner = seed_contexts.ContextAligner(4, 50, identity)
    context_length = int(50 / identity)
    texts = np.repeat(
        rng.integers(1, 2**32, (300, 2, 2 * context_length), np.uint32), 2, axis=0
    )
    # The word substitutions and deletions are synthetic.
    is_changed, is_dropped = rng.random((2, *texts.shape)) < 0.5 * (1 - identity)
    texts[is_changed] = rng.integers(1, 2**32, is_changed.sum(), np.uint32)
    contexts = np.take_along_axis(
        texts, np.argsort(is_dropped, kind="stable")[..., :context_length], -1
    )
    aligner_args = np.arange(600) // 2, np.arange(600), np.ones(600, bool), contexts
    targets = aligner.passages(*aligner_args)[:, 0]
    assert 0 < len(targets) < 300 and aligner.screen(*aligner_args)[targets].all()


def test_prefilter_drops_targets_sharing_only_a_phrase_and_common_words():
    rng = np.random.default_rng(0)
    contexts = rng.choice(rng.integers(1, 2**32, 2000, np.uint32), (500, 2, 62))
    contexts[:, 1, :4], contexts[499] = contexts[7, 1, :4], contexts[7]
    aligner = seed_contexts.ContextAligner(4, 50, 0.8)
    is_candidate = aligner.screen(
        np.zeros(500, np.int64), np.arange(500), np.ones(500, bool), contexts
    )
    assert is_candidate[499] and is_candidate.sum() < 10


def test_finds_highly_repetitive_passage():
    contexts = np.tile(np.repeat(np.array([1, 2], np.uint32), 31), (2, 2, 1))
    aligner = seed_contexts.ContextAligner(4, 50, 0.8)
    matches = aligner.passages(
        np.zeros(2, np.int64), np.arange(2), np.ones(2, bool), contexts
    )
    assert matches.tolist() == [[1, 0, 62, 62, 128, 0]]


def test_preserves_edge_case_rows_and_trims_duplicate_rows_identically(spark):
    suffix = " ".join(random_text(200_000, "long").split()[-50:])
    null_id_row = (None, suffix, "a")
    copies = [
        (9100, f"{suffix}!", "a"),
        *[(9200, suffix, "a")] * 2,
        (9200, "other words", "a"),
    ]
    docs = corpus(spark, [*edge_case_rows(), null_id_row, *copies])
    expected = [
        *edge_case_rows(),
        null_id_row,
        copies[0],
        *[(9200, "", "a")] * 2,
        copies[3],
    ]
    assert sorted_tuples(remove_passages(docs, find_passages(docs))) == sorted_tuples(
        corpus(spark, expected)
    )


def test_handles_empty_input(spark):
    docs = corpus(spark, [])
    assert build_passage_report(docs, find_passages(docs)).count() == 0
