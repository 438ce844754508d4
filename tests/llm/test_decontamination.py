"""Tests for benchmark decontamination, using brute-force references and injected items."""

import numpy as np
import pytest
from pytest import approx

from debtlens.llm import decontamination, shingle_screen
from debtlens.llm.corpus import select_texts
from debtlens.llm.decontamination import (
    LeakSearchConfig,
    build_contamination_report,
    decontaminate,
    find_leaks,
)
from debtlens.llm.simhash import HammingIndex, WindowHasher
from tests.builders import sorted_tuples
from tests.llm.corpora import (
    make_benchmark_df,
    corpus,
    replace_words,
    sort_rows,
    edge_case_rows,
    random_text,
)

BENCHMARK_ITEMS = {
    length: random_text(length, ("item", length))
    for length in (*range(8, 62), 201, 202, 700)
}


def random_hashes(count: int) -> np.ndarray:
    return np.random.default_rng(count).integers(0, 2**64, count, np.uint64)


def weighted_shingle_overlap(item: str, text: str) -> float:
    words = item.split()
    shingles = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
    weights = {shingle: len(shingle.encode()) - 4 for shingle in shingles}
    return sum(weights[s] for s in shingles if f" {s} " in f" {text} ") / sum(
        weights.values()
    )


@pytest.mark.parametrize("width", [1, 10, 255])
def test_window_fingerprints_match_bitwise_majority(width):
    hashes = random_hashes(3000)
    starts = np.arange(0, 2700, 37)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int)
    majority_bits = np.array(
        [2 * bits[i : i + width].sum(axis=0) > width for i in starts]
    )
    expected = np.packbits(majority_bits).view(np.uint64)
    assert np.array_equal(WindowHasher(hashes).fingerprints(starts, width), expected)


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    hashes = random_hashes(300)
    noise = (
        np.random.default_rng(0).random((3000, 64))
        < np.linspace(0, 0.25, 3000)[:, None]
    )
    queries = np.tile(hashes, 10) ^ np.packbits(noise).view(np.uint64)
    actual = {
        pair
        for batch in HammingIndex(hashes, radius).search(queries)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ hashes) <= radius))
    )


@pytest.mark.parametrize("block_bytes", [2**18, 8000])
def test_finds_exact_matches_at_any_length_and_offset(spark, block_bytes):
    rows = [
        (
            100 * length + offset,
            f"{random_text(offset, 'lead')} {text} {random_text(offset % 2 * 9, 'tail')}",
        )
        for length, text in BENCHMARK_ITEMS.items()
        for offset in range(17)
    ]
    config = LeakSearchConfig(block_bytes=block_bytes)
    leaks_df = find_leaks(
        corpus(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS.items()), config
    )
    expected = [(doc_id, *divmod(doc_id, 100), 1) for doc_id, _ in rows]
    assert (
        sorted_tuples(leaks_df, "doc_id", "item_id", "first_word", "similarity")
        == expected
    )


@pytest.mark.parametrize("block_bytes", [2**18, 12_000])
def test_scores_edited_items_by_weighted_shingle_overlap(spark, block_bytes):
    item = BENCHMARK_ITEMS[60]
    words = item.split()
    variants = {
        1: item.upper().replace(" ", ",\n"),
        2: replace_words(item, [30]),
        3: " ".join([*words[:20], "inserted", *words[20:]]),
        4: replace_words(item, [10, 20, 30, 40]),
        5: " ".join(reversed(words)),
        6: " ".join([*words[:30], random_text(100, "between"), *words[30:]]),
    }
    docs_df = corpus(
        spark,
        [
            (n, f"{random_text(33, n)} {variants[n]} {random_text(9, n)}")
            for n in variants
        ],
    )
    config = LeakSearchConfig(block_bytes=block_bytes)
    assert sorted_tuples(
        build_contamination_report(
            docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS.items()), config
        )
    ) == [
        (1, True, 1, 1),
        *(
            (n, True, 1, approx(weighted_shingle_overlap(item, variants[n])))
            for n in (2, 3)
        ),
        *((n, False, 0, 0) for n in (4, 5, 6)),
    ]


def test_finds_excerpt_of_long_item_at_any_offset(spark):
    words = BENCHMARK_ITEMS[700].split()

    def embed_excerpt(start: int, length: int) -> str:
        return " ".join(
            [
                random_text(start % 23, start),
                *words[start : start + length],
                random_text(9, "end"),
            ]
        )

    contaminated_rows = [(start, embed_excerpt(start, 80)) for start in range(621)]
    clean_rows = [
        (1000 + start, embed_excerpt(start, 40)) for start in range(0, 661, 5)
    ]
    report_df = build_contamination_report(
        corpus(spark, contaminated_rows + clean_rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
    )
    assert sorted_tuples(report_df) == [
        *((doc_id, True, 1, 1) for doc_id, _ in contaminated_rows),
        *((doc_id, False, 0, 0) for doc_id, _ in clean_rows),
    ]


@pytest.mark.parametrize("min_similarity", [0.3, 0.8])
def test_leaks_are_independent_of_block_size(spark, min_similarity):
    skewed_item = f"{'z' * 900} {random_text(40, 'lopsided')}"
    benchmark_df = make_benchmark_df(
        spark,
        [
            *BENCHMARK_ITEMS.items(),
            (1, skewed_item),
            (None, BENCHMARK_ITEMS[9]),
            (2, ""),
            (3, "one"),
        ],
    )
    rows = [
        (
            100 * length + edits,
            f"{random_text(edits, length)} {replace_words(text, range(0, 3 * edits, 3))}",
        )
        for length, text in BENCHMARK_ITEMS.items()
        for edits in range(4)
    ]
    docs_df = corpus(
        spark, [*rows, (1, replace_words(skewed_item, [5, 10, 15])), *edge_case_rows()]
    )
    single_block_leaks, multi_block_leaks = (
        sorted_tuples(
            find_leaks(
                docs_df,
                benchmark_df,
                LeakSearchConfig(min_similarity=min_similarity, block_bytes=size),
            )
        )
        for size in (2**18, 12_000)
    )
    assert multi_block_leaks == single_block_leaks and len(
        single_block_leaks
    ) > 2 * len(BENCHMARK_ITEMS)


def test_prefilter_keeps_only_candidate_documents(spark, monkeypatch):
    words = BENCHMARK_ITEMS[60].split()
    scattered_text = f" {random_text(200, 'between')} ".join(
        " ".join(words[n : n + 5]) for n in range(56)
    )
    rows = [(0, f"{random_text(90, 0)} {BENCHMARK_ITEMS[60]}"), (1, scattered_text)]
    docs_df = select_texts(
        corpus(spark, rows + [(n, random_text(200, n)) for n in range(2, 300)])
    )
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS.items())
    assert sorted_tuples(
        decontamination._filter_candidate_rows(
            docs_df, benchmark_df, LeakSearchConfig()
        ),
        "doc_id",
    ) == [(0,)]
    assert decontamination._filter_candidate_rows(
        docs_df, make_benchmark_df(spark, [(1, "")]), LeakSearchConfig()
    ).isEmpty()
    monkeypatch.setattr(shingle_screen, "MAX_SLOTS", 1)
    assert (
        decontamination._filter_candidate_rows(
            docs_df, benchmark_df, LeakSearchConfig()
        ).count()
        == 300
    )


def test_keeps_edge_case_rows_unless_contaminated(spark, no_broadcasts):
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[20]),
        (9010, BENCHMARK_ITEMS[9]),
        (1, f"{random_text(200_000, 'x')} {BENCHMARK_ITEMS[30]}"),
    ] * 2
    items = [
        (None, BENCHMARK_ITEMS[20]),
        (1, BENCHMARK_ITEMS[9]),
        (1, BENCHMARK_ITEMS[30]),
        (2, None),
        (3, ""),
        (4, "one"),
    ] * 2
    docs_df = corpus(spark, edge_case_rows() + contaminated_rows)
    clean_df = corpus(spark, edge_case_rows())
    assert sorted_tuples(
        decontaminate(docs_df, make_benchmark_df(spark, items))
    ) == sorted_tuples(clean_df)
    report_df = build_contamination_report(
        docs_df, make_benchmark_df(spark, items)
    ).where("contaminated")
    assert sorted_tuples(report_df, "doc_id", "n_items") == sort_rows(
        (row[0], 1) for row in contaminated_rows
    )


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            corpus(spark, [(1, "text")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        build_contamination_report(
            corpus(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS.items())
        ).count()
        == 0
    )
