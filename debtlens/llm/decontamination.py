"""Detect benchmark contamination with SimHash candidate search and weighted shingle verification.

Items are bucketed by length. For each bucket, a window slightly shorter than its items slides over
every text, and a Hamming index returns all item windows within the radius. The stride is small
enough that a verbatim item always becomes a candidate. A candidate is accepted if the text at that
position contains enough of the item's shingles, each weighted by the length of its words.

Long items, such as reading passages, can also leak as excerpts, so they are split into overlapping
sections and scored by the best-matching one. Any verbatim excerpt at least 25% longer than a
section contains a complete section and is always found.

The benchmark is broadcast in blocks of bounded size, and documents are not shuffled. The search
scans them once: with multiple blocks, a prefilter materialises the texts that have enough benchmark
shingles close together to match, and each block searches only those. This does not affect results.

Case and ASCII punctuation are ignored. Matching depends only on text, so document and item ids may
be null or duplicated. Items that are null, empty or too short never match.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.arrays import (
    lengths_to_offsets,
    chunk_by_cost,
    find_sorted,
    mix64,
    parent_indices,
    ranges,
)
from debtlens.llm.batches import Columns, batch_to_columns, map_partitions, map_slices
from debtlens.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    row_key_columns,
    materialise,
    select_texts,
)
from debtlens.llm.shingle_screen import ShingleScreen
from debtlens.llm.simhash import MAX_WINDOW_WORDS, HammingIndex, WindowHasher
from debtlens.llm.words import TokenizedTexts

_LEAKS_SCHEMA = """doc_id BIGINT, id_key BIGINT, row_hash BIGINT, item_id BIGINT,
    first_word BIGINT, similarity DOUBLE"""
_REPORT_SCHEMA = (
    "doc_id BIGINT, contaminated BOOLEAN, n_items BIGINT, similarity DOUBLE"
)
_SHINGLE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for benchmark leak detection."""

    shingle_words: int = 5
    min_similarity: float = (
        0.8  # Fraction of an item's shingle weight that must be present.
    )
    min_item_words: int = (
        8  # Shorter items are indistinguishable from ordinary phrases.
    )
    section_words: int = 64  # Longer items are split into sections of this length.
    radius: int = 11  # Maximum Hamming distance between two 64-bit window fingerprints.
    block_bytes: int = 2**18  # Bytes of benchmark text indexed at a time.

    def __post_init__(self) -> None:
        if not max(self.shingle_words, 4) <= self.min_item_words <= MAX_WINDOW_WORDS:
            raise ValueError(
                f"min_item_words must cover a shingle and be 4 to {MAX_WINDOW_WORDS}"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")
        if self.section_words < self.min_item_words:
            raise ValueError("section_words cannot be less than min_item_words")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best match for each document and `benchmark` item (item_id, text) found in it.

    The columns are `doc_id`, the row key, `item_id`, and the match's `first_word` and `similarity`.
    """
    return _find_leaks_in_blocks(docs, *_materialise_items(benchmark, search), search)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the maximum `similarity` (0 if clean) per row.

    A single block is reported in one scan. With multiple blocks, leaks are aggregated first.
    """
    items, num_blocks = _materialise_items(benchmark, search)
    if num_blocks == 1:
        return _search_block(
            select_texts(docs), items, search, _build_report_rows, _REPORT_SCHEMA
        )
    leaks = (
        _find_leaks_in_blocks(docs, items, num_blocks, search)
        .distinct()
        .groupBy(*ROW_KEY)
    )
    leaks = leaks.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return join_on_row_key(
        select_texts(docs), materialise(leaks, "leaks"), "left"
    ).selectExpr(
        "row.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "nvl(similarity, 0) AS similarity",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item."""
    leaks = find_leaks(docs, benchmark, search).select(*ROW_KEY).distinct()
    return join_on_row_key(docs, materialise(leaks, "leaks"), "anti").select("row.*")


def _materialise_items(
    benchmark: DataFrame, search: LeakSearchConfig
) -> tuple[DataFrame, int]:
    """Deduplicate and materialise the items, and return them with the number of blocks needed."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna(
        subset="text"
    )
    items = materialise(items.distinct(), "benchmark")
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    return items, math.ceil(total_bytes / search.block_bytes)


def _find_leaks_in_blocks(
    docs: DataFrame, items: DataFrame, num_blocks: int, search: LeakSearchConfig
) -> DataFrame:
    keyed_docs = select_texts(docs, *row_key_columns())
    if num_blocks > 1:
        keyed_docs = _filter_candidate_rows(keyed_docs, items, search)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    blocks = (items.where(block_id == n) for n in range(num_blocks))
    block_leaks = (
        _search_block(keyed_docs, block, search, _build_leak_rows, _LEAKS_SCHEMA)
        for block in blocks
    )
    return reduce(DataFrame.unionByName, block_leaks)


def _filter_candidate_rows(
    keyed_docs: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return every row that could match one of `items`, plus a few false positives."""
    requirements = map_slices(
        items,
        partial(_compute_match_requirements, search),
        "shingle BIGINT, hits BIGINT, span BIGINT",
    )
    screen = ShingleScreen.of(materialise(requirements, "benchmark-shingles"))
    screen_bc = keyed_docs.sparkSession.sparkContext.broadcast(screen)

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        shingles, counts = _tokenize(batch["text"]).shingles(search.shingle_words)
        return batch_to_columns(batch.filter(screen_bc.value.passes(shingles, counts)))

    candidates = materialise(
        map_slices(keyed_docs, filter_batch, keyed_docs.schema.toDDL()), "suspects"
    )
    screen_bc.unpersist()
    return candidates


def _compute_match_requirements(
    search: LeakSearchConfig, items: pa.RecordBatch
) -> Columns:
    """Return each section's shingles, its verification `span` and the minimum `hits` to match."""
    words = _tokenize(_split_into_sections(items["text"], search.section_words)[0])
    shingles, sizes, weights = _weighted_shingles(words, search.shingle_words)
    section_idx = parent_indices(sizes)
    max_weights = np.ones(len(sizes), np.int64)
    np.maximum.at(max_weights, section_idx, weights)
    required_weights = search.min_similarity * np.bincount(
        section_idx, weights, len(sizes)
    )
    min_hits = np.maximum(np.ceil(required_weights / max_weights - 1e-9), 1).astype(
        np.int64
    )
    is_searchable = words.counts[section_idx] >= search.min_item_words
    return {
        "shingle": shingles.view(np.int64)[is_searchable],
        "hits": min_hits[section_idx[is_searchable]],
        "span": (sizes + 2 * _match_margin(sizes))[section_idx[is_searchable]],
    }


def _search_block(
    docs: DataFrame,
    items: DataFrame,
    search: LeakSearchConfig,
    build_rows: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Broadcast `items` and apply `build_rows` to each batch of `docs` and its matches."""
    items_bc = docs.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = _ItemIndex(items_bc.value["text"], search)
        item_ids = items_bc.value["item_id"].combine_chunks()
        column_names = ["row", "item_id", "first_word", "similarity"]
        for batch in slices:
            row_idx, item_idx, *match_columns = index.matches(batch["text"])
            yield build_rows(
                batch,
                pa.record_batch(
                    [row_idx, item_ids.take(item_idx), *match_columns], column_names
                ),
            )

    return map_partitions(docs, search_partition, schema)


def _build_leak_rows(batch: pa.RecordBatch, matches: pa.RecordBatch) -> Columns:
    return batch_to_columns(
        batch.drop_columns("text").take(matches["row"])
    ) | batch_to_columns(matches)


def _build_report_rows(batch: pa.RecordBatch, matches: pa.RecordBatch) -> Columns:
    distinct_matches = (
        pa.table(matches)
        .group_by(matches.schema.names, use_threads=False)
        .aggregate([])
    )
    row_idx = distinct_matches["row"].to_numpy()
    max_similarity = np.zeros(batch.num_rows)
    np.maximum.at(max_similarity, row_idx, distinct_matches["similarity"].to_numpy())
    counts = np.bincount(row_idx, minlength=batch.num_rows)
    return batch_to_columns(batch) | {
        "contaminated": counts > 0,
        "n_items": counts,
        "similarity": max_similarity,
    }


def _tokenize(column: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(column, lower=True, separators=string.punctuation)


def _weighted_shingles(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all shingles, their count per text, and their weights (total word length in bytes)."""
    shingles, counts = words.shingles(shingle_words)
    first_word = ranges(words.bounds[:-1], counts)
    byte_offsets = lengths_to_offsets(words.ends - words.starts)
    return (
        shingles,
        counts,
        byte_offsets[first_word + shingle_words] - byte_offsets[first_word],
    )


def _match_margin(shingle_counts: np.ndarray) -> np.ndarray:
    """Return how many shingles a match may extend past either end of each item."""
    return shingle_counts // 8 + 2


def _split_into_sections(
    items: pa.Array, section_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Split items into overlapping sections, and return them with each section's item index."""
    words = _tokenize(items)
    stride = section_words // 4
    max_start = np.maximum(words.counts - section_words, 0)
    counts = np.where(words.counts > 0, -(-max_start // stride) + 1, 0)
    item_idx = parent_indices(counts)
    first_word = words.bounds[item_idx] + np.minimum(
        ranges(0, counts) * stride, max_start[item_idx]
    )
    last_word = first_word + np.minimum(words.counts[item_idx], section_words) - 1
    spans = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
    return (
        pa.array([words.data[start:end].decode() for start, end in spans], pa.string()),
        item_idx,
    )


class _LengthGroup:
    """SimHash index of all fixed-width windows in `items`, which have at least `min_words` each."""

    def __init__(
        self,
        words: TokenizedTexts,
        hasher: WindowHasher,
        items: np.ndarray,
        min_words: int,
        radius: int,
    ):
        self._stride = min_words // 4
        self._width = min_words - self._stride + 1
        window_counts = words.counts[items] - self._width + 1
        self._item = np.repeat(items, window_counts)
        self._offset = ranges(0, window_counts)
        starts = words.bounds[self._item] + self._offset
        self._index = HammingIndex(hasher.fingerprints(starts, self._width), radius)

    def propose(
        self, words: TokenizedTexts, hasher: WindowHasher
    ) -> Iterator[np.ndarray]:
        """Yield candidate matches as rows of (text index, item index, estimated start word)."""
        window_counts = np.maximum((words.counts - self._width) // self._stride + 1, 0)
        text_idx = parent_indices(window_counts)
        offset = ranges(0, window_counts) * self._stride
        fingerprints = hasher.fingerprints(words.bounds[text_idx] + offset, self._width)
        for window_idx, entry_idx in self._index.search(fingerprints):
            start = offset[window_idx] - self._offset[entry_idx]
            yield np.column_stack([text_idx[window_idx], self._item[entry_idx], start])


class _ItemIndex:
    """Index of one benchmark block: item windows bucketed by length, and weighted shingles.

    Each section is treated as a separate item until matches are reported.
    """

    def __init__(self, items: pa.Array, search: LeakSearchConfig):
        self._search = search
        sections, self._item_of = _split_into_sections(items, search.section_words)
        words = _tokenize(sections)
        hasher = WindowHasher(words.hashes)
        bucket_bounds = [search.min_item_words]
        while bucket_bounds[-1] * 3 // 2 <= MAX_WINDOW_WORDS:
            bucket_bounds.append(bucket_bounds[-1] * 3 // 2)
        buckets = np.searchsorted(bucket_bounds, words.counts, "right") - 1
        self._groups = [
            _LengthGroup(
                words,
                hasher,
                np.flatnonzero(buckets == bucket),
                bucket_bounds[bucket],
                search.radius,
            )
            for bucket in np.unique(buckets[buckets >= 0])
        ]

        shingles, self._sizes, weights = _weighted_shingles(words, search.shingle_words)
        item_idx = parent_indices(self._sizes)
        self._keys, first_idx, self._repeats = np.unique(
            shingles + mix64(item_idx), return_index=True, return_counts=True
        )
        self._weights = weights[first_idx]
        self._totals = np.bincount(item_idx, weights, len(items))

    def matches(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Return text index, item index, first word and similarity of each pair's best match."""
        words = _tokenize(column)
        hasher = WindowHasher(words.hashes)
        candidates = [
            rows for group in self._groups for rows in group.propose(words, hasher)
        ]
        candidates = np.unique(
            np.concatenate([np.empty((0, 3), np.int64), *candidates]), axis=0
        )
        similarity, first_word = self._verify(
            words, *np.ascontiguousarray(candidates.T)
        )
        accepted = np.flatnonzero(similarity >= self._search.min_similarity)
        accepted = accepted[np.lexsort((first_word[accepted], -similarity[accepted]))]
        candidates[:, 1] = self._item_of[candidates[:, 1]]
        best = accepted[
            np.unique(candidates[accepted, :2], axis=0, return_index=True)[1]
        ]
        return (*candidates[best, :2].T, first_word[best], similarity[best])

    def _verify(
        self,
        words: TokenizedTexts,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact fraction of item weight in each window, and the first matching word.

        The window is slightly wider than the item to allow for insertions.
        """
        shingles, counts = words.shingles(self._search.shingle_words)
        margin = _match_margin(self._sizes[item_idx])
        window_starts = np.clip(start - margin, 0, counts[text_idx])
        widths = (
            np.clip(
                start + self._sizes[item_idx] + margin, window_starts, counts[text_idx]
            )
            - window_starts
        )
        text_offsets = lengths_to_offsets(counts)[text_idx]
        matched_weight = np.zeros(len(item_idx))
        first_word = window_starts + widths
        for chunk in chunk_by_cost(widths, _SHINGLE_BATCH_SIZE):
            candidate_idx = chunk.start + parent_indices(widths[chunk])
            word_idx = ranges(window_starts[chunk], widths[chunk])
            key_idx = find_sorted(
                self._keys,
                shingles[text_offsets[candidate_idx] + word_idx]
                + mix64(item_idx[candidate_idx]),
            )
            np.minimum.at(
                first_word, candidate_idx[key_idx >= 0], word_idx[key_idx >= 0]
            )
            hits, hit_counts = np.unique(
                (candidate_idx * len(self._keys) + key_idx)[key_idx >= 0],
                return_counts=True,
            )
            candidate_idx, key_idx = np.divmod(hits, len(self._keys))
            np.add.at(
                matched_weight,
                candidate_idx,
                np.minimum(hit_counts, self._repeats[key_idx]) * self._weights[key_idx],
            )
        return matched_weight / self._totals[item_idx], first_word
