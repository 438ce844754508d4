"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Seeds are the minimizers of each text's word k-mers, so identical spans yield identical seeds.
2. Each seed is joined only to its first occurrence in the corpus. A passage shared by a million
   documents therefore produces a million matches rather than one per document pair.
3. The matches between two documents are chained, allowing for gaps.
4. Each chain is aligned word by word against the earlier text, of which only an excerpt is kept.
5. A seed's first occurrence may overlap a text less than a later one does, so an exact-match pass
   follows. It checks only windows whose seeds are all shared and that no alignment covers.
6. Those steps find most duplicates cheaply. In the remaining text every k-mer is a seed, with k
   small enough that each passage has an unedited one, and is aligned with all earlier occurrences.

Words are compared exactly and whitespace is ignored. Every exact duplicate of `min_words` words
is found. An edited one always has a seed; `ContextAligner` defines what is accepted around it.

Earlier means a lower `doc_id`. Duplicates within a document or between rows with the same id are
ignored, as are rows with a null id. Duplicate rows are searched once and have the same passages
removed. A null text stays null.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from debtlens.llm.arrays import lengths_to_offsets, parent_indices, ranges
from debtlens.llm.batches import Columns, batch_to_columns, map_slices
from debtlens.llm.chaining import align, chain_anchors
from debtlens.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    row_key_columns,
    materialise,
    select_texts,
    with_text,
    deduplicate_rows,
)
from debtlens.llm.edited_passages import find_edited_passages
from debtlens.llm.minimizers import Minimizers
from debtlens.llm.seed_contexts import ContextAligner
from debtlens.llm.words import TokenizedTexts
from debtlens.operators.joins import KeySet, skew_join

_SEEDS_SCHEMA = "seed BIGINT, doc_id BIGINT, at INT, is_first BOOLEAN"
_PAIR_SCHEMA = "doc_id BIGINT, id_key BIGINT, row_hash BIGINT, source_id BIGINT"
_CHAINS_SCHEMA = f"""{_PAIR_SCHEMA}, excerpt BINARY, first_word INT, first_byte INT, source_byte INT,
    source_length INT, anchors ARRAY<INT>, source_anchors ARRAY<INT>"""
_PASSAGES_SCHEMA = f"""{_PAIR_SCHEMA}, start_word INT, end_word INT, start_byte INT, end_byte INT,
    identity DOUBLE"""
_WINDOWS_SCHEMA = """stretch BIGINT, doc_id BIGINT, row_hash BIGINT, start_word INT,
    start_byte INT, end_byte INT, may_repeat BOOLEAN"""
_SOURCE_MARGIN_BYTES = 64


@dataclass(frozen=True)
class PassageSearchConfig:
    """Parameters for duplicate passage detection."""

    min_words: int = 50
    min_identity: float = 0.8  # Identity is matches / (matches + edits).
    seed_words: int = 8

    def __post_init__(self) -> None:
        if self.seed_words < 1 or self.window < 1:
            raise ValueError(
                "seed_words must be positive and at most half of min_words"
            )

    @property
    def window(self) -> int:
        """Minimizer window size: the number of consecutive k-mers each seed is selected from."""
        return self.min_words // 2 - self.seed_words + 1

    @property
    def sure_seed_words(self) -> int:
        """The largest k, up to `seed_words`, that guarantees an unedited k-mer in every passage."""
        longest_runs = (
            -(-matches // (edits + 1))
            for edits in range(self.min_words + 1)
            for matches in range(
                max(self.min_words - edits, 1), self.seed_words * (edits + 1) + 1
            )
            if matches / (matches + edits) >= self.min_identity
        )
        return min(longest_runs, default=self.seed_words)


def find_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage of `doc_id` duplicated from `source_id`. Passages may overlap.

    Positions are zero-based word and UTF-8 byte offsets, with exclusive ends.
    """
    unique_docs = deduplicate_rows(select_texts(docs).where("doc_id IS NOT NULL"))
    seeds = materialise(
        map_slices(unique_docs, partial(_extract_seeds, search), _SEEDS_SCHEMA), "seeds"
    )
    matches = materialise(_find_seed_matches(seeds), "seed-matches")
    aligned = materialise(
        _align_passages(unique_docs, matches, search), "aligned-passages"
    )
    missed = materialise(
        _find_missed_exact_passages(unique_docs, matches, aligned, search),
        "exact-passages",
    )
    passages = aligned.unionByName(missed)
    aligner = ContextAligner(
        search.sure_seed_words, search.min_words, search.min_identity
    )
    return passages.unionByName(
        _drop_nested_passages(find_edited_passages(unique_docs, passages, aligner))
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return `docs` with the detected `passages` removed from their texts."""
    return _remove_passages_with_counts(docs, passages).select("row.*")


def build_passage_report(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `n_passages` (disjoint), `n_removed_words` and remaining `text`."""
    return _remove_passages_with_counts(select_texts(docs), passages).selectExpr(
        "row.doc_id",
        "nvl(n_passages, 0) AS n_passages",
        "nvl(n_removed_words, 0) AS n_removed_words",
        "row.text",
    )


def _preceding_passages_window(*partition_cols: str) -> WindowSpec:
    window_spec = Window.partitionBy(*ROW_KEY, *partition_cols)
    window_spec = window_spec.orderBy(
        "start_word", F.desc("end_word"), F.desc("identity")
    )
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def _remove_passages_with_counts(docs: DataFrame, passages: DataFrame) -> DataFrame:
    preceding_window = _preceding_passages_window()
    with_prev_ends = passages.withColumns(
        {
            "cut_words": F.coalesce(F.max("end_word").over(preceding_window), F.lit(0)),
            "cut_bytes": F.coalesce(F.max("end_byte").over(preceding_window), F.lit(0)),
        }
    )
    removals = with_prev_ends.groupBy(*ROW_KEY).agg(
        F.expr("count_if(start_word >= cut_words) AS n_passages"),
        F.expr(
            "sum(greatest(end_word - greatest(start_word, cut_words), 0)) AS n_removed_words"
        ),
        F.expr(
            """array_append(
                sort_array(collect_list(IF(start_byte > cut_bytes,
                    named_struct('at', cut_bytes, 'size', start_byte - cut_bytes), NULL))),
                named_struct('at', max(end_byte), 'size', 2147483647 - max(end_byte))) AS kept"""
        ),
    )
    remaining_text = F.expr(
        """IF(kept IS NULL, row.text, array_join(transform(kept, piece ->
            string(substring(binary(row.text), piece.at + 1, piece.size))), ''))"""
    )
    joined = join_on_row_key(docs, materialise(removals, "cuts"), "left")
    return joined.select(
        with_text(docs, remaining_text), "n_passages", "n_removed_words"
    )


def _find_seed_matches(seeds: DataFrame) -> DataFrame:
    """Return each document's `shared` seed offsets and its `matches` with earlier documents."""
    first_occurrences = (
        seeds.where("is_first")
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("at", "doc_id").alias("source_at"),
            F.count("*").alias("documents"),
        )
    )
    first_occurrences = materialise(
        first_occurrences.where("documents > 1").drop("documents"), "seed-origins"
    )
    match_expr = "IF(source_id < doc_id, struct(source_id, at, source_at), NULL)"
    return (
        skew_join(seeds.drop("is_first"), first_occurrences, "seed")
        .groupBy("doc_id")
        .agg(
            F.expr("collect_list(at) AS shared"),
            F.expr(f"sort_array(collect_list({match_expr})) AS matches"),
        )
    )


def _prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows of `df` whose `key` is not in `keys_df`, to reduce shuffle size."""
    keys = KeySet(keys_df, key)
    return df.where(keys.might_hold) if keys.is_selective else df


def _align_passages(
    docs: DataFrame, matches: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    matches = matches.select("doc_id", "matches").where("size(matches) > 0")
    matched = select_texts(
        _prefilter_by_key(docs, matches, "doc_id"), *row_key_columns()
    ).join(matches, "doc_id")
    chains = materialise(
        map_slices(matched, partial(_extract_chain_excerpts, search), _CHAINS_SCHEMA),
        "chains",
    )
    sources = docs.selectExpr("doc_id AS source_id", "binary(text) AS source")
    sources = _prefilter_by_key(sources, chains, "source_id")
    excerpt = F.expr("substring(source, source_byte + 1, source_length)")
    pairs = skew_join(chains, sources, "source_id").withColumn("source", excerpt)
    return _drop_nested_passages(
        map_slices(pairs, partial(_align_chain_batch, search), _PASSAGES_SCHEMA)
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop nested passages per source, as several chains or seeds may extend to the same one."""
    prev_max_end = F.max("end_word").over(_preceding_passages_window("source_id"))
    passages = passages.repartition(*ROW_KEY).withColumn("reached", prev_max_end)
    return passages.where("end_word > nvl(reached, 0)").drop("reached")


def _find_missed_exact_passages(
    docs: DataFrame, matches: DataFrame, aligned: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find `min_words` windows that exactly match an earlier one but lie in no aligned passage."""
    passages_by_doc = aligned.groupBy("doc_id").agg(
        F.expr(
            "collect_list(struct(row_hash, start_word, end_word, identity)) AS found"
        )
    )
    doc_matches = matches.selectExpr("doc_id", "shared", "matches.at AS repeated")
    doc_matches = doc_matches.join(passages_by_doc, "doc_id", "left")
    row_passages = F.expr("filter(found, passage -> passage.row_hash = row_hash)")
    candidate_docs = select_texts(
        _prefilter_by_key(docs, matches, "doc_id"), *row_key_columns()
    )
    doc_matches = candidate_docs.join(doc_matches, "doc_id").withColumn(
        "found", row_passages
    )
    windows = map_slices(
        doc_matches, partial(_extract_candidate_windows, search), _WINDOWS_SCHEMA
    )
    windows = materialise(windows, "stretches")
    # Most windows are the sources of duplicates already found, and match no candidate.
    candidates = materialise(windows.where("may_repeat"), "suspects")
    filtered_windows = _prefilter_by_key(windows, candidates, "stretch")
    first_occurrences = filtered_windows.groupBy("stretch").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    first_occurrences = materialise(
        first_occurrences.where("source_id < last_id").drop("last_id"),
        "stretch-origins",
    )
    window_spec = Window.partitionBy("doc_id", "row_hash", "source_id").orderBy(
        "start_word"
    )
    return (
        skew_join(candidates, first_occurrences, "stretch")
        .where("source_id < doc_id")
        .withColumn("run", F.col("start_word") - F.row_number().over(window_spec))
        .groupBy("doc_id", "row_hash", "source_id", "run")
        .agg(
            F.min("start_word").alias("start_word"),
            (F.max("start_word") + search.min_words).alias("end_word"),
            F.min("start_byte").alias("start_byte"),
            F.max("end_byte").alias("end_byte"),
        )
        .selectExpr("* EXCEPT (run)", "doc_id AS id_key", "1D AS identity")
    )


def _extract_seeds(search: PassageSearchConfig, batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])
    minimizers = Minimizers(words, search.seed_words, search.window)
    seed_idx = minimizers.picks()
    seeds = minimizers.seed[seed_idx]
    text_idx = minimizers.text[seed_idx]
    is_first = np.zeros(len(seed_idx), bool)
    is_first[np.unique(seeds + text_idx, return_index=True)[1]] = True
    return {
        "seed": seeds,
        "doc_id": batch["doc_id"].take(text_idx),
        "at": words.starts[minimizers.word[seed_idx]] - words.text_starts[text_idx],
        "is_first": is_first,
    }


def _extract_candidate_windows(
    search: PassageSearchConfig, batch: pa.RecordBatch
) -> Columns:
    """Return the windows that may be a duplicate or the first occurrence of one.

    `may_repeat` is true if no passage covers a window and all its seeds occur in earlier documents.
    """
    words = TokenizedTexts(batch["text"])
    length = search.min_words
    minimizers = Minimizers(words, search.seed_words, search.window)
    seed_idx = minimizers.picks()
    hashes, counts = words.shingles(length)
    text_idx = parent_indices(counts)
    position = ranges(0, counts)
    minimizer_idx = lengths_to_offsets(minimizers.counts)[text_idx] + position
    n_minimizers = length - length // 2 + 1

    def all_seeds_in(seed_offsets: pa.ListArray) -> np.ndarray:
        row_idx = seed_offsets.value_parent_indices().to_numpy()
        byte_offsets = seed_offsets.flatten().to_numpy() + words.text_starts[row_idx]
        is_missing = ~np.isin(
            words.starts[minimizers.word[seed_idx]], byte_offsets, kind="table"
        )
        missing_cumsum = lengths_to_offsets(
            np.repeat(is_missing, np.diff(seed_idx, append=len(minimizers.text)))
        )
        return (missing_cumsum[:-n_minimizers] == missing_cumsum[n_minimizers:])[
            minimizer_idx
        ]

    word_idx = words.bounds[text_idx] + position
    passages = batch["found"].flatten()
    base = words.bounds[batch["found"].value_parent_indices().to_numpy()]
    start, end = (
        base + passages.field(name).to_numpy() for name in ("start_word", "end_word")
    )

    def is_covered_by(selection: np.ndarray | slice) -> np.ndarray:
        count_per_word = partial(np.bincount, minlength=len(words.starts) + 1)
        return (
            np.cumsum(
                count_per_word(start[selection])
                - count_per_word(end[selection] - length + 1)
            )[word_idx]
            > 0
        )

    is_exact_duplicate = is_covered_by(passages.field("identity").to_numpy() == 1)
    candidates = np.flatnonzero(all_seeds_in(batch["shared"]) & ~is_exact_duplicate)
    text_offsets = words.text_starts[text_idx[candidates]]
    return batch_to_columns(
        batch.select(["doc_id", "row_hash"]).take(text_idx[candidates])
    ) | {
        "stretch": hashes[candidates].view(np.int64),
        "start_word": position[candidates],
        "start_byte": words.starts[word_idx[candidates]] - text_offsets,
        "end_byte": words.ends[word_idx[candidates] + length - 1] - text_offsets,
        "may_repeat": (all_seeds_in(batch["repeated"]) & ~is_covered_by(slice(None)))[
            candidates
        ],
    }


def _extract_chain_excerpts(
    search: PassageSearchConfig, batch: pa.RecordBatch
) -> Columns:
    """Return each chain with its surrounding words and the corresponding source byte range."""
    words = TokenizedTexts(batch["text"])
    chains = list(_chains_by_pair(batch["matches"]))
    text_idx = np.array([row_idx for row_idx, _, _ in chains], np.int64)
    bounds = lengths_to_offsets(
        np.array([len(chain) for _, _, chain in chains], np.int64)
    )
    anchors = np.array([anchor for _, _, chain in chains for anchor in chain], np.int64)
    offsets, source_offsets = anchors.reshape(-1, 2).T
    chain_idx = parent_indices(np.diff(bounds))
    first_anchor = bounds[:-1]
    last_anchor = bounds[1:] - 1

    offsets = offsets + words.text_starts[text_idx[chain_idx]]
    margin = search.min_words
    start_word = np.maximum(
        np.searchsorted(words.starts, offsets[first_anchor]) - margin,
        words.bounds[text_idx],
    )
    end_word = np.minimum(
        np.searchsorted(words.starts, offsets[last_anchor]) + margin,
        words.bounds[text_idx + 1],
    )
    start = np.append(words.starts, len(words.data))[start_word]
    end = np.append(0, words.ends)[end_word]
    source_start = np.maximum(
        source_offsets[first_anchor]
        - (offsets[first_anchor] - start)
        - _SOURCE_MARGIN_BYTES,
        0,
    )
    source_end = (
        source_offsets[last_anchor]
        + (end - offsets[last_anchor])
        + _SOURCE_MARGIN_BYTES
    )
    return batch_to_columns(batch.select(["doc_id", *ROW_KEY]).take(text_idx)) | {
        "source_id": [source_id for _, source_id, _ in chains],
        "excerpt": [words.data[a:b] for a, b in zip(start.tolist(), end.tolist())],
        "first_word": start_word - words.bounds[text_idx],
        "first_byte": start - words.text_starts[text_idx],
        "source_byte": source_start,
        "source_length": source_end - source_start,
        "anchors": pa.ListArray.from_arrays(bounds, offsets - start[chain_idx]),
        "source_anchors": pa.ListArray.from_arrays(
            bounds, source_offsets - source_start[chain_idx]
        ),
    }


def _chains_by_pair(matches: pa.ListArray) -> Iterator[tuple[int, int, list]]:
    fields = [field.to_numpy().tolist() for field in matches.flatten().flatten()]
    row_indices = parent_indices(matches.value_lengths().to_numpy()).tolist()
    for (row_idx, source_id), pair_matches in groupby(
        zip(row_indices, *fields), key=lambda match: match[:2]
    ):
        for chain in chain_anchors([match[2:] for match in pair_matches]):
            yield row_idx, source_id, chain


def _align_chain_batch(search: PassageSearchConfig, batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["excerpt"])
    targets = _resolve_anchor_positions(words, batch["anchors"])
    sources = _resolve_anchor_positions(
        TokenizedTexts(batch["source"]), batch["source_anchors"]
    )
    passages = [
        (row_idx, passage.start, passage.end, passage.matches, passage.edits)
        for row_idx, ((target, anchors), (source, source_anchors)) in enumerate(
            zip(targets, sources)
        )
        for passage in align(
            target, source, list(zip(anchors, source_anchors)), search.min_identity
        )
        if passage.end - passage.start >= search.min_words
    ]
    row_idx, start, end, matches, edits = np.array(passages, np.int64).reshape(-1, 5).T
    first_word = batch["first_word"].to_numpy()[row_idx]
    byte_shift = batch["first_byte"].to_numpy()[row_idx] - words.text_starts[row_idx]
    return batch_to_columns(
        batch.select(["doc_id", *ROW_KEY, "source_id"]).take(row_idx)
    ) | {
        "start_word": first_word + start,
        "end_word": first_word + end,
        "start_byte": byte_shift + words.starts[words.bounds[row_idx] + start],
        "end_byte": byte_shift + words.ends[words.bounds[row_idx] + end - 1],
        "identity": matches / (matches + edits),
    }


def _resolve_anchor_positions(
    words: TokenizedTexts, anchors: pa.ListArray
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield each excerpt's word hashes and anchors, converting byte offsets to word positions."""
    lengths = anchors.value_lengths().to_numpy()
    row_idx = parent_indices(lengths)
    bounds = lengths_to_offsets(lengths)
    word_idx = np.searchsorted(
        words.starts, anchors.flatten().to_numpy() + words.text_starts[row_idx]
    )
    positions = (word_idx - words.bounds[row_idx]).tolist()
    hashes = words.hashes.tolist()
    for word_start, word_end, anchor_start, anchor_end in zip(
        words.bounds, words.bounds[1:], bounds, bounds[1:]
    ):
        yield hashes[word_start:word_end], positions[anchor_start:anchor_end]
