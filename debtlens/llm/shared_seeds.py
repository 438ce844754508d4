"""Find the word k-mers (seeds) that an uncut span of text shares with an earlier document.

Texts are joined with their cuts and tokenized once. All later passes read the word hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    ranges,
)
from debtlens.llm.batches import (
    Columns,
    batch_to_columns,
    coalesce_parts,
    map_partitions,
    map_slices,
    pack_binary,
    unpack_binary,
)
from debtlens.llm.corpus import ROW_KEY, join_on_row_key, materialise
from debtlens.llm.words import TokenizedTexts
from debtlens.session import session_settings, compute_task_count

SEEDS_SCHEMA = "seed BIGINT, doc_id BIGINT, row_hash BIGINT, at INT, is_open BOOLEAN"
_HASHED_SCHEMA = "doc_id BIGINT, row_hash BIGINT, words BINARY, marks BINARY"
_BUCKETED_SCHEMA = "bucket INT, singles BINARY, tallies BINARY"

# Approximate text size per bucket. A frequent seed adds only one aggregated record per slice.
BUCKET_BYTES = 2**21
_SEED_BATCH_SIZE = 2**16
_OCCURRENCE_DTYPE = np.dtype(
    [("seed", "u8"), ("doc_id", "i8"), ("before", "u4"), ("is_open", "?")]
)
# `last_id` is the last document in which the seed has an uncut word. `before` is the hash of the
# preceding word, or 0 if it differs between occurrences.
_SEED_STATS_DTYPE = np.dtype(
    [
        *(("seed", "u8"), ("first_id", "i8"), ("last_id", "i8")),
        *(("before", "u4"), ("count", "u4"), ("open_count", "u4")),
    ]
)
_OPEN_SEED_COLUMNS = ("seed", "last_id", "count", "open_count")
_NO_ID, _NO_SEED = np.iinfo(np.int64).min, 255
# The default codec compresses hashes poorly.
_HASH_STORAGE_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def hash_texts(
    docs: DataFrame, passages: DataFrame, length: int, reach: int, shares: int
) -> DataFrame:
    """Encode each text as `words` (non-zero 32-bit hashes) and `marks` (one byte per word).

    A mark is twice the shard index of the seed starting at that word (its hash modulo `shares`),
    plus 1 if the seed is open, meaning it has a word outside the known `passages`. A seed is not
    marked if all words within `reach` of it lie in a passage with `identity` 1, since the source
    of that passage contains the same words.
    """
    is_exact = "identity = 1" if "identity" in passages.columns else "false"
    cut_struct = f"struct(start_word, end_word, {is_exact} AS is_exact)"
    cuts = passages.groupBy(*ROW_KEY).agg(F.expr(f"collect_list({cut_struct}) AS cuts"))
    with_cuts = join_on_row_key(docs, materialise(cuts, "known-cuts"), "left").select(
        "row.*", "row_hash", "cuts"
    )
    hashed = map_slices(
        with_cuts, partial(_hash_batch, length, reach, shares), _HASHED_SCHEMA
    )
    with session_settings(docs.sparkSession, _HASH_STORAGE_CONF):
        return materialise(hashed, "hashed-words")


def find_open_seeds(
    hashed: DataFrame, length: int, shares: range, text_bytes: int
) -> DataFrame:
    """Find the seeds that follow different words and are open in a document after their first.

    Only the shards in `shares` are processed. Each seed is returned with the `last_id` of those
    documents, its occurrence `count` and its `open_count`.

    Most seeds occur once, so per-row overhead would dominate the shuffle. Seeds are instead packed
    into binary buckets by hash range, and only those repeated within a slice carry full statistics.
    """
    buckets = compute_task_count(hashed.sparkSession, text_bytes, BUCKET_BYTES)
    bucket_seeds = partial(_bucket_seed_stats, length, shares, buckets)
    grouped = map_partitions(hashed, bucket_seeds, _BUCKETED_SCHEMA).groupBy("bucket")
    open_seeds = grouped.applyInArrow(
        _find_open_seeds_in_bucket,
        ", ".join(f"{name} BIGINT" for name in _OPEN_SEED_COLUMNS),
    )
    return materialise(open_seeds, "open-seeds")


def seeds_of(length: int, share: int, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Extract one shard's seeds from a batch of `hash_texts` output, each with its `text` index."""
    hashes, offsets = unpack_binary(batch["words"], np.uint32)
    marks, _ = unpack_binary(batch["marks"], np.uint8)
    word_idx = np.flatnonzero(marks >> 1 == share)
    text_idx = parent_indices(np.diff(np.searchsorted(word_idx, offsets)))
    positions = word_idx - offsets[text_idx]
    is_open = marks[word_idx] & 1 == 1
    # No preceding seed covers the start of a text or uncut span, so use the row hash as `before`.
    is_first = (positions == 0) | (is_open & (marks[word_idx - 1] & 1 == 0))
    row_hashes = batch["row_hash"].to_numpy()[text_idx]
    return {
        "seed": _hash_seeds_at(hashes, word_idx, length),
        "doc_id": batch["doc_id"].to_numpy()[text_idx],
        "row_hash": row_hashes,
        "text": text_idx,
        "at": positions,
        "is_open": is_open,
        "before": np.where(
            is_first, row_hashes.astype(np.uint32), hashes[word_idx - 1]
        ),
    }


def _hash_seeds_at(hashes: np.ndarray, word_idx: np.ndarray, length: int) -> np.ndarray:
    seeds = np.zeros(len(word_idx), np.uint64)
    for offset in range(length):
        seeds *= GOLDEN_GAMMA
        seeds += hashes[offset:].take(word_idx)
    return mix64(seeds).view(np.int64)


def _hash_batch(length: int, reach: int, shares: int, batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])
    cuts = batch["cuts"].flatten()
    text_idx = batch["cuts"].value_parent_indices().to_numpy()
    text_start = words.bounds[text_idx]
    text_end = words.bounds[text_idx + 1]
    starts, ends = (
        text_start + cuts.field(name).to_numpy() for name in ("start_word", "end_word")
    )
    is_open = _outside_ranges_mask(len(words.starts), starts, ends)
    for _ in range(length - 1):
        is_open[:-1] |= is_open[1:]

    is_exact = cuts.field("is_exact").to_numpy(zero_copy_only=False)
    starts = starts + np.where(starts == text_start, 1, reach)
    ends = np.maximum(ends - np.where(ends == text_end, 0, reach) - length + 1, 0)
    is_eligible = _outside_ranges_mask(
        len(words.starts), starts[is_exact], ends[is_exact]
    )
    word_idx = ranges(words.bounds[:-1], np.maximum(words.counts - length + 1, 0))
    word_idx = word_idx[is_eligible[word_idx]]
    hashes = np.maximum(words.hashes.astype(np.uint32), 1)
    marks = np.full(len(words.starts), _NO_SEED, np.uint8)
    marks[word_idx] = 2 * (_hash_seeds_at(hashes, word_idx, length) % shares).astype(
        np.uint8
    )
    return batch_to_columns(batch.select(["doc_id", "row_hash"])) | {
        "words": pack_binary(hashes, words.bounds),
        "marks": pack_binary(marks | is_open, words.bounds),
    }


def _outside_ranges_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true at positions outside all the ranges."""
    is_outside = np.ones(size, bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        is_outside[start:end] = False
    return is_outside


def _bucket_seed_stats(
    length: int, shares: range, buckets: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    chunks = (
        _to_occurrences(seeds_of(length, share, batch))
        for batch in slices
        for share in shares
    )
    for parts in coalesce_parts(chunks, _SEED_BATCH_SIZE * len(shares)):
        occurrences = np.frombuffer(b"".join(parts), _OCCURRENCE_DTYPE)
        unique, repeated = map(
            occurrences.take, _split_unique_and_repeated(occurrences["seed"].copy())
        )
        payloads = {
            "singles": unique,
            "tallies": _merge_seed_stats(_to_seed_stats(repeated)),
        }
        bucket_ids = [
            np.int32((rows["seed"] >> 32) * buckets >> 32) for rows in payloads.values()
        ]
        used_buckets = np.union1d(
            *(bucket[np.diff(bucket, prepend=-1) > 0] for bucket in bucket_ids)
        )
        yield {"bucket": used_buckets} | {
            name: pack_binary(
                rows, np.append(np.searchsorted(bucket, used_buckets), len(rows))
            )
            for (name, rows), bucket in zip(payloads.items(), bucket_ids)
        }


def _split_unique_and_repeated(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of seeds that occur once and of repeated seeds, both sorted by seed."""
    order = np.argsort(seeds)
    seeds = seeds[order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = seeds[1:] != seeds[:-1]
    is_unique = is_boundary[:-1] & is_boundary[1:]
    return order[is_unique], order[~is_unique]


def _to_occurrences(seeds: dict[str, np.ndarray]) -> np.ndarray:
    occurrences = np.empty(len(seeds["seed"]), _OCCURRENCE_DTYPE)
    for name in _OCCURRENCE_DTYPE.names:
        occurrences[name] = seeds[name]
    return occurrences


def _to_seed_stats(seeds: np.ndarray) -> np.ndarray:
    stats = np.empty(len(seeds), _SEED_STATS_DTYPE)
    stats["seed"], stats["before"], stats["count"] = seeds["seed"], seeds["before"], 1
    stats["first_id"], stats["open_count"] = seeds["doc_id"], seeds["is_open"]
    stats["last_id"] = np.where(seeds["is_open"], seeds["doc_id"], _NO_ID)
    return stats


def _merge_seed_stats(stats: np.ndarray) -> np.ndarray:
    """Aggregate the statistics into one record per seed, sorted by seed."""
    seeds = stats["seed"].copy()
    order = np.argsort(seeds)
    seeds = seeds[order]
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[1:] = seeds[1:] == seeds[:-1]
    duplicate_idx = np.flatnonzero(is_duplicate)
    merged = stats.take(order[~is_duplicate])
    duplicates = stats.take(order[duplicate_idx])
    merged_idx = duplicate_idx - np.arange(1, len(duplicate_idx) + 1)
    np.minimum.at(merged["first_id"], merged_idx, duplicates["first_id"])
    np.maximum.at(merged["last_id"], merged_idx, duplicates["last_id"])
    for name in ("count", "open_count"):
        np.add.at(merged[name], merged_idx, duplicates[name])
    merged["before"][
        merged_idx[merged["before"][merged_idx] != duplicates["before"]]
    ] = 0
    return merged


def _find_open_seeds_in_bucket(bucket: pa.Table) -> pa.Table:
    occurrences = unpack_binary(bucket["singles"].combine_chunks(), _OCCURRENCE_DTYPE)[
        0
    ]
    stats = unpack_binary(bucket["tallies"].combine_chunks(), _SEED_STATS_DTYPE)[0]
    _, repeated_idx = _split_unique_and_repeated(
        np.append(occurrences["seed"], stats["seed"])
    )
    occurrences = occurrences.take(repeated_idx[repeated_idx < len(occurrences)])
    stats = _merge_seed_stats(np.append(_to_seed_stats(occurrences), stats))
    stats = stats[(stats["first_id"] < stats["last_id"]) & (stats["before"] == 0)]
    return pa.table({name: stats[name].astype(np.int64) for name in _OPEN_SEED_COLUMNS})
